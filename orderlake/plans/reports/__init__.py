"""Sales, product and customer reports built on the silver layer and the star schema."""
