"""The order model: transformations from checkouts to messages, bronze, silver and a star schema."""
