"""Gold layer: a sales fact table with customer, product and date dimensions.

A ``StarSchema`` maps the four table names to DataFrames, with the dimensions first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from orderlake import schemas
from orderlake.functions.calendar import calendar_attributes, month_start
from orderlake.operators.constraints import TableSpec, conform_types
from orderlake.operators.dimensions import Dimension, build_dimensions, derive_keys
from orderlake.operators.skew import HotKeys, lookup
from orderlake.orders.added_fields import NO_FIELDS, AddedFields

StarSchema = Mapping[str, DataFrame]

FACT_TABLE = "fact_sales"

CUSTOMER = Dimension("dim_customer", "customer_key", {"customer_id": "customer_id"})
# Price is part of the natural key: a product sold at three prices has three dimension rows.
PRODUCT = Dimension(
    "dim_product",
    "product_key",
    {"product_id": "product_id", "unit_price": "unit_price"},
)
DATE = Dimension(
    "dim_date",
    "date_key",
    {"date": "order_date"},
    lambda: calendar_attributes(col("date")),
)
DIMENSIONS = (CUSTOMER, PRODUCT, DATE)

# Warehouse table constraints: keys, NOT NULL columns and maximum string lengths.
CUSTOMER_SPEC = TableSpec(
    CUSTOMER.name,
    schemas.DIM_CUSTOMER,
    primary_key=CUSTOMER.key,
    not_null=["customer_id"],
    unique=["customer_id"],
    max_length={"customer_id": 20},
)
PRODUCT_SPEC = TableSpec(
    PRODUCT.name,
    schemas.DIM_PRODUCT,
    primary_key=PRODUCT.key,
    not_null=["product_id", "unit_price"],
    max_length={"product_id": 20},
)
DATE_SPEC = TableSpec(
    DATE.name,
    schemas.DIM_DATE,
    primary_key=DATE.key,
    not_null=["date"],
    unique=["date"],
)
FACT_SPEC = TableSpec(
    FACT_TABLE,
    schemas.FACT_SALES,
    primary_key="order_id",
    not_null=["quantity", "unit_price", "total_amount"],
    max_length={"order_id": 64},
    foreign_keys={dimension.key: dimension.name for dimension in DIMENSIONS},
)
SPECS = (CUSTOMER_SPEC, PRODUCT_SPEC, DATE_SPEC, FACT_SPEC)
TABLES = tuple(spec.name for spec in SPECS)


def is_sale() -> Column:
    """Check whether a silver order has the product and date required for the fact table."""
    return isnotnull("product_id") & isnotnull("order_date")


def typed_sales(silver: DataFrame) -> DataFrame:
    """Select orders eligible for the fact table and cast amounts to the warehouse decimal type."""
    return conform_types(silver.filter(is_sale()), FACT_SPEC)


def fact_sales(
    silver: DataFrame,
    dimensions: Mapping[str, DataFrame],
    added: AddedFields = NO_FIELDS,
) -> DataFrame:
    """Build one fact row per sale. ``dimensions`` only resolves surrogate key hash collisions."""
    keyed = derive_keys(
        silver.filter(is_sale()), [*DIMENSIONS, *added.dimensions], dimensions
    )
    return keyed.select(*added.fact_schema().names)


def build_star(silver: DataFrame, added: AddedFields = NO_FIELDS) -> StarSchema:
    """Build the star schema from silver, eagerly materializing the dimensions in scratch space."""
    dimensions, has_collisions = build_dimensions(
        silver, [*DIMENSIONS, *added.dimensions]
    )
    # Without hash collisions, every surrogate key can be derived from its row without a lookup.
    lookup_tables = {
        name: df if has_collisions else df.limit(0) for name, df in dimensions.items()
    }
    return dimensions | {FACT_TABLE: fact_sales(silver, lookup_tables, added)}


def members(star: StarSchema, dimension: Dimension, *columns: str) -> DataFrame:
    """Select a dimension's key and ``columns``, dropping duplicate rows to avoid join fan-out."""
    return star[dimension.name].select(dimension.key, *columns).distinct()


def join_dimensions(
    facts: DataFrame, star: StarSchema, *columns: str, added: AddedFields = NO_FIELDS
) -> DataFrame:
    """Left join dimension ``columns`` to a subset of the fact table; null for unmatched keys."""
    columns_by_dimension = _group_columns_by_dimension(star, columns, added)
    hot_keys = HotKeys(star[FACT_TABLE], *([d.key] for d, _ in columns_by_dimension))
    for dimension, dimension_columns in columns_by_dimension:
        dimension_df = members(star, dimension, *dimension_columns)
        facts = lookup(
            facts, dimension_df, [dimension.key], spread_by="order_id", like=hot_keys
        )
    return facts


def sales(star: StarSchema, *columns: str) -> DataFrame:
    """Select fact and dimension columns, removing duplicates to return one row per order.

    Fact columns take precedence on name conflicts, and amounts are cast to decimals regardless of
    their stored type. Unused columns are pruned before the deduplication shuffle.
    """
    fact_columns = [name for name in columns if name in FACT_SPEC.schema.names]
    dim_columns = [name for name in columns if name not in fact_columns]
    keys = [
        dimension.key for dimension, _ in _group_columns_by_dimension(star, dim_columns)
    ]
    facts = (
        star[FACT_TABLE]
        .select(*dict.fromkeys(["order_id", *keys, *fact_columns]))
        .distinct()
    )
    return join_dimensions(conform_types(facts, FACT_SPEC), star, *dim_columns).select(
        *columns
    )


def aggregate_sales_by_dimension(
    star: StarSchema, attribute: str, *group_by: str
) -> DataFrame:
    """Compute the additive measures ``orders``, ``priced`` orders, ``units`` and ``revenue``.

    Rows are grouped by the key of the dimension containing ``attribute`` and by ``group_by``: fact
    columns, calendar columns or ``month_start``. Facts are aggregated before joining that
    dimension, so the join handles only a few rows per key regardless of order volume.
    """
    ((dimension, _),) = _group_columns_by_dimension(star, [attribute])
    tables = {
        **star,
        DATE.name: star[DATE.name].withColumn("month_start", month_start("date")),
    }
    facts = sales(
        tables, *dict.fromkeys([dimension.key, *group_by, "quantity", "total_amount"])
    )
    totals = facts.groupBy(dimension.key, *group_by).agg(
        count("*").alias("orders"),
        count("total_amount").alias("priced"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    return totals.join(members(star, dimension, attribute), dimension.key, "left")


def denormalize_facts(
    facts: DataFrame, star: StarSchema, *columns: str, added: AddedFields = NO_FIELDS
) -> DataFrame:
    """Enrich facts with customer, product, ``order_date``, added fields and extra ``columns``."""
    columns = (*added.dimensional, *columns)
    joined = join_dimensions(
        facts, star, "customer_id", "product_id", "date", *columns, added=added
    )
    order_date = col("date").alias("order_date")
    return joined.select(
        *facts.columns, "customer_id", "product_id", order_date, *columns
    )


def _group_columns_by_dimension(
    star: StarSchema, columns: Sequence[str], added: AddedFields = NO_FIELDS
) -> list[tuple[Dimension, list[str]]]:
    dimensions = [*DIMENSIONS, *added.dimensions]
    grouped = [
        (d, [name for name in columns if name in star[d.name].columns])
        for d in dimensions
    ]
    return [(dimension, names) for dimension, names in grouped if names]
