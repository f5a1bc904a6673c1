"""Readers for a data directory, which stores each project table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.sources.topic import ParquetTopic

# In a data directory, warehouse table names and calendar column names are prefixed.
WAREHOUSE_PREFIX = "wh_"
WAREHOUSE_COLUMNS = {
    name: f"cal_{name}" for name in ("date", "day", "month", "quarter", "year")
}

SCHEMAS = {
    "order_messages": schemas.MESSAGE,
    "bronze_orders": schemas.BRONZE,
    "silver_orders": schemas.SILVER,
    "checkouts": schemas.CHECKOUT,
    "product_catalog": schemas.CATALOGUE,
    "wh_dim_customer": schemas.DIM_CUSTOMER,
    "wh_dim_product": schemas.DIM_PRODUCT,
    "wh_dim_date": schemas.make_schema(
        **{WAREHOUSE_COLUMNS.get(f.name, f.name): f.dataType for f in schemas.DIM_DATE}
    ),
    "wh_fact_sales": schemas.FACT_SALES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four warehouse tables, restoring the star schema's table and column names."""
    column_mapping = {
        prefixed: original for original, prefixed in WAREHOUSE_COLUMNS.items()
    }
    tables = {
        name.removeprefix(WAREHOUSE_PREFIX): read_table(spark, data_dir, name)
        for name in SCHEMAS
        if name.startswith(WAREHOUSE_PREFIX)
    }
    return tables | {"dim_date": tables["dim_date"].withColumnsRenamed(column_mapping)}


def order_topic(data_dir: str) -> ParquetTopic:
    """Return a topic backed by the data directory's order messages."""
    return ParquetTopic(table_path(data_dir, "order_messages"))
