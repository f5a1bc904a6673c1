"""Row counts, previews and column profiling."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, when

from orderlake.functions.counts import sum_or_zero
from orderlake.operators.frames import stack_rows, union_all


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Attach a row count observation; call the returned function after the write.

    Do not shuffle afterwards: retried tasks are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("row_count"))
    return observed_df, lambda: observation.get["row_count"]


def layer_counts(
    layers: Mapping[str, DataFrame], label_col: str = "layer"
) -> DataFrame:
    """Return one row per DataFrame, with its name in ``label_col`` and its ``row_count``."""
    return union_all(
        df.select(lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in layers.items()
    )


def counts_report(
    spark: SparkSession, counts: Mapping[str, int], label_col: str
) -> DataFrame:
    """Convert precomputed counts to a DataFrame with the same schema as ``layer_counts``."""
    rows = (
        {label_col: name, "row_count": lit(n).cast("long")}
        for name, n in counts.items()
    )
    return spark.range(1).select(stack_rows(rows))


def preview_layer(df: DataFrame, n: int = 5, total: str = "row_count") -> DataFrame:
    """Return up to ``n`` arbitrary rows, with the full row count in the ``total`` column."""
    return df.limit(n).withColumn(total, df.select(F.count("*")).scalar())


def count_non_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``ordinal`` and non-null count (``filled_rows``) of each column in each table."""
    return union_all(
        df.agg(*(F.count(name).alias(name) for name in df.columns)).select(
            stack_rows(
                dict(
                    table_name=table,
                    column_name=name,
                    ordinal=ordinal,
                    filled_rows=col(name),
                )
                for ordinal, name in enumerate(df.columns, 1)
            )
        )
        for table, df in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, distinct and top-value counts and the maximum string length per column.

    Columns are profiled independently, so each is read once and shuffled without the others.
    """

    def profile_column(name: str, dtype: str) -> DataFrame:
        value, count = col("value"), col("count")
        max_length = F.max(length(value)) if dtype == "string" else lit(None)
        frequencies = df.groupBy(col(name).alias("value")).count()
        return frequencies.select(
            lit(name).alias("column_name"),
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            coalesce(F.max(when(value.isNotNull(), count)), lit(0)).alias("top_count"),
            max_length.cast("int").alias("max_length"),
        )

    return union_all(profile_column(name, dtype) for name, dtype in df.dtypes)
