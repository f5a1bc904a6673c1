"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.sources.tables import SCHEMAS

NOON = datetime(2026, 7, 4, 12)


def get_data_dir(name: str) -> str:
    """Return the path to a dataset under ``TEST_DATA_DIR``, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def order(order_id: str | None, at: datetime | None = NOON, **fields) -> dict:
    """Build a valid silver order row with timestamp ``at`` and overrides from ``fields``."""
    return {
        "order_id": order_id,
        "customer_id": "C0001",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 10.0,
        "total_amount": 10.0,
        "order_ts": at,
        "order_date": at and at.date(),
    } | fields


def landed(order_id: str | None, at: datetime | None = NOON, **fields) -> dict:
    """Build a valid bronze order row with timestamp ``at`` and overrides from ``fields``."""
    return order(order_id, at, order_ts=at and f"{at.isoformat()}+00:00") | fields


def make_message(offset: int, value: Mapping | bytes | None, **fields) -> dict:
    """Build a message from raw bytes or a bronze row, timestamped ``offset`` seconds after noon."""
    if isinstance(value, Mapping):
        value = json.dumps(
            {k: v for k, v in value.items() if k != "order_date"}
        ).encode()
    return {
        "msg_key": b"key",
        "msg_value": value,
        "topic": "orders",
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_ts": NOON + timedelta(seconds=offset),
    } | fields


def july(day: int, hour: int = 12, minute: int = 0, second: int = 0) -> datetime:
    """Return a datetime in July 2026."""
    return datetime(2026, 7, day, hour, minute, second)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path: Path, schema: StructType, rows: Iterable) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all source tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each non-hidden Parquet file to its modification time."""
    files = {
        path.relative_to(directory): path for path in Path(directory).rglob("*.parquet")
    }
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in files.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def get_partition_file_mtimes(
    table_dir: Path | str, day: date | None
) -> dict[str, int]:
    """Return the modification times of the data files in one ``order_date`` partition."""
    return get_file_mtimes(
        Path(table_dir) / f"order_date={day or '__HIVE_DEFAULT_PARTITION__'}"
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB, within a tolerance for doubles."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    """Return a key that sorts values in ascending order, followed by NaN and then null."""
    return [
        (2,) if value is None else (1,) if value != value else (0, value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
