"""Validate column types and constraints in Spark before loading into a database.

Every check returns one row per constraint with ``table_name``, ``column_name`` and ``violations``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import DecimalType, StructType

from orderlake.functions.counts import sum_or_zero
from orderlake.operators.frames import stack_rows, union_all

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    ``foreign_keys`` maps a column to its parent table; the referenced column has the same name.
    """

    name: str
    schema: StructType
    primary_key: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    def column_types(self) -> dict[str, str]:
        """Return the DDL type of each column."""
        types = {column.name: column.dataType.simpleString() for column in self.schema}
        return types | {
            name: f"varchar({length})" for name, length in self.max_length.items()
        }

    def too_long(self) -> dict[str, Column]:
        """Return a null-safe condition per length-limited column that flags overlong values."""
        return {
            name: (F.length(name) > length).eqNullSafe(True)
            for name, length in self.max_length.items()
        }

    def too_large(self) -> dict[str, Column]:
        """Return a condition per decimal column that flags values overflowing its type."""
        decimals = (
            column for column in self.schema if isinstance(column.dataType, DecimalType)
        )
        return {
            column.name: _overflows(col(column.name), column.dataType)
            for column in decimals
        }


Check = Callable[[Tables, Sequence[TableSpec]], DataFrame]


class ConstraintViolation(ValueError):
    """Raised when tables violate their declared constraints."""

    def __init__(self, findings: Sequence[Row]):
        self.findings = findings
        super().__init__(
            "; ".join(
                f"{f.table_name}.{f.column_name} fails {f.check} {f.violations} times"
                for f in findings
            )
        )


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns of ``df`` to their declared types; values that cannot be cast become null.

    Strings are never truncated. Run ``check_bounds`` first to find what would be lost or rejected.
    """
    types = {column.name: column.dataType for column in df.schema}
    mismatched = [c for c in spec.schema if types.get(c.name, c.dataType) != c.dataType]
    return df.withColumns(
        {c.name: col(c.name).try_cast(c.dataType) for c in mismatched}
    )


def check_bounds(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Count the values that are too long or too large for their columns."""
    return _count_violations(
        tables, {s.name: s.too_long() | s.too_large() for s in specs}
    )


def check_not_null(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Count the nulls in primary keys and required columns."""
    conditions = {
        s.name: {n: isnull(n) for n in (s.primary_key, *s.not_null)} for s in specs
    }
    return _count_violations(tables, conditions)


def check_unique(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Count duplicated values in primary keys and unique columns, and their ``surplus_rows``."""
    return union_all(
        _value_counts(tables[spec.name], column).select(
            *_label_columns(spec, column),
            count_if(col("count") > 1).alias("violations"),
            sum_or_zero(col("count") - 1).alias("surplus_rows"),
        )
        for spec in specs
        for column in (spec.primary_key, *spec.unique)
    )


def check_references(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Count orphaned rows and distinct ``missing_keys`` for each foreign key.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    return union_all(
        _value_counts(tables[spec.name], column)
        .join(tables[parent].select(column).distinct(), column, "left_anti")
        .select(
            *_label_columns(spec, column),
            sum_or_zero("count").alias("violations"),
            count("*").alias("missing_keys"),
        )
        for spec in specs
        for column, parent in spec.foreign_keys.items()
    )


ALL_CHECKS = (check_not_null, check_bounds, check_unique, check_references)


def find_violations(
    tables: Tables, specs: Sequence[TableSpec], checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Return one row per violated constraint, with the name of the failed ``check``."""
    report = union_all(
        check(tables, specs).select(
            "table_name",
            "column_name",
            lit(check.__name__).alias("check"),
            "violations",
        )
        for check in checks
    )
    return report.filter(col("violations") > 0)


def enforce(
    tables: Tables, specs: Sequence[TableSpec], checks: Sequence[Check] = ALL_CHECKS
) -> None:
    """Raise ``ConstraintViolation`` if any of the checks finds a violation."""
    if findings := find_violations(tables, specs, checks).collect():
        raise ConstraintViolation(sorted(findings))


def _overflows(value: Column, decimal_type: DecimalType) -> Column:
    """Flag values that overflow a decimal type. Only values near the limit need a ``try_cast``."""
    in_safe_range = F.abs(value) < 10 ** (
        decimal_type.precision - decimal_type.scale - 1
    )
    return value.isNotNull() & ~in_safe_range & value.try_cast(decimal_type).isNull()


def _count_violations(
    tables: Tables, conditions: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Count the rows that meet each condition, in one pass over each table."""
    return union_all(
        tables[table]
        .agg(
            *(
                count_if(condition).alias(column)
                for column, condition in by_column.items()
            )
        )
        .select(
            stack_rows(
                {"table_name": table, "column_name": column, "violations": col(column)}
                for column in by_column
            )
        )
        for table, by_column in conditions.items()
        if by_column
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(col(column).isNotNull()).groupBy(column).count()


def _label_columns(spec: TableSpec, column: str) -> list[Column]:
    return [lit(spec.name).alias("table_name"), lit(column).alias("column_name")]
