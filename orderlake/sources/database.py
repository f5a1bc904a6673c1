"""JDBC access to relational database tables."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from decimal import Decimal

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType

from orderlake.functions.money import is_finite
from orderlake.operators.constraints import TableSpec
from orderlake.session import is_local

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.orderlake.jdbc."

_MAX_LOAD_ATTEMPTS = 3


class IncompleteLoadError(RuntimeError):
    """Raised when a loaded table's row count does not match the source row count."""


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``connections`` limits the number of concurrent write tasks."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    connections: int = 16
    batch_size: int = 10_000

    @classmethod
    def postgres(
        cls,
        host: str,
        port: int,
        name: str,
        user: str,
        password: str,
        sslmode: str = "require",
    ) -> "Database":
        """Create a PostgreSQL client that rewrites batched inserts as multi-row statements."""
        url = f"jdbc:postgresql://{host}:{port}/{name}?sslmode={sslmode}&reWriteBatchedInserts=true"
        return cls(url, user, password, "org.postgresql.Driver")

    @classmethod
    def from_session(
        cls, spark: SparkSession, embedded_name: str = "orderlake"
    ) -> "Database":
        """Create a client from ``spark.orderlake.jdbc.{url,user,password,driver}``.

        Without a URL, a local session falls back to an in-memory Derby database. Executors in other
        processes cannot access an embedded database, so the URL is required on a cluster.
        """
        names = ("url", "user", "password", "driver")
        settings = {name: spark.conf.get(SETTING_PREFIX + name, None) for name in names}
        if settings["url"]:
            return cls(**settings)
        if is_local(spark):
            return cls(f"jdbc:derby:memory:{embedded_name};create=true")
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )

    def options(self) -> dict[str, str]:
        """Return the connection options for Spark's JDBC source."""
        options = dict(
            url=self.url, user=self.user, password=self.password, driver=self.driver
        )
        return {name: value for name, value in options.items() if value is not None}

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace the given tables with unconstrained ones, and return their row counts.

        Data is loaded into staging tables and swapped in within one transaction, so a failed load
        leaves the existing tables intact. Each table must be listed after those it references.
        """
        spark = next(iter(tables.values())).sparkSession
        for table, rows in tables.items():
            self._load(_staging_table_name(table), rows, None)
        with self._transaction(spark) as connection:
            existing = [
                table
                for table in tables
                if _fetch_table_metadata(connection, "getColumns", table)
            ]
            _execute(
                connection, *(f"DROP TABLE {table}" for table in reversed(existing))
            )
            _execute(
                connection,
                *(self._rename(_staging_table_name(table), table) for table in tables),
            )
        return {table: self.count(spark, table) for table in tables}

    def refill(
        self, tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
    ) -> dict[str, int]:
        """Fully reload the tables in ``specs`` in one transaction, and return their row counts.

        Existing tables keep their types, constraints, grants and views. Missing tables are created,
        and those without a primary key (as left by ``replace``) are recreated.
        """
        spark = next(iter(tables.values())).sparkSession
        for spec in specs:
            self._load(_staging_table_name(spec.name), tables[spec.name], spec)
        with self._transaction(spark) as connection:
            to_create = [
                s
                for s in specs
                if not _fetch_table_metadata(connection, "getPrimaryKeys", s.name)
            ]
            for spec in reversed(specs):
                if spec not in to_create:
                    _execute(connection, f"DELETE FROM {spec.name}")
                elif _fetch_table_metadata(connection, "getColumns", spec.name):
                    _execute(connection, f"DROP TABLE {spec.name}")
            for spec in specs:
                if spec in to_create:
                    _execute(
                        connection,
                        *_build_table_ddl(spec, _ignores_trailing_spaces(connection)),
                    )
                columns = _quote_columns(*spec.schema.names)
                staging_query = (
                    f"SELECT {columns} FROM {_staging_table_name(spec.name)}"
                )
                _execute(
                    connection, f"INSERT INTO {spec.name} ({columns}) {staging_query}"
                )
                _execute(connection, f"DROP TABLE {_staging_table_name(spec.name)}")
        return {spec.name: self.count(spark, spec.name) for spec in specs}

    def count(self, spark: SparkSession, table: str) -> int:
        """Count a table's rows, pushing the aggregation down to the database."""
        return int(self._ask(spark, f"SELECT COUNT(*) AS answer FROM {table}"))

    def total(self, spark: SparkSession, table: str, column: str) -> Decimal:
        """Sum a monetary column, pushing the aggregation down to the database."""
        decimal_expr = f"CAST({_quote_columns(column)} AS DECIMAL(31, 2))"
        return self._ask(
            spark, f"SELECT SUM({decimal_expr}) AS answer FROM {table}"
        ) or Decimal(0)

    def declarations(self, spark: SparkSession, table: str) -> dict[str, int]:
        """Count a table's declared ``primary_keys``, ``foreign_keys`` and ``required_columns``.

        Generated columns are not counted.
        """
        with self._transaction(spark) as connection:
            primary_keys = _fetch_table_metadata(
                connection, "getPrimaryKeys", table, "PK_NAME"
            )
            foreign_keys = _fetch_table_metadata(
                connection, "getImportedKeys", table, "FK_NAME"
            )
            flag_fields = "IS_NULLABLE", "IS_GENERATEDCOLUMN"
            column_flags = _fetch_table_metadata(
                connection, "getColumns", table, *flag_fields
            )
        return {
            "primary_keys": len(set(primary_keys)),
            "foreign_keys": len(set(foreign_keys)),
            "required_columns": sum("YES" not in flags for flags in column_flags),
        }

    def _ask(self, spark: SparkSession, query: str) -> object:
        return spark.read.load(format="jdbc", query=query, **self.options()).first()[0]

    def _load(self, table: str, rows: DataFrame, spec: TableSpec | None) -> None:
        """Overwrite a table. NaN and infinity become null, as not all databases support them.

        Each task commits independently, so a task retried after executor loss can insert duplicate
        rows. A row count check detects this and retries the load.
        """
        double_cols = [
            f.name for f in rows.schema if isinstance(f.dataType, DoubleType)
        ]
        sanitized = rows.withColumns(
            {c: when(is_finite(col(c)), col(c)) for c in double_cols}
        )
        writer = sanitized.write.options(
            dbtable=table, numPartitions=self.connections, batchsize=self.batch_size
        )
        if spec and spec.max_length:
            column_defs = (
                f"`{name}` {spec.column_types()[name]}" for name in spec.max_length
            )
            writer = writer.option("createTableColumnTypes", ", ".join(column_defs))
        source_count = rows.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.save(format="jdbc", mode="overwrite", **self.options())
            target_count = self.count(rows.sparkSession, table)
            if target_count == source_count:
                return
            log.warning(
                "%s holds %d rows after %d were sent", table, target_count, source_count
            )
        raise IncompleteLoadError(
            f"{table} holds {target_count} rows after {source_count} were sent"
        )

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        manager = spark._jvm.java.sql.DriverManager
        with closing(
            manager.getConnection(self.url, self.user, self.password)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _rename(self, table: str, name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {table} TO {name}"
        return f"ALTER TABLE {table} RENAME TO {name}"


def _staging_table_name(table: str) -> str:
    return f"{table}_loading"


def _quote_columns(*columns: str) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _execute(connection: JavaObject, *statements: str) -> None:
    with closing(connection.createStatement()) as jdbc_statement:
        for sql in statements:
            jdbc_statement.executeUpdate(sql)


def _fetch_table_metadata(
    connection: JavaObject, method_name: str, table: str, *fields: str
) -> list[tuple]:
    """Call a JDBC ``DatabaseMetaData`` method for a table and return ``fields`` from each row."""
    metadata = connection.getMetaData()
    name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    column_pattern = [None] if method_name == "getColumns" else []
    args = connection.getCatalog(), connection.getSchema(), name, *column_pattern
    with closing(getattr(metadata, method_name)(*args)) as result_set:
        return [
            tuple(map(result_set.getString, fields))
            for _ in iter(result_set.next, False)
        ]


def _ignores_trailing_spaces(connection: JavaObject) -> bool:
    with closing(connection.createStatement()) as jdbc_statement:
        return jdbc_statement.executeQuery(
            "SELECT n FROM (VALUES (1)) AS one (n) WHERE 'a' = 'a '"
        ).next()


def _build_table_ddl(spec: TableSpec, ignores_trailing_spaces: bool) -> list[str]:
    """Build the DDL for a table, using its staging table's types and the constraints in ``spec``.

    If the database ``ignores_trailing_spaces``, IDs that differ only in trailing spaces compare
    equal. To keep them distinct, string keys also include a generated length column.
    """
    keys = {spec.primary_key: "PRIMARY KEY"} | dict.fromkeys(spec.unique, "UNIQUE")
    required = (spec.primary_key, *spec.not_null)
    clauses = [
        f'ALTER COLUMN "{name}" {"SET" if name in required else "DROP"} NOT NULL'
        for name in spec.schema.names
    ]
    for name, constraint_type in keys.items():
        columns = [name]
        if ignores_trailing_spaces and name in spec.max_length:
            columns.append(f"{name}_length")
            generated_clause = f'GENERATED ALWAYS AS (LENGTH("{name}"))'
            clauses.append(
                f'ADD COLUMN "{name}_length" INT {generated_clause} NOT NULL'
            )
        clauses.append(f"ADD {constraint_type} ({_quote_columns(*columns)})")
    for name, parent in spec.foreign_keys.items():
        clauses.append(f'ADD FOREIGN KEY ("{name}") REFERENCES {parent} ("{name}")')
    create_sql = f"CREATE TABLE {spec.name} AS SELECT * FROM {_staging_table_name(spec.name)} WITH NO DATA"
    return [create_sql, *(f"ALTER TABLE {spec.name} {clause}" for clause in clauses)]
