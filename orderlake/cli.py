"""Run the order lake's jobs from a shell or a scheduler."""

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas, scratch
from orderlake.operators.constraints import enforce
from orderlake.operators.inspection import observe_row_count, preview_layer
from orderlake.orders.added_fields import AddedFields
from orderlake.orders.checkout import demo_catalogue, generate_checkouts
from orderlake.orders.silver import ARRIVAL_COLUMNS
from orderlake.orders.star import SPECS, StarSchema
from orderlake.plans.loads.gold import rebuild_gold
from orderlake.plans.loads.publishing import publish_checkouts
from orderlake.plans.loads.refresh import Retry, refresh, refresh_typed, replay
from orderlake.plans.loads.silver import rebuild_silver
from orderlake.plans.loads.snapshots import rebuild_snapshot
from orderlake.plans.loads.typed import gated_load
from orderlake.plans.loads.versioned import load_version
from orderlake.plans.maintenance.compaction import (
    TARGET_FILE_BYTES,
    compact_new_files,
    compact_layer,
)
from orderlake.plans.maintenance.erasure import erase
from orderlake.plans.maintenance.incremental import start_incremental_load
from orderlake.plans.maintenance.salvage import republish
from orderlake.plans.maintenance.silver import backfill_dates, merge_bronze
from orderlake.plans.maintenance.star import repair_star, upsert_sales
from orderlake.plans.quality.bronze import quarantine_rejects
from orderlake.plans.reports.sales import export_sales
from orderlake.queries import find_queries, find_reports, get_required_params
from orderlake.session import build_session, object_store_settings
from orderlake.sources import files
from orderlake.sources.database import Database
from orderlake.sources.lake import PartitionedTable, scan_layer, silver_table
from orderlake.sources.landed import LandedLayer
from orderlake.sources.stars import (
    CatalogStar,
    DatabaseStar,
    ParquetStar,
    StarTarget,
    VersionedStar,
)
from orderlake.sources.topic import ORDER_TOPIC, ParquetTopic, KafkaTopic, Topic
from orderlake.streaming import (
    alerts,
    dead_letters,
    ingest,
    layers,
    monitor,
    sessions,
    totals,
)
from orderlake.streaming.runner import DEFAULT_TRIGGER_INTERVAL, RunConfig

PASSWORD_ENV_VAR = "ORDERLAKE_JDBC_PASSWORD"

# Streaming jobs that only require a topic, an output path and a checkpoint.
_STREAMS = {
    "silver": layers.maintain_silver,
    "star": layers.maintain_star,
    "customer-totals": totals.maintain_customer_totals,
    "sessions": sessions.maintain_sessions,
    "velocity": alerts.watch_order_velocity,
    "double-submits": alerts.watch_double_submits,
    "feed-health": monitor.monitor_feed,
    "dead-letters": dead_letters.route_messages,
}

# Schemas of the report input tables, keyed by report parameter name.
_REPORT_TABLES = {
    "checkouts": schemas.CHECKOUT,
    "catalogue": schemas.CATALOGUE,
    "messages": schemas.MESSAGE,
    "bronze": schemas.BRONZE,
    "silver": schemas.SILVER,
}
_REPORTS = find_reports([*_REPORT_TABLES, "star", "cutoff"])

Option = Callable[[ArgumentParser], object]
Command = Callable[[SparkSession, Namespace], object]

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print its counts as JSON, show its DataFrame or await its stream."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    s3_config = object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
    spark = build_session(
        f"orderlake {args.command}", args.master, s3_config | dict(args.conf)
    )
    with scratch.temporary(spark):
        result = _COMMANDS[args.command][0](spark, args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show(truncate=False)
        elif result is not None:
            print(json.dumps(result))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--s3-endpoint", help="address of an S3-compatible store for s3a:// paths"
    )
    _key_value_option("--conf", "a Spark setting")(parser)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for add_option in options:
            add_option(subparser)
    return parser


def _register_command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


def _option(*flags: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def _path_option(flag: str, help_text: str | None = None) -> Option:
    return _option(flag, required=True, metavar="PATH", help=help_text)


def _key_value_option(flag: str, help_text: str) -> Option:
    def parse_pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return _option(
        flag,
        type=parse_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_topic_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--topic-folder", metavar="PATH", help="a folder in place of Kafka"
    )
    parser.add_argument("--topic", default=ORDER_TOPIC)
    parser.add_argument(
        "--files-per-batch", type=int, help="limit for a topic folder's batches"
    )
    _key_value_option("--kafka-option", "an option of the Kafka connector")(parser)


def _build_topic(args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.kafka_option))
    return ParquetTopic(args.topic_folder, args.topic, args.files_per_batch)


def _add_stream_options(parser: ArgumentParser) -> None:
    _add_topic_options(parser)
    _path_option("--checkpoint", "the stream's own folder, outside its output")(parser)
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", default=DEFAULT_TRIGGER_INTERVAL, help="batch interval (%(default)s)"
    )
    trigger_group.add_argument(
        "--drain", action="store_true", help="stop when the input is used up"
    )


def _build_run_config(args: Namespace) -> RunConfig:
    return RunConfig(args.checkpoint, None if args.drain else args.every)


def _add_target_options(parser: ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--star", metavar="PATH", help="folder of the four tables"
    )
    target_group.add_argument(
        "--jdbc-url", help=f"a database; its password is ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-driver", metavar="CLASS")
    parser.add_argument("--jdbc-connections", type=int, default=Database.connections)
    parser.add_argument(
        "--catalog-database", default="warehouse", help="holds a typed --star"
    )


def _build_database(args: Namespace) -> Database:
    password = os.environ.get(PASSWORD_ENV_VAR)
    return Database(
        args.jdbc_url, args.jdbc_user, password, args.jdbc_driver, args.jdbc_connections
    )


def _build_target(spark: SparkSession, args: Namespace) -> StarTarget:
    if not args.star:
        return DatabaseStar(_build_database(args))
    return ParquetStar(spark, args.star, added=_parse_added_fields(args))


def _build_typed_target(spark: SparkSession, args: Namespace) -> StarTarget:
    if not args.star:
        return DatabaseStar(_build_database(args), typed=True)
    target = CatalogStar(spark, args.catalog_database, args.star)
    target.create_tables()
    return target


def _add_field_options(parser: ArgumentParser) -> None:
    for flag, destination in ("--dimension", "a dimension of its own"), (
        "--field",
        "the fact",
    ):
        help_text = f"an added text field that is kept in {destination}"
        parser.add_argument(
            flag, action="append", default=[], metavar="NAME", help=help_text
        )


def _parse_added_fields(args: Namespace) -> AddedFields:
    return AddedFields(tuple(args.dimension), tuple(args.field))


def _add_date_range_options(parser: ArgumentParser) -> None:
    for flag in ("--first", "--last"):
        parser.add_argument(
            flag, type=date.fromisoformat, required=True, metavar="DATE"
        )


def _read_star(spark: SparkSession, path: str) -> StarSchema:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no star in {path}")
    return ParquetStar(spark, path).read()


def _return_or_write(df: DataFrame, path: str | None) -> DataFrame | dict[str, int]:
    if not path:
        return df
    df, get_row_count = observe_row_count(df)
    df.write.parquet(path)
    return {"rows": get_row_count()}


_OUTPUT_OPTION = _option(
    "--output", metavar="PATH", help="a new folder for the whole result"
)
_BRONZE = _path_option("--bronze")
_SILVER = _path_option("--silver")
_CATALOGUE = _path_option("--catalogue")
_OUTPUT = _path_option("--output")
_STAR = _path_option("--star")
_NAME = _option("--name", required=True)


@_register_command(
    "publish", _path_option("--checkouts"), _CATALOGUE, _add_topic_options
)
def _publish(spark, args):
    """Price checkouts and publish them as order messages."""
    checkouts_df = scan_layer(spark, args.checkouts, schemas.CHECKOUT)
    catalogue_df = scan_layer(spark, args.catalogue, schemas.CATALOGUE)
    return {
        "delivered": publish_checkouts(checkouts_df, catalogue_df, _build_topic(args))
    }


@_register_command(
    "generate",
    _option("--catalogue", metavar="PATH", help="a few invented products if left out"),
    _option("--count", type=int, default=100),
    _add_topic_options,
)
def _generate(spark, args):
    """Publish synthetic orders with timestamps starting at the current time."""
    path = args.catalogue
    catalogue_df = (
        scan_layer(spark, path, schemas.CATALOGUE) if path else demo_catalogue(spark)
    )
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    checkouts_df = generate_checkouts(catalogue_df, args.count, now)
    return {
        "delivered": publish_checkouts(checkouts_df, catalogue_df, _build_topic(args))
    }


@_register_command("ingest", _add_stream_options, _BRONZE, _add_field_options)
def _ingest(spark, args):
    """Ingest the topic into the bronze layer."""
    return ingest.land_orders(
        spark,
        _build_topic(args),
        args.bronze,
        _build_run_config(args),
        _parse_added_fields(args),
    )


@_register_command(
    "add-history", _path_option("--history"), _path_option("--checkpoint"), _NAME
)
def _backfill_history(spark, args):
    """Backfill historical bronze rows through this checkpoint's ingest stream, once per name."""
    ingest.backfill_history(
        ingest.read_bronze(spark, args.history), args.checkpoint, args.name
    )


@_register_command("inspect", _BRONZE)
def _inspect(spark, args):
    """Show five rows of bronze and its row count."""
    return preview_layer(ingest.read_bronze(spark, args.bronze))


@_register_command("silver", _BRONZE, _SILVER, _add_field_options)
def _rebuild_silver(spark, args):
    """Rebuild silver from all of bronze."""
    return rebuild_silver(spark, args.bronze, args.silver, _parse_added_fields(args))


@_register_command("gold", _SILVER, _add_target_options, _add_field_options)
def _rebuild_gold(spark, args):
    """Rebuild the star schema from silver."""
    return rebuild_gold(
        spark, args.silver, _build_target(spark, args), _parse_added_fields(args)
    )


@_register_command(
    "refresh",
    _BRONZE,
    _SILVER,
    _add_target_options,
    _add_field_options,
    _option(
        "--typed",
        metavar="QUARANTINE",
        help="keep the declared tables, as gated-load does",
    ),
    _option("--retries", type=int, default=Retry.times),
    _option(
        "--retry-delay", type=float, default=Retry.delay_seconds, metavar="SECONDS"
    ),
)
def _refresh(spark, args):
    """Rebuild silver and then the star schema. Intended to run hourly."""
    paths = (args.bronze, args.silver)
    retry = Retry(args.retries, args.retry_delay)
    if not args.typed:
        return refresh(
            spark, *paths, _build_target(spark, args), retry, _parse_added_fields(args)
        )
    if _parse_added_fields(args).names:
        raise SystemExit("the declared tables have no place for added fields")
    return refresh_typed(
        spark, *paths, _build_typed_target(spark, args), args.typed, retry
    )


@_register_command(
    "advance",
    _BRONZE,
    _SILVER,
    _STAR,
    _path_option("--checkpoint", "remembers what was taken"),
)
def _load_incremental(spark, args):
    """Incrementally load bronze rows added since the last run into silver and the star schema."""
    silver = silver_table(spark, args.silver)
    star = ParquetStar(spark, args.star)
    return start_incremental_load(args.bronze, silver, star, RunConfig(args.checkpoint))


@_register_command(
    "replay",
    _add_topic_options,
    _path_option("--lake"),
    _add_target_options,
    _add_field_options,
)
def _replay(spark, args):
    """Replay the topic into the star schema, storing bronze and silver in the lake directory."""
    return replay(
        spark,
        _build_topic(args),
        args.lake,
        _build_target(spark, args),
        _parse_added_fields(args),
    )


@_register_command(
    "gated-load", _SILVER, _path_option("--quarantine"), _add_target_options
)
def _load_validated(spark, args):
    """Load a typed star schema, quarantining orders that violate any constraint."""
    silver_df = scan_layer(spark, args.silver, schemas.SILVER)
    return gated_load(silver_df, _build_typed_target(spark, args), args.quarantine)


@_register_command("load-version", _SILVER, _STAR, _NAME)
def _load_version(spark, args):
    """Run or resume a named load that publishes all four tables atomically."""
    silver_df = scan_layer(spark, args.silver, schemas.SILVER)
    load_version(silver_df, VersionedStar(spark, args.star), args.name)


@_register_command("check", _STAR)
def _check(spark, args):
    """Fail if a stored star schema violates any declared constraint."""
    enforce(_read_star(spark, args.star), SPECS)


@_register_command("repair", _STAR, _OUTPUT)
def _repair(spark, args):
    """Repair a star schema corrupted by retried loads, writing the result to a new directory."""
    if files.exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already")
    return repair_star(_read_star(spark, args.star), ParquetStar(spark, args.output))


@_register_command("export", _STAR, _CATALOGUE, _OUTPUT)
def _export(spark, args):
    """Overwrite the denormalized table of all sales used by reporting tools."""
    catalogue_df = scan_layer(spark, args.catalogue, schemas.CATALOGUE)
    return {
        "rows": export_sales(
            _read_star(spark, args.star), catalogue_df, args.output
        ).count()
    }


@_register_command("snapshot", _STAR, _OUTPUT, _add_date_range_options)
def _snapshot(spark, args):
    """Overwrite the snapshot table with one row per customer per month in a date range."""
    star = _read_star(spark, args.star)
    return {"rows": rebuild_snapshot(star, args.output, args.first, args.last).count()}


@_register_command("quarantine", _BRONZE, _OUTPUT)
def _quarantine(spark, args):
    """Overwrite the quarantine table with the bronze rows that fail validation."""
    return {
        "rows": quarantine_rejects(ingest.read_bronze(spark, args.bronze), args.output)
    }


@_register_command("merge", _BRONZE, _SILVER)
def _merge(spark, args):
    """Merge bronze rows into the existing silver table."""
    changes_df = merge_bronze(
        silver_table(spark, args.silver), ingest.read_bronze(spark, args.bronze)
    )
    return {"changed": changes_df.count()}


@_register_command("restate", _BRONZE, _SILVER, _add_date_range_options)
def _restate(spark, args):
    """Backfill or restate a range of silver date partitions from bronze."""
    bronze_df = ingest.read_bronze(spark, args.bronze)
    backfill_dates(silver_table(spark, args.silver), bronze_df, args.first, args.last)


@_register_command("upsert", _SILVER, _STAR)
def _upsert(spark, args):
    """Upsert silver orders into a stored star schema."""
    silver_df = scan_layer(spark, args.silver, schemas.SILVER)
    return {"changed": upsert_sales(ParquetStar(spark, args.star), silver_df).count()}


@_register_command(
    "compact",
    _BRONZE,
    _option(
        "--output", metavar="PATH", help="a new folder for a copy that no stream writes"
    ),
    _option("--file-bytes", type=int, default=TARGET_FILE_BYTES),
)
def _compact(spark, args):
    """Compact small bronze files without stopping the ingest stream."""
    layout = "order_date", args.file_bytes
    if args.output:
        return compact_layer(spark, args.bronze, args.output, schemas.BRONZE, *layout)
    return compact_new_files(LandedLayer(spark, args.bronze, schemas.BRONZE), *layout)


@_register_command(
    "erase",
    _BRONZE,
    _SILVER,
    _STAR,
    _add_field_options,
    _option("customer_id", nargs="+"),
)
def _erase(spark, args):
    """Erase customer ids from bronze, silver and the star schema, keeping the sales records."""
    bronze, silver = (
        PartitionedTable(
            spark, path, _parse_added_fields(args).widen(schema), "order_date"
        )
        for path, schema in (
            (args.bronze, schemas.BRONZE),
            (args.silver, schemas.SILVER),
        )
    )
    erase(bronze, silver, _build_target(spark, args), args.customer_id)


@_register_command(
    "stream", _option("job", choices=list(_STREAMS)), _add_stream_options, _OUTPUT
)
def _stream(spark, args):
    """Run a streaming job that updates a table from the topic."""
    return _STREAMS[args.job](
        spark, _build_topic(args), args.output, _build_run_config(args)
    )


@_register_command("hourly-sales", _add_stream_options, _CATALOGUE, _OUTPUT)
def _hourly_sales(spark, args):
    """Run a streaming aggregation of hourly sales by category from the topic."""
    catalogue_df = scan_layer(spark, args.catalogue, schemas.CATALOGUE)
    return totals.maintain_hourly_sales(
        spark, _build_topic(args), args.output, _build_run_config(args), catalogue_df
    )


@_register_command(
    "salvage",
    _path_option("--routed", "output of the dead-letters stream"),
    _add_topic_options,
)
def _recover_dead_letters(spark, args):
    """Republish recoverable dead letters as well-formed order messages."""
    dead_letters_df = dead_letters.read_dead_letters(spark, args.routed)
    accepted_df = dead_letters.read_accepted(spark, args.routed, keep=ARRIVAL_COLUMNS)
    return {"delivered": republish(dead_letters_df, accepted_df, _build_topic(args))}


@_register_command(
    "query",
    _option(
        "name",
        choices=sorted(find_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    ),
    _path_option("--tables", "folder that holds the tables as <name>.parquet"),
    _OUTPUT_OPTION,
)
def _query(spark, args):
    """Run a query on a directory of tables."""
    return _return_or_write(find_queries()[args.name](spark, args.tables), args.output)


@_register_command(
    "report",
    _option(
        "name", choices=sorted(_REPORTS), metavar="NAME", help="one of %(choices)s"
    ),
    *(_option(f"--{name}", metavar="PATH") for name in (*_REPORT_TABLES, "star")),
    _option(
        "--cutoff",
        type=date.fromisoformat,
        metavar="DATE",
        help="first date to predict",
    ),
    _OUTPUT_OPTION,
)
def _report(spark, args):
    """Run an audit, report or model on the data lake layers."""
    report = _REPORTS[args.name]
    inputs = {name: getattr(args, name) for name in get_required_params(report)}
    for name, value in inputs.items():
        if value is None:
            raise SystemExit(f"{args.name} needs --{name}")
        if name in _REPORT_TABLES:
            inputs[name] = scan_layer(spark, value, _REPORT_TABLES[name])
        elif name == "star":
            inputs[name] = _read_star(spark, value)
    return _return_or_write(report(**inputs), args.output)
