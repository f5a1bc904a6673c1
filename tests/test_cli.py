"""End-to-end tests of the CLI commands, chained as an operator would run them."""

import json
import uuid
from decimal import Decimal

import pytest

from orderlake import cli
from orderlake.operators.constraints import ConstraintViolation
from orderlake.schemas import BRONZE, CATALOGUE, CHECKOUT, MESSAGE, SILVER
from orderlake.sources.database import Database
from orderlake.streaming.totals import read_hourly_sales
from tests.support import (
    NOON,
    get_file_mtimes,
    july,
    landed,
    make_message,
    order,
    values,
    write_rows,
    write_tables,
)

JULY_ARGS = "--first 2026-07-01 --last 2026-07-31"
INGEST_COMMAND = "ingest --topic-folder @topic --checkpoint @ingest --drain --bronze"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with ``@`` expanded to ``tmp_path``; return its stdout, parsed if JSON."""
    write_rows(
        tmp_path / "catalogue", CATALOGUE, [("P1", "Mug", "Kitchen", Decimal("15.00"))]
    )

    def run_command(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


def test_checkouts_reach_star_schema_in_full_and_incremental_loads(
    spark, tmp_path, run
):
    write_rows(tmp_path / "checkouts", CHECKOUT, [("a", 7, "P1", 2, NOON)] * 2)
    write_rows(tmp_path / "history", BRONZE, [landed("old", july(1))])
    ingest_command = f"{INGEST_COMMAND} @bronze"
    layer_args = "--bronze @bronze --silver @silver --star @star"

    publish_command = (
        "publish --checkouts @checkouts --catalogue @catalogue --topic-folder @topic"
    )
    assert run(publish_command) == {"delivered": 2}
    run("add-history --history @history --checkpoint @ingest --name archive")
    run(ingest_command)
    assert "C0007" in run("inspect --bronze @bronze")
    assert list(run(f"refresh {layer_args}").values()) == [3, 2, 2, 2, 2, 2]

    assert run("generate --count 5 --topic-folder @topic") == {"delivered": 5}
    run(ingest_command)
    run(f"advance {layer_args} --checkpoint @advance")
    assert spark.read.parquet(str(tmp_path / "star" / "fact_sales")).count() == 7
    run("check --star @star")
    assert "files_after" in run("compact --bronze @bronze --output @compacted")
    with pytest.raises(FileExistsError, match="add them as history"):
        run(f"{INGEST_COMMAND} @compacted")

    with pytest.raises(ValueError, match="a stream writes it"):
        run(f"erase {layer_args} C0007")
    run("erase --bronze @compacted --silver @silver --star @star C0007")
    silver_df = spark.read.parquet(str(tmp_path / "silver"))
    assert ("a", "ERASED") in values(silver_df, "order_id", "customer_id")


def send(tmp_path, offset, payload):
    write_rows(
        tmp_path / "topic" / f"{offset}.parquet",
        MESSAGE,
        [make_message(offset, payload)],
    )


def test_schema_evolution_adds_fields_to_existing_lake(spark, tmp_path, run):
    refresh_command = (
        "refresh --bronze @bronze --silver @silver --star @star --retries 0"
    )
    field_args = "--dimension channel --field coupon"
    for offset, order_id in enumerate(["old", "again"]):
        send(tmp_path, offset, landed(order_id, channel="unseen", coupon="unseen"))
    run(f"{INGEST_COMMAND} @bronze")
    run(refresh_command)
    mtimes_before = get_file_mtimes(tmp_path / "bronze")
    for offset, (channel, coupon) in enumerate(
        [("web", "A"), ("app", None), ("app", 7)], 2
    ):
        send(tmp_path, offset, landed("again", channel=channel, coupon=coupon))
    run(f"{INGEST_COMMAND} @bronze {field_args}")
    send(tmp_path, 5, landed("new", channel="Web"))
    run(f"{INGEST_COMMAND} @bronze {field_args}")
    run("compact --bronze @bronze")

    assert run(f"{refresh_command} {field_args}")["dim_channel"] == 3
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "bronze").items()
    fact_df = spark.read.parquet(str(tmp_path / "star" / "fact_sales"))
    channels_df = spark.read.parquet(str(tmp_path / "star" / "dim_channel"))
    sales = values(
        fact_df.join(channels_df, "channel_key"), "order_id", "channel", "coupon"
    )
    assert sales == [("again", "app", "7"), ("new", "Web", None), ("old", None, None)]
    with pytest.raises(ValueError, match="would lose its columns channel, coupon"):
        run(f"restate --bronze @bronze --silver @silver {JULY_ARGS}")


def test_typed_refresh_preserves_database_constraints_and_views(spark, tmp_path, run):
    write_rows(
        tmp_path / "bronze", BRONZE, [landed("a"), landed("a "), landed("o" * 65)]
    )
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    refresh_command = f"refresh --bronze @bronze --silver @silver --jdbc-url {database.url} --retries 0"
    assert run(refresh_command)["fact_sales"] == 3
    assert run(f"{refresh_command} --typed @refused")["fact_sales"] == 2
    with database._transaction(spark) as connection:
        connection.createStatement().executeUpdate(
            "CREATE VIEW sold AS SELECT * FROM fact_sales"
        )
    assert (
        run(f"{refresh_command} --typed @refused")["fact_sales"]
        == database.count(spark, "sold")
        == 2
    )
    assert list(database.declarations(spark, "fact_sales").values()) == [1, 3, 4]
    assert values(spark.read.parquet(str(tmp_path / "refused")), "outcome") == [
        ("too_long",)
    ]


def test_silver_is_rebuilt_merged_and_restated(spark, tmp_path, run):
    write_rows(tmp_path / "first", BRONZE, [landed("a", july(1)), landed(None)])
    write_rows(tmp_path / "second", BRONZE, [landed("b", july(2))])
    assert run("silver --bronze @first --silver @silver") == {"bronze": 2, "silver": 1}
    assert run("quarantine --bronze @first --output @rejects") == {"rows": 1}
    assert run("merge --bronze @second --silver @silver") == {"changed": 1}
    run(
        "restate --bronze @second --silver @silver --first 2026-07-01 --last 2026-07-01"
    )
    assert values(spark.read.parquet(str(tmp_path / "silver")), "order_id") == [("b",)]


def test_silver_loads_into_star_schema_in_each_load_mode(tmp_path, run):
    write_rows(tmp_path / "silver", SILVER, [order("a"), order("b", total_amount=None)])
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    assert run(f"gold --silver @silver --jdbc-url {jdbc_url}")["fact_sales"] == 2
    assert (
        run("gated-load --silver @silver --quarantine @refused --star @typed")[
            "fact_sales"
        ]
        == 1
    )
    assert run("upsert --silver @silver --star @upserted") == {"changed": 2}
    run("load-version --silver @silver --star @versions --name first")
    assert list((tmp_path / "versions" / "published").glob("*-first"))


def test_reprocessed_dead_letter_is_included_in_hourly_sales(spark, tmp_path, run):
    write_rows(
        tmp_path / "topic" / "0.parquet",
        MESSAGE,
        [make_message(0, landed("a", quantity="2"))],
    )
    drain_args = "--topic-folder @topic --drain"
    run(f"stream dead-letters {drain_args} --checkpoint @routing --output @routed")
    assert run("salvage --routed @routed --topic-folder @topic") == {"delivered": 1}
    run(f"stream dead-letters {drain_args} --checkpoint @routing --output @routed")
    assert run("salvage --routed @routed --topic-folder @topic") == {"delivered": 0}
    run(
        f"hourly-sales {drain_args} --checkpoint @summing --catalogue @catalogue --output @sales"
    )
    sales_df = read_hourly_sales(spark, str(tmp_path / "sales"))
    assert values(sales_df) == [(NOON, "Kitchen", 1, 2, Decimal("10.00"))]


def test_reports_and_checks_read_star_schema_written_by_pipeline(spark, tmp_path, run):
    rows = [order("a", total_amount=1.005), order("b", total_amount=float("nan"))]
    write_rows(tmp_path / "silver", SILVER, rows)
    run("gold --silver @silver --star @star")
    assert run("report calendar_rollup --star @star --output @rollup") == {"rows": 4}
    rollup_df = spark.read.parquet(str(tmp_path / "rollup"))
    assert values(rollup_df, "orders", "revenue") == [(2, Decimal("1.01"))] * 4
    assert "|equal |2 " in run("report reconcile --silver @silver --star @star")
    assert run("export --star @star --catalogue @catalogue --output @wide") == {
        "rows": 2
    }
    assert run(f"snapshot --star @star --output @months {JULY_ARGS}") == {"rows": 1}
    assert run("repair --star @star --output @repaired")["fact_sales"] == 2
    with pytest.raises(FileExistsError):
        run("repair --star @star --output @star")
    with pytest.raises(SystemExit, match="needs --catalogue"):
        run("report best_sellers --star @star")
    with pytest.raises(ConstraintViolation, match="total_amount fails check_bounds"):
        run("check --star @star")


def test_query_result_is_printed_or_written(tmp_path, run):
    write_tables(tmp_path / "tables", silver_orders=[order("a", total_amount=99.0)])
    assert "mismatch" in run("query audit_order_totals --tables @tables")
    assert run("query audit_order_totals --tables @tables --output @report") == {
        "rows": 1
    }
    with pytest.raises(SystemExit):
        run("query no_such_query --tables @tables")
