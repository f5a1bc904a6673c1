"""Tests that in-place updates rewrite only affected data and recover from failure at any point."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnotnull, monotonically_increasing_id

from orderlake import scratch
from orderlake.orders.star import FACT_TABLE, denormalize_facts
from orderlake.plans.maintenance import compaction
from orderlake.plans.maintenance.silver import backfill_dates, merge_bronze
from orderlake.plans.maintenance.star import upsert_dim_customer
from orderlake.schemas import BRONZE, SILVER
from orderlake.sources.lake import (
    PartitionedTable,
    overwrite_layer,
    scan_layer,
    silver_table,
)
from orderlake.sources.tables import read_table, read_warehouse
from tests.faults import run_with_injected_failures
from tests.support import (
    get_file_mtimes,
    get_partition_file_mtimes,
    create_df,
    july,
    landed,
    order,
    settings,
    values,
    write_rows,
)


def create_silver_table(spark, path, *rows):
    overwrite_layer(create_df(spark, SILVER, rows), str(path), "order_date")
    return silver_table(spark, str(path))


def test_merge_moves_rows_between_partitions_and_preserves_unaffected_files(
    spark, tmp_path
):
    silver = create_silver_table(
        spark,
        tmp_path,
        order("kept", july(1)),
        order("moved", july(5)),
        order("undated", None),
        order("neighbour", None),
    )
    unaffected_mtimes = get_partition_file_mtimes(tmp_path, date(2026, 7, 1))
    incoming_rows = [
        landed(order_id, july(2)) for order_id in ("kept", "moved", "undated", "new")
    ]
    bronze_df = create_df(
        spark, BRONZE, [*incoming_rows, landed("neighbour", july(2), quantity=0)]
    )

    assert (
        run_with_injected_failures(lambda: merge_bronze(silver, bronze_df), silver.path)
        >= 2
    )

    assert values(spark.read.parquet(silver.path), "order_id", "order_ts") == [
        ("kept", july(1)),
        ("moved", july(2)),
        ("neighbour", None),
        ("new", july(2)),
        ("undated", july(2)),
    ]
    assert get_partition_file_mtimes(tmp_path, date(2026, 7, 1)) == unaffected_mtimes
    assert not get_partition_file_mtimes(tmp_path, date(2026, 7, 5))
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 5
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        merge_bronze(silver, bronze_df).isEmpty()
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_recovers_partition_lost_during_interrupted_overwrite(spark, tmp_path):
    silver = create_silver_table(
        spark, tmp_path, order("changed", july(1)), order("bystander", july(1))
    )
    bronze_df = create_df(spark, BRONZE, [landed("changed", july(1, 8))])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "recover", lambda table: None)
        merge_bronze(silver, bronze_df)
    # An overwrite removes a partition's old files before it moves the new ones in.
    for name in get_file_mtimes(tmp_path):
        Path(tmp_path, name).unlink()

    merge_bronze(silver, bronze_df)
    restored_rows = values(silver.read(), "order_id", "order_ts")
    assert restored_rows == [("bystander", july(1)), ("changed", july(1, 8))]


def test_merge_does_not_publish_uncommitted_files_from_aborted_merge(spark, tmp_path):
    silver = create_silver_table(spark, tmp_path, order("old", july(1)))
    task_output_dir = tmp_path / "_temporary" / "0" / "task_202607020000_0001_m_000000"
    write_rows(
        task_output_dir / "order_date=2026-07-02" / "part-0.parquet",
        SILVER,
        [order("new")],
    )
    merge_bronze(silver, create_df(spark, BRONZE, [landed("new", july(2))]))
    assert values(silver.read(), "order_id") == [("new",), ("old",)]


def test_backfill_rewrites_only_partitions_in_date_range(spark, tmp_path):
    silver = create_silver_table(
        spark,
        tmp_path,
        order("outside", july(1)),
        order("undated", None),
        order("stale", july(3)),
    )
    unaffected_mtimes = get_partition_file_mtimes(
        tmp_path, date(2026, 7, 1)
    ), get_partition_file_mtimes(tmp_path, None)
    incoming_rows = [
        landed(order_id, july(4))
        for order_id in ("outside", "undated", "early", "fresh")
    ]
    bronze_df = create_df(
        spark,
        BRONZE,
        [*incoming_rows, landed("early", july(2)), landed("after", july(5))],
    )

    def run_backfill():
        backfill_dates(silver, bronze_df, date(2026, 7, 3), date(2026, 7, 4))

    run_with_injected_failures(run_backfill, silver.path)
    run_backfill()
    actual = values(silver.read(), "order_id", "order_ts")
    assert actual == [("fresh", july(4)), ("outside", july(1)), ("undated", None)]
    assert (
        get_partition_file_mtimes(tmp_path, date(2026, 7, 1)),
        get_partition_file_mtimes(tmp_path, None),
    ) == unaffected_mtimes
    with pytest.raises(ValueError, match="before it begins"):
        backfill_dates(silver, bronze_df, date(2026, 7, 4), date(2026, 7, 3))


@pytest.fixture
def fragmented(spark, tmp_path):
    """Write a bronze layer with large, small and null date partitions of six files each."""
    rows = [landed(f"{n * 0x9E3779B97F4A7C15:x}", july(1)) for n in range(12_000)]
    rows += [landed("repeated", july(2)), {}] * 12
    bronze_df = create_df(spark, BRONZE, rows).repartition(
        6, monotonically_increasing_id()
    )
    bronze_df.write.partitionBy("order_date").parquet(str(tmp_path / "bronze"))
    return str(tmp_path / "bronze")


def test_compaction_merges_small_files_and_splits_large_partitions(
    spark, tmp_path, fragmented
):
    mtimes_before = get_file_mtimes(fragmented)
    target_path = str(tmp_path / "compacted")
    report_df = compaction.compact_layer(
        spark, fragmented, target_path, BRONZE, "order_date", 100_000
    )

    assert get_file_mtimes(fragmented) == mtimes_before
    compacted_df, original_df = (
        scan_layer(spark, path, BRONZE) for path in (target_path, fragmented)
    )
    assert values(compacted_df) == values(original_df)
    expected_stats = [
        (date(2026, 7, 1), 12_000, 3),
        (date(2026, 7, 2), 12, 1),
        (None, 12, 1),
    ]
    assert values(report_df) == [
        (day, row_count, len(get_partition_file_mtimes(fragmented, day)), files_after)
        for day, row_count, files_after in expected_stats
    ]
    assert [
        len(get_partition_file_mtimes(target_path, day)) for day, *_ in expected_stats
    ] == [3, 1, 1]
    assert (
        max(
            Path(target_path, name).stat().st_size
            for name in get_file_mtimes(target_path)
        )
        < 100_000
    )


def test_compaction_fails_when_rows_are_lost(spark, tmp_path, fragmented, monkeypatch):
    def lossy_scan(spark, path, schema):
        df = scan_layer(spark, path, schema)
        return df if path == fragmented else df.filter(isnotnull("order_id"))

    monkeypatch.setattr(compaction, "scan_layer", lossy_scan)
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.compact_layer(
            spark, fragmented, str(tmp_path / "new"), BRONZE, "order_date"
        )


def test_fact_table_hot_keys_are_detected_once_for_all_dimensions(
    spark, tables, monkeypatch
):
    labels = []
    original_new_folder = scratch.new_folder
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda session, label: labels.append(label)
        or original_new_folder(session, label),
    )
    star = read_warehouse(spark, tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        denormalize_facts(star[FACT_TABLE], star)
    assert labels == ["hot-groups"]
