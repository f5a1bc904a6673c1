"""Choosing one message per order as the topic streams by.

Partitions of a topic advance at their own pace, so a later batch can bring an earlier message. The
state store remembers each order's best message so far, and the stream reports every change to it.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    lit,
    nvl2,
    size,
    struct,
)
from pyspark.sql.types import IntegerType, StringType

from orderlake.functions.times import to_micros
from orderlake.operators.dedup import top_per_group
from orderlake.orders.silver import ARRIVAL_COLUMNS
from orderlake.schemas import make_schema
from orderlake.sources.lake import (
    PartitionedTable,
    format_partition_name,
    partitions_of,
)
from orderlake.streaming.folded import MergeOnReadTable
from orderlake.streaming.runner import MicroBatch, RunConfig, batch_time

# A date's rows are stored in slices by the time of day at which their batch ran. A batch then
# writes no more files than without them, and a correction rewrites a slice instead of a date.
SLICE_LENGTH = timedelta(minutes=15)
_SLICE_COLUMN = "landing"
_FEW_PLACES = 4
_ORDER_STATE = make_schema(
    order_id=StringType(), last=StringType(), batch=IntegerType()
)


def select_winning_messages(
    orders: DataFrame, pick: Callable[[Column], Column], place: Column
) -> DataFrame:
    """A row whenever an order gets a new winner: ``F.min`` picks the first, ``F.max`` the last.

    ``batch_time`` is the time of the current micro-batch and ``first_seen`` that of the batch which
    first brought the order; ``supersedes`` is true where they differ. ``places`` has the ``place``
    at which each of the order's messages would be stored, and so that of any earlier winner.

    Being an aggregation, this reduces an order's copies within each task before the shuffle.
    """
    fields = [
        name for name in orders.columns if name not in (*ARRIVAL_COLUMNS, "order_id")
    ]
    state = (
        orders.withColumn("batch_time", batch_time())
        .groupBy("order_id")
        .agg(
            pick(struct(*ARRIVAL_COLUMNS, "batch_time", *fields)).alias("winner"),
            F.min("batch_time").alias("first_seen"),
            collect_set(place).alias("places"),
        )
    )
    changed = state.filter(col("winner.batch_time") == batch_time())
    winners = changed.select("order_id", "winner.*", "first_seen", "places").drop(
        *ARRIVAL_COLUMNS
    )
    return winners.withColumn("supersedes", col("first_seen") != col("batch_time"))


def slice_path(date: Column) -> Column:
    """The ``place`` at which ``store_winners`` stores a message with this partition date."""
    return format_partition_name(date, _slice_number())


def upsert_winners(
    table: PartitionedTable, winners: DataFrame, batch: MicroBatch, run: RunConfig
) -> None:
    """Keep one row per order in the slices of ``table``, given the winners of a batch.

    New orders are appended without reading the table. Only winners that supersede another, or that
    a failed attempt may have stored, are compared with the slices that may hold them.
    """
    table = replace(
        table,
        schema=make_schema(table.schema, **{_SLICE_COLUMN: IntegerType()}),
        sliced_by=_SLICE_COLUMN,
    )
    place = slice_path(col(table.partition_by))
    winners = winners.withColumns({_SLICE_COLUMN: _slice_number(), "place": place})
    may_be_stored = col("supersedes") | lit(batch.maybe_replayed)
    known = winners.filter(may_be_stored)
    if not known.isEmpty():
        table.upsert(
            known, ["order_id"], _get_candidate_slices(known, batch.number, run)
        )
    if not batch.maybe_replayed:
        table.append(winners.filter(~may_be_stored))


def _get_candidate_slices(winners: DataFrame, number: int, run: RunConfig) -> list[str]:
    """All ``places`` of an ordinary order; of one that keeps changing, just its last and next.

    The place of each winner of such an order is noted beside the checkpoint.
    """

    def latest(notes: DataFrame) -> DataFrame:
        return top_per_group(notes, ["order_id"], [desc("batch")], 1).select(
            *_ORDER_STATE.names
        )

    restless = winners.filter(size("places") > _FEW_PLACES)
    if restless.isEmpty():
        return partitions_of(winners, explode("places"))
    notes = MergeOnReadTable(
        winners.sparkSession, f"{run.checkpoint}/whereabouts", _ORDER_STATE, latest
    )
    notes.add(
        number, restless.withColumns({"last": col("place"), "batch": lit(number)})
    )
    traced = winners.join(notes.read(number - 1), "order_id", "left")
    return partitions_of(
        traced, explode(nvl2("last", array("last", "place"), "places"))
    )


def _slice_number() -> Column:
    time_of_day = col("batch_time") % to_micros(timedelta(days=1))
    return (time_of_day / to_micros(SLICE_LENGTH)).cast("int")
