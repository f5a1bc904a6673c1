"""Pack document pieces into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a segment tree over the
remaining capacities finds the best-fitting open sequence in logarithmic time. Pieces of equal
length are interchangeable, as are sequences with equal free space, so one search places a whole
run of pieces. The full layout can therefore be computed from the length histogram, whose size
depends only on the capacity. Spark ranks each piece within its length and looks up its placement.

The result matches a single best-fit decreasing pass over the whole corpus, avoiding the wasted
space of packing each shard separately.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from orderlake.llm.batches import materialize_and_clean_shuffle


class PlacementRun(NamedTuple):
    """Placement of the pieces of one ``length`` with ranks in [``first_rank``, ``end_rank``).

    Consecutive sequences from ``first_sequence`` receive ``each`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` based on its ``length``.

    Pieces in a sequence are contiguous from offset 0 and total at most ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Duplicate rows are
    placed separately. Raises ``ValueError`` if a length is null or outside [1, ``capacity``].
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(col("length").cast("long"), struct("*").alias("piece"))
    # Number each partition's pieces in length order. A shift per (length, partition) gives the ranks.
    id_cols = {"task": spark_partition_id(), "number": monotonically_increasing_id()}
    rows = materialize_and_clean_shuffle(
        rows.sortWithinPartitions("length").withColumns(id_cols), "pieces"
    )
    groups = rows.groupBy("length", "task")
    groups = groups.agg(F.count("*").alias("count"), F.max("number").alias("last"))
    end_rank = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    groups = materialize_and_clean_shuffle(
        groups.withColumn("shift", end_rank - 1 - col("last")), "lots"
    )

    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(groups.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    layout = pa.Table.from_pylist(
        [run._asdict() for run in best_fit_decreasing(histogram, capacity)],
        pa.schema(dict.fromkeys(PlacementRun._fields, pa.int64())),
    )

    # Full-length pieces form only one group per partition, so Spark can place them without a shuffle.
    is_full = col("length") == capacity
    join_keys = ["length", "task"]
    short_pieces = rows.filter(~is_full).join(groups.hint("merge"), join_keys)
    ranked = short_pieces.union(
        rows.filter(is_full).join(
            materialize_and_clean_shuffle(groups.filter(is_full), "full-lots"),
            join_keys,
        )
    )
    rank = col("number") + col("shift")
    placed = ranked.join(broadcast(spark.createDataFrame(layout)), "length")
    placed = placed.filter((rank >= col("first_rank")) & (rank < col("end_rank")))
    rank_in_run = rank - col("first_rank")
    pieces_per_sequence = col("each")
    return placed.select(
        "piece.*",
        (
            col("first_sequence")
            + call_function("div", rank_in_run, pieces_per_sequence)
        ).alias("sequence_id"),
        (col("first_offset") + rank_in_run % pieces_per_sequence * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Yield the placement runs for a histogram of piece lengths.

    Each length adds at most two ranges of sequences, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the number of runs does not grow with the counts.
    """
    open_sequences = _OpenSequences(capacity)
    open_sequences.add(capacity, range(sum(histogram.values())))
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, sequences = open_sequences.take_tightest(length)
            # A sequence that just received a piece remains the best fit as long as another fits.
            pieces_per_sequence = min(free_space // length, count - num_placed)
            filled = sequences[: (count - num_placed) // pieces_per_sequence]
            yield PlacementRun(
                length,
                num_placed,
                num_placed + pieces_per_sequence * len(filled),
                filled[0],
                pieces_per_sequence,
                capacity - free_space,
            )
            num_placed += pieces_per_sequence * len(filled)
            open_sequences.add(free_space - pieces_per_sequence * length, filled)
            open_sequences.add(free_space, sequences[len(filled) :])


class _OpenSequences:
    """Sequence id ranges grouped by free space, indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._by_room[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequences = self._by_room[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])
