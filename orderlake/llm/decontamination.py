"""Detect and remove benchmark-contaminated training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is broadcast in size-bounded blocks, and each block requires one pass over the corpus.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased. A
window is ``window`` consecutive words of an item; a shorter, non-empty item is a single window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from orderlake.functions.keys import hash_bucket
from orderlake.llm.arrays import coverage_mask, offsets, parent_indices, concat_ranges
from orderlake.llm.batches import (
    to_list_array,
    records,
    materialize_and_clean_shuffle,
    make_text_udf,
    encode_utf8,
)
from orderlake.llm.suffix_array import SENTINEL, SuffixArray
from orderlake.llm.words import ALPHANUMERIC, Words, split_words

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

_OVERLAP_SCHEMA = (
    "struct<n_words: long, hit_words: array<int>, item_ids: array<{0}>,"
    "longest_match: struct<words: long, start: long, item_id: {0}, item_start: long>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report how each document's ``text`` overlaps the ``text`` of the ``benchmark`` items.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_words``, ``hit_words``
    (positions of the words covered by any matching window), the distinct ``item_ids`` of those
    windows, and the ``longest_match`` containing a window. That struct has the match length in
    ``words``, ``start``, ``item_id`` and ``item_start``; it is null for clean documents, and ties
    resolve to the greatest struct. A null text has no words. Items with a null id count towards
    ``hit_words`` but are omitted from ``item_ids``. Other columns are ignored. Neither
    ``block_bytes`` nor ``shard_bytes`` affects the result.
    """
    join_key = struct("doc_id", xxhash64("text").alias("version"))
    block_reports = (
        documents.select(join_key.alias("key"), overlap.alias("overlap"))
        for overlap in _build_overlap_columns(
            benchmark, window, block_bytes, shard_bytes
        )
    )
    report = next(block_reports).select("key", "overlap.*")
    for block_report in block_reports:
        hits = block_report.filter(isnotnull("overlap.longest_match")).dropDuplicates(
            ["key"]
        )
        merged_cols = {
            name: coalesce(array_union(name, f"overlap.{name}"), name)
            for name in ("hit_words", "item_ids")
        }
        merged_cols["longest_match"] = greatest(
            "longest_match", "overlap.longest_match"
        )
        report = (
            report.join(materialize_and_clean_shuffle(hits, "hits"), "key", "left")
            .withColumns(merged_cols)
            .drop("overlap")
        )
    return report.select(
        "key.doc_id",
        "n_words",
        sort_array("hit_words").alias("hit_words"),
        sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
        "longest_match",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns."""
    for block_idx, overlap in enumerate(
        _build_overlap_columns(benchmark, window, block_bytes, shard_bytes)
    ):
        # Materialize between passes so an executor does not hold all blocks at once.
        documents = (
            materialize_and_clean_shuffle(documents, "decontaminated")
            if block_idx
            else documents
        )
        documents = documents.filter(overlap["longest_match"].isNull())
    return documents


@dataclass(frozen=True)
class _Block:
    """Benchmark items sorted by id and encoded as token ids, with a sentinel after each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    item_starts: np.ndarray
    # Length in words of the window starting at each token, or zero if none starts there.
    widths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Block":
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        vocabulary = words.strings().unique()
        tokens = _encode_words(words, vocabulary)
        item_starts = offsets(words.counts + 1)
        token_to_item = parent_indices(words.counts + 1)
        widths = np.minimum(words.counts, window).astype(np.int32)[token_to_item]
        widths[np.arange(len(tokens)) + widths >= item_starts[token_to_item + 1]] = 0
        return cls(
            items["item_id"].combine_chunks(), vocabulary, tokens, item_starts, widths
        )

    def item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.item_starts, positions, "right") - 1


def _build_overlap_columns(
    benchmark: DataFrame, window: int, block_bytes: int, shard_bytes: int
) -> Iterator[Column]:
    """Yield one expression per benchmark block that computes its overlap with ``text``."""
    items = benchmark.select(
        "item_id", encode_utf8(col("text")).alias("text")
    ).distinct()
    total_bytes = items.select(F.sum(F.length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    result_schema = _OVERLAP_SCHEMA.format(
        items.schema["item_id"].dataType.simpleString()
    )
    for block_idx in range(num_blocks):
        block_items = items.filter(
            hash_bucket(lit(num_blocks), "item_id", "text") == block_idx
        )
        block = _Block.of(block_items.orderBy("item_id").toArrow(), window)
        search = partial(
            _search_shard, items.sparkSession.sparkContext.broadcast(vars(block))
        )
        yield make_text_udf(search, result_schema, shard_bytes)(
            encode_utf8(col("text"))
        )


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Encode words as token ids, with a sentinel after each text and for out-of-vocabulary words."""
    token_ids = (
        pc.index_in(words.strings(), vocabulary).fill_null(SENTINEL - 1).to_numpy() + 1
    )
    return np.insert(token_ids, words.bounds[1:], SENTINEL)


def _search_shard(block_fields: Broadcast, texts: pa.Array) -> pa.Array:
    block = _Block(**block_fields.value)
    words = split_words(texts, ALPHANUMERIC)
    suffix_array = SuffixArray(_encode_words(words, block.vocabulary))
    token_to_doc = parent_indices(words.counts + 1)
    doc_starts = offsets(words.counts + 1)

    # For each word in the shard, track the length and block offset of the longest match starting there.
    match_lengths, block_offsets = np.zeros((2, len(token_to_doc)), np.int64)
    items_by_doc = [set() for _ in range(len(texts))]
    for length, starts, low, high in suffix_array.search(block.tokens):
        widths = block.widths[starts]
        full_matches = np.flatnonzero((widths > 0) & (widths <= length))[::-1]
        # Suffixes with the same prefix have the same occurrences, so list those only once.
        starts = starts[full_matches]
        low = low[full_matches]
        high = high[full_matches]
        _, unique_indices, inverse = np.unique(
            low, return_index=True, return_inverse=True
        )
        counts = (high - low)[unique_indices]
        occurrences = suffix_array.order[concat_ranges(low[unique_indices], counts)]
        match_lengths[occurrences], block_offsets[occurrences] = length, np.repeat(
            starts[unique_indices], counts
        )

        is_exact_window = widths[full_matches] == length
        items_by_match = {}
        for match_idx, item_idx in zip(
            unique_indices[inverse[is_exact_window]],
            block.item_at(starts[is_exact_window]),
        ):
            items_by_match.setdefault(match_idx, set()).add(item_idx)
        for match_idx, item_indices in items_by_match.items():
            for doc_idx in set(
                token_to_doc[
                    suffix_array.order[low[match_idx] : high[match_idx]]
                ].tolist()
            ):
                items_by_doc[doc_idx] |= item_indices

    starts = np.flatnonzero(match_lengths)
    hits = np.flatnonzero(
        coverage_mask(starts, starts + match_lengths[starts], len(token_to_doc))
    )
    best_match = np.zeros(len(texts), np.int64)
    np.maximum.at(
        best_match, token_to_doc[starts], match_lengths[starts] << 32 | starts
    )
    is_clean = best_match == 0
    best_match = best_match & 0xFFFFFFFF
    item_idx = block.item_at(block_offsets[best_match])
    longest_match = {
        "words": match_lengths[best_match],
        "start": best_match - doc_starts[:-1],
        "item_id": block.item_ids.take(pa.array(item_idx, mask=is_clean)),
        "item_start": block_offsets[best_match] - block.item_starts[item_idx],
    }
    items_by_match = pa.array(
        [item_idx for item_indices in items_by_doc for item_idx in item_indices],
        pa.int64(),
    )
    hit_counts = np.bincount(token_to_doc[hits], minlength=len(texts))
    return records(
        {
            "n_words": words.counts,
            "hit_words": to_list_array(
                hits - doc_starts[token_to_doc[hits]], hit_counts
            ),
            "item_ids": to_list_array(
                block.item_ids.take(items_by_match), list(map(len, items_by_doc))
            ),
            "longest_match": pc.if_else(is_clean, None, records(longest_match)),
        }
    )
