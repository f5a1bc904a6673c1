"""Deduplicate passages across documents using sharded Aho-Corasick automata.

A single automaton cannot hold the repeated passages of a large corpus, and scanning all text on
every shard would be quadratic. Instead, text is routed to the only shard that can match it:

1. Every window of words has an *anchor*, or minimizer: the minimum hash of its shorter word
   n-grams. Equal windows have equal anchors, so a window whose anchor is in no other document
   cannot be a duplicate.
2. Consecutive windows with the same anchor form an *excerpt*, which is shuffled to that anchor's
   shard.
3. Each shard identifies its repeated passages, compiles them into a word-level automaton, and scans
   all its excerpts with it. Only these exact matches determine what is removed.

Excerpts with a skewed anchor are split across salt buckets (*lanes*). Each bucket is deduplicated
locally, and its first occurrences go to another search round, where each window is its own anchor.
"""

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from orderlake.functions.counts import ceil_div
from orderlake.functions.keys import hash_bucket
from orderlake.llm.arrays import coverage_mask, parent_indices, runs, splitmix64
from orderlake.llm.batches import (
    Columns,
    to_list_array,
    map_text_groups,
    map_texts,
    records,
    materialize_and_clean_shuffle,
    encode_utf8,
)
from orderlake.llm.sifting import split_by_bloom_filter
from orderlake.llm.words import VERBATIM, Words, ngram_hashes, split_words
from orderlake.operators.frames import union_all
from orderlake.operators.skew import lookup

# An automaton scans a state's transitions linearly, so many small ones are faster than a large one.
_SHARD_BYTES = 1 << 18
# Each round leaves about 1% of a window's copies, so even a trillion end up fitting in one shard.
_SALTED_SEARCH_ROUNDS = 5

# A segment (a row of ``stretches``) is document text beginning at word offset ``start``.
# ``version`` distinguishes different texts with the same id.
_SEGMENT_KEYS = ["doc_id", "version", "start"]
_SEGMENT_KEY_SCHEMA = "doc_id long, version long, start long"


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, lane_bytes: int = 1 << 15
) -> DataFrame:
    """Remove from ``text`` every ``window``-word span that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the
    original input, so a passage is kept only in its first document, with all its occurrences there.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, and the ``removed`` ranges of word offsets. Null text is treated as empty. Rows
    with the same id are not deduplicated against each other, and rows with a null id are excluded
    from matching. Other columns are ignored. ``lane_bytes``, the target size of a salt bucket,
    bounds task memory and does not affect the result.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts = documents.select(
        col("doc_id").cast("long"), encode_utf8(col("text")).alias("text")
    )
    texts = texts.withColumn("version", xxhash64("text"))

    stretches = texts.filter(isnotnull("doc_id")).withColumn(
        "start", lit(0).cast("long")
    )
    duplicate_dfs = []
    for bucket_bytes in [lane_bytes] * _SALTED_SEARCH_ROUNDS + [None]:
        anchor_words = window if duplicate_dfs else window // 3 + 1
        result = materialize_and_clean_shuffle(
            _find_repeated_spans(stretches, window, anchor_words, bucket_bytes),
            "repeats",
        )
        duplicate_dfs.append(result.filter(isnull("text")))
        stretches = result.filter(isnotnull("text")).drop("end")
        if stretches.isEmpty():
            break

    spans = union_all(duplicate_dfs).groupBy("doc_id", "version")
    spans = materialize_and_clean_shuffle(
        spans.agg(collect_set(struct("start", "end")).alias("spans")), "spans"
    )
    candidates, unaffected = split_by_bloom_filter(texts, spans, "doc_id")
    candidates = candidates.join(spans.hint("merge"), ["doc_id", "version"], "left")
    deduplicated = map_texts(
        candidates.unionByName(unaffected, allowMissingColumns=True),
        _remove_spans,
        "doc_id long, text binary, n_words long, n_removed long,"
        "removed array<struct<start: long, end: long>>",
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _find_repeated_spans(
    stretches: DataFrame, window: int, anchor_words: int, lane_bytes: int | None
) -> DataFrame:
    """Return confirmed duplicate word spans (null ``text``) and unresolved ones (with ``text``)."""
    anchors = map_texts(
        stretches,
        partial(_find_anchors, window, anchor_words),
        f"{_SEGMENT_KEY_SCHEMA}, anchor long, first_word int, first_byte int, bytes int",
    )
    anchors = materialize_and_clean_shuffle(anchors, "anchors")
    num_buckets = (
        ceil_div(F.sum("bytes"), lane_bytes) if lane_bytes else lit(1).cast("long")
    )
    shared_anchors = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("recurs"), num_buckets.alias("lanes")
    )
    shared_anchors = materialize_and_clean_shuffle(
        shared_anchors.filter("recurs").drop("recurs"), "recurring-anchors"
    )

    candidates = lookup(
        anchors, shared_anchors, ["anchor"], "inner", spread_by="doc_id"
    )
    location = struct("anchor", "lanes", "first_word", "first_byte", "bytes")
    candidates = materialize_and_clean_shuffle(
        candidates.groupBy(*_SEGMENT_KEYS).agg(collect_set(location).alias("places")),
        "places",
    )
    excerpts = map_texts(
        split_by_bloom_filter(stretches, candidates, "doc_id")[0].join(
            candidates.hint("merge"), _SEGMENT_KEYS
        ),
        _extract_excerpts,
        f"{_SEGMENT_KEY_SCHEMA}, anchor long, lanes long, text binary",
    )
    excerpts = excerpts.withColumn("lane", hash_bucket(col("lanes"), *_SEGMENT_KEYS))
    return map_text_groups(
        excerpts.repartition("anchor", "lane").distinct(),
        ["anchor", "lane"],
        partial(_search_shard, window),
        f"{_SEGMENT_KEY_SCHEMA}, end long, text binary",
        _SHARD_BYTES,
    )


def _find_anchors(window: int, anchor_words: int, stretches: pa.RecordBatch) -> Columns:
    """Locate each run of windows with the same anchor within its segment."""
    words = split_words(stretches["text"], VERBATIM)
    min_hashes = ngram_hashes(words.hashes(), anchor_words)
    covered = 1
    ngrams_per_window = window - anchor_words + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    segment_idx, position = words.windows(window)
    first, last = runs(segment_idx, min_hashes[position])
    segment_idx, first, last = (
        segment_idx[first],
        position[first],
        position[last] + window - 1,
    )
    return {name: stretches[name].take(segment_idx) for name in _SEGMENT_KEYS} | {
        "anchor": min_hashes[first].view(np.int64),
        "first_word": first - words.bounds[segment_idx],
        "first_byte": words.starts[first] - words.origins[segment_idx],
        "bytes": words.ends[last] - words.starts[first],
    }


def _extract_excerpts(stretches: pa.RecordBatch) -> Columns:
    segment_idx = stretches["places"].value_parent_indices().to_numpy()
    anchor, num_buckets, first_word, first_byte, num_bytes = (
        stretches["places"].flatten().flatten()
    )
    texts = stretches["text"].to_numpy(zero_copy_only=False)[segment_idx]
    byte_ranges = zip(
        texts, first_byte.to_numpy().tolist(), num_bytes.to_numpy().tolist()
    )
    return {
        "doc_id": stretches["doc_id"].take(segment_idx),
        "version": stretches["version"].take(segment_idx),
        "start": stretches["start"].to_numpy()[segment_idx] + first_word.to_numpy(),
        "anchor": anchor,
        "lanes": num_buckets,
        "text": [text[start : start + length] for text, start, length in byte_ranges],
    }


def _search_shard(window: int, excerpts: pa.RecordBatch) -> Columns:
    """Return runs of duplicate windows, plus runs from salted anchors that need another round."""
    excerpts = excerpts.sort_by("doc_id")
    doc_ids = excerpts["doc_id"].to_numpy()
    words = split_words(excerpts["text"], VERBATIM)
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    passages = _find_candidate_passages(words, word_ids, doc_ids, window)
    starts, ends = _find_later_occurrences(words, word_ids, doc_ids, passages)
    is_duplicate = coverage_mask(starts, ends - window + 1, len(words))

    excerpt_idx, position = words.windows(window)
    first, last = runs(excerpt_idx, is_duplicate[position])
    excerpt_idx = excerpt_idx[first]
    first = position[first]
    end = position[last] + window
    should_emit = is_duplicate[first] | (excerpts["lanes"].to_numpy()[excerpt_idx] > 1)
    excerpt_idx = excerpt_idx[should_emit]
    first = first[should_emit]
    end = end[should_emit]
    offset = excerpts["start"].to_numpy()[excerpt_idx] - words.bounds[excerpt_idx]
    byte_ranges = zip(
        is_duplicate[first].tolist(), words.starts[first], words.ends[end - 1]
    )
    return {
        "doc_id": doc_ids[excerpt_idx],
        "version": excerpts["version"].take(excerpt_idx),
        "start": first + offset,
        "end": end + offset,
        "text": [
            None if confirmed else words.data[a:b] for confirmed, a, b in byte_ranges
        ],
    }


def _find_candidate_passages(
    words: Words, word_ids: np.ndarray, doc_ids: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Find maximal word spans whose window fingerprints match a span in an earlier document."""
    excerpt_idx, position = words.windows(window)
    fingerprints = ngram_hashes(splitmix64(word_ids), window)[position]
    _, first_seen, inverse = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    source_idx = first_seen[inverse]
    is_candidate = doc_ids[excerpt_idx[source_idx]] < doc_ids[excerpt_idx]
    first, last = runs(excerpt_idx, is_candidate, position - position[source_idx])
    first = position[first[is_candidate[first]]]
    last = position[last[is_candidate[last]]]
    return list(zip(first.tolist(), (last + window).tolist()))


def _find_later_occurrences(
    words: Words,
    word_ids: np.ndarray,
    doc_ids: np.ndarray,
    passages: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Find the word span of every passage occurrence outside the first document containing it."""
    if not passages:
        return np.empty(0, int), np.empty(0, int)
    sequence = tuple(word_ids.tolist())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for i, (start, end) in enumerate(passages):
        automaton.add_word(sequence[start:end], i)
    automaton.make_automaton()
    last, passage_idx = np.fromiter(automaton.iter(sequence), (np.int64, 2)).T

    start = last + 1 - np.diff(passages)[passage_idx, 0]
    excerpt_idx = np.searchsorted(words.bounds, start, "right") - 1
    in_bounds = last < words.bounds[excerpt_idx + 1]
    min_doc_ids = np.full(len(passages), doc_ids[-1])
    np.minimum.at(min_doc_ids, passage_idx[in_bounds], doc_ids[excerpt_idx[in_bounds]])
    is_duplicate = in_bounds & (doc_ids[excerpt_idx] > min_doc_ids[passage_idx])
    return start[is_duplicate], last[is_duplicate] + 1


def _remove_spans(documents: pa.RecordBatch) -> Columns:
    """Merge each document's spans and remove them along with their trailing whitespace."""
    words = split_words(documents["text"], VERBATIM)
    base = words.bounds[documents["spans"].value_parent_indices().to_numpy()]
    starts, ends = (
        base + bound.to_numpy() for bound in documents["spans"].flatten().flatten()
    )
    is_removed = coverage_mask(starts, ends, len(words))
    doc_idx = parent_indices(words.counts)
    first, last = (bound[is_removed[bound]] for bound in runs(doc_idx, is_removed))

    texts = documents["text"].to_pylist()
    next_starts = np.append(words.starts, len(words.data))
    offsets_by_row = {}
    for row, start, end in zip(
        doc_idx[first], words.starts[first], next_starts[last + 1]
    ):
        offsets_by_row.setdefault(row, [0]).extend(
            [start - words.origins[row], end - words.origins[row]]
        )
    for row, offsets in offsets_by_row.items():
        texts[row] = b"".join(
            texts[row][a:b] for a, b in zip(offsets[0::2], [*offsets[1::2], None])
        )

    base = words.bounds[doc_idx[first]]
    spans = records({"start": first - base, "end": last + 1 - base})
    return {
        "doc_id": documents["doc_id"],
        "text": texts,
        "n_words": words.counts,
        "n_removed": np.bincount(doc_idx[is_removed], minlength=len(texts)),
        "removed": to_list_array(
            spans, np.bincount(doc_idx[first], minlength=len(texts))
        ),
    }
