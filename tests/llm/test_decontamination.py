"""Test decontamination against a brute-force sliding-window reference implementation."""

import random
import re

import pytest

from orderlake.llm.decontamination import drop_contaminated, find_contamination
from orderlake.llm.queries import benchmark_overlap
from tests.llm.support import (
    documents,
    read_table_rows,
    generate_words,
    sha256,
    text,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import create_df

QUESTION = generate_words(1, 30)
BENCHMARK_ITEMS = [
    (2, text(QUESTION)),
    (10, text(QUESTION[:12], generate_words(2, 5))),
    (10, text(QUESTION[:12], generate_words(2, 5))),
    (3, "Short, Item!"),
    (4, "?!"),
    (5, None),
    (None, "nameless item"),
]
ROWS = [
    (1, text(generate_words(3, 7), QUESTION[4:25], generate_words(4, 3))),
    (2, "_".join(QUESTION[:10]).replace("a", "A")),
    (3, text(QUESTION[:9], ["x"], QUESTION[10:19])),
    (4, "a SHORT item, a short\u00a0item"),
    (4, "a SHORT item, a short\u00a0item"),
    (4, "the same id, but clean; it ends in short"),
    (5, "item"),
    (6, text(generate_words(5, 60_000), QUESTION)),
    (None, "a nameless item"),
    (7, None),
    (8, ""),
]


def split_words(body):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (body or "").encode().lower()
    )


def brute_force_contamination(rows, items, ngram_size=10):
    ngram_index = {}
    for item_id, body in items:
        words = split_words(body)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    for doc_id, body in rows:
        words = split_words(body)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids)


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 150, "shard_bytes": 100}])
def test_handles_edge_case_rows_across_block_and_shard_sizes(spark, sizes):
    corpus = with_conflicting_columns(
        documents(spark, ROWS), "key overlap item_id n_words"
    )
    report = find_contamination(
        corpus, benchmark(spark, BENCHMARK_ITEMS), **sizes
    ).collect()
    assert sort_rows(row[:4] for row in report) == sort_rows(
        brute_force_contamination(ROWS, BENCHMARK_ITEMS)
    )
    longest = {row.doc_id: row.longest_match for row in report}
    assert (longest[1], longest[2], longest[3]) == ((21, 7, 2, 4), (10, 0, 10, 0), None)
    assert longest[6] == (30, 60_000, 2, 0)

    clean_docs = drop_contaminated(corpus, benchmark(spark, BENCHMARK_ITEMS), **sizes)
    assert clean_docs.columns == corpus.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [3, 4, 5, 7, 8]


def test_small_vocabulary_with_dense_matches(spark):
    rng = random.Random(0)
    rows, items = (
        [(n, text(rng.choices("abc", k=rng.randrange(3, 30)))) for n in range(count)]
        for count in (200, 12)
    )
    report = find_contamination(
        documents(spark, rows), benchmark(spark, items), 6
    ).collect()
    assert sort_rows(row[:4] for row in report) == sort_rows(
        brute_force_contamination(rows, items, 6)
    )
    for row in filter(lambda row: row.hit_words, report):
        length, start, item_id, item_start = row.longest_match
        words = rows[row.doc_id][1].split()
        assert words[start:][:length] == items[item_id][1].split()[item_start:][:length]
        longer_ngrams = [
            text(words[offset:][: length + 1]) for offset in range(len(words) - length)
        ]
        assert length < 6 or not any(
            ngram in item for ngram in longer_ngrams for _, item in items
        )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)


def test_matches_brute_force_on_sample_documents(spark, tables):
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    reference = brute_force_contamination(
        rows, read_table_rows(tables, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            bool(hits),
        )
        for doc_id, num_words, hits, ids in reference
    ]
    assert any(row[-1] for row in expected)
    actual = benchmark_overlap(spark, tables).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
