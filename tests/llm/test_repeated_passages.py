"""Test substring deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from orderlake.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    NO_BROADCAST_CONF,
    SMALL_ARROW_BATCH_CONF,
    documents,
    generate_words,
    text,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import settings


def brute_force_passage_dedup(rows, window):
    tokenized_docs = [(doc_id, (body or "").encode().split()) for doc_id, body in rows]
    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for pos in range(len(words) - window + 1 if doc_id is not None else 0):
            passage = tuple(words[pos : pos + window])
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for pos in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[tuple(words[pos : pos + window])] < doc_id:
                removed_positions.update(range(pos, pos + window))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(removed_positions), sorted(
            removed_positions
        )


def assert_matches_brute_force(spark, rows, window, **options):
    corpus = with_conflicting_columns(
        documents(spark, rows), "version start anchor spans n_words"
    )
    actual = [
        (
            row.doc_id,
            row.text.encode().split(),
            row.n_words,
            row.n_removed,
            [pos for span in row.removed for pos in range(*span)],
        )
        for row in remove_repeated_passages(corpus, window, **options).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_passage_dedup(rows, window))


def test_matches_brute_force_on_edge_cases(spark):
    passage = generate_words(1, 70)
    long_passage = generate_words(2, 30_000)
    rows = [
        (5, text(generate_words(3, 20), passage, generate_words(4, 9), passage)),
        (6, text(passage[:49], ["x"], passage[20:])),
        (7, "\t\r\n".join(passage[3:53]) + "\u00a0joined"),
        (8, text(generate_words(5, 60), passage).replace(" ", " \n")),
        (8, text(generate_words(5, 60), generate_words(6, 70))),
        (9, text(passage)),
        (9, text(passage)),
        (-4, text(long_passage)),
        (10, text(long_passage[:20_000], ["changed"], long_passage[20_001:])),
        (11, text(["same"] * 300)),
        (12, text(["same"] * 50, ["Same"])),
        (None, text(passage, generate_words(7, 60))),
        (13, text(generate_words(7, 60))),
        (14, None),
        (15, ""),
        (16, " \n "),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(("window", "lane_bytes"), [(2, 1 << 18), (6, 300), (13, 200)])
def test_small_vocabulary_with_high_frequency_anchors(spark, window, lane_bytes):
    rng = random.Random(window)
    rows = [(n, text(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    with settings(spark, NO_BROADCAST_CONF | SMALL_ARROW_BATCH_CONF):
        assert_matches_brute_force(spark, rows, window, lane_bytes=lane_bytes)


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark):
    passage = generate_words(0, 60)
    rows = [
        (n, text(generate_words(n, n % 40), passage, generate_words(-n - 999, 30)))
        for n in range(1, 400)
    ]
    assert_matches_brute_force(spark, rows, 50, lane_bytes=4000)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, "a\n\nb c  d e\tf")]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "b c d",
        2: "a\n\ne\tf",
    }


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
