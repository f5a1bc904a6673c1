"""Test tokenization against the tokenizer library and packing against naive best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from orderlake.llm.queries import TOKENIZER, packed_pieces
from orderlake.llm.tokenization import ID_TYPE, tokenize_pieces
from tests.llm.support import (
    documents,
    read_table_rows,
    generate_words,
    text,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import create_df


def get_tokenizer_path(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, capacity, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, body in rows:
        ids = [*tokenizer.encode(body or "", add_special_tokens=False).ids, 2]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], ID_TYPE
            ).tobytes()


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            n for n, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def assert_best_fit(placements, capacity):
    """Assert that (sequence, offset, length) placements form a contiguous best-fit packing."""
    bin_loads = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == bin_loads[sequence]
        bin_loads[sequence] += length
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == reference_best_fit(
        [p[2] for p in placements], capacity
    )


@given(st.integers(1, 40), st.lists(st.integers(0, 39), max_size=120))
def test_run_length_encoded_layout_matches_reference_best_fit(capacity, samples):
    histogram = Counter(sample % capacity + 1 for sample in samples)
    placements, ranks = [], defaultdict(list)
    for run in best_fit_decreasing(histogram, capacity):
        ranks[run.length] += range(run.first_rank, run.end_rank)
        for n in range(run.end_rank - run.first_rank):
            offset = run.first_offset + n % run.each * run.length
            placements.append((run.first_sequence + n // run.each, offset, run.length))
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert_best_fit(placements, capacity)


def test_layout_stays_compact_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    assert len(list(best_fit_decreasing(histogram, 1024))) < 10_000


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
        " ",
        "  ",
        "\n\n",
        "'s",
        "'",
        "a",
    ]
    parts += ["Word", "12", "!", "é", "–", "語", "😀", "\0", "<|endoftext|>"]
    rows = [(n, "".join(rng.choices(parts, k=n % 40))) for n in range(1500)]
    rows += [(-1, None), (None, "no id"), (-2, text(generate_words(0, 30_000)))] + [
        (-3, "again")
    ] * 2
    corpus = with_conflicting_columns(documents(spark, rows), "piece length ids")
    pieces_df = tokenize_pieces(corpus, get_tokenizer_path(name), 16, end_id=2)
    assert sort_rows(pieces_df.collect()) == sort_rows(reference_chunks(rows, 16, name))


def test_sequences_contain_every_piece_at_its_offset(spark):
    rows = [(n, text(generate_words(n, n % 50))) for n in range(200)] + [
        (None, None)
    ] * 100
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, rows), get_tokenizer_path(), 64, 2), 64
    )
    pieces = packed_df.collect()
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in pieces], 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = with_conflicting_columns(
        create_df(spark, "length int", [(3,), (3,)]), "piece lane count each offset"
    )
    packed_df = pack_pieces(pieces_df, 8)
    assert packed_df.columns == [
        "length",
        "piece",
        "lane",
        "count",
        "each",
        "sequence_id",
        "offset",
    ]
    assert sorted(row.offset for row in packed_df.collect()) == [0, 3]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, "length int", [(None,), (0,), (9,), (8,)]), 8)


def test_empty_table(spark):
    pieces_df = tokenize_pieces(documents(spark, []), get_tokenizer_path(), 8, 2)
    assert pack_pieces(pieces_df, 8).collect() == []


def test_packed_pieces_match_reference_on_sample_corpus(spark, tables):
    pieces = reference_chunks(
        read_table_rows(tables, "documents", "doc_id", "text"), 1024
    )
    actual = packed_pieces(spark, tables).collect()
    assert sort_rows(r[:5] for r in actual) == sort_rows(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in actual], 1024)
