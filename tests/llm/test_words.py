"""The array code that tasks run, against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm.suffix_array import SENTINEL, SuffixArray
from orderlake.llm.words import ALPHANUMERIC, VERBATIM, ngram_hashes, split_words

TEXTS_STRATEGY = st.lists(
    st.text("aB \n\x00.é", max_size=40).map(str.encode), max_size=6
)
TOKENS_STRATEGY = st.lists(st.integers(0, 3), max_size=60).map(
    lambda tokens: [*tokens, SENTINEL]
)


@given(TEXTS_STRATEGY)
def test_words_are_those_of_the_patterns(texts):
    for spelling, expected in (
        (VERBATIM, [one.split() for one in texts]),
        (
            ALPHANUMERIC,
            [re.findall(rb"[a-z0-9\x80-\xff]+", one.lower()) for one in texts],
        ),
    ):
        words = split_words(pa.array(texts, pa.binary()), spelling)
        assert words.strings().to_pylist() == sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))


@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_only_equal_grams_have_equal_hashes(texts, width):
    texts = [
        *texts,
        b"12345678abcdefgh abcdefgh12345678 12345678abcdefgh\0 12345678abcdefghX",
    ]
    words = split_words(pa.array(texts * 2, pa.binary()), VERBATIM)
    spelled = words.strings().to_pylist()
    grams = [tuple(spelled[at : at + width]) for at in range(len(spelled) - width + 1)]
    hashes = ngram_hashes(words.hashes(), width).tolist()
    assert len(hashes) == len(grams)
    assert len(set(hashes)) == len(set(grams)) == len(set(zip(hashes, grams)))


@given(TOKENS_STRATEGY, TOKENS_STRATEGY)
def test_a_search_finds_every_occurrence_of_every_prefix_of_every_suffix(tokens, probe):
    index = SuffixArray(np.array(tokens))
    found = {
        (start, length): sorted(index.order[first:end])
        for length, *matches in index.search(np.array(probe))
        for start, first, end in zip(*matches)
    }
    expected = {}
    for start in range(len(probe)):
        for end in range(start + 1, probe.index(SENTINEL, start) + 1):
            length = end - start
            places = [
                at
                for at in range(len(tokens))
                if tokens[at:][:length] == probe[start:end]
            ]
            if places:
                expected[start, length] = places
    assert found == expected
