"""Split batches of UTF-8 texts into words without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import offsets, parent_indices, concat_ranges, splitmix64

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NGRAM_HASH_BASE = 0xD1342543DE82EF95


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Normalization modes: byte translation tables that map every separator to a space.
VERBATIM = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte offset ``origins[t]`` and
    contains the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [offsets(self.ends - self.starts), self.data.translate(None, b" ")]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offset = 8 * concat_ranges(1, extra_chunks)
        chunks = uint64_view[self.starts[word_idx] + offset]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        np.add.at(hashes, word_idx, splitmix64(chunks ^ splitmix64(offset)))
        return hashes ^ lengths.astype(np.uint64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(counts), concat_ranges(self.bounds[:-1], counts)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Normalize non-null binary ``texts`` with ``translation_table`` and split them into words."""
    texts = texts.to_numpy(zero_copy_only=False)
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_offsets = offsets([len(text) + 1 for text in texts]) + 1
    return Words(
        data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
    )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash for each n-gram of ``width`` consecutive words."""
    if width == 1:
        return hashes
    suffix_width = 1 if width % 2 else width // 2
    prefixes = ngram_hashes(hashes, width - suffix_width)
    suffixes = (hashes if width % 2 else prefixes)[width - suffix_width :]
    return (
        prefixes[: len(suffixes)]
        * np.uint64(pow(_NGRAM_HASH_BASE, suffix_width, 1 << 64))
        + suffixes
    )
