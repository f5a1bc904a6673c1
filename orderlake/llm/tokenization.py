"""Tokenize documents and split the token ids into pieces that fit a model's context window."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from orderlake.llm.arrays import offsets, parent_indices, concat_ranges
from orderlake.llm.batches import text_portions

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 3 << 20
_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 4096


def tokenize_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` without special tokens, append ``end_id``, and split it into pieces.

    Only documents longer than ``capacity`` tokens are split, and only the first piece may be
    shorter than that. Each output row has the ``doc_id``, a zero-based ``piece`` index, the
    ``start`` token offset within the document, the ``length``, and the ``ids`` as little-endian
    unsigned 32-bit integers. Null text is treated as empty, and invalid UTF-8 is replaced with
    U+FFFD. Every row is tokenized, including duplicates and rows with a null id; other columns are
    ignored. ``tokenizer_file`` is the local path of a ``tokenizers`` JSON file, which is broadcast
    to the executors.
    """
    definition = Path(tokenizer_file).read_bytes()
    use_word_cache = _supports_word_level_encoding(json.loads(definition))
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each Python worker loads a broadcast once, so an encoder cached in it is reused by tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        encode = encoder.word_by_word if use_word_cache else encoder.whole
        for chunk in text_portions(batches, _CHUNK_BYTES):
            ids, bounds = encode(chunk["text"].to_numpy(zero_copy_only=False))
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            yield _split_into_pieces(chunk["doc_id"], ids, doc_lengths, capacity)

    text = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    texts = documents.select(col("doc_id").cast("long"), text.alias("text"))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _supports_word_level_encoding(definition: dict) -> bool:
    """Return whether splitting text at ``_find_word_boundaries`` leaves its token ids unchanged.

    This holds for plain byte-level BPE, whose pre-tokenizer already splits at those boundaries.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    crosses_boundary = (
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n,.")
        for token in definition.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(crosses_boundary)
    )


class _Encoder:
    """Tokenizer wrapper whose public methods return concatenated token ids and per-text offsets."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.large_binary())

    def whole(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
                ID_TYPE,
            )
            for text in texts
        ]
        return np.concatenate(encoded), offsets(list(map(len, encoded)))

    def word_by_word(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each distinct word once and reuse its token ids for repeated occurrences."""
        data = b"".join(texts)
        text_offsets = offsets(list(map(len, texts)))
        word_offsets = _find_word_boundaries(
            np.frombuffer(data, np.uint8), text_offsets
        )
        words = _binary_array(word_offsets, data).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        token_offsets = (
            offsets(pc.binary_length(encoded).to_numpy()) // ID_TYPE.itemsize
        )
        ids = np.frombuffer(encoded.buffers()[2] or b"", ID_TYPE, token_offsets[-1])
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        misses = np.delete(np.arange(len(words)), positions[hits])
        new_words = words.take(misses)
        batches = (
            new_words[i:][:_WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids.take(hits), *map(self._tokenize, batches)])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, ids[len(hits) :]])
        return ids.take(np.argsort(np.append(positions[hits], misses)))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(encoding.word_ids, minlength=len(words))
        return _binary_array(
            offsets(counts) * ID_TYPE.itemsize, np.array(encoding.ids, ID_TYPE)
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and word ends before a space, newline, comma or period.

    Split before whitespace only if the previous character cannot be whitespace; non-ASCII
    whitespace has the UTF-8 lead byte C2, E1, E2 or E3. Split before punctuation only if it follows
    a lowercase ASCII letter.
    """
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_boundary[1:] &= data > ord(" ")
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_lowercase = data - ord("a") < 26
    is_boundary[1:-1] |= is_lowercase[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _binary_array(value_offsets: np.ndarray, data: object) -> pa.Array:
    buffers = [None, pa.py_buffer(value_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(value_offsets) - 1, buffers)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": _binary_array(offsets(length) * ID_TYPE.itemsize, ids).cast(
                pa.binary()
            ),
        }
    )
