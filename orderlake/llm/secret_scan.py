"""Detect and redact credentials: known patterns and any token that looks random.

Every long token is scored by the tests in ``randomness``. The Benjamini-Hochberg procedure then
marks non-random tokens as safe, bounding the expected fraction of them that are actually random
keys. Tests on short tokens have less power, and each encoding has its own mix of keys and words, so
the procedure is stratified by encoding and length band, over the distinct tokens of the whole
corpus. Any tested token not marked safe is a secret of kind ``random``.

One pass computes the thresholds and a second applies them; no text is shuffled.
"""

import math
import re
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, make_valid_utf8

from orderlake.llm.batches import Columns, map_texts, make_text_udf
from orderlake.llm.randomness import (
    max_entropy_bits,
    infer_encoding,
    randomness_p_value,
)

# Maps each known secret kind to (regex, minimum secret length). The secret is the last capture
# group, or the full match if there are no groups.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]+", 24),
}
KINDS = [*PATTERNS, "random"]
FALSE_DISCOVERY_RATE = 0.01

_MIN_TOKEN_LENGTH = 20
_MIN_TOKEN_BITS = 96
_TOKEN_CHARACTERS = (string.ascii_letters + string.digits + "+/_-").encode()
_TOKEN_BYTE_MASK = bytes(byte in _TOKEN_CHARACTERS for byte in range(256))
_KEYWORD_STEMS = (b"passw", b"secret", b"token", b"key")
# P-values are rounded up to a log-scale grid with this many steps per halving, and counted by step.
_STEPS_PER_HALVING = 16
_LAST_STEP = 64 * _STEPS_PER_HALVING

# Maps (encoding, length band) to the minimum p-value step at which a token is considered safe.
Thresholds = dict[tuple[str, int], int]


def find_secrets(
    documents: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` found in its ``text``.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Secrets are sorted by start, then in ``KINDS`` order. Pattern matches may overlap; a random
    token is reported unless they fully cover it. Null text has no secrets. Every row is scanned,
    including duplicates and rows with a null id, and other columns are ignored. ``fdr`` is the
    false discovery rate among tokens marked safe.

    An assignment's span covers its value, or starts at its keyword if ``whole_matches`` is set.
    """
    thresholds = _compute_fdr_thresholds(documents, fdr)

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [
            _scan_text(thresholds, text, whole_matches) for text in texts.to_pylist()
        ]
        return pa.array(
            [[dict(kind=KINDS[k], start=a, end=b) for a, k, b in f] for f in findings]
        )

    scan_udf = make_text_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    return documents.select("doc_id", scan_udf(_sanitized_text()).alias("secrets"))


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    fdr: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects in ``text`` with ``placeholder``.

    Overlapping or adjacent secrets share one placeholder. All rows and columns are kept, and texts
    without secrets, including nulls, are unchanged.
    """
    thresholds = _compute_fdr_thresholds(documents, fdr)

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for start, _, end in _scan_text(thresholds, text):
            if start > cursor or not parts:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    redact_udf = make_text_udf(
        lambda texts: pa.array(map(redact_text, texts.to_pylist())), "string"
    )
    return documents.withColumn("text", coalesce(redact_udf(_sanitized_text()), "text"))


def _sanitized_text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def _compute_fdr_thresholds(documents: DataFrame, fdr: float) -> Thresholds:
    """Run Benjamini-Hochberg on a p-value histogram, whose size is bounded by the grid."""
    scored_tokens = map_texts(
        documents.select(_sanitized_text().alias("text")),
        _list_tokens,
        "encoding string, band int, step int, token long",
    )
    stratum = Window.partitionBy("encoding", "band")
    rank, total = (
        F.sum("count").over(w) for w in (stratum.orderBy(desc("step")), stratum)
    )
    p_value = F.pow(0.5, col("step") / _STEPS_PER_HALVING)
    histogram = scored_tokens.distinct().groupBy("encoding", "band", "step").count()
    significant = histogram.withColumn("passes", p_value <= fdr * rank / total).filter(
        "passes"
    )
    min_steps = significant.groupBy("encoding", "band").agg(F.min("step"))
    return {(encoding, band): step for encoding, band, step in min_steps.collect()}


def _list_tokens(documents: pa.RecordBatch) -> Columns:
    rows = {
        (*stratum, step, xxhash.xxh3_64_intdigest(text[start:end].encode()) >> 1)
        for text in documents["text"].to_pylist()
        for start, end, stratum, step in _score_tokens(
            text, _find_long_tokens(_to_ascii_bytes(text))
        )
    }
    column_names = ["encoding", "band", "step", "token"]
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}


def _to_ascii_bytes(text: str) -> bytes:
    """Encode as ASCII, replacing each non-ASCII character with ``?`` to preserve offsets."""
    return text.encode("ascii", "replace")


def _find_long_tokens(text: bytes) -> list[tuple[int, int]]:
    mask = text.translate(_TOKEN_BYTE_MASK) + b"\0"
    token_spans = []
    end = 0
    while (start := mask.find(b"\1" * _MIN_TOKEN_LENGTH, end)) >= 0:
        end = mask.index(0, start)
        token_spans.append((start, end))
    return token_spans


def _score_tokens(text: str, token_spans: list[tuple[int, int]]) -> Iterator[tuple]:
    """Yield (start, end, stratum, p-value step) for each token that could be a key."""
    for start, end in token_spans:
        token = text[start:end]
        encoding = infer_encoding(token)
        if encoding and max_entropy_bits(token, encoding) >= _MIN_TOKEN_BITS:
            neg_log2_p = -math.log2(max(randomness_p_value(token, encoding), 1e-300))
            stratum = (encoding, int(2 * math.log2(len(token))))
            yield start, end, stratum, min(
                int(neg_log2_p * _STEPS_PER_HALVING), _LAST_STEP
            )


def _find_pattern_matches(
    text: str, kind: str, start: int, end: int
) -> list[tuple[int, int, int, int]]:
    """Return (kind index, match start, secret start, secret end) for each match."""
    pattern, min_length = PATTERNS[kind]
    matches = re.compile(pattern).finditer(text, start, end)
    offsets = ((m.start(), *m.span(m.lastindex or 0)) for m in matches)
    return [
        (KINDS.index(kind), pos, a, b) for pos, a, b in offsets if b - a >= min_length
    ]


def _scan_text(
    thresholds: Thresholds, text: str, whole_matches: bool = False
) -> list[tuple[int, int, int]]:
    """Return (start, kind index, end) for each secret, in sorted order."""
    ascii_text = _to_ascii_bytes(text)
    find_matches = partial(_find_pattern_matches, text)
    token_spans = _find_long_tokens(ascii_text)
    lower_text = ascii_text.lower()
    # Access and hex keys can only occur inside a long token.
    matches = [
        m
        for span in token_spans
        for kind in ("access", "hex")
        for m in find_matches(kind, *span)
    ]
    if any(stem in lower_text for stem in _KEYWORD_STEMS):
        matches += find_matches("assign", 0, len(text))

    findings, matched_mask = [], bytearray(len(text))
    for kind, match_start, start, end in matches:
        findings.append((match_start if whole_matches else start, kind, end))
        matched_mask[start:end] = b"\1" * (end - start)
    for start, end, stratum, step in _score_tokens(text, token_spans):
        if step < thresholds.get(stratum, math.inf) and 0 in matched_mask[start:end]:
            findings.append((start, KINDS.index("random"), end))
    return sorted(findings)
