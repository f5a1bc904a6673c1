"""Test secret detection and redaction. All keys, passwords and tokens are synthetic."""

import random
import re

import pytest

from orderlake.llm.queries import document_secrets
from orderlake.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from orderlake.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import (
    documents,
    read_table_rows,
    generate_words,
    sha256,
    text,
    sort_rows,
    with_conflicting_columns,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def key(encoding, length, seed):
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


ROWS = [
    (1, f'😀é API_Key" = "{key("base16", 40, 1)}" and passwd:short token=abc.def'),
    (2, f"xAKIA{key('base36_upper', 16, 2)}y AKIA123 {'a' * 23} {'0f' * 12}G"),
    (3, "ſecret=abcdefgh toKen=abcdefgh token=token=abcdef password\t=abcdefgh"),
    (4, f"{text(generate_words(4, 50_000))} {key('base62', 32, 4)}"),
    (5, "Secret: 123456"),
    (5, "Secret: 123456"),
    (None, "apikey='abcdef'"),
    (6, None),
    (7, ""),
]


def find_expected_secrets(body, assign_group=2):
    body = body or ""
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, body, re.ASCII | re.IGNORECASE)
    secrets = [
        *(("assign", *m.span(assign_group)) for m in assignments if len(m[2]) >= 6),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", body)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", body)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def test_detects_known_secret_types_in_edge_case_rows(spark):
    results = find_secrets(
        with_conflicting_columns(documents(spark, ROWS), "secrets step count")
    ).collect()
    actual = [
        (r.doc_id, [tuple(s) for s in r.secrets if s.kind != "random"]) for r in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_expected_secrets(body)) for doc_id, body in ROWS
    )
    random_secrets = [
        (r.doc_id, s.end - s.start)
        for r in results
        for s in r.secrets
        if s.kind == "random"
    ]
    assert random_secrets == [(4, 32)]


def test_flags_random_keys_but_not_long_words(spark):
    encodings = ["base16_upper", "base32", "base36", "base62", "base64", "base64url"]
    keys = [key(encodings[n % 6], 24 + n % 40, n) for n in range(600)]
    words = [re.sub("[^a-z]", "", "".join(generate_words(n, 8))) for n in range(300)]
    non_secrets = [
        *words,
        *map(str.upper, words),
        *("-".join(re.findall("....", w)) for w in words),
    ]
    non_secrets += [
        "0123456789" * 4,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "A1" * 20,
        "-" * 80,
    ]
    rows = [(n, f"see {token} here") for n, token in enumerate(keys + non_secrets)]
    flagged_ids = {
        r.doc_id for r in find_secrets(documents(spark, rows)).collect() if r.secrets
    }
    assert len(flagged_ids & set(range(len(keys)))) >= 0.98 * len(keys)
    assert len(flagged_ids - set(range(len(keys)))) <= 0.005 * len(non_secrets)


def test_borderline_token_classification_depends_on_same_length_tokens(spark):
    candidates = (key("base62", 24, seed) for seed in range(10_000))
    borderline_token = next(
        t for t in candidates if 1e-3 < randomness_p_value(t, "base62") < 4e-3
    )
    keys = [key("base62", 24, -seed) for seed in range(20_000, 20_050)]
    words = [re.sub("[^a-z]", "", "".join(generate_words(n, 40))) for n in range(200)]
    for length, is_secret in (24, False), (70, True):
        rows = enumerate([borderline_token, *keys, *(word[:length] for word in words)])
        secrets_by_doc = dict(find_secrets(documents(spark, rows)).collect())
        assert bool(secrets_by_doc[0]) == is_secret


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_tokens_rarely_have_low_p_values(encoding):
    p_values = [
        randomness_p_value(key(encoding, 32, seed), encoding) for seed in range(2000)
    ]
    assert sum(p < 0.01 for p in p_values) <= 50
    assert infer_encoding(key(encoding, 2000, 0)) == encoding


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    corpus = with_conflicting_columns(documents(spark, ROWS), "secrets")
    redacted_df = redact_secrets(corpus)
    assert redacted_df.columns == corpus.columns and redacted_df.count() == len(ROWS)
    texts = dict(redacted_df.select("doc_id", "text").collect())
    assert texts[1] == '😀é API_Key" = "[REDACTED]" and passwd:short token=[REDACTED]'
    assert (texts[5], texts[6], texts[7]) == ("Secret: [REDACTED]", None, "")
    assert not any(row.secrets for row in find_secrets(redacted_df).collect())


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ("😀é Secret: 123456", (1, 0, 0), "assign:3:17"),
        (f'token = "{"0f" * 12}"', (1, 0, 1), "assign:0:33,hex:9:33"),
        (f"my_api_key=AKIA{'Z' * 16}", (1, 1, 0), "assign:3:31,access:11:31"),
        (f"{'0' * 23}apikey=abcdef", (1, 0, 1), "hex:0:24,assign:23:36"),
        ("password = 12345", (0, 0, 0), ""),
        ("password = token = abcdef", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    corpus = documents(spark, [(n, body) for n, (body, _, _) in enumerate(cases)])
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (n, *counts, sha256(spans), spans) for n, (_, counts, spans) in enumerate(cases)
    ]
    assert sort_rows(document_secrets(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )


def test_report_matches_reference_on_sample_corpus(spark, tables):
    expected = []
    for doc_id, body in read_table_rows(tables, "documents", "doc_id", "text"):
        secrets = find_expected_secrets(body, assign_group=0)
        counts = (
            sum(s[0] == kind for s in secrets) for kind in ("assign", "access", "hex")
        )
        expected.append(
            (doc_id, *counts, sha256(",".join("%s:%d:%d" % s for s in secrets)))
        )
    actual = document_secrets(spark, tables).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert all(
        row.base_sha256 == sha256(row.spans)
        for row in actual
        if "random" not in row.spans
    )
