"""Test that the packed output reflects every stage. All text and the password are synthetic."""

import os

import numpy as np
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake import scratch
from orderlake.llm.queries import END_OF_DOCUMENT, TOKENIZER
from orderlake.llm.tables import read_corpus_table
from orderlake.llm.tokenization import ID_TYPE
from tests.llm.support import generate_words, text, sort_rows, with_conflicting_columns
from tests.support import write_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_rows(
            data_dir / f"{name}.parquet",
            StructType.fromDDL(schema),
            tables.get(name, []),
        )
    return str(data_dir)


def make_document(doc_id, body):
    return doc_id, body, "en", "site", len(body)


def decode_documents(pieces_df):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    tokens_by_doc = {}
    for row in pieces_df.orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, ID_TYPE).tolist()
        )
    assert all(token_ids[-1] == END_OF_DOCUMENT for token_ids in tokens_by_doc.values())
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }


def test_pipeline_drops_bad_documents_and_preserves_clean_text(spark, tmp_path):
    question = generate_words(999, 20)
    clean_docs = {n: text(generate_words(n, 100 + 10 * n)) for n in range(40)}
    bad_docs = {
        n: text(word + "$$$" for word in generate_words(n, 100)) for n in range(40, 60)
    }
    bad_docs |= {
        60: clean_docs[3],
        61: clean_docs[30] + " postscript",
        62: text(generate_words(62, 200), question),
    }
    secret_template = text(generate_words(63, 300), ["password=%s"])
    rows = [
        make_document(*row)
        for row in (
            clean_docs | bad_docs | {63: secret_template % "hunter2222"}
        ).items()
    ]
    labels = [(n, int(n < 40)) for n in range(0, 60, 2)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, text(question))]
    )
    assert decode_documents(corpus_pipeline.run(spark, data_dir)) == clean_docs | {
        63: secret_template % "[REDACTED]"
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_filter_stages_preserve_edge_case_rows_and_all_columns(spark, tmp_path, stage):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "site", 0),
        (None, "no id", None, None, 99),
    ]
    rows += [
        make_document(3, text(generate_words(3, 40_000))),
        make_document(4, "again"),
        make_document(4, "again"),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, None)])
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), "row node key score"
    )
    result_df = scratch.materialize(stage(spark, docs_df, data_dir), "stage")
    assert result_df.columns == docs_df.columns
    expected = rows[:-1] if stage is corpus_pipeline.remove_near_duplicates else rows
    assert sort_rows(row[:5] for row in result_df.collect()) == sort_rows(expected)


def test_redaction_updates_n_chars(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[make_document(1, "token: abcdef")])
    docs_df = read_corpus_table(spark, data_dir, "documents")
    [row] = corpus_pipeline.redact(spark, docs_df, data_dir).collect()
    assert (row.text, row.n_chars) == ("token: [REDACTED]", 17)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
