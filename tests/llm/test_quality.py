"""Test the co-trained quality classifier against held-out labels."""

from dataclasses import replace

from pyspark.sql.functions import col

from orderlake.llm.logistic import LinearModel
from orderlake.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from orderlake.llm.tables import read_corpus_table
from tests.llm.support import generate_words, text, sort_rows, with_conflicting_columns
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"
SINGLE_ROUND_COTRAINING = CoTrainingConfig(exchanges=1)


def page(doc_id, source, shouts=False, repeats=1):
    """Build a synthetic document row.

    Uppercasing (``shouts``) or repeating the text lowers its quality but keeps its layout.
    """
    body = text(generate_words(doc_id, 60 // repeats) * repeats)
    return doc_id, body.upper() if shouts else body, "en", source, 500


def test_holdout_accuracy_on_sample_corpus(spark, tables):
    corpus, labels = (
        read_corpus_table(spark, tables, name) for name in ("documents", "labels")
    )
    is_holdout = col("doc_id") % 3 == 0
    scores_df = score_quality(corpus, labels.filter(~is_holdout))
    assert scores_df.count() == corpus.count()
    rows = scores_df.join(labels.filter(is_holdout), "doc_id").collect()
    good_preds, bad_preds = (
        [row.keep for row in rows if row.quality == label] for label in (1, 0)
    )
    assert sum(good_preds) >= 0.98 * len(good_preds) and sum(bad_preds) <= 0.15 * len(
        bad_preds
    )
    assert sum((row.score - row.quality) ** 2 for row in rows) / len(rows) < 0.03


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    rows = [page(n, "library") for n in range(300)]
    rows += [page(n, "farm", shouts=True) for n in range(300, 400)]
    rows += [page(n, "farm", repeats=2) for n in range(400, 600)]
    labels = [(n, 1) for n in range(100)] + [(n, 0) for n in range(300, 400)]
    corpus = create_df(spark, DOCUMENT_SCHEMA, rows)
    labels = create_df(spark, LABEL_SCHEMA, labels)
    new_source_df = create_df(
        spark, DOCUMENT_SCHEMA, [page(1000, "new", repeats=2), page(1001, "new")]
    )

    baseline_model = train_quality_model(corpus, labels, CoTrainingConfig(exchanges=0))
    cotrained_model = train_quality_model(
        corpus, labels, CoTrainingConfig(exchanges=2, pseudo_weight=1)
    )
    assert all(cotrained_model.learned.values())
    for model, expected in (baseline_model, [1000, 1001]), (cotrained_model, [1001]):
        prior_only_view = LinearModel(0 * model.views["metadata"].weights, model.prior)
        content_only_model = replace(
            model, views=model.views | {"metadata": prior_only_view}
        )
        assert [
            row.doc_id
            for row in drop_low_quality(new_source_df, content_only_model).collect()
        ] == expected


def test_edge_case_rows_and_labels_give_same_predictions_after_repartition(spark):
    rows = [page(n, "site", shouts=n % 2 == 0) for n in range(60)]
    rows += [
        rows[1],
        (None, *rows[3][1:]),
        (70, None, None, None, None),
        (71, "", "en", "site", 0),
    ]
    rows.append((72, text(generate_words(72, 40_000)), "en", "site", -5))
    labels = [(n, n % 2) for n in range(40)] * 2 + [
        (0, 1),
        (41, 0),
        (41, 1),
        (43, None),
    ]
    labels = create_df(spark, LABEL_SCHEMA, [*labels, (None, 0), (999, 0)])
    corpus = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "features score row log_odds good"
    )
    config = CoTrainingConfig(exchanges=1, max_labelled=30)

    scores = score_quality(corpus, labels, config).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all(
        row.keep == (row.doc_id % 2 == 1) for row in scores if row.doc_id in range(60)
    )
    filtered_df = drop_low_quality(
        corpus, train_quality_model(corpus.repartition(5), labels, config)
    )
    assert filtered_df.columns == corpus.columns
    expected = [(row.doc_id,) for row in scores if row.keep]
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(expected)


def test_empty_labels_keep_all_documents_and_empty_corpus_returns_no_rows(spark):
    corpus = create_df(spark, DOCUMENT_SCHEMA, [page(1, "site")])
    empty_labels = create_df(spark, LABEL_SCHEMA, [])
    assert score_quality(corpus, empty_labels, SINGLE_ROUND_COTRAINING).collect() == [
        (1, 0.5, 0.5, 0.5, True)
    ]
    labels = create_df(spark, LABEL_SCHEMA, [(1, 0)])
    assert (
        score_quality(
            create_df(spark, DOCUMENT_SCHEMA, []), labels, SINGLE_ROUND_COTRAINING
        ).collect()
        == []
    )
