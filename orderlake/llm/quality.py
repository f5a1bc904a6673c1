"""A document quality classifier, co-trained on two views (Blum and Mitchell, 1998).

The *content* view has character, word and repetition features. The *metadata* view has page source
and layout features. Each has a logistic regression model calibrated on held-out labels. In every
co-training round both models score all unlabelled documents, and each is then refitted with the
other's high-confidence pseudo-labels. Their calibrated log-odds are summed, so an uninformative
view does not affect the score.

Spark computes the features and all scores. The models are fitted on a sample of bounded size.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    log2,
    rint,
    struct,
    tanh,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from orderlake.functions.keys import hash_bucket
from orderlake.llm.arrays import changes, parent_indices, splitmix64
from orderlake.llm.batches import (
    to_list_array,
    records,
    materialize_and_clean_shuffle,
    make_text_udf,
    encode_utf8,
)
from orderlake.llm.logistic import LinearModel, fit_calibrated, prior_log_odds
from orderlake.llm.words import LOWER_CASE, ngram_hashes, split_words
from orderlake.operators.frames import stack_rows

VIEWS = ("content", "metadata")

_WORD_SLOTS = 48
_LONG_WORD = 14
_METADATA_SLOTS = 128
_RANDOM_BUCKETS = 1 << 40
_LOG_ODDS_SCHEMA = "content double, metadata double"

# Character classes: lowercase, uppercase, digits, whitespace, each punctuation mark, and other.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
]
_CHAR_CLASSES += string.punctuation
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_NUM_CONTENT_FEATURES = len(_CHAR_CLASSES) + 1 + _WORD_SLOTS + _LONG_WORD + 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training configuration for the classifier.

    At most ``max_labelled`` labelled documents are sampled. In each of ``exchanges`` rounds, a view
    pseudo-labels up to about ``pseudo_labels`` documents. They are sampled from those it classifies
    with a probability of at least ``confidence``, stratified to match the labelled class balance.
    Their total weight is capped at ``pseudo_weight`` times that of the true labels.
    """

    metadata: tuple[str, ...] = ("source", "lang", "n_chars")
    max_labelled: int = 20_000
    exchanges: int = 3
    pseudo_labels: int = 1000
    confidence: float = 0.95
    pseudo_weight: float = 0.25


@dataclass(frozen=True)
class QualityModel:
    """The calibrated model for each view, with its pseudo-label count in ``learned``."""

    metadata: tuple[str, ...]
    views: dict[str, LinearModel]
    prior: float
    learned: dict[str, int]

    def log_odds(self, features: pa.Array) -> pa.Array:
        """Return a struct per document with each view's log-odds that it is high quality."""
        return records(
            {
                view: self.views[view](_build_feature_matrix(features, view))
                for view in VIEWS
            }
        )

    def probability(self, log_odds: Column) -> Column:
        """Combine the views' log-odds into a probability, treating them as independent evidence."""
        return _sigmoid(sum(log_odds[view] for view in VIEWS) - self.prior)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, its probabilities of being high quality and a ``keep`` flag.

    The probabilities are ``content_score``, ``metadata_score`` and the combined ``score``, which
    must reach ``threshold`` for ``keep`` to be true. ``labels`` has a ``doc_id`` and a ``quality``
    of 0 or 1. Null labels are ignored; multiple labels for a document are resolved by majority
    vote, and a tie leaves it unlabelled. Without labels every score is 0.5. Null text is treated as
    empty and null metadata as its own category. Every row is scored, including duplicates and rows
    with a null id. Other columns are ignored.
    """
    features = materialize_and_clean_shuffle(
        _build_feature_table(documents, config), "views"
    )
    model = _co_train(features, labels, config)
    scored = features.select("doc_id", _predict_log_odds(model))
    view_scores = (
        _sigmoid(col("log_odds")[view]).alias(f"{view}_score") for view in VIEWS
    )
    score = model.probability(col("log_odds"))
    return scored.select(
        "doc_id", *view_scores, score.alias("score"), (score >= threshold).alias("keep")
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train and return the model that ``score_quality`` uses."""
    return _co_train(
        materialize_and_clean_shuffle(_build_feature_table(documents, config), "views"),
        labels,
        config,
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows scoring at least ``threshold``, keeping all columns and avoiding a shuffle."""

    def score_batch(texts: pa.Array, stated: pa.Array) -> pa.Array:
        return model.log_odds(_extract_features(texts, stated))

    log_odds = make_text_udf(score_batch, _LOG_ODDS_SCHEMA)(
        *_feature_inputs(documents, model.metadata)
    )
    scored = documents.select(struct("*").alias("row"), log_odds.alias("log_odds"))
    return scored.filter(model.probability(col("log_odds")) >= threshold).select(
        "row.*"
    )


def _co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    doc_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("vote")
    )
    doc_labels = doc_labels.filter(col("vote") != 0.5).select(
        "doc_id", (col("vote") > 0.5).alias("good")
    )
    doc_labels = materialize_and_clean_shuffle(doc_labels, "labels")
    # Sample labels by id first so that only the sampled documents' features are collected.
    matched = doc_labels.join(features.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.filter(
        _seeded_uniform(0, "doc_id") < config.max_labelled / max(matched.count(), 1)
    )
    sampled = broadcast(
        sampled.orderBy(_seeded_uniform(0, "doc_id")).limit(config.max_labelled)
    )
    labelled = _collect_bounded(features.join(sampled, "doc_id"), config.max_labelled)

    pseudo_labels = {view: labelled[:0] for view in VIEWS}
    model = _fit(labelled, pseudo_labels, config)
    for iteration in range(1, config.exchanges + 1):
        confident = _sample_confident_documents(
            features, doc_labels, model, config, iteration
        )
        for teacher, student in (VIEWS, VIEWS[::-1]):
            new_labels = confident.filter(pc.field("teacher") == teacher).select(
                labelled.column_names
            )
            pseudo_labels[student] = pa.concat_tables(
                [pseudo_labels[student], new_labels], promote_options="default"
            )
        model = _fit(labelled, pseudo_labels, config)
    return model


def _sample_confident_documents(
    features: DataFrame,
    doc_labels: DataFrame,
    model: QualityModel,
    config: CoTrainingConfig,
    seed: int,
) -> pa.Table:
    """Sample unlabelled documents that a ``teacher`` view confidently labels ``good`` or not."""
    key = xxhash64("doc_id", "features").alias("key")
    scored = features.select("doc_id", key, _predict_log_odds(model))
    predictions = stack_rows(
        {"teacher": view, "odds": col("log_odds")[view]} for view in VIEWS
    )
    confident = scored.join(doc_labels, "doc_id", "left_anti").select(
        "key", predictions
    )
    confident = confident.filter(_sigmoid(F.abs("odds")) >= config.confidence)
    confident = materialize_and_clean_shuffle(
        confident.select("key", "teacher", (col("odds") > 0).alias("good")), "opinions"
    )

    class_prior = _sigmoid(when(col("good"), model.prior).otherwise(-model.prior))
    candidates = confident.join(
        broadcast(confident.groupBy("teacher", "good").count()), ["teacher", "good"]
    )
    sampled = candidates.filter(
        _seeded_uniform(seed, "key") < class_prior * config.pseudo_labels / col("count")
    )
    max_rows = 2 * len(VIEWS) * config.pseudo_labels
    sampled = broadcast(
        sampled.drop("count").distinct().orderBy("key", "teacher").limit(max_rows)
    )
    return _collect_bounded(
        features.withColumn("key", key).join(sampled, "key").drop("key"), max_rows
    )


def _fit(
    labelled: pa.Table, pseudo_labels: dict[str, pa.Table], config: CoTrainingConfig
) -> QualityModel:
    def to_training_arrays(table: pa.Table, view: str) -> tuple[np.ndarray, np.ndarray]:
        return (
            _build_feature_matrix(table["features"].combine_chunks(), view),
            table["good"].to_numpy() * 1.0,
        )

    view_models = {}
    for view, pseudo_labelled in pseudo_labels.items():
        weight = min(
            config.pseudo_weight * len(labelled) / max(len(pseudo_labelled), 1), 1
        )
        view_models[view] = fit_calibrated(
            *to_training_arrays(labelled, view),
            *to_training_arrays(pseudo_labelled, view),
            weight,
        )
    prior = prior_log_odds(labelled["good"].to_numpy())
    return QualityModel(
        config.metadata,
        view_models,
        prior,
        {v: len(t) for v, t in pseudo_labels.items()},
    )


def _collect_bounded(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` distinct rows, in an order independent of partitioning."""
    return df.distinct().orderBy(xxhash64(*df.columns)).limit(max_rows).toArrow()


def _seeded_uniform(seed: int, column: str) -> Column:
    return hash_bucket(_RANDOM_BUCKETS, lit(seed), column) / _RANDOM_BUCKETS


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _predict_log_odds(model: QualityModel) -> Column:
    def predict(features: pa.Array) -> pa.Array:
        return model.log_odds(features)

    return (
        arrow_udf(predict, _LOG_ODDS_SCHEMA)
        .asNondeterministic()("features")
        .alias("log_odds")
    )


def _build_feature_table(documents: DataFrame, config: CoTrainingConfig) -> DataFrame:
    features_udf = make_text_udf(
        _extract_features, "content array<float>, metadata array<int>"
    )
    features = features_udf(*_feature_inputs(documents, config.metadata))
    return documents.select("doc_id", features.alias("features"))


def _feature_inputs(
    documents: DataFrame, metadata_cols: tuple[str, ...]
) -> tuple[Column, Column]:
    """Return the UTF-8 text and an array with a hashed feature index per metadata column."""

    def hash_feature(name: str) -> Column:
        value = col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = rint(log2(F.abs(value.cast("double")) + 1))
        return hash_bucket(_METADATA_SLOTS, lit(name), value)

    return encode_utf8(col("text")), array(*map(hash_feature, metadata_cols)).cast(
        "array<int>"
    )


def _build_feature_matrix(features: pa.StructArray, view: str) -> np.ndarray:
    """Build the dense feature matrix for a view, with one row per document."""
    view_features = features.field(view)
    if view == "content":
        return (
            view_features.flatten()
            .to_numpy()
            .reshape(len(features), _NUM_CONTENT_FEATURES)
        )
    matrix = np.zeros((len(features), _METADATA_SLOTS), np.float32)
    matrix[
        parent_indices(view_features.value_lengths().to_numpy()),
        view_features.flatten().to_numpy(),
    ] = 1
    return matrix


def _extract_features(texts: pa.Array, stated: pa.Array) -> pa.Array:
    """Extract ``content`` features and hashed ``metadata`` feature indices from full texts.

    The indices are those of the metadata columns, passed in ``stated``, plus two for the layout:
    line count and mean line length.
    """
    words = split_words(texts, LOWER_CASE)
    num_docs = len(texts)
    hashes = words.hashes()
    doc_idx = parent_indices(words.counts)
    raw_texts = texts.to_numpy(zero_copy_only=False)

    def count_per_document(values: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            doc_idx * num_bins + values, minlength=num_docs * num_bins
        ).reshape(num_docs, num_bins)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        ngram_doc_idx, position = words.windows(n)
        ngrams = splitmix64(ngram_hashes(hashes, n)[position]).astype(np.uint32)
        keys = np.sort(ngram_doc_idx << 32 | ngrams)
        duplicate_counts = np.bincount(keys[~changes(keys)] >> 32, minlength=num_docs)
        return duplicate_counts / np.maximum(words.counts, 1)

    char_classes = (
        np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
        for text in raw_texts
    )
    histograms = [
        np.array(
            [np.bincount(ids, minlength=len(_CHAR_CLASSES) + 1) for ids in char_classes]
        ),
        count_per_document(hashes.astype(np.uint32) % _WORD_SLOTS, _WORD_SLOTS),
        count_per_document(
            np.minimum(words.ends - words.starts, _LONG_WORD) - 1, _LONG_WORD
        ),
    ]
    normalized = [
        np.sqrt(hist / np.maximum(hist.sum(axis=1, keepdims=True), 1))
        for hist in histograms
    ]
    content = np.column_stack(
        [*normalized, *map(duplicate_ngram_ratio, (1, 2, 5))]
    ).astype(np.float32)

    line_counts = np.array([text.count(b"\n") + 1 for text in raw_texts])
    log_buckets = np.rint(
        np.log2(np.column_stack([line_counts, np.diff(words.origins) / line_counts]))
    )
    layout_indices = (
        splitmix64(2 * log_buckets + [0, 1]).astype(np.uint32) % _METADATA_SLOTS
    )
    indices = np.column_stack(
        [stated.flatten().to_numpy().reshape(num_docs, -1), layout_indices]
    )
    return records(
        {
            "content": to_list_array(
                content.ravel(), np.full(num_docs, _NUM_CONTENT_FEATURES)
            ),
            "metadata": to_list_array(
                indices.ravel(), np.full(num_docs, indices.shape[1])
            ),
        }
    )
