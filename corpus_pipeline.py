"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet,
so losing an executor only recomputes part of a single stage.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from orderlake import scratch
from orderlake.llm.batches import SMALL_BUFFER_CONFIG, materialize_and_clean_shuffle
from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.near_duplicates import drop_near_duplicates
from orderlake.llm.packing import assemble_sequences, pack_pieces
from orderlake.llm.quality import drop_low_quality, train_quality_model
from orderlake.llm.queries import SEQUENCE_TOKENS, tokenized_documents
from orderlake.llm.secret_scan import redact_secrets
from orderlake.llm.tables import read_corpus_table
from orderlake.session import build_session, apply_default_settings

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_buffer_config(stage: Stage) -> Stage:
    """Apply the small-buffer config and leave it set, since stage output is evaluated lazily."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apply_default_settings(spark, SMALL_BUFFER_CONFIG)
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_small_buffer_config
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the documents and their labels.

    Null text is scored as empty and duplicates score the same. With no labels, all rows are kept.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


@_with_small_buffer_config
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates.

    Identical rows are deduplicated too. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


@_with_small_buffer_config
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows with null or empty text never match and are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@_with_small_buffer_config
def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` by the change in length.

    No rows are dropped. Rows without secrets are unchanged, and a null ``n_chars`` stays null.
    """
    text_length = coalesce(length("text"), lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


@_with_small_buffer_config
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and sequence position.

    Null or empty text yields only the end-of-document token. Other columns are dropped.
    """
    pieces_df = tokenized_documents(docs).withColumn("ids_crc32", crc32("ids"))
    packed_df = pack_pieces(pieces_df, SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Build and write training sequences from a data directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch.temporary(spark):
        assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
