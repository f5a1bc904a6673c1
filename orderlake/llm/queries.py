"""Queries that run each corpus operator on a full table, reducing large outputs to digests.

Digests allow two runs, or two implementations, to be compared without storing the texts.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from orderlake import scratch
from orderlake.llm import chat, warc
from orderlake.llm.decontamination import find_contamination
from orderlake.llm.near_duplicates import cluster_near_duplicates
from orderlake.llm.packing import pack_pieces
from orderlake.llm.quality import score_quality
from orderlake.llm.repeated_passages import remove_repeated_passages
from orderlake.llm.secret_scan import PATTERNS, find_secrets
from orderlake.llm.tables import read_corpus_table
from orderlake.llm.tokenization import tokenize_pieces
from orderlake.llm.top_k import is_finite_vector, top_k_search
from orderlake.llm.url_rules import classify_urls

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER = "byte_bpe_50k.json"

# The crawl's URL policy.
URL_RULES = [
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th embedding's top 20 neighbours by dot product, quantizing values to 1/64."""

    def quantize(x: Column) -> Column:
        return floor(64 * x.cast("double"))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.filter(is_finite_vector(col("embedding")))
    vectors = vectors.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads and list the records read back."""
    archive_dir = scratch.new_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers = warc.resolve_revisits(warc.read_records(spark, archive_dir))
    return headers.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality scores and whether to keep it."""
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    return score_quality(documents, labels)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus all secret spans.

    A pattern-matched span covers the full regex match, so an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    documents = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(documents, whole_matches=True).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matched items."""
    documents, items = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(documents, items, window=10).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
        col("longest_match.words").alias("longest_words"),
        col("longest_match.start").alias("longest_start"),
        col("longest_match.item_id").alias("longest_item"),
    )


def tokenized_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of ids; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return tokenize_pieces(documents, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks = tokenized_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the URL policy allows each page, and the rule that matched."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules).drop("url")


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages; return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def conversation_digests(
    turns: DataFrame, template: chat.Template = chat.Template()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    formatted = chat.assemble_conversations(
        chat.format_segments(turns, template), template
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = formatted.withColumns(
        {
            "turns": chat.parse_turns(col("text"), template),
            "learned": template.unescaped(array_join(loss_texts, "")),
        }
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "in_order",
        "complete",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (word 5-grams, threshold 0.8)."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
