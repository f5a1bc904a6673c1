"""Read and write WARC archives with deduplicated payloads, and resolve their revisit records.

Only headers are shuffled by payload digest. The first page with a given payload becomes a
``response`` record, and each duplicate becomes a ``revisit`` record built from its header alone.
Spark's built-in writer commits the files, so task retries do not produce duplicate records.
"""

import gzip
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm import warc_format
from orderlake.llm.batches import (
    CHUNK_BYTES,
    Columns,
    map_texts,
    materialize_and_clean_shuffle,
    encode_utf8,
)
from orderlake.llm.sifting import keep_representatives
from orderlake.operators.skew import lookup
from orderlake.session import run_concurrently
from orderlake.sources import files

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string,"
    "payload_digest string, refers_to_record string, payload binary, archive string"
)
_PLACEHOLDER_URL = "about:blank"


def write_archives(
    pages: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_file: int = 10_000,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a record in a new archive directory.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the first page by id, then URL,
    becomes the response and the rest become revisits, including exact duplicates of that row. Null
    ids sort last, null HTML is treated as empty, and a null URL is written as ``about:blank``.
    Spaces, control characters and non-ASCII characters in URLs are percent-encoded. Other columns
    are ignored. Every record gets a new id and the timestamp ``captured_at``, which defaults to now.
    """
    spark = pages.sparkSession
    page_id = col("page_id").cast("long")
    payload = encode_utf8(col("html"))
    header = struct(
        unhex(sha1(payload)).alias("digest"),
        length(payload).alias("bytes"),
        page_id.isNull().alias("unnumbered"),
        page_id.alias("page_id"),
        coalesce(col("url"), lit(_PLACEHOLDER_URL)).cast("binary").alias("url"),
    )
    captures = pages.select(header.alias("header"), payload.alias("text"))
    duplicates = _find_duplicate_payloads(captures.select("header"), min_payload_bytes)

    flags = duplicates.select(
        "header", (col("header") == col("original")).alias("leads")
    )
    responses = keep_representatives(captures, flags, "header")
    revisits = duplicates.where(col("row") != col("original_row")).withColumn(
        "text", lit(b"")
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = map_texts(
        records.select("header", "original", "leads", "text"),
        partial(_encode_gzip_members, uuid.uuid4(), date),
        "member binary",
    )
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )

    def rename_part_file(name: str) -> None:
        files.move(
            spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
        )

    run_concurrently(spark, rename_part_file, files.names(spark, path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the archives in a directory.

    Each row has a ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``,
    ``payload_digest``, ``refers_to_record``, ``payload`` and ``archive``. A response's digest is
    computed from its payload; a revisit's payload is null. A task loads each compressed file fully
    into memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                for row in _decode_archive(name.as_py(), content.as_py()):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 256
                    if size >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    return archives.select("path", "content").mapInArrow(parse, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers from ``read_records``, joining each revisit to a response on its digest.

    Adds ``payload_bytes``, the full payload size, and for revisits the response's page id as
    ``refers_to`` and its file as ``original_archive``. If several responses match, the one with the
    smallest page id is used. All three columns are null for a revisit with no matching response.
    """
    size = length("payload").cast("long")
    headers = materialize_and_clean_shuffle(
        records.withColumn("payload_bytes", size).drop("payload"), "record-headers"
    )
    is_response = col("record_type") == "response"
    original = struct(isnull("page_id"), "page_id", "payload_bytes", "archive")
    responses = headers.where(is_response)
    revisits = headers.where(~is_response)
    originals = responses.groupBy("payload_digest").agg(
        F.min(original).alias("original")
    )
    resolved = lookup(
        revisits, originals, ["payload_digest"], spread_by="record_id"
    ).withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "refers_to": col("original.page_id"),
            "original_archive": col("original.archive"),
        }
    )
    return responses.unionByName(resolved.drop("original"), allowMissingColumns=True)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``page_id``, ``url`` and binary ``html``, resolving revisit payloads.

    Writing the result back merges the archives of several crawls into one deduplicated set. A
    revisit with no matching response has null ``html``.
    """
    records = materialize_and_clean_shuffle(read_records(spark, path), "records")
    is_response = col("record_type") == "response"
    responses = records.where(is_response)
    revisits = records.where(~is_response).drop("payload")
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved = lookup(revisits, payloads, ["payload_digest"], spread_by="record_id")
    return responses.unionByName(resolved).select(
        "page_id", "url", col("payload").alias("html")
    )


def _find_duplicate_payloads(headers: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return each ``header`` and ``row`` id with a duplicated payload, plus its original's."""
    indexed = headers.where(col("header.bytes") >= min_payload_bytes).select(
        "header.digest", "header", monotonically_increasing_id().alias("row")
    )
    indexed = materialize_and_clean_shuffle(indexed, "headers")
    first = F.min(
        struct(col("header").alias("original"), col("row").alias("original_row"))
    )
    originals = indexed.groupBy("digest").agg(
        first.alias("first"), count("*").alias("pages")
    )
    originals = materialize_and_clean_shuffle(
        originals.where(col("pages") > 1).select("digest", "first.*"), "originals"
    )
    return materialize_and_clean_shuffle(
        lookup(indexed, originals, ["digest"], "inner", spread_by="row"), "shared"
    )


def _encode_gzip_members(run: uuid.UUID, date: str, records: pa.RecordBatch) -> Columns:
    """Encode gzip members without the final zero byte, which the writer adds as its separator."""

    def make_record_id(original: dict | None) -> str:
        """Derive an original's id from its header, so revisits in other tasks can reference it."""
        return (
            f"<{(uuid.uuid5(run, repr(original)) if original else uuid.uuid4()).urn}>"
        )

    def encode_target_uri(header: dict) -> str:
        return quote(header["url"], safe=string.punctuation)

    members = []
    for record in records.to_pylist():
        header, original = record["header"], record["original"]
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": make_record_id(header if record["leads"] else None),
            "WARC-Date": date,
            "WARC-Target-URI": encode_target_uri(header),
            "WARC-Payload-Digest": f"sha1:{warc_format.base32(header['digest'])}",
            "Page-ID": header["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            fields |= {
                "WARC-Profile": warc_format.REVISIT_PROFILE,
                "WARC-Refers-To": make_record_id(original),
                "WARC-Refers-To-Target-URI": encode_target_uri(original),
                "WARC-Refers-To-Date": date,
            }
        block = warc_format.http_head(header["bytes"]) + record["text"]
        member = warc_format.encode_record(fields, block)
        # A gzip member ends with the high byte of its uncompressed size. At 16 MiB or more that
        # byte is nonzero, so append an empty member to end on a zero.
        members.append(
            member[:-1] if member[-1] == 0 else member + gzip.compress(b"")[:-1]
        )
    return {"member": members}


def _decode_archive(name: str, archive: bytes) -> Iterator[dict]:
    for fields, block in warc_format.decode_records(archive):
        record_type = fields.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        payload = warc_format.http_payload(block) if record_type == "response" else None
        header_digest = fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": record_type,
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "captured_at": fields.get("warc-date"),
            "payload_digest": (
                header_digest if payload is None else warc_format.sha1(payload)
            ),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload": payload,
            "archive": name,
        }
