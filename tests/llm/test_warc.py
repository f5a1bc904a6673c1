"""Test WARC round trips with both the library reader and plain gzip. All pages are synthetic."""

import gzip
import re
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from orderlake.llm import warc_format
from orderlake.llm.warc import (
    read_pages,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import NO_BROADCAST_CONF, sort_rows, with_conflicting_columns
from tests.support import create_df, settings

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
PAGES = [
    (3, "http://a.example/3", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (None, "http://a.example/", "<p>same</p>"),
    (4, None, None),
    (5, "http://a.example/a b\r\nWARC-Type: x", ""),
    (6, "http://a.example/6", WARC_LIKE_PAYLOAD),
]


def pages(spark, rows):
    return create_df(spark, "page_id long, url string, html string", rows).repartition(
        3
    )


def read_resolved_headers(spark, archive_dir):
    headers_df = resolve_revisits(read_records(spark, str(archive_dir)))
    return sort_rows(
        headers_df["page_id", "record_type", "refers_to", "payload_bytes"].collect()
    )


@pytest.mark.parametrize("changed", [{}, NO_BROADCAST_CONF])
def test_edge_case_pages_round_trip(spark, tmp_path, changed):
    archive_dir = str(tmp_path / "archives")
    with settings(spark, changed):
        write_archives(
            with_conflicting_columns(pages(spark, PAGES), "text header row digest"),
            archive_dir,
        )
        assert read_resolved_headers(spark, archive_dir) == [
            (2, "response", None, 11),
            (2, "revisit", 2, 11),
            (3, "revisit", 2, 11),
            (4, "response", None, 0),
            (5, "revisit", 4, 0),
            (6, "response", None, len(WARC_LIKE_PAYLOAD.encode())),
            (None, "revisit", 2, 11),
        ]
        actual = read_pages(spark, archive_dir).collect()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert sort_rows((row.page_id, row.html) for row in actual) == sort_rows(expected)
    assert {"about:blank", "http://a.example/a%20b%0D%0AWARC-Type:%20x"} < {
        r.url for r in actual
    }


def test_each_record_is_a_gzip_member_and_revisits_reference_their_response(
    spark, tmp_path
):
    captured_at = datetime(2026, 7, 4, 12, tzinfo=timezone.utc)
    write_archives(
        pages(spark, PAGES), str(tmp_path / "archives"), captured_at=captured_at
    )
    headers = []
    for file in (tmp_path / "archives").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            header, _, block = record.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"([\w-]+): (.*?)(?:\r\n|$)", header.decode()))
            assert header.startswith(b"WARC/1.1\r\n")
            assert fields["WARC-Date"] == "2026-07-04T12:00:00Z"
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            headers.append(fields)
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    assert len(headers_by_id) == len(PAGES)
    for revisit in (fields for fields in headers if fields["WARC-Type"] == "revisit"):
        response = headers_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert response["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_small_payloads_are_not_deduplicated_and_large_payload_is_preserved(
    spark, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    rows.append((5, "u", "x" * (17 << 20)))
    write_archives(pages(spark, rows), str(tmp_path / "archives"), min_payload_bytes=3)
    actual = read_resolved_headers(spark, tmp_path / "archives")
    assert [row[2:] for row in actual] == [
        (None, 2),
        (None, 2),
        (None, 3),
        (3, 3),
        (None, 17 << 20),
    ]


def test_deduplicates_skewed_payloads(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", "parked" if n % 9 else str(n)) for n in range(3000)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        write_archives(
            pages(spark, rows), str(tmp_path / "archives"), records_per_file=200
        )
        actual = {
            row[0]: row[2]
            for row in read_resolved_headers(spark, tmp_path / "archives")
        }
    assert actual == {n: 1 if n % 9 and n > 1 else None for n in range(3000)}


def test_reads_third_party_archive_with_dangling_revisit(spark, tmp_path):
    records = [
        warc_format.encode_record({"WARC-Type": "warcinfo"}, b"software: made up"),
        warc_format.encode_record(
            {"warc-type": "revisit", "WARC-Payload-Digest": "sha1:A"}, b""
        ),
    ]
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(b"".join(records)))
    assert read_resolved_headers(spark, tmp_path) == [(None, "revisit", None, None)]


def test_write_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "archives"))
    assert read_resolved_headers(spark, tmp_path / "archives") == []
    with pytest.raises(AnalysisException, match="exists"):
        write_archives(pages(spark, []), str(tmp_path / "archives"))


def test_corrupt_records_raise_value_error():
    # Deliberately corrupt a record by truncating it or prepending invalid bytes.
    record = gzip.decompress(
        warc_format.encode_record({"WARC-Type": "response"}, b"0123456789")
    )
    for corrupt_record in (record[:-8], record[:20], b"junk" + record):
        with pytest.raises(ValueError):
            list(warc_format.decode_records(corrupt_record))
