"""Tests for WARC archives: round trips, revisit records and corrupt input."""

import gzip
import hashlib
import io
import random

import pytest

from lanewise.llm import warc_format
from lanewise.llm.queries import archived_pages
from lanewise.llm.warc import read_archives, write_archives
from lanewise.llm.warc_format import format_digest, build_gzip_member, read_records
from lanewise.operators import hot_keys
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import pages, random_text, with_colliding_columns


def resource(payload: bytes, digest_of: bytes | None = None) -> bytes:
    digest = format_digest(hashlib.sha1(digest_of or payload).digest())
    return build_gzip_member(
        {"WARC-Type": "resource", "WARC-Payload-Digest": digest}, payload
    )


def replace_in_record(record: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(record).replace(old, new))


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 15])
def test_records_are_framed_by_content_length_for_any_chunk_size(
    monkeypatch, read_bytes
):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    fake_header = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    payloads = [b"", fake_header, random.Random(0).randbytes(40_000), b"a" * 99_999]
    members = list(map(resource, payloads))
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.status, record.payload) for record in records] == [
        ("ok", payload) for payload in payloads
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:count])) for count in range(4)
    ]


@pytest.mark.parametrize(
    ("damaged", "status"),
    [
        (resource(b"second")[:-6] + b"??????", "gzip"),
        (b"no archive at all", "gzip"),
        (replace_in_record(resource(b"second"), b"Length: 6", b"Length: 5"), "framing"),
        (replace_in_record(resource(b"second"), b"Length: 6", b"Length: 7"), "framing"),
        (replace_in_record(resource(b"second"), b"second", b"sekond"), "block_digest"),
        (resource(b"second", digest_of=b"other"), "payload_digest"),
    ],
    ids=["checksum", "junk", "too_short", "too_long", "block", "payload"],
)
def test_reader_reports_corrupt_record_and_continues(damaged, status):
    records = list(
        read_records(io.BytesIO(resource(b"first") + damaged + resource(b"third")))
    )
    assert [record.status for record in records] == ["ok", status, "ok"]
    assert records[2].payload == b"third"


def test_truncated_file_reports_gzip_error():
    records = read_records(io.BytesIO(resource(b"first") + resource(b"second")[:-20]))
    assert [record.status for record in records] == ["ok", "gzip"]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_round_trip_with_revisits_and_edge_case_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(hot_keys, "SMALL_SUMMARY_BYTES", broadcast_bytes)
    long_html = "é" * 500
    short_html = "s" * 999
    huge_html = random_text(1, 200_000)
    rows = [
        (1, "http://a.example/1", long_html),
        (7, "http://a.example/7", long_html),
        (7, "http://a.example/7", long_html),
        (None, None, long_html),
        (2, "http://a.example/x\r\nWARC-Type: forged", short_html),
        (3, "", short_html),
        (4, "http://a.example/4", None),
        (5, "http://a.example/5", ""),
        (6, "http://a.example/6", huge_html),
    ]
    output_dir = tmp_path / "with blank"
    assert write_archives(
        with_colliding_columns(pages(spark, rows)), str(output_dir)
    ) == len(rows)
    records_df = read_archives(spark, str(output_dir))

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 7, None)
            if page_id in (1, None)
            else ("response", None, payload)
        )
        return (
            page_id,
            "ok",
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_fields,
        )

    columns = (
        "page_id",
        "status",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(
        records_df.select(*columns), [build_expected_row(*row) for row in rows]
    )
    headers = {
        row.page_id: row.headers
        for row in records_df.select("page_id", "headers").collect()
    }
    assert headers[1]["warc-refers-to"] == headers[7]["warc-record-id"]
    assert sum(
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
        for file in output_dir.rglob("*.gz")
    ) == len(rows)


def test_rerun_with_empty_input_overwrites_archives(spark, tmp_path):
    write_archives(pages(spark, [(1, "http://a.example/", "old")]), str(tmp_path))
    assert write_archives(pages(spark, []), str(tmp_path)) == 0
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_archived_pages_matches_sql_on_sample_tables(spark, sample_dir):
    assert_matches_sql(archived_pages(spark, sample_dir), "archived_pages", sample_dir)
