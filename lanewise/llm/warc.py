"""Write pages to WARC archives, deduplicating large payloads, and read the archives back."""

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise import folders
from lanewise.llm.columns import TEXT_CHUNK_BYTES, slice_texts_by_size, sanitize_text
from lanewise.llm.files import new_file, open_file, task_part_filename
from lanewise.llm.warc_format import (
    digest_to_hex,
    build_header_block,
    format_digest,
    build_gzip_member,
    read_records,
)
from lanewise.operators.hot_keys import join_summary

# WARC extension fields that preserve the table's page ids in an archive.
PAGE_ID = "Lanewise-Page-ID"
REFERS_TO_PAGE_ID = "Lanewise-Refers-To-Page-ID"

# The standard WARC profile for a revisit whose payload is identical to that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_PER_BATCH = 2000
RECORD_SCHEMA = """
    file string, offset long, status string, headers map<string, string>, http_headers map<string, string>,
    payload binary, payload_digest string"""


def _target_uri(url: str) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url) or "about:blank"
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    return build_gzip_member(
        headers,
        build_header_block("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else page["payload"]),
    )


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return `(page_id, url, payload, digest, original)`, where `original` is the page that a revisit refers to."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    # Count short payloads too, so that a very common one gets the same skew handling in the join as any other hot key.
    eligible_page = F.when(
        F.length("payload") >= revisit_bytes, F.struct("page_id", "url")
    )
    by_digest = hashed_df.select("digest", eligible_page.alias("page")).groupBy(
        "digest"
    )
    duplicates_df = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined_df = join_summary(
        hashed_df, duplicates_df, "digest", "copies", ["page_id", "url"], "left"
    ).drop("copies")
    return joined_df.withColumn(
        "original",
        F.when(F.expr("not page_id <=> original.page_id"), F.col("original")),
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
) -> int:
    """Write one record per `(page_id, url, html)` row as a new version of `folder`, and return the record count.

    Among pages with identical payloads of at least `revisit_bytes`, the one with the largest id is a response and the
    others are revisits of it. Rows that tie for the largest id are all responses, and null ids sort lowest.
    Null html becomes an empty payload, a missing url becomes `about:blank`, and spaces and control characters in a url
    are percent-encoded. Each task writes one archive; empty input produces a version with no archives.
    """
    spark = pages.sparkSession
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with folders.VersionedOutput(
        spark, folders.qualify_path(spark, folder)
    ).new() as version_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[rows].to_pylist()
                for batch in batches
                for rows in slice_texts_by_size(batch["payload"])
            )
            if first_chunk := next(chunks, None):
                with new_file(version_dir, f"{task_part_filename()}.warc.gz") as sink:
                    for chunk in itertools.chain([first_chunk], chunks):
                        sink.write(
                            b"".join(_build_page_record(page, date) for page in chunk)
                        )
                        yield pa.record_batch({"records": [len(chunk)]})

        counts_df = _with_originals(pages, revisit_bytes).mapInArrow(
            write_partition, "records long"
        )
        return counts_df.agg(F.sum("records")).first()[0] or 0


def _read_record_batches(path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with open_file(path) as source:
        for record in read_records(source):
            digest = digest_to_hex(record.headers.get("warc-payload-digest", ""))
            rows.append(
                {**vars(record), "file": path, "payload_digest": digest or None}
            )
            buffered_bytes += len(record.payload or b"")
            if buffered_bytes >= TEXT_CHUNK_BYTES or len(rows) >= RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record in the `*.warc.gz` files at `path`, or in the latest version written there.

    Files are read in parallel, each one sequentially. In addition to the raw `headers`, `http_headers` and `payload`,
    a row has `record_type`, `url`, `page_id`, `refers_to`, and the `payload_bytes` and `payload_digest` of the
    full payload, even for a revisit. Corrupt records don't fail the job; they are reported in `status`, along with
    their `file` and `offset`.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path in batch["path"].to_pylist():
                yield from _read_record_batches(file_path, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    records_df = (
        reader.load(folders.resolve_latest_version(spark, path))
        .select("path")
        .mapInArrow(read_partition, schema)
    )
    get_header = F.col("headers").getItem
    content_length = F.col("http_headers")["content-length"].try_cast("long")
    return records_df.withColumns(
        {
            "record_type": get_header("warc-type"),
            "url": get_header("warc-target-uri"),
            "page_id": get_header(PAGE_ID.lower()).try_cast("long"),
            "refers_to": get_header(REFERS_TO_PAGE_ID.lower()).try_cast("long"),
            "payload_bytes": F.coalesce(F.length("payload"), content_length),
        }
    )
