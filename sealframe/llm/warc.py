"""Read and write WARC archives of web pages, with payload deduplication.

Executors read and write archives directly, one record at a time. A `manifest` table in the same
folder lists the archives written by successful tasks. See `capture_index` for the record index.
"""

import datetime
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sealframe.llm import storage
from sealframe.llm.batches import SLICE_BYTES, split_batches
from sealframe.llm.frames import releasing_shuffles, checkpoint_to_storage
from sealframe.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    compress_record,
    header,
    payload_digest,
    read_records,
)
from sealframe.operators.joins import counted_lookup
from sealframe.operators.tuning import repartition_if_small

ARCHIVE_BYTES = 1 << 30

# The fastest gzip level. The default takes twice as long and saves only about 10% of the space.
COMPRESSION_LEVEL = 1

_RECORDS_SCHEMA = """
    archive string, offset long, length long, record_id string, record_type string, url string,
    date string, page_id long, refers_to long, payload_bytes long, payload_digest string,
    payload binary
"""

# Printable characters that are not percent-encoded in a target URI.
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="

_PAGE_ID_PATTERN = r"urn:page:(-?\d+):"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the manifest.

    Among pages sharing a payload of at least `min_revisit_bytes`, the one with the smallest id
    (nulls last) becomes a response record and the rest become revisit records. Ties are broken by
    URL and timestamp; rows that also match on those are written as duplicates of the same record.
    Null HTML defaults to an empty payload, a null URL to `about:blank`, and a null timestamp to the
    Unix epoch. Invalid URL characters are percent-encoded. Pages are never split across records.
    Other columns are ignored, and empty input writes no archives. Fails if the folder already has
    a manifest.

    The input is scanned twice. `captured_at` may use the current time unless it has to break a tie.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = repartition_if_small(pages).select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        F.zeroifnull(F.unix_seconds(captured_at)).alias("seconds"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    captures = captures.selectExpr(
        "struct(page_id IS NULL AS unnamed, page_id, url, seconds) AS page",
        "payload",
        "content",
    )
    latest_first = F.col("page").withField("seconds", -F.col("page.seconds"))
    duplicates = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min("page").alias("original"),
            (F.min("page")["seconds"] < -F.min(latest_first)["seconds"]).alias(
                "recaptured"
            ),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    # The current time changes between scans, so match an original on id and URL alone unless it has
    # multiple capture times. It keeps the first scan's timestamp, which its revisits refer to.
    is_same_page = F.col("page").dropFields("seconds") == F.col("original").dropFields(
        "seconds"
    )
    page = F.when(is_same_page & ~F.col("recaptured"), F.col("original")).otherwise(
        F.col("page")
    )
    joined = counted_lookup(
        captures, checkpoint_to_storage(duplicates), "content", "copies"
    ).select("content", page.alias("page"), "payload", "original")
    write_partition = partial(
        _write, folder=folder, archive_bytes=archive_bytes, level=level
    )
    manifest = joined.mapInArrow(
        write_partition, "archive string, records long, bytes long"
    )
    with releasing_shuffles(pages.sparkSession):
        manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest from `write_archives`: each `archive` with its `records` and `bytes`."""
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Return one row per record in the files listed in the `archive` column.

    Each row has the record's `archive`, `offset`, compressed `length`, `record_id`, `record_type`,
    `url`, `date` and `payload`. The payload is null for revisits or if `with_payloads` is false.
    `payload_bytes` and `payload_digest` describe the full payload, even for revisits. `page_id` and
    `refers_to` are available for records from `write_archives`. Corrupt records raise an error.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    read_partition = partial(
        _read, schema=to_arrow_schema(schema), with_payloads=with_payloads
    )
    paths = archives.select("archive").dropna()
    return paths.repartitionByRange(max(1, paths.count()), "archive").mapInArrow(
        read_partition, schema
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    captures = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    records = (_build_record(**capture, level=level) for capture in captures)
    for first_record in records:
        archive = f"{folder}/{storage.unique_file_name('.warc.gz')}"
        count = 0
        size = 0
        with storage.open_output_stream(archive) as file:
            for record in chain([first_record], records):
                count, size = count + 1, size + file.write(record)
                if size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [archive], "records": [count], "bytes": [size]}
        )


def _build_record(
    content: str, page: dict, payload: bytes, original: dict | None, level: int
) -> bytes:
    record_id, uri, date = _capture_identity(page, content)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = header("HTTP/1.1 200 OK", http_fields)
    if original is None or original == page:
        return compress_record(fields, block + payload, level)
    reference_fields = (
        "WARC-Refers-To",
        "WARC-Refers-To-Target-URI",
        "WARC-Refers-To-Date",
    )
    fields |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE}
    fields |= dict(zip(reference_fields, _capture_identity(original, content)))
    return compress_record(fields, block, level)


def _capture_identity(page: dict, content_hash: str) -> tuple[str, str, str]:
    """Return a capture's record id, URI and date. Deterministic, so revisits can recompute them."""
    uri = quote(page["url"], _URI_CHARACTERS)
    date = f"{datetime.datetime.fromtimestamp(page['seconds'], datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    digest = payload_digest(f"{uri} {date} {content_hash}".encode())
    return f"<urn:page:{page['page_id']}:{digest}>", uri, date


def _read(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        rows, buffered_bytes = [], 0
        with storage.open_input_stream(archive) as file:
            for offset, length, record in read_records(file):
                location = {"archive": archive, "offset": offset, "length": length}
                rows.append(location | _record_to_row(record, with_payloads))
                if (
                    buffered_bytes := buffered_bytes
                    + length
                    + len(record.payload) * with_payloads
                ) >= 8 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: Record, with_payload: bool) -> dict:
    fields = record.fields
    record_type = record.fields["warc-type"]
    declared_digest = fields.get("warc-payload-digest", "")
    if record_type == "revisit":
        payload = None
        digest = declared_digest.removeprefix("sha1:")
        size = record.http_fields.get("content-length")
    else:
        payload = record.payload
        digest = payload_digest(record.payload)
        size = len(record.payload)
        if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
            raise ValueError(
                f"the payload of {fields['warc-record-id']} doesn't match its digest"
            )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": record_type,
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_bytes": None if size is None else int(size),
        "payload_digest": digest,
        "payload": payload if with_payload else None,
    }


def _parse_page_id(record_id: str) -> int | None:
    match = re.search(_PAGE_ID_PATTERN, record_id)
    return int(match[1]) if match else None
