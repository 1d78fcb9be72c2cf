"""Tests for lossless WARC round trips and capture index ordering. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import time
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sealframe.llm import capture_index, queries, warc, warc_format
from tests.llm.corpus import sort_rows, generate_text, stored, table

SCHEMA = "page_id long, url string, html string, seconds long"
FORGED_HEADER_HTML = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n é🙂"

# (page, expected record type, ID of the page that a revisit record refers to)
EDGE_CASE_PAGES = [
    ((5, "http://a.example/", FORGED_HEADER_HTML, 10), "revisit", -3),
    (
        (-3, "http://b.example/ü x\r\nWARC-Type: revisit", FORGED_HEADER_HTML, 20),
        "response",
        None,
    ),
    ((None, None, FORGED_HEADER_HTML, None), "revisit", -3),
    ((None, "", "alone", 0), "response", None),
    ((6, "http://a.example/", None, 30), "response", None),
    ((7, "http://a.example/", "", 5), "revisit", 6),
    ((8, "http://c.example/", "twice", 0), "response", None),
    ((8, "http://c.example/", "twice", 0), "response", None),
    ((8, "http://d.example/", "twice", 0), "revisit", 8),
    ((9, "http://e.example/", generate_text(0, 400_000), 0), "response", None),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def archive(spark, pages, folder, **options):
    pages = table(spark, pages, SCHEMA)
    return warc.write_archives(
        pages, str(folder), F.timestamp_seconds("seconds"), **options
    )


@pytest.fixture
def slow_grouping(monkeypatch):
    """Add a delay so the clock advances between finding duplicate payloads and writing records."""
    original_lookup = warc.counted_lookup

    def delayed_lookup(*args):
        time.sleep(1)
        return original_lookup(*args)

    monkeypatch.setattr(warc, "counted_lookup", delayed_lookup)


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcast):
    records_df = warc.read_archives(
        archive(spark, [page for page, *_ in EDGE_CASE_PAGES], tmp_path)
    )
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    expected = [
        (
            i,
            record_type,
            refers_to,
            len(payload),
            digest(html),
            payload if record_type == "response" else None,
        )
        for (i, _, html, _), record_type, refers_to in EDGE_CASE_PAGES
        for payload in [(html or "").encode()]
    ]
    assert sort_rows(records_df.select(columns).collect()) == sort_rows(expected)

    index = capture_index.build_capture_index(records_df).collect()
    history = sorted(
        (row.capture_no, row.page_id) for row in index if row.url_key == "example,a)/"
    )
    assert len(index) == len(EDGE_CASE_PAGES) and history == [(0, 7), (1, 5), (2, 6)]
    for row in index:
        record = gzip.decompress(
            Path(row.archive).read_bytes()[row.offset :][: row.length]
        )
        assert record.startswith(b"WARC/1.1\r\n") and row.record_id.encode() in record


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [
        (i, "http://a.example/", html, 0) for i, html in enumerate(["abc", "abcd"] * 2)
    ]
    records_df = warc.read_archives(
        archive(spark, pages, tmp_path, min_revisit_bytes=4)
    )
    assert records_df.where("record_type = 'revisit'").select("page_id").collect() == [
        (3,)
    ]


def test_revisit_references_stay_valid_with_current_timestamp(
    spark, tmp_path, slow_grouping
):
    pages = [
        (1, "http://a.example/", "same", None),
        (2, "http://a.example/", "same", None),
        (3, "http://b.example/", "same", 10),
        (None, "http://a.example/", "unnamed", None),
        (None, "http://b.example/", "unnamed", None),
    ]
    captured_at = F.coalesce(F.timestamp_seconds("seconds"), F.current_timestamp())
    manifest_df = warc.write_archives(
        table(spark, pages, SCHEMA), str(tmp_path), captured_at
    )
    archive_bytes = b"".join(
        Path(row.archive).read_bytes() for row in manifest_df.collect()
    )
    records = [
        record for *_, record in warc_format.read_records(io.BytesIO(archive_bytes))
    ]
    responses = {
        (fields["warc-record-id"], fields["warc-date"]): payload
        for fields, _, payload in records
        if fields["warc-type"] == "response"
    }
    referenced_payloads = [
        responses.get((fields["warc-refers-to"], fields["warc-refers-to-date"]))
        for fields, *_ in records
        if fields["warc-type"] == "revisit"
    ]
    assert len(responses) == 2 and Counter(referenced_payloads) == {
        b"same": 2,
        b"unnamed": 1,
    }


def test_later_duplicate_captures_are_written_as_revisits(spark, tmp_path):
    pages = [(1, "http://a.example/", "same", seconds) for seconds in (30, 10, 20)]
    records = (
        warc.read_archives(archive(spark, pages, tmp_path)).orderBy("date").collect()
    )
    assert [row.record_type for row in records] == ["response", "revisit", "revisit"]


def test_index_is_sorted_and_splits_skewed_url_across_partitions(spark, tmp_path):
    hosts = [i % 50 if i % 3 else "hot" for i in range(3000)]
    pages = [
        (i, f"http://{host}.example/", f"{i}", i * 7919 % 500)
        for i, host in enumerate(hosts)
    ]
    manifest_df = archive(spark, pages, tmp_path, archive_bytes=150_000)
    index_df = capture_index.build_capture_index(
        warc.read_archives(manifest_df), captures_per_part=150
    )
    rows = index_df.orderBy("part", "line").collect()
    keys = [(row.url_key, row.timestamp, row.record_id) for row in rows]
    assert manifest_df.count() > 5 and len(set(keys)) == 3000 and keys == sorted(keys)
    assert max(Counter(row.part for row in rows).values()) < 400

    capture_counts = Counter()
    for row in rows:
        assert row.capture_no == capture_counts[row.url_key]
        capture_counts[row.url_key] += 1


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "https://www.Example.org:443/a/?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@example.org/a?x=2&y=1": "org,example)/a?x=2&y=1",
        "http://m.example.org:8080": "org,example,m:8080)/",
        None: ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", capture_index.url_key(F.col("url"))).collect())
        == expected_keys
    )


def test_rejects_corrupt_records():
    record = warc_format.compress_record({"WARC-Type": "resource"}, b"content", 1)
    # Deliberately corrupted: one record is truncated, the other has the wrong Content-Length.
    for corrupted in (
        record[:-3],
        gzip.compress(gzip.decompress(record).replace(b": 7", b": 6")),
    ):
        with pytest.raises(ValueError):
            list(warc_format.read_records(io.BytesIO(record + corrupted)))


def test_empty_input_returns_no_records(spark, tmp_path):
    records_df = warc.read_archives(archive(spark, [], tmp_path))
    assert capture_index.build_capture_index(records_df).collect() == []


def test_report_on_stored_pages(spark, tables):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(stored(tables, "pages", "page_id", "html")):
        type_and_ref = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html
            else ("response", None)
        )
        first_id_by_html.setdefault(html, page_id)
        expected.append((page_id, len(html.encode()), digest(html), *type_and_ref))
    report = queries.archived_pages(spark, tables).collect()
    assert sort_rows(row[:5] for row in report) == sort_rows(expected)


def test_report_on_duplicate_pages(spark, tmp_path, slow_grouping):
    pages = [
        (4, FORGED_HEADER_HTML, "revisit", 1),
        (1, FORGED_HEADER_HTML, "response", None),
        (2, None, "response", None),
        (3, "", "revisit", 2),
        (0, "alone", "response", None),
    ]
    rows = [(i, "http://a.example/", html, None) for i, html, *_ in pages]
    table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (i, len((html or "").encode()), digest(html), *type_and_ref)
        for i, html, *type_and_ref in pages
    ]
    report = (
        queries.archived_pages(spark, str(tmp_path)).orderBy("capture_no").collect()
    )
    assert [row[:5] for row in report] == sorted(expected)
