"""Tests for substring deduplication against a brute-force sliding-window reference."""

from collections import Counter
from itertools import groupby

import pytest

from sealframe.llm import queries, substrings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    PASSAGE,
    documents,
    sort_rows,
    generate_text,
    sha256,
    stored,
    table,
    split_words,
)


def expected_substring_results(rows, size=35):
    """Yield (doc ID, retained words, word count, removed count, repeated spans) per document."""
    tokenized_docs = [split_words(text) for _, text in rows]
    windows = [
        [" ".join(w[pos : pos + size]) for pos in range(len(w) - size + 1)]
        for w in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed = {
            pos + i
            for pos, window in enumerate(doc_windows)
            if counts[window] > 1
            for i in range(size)
        }
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        retained = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, retained, len(words), len(removed), [
            (run[0], run[-1] + 1) for run in spans
        ]


def assert_matches_reference(docs_df, rows, size=35):
    actual = [
        (doc_id, split_words(text), n_words, n_removed, list(map(tuple, repeats)))
        for doc_id, text, n_words, n_removed, repeats in substrings.remove_repeats(
            docs_df, size
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected_substring_results(rows, size))


def test_edge_case_rows(odd_docs):
    assert_matches_reference(odd_docs, EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize(("size", "vocabulary"), [(14, 2), (1, 9000)])
def test_removes_repeats_in_random_text(spark, size, vocabulary):
    rows = [(i, generate_text(i, i, vocabulary)) for i in range(100)]
    assert_matches_reference(documents(spark, rows), rows, size)


def test_skewed_seed_with_only_pairwise_matches(spark, no_broadcast):
    shared_text = " ".join(PASSAGE.split()[:30])
    passages = [
        f"{generate_text(5000 + i, i % 4)} {shared_text} {generate_text(9000 + i, 3)}"
        for i in range(600)
    ]
    rows = [(i, f"{generate_text(i, 20)} {passages[i // 2]} x{i}") for i in range(1200)]
    assert {n_removed for *_, n_removed, _ in expected_substring_results(rows)} >= {
        0,
        35,
        36,
    }
    assert_matches_reference(documents(spark, rows), rows)


def test_removing_repeats_preserves_schema_and_remaining_text(spark):
    rows = [
        (1, f" é\t\tb\n{PASSAGE}  c \n", 0),
        (2, PASSAGE, 0),
        (3, "a  b", 99),
        (4, None, None),
    ]
    cleaned = [(1, " é\t\tb\nc \n", 9), (2, "", 0), *rows[2:]]
    schema = "doc_id long, text string, n_chars long"
    actual_df = substrings.with_repeats_removed(
        table(spark, rows, schema), length_column="n_chars"
    )
    expected_df = table(spark, cleaned, schema)
    assert actual_df.dtypes == expected_df.dtypes
    assert sort_rows(actual_df.collect()) == sort_rows(expected_df.collect())


def test_empty_input_returns_no_rows(no_docs):
    assert_matches_reference(no_docs, [])


def test_report_on_stored_documents(spark, tables):
    expected = [
        (doc_id, n_words, n_removed, sha256(" ".join(retained)), len(repeats))
        for doc_id, retained, n_words, n_removed, repeats in expected_substring_results(
            stored(tables, "documents", "doc_id", "text")
        )
    ]
    report_df = queries.repeated_passages(spark, tables)
    assert sort_rows(report_df.collect()) == sort_rows(expected)


def test_report_normalizes_whitespace_before_hashing(spark, tmp_path):
    rows = [(1, None), (2, " \n"), (3, "\x0b a\r\nb \tc d\x1c ")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "kept_sha256"
    )
    assert dict(report_df.collect()) == {
        1: sha256(""),
        2: sha256(""),
        3: sha256("a b c d\x1c"),
    }
