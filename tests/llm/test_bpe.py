"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import os
import random
import struct
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sealframe.llm import bpe, queries
from sealframe.llm.vocabulary import DEFAULT_RANKS, Vocabulary
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows, sha256, stored

# Fragments whose pre-tokenization depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "l",
    "re",
    " ",
    "  ",
    "\n",
    " ",
    "!",
    "7",
    "é",
    "🙂",
    "a" * 40,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def expected_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    pattern = bpe.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_edge_case_documents_round_trip(odd_docs, vocabulary, expected_ids):
    encoded_df = bpe.encode(odd_docs, vocabulary)
    rows = encoded_df.withColumn(
        "decoded", bpe.decode("token_ids", vocabulary)
    ).collect()
    expected = [
        (i, expected_ids(text), (text or "").encode())
        for i, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(rows) == sort_rows(expected)


@pytest.mark.parametrize(("chunk", "overlap"), [(24, 16), (7, 0)])
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, vocabulary, expected_ids, chunk, overlap
):
    rng = random.Random(chunk)
    rows = [(i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=i))) for i in range(200)]
    encoded_rows = bpe.encode(
        documents(spark, rows), vocabulary, chunk, overlap
    ).collect()
    assert dict(encoded_rows) == {i: expected_ids(text) for i, text in rows}


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS[:-1]), min_size=10).map("".join),
    st.data(),
)
def test_boundaries_within_chunk_are_subset_of_full_text_boundaries(text, data):
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(text))] * 2)))
    full_text_boundaries = set(
        accumulate(map(len, regex.findall(bpe.SPLIT_PATTERN, text)))
    )
    assert {
        start + offset for offset in bpe._find_boundaries(text[start:end])
    } <= full_text_boundaries


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aeinst", min_size=1, max_size=150) | st.text("=-", min_size=1))
)
def test_both_merge_algorithms_match_tiktoken(vocabulary, expected_ids, pre_tokens):
    pre_token_lists = pa.array([[token] for token in pre_tokens], pa.list_(pa.string()))
    assert vocabulary.encode(pre_token_lists).to_pylist() == [
        expected_ids(token) for token in pre_tokens
    ]


def test_decode_returns_raw_bytes_or_null(vocabulary, expected_ids):
    partial_char_ids = expected_ids("🙂")[:1]
    token_ids = pa.array(
        [partial_char_ids, [], None, [-1], [10**6], [None]], pa.list_(pa.int32())
    )
    partial_bytes, *rest = vocabulary.decode(token_ids).to_pylist()
    assert 0 < len(partial_bytes) < 4 and "🙂".encode().startswith(partial_bytes)
    assert rest == [b"", None, None, None, None]


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert bpe.encode(no_docs, vocabulary).collect() == []


def test_round_trip_report_on_stored_documents(spark, tables, expected_ids):
    def build_expected_row(doc_id, text):
        token_ids = expected_ids(text)
        return (
            doc_id,
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(text),
        )

    expected = [
        build_expected_row(*row)
        for row in stored(tables, "documents", "doc_id", "text")
    ]
    assert sort_rows(queries.token_round_trip(spark, tables).collect()) == sort_rows(
        expected
    )
