"""Tests for Elias-Fano sequences and the sharded language model against pure-Python references."""

import math
import pickle
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sealframe.llm import language_model, queries, storage
from sealframe.llm.elias_fano import EliasFano
from sealframe.llm.ngram_blocks import NgramBlock
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    stored,
    split_words,
)

END_TOKEN = None


class ReferenceLanguageModel:
    """N-gram model with interpolated absolute discounting, computed directly from raw counts."""

    def __init__(
        self, texts, order=language_model.ORDER, discount=language_model.DISCOUNT
    ):
        self.order, self.discount = order, discount
        ngrams_by_position = (ngrams for text in texts for ngrams in self.grams(text))
        self.counts = Counter(
            ngram for ngrams in ngrams_by_position for ngram in ngrams
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.totals = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def grams(self, text):
        tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
        for end in range(2, len(tokens) + 1):
            yield [
                tokens[end - size : end] for size in range(1, min(self.order, end) + 1)
            ]

    def probability(self, ngrams):
        result = 1 / (self.followers[()] + 1)
        for ngram in ngrams:
            if total := self.totals[ngram[:-1]]:
                discounted = max(self.counts[ngram] - self.discount, 0)
                result = (
                    discounted + self.discount * self.followers[ngram[:-1]] * result
                ) / total
        return result

    def report(self, text):
        ngrams_by_position = list(self.grams(text))
        unigram_counts = [self.counts[ngrams[0]] for ngrams in ngrams_by_position]
        smoothed_total = self.totals[()] + 0.5 * (self.followers[()] + 1)
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in unigram_counts
        )
        score = sum(
            math.log10(self.probability(ngrams)) for ngrams in ngrams_by_position
        )
        return (
            len(ngrams_by_position),
            sum(map(bool, unigram_counts)),
            base_score,
            score,
        )


def assert_scores_match(actual, model, rows):
    expected = sorted(
        ((i, *model.report(text)) for i, text in rows), key=lambda r: repr(r[:3])
    )
    assert len(actual) == len(expected)
    for row, (*counts, base_score, score) in zip(
        sorted(actual, key=lambda r: repr(r[:3])), expected
    ):
        assert list(row[:3]) == counts
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(score, abs=0.05 + 0.015 * row.n_tokens)


@settings(max_examples=300, deadline=None, database=None)
@given(st.sampled_from([3, 12, 40, 64]), st.data())
def test_elias_fano_matches_sorted_list(bits, data):
    int_lists = st.lists(st.integers(0, 2**bits - 1), max_size=80)
    values = sorted(data.draw(int_lists))
    targets = [*values, *data.draw(int_lists), 2**64 - 1]
    begin, end = sorted(data.draw(st.tuples(*[st.integers(0, len(values))] * 2)))
    sequence = EliasFano(EliasFano.encode(np.array(values, np.uint64)))
    assert sequence[np.arange(len(values))].tolist() == values

    indices, is_equal = sequence.successors(np.array(targets, np.uint64), begin, end)
    assert indices.tolist() == [
        bisect_left(values, target, begin, end) for target in targets
    ]
    assert is_equal.tolist() == [target in values[begin:end] for target in targets]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 100_000))
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 8 + 2.1


def test_reloaded_model_scores_edge_case_rows_across_blocks(
    odd_docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 200)
    language_model.train(
        odd_docs.where("doc_id % 2 = 0"), str(tmp_path), order=4, shard_tokens=256
    )
    model = language_model.LanguageModel.load(str(tmp_path))
    assert model.shards > 3 and (model.crown.parents >= 0).sum() == 2
    reference = ReferenceLanguageModel(
        [t for i, t in EDGE_CASE_DOCUMENTS if i is not None and i % 2 == 0], order=4
    )
    assert_scores_match(
        language_model.score(odd_docs, model).collect(), reference, EDGE_CASE_DOCUMENTS
    )


def test_hot_contexts_are_balanced_across_shards_without_changing_scores(spark):
    rows = [
        (i, " ".join(f"of the {word}" for word in generate_text(i, 30).split()))
        for i in range(200)
    ]
    docs_df = documents(spark, rows)
    unsharded, sharded = (
        language_model.train(docs_df, shard_tokens=size) for size in (10**6, 2000)
    )
    scores = [
        sorted(language_model.score(docs_df, model, 1).collect())
        for model in (unsharded, sharded)
    ]
    assert scores[0] == scores[1]

    block = NgramBlock(
        pa.array([text for _, text in rows]), 3, sharded.crown, sharded.shards
    )
    sizes = [len(arrays[0]) for arrays in block.packets()["arrays"].to_pylist()]
    assert len(sizes) == 10 and max(sizes) < 1.3 * min(sizes)


def test_hot_context_limit_is_enforced_without_changing_scores(spark):
    rows = [
        (i, f"{'of the ' * 20}{generate_text(i % 10, 40)} {generate_text(i, 10)}")
        for i in range(100)
    ]
    docs_df = documents(spark, rows)
    default_model = language_model.train(docs_df, shard_tokens=64)
    capped_model = language_model.train(docs_df, shard_tokens=64, crown_contexts=20)
    assert 0 < len(capped_model.crown.keys) <= 20 < len(default_model.crown.keys)
    scores = [
        sorted(language_model.score(docs_df, model, 1).collect())
        for model in (default_model, capped_model)
    ]
    assert scores[0] == scores[1]
    assert_scores_match(
        scores[0], ReferenceLanguageModel(text for _, text in rows), rows
    )
    assert default_model.shards > 100 and len(pickle.dumps(default_model)) < 300 + len(
        default_model.folder
    )


def test_scoring_handles_empty_shards(spark):
    model = language_model.train(
        documents(spark, [(1, "echo " * 1000)]), shard_tokens=50
    )
    rows = [(1, generate_text(1, 200)), (2, "echo echo")]
    scored_df = language_model.score(documents(spark, rows), model, 1)
    assert_scores_match(
        scored_df.collect(), ReferenceLanguageModel(["echo " * 1000]), rows
    )


def test_task_retry_does_not_overwrite_published_file(tmp_path):
    for content in (b"first", b"retried"):
        storage.publish(str(tmp_path / "0.trie"), content)
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"first"]


def test_empty_tables(spark, no_docs):
    model = language_model.train(no_docs)
    assert language_model.score(no_docs, model, 1).collect() == []
    scored_df = language_model.score(documents(spark, [(1, "a b")]), model, 1)
    assert scored_df.collect() == [(1, 3, 0, 0.0, 0.0)]


def test_report_on_stored_documents(spark, tables):
    rows = stored(tables, "documents", "doc_id", "text")
    held_out_ids = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    reference = ReferenceLanguageModel(
        text for i, text in rows if i not in held_out_ids
    )
    report_df = queries.language_model_scores(spark, tables)
    assert_scores_match(
        report_df.drop("held_out", "train_tokens").collect(), reference, rows
    )

    held_out_rows = report_df.where("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert {row.train_tokens for row in held_out_rows} == {reference.totals[()]}
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
