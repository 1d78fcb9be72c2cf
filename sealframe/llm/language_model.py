"""Train an n-gram language model on a corpus and score texts with it.

The model keeps every n-gram, interpolated with absolute discounting. It therefore grows with the
corpus and is never broadcast. It is stored as many tries of bounded size (see `ngram_trie`),
sharded by n-gram prefix. A context too frequent for one trie is a *hot context*, and its n-grams
are partitioned by their next word instead. The hot-context table (`Crown`) has a bounded size and
is stored as a file like the tries, so tasks only receive a folder path and a few numbers.

Texts are processed in blocks. Each block deduplicates its n-grams and packs them into one row per
shard before the shuffle, so frequent phrases do not cause skew. For scoring, the lookup results
are grouped back by block and restored to the original token order.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.llm import storage
from sealframe.llm.batches import (
    segment_positions,
    deserialize_batch,
    lengths_to_offsets,
    iter_equal_runs,
    serialize_batch,
    split_batches,
    iter_slices,
)
from sealframe.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    checkpoint_to_storage,
    checkpoint_and_observe,
)
from sealframe.llm.ngram_blocks import (
    NgramBlock,
    label_types,
    ngram_hashes,
    pack_arrays,
    prefix_keys,
    unpack_arrays,
)
from sealframe.llm.ngram_trie import PROBABILITIES, Crown, Trie, build_trie
from sealframe.operators.tuning import repartition_if_small
from sealframe.sources.scratch import new_scratch_path

ORDER = 3
DISCOUNT = 0.9
SHARD_TOKENS = 1 << 20
BLOCK_BYTES = 4 << 20
PASSES = 3

# A hot-context table of this size takes 128 MB.
MAX_HOT_CONTEXTS = 1 << 22

# A context is hot if its tokens would fill this fraction of a shard. The sample is sized so that
# such a context occurs this many times. Sampling only affects n-gram placement, not the counts.
_HOT_CONTEXT_SHARD_FRACTION = 1 / 8
_HOT_CONTEXT_SAMPLE_HITS = 512

_TRIES_PER_FOLDER = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """A stored model, with its hot-context table and `shards` tries under `folder`/`version`.

    `tokens` is the number of training tokens, and `words` is the vocabulary size.
    """

    folder: str
    version: str
    shards: int
    order: int
    discount: float
    tokens: int
    words: int

    @classmethod
    def load(cls, folder: str) -> "LanguageModel":
        """Load the model from the last completed `train` run in a folder."""
        with storage.open_input_stream(f"{folder}/model.json") as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    def save(self) -> None:
        """Write the model metadata that `load` reads."""
        with storage.open_output_stream(f"{self.folder}/model.json") as file:
            file.write(json.dumps(asdict(self)).encode())

    @property
    def crown(self) -> Crown:
        """The hot contexts, whose n-grams span multiple shards."""
        return _load_hot_contexts(f"{self.folder}/{self.version}/final.crown")

    def trie(self, shard: int) -> Trie:
        """Memory-map the trie of one shard."""
        content = storage.memory_map_file(
            f"{self.folder}/{self.version}/{_trie_name(shard)}"
        )
        return Trie(content, self.crown, self.discount)


def train(
    docs: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
    crown_contexts: int = MAX_HOT_CONTEXTS,
    text_column: str = "text",
) -> LanguageModel:
    """Count all n-grams of the full texts and save the model, by default to shared scratch storage.

    Only the hot contexts are collected to the driver. If there are more than `crown_contexts`, the
    less frequent ones are not split. This enlarges their shards but changes no counts or scores.

    A null or empty text contributes only its end token, and duplicate rows are counted each time.
    Other columns are ignored. A model trained on no documents gives every text probability 1.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be 2 or more, and the discount between 0 and 1"
        )
    folder = folder or new_scratch_path(docs.sparkSession, "language-model")
    version = storage.unique_file_name(".model")
    version_dir = f"{folder}/{version}"
    texts_df = repartition_if_small(docs).select(F.col(text_column).alias("text"))

    hot_contexts = _select_hot_contexts(
        texts_df, order, _HOT_CONTEXT_SHARD_FRACTION * shard_tokens, crown_contexts
    )
    counts, num_tokens = _count_hot_contexts(
        texts_df, order, _save_hot_contexts(f"{version_dir}/chosen.crown", hot_contexts)
    )
    hot_contexts = hot_contexts._replace(counts=counts)
    shards = max(1, math.ceil(num_tokens / shard_tokens))
    hot_contexts_path = _save_hot_contexts(f"{version_dir}/counted.crown", hot_contexts)

    def write_trie(shard_rows: pa.Table) -> pa.Table:
        *ngrams, counts = unpack_arrays(
            shard_rows["arrays"], [*label_types(order), np.int32]
        )
        trie = build_trie(
            ngrams, counts, _load_hot_contexts(hot_contexts_path), discount
        )
        storage.publish(
            f"{version_dir}/{_trie_name(shard_rows['shard'][0].as_py())}", trie.content
        )
        return pa.table(
            {"words": [trie.words], "place": [trie.places], "n": [trie.followers]}
        )

    by_shard = _partition_ngrams_by_shard(
        texts_df, order, hot_contexts_path, shards
    ).groupBy("shard")
    written_df = by_shard.applyInArrow(
        write_trie, "words long, place array<long>, n array<long>"
    )
    trie_stats_df, vocab_size = checkpoint_and_observe(written_df, F.sum("words"))
    follower_counts = _sum_by_index(
        trie_stats_df.selectExpr("inline(arrays_zip(place, n))"), len(hot_contexts.keys)
    )
    _save_hot_contexts(
        f"{version_dir}/final.crown",
        hot_contexts._replace(followers=hot_contexts.followers + follower_counts),
    )

    vocab_size += int((hot_contexts.parents < 0).sum())
    model = LanguageModel(
        folder, version, shards, order, discount, num_tokens, vocab_size
    )
    model.save()
    return model


def score(
    docs: DataFrame,
    model: LanguageModel,
    passes: int = PASSES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the model's log10 probability of the whole text. `base_score` is a unigram baseline
    with add-0.5 smoothing. `n_known` is the number of tokens that were seen in training.
    Lookup requests and results are three times the size of their text, so the documents are scored
    in several `passes`, each of which frees its shuffle files for the next.

    A null text is treated as empty and has one token. Each input row yields one output row, even
    for duplicate rows and duplicate or null ids. Other columns are ignored, and empty input
    returns no rows.
    """
    keyed_df = with_document_key(docs, id_column, text_column)
    lookup_schema = "shard long, arrays array<binary>, block long"
    score_schema = (
        "id long, n_tokens long, n_known long, base_score double, score double"
    )
    scored_df = None
    for pass_index in range(passes):
        # Sort so a retried task builds identical blocks: earlier output may already be consumed.
        texts_df = keyed_df.where(F.pmod("checksum", passes) == pass_index)
        texts_df = texts_df.sortWithinPartitions(DOCUMENT_KEY)
        results_df = (
            texts_df.select(F.col("id").cast("long"), "text")
            .mapInArrow(partial(_build_lookup_requests, model=model), lookup_schema)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(partial(_serve_lookup_requests, model=model), lookup_schema)
        )
        pass_df = results_df.groupBy("block").applyInArrow(
            lambda rows: _score_block(rows, model), score_schema
        )
        scored_df = (
            checkpoint_to_storage(pass_df)
            if scored_df is None
            else scored_df.union(checkpoint_to_storage(pass_df))
        )
    return scored_df.withColumnRenamed("id", id_column)


def _select_hot_contexts(
    texts_df: DataFrame, order: int, min_count: float, max_contexts: int
) -> Crown:
    """Select hot contexts from a sample, with zero counts and only their hot followers counted."""

    def sample_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            parent_keys = None
            for keys in prefix_keys(ngram_hashes(batch["text"], order - 1)[0]):
                keys = keys.view(np.int64)
                _, indices, counts = np.unique(
                    keys, return_index=True, return_counts=True
                )
                parents = (
                    pa.nulls(len(indices), pa.int64())
                    if parent_keys is None
                    else parent_keys[indices]
                )
                yield pa.record_batch(
                    {"key": keys[indices], "parent": parents, "n": counts}
                )
                parent_keys = keys

    fraction = min(1.0, _HOT_CONTEXT_SAMPLE_HITS / min_count)
    sampled_df = texts_df.sample(fraction, 0).mapInArrow(
        sample_contexts, "key long, parent long, n long"
    )
    counts_df = sampled_df.groupBy("key", "parent").agg(F.sum("n").alias("n"))
    frequent_df, total = checkpoint_and_observe(
        counts_df.where(F.col("n") >= min_count * fraction), F.sum("n")
    )
    # At most `max_contexts` can meet this threshold. A parent is at least as frequent as its child.
    selected_df = frequent_df.where(F.col("n") >= (total or 0) / max_contexts)
    # Keys are binary-searched as unsigned integers, so negative values must sort last.
    contexts = selected_df.orderBy(F.col("key") < 0, "key").toArrow()

    keys = contexts["key"].combine_chunks()
    parents = (
        pc.index_in(contexts["parent"], keys).fill_null(-1).to_numpy().astype(np.int64)
    )
    follower_counts = np.bincount(parents[parents >= 0], minlength=len(keys))
    return Crown(
        keys.to_numpy().view(np.uint64),
        parents,
        np.zeros_like(parents),
        follower_counts,
    )


def _count_hot_contexts(
    texts_df: DataFrame, order: int, hot_contexts_path: str
) -> tuple[np.ndarray, int]:
    """Return the occurrence count of each hot context, and the total token count."""
    num_contexts = len(_load_hot_contexts(hot_contexts_path).keys)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_contexts = _load_hot_contexts(hot_contexts_path)
        for batch in split_batches(batches):
            hashes, lengths = ngram_hashes(batch["text"], order - 1)
            hits = np.concatenate(
                [hot_contexts.find(keys)[1] for keys in prefix_keys(hashes)]
            )
            indices, counts = np.unique(hits, return_counts=True)
            yield pa.record_batch(
                {
                    "place": np.r_[indices, num_contexts],
                    "n": np.r_[counts, lengths.sum()],
                }
            )

    counts = _sum_by_index(
        texts_df.mapInArrow(count_contexts, "place long, n long"), num_contexts + 1
    )
    return counts[:num_contexts], int(counts[num_contexts])


def _sum_by_index(df: DataFrame, size: int) -> np.ndarray:
    """Return the sum of `n` for each `place` index from 0 to `size - 1`."""
    aggregated = df.groupBy("place").sum("n").toArrow()
    sums = np.zeros(size, np.int64)
    sums[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return sums


def _save_hot_contexts(location: str, hot_contexts: Crown) -> str:
    storage.publish(location, hot_contexts.content())
    return location


@lru_cache(maxsize=1)
def _load_hot_contexts(location: str) -> Crown:
    """Load a hot-context table once per worker. The file is immutable, so caching is safe."""
    return Crown.of(storage.memory_map_file(location))


def _trie_name(shard: int) -> str:
    return f"{shard // _TRIES_PER_FOLDER}/{shard}.trie"


def _partition_ngrams_by_shard(
    texts_df: DataFrame, order: int, hot_contexts_path: str, shards: int
) -> DataFrame:
    """Partition n-gram counts by shard. An empty row per shard ensures that each gets a trie."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=BLOCK_BYTES):
            block = NgramBlock(
                batch["text"], order, _load_hot_contexts(hot_contexts_path), shards
            )
            yield pa.record_batch(
                block.packets(np.bincount(block.numbers).astype(np.int32))
            )

    spark = texts_df.sparkSession
    return (
        texts_df.mapInArrow(count_ngrams, "shard long, arrays array<binary>")
        .union(spark.range(shards).selectExpr("id", f"array_repeat(X'', {order + 1})"))
        .withColumn("shard", F.col("shard").cast("int"))
        # Shards are similar in size, so round-robin balances them better than hash partitioning.
        .repartitionById(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Yield each block's lookup requests, plus its text layout under a negative shard id."""
    for block_index, batch in enumerate(split_batches(batches, max_bytes=BLOCK_BYTES)):
        block_id = TaskContext.get().partitionId() << 32 | block_index
        block = NgramBlock(batch["text"], model.order, model.crown, model.shards)
        ngram_indices = pa.ListArray.from_arrays(
            lengths_to_offsets(block.lengths), block.numbers
        )
        layout = serialize_batch(
            pa.record_batch({"id": batch["id"], "numbers": ngram_indices})
        )
        for columns in (block.packets(), {"shard": [~block_id], "arrays": [[layout]]}):
            yield pa.record_batch(
                columns | {"block": np.full(len(columns["shard"]), block_id)}
            )


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Serve lookups from each shard's trie and pass layouts through. Any task can open any trie."""
    for batch in batches:
        for requests in (
            batch[row_slice] for row_slice in iter_equal_runs(batch["shard"].to_numpy())
        ):
            shard = requests["shard"][0].as_py()
            if shard < 0:
                yield requests
                continue
            trie = model.trie(shard)
            first_words = pc.list_element(requests["arrays"], 0)
            for row_slice in iter_slices(first_words, BLOCK_BYTES):
                results = trie.look_up(
                    unpack_arrays(
                        requests["arrays"][row_slice], label_types(model.order)
                    )
                )
                offsets = lengths_to_offsets(
                    pc.binary_length(first_words[row_slice]).to_numpy() // 8
                )
                yield requests[row_slice].set_column(
                    1, "arrays", pack_arrays(results, offsets)
                )


def _score_block(block_rows: pa.Table, model: LanguageModel) -> pa.Table:
    """Interpolate token probabilities from a block's lookup results and sum their logs per text."""
    arrays = block_rows.sort_by("shard")["arrays"]
    layout = deserialize_batch(arrays[0][0])
    ngram_indices = layout["numbers"].flatten().to_numpy()
    lengths = np.diff(layout["numbers"].offsets)
    results = unpack_arrays(arrays[1:], [np.int64, *[np.uint8] * 2 * (model.order - 1)])
    counts, *codes = (result[ngram_indices] for result in results)

    # Each position predicts the next token, which is the boundary token after a text's last word.
    counts = np.roll(counts, -1)
    positions = segment_positions(lengths)
    pseudocount = (
        model.discount * model.words / (model.words + 1) if model.tokens else 1.0
    )
    probabilities = (np.maximum(counts - model.discount, 0) + pseudocount) / max(
        model.tokens, 1
    )
    for lag, level_codes in enumerate(zip(codes[::2], codes[1::2])):
        discounted, backoff = (
            PROBABILITIES[np.roll(code, lag)] for code in level_codes
        )
        probabilities = np.where(
            positions >= lag, discounted + backoff * probabilities, probabilities
        )

    per_token = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10(
            (counts + 0.5) / (model.tokens + 0.5 * (model.words + 1))
        ),
        "score": np.log10(np.minimum(probabilities, 1)),
    }
    starts = lengths_to_offsets(lengths)[:-1]
    sums = {name: np.add.reduceat(values, starts) for name, values in per_token.items()}
    return pa.table({"id": layout["id"], "n_tokens": lengths.astype(np.int64)} | sums)
