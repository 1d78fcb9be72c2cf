"""Exact substring deduplication across a corpus, using seed-and-extend.

1. Anchor (winnowing). Each window of `min_words` words selects its minimum-hash k-gram. Adjacent
   windows usually select the same one, so only about one word in twelve is an anchor. Identical
   windows select the same anchor, so every repeat of that length contains a repeated anchor.
2. Seed. Documents are joined on their anchors, and anchors that occur only once are dropped.
3. Extend. Each seed is extended in both directions over its *reach*, the windows that selected it.
   If the reach is identical for all occurrences of the seed, the whole reach is a match. Otherwise,
   each extension to `min_words` words, from leftmost to rightmost, is matched separately.
4. Overlapping or adjacent matches are merged into maximal repeats, which are removed.

Extensions are compared by counting their hashes rather than pairwise, so a passage in a million
documents costs a million rows. A false positive requires a hash collision on at least 96 bits.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.llm.batches import (
    Words,
    to_binary_array,
    segment_positions,
    lengths_to_offsets,
    mix64,
    split_batches,
    iter_slices,
)
from sealframe.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    checkpoint_to_storage,
    use_small_batches,
)
from sealframe.operators.joins import counted_lookup, lookup_join

MIN_WORDS = 35

_ANCHORS_SCHEMA = (
    "doc long, checksum int, anchor long, reach_hash long, first int, windows int"
)
_EXTENSIONS_SCHEMA = "doc long, checksum int, seed int, extension long, start int"
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: int, end: int>>"

# The base of the rolling hash; any odd number with well-mixed bits works.
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all occurrences of any sequence of `min_words` words that appears more than once.

    Return each row's id, cleaned text, original word count `n_words`, `n_removed`, and the maximal
    `repeats` as word positions `start` (zero-based) and `end` (exclusive). Words are split on ASCII
    whitespace and compared without normalization. Words are removed along with their trailing
    whitespace; all other text is unchanged.

    Repeats within a single text of any length count, as do duplicate rows. Rows with null or
    duplicate ids are evaluated on their own text. Null texts stay null and fully repeated texts
    become blank. Other columns are ignored, and empty input returns an empty result.
    """
    cleaned = _with_cleaned_text(
        with_document_key(docs, id_column, text_column), min_words, text_column
    )
    column_mapping = {"id": id_column, "text": text_column}
    return cleaned.select("id", "cut.*").withColumnsRenamed(column_mapping)


def with_repeats_removed(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Clean the text column as `remove_repeats` does, preserving all rows and columns.

    If `length_column` exists, it is updated to the new character count for each modified text.
    """
    cleaned = _with_cleaned_text(
        with_document_key(docs, id_column, text_column), min_words, text_column
    )
    row = F.col("row").withField(text_column, F.col("cut.text"))
    if length_column in docs.columns:
        length = F.length("cut.text").cast(docs.schema[length_column].dataType)
        is_modified = F.col("cut.n_removed") > 0
        row = row.withField(
            length_column, F.when(is_modified, length).otherwise(row[length_column])
        )
    return cleaned.select(row.alias("row")).select("row.*")


def _with_cleaned_text(
    documents: DataFrame, min_words: int, text_column: str
) -> DataFrame:
    """Return each document's `id`, `row`, and a `cut` struct of cleaned text and removal stats."""
    use_small_batches(documents.sparkSession)
    texts = documents.select(*DOCUMENT_KEY, "text")
    seeds = checkpoint_to_storage(_find_seeds(texts, min_words))
    unmatched = checkpoint_to_storage(
        _find_unmatched_extensions(texts, seeds, min_words)
    )
    seed_ranges = seeds.selectExpr(
        *DOCUMENT_KEY, "seeds.first AS firsts", "seeds.windows AS counts"
    )
    candidates = checkpoint_to_storage(
        seed_ranges.join(unmatched, DOCUMENT_KEY, "left")
    )

    window_starts_sql = (
        "flatten(zip_with(firsts, counts, (at, count) -> sequence(at, at + count - 1)))"
    )
    match_starts = F.expr(
        f"array_except({window_starts_sql}, coalesce(unmatched, array()))"
    )
    joined = lookup_join(documents.drop("text"), candidates, DOCUMENT_KEY)
    cleaned = _clean_text(F.col("row")[text_column], match_starts, min_words)
    return joined.select("id", "row", cleaned.alias("cut"))


def _find_seeds(texts: DataFrame, min_words: int) -> DataFrame:
    """Collect repeated anchors per document; `agree` means all occurrences share a reach hash."""
    anchors = texts.mapInArrow(partial(_winnow, min_words=min_words), _ANCHORS_SCHEMA)
    anchor_stats = anchors.groupBy("anchor").agg(
        F.count("*").alias("occurrences"),
        F.expr("min(reach_hash) = max(reach_hash) AS agree"),
    )
    repeated_anchors = checkpoint_to_storage(anchor_stats.where("occurrences > 1"))
    return (
        counted_lookup(anchors, repeated_anchors, "anchor", "occurrences", "inner")
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.expr(
                "collect_set(struct(hash(anchor) AS seed, first, windows, agree)) AS seeds"
            )
        )
    )


def _find_unmatched_extensions(
    texts: DataFrame, seeds: DataFrame, min_words: int
) -> DataFrame:
    """Collect, per document, the start positions of extensions that occur only once.

    A unique extension forms a single-row group, so aggregation locates it without a join back.
    """
    divergent_seeds = seeds.withColumn(
        "seeds", F.expr("filter(seeds, seed -> NOT seed.agree)")
    )
    extensions = lookup_join(
        texts, divergent_seeds.where("size(seeds) > 0"), DOCUMENT_KEY, "inner"
    ).mapInArrow(partial(_extend_seeds, min_words=min_words), _EXTENSIONS_SCHEMA)
    location_aggs = (F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start"))
    return (
        extensions.groupBy("seed", "extension")
        .agg(F.count("*").alias("occurrences"), *location_aggs)
        .where("occurrences = 1")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_list("start").alias("unmatched"))
    )


class _RollingHash:
    """A rolling hash over words that hashes any span in constant time."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        weighted = hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
        self._unshift = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        span_sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(span_sums * self._unshift[starts]).view(np.int64)


def _winnow(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor with the start (`first`) and count (`windows`) of windows selecting it."""
    ngram_size = (min_words + 2) // 3
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        window_counts = np.maximum(np.diff(words.bounds) - min_words + 1, 0)
        if not window_counts.any():
            continue
        rolling_hash = _RollingHash(words)
        ngram_hashes = rolling_hash.of(
            np.arange(len(words.starts) - ngram_size + 1), ngram_size
        )
        rows = np.repeat(np.arange(len(batch)), window_counts)
        positions = segment_positions(window_counts)
        window_starts = words.bounds[rows] + positions
        anchor_indices = _leftmost_minima(ngram_hashes, min_words - ngram_size + 1)[
            window_starts
        ]

        run_starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
        run_lengths = np.diff(run_starts, append=len(anchor_indices))
        yield _build_keyed_batch(
            batch,
            rows[run_starts],
            anchor=ngram_hashes[anchor_indices[run_starts]],
            reach_hash=rolling_hash.of(
                window_starts[run_starts], run_lengths + min_words - 1
            ),
            first=positions[run_starts].astype(np.int32),
            windows=run_lengths.astype(np.int32),
        )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    packed = (hashes >> 32 << 32) | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return packed & 0xFFFFFFFF


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and start of every `min_words`-word extension within each seed's reach."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        seeds = batch["seeds"].flatten()
        window_counts = seeds.field("windows").to_numpy()
        rows = np.repeat(
            pc.list_parent_indices(batch["seeds"]).to_numpy(), window_counts
        )
        positions = np.repeat(
            seeds.field("first").to_numpy(), window_counts
        ) + segment_positions(window_counts)
        yield _build_keyed_batch(
            batch,
            rows,
            seed=np.repeat(seeds.field("seed").to_numpy(), window_counts),
            extension=_RollingHash(words).of(words.bounds[rows] + positions, min_words),
            start=positions.astype(np.int32),
        )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOCUMENT_KEY} | columns
    )


def _clean_text(text: Column, match_starts: Column, min_words: int) -> Column:
    @F.arrow_udf(_CLEANED_SCHEMA)
    def remove_repeats_udf(texts: pa.Array, matches: pa.Array) -> pa.Array:
        chunks = [
            _remove_matches(texts[rows], matches[rows], min_words)
            for rows in iter_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    return remove_repeats_udf(text, match_starts)


def _remove_matches(
    texts: pa.Array, matches: pa.Array, min_words: int
) -> pa.StructArray:
    words = Words.of(texts)
    rows, starts, ends = _merge_matches(words, matches, min_words)
    text_ends = words.offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.content))[ends], text_ends[rows]
    )

    keep_mask = np.ones(len(words.content), bool)
    keep_mask[text_ends] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False

    def sum_per_text(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    cleaned_lengths = np.diff(words.offsets) - 1 - sum_per_text(byte_ends - byte_starts)
    cleaned_texts = to_binary_array(
        words.content[keep_mask], lengths_to_offsets(cleaned_lengths)
    ).view(pa.string())
    positions = [
        (boundary - words.bounds[rows]).astype(np.int32) for boundary in (starts, ends)
    ]
    repeats = pa.StructArray.from_arrays(positions, ["start", "end"])
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": np.diff(words.bounds),
        "n_removed": sum_per_text(ends - starts),
        "repeats": pa.ListArray.from_arrays(
            lengths_to_offsets(sum_per_text()), repeats
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _merge_matches(
    words: Words, matches: pa.Array, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge matches into repeats, returning their row indices and start/end indices in `words`."""
    rows = pc.list_parent_indices(matches).to_numpy()
    starts = np.sort(words.bounds[rows] + matches.flatten().to_numpy())
    is_new_span = (np.diff(rows, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > min_words
    )
    return (
        rows[is_new_span],
        starts[is_new_span],
        starts[np.roll(is_new_span, -1)] + min_words,
    )
