"""Benchmark decontamination with winnowing fingerprints, using only built-in Spark functions.

Winnowing selects the minimum k-gram hash in each sliding window as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). Two texts that share a full window select the same k-gram from it, so a
join on fingerprints finds every shared span of that length. Each match is then extended word by
word in both directions, so the result is exact even if hashes collide.

A word is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.llm.frames import DOCUMENT_KEY, with_document_key, checkpoint_to_storage
from sealframe.operators.joins import join, lookup_join

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many words matches the benchmark.
CONTAMINATION_ONE_IN = 20

# Shorter k-grams often match by chance.
_MIN_GRAM_WORDS = 4

# Java tests the ranges of a character class in order, so the most frequent comes first.
_WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"


def find_shared_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document spans that match the `text` of a benchmark item.

    Each row has the document id, the `item_id`, and the word offsets `start` (zero-based) and `end`
    (exclusive). Spans may overlap. Together they cover exactly the occurrences of `window`
    consecutive words of an item, or of the whole item if it is shorter. Edge cases are handled as
    in `measure_contamination`, except that spans from duplicate rows are deduplicated.
    """
    spans = _match_spans(
        with_document_key(docs, id_column, text_column), benchmark, window
    ).distinct()
    return spans.select(F.col("id").alias(id_column), "item_id", "start", "end")


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    one_in: int = CONTAMINATION_ONE_IN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words`, `n_hit`, sorted `item_ids` and `contaminated` flag.

    `n_hit` counts the words covered by `find_shared_spans`. Null and empty texts have no words:
    such documents are clean, and such items match nothing. Texts are never truncated. Each row is
    evaluated on its own text, even if its id is null or duplicated. Items that share an id count
    as one, and an item with a null id contributes to `n_hit` but not to `item_ids`. Other columns
    are ignored. An empty benchmark leaves all documents clean, and empty `docs` returns no rows.
    """
    documents = with_document_key(docs, id_column, text_column)
    word_counts = documents.select(*DOCUMENT_KEY, "id", _word_count().alias("n_words"))
    match_stats = checkpoint_to_storage(
        _aggregate_spans(documents, benchmark, window, one_in)
    )
    empty_item_ids = F.array().cast(match_stats.schema["item_ids"].dataType)
    return lookup_join(word_counts, match_stats, DOCUMENT_KEY).select(
        F.col("id").alias(id_column),
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", empty_item_ids).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    one_in: int = CONTAMINATION_ONE_IN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags, preserving all input columns."""
    documents = with_document_key(docs, id_column, text_column)
    match_stats = _aggregate_spans(documents, benchmark, window, one_in)
    contaminated_keys = checkpoint_to_storage(
        match_stats.where("contaminated").select(DOCUMENT_KEY)
    )
    return lookup_join(documents, contaminated_keys, DOCUMENT_KEY, "anti").select(
        "row.*"
    )


def _aggregate_spans(
    documents: DataFrame, benchmark: DataFrame, window: int, one_in: int
) -> DataFrame:
    """Compute contamination statistics for each document with at least one matching span."""
    positions = F.flatten(F.collect_set(F.expr("sequence(start, end - 1)")))
    return (
        _match_spans(documents, benchmark, window)
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            F.size(F.array_distinct(positions)).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("contaminated", F.col("n_hit") * one_in >= F.col("n_words"))
        .drop("n_words")
    )


def _match_spans(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Join documents to benchmark items on fingerprint and extend each match in both directions."""
    item_fingerprints, window_sizes = _fingerprint_benchmark(benchmark, window)
    hits = _match_fingerprints(documents, item_fingerprints, window_sizes)
    document_contexts = (
        lookup_join(documents, hits, DOCUMENT_KEY, "inner")
        .withColumn("n_words", _word_count())
        .select(
            *DOCUMENT_KEY, "id", "n_words", _explode_with_context(F.col("hits"), window)
        )
    )
    item_contexts = item_fingerprints.selectExpr(
        "fingerprint",
        "item_id",
        "need",
        "before AS item_before",
        "onward AS item_onward",
    )
    candidates = join(
        document_contexts,
        item_contexts,
        "fingerprint",
        source=hits.select(F.inline("hits")),
    )
    return (
        candidates.withColumn(
            "start", F.col("position") - _common_prefix_length("before", "item_before")
        )
        .withColumn(
            "end", F.col("position") + _common_prefix_length("onward", "item_onward")
        )
        .where("end - start >= need")
        .select(*DOCUMENT_KEY, "id", "n_words", "item_id", "start", "end")
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return item fingerprints with their minimum match length (`need`), and the window sizes used.

    Items shorter than `window` need a smaller window and share that of the shortest one. Lengths
    below `_MIN_GRAM_WORDS` each get their own, since such small windows would make longer items
    match on any common word. This gives at most five window sizes. A short item must match in
    full, so one fingerprint is enough.
    """
    min_match_words = F.col("need")
    items = benchmark.select(
        "item_id", "text", F.least(_word_count(), F.lit(window)).alias("need")
    )
    items = items.where("text IS NOT NULL AND need > 0")
    length_buckets = (
        items.where(min_match_words < window)
        .groupBy(F.least(min_match_words, F.lit(_MIN_GRAM_WORDS)))
        .min("need")
    )
    short_windows = sorted(
        (min_length for _, min_length in length_buckets.collect()), reverse=True
    )

    fingerprints = F.when(min_match_words == window, _winnow(_word_hashes(), window))
    for size in short_windows:
        fingerprints = fingerprints.when(
            min_match_words >= size, F.slice(_winnow(_word_hashes(), size), 1, 1)
        )
    item_fingerprints = items.select(
        "item_id", "need", _explode_with_context(fingerprints, window)
    )
    return checkpoint_to_storage(item_fingerprints.distinct()), [window, *short_windows]


def _match_fingerprints(
    documents: DataFrame, item_fingerprints: DataFrame, window_sizes: list[int]
) -> DataFrame:
    """Collect each document's matching fingerprints into `hits`, without shuffling any text."""
    fingerprints = _bind_once(
        _word_hashes(),
        lambda hashes: F.concat(*(_winnow(hashes, w) for w in window_sizes)),
    )
    lookup_keys = checkpoint_to_storage(
        item_fingerprints.select("fingerprint").distinct()
    )
    matches = lookup_join(
        documents.select(*DOCUMENT_KEY, F.inline(fingerprints)),
        lookup_keys,
        "fingerprint",
        "semi",
    )
    hits = F.collect_set(F.struct("position", "fingerprint")).alias("hits")
    return checkpoint_to_storage(matches.groupBy(DOCUMENT_KEY).agg(hits))


def _words() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _word_hashes() -> Column:
    return F.transform(_words(), lambda word: F.xxhash64(word))


def _word_count() -> Column:
    return F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long")


def _winnow(hashes: Column, window: int) -> Column:
    """Return the `position` and `fingerprint` of the minimum k-gram hash in each sliding window."""
    gram_words = min(window, max(_MIN_GRAM_WORDS, window // 2))

    def select_fingerprints(gram_hashes: Column) -> Column:
        # Pack the position into the low 32 bits so that ties resolve to the leftmost k-gram.
        sort_keys = F.transform(
            gram_hashes,
            lambda gram_hash, pos: F.shiftleft(gram_hash, 32).bitwiseOR(pos),
        )
        minima = F.array_distinct(
            _sliding_reduce(sort_keys, window - gram_words + 1, F.least)
        )
        positions = F.transform(
            minima, lambda key: key.bitwiseAND(0x7FFFFFFF).cast("int")
        )
        return F.transform(
            positions,
            lambda pos: F.struct(
                pos.alias("position"), gram_hashes[pos].alias("fingerprint")
            ),
        )

    return _bind_once(
        _sliding_reduce(hashes, gram_words, F.xxhash64), select_fingerprints
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` elements, using O(log(width)) passes."""
    if width == 1:
        return values
    step = width // 2

    def merge_partials(partials: Column) -> Column:
        count = F.greatest(F.size(partials) - step, F.lit(0))
        left = F.slice(partials, 1, count)
        right = F.slice(partials, 1 + step, count)
        return F.zip_with(left, right, lambda x, y: combine(x, y))

    return _bind_once(_sliding_reduce(values, width - step, combine), merge_partials)


def _explode_with_context(fingerprints: Column, window: int) -> Column:
    """Explode fingerprints into rows with context words `before` (nearest first) and `onward`."""

    def add_context(words: Column, fingerprint: Column) -> Column:
        pos = fingerprint["position"]
        lookback = F.least(pos, F.lit(window - 1))
        before = F.reverse(F.slice(words, pos - lookback + 1, lookback))
        return fingerprint.withField("before", before).withField(
            "onward", F.slice(words, pos + 1, window)
        )

    return F.inline(
        _bind_once(
            _words(),
            lambda words: F.transform(fingerprints, lambda fp: add_context(words, fp)),
        )
    )


def _common_prefix_length(left_column: str, right_column: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    mismatches = F.zip_with(left_column, right_column, lambda x, y: ~x.eqNullSafe(y))
    return (F.array_position(F.array_append(mismatches, True), True) - 1).cast("int")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), func)[0]
