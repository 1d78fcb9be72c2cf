"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance `d` if and only if a midpoint exists between them. Each
distinct fingerprint is therefore exploded into all variants within half that distance, and
fingerprints that share a variant become candidates. Fingerprints are deduplicated first, so bucket
size is bounded by the size of the Hamming ball. Each candidate is compared only with the one
closest to the variant, which yields the same connected components as an all-pairs comparison.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sealframe.llm.batches import (
    Words,
    segment_positions,
    lengths_to_offsets,
    iter_slices,
)
from sealframe.llm.components import with_component_minimum
from sealframe.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    checkpoint_to_storage,
    use_small_batches,
)
from sealframe.operators.joins import counted_lookup, lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than
    `shingle_words` is treated as a single shingle. Null and blank texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_simhashes(texts[rows], shingle_words)
            for rows in iter_slices(texts)
        ]
        return pa.array(np.concatenate(chunks).view(np.int64))

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the minimum id in its component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Texts are never
    truncated, and all texts without words form one group. Duplicate rows and ids are treated as
    ordinary documents. `component_id` is null only if every id in the group is null. Other columns
    are ignored, and empty input returns an empty result.
    """
    grouped = _group_by_simhash(
        with_document_key(docs, id_column, text_column), shingle_words, max_distance
    )
    return grouped.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by row content.
    """
    documents = with_document_key(docs, id_column, text_column)
    representatives = _group_by_simhash(documents, shingle_words, max_distance).where(
        "rank = first"
    )
    key_counts = checkpoint_to_storage(representatives.groupBy(DOCUMENT_KEY).count())
    unique_docs = lookup_join(
        documents, key_counts.where("count = 1"), DOCUMENT_KEY, "semi"
    )
    tied_docs = lookup_join(
        documents,
        checkpoint_to_storage(key_counts.where("count > 1")),
        DOCUMENT_KEY,
        "semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy(F.md5(F.to_json("row")))
    )
    deduplicated_docs = tied_docs.withColumn("place", row_number).where("place = 1")
    return unique_docs.select("row.*").union(deduplicated_docs.select("row.*"))


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (`source`, `target`) edges between distinct fingerprints within `max_distance`.

    Any two fingerprints within that distance are connected by a path of at most two edges.
    """
    radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius + 1)
        for bits in combinations(range(_BITS), num_flips)
    ]
    mask_array = F.from_json(
        F.lit(str(np.uint64(masks).view(np.int64).tolist())), "array<bigint>"
    )
    variants = fingerprints.select(
        "fingerprint", F.explode(mask_array).alias("mask")
    ).selectExpr("fingerprint ^ mask AS variant", "fingerprint AS target")
    distance_window = Window.partitionBy("variant").orderBy(
        F.expr("bit_count(variant ^ target)"), "target"
    )
    candidates = variants.select(
        F.first("target").over(distance_window).alias("source"), "target"
    )
    return candidates.where(
        f"bit_count(source ^ target) BETWEEN 1 AND {max_distance}"
    ).distinct()


def _group_by_simhash(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `fingerprint`, `rank`, and its group's minimum rank as `first`."""
    use_small_batches(documents.sparkSession)
    fingerprints = checkpoint_to_storage(
        documents.select(
            *DOCUMENT_KEY, "id", fingerprint("text", shingle_words).alias("node")
        )
    ).withColumn("rank", F.expr("struct(id IS NULL AS unnamed, id, checksum)"))
    nodes = fingerprints.groupBy("node").agg(
        F.min("rank").alias("best"), F.count("*").alias("copies")
    )
    edges = link_similar_fingerprints(
        nodes.selectExpr("node AS fingerprint"), max_distance
    )
    groups = (
        with_component_minimum(nodes, edges, "best")
        .where("copies > 1 OR minimum IS NOT NULL")
        .selectExpr("node", "copies", "coalesce(minimum, best) AS first")
    )
    return counted_lookup(
        fingerprints, checkpoint_to_storage(groups), "node", "copies"
    ).selectExpr(
        *DOCUMENT_KEY,
        "id",
        "node AS fingerprint",
        "rank",
        "coalesce(first, rank) AS first",
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(texts, lower=True)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingle_starts = np.repeat(words.bounds[:-1], shingle_counts) + segment_positions(
        shingle_counts
    )
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )

    content, offsets = words.single_spaced()
    spans = zip(offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(content[start:end], _SEED) for start, end in spans], np.uint64
    )

    nonempty_rows = np.flatnonzero(shingle_counts)
    starts = lengths_to_offsets(shingle_counts)[nonempty_rows]
    fingerprints = np.zeros(len(shingle_counts), np.uint64)
    for bit in range(_BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[nonempty_rows] |= (
            2 * bit_counts > shingle_counts[nonempty_rows]
        ).astype(np.uint64) << bit
    return fingerprints
