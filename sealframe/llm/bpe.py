"""Byte-level BPE encoding and decoding, with parallel encoding of long documents.

Long texts are split into overlapping chunks and pre-tokenized in parallel. A chunk may start inside
a pre-token, but quickly resynchronizes with the previous chunk. The first boundary they share in
the overlap is their split point (`seam`). The pieces between split points are encoded in parallel,
giving the same token ids as encoding the whole text. Chunks with no split point, such as inside a
very long word, are merged into one piece. Texts that fit in one chunk are encoded map-side.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from sealframe.llm.batches import to_binary_array, lengths_to_offsets, split_batches
from sealframe.llm.frames import use_small_batches
from sealframe.llm.vocabulary import Vocabulary
from sealframe.operators.tuning import repartition_if_small

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128

# GPT-2's pre-tokenization pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# With this pattern, a split affects at most this many pre-tokens on either side.
_UNSTABLE_BOUNDARIES = 2

# Larger batches have a higher proportion of duplicate pre-tokens.
_ENCODE_BATCH_BYTES = 2 << 20

_IDS_PER_SLICE = 1 << 20

_INT_ARRAY_TYPE = ArrayType(IntegerType())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and the `token_ids` of its full text, without special tokens.

    Token ids are independent of the chunk sizes. Null text is treated as empty and has no tokens,
    and invalid UTF-8 becomes replacement characters. Each input row yields one output row, even
    with duplicates or nulls. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= overlap_chars <= chunk_chars:
        raise ValueError("the overlap must lie between 0 and the size of a chunk")
    use_small_batches(docs.sparkSession)
    text = F.make_valid_utf8(F.coalesce(text_column, F.lit("")))
    texts = repartition_if_small(docs).select(
        F.col(id_column).alias("id"), text.alias("text")
    )
    is_long = F.octet_length("text") > chunk_chars

    chunks = _split_into_chunks(texts.where(is_long), chunk_chars, overlap_chars)
    pieces = _stitch_chunks(
        _with_boundaries(chunks, chunk_chars, overlap_chars), chunk_chars
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("piece", "token_ids")))
    long_df = (
        _tokenize_pieces(pieces, vocabulary)
        .groupBy("id", "digest", "copies")
        .agg(F.flatten(sorted_pieces["token_ids"]).alias("token_ids"))
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
    )
    short_df = _tokenize_pieces(texts.where(~is_long), vocabulary)
    return short_df.union(long_df.select(short_df.columns)).withColumnRenamed(
        "id", id_column
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, or to null if the array is null or contains an unknown id.

    The result is binary because a token may end in the middle of a multi-byte character.
    """

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        step = max(1, len(ids) * _IDS_PER_SLICE // max(1, len(ids.values)))
        decoded = [
            vocabulary.decode(ids[i : i + step]) for i in range(0, len(ids), step)
        ]
        return pa.concat_arrays(decoded)

    return decode_ids(token_ids)


def pack_token_ids(token_ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32, the format that training data loaders expect."""

    @F.arrow_udf("binary")
    def pack_ids(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return to_binary_array(
            ids.flatten().to_numpy().astype("<i4", copy=False), offsets
        )

    return pack_ids(token_ids)


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into numbered chunks and shuffle them, collapsing duplicates into `copies`."""
    pattern = f"(?s)(?=(.{{1,{size + overlap}}}+)).{{1,{size}}}+"
    chunks = F.posexplode(F.regexp_extract_all("text", F.lit(pattern))).alias(
        "number", "text"
    )
    return (
        texts.withColumn("digest", F.sha2("text", 256))
        .select("id", "digest", chunks)
        .groupBy("id", "digest", "number", "text")
        .agg(F.count("*").alias("copies"))
    )


def _with_boundaries(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """Add `head` and `tail`: the pre-token boundaries in each overlap, relative to its start."""

    def pre_tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            boundaries = [
                _find_boundaries(chunk) for chunk in batch["text"].to_pylist()
            ]
            for name, start in (("head", 0), ("tail", size)):
                region = range(start, start + overlap)
                offsets = [
                    [end - start for end in ends if end in region]
                    for ends in boundaries
                ]
                batch = batch.append_column(
                    name, pa.array(offsets, pa.list_(pa.int32()))
                )
            yield batch

    boundary_fields = [StructField(name, _INT_ARRAY_TYPE) for name in ("head", "tail")]
    return chunks.mapInArrow(
        pre_tokenize, StructType([*chunks.schema, *boundary_fields])
    )


def _find_boundaries(chunk: str) -> list[int]:
    """Return safe split offsets. Skip those after whitespace, which is matched with a lookahead."""
    ends = list(accumulate(map(len, regex.findall(SPLIT_PATTERN, chunk))))
    return [
        end
        for end in ends[_UNSTABLE_BOUNDARIES:-_UNSTABLE_BOUNDARIES]
        if not chunk[end - 1].isspace()
    ]


def _stitch_chunks(chunks: DataFrame, size: int) -> DataFrame:
    """Reassemble chunks into numbered, non-overlapping pieces of `text` between split points."""
    window = Window.partitionBy("id", "digest").orderBy("number")
    split_point = F.array_min(F.array_intersect(F.lag("tail").over(window), "head"))
    start = F.zeroifnull("seam")
    end = size + F.zeroifnull(F.lead("seam").over(window))
    trimmed_text = F.substring("text", start + 1, end - start)
    piece_number = F.count("seam")
    trimmed = chunks.withColumn("seam", split_point).withColumns(
        {"text": trimmed_text, "piece": piece_number.over(window)}
    )
    piece_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("number", "text")))["text"], ""
    )
    group_keys = ["id", "digest", "copies", "piece"]
    return (
        trimmed.repartition(*group_keys)
        .groupBy(group_keys)
        .agg(piece_text.alias("text"))
    )


def _tokenize_pieces(pieces: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `text` column with its `token_ids`."""
    schema = StructType(
        [*pieces.drop("text").schema, StructField("token_ids", _INT_ARRAY_TYPE)]
    )
    return pieces.mapInArrow(partial(_encode_batches, vocabulary=vocabulary), schema)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall
    for batch in split_batches(batches, max_bytes=_ENCODE_BATCH_BYTES):
        pre_tokens = pa.array(
            map(pre_tokenize, batch["text"].to_pylist()), pa.list_(pa.string())
        )
        yield batch.drop_columns("text").append_column(
            "token_ids", vocabulary.encode(pre_tokens)
        )
