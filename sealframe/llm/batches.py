"""Vectorized helpers for Arrow batches: slicing, word tokenization and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take roughly 20 times the memory of the text slice they are built from.
SLICE_BYTES = 1 << 20

_SPACE = ord(" ")


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `max_bytes` over a string or binary array, never splitting a value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return iter_equal_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `max_bytes` of `column`. See `iter_slices`."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_slices(batch[column], max_bytes)
        )


def iter_equal_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    if len(keys):
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from (
            slice(*span) for span in pairwise([0, *boundaries.tolist(), len(keys)])
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: lengths [2, 0, 3] give [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the concatenated bytes of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at `offsets` and return each segment's raw bytes as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to compressed Arrow IPC so that it can be shuffled as a single value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a batch written by `serialize_batch`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_py(), options=options).read_next_batch()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words(NamedTuple):
    """A batch of texts tokenized into words on ASCII whitespace.

    Word `i` is `content[starts[i]:ends[i]]`. Text `t` contains words `bounds[t]:bounds[t + 1]` and
    occupies `content[offsets[t]:offsets[t + 1]]`, including one appended space.
    """

    content: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenize texts, treating nulls as empty. If `lower` is set, lowercase ASCII letters."""
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        content = concat_bytes(pc.ascii_lower(texts) if lower else texts)
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_whitespace = (content == _SPACE) | (
            (content >= ord("\t")) & (content <= ord("\r"))
        )
        transitions = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = transitions[0::2]
        ends = transitions[1::2]
        return cls(content, offsets, starts, ends, np.searchsorted(starts, offsets))

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their byte offsets."""
        content = self.content.copy()
        content[self.ends] = _SPACE
        deltas = np.zeros(len(content) + 1, np.int8)
        deltas[self.starts] += 1
        deltas[self.ends + 1] -= 1
        keep_mask = np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
        return content[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        n_blocks = (self.ends - self.starts + 7) // 8
        block_starts = np.repeat(self.starts, n_blocks) + 8 * segment_positions(
            n_blocks
        )
        remaining = (np.repeat(self.ends, n_blocks) - block_starts).astype(np.uint64)
        blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining, 8))
        return np.add.reduceat(
            mix64(blocks ^ mix64(remaining)), lengths_to_offsets(n_blocks)[:-1]
        )
