"""Extract n-grams from a block of texts and pack them by model shard."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sealframe.llm.batches import (
    Words,
    to_binary_array,
    segment_positions,
    concat_bytes,
    lengths_to_offsets,
)
from sealframe.llm.ngram_trie import Crown, context_keys, prefix_levels

# The boundary token ends each text and also serves as the context of its first word.
_BOUNDARY_HASH = np.uint64(0x5DEECE66D1234567)


def label_types(order: int) -> list[type]:
    return [np.uint64, *[np.uint32] * (order - 1)]


def ngram_hashes(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word hashes of all n-grams, and the number of n-grams per text.

    One n-gram starts at each text's leading boundary token and one at each word. N-grams are
    right-padded with boundary tokens. The leading boundary is counted in place of the end token.
    """
    words = Words.of(texts, lower=True)
    lengths = np.diff(words.bounds) + 1
    tokens = np.insert(words.hashes(), words.bounds[:-1], _BOUNDARY_HASH)
    remaining = np.repeat(lengths, lengths) - segment_positions(lengths)
    return [
        np.where(remaining > i, np.roll(tokens, -i), _BOUNDARY_HASH)
        for i in range(order)
    ], lengths


def _hashes_to_labels(hashes: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [
        array.astype(dtype) for array, dtype in zip(hashes, label_types(len(hashes)))
    ]


def prefix_keys(hashes: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams' prefixes of length one, two, and so on."""
    keys, *remaining_labels = _hashes_to_labels(hashes)
    yield keys
    for labels in remaining_labels:
        yield (keys := context_keys(keys, labels))


class NgramBlock:
    """The distinct n-grams of a block of texts, sorted by shard.

    `numbers` maps each token to the index in `ngrams` of the n-gram that starts at it. `lengths`
    holds the token count of each text.
    """

    def __init__(self, texts: pa.Array, order: int, hot_contexts: Crown, shards: int):
        hashes, self.lengths = ngram_hashes(texts, order)
        *_, distinct = prefix_levels(_hashes_to_labels(hashes))
        unique_indices = np.empty(len(distinct.keys), np.int64)
        unique_indices[distinct.of_ngrams] = np.arange(len(distinct.of_ngrams))
        hashes = [word_hashes[unique_indices] for word_hashes in hashes]

        shard_ids = (self._routes(hashes, hot_contexts) % shards).astype(
            np.min_scalar_type(shards)
        )
        sort_order = np.argsort(shard_ids, kind="stable")
        inverse_order = np.empty(len(sort_order), np.int32)
        inverse_order[sort_order] = np.arange(len(sort_order))
        self.numbers = inverse_order[distinct.of_ngrams]
        self.ngrams = [labels[sort_order] for labels in _hashes_to_labels(hashes)]
        self._shards, self._sizes = np.unique(shard_ids, return_counts=True)

    @staticmethod
    def _routes(hashes: Sequence[np.ndarray], hot_contexts: Crown) -> np.ndarray:
        """Return each n-gram's shard key: a hash of its shortest prefix that isn't hot."""
        shard_keys = hashes[0].copy()
        keys = hashes[0]
        hot_indices = np.arange(len(hashes[0]))
        for word_hashes in hashes[1:]:
            matches = hot_contexts.find(keys)[0]
            hot_indices = hot_indices[matches]
            keys = context_keys(
                keys[matches], word_hashes[hot_indices].astype(np.uint32)
            )
            # The upper hash bits separate the many followers whose 32-bit labels would collide.
            shard_keys[hot_indices] = keys + (word_hashes[hot_indices] >> 32)
        return shard_keys

    def packets(self, *extra_arrays: np.ndarray) -> dict[str, pa.Array]:
        """Return one row per `shard`, packing its n-grams and `extra_arrays` into `arrays`."""
        arrays = pack_arrays(
            [*self.ngrams, *extra_arrays], lengths_to_offsets(self._sizes)
        )
        return {"shard": pa.array(self._shards, pa.int64()), "arrays": arrays}


def pack_arrays(arrays: Sequence[np.ndarray], offsets: np.ndarray) -> pa.ListArray:
    """Split the arrays at `offsets` and return one list per segment, with each array's bytes."""
    parts = pa.concat_arrays([to_binary_array(array, offsets) for array in arrays])
    segment_order = np.arange(len(parts)).reshape(len(arrays), -1).T.ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(offsets)) * len(arrays), parts.take(segment_order)
    )


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtypes: Sequence[type]
) -> list[np.ndarray]:
    """Invert `pack_arrays` by concatenating the segments of each array."""
    return [
        concat_bytes(pc.list_element(packed, i)).view(dtype)
        for i, dtype in enumerate(dtypes)
    ]
