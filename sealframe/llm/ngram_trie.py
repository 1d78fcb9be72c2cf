"""One shard of an n-gram model: a trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

N-grams are passed as one label array per word position. The first word's label is its 64-bit hash.
Later words only need to be unique among their siblings, so they use the lower 32 bits of the hash.

A level's nodes are sorted by parent and label. Each level below the first stores four arrays:
- monotonic pointers to the first child of each parent;
- the labels, offset by the last stored value before their sibling group to keep them monotonic;
- each node's discounted probability given its parent, quantised to one byte;
- each parent's backoff weight (the probability mass for shorter contexts), quantised to one byte.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from sealframe.llm.batches import lengths_to_offsets, mix64
from sealframe.llm.elias_fano import EliasFano

# Codebook for the one-byte codes: 1 down to 1e-14, with the finest steps near 1, followed by 0.
_DECADES = 14
_CERTAIN, _IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(10 ** (-_DECADES * np.linspace(0, 1, _IMPOSSIBLE) ** 2), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Encode positive probabilities as one-byte codes. Index `PROBABILITIES` to decode them."""
    scaled = np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1))
    return np.rint(scaled * (_IMPOSSIBLE - 1)).astype(np.uint8)


def context_keys(parent_keys: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the keys of the parent contexts extended by one word. A unigram's key is its label."""
    return mix64(mix64(parent_keys) + labels)


class Crown(NamedTuple):
    """The table of hot contexts: those so frequent that their children are split across shards.

    For each of the sorted `keys`, `parents` holds the index of the context without its last word,
    or -1. `counts` and `followers` hold the context's global occurrence count and number of
    distinct next words, which cannot be computed from a single shard.
    """

    keys: np.ndarray
    parents: np.ndarray
    counts: np.ndarray
    followers: np.ndarray

    @classmethod
    def of(cls, buffer) -> "Crown":
        """Return a zero-copy view of a serialized table, such as a memory-mapped file."""
        keys, *columns = (
            array[:-1] for array in _decode_frames(np.frombuffer(buffer, np.uint64))
        )
        return cls(keys, *(array.view(np.int64) for array in columns))

    def content(self) -> bytes:
        """Serialize the table to bytes."""
        return b"".join(map(_encode_frame, self))

    def probabilities(self, indices: np.ndarray, discount: float) -> np.ndarray:
        """Return the discounted probability of each context's last word given its parent."""
        return (self.counts[indices] - discount) / self.counts[self.parents[indices]]

    def backoffs(self, indices: np.ndarray, discount: float) -> np.ndarray:
        """Return the backoff weights of the contexts at `indices`."""
        return discount * self.followers[indices] / self.counts[indices]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching keys, both in the input and in this table."""
        if not len(self.keys):
            return np.zeros(0, int), np.zeros(0, int)
        table_indices = np.searchsorted(self.keys[:-1], keys)
        matches = np.flatnonzero(self.keys[table_indices] == keys)
        return matches, table_indices[matches]


class PrefixLevel(NamedTuple):
    """The distinct n-gram prefixes of one length, sorted by `parents` and `labels`."""

    parents: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    of_ngrams: np.ndarray


def prefix_levels(ngrams: Sequence[np.ndarray]) -> Iterator[PrefixLevel]:
    """Yield the trie levels of the n-grams, from the shortest prefixes to the longest."""
    keys, nodes = np.unique(ngrams[0], return_inverse=True)
    yield PrefixLevel(np.zeros(len(keys), int), keys, keys, nodes)
    for word_labels in ngrams[1:]:
        pairs, nodes = np.unique(nodes << 32 | word_labels, return_inverse=True)
        parents = pairs >> 32
        labels = (pairs & 0xFFFFFFFF).view(np.uint64)
        keys = context_keys(keys[parents], labels)
        yield PrefixLevel(parents, labels, keys, nodes)


class BuiltTrie(NamedTuple):
    """A trie's serialized `content`, with counts of its nodes that are not hot contexts.

    `words` counts such nodes in the first level. `followers` counts them under each hot context,
    and `places` holds the indices of those contexts in the hot-context table.
    """

    content: bytes
    words: int
    places: np.ndarray
    followers: np.ndarray


def build_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    hot_contexts: Crown,
    discount: float,
) -> BuiltTrie:
    """Build a serialized trie with absolute discounting. Counts of duplicate n-grams are summed."""
    levels = prefix_levels(ngrams)
    contexts = next(levels)
    context_counts = np.bincount(contexts.of_ngrams, counts)
    arrays = [
        EliasFano.encode(contexts.labels),
        EliasFano.encode(lengths_to_offsets(context_counts)),
    ]
    num_words = len(context_counts) - len(hot_contexts.find(contexts.keys)[0])
    follower_stats = []
    for nodes in levels:
        follower_counts = np.bincount(nodes.parents)
        node_counts = np.bincount(nodes.of_ngrams, counts)
        hot_indices, table_indices = hot_contexts.find(contexts.keys)
        hot_follower_counts = np.bincount(
            nodes.parents[hot_contexts.find(nodes.keys)[0]],
            minlength=len(follower_counts),
        )
        context_counts[hot_indices] = hot_contexts.counts[table_indices]
        follower_stats.append(
            [table_indices, (follower_counts - hot_follower_counts)[hot_indices]]
        )
        pointers = lengths_to_offsets(follower_counts)
        bases = lengths_to_offsets(nodes.labels[pointers[1:] - 1]).view(np.uint64)
        arrays += [
            EliasFano.encode(pointers),
            EliasFano.encode(bases[nodes.parents] + nodes.labels),
            quantise((node_counts - discount) / context_counts[nodes.parents]),
            quantise(discount * follower_counts / context_counts),
        ]
        contexts, context_counts = nodes, node_counts
    return BuiltTrie(
        b"".join(map(_encode_frame, arrays)), num_words, *np.hstack(follower_stats)
    )


class _Level(NamedTuple):
    pointers: EliasFano
    labels: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    def children(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given label, or -1 if there is none."""
        starts, ends = (self.pointers[i].view(np.int64) for i in (parents, parents + 1))
        bases = np.where(starts > 0, self.labels[np.maximum(starts - 1, 0)], 0)
        children, is_match = self.labels.successors(bases + labels, starts, ends)
        return np.where(is_match, children, -1)


class Trie:
    """A view of a trie serialized by `build_trie`, such as a memory-mapped file."""

    def __init__(self, buffer, hot_contexts: Crown, discount: float):
        arrays = _decode_frames(np.frombuffer(buffer, np.uint64))
        self._words = EliasFano(next(arrays))
        self._counts = EliasFano(next(arrays))
        self._levels = [
            _Level(
                EliasFano(pointers),
                EliasFano(labels),
                *(c.view(np.uint8) for c in codes)
            )
            for pointers, labels, *codes in zip(*[arrays] * len(_Level._fields))
        ]
        self._crown = hot_contexts
        self._discount = discount

    def look_up(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the count of each n-gram's first word, then two codes for each later word.

        The codes are the word's discounted probability given its context, and that context's
        backoff weight. Unseen n-grams have probability 0, and unseen contexts have weight 1.
        """
        query_levels = prefix_levels(ngrams)
        contexts = next(query_levels)
        nodes, is_known = self._words.successors(contexts.labels, 0, len(self._words))
        counts = np.zeros(len(nodes), np.int64)
        counts[is_known] = (
            self._counts[nodes[is_known] + 1] - self._counts[nodes[is_known]]
        )
        hot_indices, table_indices = self._crown.find(contexts.keys)
        counts[hot_indices] = self._crown.counts[table_indices]
        results = [counts[contexts.of_ngrams]]
        nodes = np.where(is_known, nodes, -1)

        for level, prefixes in zip(self._levels, query_levels):
            backoffs = np.where(nodes >= 0, level.backoffs[nodes], _CERTAIN)
            backoffs[hot_indices] = quantise(
                self._crown.backoffs(table_indices, self._discount)
            )
            nodes = nodes[prefixes.parents]
            active = np.flatnonzero(nodes >= 0)
            nodes[active] = level.children(nodes[active], prefixes.labels[active])
            probabilities = np.where(
                nodes >= 0, level.probabilities[nodes], _IMPOSSIBLE
            )
            hot_indices, table_indices = self._crown.find(prefixes.keys)
            probabilities[hot_indices] = quantise(
                self._crown.probabilities(table_indices, self._discount)
            )
            results += [probabilities[prefixes.of_ngrams], backoffs[contexts.of_ngrams]]
            contexts = prefixes
        return results


def _encode_frame(array: np.ndarray) -> bytes:
    """Pad an array with 1 to 8 bytes to a 64-bit boundary, and prefix its length in words."""
    num_words = array.nbytes // 8 + 1
    return np.uint64(num_words).tobytes() + array.tobytes().ljust(8 * num_words, b"\0")


def _decode_frames(buffer: np.ndarray) -> Iterator[np.ndarray]:
    while len(buffer):
        array, buffer = np.split(buffer[1:], [int(buffer[0])])
        yield array
