"""A byte-level BPE vocabulary that encodes pre-tokens to token ids and decodes ids to bytes."""

import base64
import heapq
import os
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sealframe.llm.batches import concat_bytes, lengths_to_offsets

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Vectorized merging is quadratic in pre-token length, so longer pre-tokens use a heap instead.
_MAX_VECTORIZED_LENGTH = 64

_NO_MERGE = 2**31 - 1


class Vocabulary:
    """Tokens ordered by rank. A token's rank is both its id and its merge priority."""

    def __init__(self, tokens: Sequence[bytes | None]):
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE])

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, by default from `$TOKENIZER_DIR`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as file:
            entries = (line.split() for line in file if line.strip())
            tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        return cls([tokens.get(rank) for rank in range(max(tokens) + 1)])

    def encode(self, pre_tokens: pa.ListArray) -> pa.ListArray:
        """Encode each list of pre-tokens as token ids. Each distinct pre-token is encoded once."""
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        ids = self._encode_each(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_each(self, pre_tokens: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(pre_tokens).to_numpy() > _MAX_VECTORIZED_LENGTH
        short_ids = self._merge_in_step(pre_tokens.filter(~is_long))
        long_ids = [
            self._merge_by_heap(t.encode())
            for t in pre_tokens.filter(is_long).to_pylist()
        ]
        indices = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays([short_ids, pa.array(long_ids, short_ids.type)]).take(
            indices
        )

    def _merge_in_step(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Run vectorized BPE, merging each pre-token's leftmost lowest-rank pair per iteration."""
        lengths = pc.binary_length(pre_tokens).to_numpy()
        ids = self._byte_ids[concat_bytes(pre_tokens)]
        indices = np.arange(len(lengths))
        ranks = self._rank_of(ids, np.roll(ids, -1))
        finished = [pa.array([], pa.list_(pa.int32()))]
        finished_indices = [indices[:0]]
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            finished_ids = pa.array(ids[~keep_mask], pa.int32())
            finished.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths[~can_merge]), finished_ids
                )
            )
            finished_indices.append(indices[~can_merge])

            positions = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions], keep_mask[positions + 1] = ranks[positions], False
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            lengths = lengths[can_merge] - 1
            indices = indices[can_merge]
            positions += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            for left in (positions - 1, positions):
                ranks[left] = self._rank_of(ids[left], ids.take(left + 1, mode="clip"))
        return pa.concat_arrays(finished).take(
            np.argsort(np.concatenate(finished_indices))
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))

    def _merge_by_heap(self, pre_token: bytes) -> list[int]:
        """Run BPE with a min-heap over a linked list. Sentinels and removed nodes have id -1."""
        ids = [-1, *self._byte_ids[list(pre_token)].tolist(), -1]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int:
            return self._merges.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_MERGE)

        heap = sorted(get_pair_rank(pos) << 32 | pos for pos in range(len(ids) - 1))
        while True:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank == _NO_MERGE:
                return [token for token in ids if token >= 0]
            if rank == get_pair_rank(pos):
                right = next_pos[pos]
                ids[pos], ids[right] = rank, -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    heapq.heappush(heap, get_pair_rank(left) << 32 | left)
