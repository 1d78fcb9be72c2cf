"""Elias-Fano encoding of non-decreasing sequences, with vectorized queries on the encoded data.

For `n` values up to `u`, the low `log2(u / n)` bits are stored verbatim. The high parts are stored
as unary-coded gaps: value `i` sets bit `i + high part`. This adds about two bits per value.
"""

import numpy as np

from sealframe.llm.batches import lengths_to_offsets

_HEADER_WORDS = 2


class EliasFano:
    """A view over the 64-bit words produced by `encode`, which may be memory-mapped."""

    def __init__(self, words: np.ndarray):
        self._count, self._low_bits = words[:_HEADER_WORDS].tolist()
        high_offset = _HEADER_WORDS + _count_low_words(self._count, self._low_bits)
        self._lows = words[_HEADER_WORDS:high_offset]
        self._ones = _Selector(words[high_offset:].view(np.uint8))

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values, count = values.astype(np.uint64), len(values)
        max_value = int(values[-1]) if count else 0
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)

        low_words = np.zeros(_count_low_words(count, low_bits), np.uint64)
        word_index, shift = _word_and_shift(np.arange(count), low_bits)
        low_parts = values & ((1 << low_bits) - 1)
        np.add.at(low_words, word_index, low_parts << shift)
        np.add.at(low_words, word_index + 1, low_parts >> (64 - shift))

        high_bitmap = np.zeros(((max_value >> low_bits) + count) // 64 * 64 + 64, bool)
        high_bitmap[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        high_words = np.packbits(high_bitmap, bitorder="little").view(np.uint64)
        return np.concatenate([np.uint64([count, low_bits]), low_words, high_words])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high_parts = (self._ones.select(indices) - indices).astype(np.uint64)
        return high_parts << self._low_bits | self._low_parts(indices)

    def successors(
        self, targets: np.ndarray, starts: np.ndarray | int, ends: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the first value greater than or equal to each target within its index range.

        Return its index (the range's end if there is none) and whether it equals the target.
        Selecting on the zeros of the unary bitmap locates the bucket of values that share the
        target's high part, which is then binary searched.
        """
        zero_selector = self._ones.inverted()
        target_highs = np.minimum(
            targets >> self._low_bits, zero_selector.total
        ).astype(np.int64)

        def find_bucket_start(high: np.ndarray) -> np.ndarray:
            rank = np.clip(high - 1, 0, zero_selector.total - 1)
            return np.clip(
                np.where(high > 0, zero_selector.select(rank) - rank, 0), starts, ends
            )

        left = find_bucket_start(target_highs)
        bucket_end = find_bucket_start(target_highs + 1)
        right = bucket_end.copy()
        target_lows = targets & ((1 << self._low_bits) - 1)
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_below = self._low_parts(middle) < target_lows[active]
            left[active] = np.where(is_below, middle + 1, left[active])
            right[active] = np.where(is_below, right[active], middle)
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low_parts(left) == target_lows)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        word_index, shift = _word_and_shift(indices, self._low_bits)
        combined = self._lows[word_index] >> shift | self._lows[word_index + 1] << (
            64 - shift
        )
        return combined & ((1 << self._low_bits) - 1)


class _Selector:
    """Finds the n-th set bit in a byte array using prefix sums of per-byte popcounts."""

    # Lookup table from each byte value to the positions of its set bits.
    _PLACES = np.argsort(~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable")

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._before = lengths_to_offsets(np.bitwise_count(bits))
        self.total = int(self._before[-1])

    def inverted(self) -> "_Selector":
        return _Selector(~self._bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_index = np.searchsorted(self._before, ranks, "right") - 1
        return (
            8 * byte_index
            + self._PLACES[self._bits[byte_index], ranks - self._before[byte_index]]
        )


def _count_low_words(count: int, low_bits: int) -> int:
    """Count the words needed for the low bits, with padding to read one value past the end."""
    return count * low_bits // 64 + 2


def _word_and_shift(
    indices: np.ndarray, low_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_offset = indices * low_bits
    return bit_offset >> 6, (bit_offset & 63).astype(np.uint64)
