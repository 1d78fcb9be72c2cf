"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction. A vector passes it if their inner product exceeds a threshold, meaning
that the vector lies in a spherical cap around it. Similar vectors often share a cap; others rarely.

A code consists of a few small codebooks of random codewords, and summing one codeword per codebook
gives a direction. A vector's matching filters can therefore be list-decoded from its inner products
with the codewords, without scanning every filter. The codewords are Gaussian, so these products are
standard normal for any unit vector, and the same parameters work for any dataset and dimension.
"""

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BOOK_WORDS = 512

# Maximum fraction of the sphere covered by one cap, even for very small datasets.
_MAX_CAP_SHARE = 0.01

# Directions within a code share codewords, so a vector tends to pass several or none. Many small
# codes therefore reach the target recall with fewer filters per vector than a few large ones.
_FILTERS_PER_CODE = 0.25

_TRIAL_PAIRS = 10_000


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class CapFilters:
    """Filters from `codes` independent codes, each with `books` codebooks of `words` codewords."""

    codes: int
    books: int
    words: int
    threshold: float
    seed: int

    @classmethod
    def design(
        cls, cap_share: float, cosine: float, recall: float, seed: int
    ) -> "CapFilters":
        """Choose parameters so a pair with similarity `cosine` collides with probability `recall`.

        Each cap covers `cap_share` of the sphere. The collision rate per code is simulated.
        """
        cap_share = min(cap_share, _MAX_CAP_SHARE)
        n_directions = _FILTERS_PER_CODE / cap_share
        books = max(2, math.ceil(math.log(n_directions, _MAX_BOOK_WORDS)))
        words = math.ceil(n_directions ** (1 / books))
        code = cls(
            1,
            books,
            words,
            NormalDist(0, math.sqrt(books)).inv_cdf(1 - cap_share),
            seed,
        )

        shape = (2, _TRIAL_PAIRS, books, words)
        left, noise = np.random.default_rng(seed).standard_normal(shape, np.float32)
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        collisions = set(zip(*code.decode(left))) & set(zip(*code.decode(right)))
        collision_rate = max(len({pair for pair, _ in collisions}), 1) / _TRIAL_PAIRS
        return replace(
            code, codes=math.ceil(math.log1p(-recall) / math.log1p(-collision_rate))
        )

    def word_matrices(self, dimension: int) -> np.ndarray:
        """Return one matrix per code, with its codewords as columns, ordered by codebook."""
        shape = (self.codes, dimension, self.books * self.words)
        return np.random.default_rng([self.seed, dimension]).standard_normal(
            shape, np.float32
        )

    def passed(
        self, vectors: np.ndarray, matrices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match count per unit vector and the matching filter ids, ordered by vector."""
        rows, filter_ids = [], []
        for code, matrix in enumerate(matrices):
            hits, directions = self.decode(
                (vectors @ matrix).reshape(-1, self.books, self.words)
            )
            rows.append(hits)
            filter_ids.append(code * self.words**self.books + directions)
        rows = np.concatenate(rows)
        ordered_filter_ids = np.concatenate(filter_ids)[np.argsort(rows, kind="stable")]
        return np.bincount(rows, minlength=len(vectors)), ordered_filter_ids

    def decode(self, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and directions whose summed `products[row, book, word]` meet `threshold`.

        Search one codebook at a time, pruning candidates that can no longer reach the threshold.
        """
        rows = np.arange(len(products))
        max_products = products.max(axis=2)
        directions = np.zeros(len(rows), np.int64)
        sums = np.zeros(len(rows))
        for book in range(self.books):
            candidate_sums = sums[:, None] + products[rows, book]
            min_required = self.threshold - max_products[rows, book + 1 :].sum(axis=1)
            candidate_idx, word_idx = np.nonzero(
                candidate_sums >= min_required[:, None]
            )
            rows = rows[candidate_idx]
            sums = candidate_sums[candidate_idx, word_idx]
            directions = directions[candidate_idx] * self.words + word_idx
        return rows, directions
