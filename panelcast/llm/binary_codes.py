"""Learned binary codes for vectors, with exact Hamming-distance search."""

from dataclasses import dataclass

import numpy as np

from panelcast.llm.arrays import sizes_to_offsets, concat_ranges

_ROTATION_ITERATIONS = 20


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as projection sign bits, packed into one 16-bit integer per substring."""

    directions: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, substrings: int, substring_bits: int, seed: int
    ) -> "Coder":
        """Learn rotations by iterative quantization (Gong and Lazebnik, 2011).

        A rotation yields one bit per dimension, so longer codes use several rotations with
        different random initializations.
        """
        if not 1 <= substring_bits <= 15 or substrings % 4:
            raise ValueError("substrings have 1 to 15 bits and come in fours")
        unit_vectors = normalize_vectors(sample)
        num_bits = substrings * substring_bits
        dimensions = sample.shape[1]
        rng = np.random.default_rng(seed)
        rotations = []
        for bit_offset in range(0, num_bits, dimensions):
            init_matrix = rng.standard_normal(
                (dimensions, min(dimensions, num_bits - bit_offset))
            )
            rotation = np.linalg.qr(init_matrix).Q
            for _ in range(_ROTATION_ITERATIONS):
                # Regularize toward the previous rotation to resolve zero-variance directions.
                cross_cov = (
                    unit_vectors.T @ np.sign(unit_vectors @ rotation) + 1e-3 * rotation
                )
                u, _, vh = np.linalg.svd(cross_cov, full_matrices=False)
                rotation = u @ vh
            rotations.append(rotation)
        return cls(np.hstack(rotations), substring_bits)

    @property
    def dimensions(self) -> int:
        return self.directions.shape[0]

    @property
    def substrings(self) -> int:
        return self.directions.shape[1] // self.substring_bits

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = normalize_vectors(vectors) @ self.directions > 0
        grouped = bits.reshape(len(vectors), self.substrings, self.substring_bits)
        return grouped @ (1 << np.arange(self.substring_bits, dtype=np.int16))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors, rescaling first to avoid underflow and overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class MultiIndexHashTables:
    """An index of binary codes with one hash table per substring.

    With ``m`` substrings, a code within ``m * r + a`` bits of the query is within ``r`` bits of it
    in one of the first ``a + 1`` substrings, or within ``r - 1`` bits in one of the others. Probing
    those Hamming balls therefore retrieves every such code.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self.words = np.ascontiguousarray(codes).view(np.uint64).T.copy()
        self.tables = codes.shape[1]
        self.table_starts = np.arange(self.tables) << substring_bits
        keys = (codes + self.table_starts).ravel()
        self.rows = (np.argsort(keys, kind="stable") // self.tables).astype(np.int32)
        self.sizes = np.bincount(keys, minlength=self.tables << substring_bits)
        self.starts = sizes_to_offsets(self.sizes)
        masks = np.arange(1 << substring_bits)
        self.shells = [
            masks[np.bitwise_count(masks) == bits] for bits in range(substring_bits + 1)
        ]

    def around(self, code: np.ndarray, k: int, margin: int) -> np.ndarray:
        """Return the row indices of codes at most ``margin`` bits beyond the ``k``-th nearest."""
        sentinel = self.tables * len(self.shells)
        distances = np.full(self.words.shape[1], sentinel, np.int32)
        histogram = np.zeros(sentinel, np.int64)
        query = code.view(np.uint64)[:, None]
        searched_radius, radius = -1, sentinel - 1
        while searched_radius < radius:
            num_flips, start = divmod(searched_radius + 1, self.tables)
            stop = min(self.tables, start + radius - searched_radius)
            keys = (
                (code + self.table_starts)[start:stop, None] ^ self.shells[num_flips]
            ).ravel()
            is_hit = np.zeros(len(distances), bool)
            is_hit[self.rows[concat_ranges(self.starts[keys], self.sizes[keys])]] = True
            new_rows = np.flatnonzero(is_hit & (distances == sentinel))
            differing_bits = np.bitwise_count(self.words.take(new_rows, axis=1) ^ query)
            distances[new_rows] = new_distances = differing_bits.sum(
                axis=0, dtype=np.int32
            )
            histogram += np.bincount(new_distances, minlength=sentinel)
            searched_radius += stop - start
            radius = min(radius, int(np.searchsorted(histogram.cumsum(), k)) + margin)
        return np.flatnonzero(distances <= radius)
