"""Binary quantization of vectors (one bit per dimension), with guaranteed error bounds on inner products.

All vectors share one random rotation, which preserves inner products and spreads each norm across all dimensions. A
rotated vector x decomposes into `alignment` times its unit sign vector c, plus a residual r orthogonal to c (following
Gao and Long, 2024). So <x, q> = alignment * <c, q> + <r, q>. The first term takes a few popcounts, and by the
Cauchy-Schwarz inequality the second is at most |r| times the norm of the component of q orthogonal to c.
"""

from dataclasses import dataclass

import numpy as np

# Queries are quantized to this many bits per dimension. Each bit costs one popcount per word of a code.
_QUERY_BITS = 5
# Error bounds are widened by this fraction of the maximum possible product, well above any floating-point error.
_ROUNDING_TOLERANCE = 1e-6


def random_rotation(dim: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim))).Q


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(
        np.uint64
    )


@dataclass(frozen=True)
class BitCodes:
    """Codes for rotated vectors: packed `signs`, projection onto the unit sign vector (`alignment`), `residual` norm."""

    signs: np.ndarray
    alignment: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> "BitCodes":
        magnitudes = np.abs(rotated)
        mean_magnitude = magnitudes.mean(axis=1)
        residual = np.linalg.norm(magnitudes - mean_magnitude[:, None], axis=1)
        return cls(
            _pack_bits(rotated >= 0),
            mean_magnitude * np.sqrt(rotated.shape[1]),
            residual,
        )

    def __getitem__(self, rows: np.ndarray) -> "BitCodes":
        return BitCodes(self.signs[rows], self.alignment[rows], self.residual[rows])

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's estimated inner product with a rotated query, and a bound on its absolute error."""
        min_value = query.min()
        step = np.ptp(query) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((query - min_value) / step).astype(np.uint8)
        quantized = min_value + step * levels

        positive_sum = np.zeros(self.signs.shape, np.uint16)
        for bit_plane in _pack_bits(
            levels >> np.arange(_QUERY_BITS, dtype=np.uint8)[::-1, None] & 1
        ):
            positive_sum = 2 * positive_sum + np.bitwise_count(self.signs & bit_plane)
        positive_sum = (
            step * positive_sum + min_value * np.bitwise_count(self.signs)
        ).sum(axis=1)
        projection = (2 * positive_sum - quantized.sum()) / np.sqrt(len(query))
        orthogonal_norm = np.sqrt(
            np.maximum(quantized @ quantized - projection * projection, 0)
        )

        query_error = np.linalg.norm(
            query - quantized
        ) + _ROUNDING_TOLERANCE * np.linalg.norm(query)
        vector_norm = np.sqrt(self.alignment**2 + self.residual**2)
        return (
            self.alignment * projection,
            self.residual * orthogonal_norm + vector_norm * query_error,
        )
