"""Binary quantisation of vectors, with guaranteed bounds on their inner products with any query.

Vectors are centred and randomly rotated, and a code stores the signs of the result (Gao and Long,
"RaBitQ", 2024). If ``s`` is the unit vector that a code represents, a vector decomposes as
``a s + r``. Its *alignment* ``a`` is stored, along with the norm of the residual ``r``, which is
orthogonal to ``s``. A query's inner product with ``s`` is computed by popcounts over its bit
planes. By Cauchy-Schwarz, its inner product with ``r`` is at most ``|r|`` times the norm of the
query component orthogonal to ``s``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_QUERY_BITS = 4
# Rounding tolerance, relative to the norms involved. A square root amplifies 1e-16 error to 1e-8.
_EPSILON = 1e-6


def random_rotation_matrix(dim: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]


class Codes(NamedTuple):
    """Binary-quantised vectors. ``bits`` has one column per vector and one row per 64 dimensions."""

    centre: np.ndarray
    bits: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> "Codes":
        centre = rotated.mean(axis=0)
        magnitudes = np.abs(rotated - centre)
        mean_magnitude = magnitudes.mean(axis=1, keepdims=True)
        alignments = mean_magnitude[:, 0] * np.sqrt(len(centre))
        bits = np.ascontiguousarray(_words(rotated > centre).T)
        return cls(
            centre,
            bits,
            alignments,
            np.linalg.norm(magnitudes - mean_magnitude, axis=1),
        )

    def take(self, indices: np.ndarray) -> "Codes":
        return Codes(
            self.centre, *(column.take(indices, axis=-1) for column in self[1:])
        )

    def intervals(self, rotated: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner products with all vectors, and their error bounds."""
        sqrt_dim = np.sqrt(len(self.centre))
        mins = rotated.min(axis=1, keepdims=True)
        step = np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1)
        quantised = np.rint((rotated - mins) / np.where(step > 0, step, 1)).astype(
            np.uint8
        )
        dequantised = mins + step * quantised
        errors, norms = (
            np.linalg.norm(rows, axis=1) for rows in (rotated - dequantised, rotated)
        )
        bit_planes = np.stack(
            [_words(quantised >> bit & 1) for bit in range(_QUERY_BITS)], axis=1
        )
        popcounts = np.bitwise_count(self.bits).sum(axis=0, dtype=float)
        norm_bound = np.linalg.norm(self.centre) + (
            self.alignments + self.residuals
        ).max(initial=0)

        for i, (error, norm) in enumerate(zip(errors, norms, strict=True)):
            bit_products = np.zeros(len(popcounts), np.int32)
            for plane in bit_planes[i, ::-1]:
                bit_products <<= 1
                for query_word, code_words in zip(plane, self.bits, strict=True):
                    bit_products += np.bitwise_count(code_words & query_word)
            projection = bit_products * (2 * step[i] / sqrt_dim) + popcounts * (
                2 * mins[i] / sqrt_dim
            )
            projection -= dequantised[i].sum() / sqrt_dim
            min_projection = np.clip(np.abs(projection) - error, 0, norm)
            error_bounds = self.residuals * np.sqrt(
                (norm - min_projection) * (norm + min_projection)
            )
            error_bounds += self.alignments * error + _EPSILON * norm * norm_bound
            yield self.alignments * projection + rotated[i] @ self.centre, error_bounds


def _words(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)
