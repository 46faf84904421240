"""SetSketch (Ertl, 2021), and a parity sketch that bounds the symmetric difference of two sets.

Each register stores the minimum of one exponential variable per element, quantised on a log scale
and clipped to 15 bits. The sketch of a union is the register-wise maximum, and the probability
that two sets match in a register is at least their Jaccard similarity.
"""

import math
from collections.abc import Sequence

import numpy as np

from clicksieve.llm.arrays import mix64

BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 2**15 - 1

_BISECTION_STEPS = 16


def sketch(elements: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per non-empty set from the sets' concatenated element hashes."""
    hashes32 = (elements >> 32).astype(np.uint32) | 1
    multipliers = mix64(np.arange(1, num_registers + 1)).astype(np.uint32) | 1
    # The hash-to-exponential transform is monotonic, so it can be applied after taking the minimum.
    min_hashes = np.array(
        [np.minimum.reduceat(hashes32 * factor, offsets) for factor in multipliers]
    ).T
    exponential = -np.log1p(min_hashes / -(2.0**32)) / RATE
    values = np.floor(1 - np.log(exponential) / math.log(BASE))
    return values.clip(0, MAX_REGISTER_VALUE).astype(np.uint16, order="C")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band's registers, together with its band index, to a signed 64-bit key."""
    bands = sketches.reshape(
        len(sketches), sketches.shape[1] // rows_per_band, rows_per_band
    )
    keys = mix64(np.arange(1, bands.shape[1] + 1))
    for row in range(rows_per_band):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


class JointLikelihood:
    """The likelihood of each sketch pair as a function of Jaccard similarity, given the set sizes.

    Counting greater and smaller registers as well as equal ones improves the estimate for sets
    of different sizes.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> None:
        greater = (left > right).sum(axis=1)
        less = (left < right).sum(axis=1)
        self._counts = np.array([greater, less, left.shape[1] - greater - less])
        self._shares = np.array([left_size, right_size]) / (left_size + right_size)

    def log(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive_fractions = self._shares - self._shares[::-1] * similarity
        mismatch_probs = -np.log1p(exclusive_fractions * (1 / BASE - 1)) / math.log(
            BASE
        )
        probs = np.vstack([mismatch_probs, 1 - mismatch_probs.sum(axis=0)])
        return (self._counts * np.log(probs.clip(min=1e-300))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood estimate of the similarity.

        The log-likelihood is concave, so its maximum can be found by bisection on the slope.
        """
        high = self._shares.min(axis=0) / self._shares.max(axis=0)
        low = np.zeros_like(high)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            is_increasing = self.log(mid + 1e-7) > self.log(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2


def parity(elements: np.ndarray) -> bytes:
    """Build a bitmap of bucket count parities, with at least two buckets per distinct element."""
    num_buckets = max(512, 2 << len(elements).bit_length())
    counts = np.bincount(
        elements.view(np.int64) & (num_buckets - 1), minlength=num_buckets
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


class ParityBound:
    """A guaranteed lower bound on the size of the symmetric difference of two sets.

    Shared elements cancel out, so every bucket with mismatched parity contains an element that is
    in only one set. The wider sketch of a pair is XOR-folded to the narrower one's width.
    """

    def __init__(self, parities: Sequence[bytes]) -> None:
        self._widths = np.array([len(bitmap) // 8 for bitmap in parities])
        self._parities = parities
        self._folded: dict[int, np.ndarray] = {}

    def differing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        widths = np.minimum(self._widths[left], self._widths[right])
        counts = np.zeros(len(widths), np.int64)
        for width in np.unique(widths).tolist():
            folded = self._fold(width)
            pairs = np.flatnonzero(widths == width)
            row_index = np.cumsum(self._widths >= width) - 1
            diff_bits = folded[row_index[left[pairs]]] ^ folded[row_index[right[pairs]]]
            counts[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        return counts

    def _fold(self, width: int) -> np.ndarray:
        if width not in self._folded:
            indices = np.flatnonzero(self._widths >= width)
            data = np.frombuffer(
                b"".join(self._parities[i] for i in indices), np.uint64
            )
            chunk_counts = self._widths[indices] // width
            offsets = np.cumsum(chunk_counts) - chunk_counts
            self._folded[width] = np.bitwise_xor.reduceat(
                data.reshape(-1, width), offsets
            )
        return self._folded[width]
