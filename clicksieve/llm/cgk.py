"""Locality-sensitive hashing for edit distance using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit derived from the step and symbol decides whether
to advance. Walks over similar sequences diverge at an edit and tend to resynchronise, so their
outputs have a small Hamming distance. Hashing sampled output positions therefore makes similar
sequences likely to collide. Here, the symbols are word hashes.
"""

from typing import NamedTuple

import numpy as np

from clicksieve.llm.arrays import mix64

_SAMPLINGS_PER_WALK = 6
_PLACES_PER_SAMPLING = 4


class EmbeddingScheme(NamedTuple):
    """Random parameters for embedding windows of ``width`` symbols.

    ``coins`` holds a hash multiplier per step and walk; ``places`` a row of step indices per sample.
    """

    width: int
    coins: np.ndarray
    places: np.ndarray

    def signatures(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return signatures of shape (repetitions, windows), truncating windows at ``limits``."""
        num_walks = self.coins.shape[1]
        ends = np.minimum(starts + self.width, limits)
        pointers = np.tile(starts, (num_walks, 1))
        repetitions = np.arange(len(self.places) * num_walks).reshape(-1, num_walks, 1)
        signatures = np.repeat(mix64(repetitions), len(starts), axis=2)
        for step, multipliers in enumerate(self.coins[: self.places.max() + 1]):
            current = symbols.take(pointers, mode="clip")
            for sample in np.nonzero(self.places == step)[0]:
                emitted = np.where(pointers < ends, current, 0)
                signatures[sample] = mix64(signatures[sample] + emitted)
            pointers += (current * multipliers[:, None] >> 63).view(np.int64)
        return signatures.reshape(repetitions.size, len(starts))


def sample_embedding_scheme(
    width: int, num_walks: int, rng: np.random.Generator
) -> EmbeddingScheme:
    """Sample a scheme with positions stratified over the walk (about two steps per symbol)."""
    multipliers = rng.integers(2**64, size=(2 * width, num_walks), dtype=np.uint64) | 1
    shape = (_SAMPLINGS_PER_WALK, _PLACES_PER_SAMPLING)
    fractions = (
        np.arange(_PLACES_PER_SAMPLING) + rng.random(shape)
    ) / _PLACES_PER_SAMPLING
    return EmbeddingScheme(
        width, multipliers, (fractions * len(multipliers)).astype(int)
    )


def find_closest_passage(
    pattern: np.ndarray, symbols: np.ndarray
) -> tuple[int, int, int]:
    """Return the exact edit distance, start and end of the best substring match for ``pattern``.

    Each dynamic programming cell is encoded as ``cost * edit_cost + start``, so minimising the
    cost also propagates the alignment's start position.
    """
    edit_cost = len(symbols) + 1
    insertion_costs = np.arange(edit_cost) * edit_cost
    row = np.arange(edit_cost)
    for symbol in pattern:
        substitution_costs = row[:-1] + (symbols != symbol) * edit_cost
        row = row + edit_cost
        row[1:] = np.minimum(row[1:], substitution_costs)
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end
