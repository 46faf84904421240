"""Vectorised NumPy helpers for processing batches of texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored in flat arrays.

    Text ``i`` spans words ``bounds[i]:bounds[i + 1]``. ``starts`` and ``ends`` are code point
    offsets within each word's text. A word's hash is the sum of its character hashes, and
    ``sums`` holds the prefix sums of the character hashes across all words.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def stems(self, prefix_len: int) -> np.ndarray:
        """Hash each word's prefix as an approximate stem shared by its inflected forms."""
        lengths = self.ends - self.starts
        offsets = np.cumsum(lengths) - lengths
        return (
            self.sums[offsets + lengths.clip(max=prefix_len)]
            - self.sums[offsets]
            + prefix_len
        )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of a non-null column."""
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy() + 1, chunk_bytes
        ):
            yield batch[rows]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(run_start_mask(offsets // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash using the SplitMix64 shifts and multipliers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram."""
    count = max(0, len(hashes) - n + 1)
    ngrams = hashes[:count]
    for offset in range(1, n):
        ngrams = mix64(ngrams) + hashes[offset : offset + count]
    return ngrams


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)


def map_code_points(codes: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map code points to integers, calling ``func`` once per distinct character."""
    lookup = np.zeros(codes.max() + 1, np.int32)
    lookup[codes] = 1
    unique_codes = np.flatnonzero(lookup)
    lookup[unique_codes] = [func(chr(code)) for code in unique_codes.tolist()]
    return lookup[codes]


def letters_and_digits(character: str) -> str:
    """Normalise a character for :func:`split_words`, ignoring case and punctuation."""
    return character.casefold()[0] if character.isalnum() else ""


def split_words(
    texts: Sequence[str],
    normalise: Callable[[str], str],
    is_standalone: Callable[[str], bool] | None = None,
) -> TokenizedTexts:
    """Tokenise ``texts`` and hash each word in a few vectorised passes over the code points.

    Args:
        normalise: Maps a character to its normalised form, or to an empty string for a separator.
            It must treat a space as a separator.
        is_standalone: Returns true for characters that form a single-character word.
    """

    def encode_character(character: str) -> int:
        return ord(normalised) + 1 if (normalised := normalise(character)) else 0

    codes = code_points(f" {' '.join(texts)} ")
    symbols = map_code_points(codes, encode_character)
    in_word = symbols != 0
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    if is_standalone:
        standalone = map_code_points(codes, is_standalone) != 0
        splits = np.flatnonzero(
            in_word[1:] & in_word[:-1] & (standalone[1:] | standalone[:-1])
        )
        word_boundaries = np.sort(
            np.concatenate([word_boundaries, splits, splits]), kind="stable"
        )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    lengths = ends - starts
    char_hashes = mix64(symbols[in_word] + (concat_ranges(0, lengths) << 21))
    sums = np.cumulative_sum(char_hashes, include_initial=True)
    hashes = np.diff(sums[np.cumulative_sum(lengths, include_initial=True)])

    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
    return TokenizedTexts(
        hashes, starts - base_offsets, ends - base_offsets, bounds, sums
    )
