"""Executor-side steps of near-duplicate detection: sketching, candidate filtering, verification."""

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicksieve.llm.arrays import (
    chunk_batches,
    slice_by_weight,
    ngram_hashes,
    concat_ranges,
    run_start_mask,
    mix64,
    split_words,
)
from clicksieve.llm.columns import WHITE_SPACE
from clicksieve.llm.set_sketch import (
    JointLikelihood,
    ParityBound,
    band_keys,
    parity,
    sketch,
)

SKETCH_SCHEMA = "id long, fingerprint binary, size long, buckets array<long>, registers binary, parity binary"
CANDIDATE_PAIR_SCHEMA = "id long, partner long, distance double"
EDGE_SCHEMA = "id long, partner long"

_BYTES_PER_BATCH = 8 << 20


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        words: Number of words per shingle.
        percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        miss: Probability that a pair exactly at the threshold shares no LSH band.
        band_rows: Number of registers per band.
    """

    words: int = 5
    percent: int = 80
    miss: float = 1e-6
    band_rows: int = 6

    @property
    def registers(self) -> int:
        band_match_prob = min((self.percent / 100) ** self.band_rows, 1 - self.miss)
        return self.band_rows * math.ceil(
            math.log(self.miss) / math.log1p(-band_match_prob)
        )


def shingle_hashes(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes. Texts under ``width`` words form one shingle."""
    words = split_words(texts, _lower_ascii)
    ngrams = mix64(ngram_hashes(words.hashes, width))
    shingle_sets = []
    for start, end in itertools.pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(ngrams[start : end - width + 1])
            shingle_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        else:
            shingle_sets.append(
                mix64(ngram_hashes(words.hashes[start:end], max(1, end - start)))
            )
    return shingle_sets


def sketch_texts(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Map ``id``, ``fingerprint``, ``text`` to ``SKETCH_SCHEMA``. Empty sets get no LSH buckets."""
    for chunk in chunk_batches(batches, "text"):
        shingle_sets = shingle_hashes(chunk["text"].to_pylist(), similarity.words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = sizes > 0
        registers = np.zeros((len(shingle_sets), similarity.registers), np.uint16)
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        registers[non_empty] = sketch(
            np.concatenate(shingle_sets), starts, similarity.registers
        )
        keys = band_keys(registers[non_empty], similarity.band_rows)
        offsets = np.concatenate([[0], np.cumsum(non_empty)]) * keys.shape[1]
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "fingerprint": chunk["fingerprint"],
                "size": sizes,
                "buckets": pa.ListArray.from_arrays(offsets, keys.ravel()),
                "registers": [row.tobytes() for row in registers],
                "parity": [parity(shingles) for shingles in shingle_sets],
            }
        )


def propose_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, most: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``most`` nearest candidates per tile member, after filtering on the sketches.

    A tile is a row that lists its members in ``seats``. The two members of a candidate pair must
    differ in both ``side`` and ``component``.
    """
    for batch in batches:
        tiles = batch["seats"]
        for chunk in slice_by_weight(tiles.value_lengths().to_numpy(), 512):
            members = tiles[chunk].flatten()
            left, right, distance = _find_candidate_pairs(tiles[chunk], similarity)
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            ids = members.field("id").to_numpy()
            distance = np.tile(distance, 2)
            order = np.lexsort((ids[dst], distance, src))
            rank = np.arange(len(order)) - np.searchsorted(src[order], src[order])
            top_k = order[rank < most]
            yield pa.record_batch(
                {
                    "id": ids[src[top_k]],
                    "partner": ids[dst[top_k]],
                    "distance": distance[top_k],
                }
            )


def verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the id pairs in each tile whose texts' exact Jaccard similarity meets the threshold."""
    for batch in batches:
        edges = []
        for tile in batch["seats"]:
            shingle_sets = [
                (doc["id"], _shingle_set(doc["text"], similarity.words))
                for doc in tile.as_py()
            ]
            for (left_id, left), (right_id, right) in itertools.combinations(
                shingle_sets, 2
            ):
                intersection = len(left & right)
                union = len(left) + len(right) - intersection
                if intersection and 100 * intersection >= similarity.percent * union:
                    edges.append({"id": left_id, "partner": right_id})
        yield pa.RecordBatch.from_pylist(
            edges, pa.schema({"id": "int64", "partner": "int64"})
        )


def _find_candidate_pairs(
    tiles: pa.ListArray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate pairs of member indices and a ranking distance, chunking to bound memory.

    A pair is pruned if its parity bound proves it too dissimilar, or if the maximum-likelihood
    similarity from its registers is below the threshold and more than ``1 / miss`` times as
    likely as the threshold itself.
    """
    members = tiles.flatten()
    counts = tiles.value_lengths().to_numpy()
    side, component, size = (
        members.field(name).to_numpy() for name in ("side", "component", "size")
    )
    registers = np.frombuffer(
        b"".join(members.field("registers").to_pylist()), np.uint16
    )
    registers = registers.reshape(len(members), -1)
    bound = ParityBound(members.field("parity").to_pylist())
    threshold = similarity.percent / 100

    indices = np.arange(len(members))
    pair_counts = np.repeat(np.cumsum(counts), counts) - indices - 1
    sketch_bytes = (
        pc.binary_length(members.field("parity")).to_numpy() + registers[0].nbytes
    )
    candidates = []
    for chunk in slice_by_weight(pair_counts * sketch_bytes, _BYTES_PER_BATCH):
        left = np.repeat(indices[chunk], pair_counts[chunk])
        right = concat_ranges(indices[chunk] + 1, pair_counts[chunk])
        is_eligible = (side[left] != side[right]) & (
            component[left] != component[right]
        )
        left = left[is_eligible]
        right = right[is_eligible]

        min_diff = np.maximum(
            bound.differing(left, right), np.abs(size[left] - size[right])
        )
        total_size = size[left] + size[right]
        is_close = (100 + similarity.percent) * min_diff <= (
            100 - similarity.percent
        ) * total_size
        left = left[is_close]
        right = right[is_close]
        distance = min_diff[is_close] / total_size[is_close]

        likelihood = JointLikelihood(
            registers[left], registers[right], size[left], size[right]
        )
        estimate = likelihood.estimate()
        log_likelihood_ratio = likelihood.log(estimate) - likelihood.log(threshold)
        is_candidate = (estimate >= threshold) | (
            log_likelihood_ratio <= -math.log(similarity.miss)
        )
        candidates.append(
            (left[is_candidate], right[is_candidate], distance[is_candidate])
        )
    return tuple(map(np.concatenate, zip(*candidates, strict=True)))


def _shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def _lower_ascii(character: str) -> str:
    if character in WHITE_SPACE:
        return ""
    return character.lower() if character.isascii() else character
