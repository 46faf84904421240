"""Benchmark decontamination with fuzzy matching on word-level edit distance.

An item that allows k edits is split into k + 1 segments, so every match within the tolerance
contains at least one unmodified segment, wherever the edits occur. Segments are embedded with
:mod:`clicksieve.llm.cgk` and indexed by signature. Tasks slide segment-sized windows over every
word of every document, look up the window signatures, and verify each candidate by exact edit
distance. Word n-gram filters prune only candidates that cannot match. The benchmark is sent to
the tasks in blocks of bounded size, so the search never shuffles the corpus.
"""

import functools
import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from clicksieve.llm.arrays import (
    TokenizedTexts,
    chunk_batches,
    slice_by_weight,
    ngram_hashes,
    letters_and_digits,
    concat_ranges,
    mix64,
    split_words,
)
from clicksieve.llm.cgk import (
    EmbeddingScheme,
    find_closest_passage,
    sample_embedding_scheme,
)
from clicksieve.llm.columns import ROW_KEY, pack_row, row_key, text_or_empty, unpack_row
from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize, workspace

# Longer segments are indexed by a prefix of this length, which matches whenever the segment does.
_SIGNATURE_WORDS = 8
_WALKS = 4
_WORDS_PER_BATCH = 1 << 20
_LEAK_COLUMNS = ("item_id", "edits", "start", "end")
# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = re.compile(
    r"(HALFWIDTH )?(CJK|IDEOGRAPHIC|HIRAGANA|KATAKANA|BOPOMOFO|YI|THAI|LAO|KHMER|MYANMAR"
    r"|(NEW )?TAI|JAVANESE|BALINESE)\b"
)


class LeakSearchConfig(NamedTuple):
    """Match thresholds and search settings for benchmark leak detection.

    Attributes:
        tolerance: Word edits allowed per word of an item. Case and punctuation are ignored.
        min_words: Items with fewer words must match exactly and meet ``min_letters``.
        min_letters: Items below both minimums are skipped because they can match by chance.
            Digits count as letters, and wide characters (e.g. Chinese) count as two.
        block_bytes: Approximate size of the benchmark text indexed per pass over the corpus.
    """

    tolerance: float = 0.2
    min_words: int = 6
    block_bytes: int = 2 << 20
    min_letters: int = 24

    def edits(self, word_counts: np.ndarray | int) -> np.ndarray:
        max_edits = np.floor(self.tolerance * word_counts + 1e-9).astype(np.int64)
        return np.where(word_counts >= self.min_words, max_edits, 0)

    def is_distinctive(self, text: str) -> bool:
        words = re.findall(r"[^\W_]+", text)
        char_widths = (
            1 + (unicodedata.east_asian_width(c) == "W") for word in words for c in word
        )
        return bool(words) and (
            len(words) >= self.min_words or sum(char_widths) >= self.min_letters
        )


class SegmentIndex(NamedTuple):
    """Sorted signatures of equal-length segments, with each segment's item and word offset.

    ``grams`` is a membership filter over the segment hashes; windows it rejects are not embedded.
    """

    scheme: EmbeddingScheme
    signatures: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray


class BenchmarkIndex(NamedTuple):
    """Segment indexes, per-item word counts and edit limits, and a filter of per-item bigrams."""

    classes: list[SegmentIndex]
    sizes: np.ndarray
    edits: np.ndarray
    pairs: np.ndarray


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``edits``, ``start`` and ``end`` per document-item match.

    The span is the closest matching passage, in code points with an exclusive end. Texts are
    searched in full, and null or empty texts on either side never match. Items with identical
    text are reported under their smallest id. Duplicate rows are reported once and null ids stay
    null. Other columns are ignored, and the result is empty if either input is. In scripts
    written without spaces, each character counts as a word.
    """
    return _find_leak_matches(docs, benchmark, config).drop(*ROW_KEY).distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks` and return the rest unchanged."""
    contaminated_keys = (
        _find_leak_matches(docs, benchmark, config).select(*ROW_KEY).distinct()
    )
    return unpack_row(
        join_lookup(
            pack_row(docs, **row_key()), contaminated_keys, ROW_KEY, "left_anti"
        )
    )


def build_benchmark_index(
    items: TokenizedTexts, include_mask: Sequence[bool], config: LeakSearchConfig
) -> BenchmarkIndex:
    """Split the selected items into evenly sized segments and index them.

    An edit affects at most one segment, so k edits leave at least one of k + 1 segments intact.
    """
    if not 0 <= config.tolerance < 1:
        raise ValueError("the tolerance must be at least 0 and below 1")
    sizes = np.diff(items.bounds)
    max_edits = config.edits(sizes)
    segment_counts = np.where(include_mask, max_edits + 1, 0)
    item_indices = np.repeat(np.arange(len(sizes)), segment_counts)
    ordinals = concat_ranges(0, segment_counts)
    starts, ends = (
        (ordinals + edge) * sizes[item_indices] // segment_counts[item_indices]
        for edge in (0, 1)
    )
    widths = np.minimum(ends - starts, _SIGNATURE_WORDS)
    segment_indexes = [
        _build_segment_index(
            items, item_indices[widths == width], starts[widths == width], width
        )
        for width in np.unique(widths).tolist()
    ]
    bigram_keys = ngram_hashes(items.hashes, 2) + mix64(items.owners()[:-1])
    return BenchmarkIndex(
        segment_indexes, sizes, max_edits, _build_hash_filter(bigram_keys)
    )


def _build_segment_index(
    items: TokenizedTexts, item_indices: np.ndarray, offsets: np.ndarray, width: int
) -> SegmentIndex:
    scheme = sample_embedding_scheme(width, _WALKS, np.random.default_rng(width))
    starts = items.bounds[item_indices] + offsets
    signatures = _compute_signatures(scheme, items, starts)
    order = np.argsort(signatures)
    ngram_filter = _build_hash_filter(ngram_hashes(items.hashes, width)[starts])
    return SegmentIndex(
        scheme, signatures[order], item_indices[order], offsets[order], ngram_filter
    )


def _compute_signatures(
    scheme: EmbeddingScheme, words: TokenizedTexts, starts: np.ndarray
) -> np.ndarray:
    """Sum the repetitions into one signature per window, since exact matches agree in all of them."""
    return scheme.signatures(words.hashes, starts, starts + scheme.width).sum(axis=0)


def _build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a filter for :func:`_might_contain` with no false negatives and few false positives."""
    hash_filter = np.zeros(32 << len(hashes).bit_length(), bool)
    hash_filter[hashes.view(np.int64) & (len(hash_filter) - 1)] = True
    return hash_filter


def _might_contain(hash_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hash_filter[hashes.view(np.int64) & (len(hash_filter) - 1)]


def _find_leak_matches(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    key_columns = [column.alias(name) for name, column in row_key().items()]
    texts = docs.select(
        col("doc_id").cast("long"), *key_columns, text_or_empty().alias("text")
    )
    block_matches = [
        materialize(_search_block(texts, block, config))
        for block in _iter_benchmark_blocks(benchmark, config.block_bytes)
    ]
    return functools.reduce(DataFrame.unionByName, block_matches)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect the deduplicated items one block at a time. Always yields at least one block."""
    by_text = benchmark.groupBy(text_or_empty().alias("text"))
    with workspace(benchmark.sparkSession) as store:
        items = store(by_text.agg(F.min("item_id").cast("long").alias("item_id")))
        total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
        num_blocks = math.ceil(total_bytes / block_bytes)
        for block_id in range(num_blocks):
            yield items.filter(
                pmod(xxhash64("text"), lit(num_blocks)) == block_id
            ).toArrow()


def _is_unspaced_script(character: str) -> bool:
    return bool(_UNSPACED_SCRIPTS.match(unicodedata.name(character, "")))


def _search_block(
    texts: DataFrame, block: pa.Table, config: LeakSearchConfig
) -> DataFrame:
    item_ids = block["item_id"].to_pylist()
    item_texts = block["text"].to_pylist()
    items = split_words(item_texts, letters_and_digits, _is_unspaced_script)
    index = build_benchmark_index(
        items, [config.is_distinctive(text) for text in item_texts], config
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            words = split_words(
                chunk["text"].to_pylist(), letters_and_digits, _is_unspaced_script
            )
            leaks = [
                (row, item_ids[item], *passage)
                for (row, item), passage in _find_closest_passages(
                    words, items, index
                ).items()
            ]
            if leaks:
                row_indices, *leak_columns = (
                    pa.array(values, pa.int64()) for values in zip(*leaks, strict=True)
                )
                ids = chunk.drop_columns(["text"]).take(row_indices)
                yield pa.record_batch(
                    [*ids.columns, *leak_columns], [*ids.column_names, *_LEAK_COLUMNS]
                )

    return texts.mapInArrow(
        scan_partition,
        ", ".join(f"`{n}` long" for n in ("doc_id", *ROW_KEY, *_LEAK_COLUMNS)),
    )


def _find_closest_passages(
    words: TokenizedTexts, items: TokenizedTexts, index: BenchmarkIndex
) -> dict[tuple[int, int], tuple[int, int, int]]:
    """Map each matching (text, item) pair to the (edits, start, end) of its closest passage."""
    best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
    text_indices = words.owners()
    bigrams = ngram_hashes(words.hashes, 2)
    spans = np.empty((3, 0), np.int64)
    for candidates in _iter_candidate_spans(words, text_indices, index):
        spans = _merge_overlapping_spans(
            *np.hstack([spans, _filter_by_bigram_overlap(candidates, bigrams, index)])
        )
    for item, span_start, span_end in spans.T.tolist():
        pattern = items.hashes[items.bounds[item] : items.bounds[item + 1]]
        edits, start, end = find_closest_passage(
            pattern, words.hashes[span_start:span_end]
        )
        if edits <= index.edits[item]:
            passage = (
                edits,
                int(words.starts[span_start + start]),
                int(words.ends[span_start + end - 1]),
            )
            key = (int(text_indices[span_start]), item)
            best_matches[key] = min(passage, best_matches.get(key, passage))
    return best_matches


def _iter_candidate_spans(
    words: TokenizedTexts, text_indices: np.ndarray, index: BenchmarkIndex
) -> Iterator[np.ndarray]:
    """Yield the word spans a match could cover around each segment hit, as item, start and end rows."""
    for segment_index in index.classes:
        width = segment_index.scheme.width
        starts = np.flatnonzero(
            _might_contain(segment_index.grams, ngram_hashes(words.hashes, width))
        )
        starts = starts[text_indices[starts] == text_indices[starts + width - 1]]
        probes = _compute_signatures(segment_index.scheme, words, starts)
        first_hits = np.searchsorted(segment_index.signatures, probes)
        hit_counts = (
            np.searchsorted(segment_index.signatures, probes, "right") - first_hits
        )
        for batch in slice_by_weight(hit_counts * index.sizes.max(), _WORDS_PER_BATCH):
            segments = concat_ranges(first_hits[batch], hit_counts[batch])
            window_starts = np.repeat(starts[batch], hit_counts[batch])
            items = segment_index.items[segments]
            rows = text_indices[window_starts]
            aligned_starts = window_starts - segment_index.offsets[segments]
            max_edits = index.edits[items]
            span_starts = np.maximum(aligned_starts - max_edits, words.bounds[rows])
            span_ends = np.minimum(
                aligned_starts + index.sizes[items] + max_edits, words.bounds[rows + 1]
            )
            yield _merge_overlapping_spans(items, span_starts, span_ends)


def _merge_overlapping_spans(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans per item. Adjacent spans stay separate, as their texts may differ."""
    starts = np.sort(items << 32 | starts)
    ends = np.sort(items << 32 | ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return np.array(
        [
            *np.divmod(starts[is_new_span], 1 << 32),
            ends[np.roll(is_new_span, -1)] % (1 << 32),
        ]
    )


def _filter_by_bigram_overlap(
    spans: np.ndarray, bigrams: np.ndarray, index: BenchmarkIndex
) -> np.ndarray:
    """Keep spans that share enough bigrams with their item. Each edit affects at most two bigrams."""
    items, starts, ends = spans
    lengths = ends - starts - 1
    bigram_keys = bigrams[concat_ranges(starts, lengths)] + np.repeat(
        mix64(items), lengths
    )
    cumulative_hits = np.cumulative_sum(
        _might_contain(index.pairs, bigram_keys), include_initial=True
    )
    overlap_counts = np.diff(
        cumulative_hits[np.cumulative_sum(lengths, include_initial=True)]
    )
    return spans[:, overlap_counts >= index.sizes[items] - 1 - 2 * index.edits[items]]
