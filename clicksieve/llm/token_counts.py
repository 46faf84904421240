"""Vectorized token counting for byte-level BPE.

Each task splits its texts into pre-tokens, deduplicates them and concatenates them into one symbol
array. Each iteration merges all occurrences of every pre-token's lowest-ranked pair, using a few
operations on the whole array. Pre-tokens with no merges left are removed from the array, and their
remaining symbols are their tokens.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from clicksieve.llm.arrays import (
    chunk_batches,
    code_points,
    map_code_points,
    run_start_mask,
)
from clicksieve.llm.columns import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level BPE keeps these suffixes attached to the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One sample per character class that forms pre-tokens: letters, numbers and other symbols.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)
_CHUNK_BYTES = 1 << 21
_NO_MERGE = np.iinfo(np.int32).max


class MergeRules(NamedTuple):
    """A vocabulary's BPE merge rules. Symbol ids 0 to 255 are the raw bytes.

    ``pairs`` holds each rule's two symbols packed into one integer, and ``results`` holds the
    merged symbol, both in rank order. Each special token in ``specials`` counts as one token.
    """

    pairs: pd.Index
    results: np.ndarray
    specials: tuple[str, ...]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        return np.where(ranks < 0, _NO_MERGE, ranks)


def load_merges(path: str | None = None) -> MergeRules:
    """Load a byte-level BPE ``tokenizer.json``, defaulting to the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    spec = json.loads(file.read_text(encoding="utf-8"))
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")

    # These files encode printable bytes as themselves and the rest as code points after U+00FF.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    symbol_ids = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    symbol_ids |= {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}
    rules = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in spec["model"]["merges"]
    ]
    merged_ids = [
        symbol_ids.setdefault(left + right, len(symbol_ids)) for left, right in rules
    ]
    pairs = pd.Index(
        [symbol_ids[left] << 32 | symbol_ids[right] for left, right in rules]
    )
    special_tokens = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    return MergeRules(pairs, np.array(merged_ids, np.int32), tuple(special_tokens))


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text, without a shuffle.

    No BOS or EOS token is added, and a special token's string inside a text counts as one token.
    Null or empty texts have zero tokens. Rows are counted independently, so duplicate rows and
    null ids are preserved. Other columns are ignored, and an empty input returns no rows.

    Args:
        vocabulary: See :func:`load_merges`. The file is only needed on the driver.
    """
    merges = load_merges(vocabulary)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "n_tokens": token_counts(chunk["text"].to_pylist(), merges),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def token_counts(texts: Sequence[str], merges: MergeRules) -> np.ndarray:
    """Return the number of tokens in each text. Pre-tokens are deduplicated before merging."""
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, merges.specials)) or r"\A(?!)"
    ).split
    segments_by_text = [split_on_special_tokens(text) for text in texts]
    pre_tokens, segment_offsets = pre_tokenize(
        [segment for segments in segments_by_text for segment in segments]
    )
    encoded = pre_tokens.dictionary_encode()
    bpe_counts = count_bpe_tokens(encoded.dictionary, merges)[
        encoded.indices.to_numpy()
    ]
    segment_counts = np.array(
        [len(segments) for segments in segments_by_text], np.int64
    )
    text_offsets = segment_offsets[np.concatenate([[0], np.cumsum(segment_counts)])]
    return (
        np.diff(np.concatenate([[0], np.cumsum(bpe_counts)])[text_offsets])
        + segment_counts
        - 1
    )


def pre_tokenize(texts: Sequence[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the UTF-8 pre-tokens of all texts and each text's offsets into that array.

    A pre-token is a run of characters of the same class. When whitespace precedes another class,
    its last character is split off: a space joins the next run, and any other whitespace character
    becomes its own pre-token.
    """
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    char_codes = code_points(joined + "   ")
    char_classes = map_code_points(char_codes, _classify_character)
    is_text_start = np.zeros(len(char_codes), bool)
    is_text_start[text_offsets] = True
    is_boundary = run_start_mask(char_classes) | is_text_start

    whitespace_ends = np.flatnonzero(
        (char_classes[:-1] == _WHITESPACE_CLASS) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[whitespace_ends] = True
    is_boundary[whitespace_ends + 1] = char_codes[whitespace_ends] != ord(" ")
    apostrophes = np.flatnonzero(is_boundary & (char_codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[
                (char_codes[matches + shift] == ord(letter))
                & ~is_text_start[matches + shift]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    boundaries = np.flatnonzero(is_boundary)
    data = np.frombuffer(f"{joined} ".encode(), np.uint8)
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[boundaries]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return pre_tokens, np.searchsorted(boundaries, text_offsets)


def count_bpe_tokens(pre_tokens: pa.LargeBinaryArray, merges: MergeRules) -> np.ndarray:
    """Count the symbols in each pre-token after all merges. Pre-tokens must be non-empty."""
    counts = np.array(pc.binary_length(pre_tokens))
    single_list = pa.ListArray.from_arrays([0, len(pre_tokens)], pre_tokens)
    joined = pc.binary_join(single_list, pa.scalar(b"", pre_tokens.type))[0].as_py()
    symbols = np.frombuffer(joined, np.uint8).astype(np.int32)
    active = np.arange(len(counts))
    # ``ranks[i]`` is the merge rank of the pair that starts at symbol ``i``.
    ranks = merges.rank(symbols, np.roll(symbols, -1))
    while len(active):
        lengths = counts[active]
        ends = np.cumsum(lengths)
        ranks[ends - 1] = _NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, ends - lengths)
        min_rank_per_symbol = np.repeat(min_ranks, lengths)
        keep_mask = min_rank_per_symbol != _NO_MERGE
        merge_positions = _drop_overlapping_merges(
            np.flatnonzero((ranks == min_rank_per_symbol) & keep_mask)
        )

        symbols[merge_positions] = merges.results[ranks[merge_positions]]
        ranks[merge_positions] = -1
        keep_mask[merge_positions + 1] = False
        counts[active] -= np.diff(np.searchsorted(merge_positions, ends), prepend=0)
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        active = active[min_ranks != _NO_MERGE]

        merged = np.flatnonzero(ranks < 0)
        changed = np.concatenate([merged - 1, merged])
        ranks[changed] = merges.rank(
            symbols[changed], symbols.take(changed + 1, mode="wrap")
        )
    return counts


def _classify_character(character: str) -> int:
    """Classify a character with ``tokenizers``, as its Unicode tables may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            i
            for i, sample in enumerate(_CHAR_CLASS_SAMPLES)
            if len(split(sample + character)) == 1
        ),
        _WHITESPACE_CLASS,
    )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other merge position in a run such as ``aaaaa``, starting from the left."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]
