"""Toxicity grading with cumulative-link ordinal regression on sparse word features.

A single weight vector scores each text, and increasing thresholds map the score to a grade:
``P(grade > k) = sigmoid(score - threshold[k])``. Spark counts the words in a bounded labelled
sample and selects those associated with the grade. The weights are fitted on the resulting small
sparse matrix and applied to every document without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    desc,
    length,
    sqrt,
    xxhash64,
)

from clicksieve.llm.arrays import (
    TokenizedTexts,
    chunk_batches,
    letters_and_digits,
    split_words,
)
from clicksieve.llm.columns import text_or_empty
from clicksieve.llm.fitting import minimise
from clicksieve.llm.sampling import bounded_sample
from clicksieve.small import collect_bounded
from clicksieve.sources.scratch import workspace

MAX_EXAMPLES = 20_000
MAX_FEATURES = 4096
MAX_GRADES = 100

_STEM_CHARS = (4, 6)
_MIN_DOCUMENTS = 3
_MIN_Z_SCORE = 4.0


class SparseFeatures(NamedTuple):
    """A sparse COO matrix with one row per text and one column per vocabulary word."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


class Vocabulary(NamedTuple):
    """A model's word hashes and the mean length of its training texts in characters."""

    words: pd.Index
    usual_chars: float

    def features(self, texts: Sequence[str]) -> SparseFeatures:
        """Return log-scaled term counts.

        Counts are scaled up for short texts but never down, so long texts can't dilute abuse.
        """
        words = split_words(texts, letters_and_digits)
        columns = self.words.get_indexer(_expand_with_stems(words).ravel())
        matches = np.flatnonzero(columns >= 0)
        text_indices = words.owners()[matches // (1 + len(_STEM_CHARS))]
        packed_coords, counts = np.unique(
            text_indices << 32 | columns[matches], return_counts=True
        )
        rows = packed_coords >> 32
        lengths = np.array([len(text) for text in texts])
        values = np.log1p(counts * np.maximum(1, self.usual_chars / lengths[rows]))
        return SparseFeatures(rows, packed_coords & 0xFFFFFFFF, values, len(texts))


class SeverityModel(NamedTuple):
    """An ordinal model with one weight per word and thresholds between the ascending ``grades``."""

    vocabulary: Vocabulary
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per grade."""
        scores = self.vocabulary.features(texts).times(self.weights)
        exceedance_probs = _sigmoid(scores[:, None] - self.thresholds)
        return -np.diff(exceedance_probs, prepend=1, append=0)


def train_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    *,
    split_flags: bool = False,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    penalty: float = 0.1,
    iterations: int = 1000,
) -> SeverityModel:
    """Train a severity model on at most ``max_examples`` labelled documents.

    Grade 0 means non-toxic. Labels with a null id or grade are dropped, and ids and texts are
    deduplicated, keeping the highest grade. With only one distinct grade the model always
    predicts that grade; with none it always predicts 0.

    Args:
        split_flags: For binary toxicity labels. Flagged texts that score above the median on
            toxic indicator words become grade 2, and the other flagged texts become grade 1.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", grade_col]).groupBy("doc_id")
    sample_df = bounded_sample(
        labels_by_doc.agg(F.max(grade_col).alias("grade")), "doc_id", max_examples
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    with workspace(docs.sparkSession) as store:
        train_df = store(
            texts_df.groupBy("text").agg(F.max("grade").cast("long").alias("grade"))
        )
        mean_length = train_df.agg(avg(length("text"))).first()[0] or 0.0
        vocabulary = Vocabulary(
            _select_discriminative_words(train_df, max_features), mean_length
        )
        features, grades = _collect_training_matrix(train_df, vocabulary)
    num_features = len(vocabulary.words)
    if split_flags:
        grades = _grade_flagged_texts(features, grades > 0, num_features)
    levels, ranks = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        constant_grade = np.array([grades.max(initial=0)])
        return SeverityModel(
            vocabulary, np.zeros(num_features), np.zeros(0), constant_grade
        )
    weights, thresholds = fit_ordinal(
        features, ranks, num_features, penalty, iterations
    )
    return SeverityModel(vocabulary, weights, thresholds, levels)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each row's ``doc_id``, expected ``severity``, most likely ``grade`` and toxicity.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds 0.5.
    Texts are not truncated; null or empty texts have no features. Duplicate rows and null ids are
    preserved, other columns are ignored, and an empty input returns no rows.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            probs = model.probabilities(chunk["text"].to_pylist())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "severity": probs @ model.grades,
                    "grade": model.grades[probs.argmax(axis=1)],
                    "p_toxic": probs[:, model.grades > 0].sum(axis=1),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    scored_df = texts_df.mapInArrow(
        score_partition, "doc_id long, severity double, grade long, p_toxic double"
    )
    return scored_df.withColumn("toxic", col("p_toxic") > 0.5)


def fit_ordinal(
    features: SparseFeatures,
    ranks: np.ndarray,
    num_features: int,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by L2-penalised maximum likelihood.

    Every rank from 0 to the maximum must occur in ``ranks``.
    """
    num_thresholds = ranks.max()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        edges = np.concatenate([[-np.inf], params[num_features:], [np.inf]])
        if (np.diff(edges) <= 0).any():
            return np.inf, params
        scores = features.times(weights)
        lower = edges[ranks] - scores
        upper = edges[ranks + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability in the tails.
        gap = -np.expm1(lower - upper)
        nll = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)
        grad_upper = -_sigmoid(-upper) - (1 / gap - 1)
        grad_lower = _sigmoid(lower) + (1 / gap - 1)
        grad_scores = -(grad_upper + grad_lower)[features.rows]
        grad_weights = np.bincount(
            features.columns, grad_scores * features.values, num_features
        )
        grad_thresholds = (
            np.bincount(ranks, grad_upper)[:-1] + np.bincount(ranks, grad_lower)[1:]
        )
        gradient = np.concatenate([grad_weights + penalty * weights, grad_thresholds])
        return nll.sum() + penalty * (weights @ weights) / 2, gradient

    cdf = np.cumsum(np.bincount(ranks))[:num_thresholds] / len(ranks)
    initial_params = np.concatenate([np.zeros(num_features), np.log(cdf / (1 - cdf))])
    fitted_params = minimise(loss_and_gradient, initial_params, iterations)
    return fitted_params[:num_features], fitted_params[num_features:]


def _expand_with_stems(words: TokenizedTexts) -> np.ndarray:
    """Return the hashes of each word and its stems, so that unseen word forms still match."""
    return np.column_stack([words.hashes, *map(words.stems, _STEM_CHARS)]).view(
        np.int64
    )


def _select_discriminative_words(train_df: DataFrame, most: int) -> pd.Index:
    """Select the top words by the z-score of their shift in the share of texts above any grade."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            words = split_words(chunk["text"].to_pylist(), letters_and_digits)
            words_per_doc = [
                np.unique(hashes)
                for hashes in np.split(_expand_with_stems(words), words.bounds[1:-1])
            ]
            grades = np.repeat(
                chunk["grade"].to_numpy(), [len(hashes) for hashes in words_per_doc]
            )
            yield pa.record_batch(
                {"word": np.concatenate(words_per_doc), "grade": grades}
            )

    grade_counts = dict(collect_bounded(train_df.groupBy("grade").count(), MAX_GRADES))
    if len(grade_counts) < 2:
        return pd.Index([], np.int64)

    def effect_size_at(grade: int) -> Column:
        base_rate = sum(
            count for level, count in grade_counts.items() if level > grade
        ) / sum(grade_counts.values())
        word_rate = avg((col("grade") > grade).cast("int"))
        return F.abs(word_rate - base_rate) / math.sqrt(base_rate * (1 - base_rate))

    z_score = array_max(array(*map(effect_size_at, sorted(grade_counts)[:-1]))) * sqrt(
        F.count("*")
    )
    word_stats_df = (
        train_df.mapInArrow(extract_distinct_words, "word long, grade long")
        .groupBy("word")
        .agg(F.count("*").alias("documents"), z_score.alias("z_score"))
    )
    significant_df = word_stats_df.where(
        f"documents >= {_MIN_DOCUMENTS} AND z_score >= {_MIN_Z_SCORE}"
    )
    top_words = significant_df.orderBy(desc("z_score"), "word").limit(most).collect()
    return pd.Index([row.word for row in top_words], np.int64)


def _collect_training_matrix(
    train_df: DataFrame, vocabulary: Vocabulary
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect features and grades to the driver, in an order independent of partitioning."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            features = vocabulary.features(chunk["text"].to_pylist())
            offsets = np.searchsorted(features.rows, np.arange(len(chunk) + 1))
            yield (
                chunk.select(["draw", "grade"])
                .append_column(
                    "columns", pa.ListArray.from_arrays(offsets, features.columns)
                )
                .append_column(
                    "values", pa.ListArray.from_arrays(offsets, features.values)
                )
            )

    encoded_df = train_df.withColumn("draw", xxhash64("text")).mapInArrow(
        encode_partition,
        "draw long, grade long, columns array<long>, values array<double>",
    )
    table = encoded_df.toArrow().sort_by("draw")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return (
        SparseFeatures(*map(np.asarray, coo_arrays), len(table)),
        table["grade"].to_numpy(),
    )


def _grade_flagged_texts(
    features: SparseFeatures, is_flagged: np.ndarray, num_features: int
) -> np.ndarray:
    """Grade flagged texts 1 or 2 by their score on words that rarely occur in unflagged texts."""
    if not is_flagged.any():
        return np.zeros(len(is_flagged), np.int64)
    flagged_doc_freq = np.bincount(
        features.columns, is_flagged[features.rows], num_features
    )
    scores = features.times(
        flagged_doc_freq >= 0.9 * np.bincount(features.columns, minlength=num_features)
    )
    return is_flagged * (1 + (scores > np.median(scores[is_flagged])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
