"""Temperature sampling: smooth the token distribution across sources and resample to match it.

A source's weight is its token share raised to an exponent between 1 (proportional) and 0
(uniform). Its documents are hashed into blocks, and each epoch reads the blocks in a new seeded
order until the source's token quota is reached. Only that cutoff is needed per source, so the
texts are shuffled only when the per-source table is too large to broadcast.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    nullif,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from clicksieve.llm.columns import pack_row, text_or_empty, unpack_row, extract_words
from clicksieve.operators.joins import MAX_BROADCAST_BYTES, join_lookup
from clicksieve.sources.scratch import materialize, workspace

_BISECTION_STEPS = 60


class Mixture(NamedTuple):
    """The sampling exponent and the resulting per-source weights."""

    exponent: float
    weights: np.ndarray


def choose_mixture(
    token_counts: np.ndarray,
    budget: int,
    target_entropy: float | None,
    max_epochs: float,
    source_counts: np.ndarray | int = 1,
) -> Mixture:
    """Choose the largest exponent that reaches the target entropy, subject to ``max_epochs``.

    Entropy and the smallest source's epoch count both increase as the exponent decreases, so each
    bound is found by bisection. ``source_counts`` is the number of sources with each value in
    ``token_counts``; see :func:`mix_sources` for the other arguments.
    """
    source_counts = np.broadcast_to(source_counts, token_counts.shape)
    shares = token_counts / (source_counts @ token_counts)
    if budget > max_epochs * (source_counts @ token_counts):
        raise ValueError(
            f"{budget} tokens take more than {max_epochs} passes over the corpus"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (source_counts @ shares**exponent)

    def compute_entropy(exponent: float) -> float:
        return float(
            -source_counts
            @ (compute_weights(exponent) * np.log(compute_weights(exponent)))
        )

    max_entropy = math.log(source_counts.sum())
    target = (
        (compute_entropy(1) + max_entropy) / 2
        if target_entropy is None
        else target_entropy * max_entropy
    )
    entropy_exponent = _bisect_nearest_feasible(
        1, 0, lambda exponent: compute_entropy(exponent) >= target
    )
    min_exponent = _bisect_nearest_feasible(
        0,
        1,
        lambda exponent: (compute_weights(exponent) * budget / token_counts).max()
        <= max_epochs,
    )
    exponent = max(entropy_exponent, min_exponent)
    return Mixture(exponent, compute_weights(exponent))


def mix_sources(
    docs: DataFrame,
    *,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
    describe: bool = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Resample documents so that each ``source``'s token share matches its weight.

    Returns one row each time a document is sampled. Each source is within half a document of its
    quota. Input columns are preserved, and these are added or replaced: ``n_tokens``, the source's
    ``weight``, the zero-based ``epoch``, ``block``, and ``position``, a sort key between 0 and 1
    that evenly interleaves the blocks of all sources.

    Rows with a null source are treated as a separate source. A null or empty text has zero tokens
    and is sampled with its block, and a source with no tokens is emitted once with weight 0.
    Rows with the same ``doc_id`` and text are sampled together. Empty input returns no rows.
    Any number of sources is supported, such as one per web domain.

    Args:
        budget: Number of tokens to sample. Defaults to the corpus total.
        target_entropy: Entropy of the weights, as a fraction of the uniform entropy. Defaults to
            the midpoint between the corpus entropy and the uniform entropy.
        max_epochs: Maximum passes over any source. Takes precedence over ``target_entropy``.
        tokens: Token count per row, such as a ``count_tokens`` column. Defaults to the word count.
        describe: If false, no columns are added or replaced.
        max_broadcast_bytes: Per-source tables above this size use a salted join instead.
    """

    def join_on_source(
        df: DataFrame, per_source: DataFrame, *extra_keys: str
    ) -> DataFrame:
        join_keys = ["source_key", *extra_keys]
        return join_lookup(
            df, per_source, join_keys, max_broadcast_bytes=max_broadcast_bytes
        )

    tokens = F.size(extract_words(text_or_empty())) if tokens is None else tokens
    rows = pack_row(
        docs,
        source_key=to_json(array("source")),
        draw=xxhash64(lit(seed), "doc_id", "text"),
        n_tokens=greatest(tokens.cast("long"), lit(0)),
    )
    block = pmod("draw", "blocks")
    with workspace(docs.sparkSession) as store:
        token_counts = store(rows.drop("row"))
        source_totals = token_counts.groupBy("source_key").agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("size")
        )
        quotas = _compute_source_quotas(
            store(source_totals), budget, target_entropy, max_epochs
        )
        partial_epoch_rows = join_on_source(
            token_counts, quotas.filter("rest > 0")
        ).withColumn("block", block)
        keyed_rows = partial_epoch_rows.withColumn(
            "turn", _permutation_key(seed, "full_epochs")
        )
        cutoff_block_rows = join_on_source(
            keyed_rows.drop("rest"), store(_find_cutoff_blocks(keyed_rows)), "turn"
        )
        sampling_plan = materialize(
            quotas.join(_find_cutoff_documents(cutoff_block_rows), "source_key", "left")
        )

    rows_with_plan = join_on_source(rows, sampling_plan).withColumn("block", block)
    in_partial_epoch = struct(
        _permutation_key(seed, "full_epochs").alias("turn"), "draw"
    ) <= col("stop")
    num_copies = (col("full_epochs") + when(in_partial_epoch, 1).otherwise(0)).cast(
        "int"
    )
    sampled = rows_with_plan.withColumn(
        "epoch", explode(when(num_copies > 0, sequence(lit(0), num_copies - 1)))
    )
    if not describe:
        return unpack_row(sampled)
    elapsed_epochs = col("epoch") + _epoch_fraction(_permutation_key(seed, "epoch"))
    total_epochs = col("full_epochs") + coalesce(
        _epoch_fraction(col("stop.turn")), lit(0)
    )
    return unpack_row(
        sampled,
        **{name: col(name) for name in ("n_tokens", "weight", "epoch", "block")},
        position=elapsed_epochs / total_epochs,
    )


def _bisect_nearest_feasible(
    target: float, feasible: float, predicate: Callable[[float], bool]
) -> float:
    """Return the value nearest ``target`` that satisfies ``predicate``. ``feasible`` must satisfy it."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (target + feasible) / 2
        target, feasible = (
            (target, midpoint) if predicate(midpoint) else (midpoint, feasible)
        )
    return feasible


def _compute_source_quotas(
    source_totals: DataFrame,
    budget: int | None,
    target_entropy: float | None,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's number of full epochs and the tokens left for a partial epoch.

    The exponent depends only on the number of sources of each size, and t tokens yield fewer than
    sqrt(2t) distinct sizes. A source with n documents gets sqrt(n) blocks, which keeps both the
    block count and the block size small.
    """
    size = nullif("size", lit(0))
    size_histogram = (
        source_totals.filter("size > 0")
        .groupBy("size")
        .count()
        .toArrow()
        .sort_by("size")
    )
    sizes = size_histogram["size"].to_numpy()
    source_counts = size_histogram["count"].to_numpy()
    budget = int(source_counts @ sizes) if budget is None else budget
    weight = lit(0.0)
    if len(sizes):
        exponent, weights = choose_mixture(
            sizes, budget, target_entropy, max_epochs, source_counts
        )
        weight = coalesce(
            F.pow(size / int(sizes[0]), exponent) * float(weights[0]), weight
        )
    quota = rint(weight * budget).cast("long")
    return source_totals.select(
        "source_key",
        weight.alias("weight"),
        floor(sqrt("documents")).alias("blocks"),
        coalesce(call_function("div", quota, size), lit(1)).alias("full_epochs"),
        coalesce(quota % size, lit(0)).alias("rest"),
    )


def _permutation_key(seed: int, epoch_col: str) -> Column:
    """Return the sort key that permutes a source's blocks for one epoch."""
    return xxhash64(lit(seed), "source_key", col(epoch_col).cast("long"), "block")


def _epoch_fraction(permutation_key: Column) -> Column:
    """Map a block's permutation key to its fractional position within the epoch."""
    return permutation_key / 2.0**64 + 0.5


def _find_cutoff_blocks(keyed_rows: DataFrame) -> DataFrame:
    """Find the block where each source's partial epoch ends, and the token budget left for it."""
    return (
        _compute_remaining_budget(keyed_rows, ["turn"])
        .filter("rest > 0 AND rest <= n_tokens")
        .drop("n_tokens")
    )


def _find_cutoff_documents(cutoff_block_rows: DataFrame) -> DataFrame:
    """Find the last block and document included in each source's partial epoch."""
    included_draw = when(2 * col("rest") >= col("n_tokens"), col("draw"))
    # A null draw sorts first, which ends the epoch just before the cutoff block.
    return (
        _compute_remaining_budget(cutoff_block_rows, ["turn", "draw"])
        .groupBy("source_key")
        .agg(
            struct(
                F.max("turn").alias("turn"), F.max(included_draw).alias("draw")
            ).alias("stop")
        )
    )


def _compute_remaining_budget(
    token_counts: DataFrame, order_cols: list[str]
) -> DataFrame:
    """Sum tokens by source and ``order_cols``, and set ``rest`` to the budget left before each group."""
    group_totals = token_counts.groupBy("source_key", "rest", *order_cols).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("source_key").orderBy(*order_cols)
    )
    return group_totals.withColumn(
        "rest", col("rest") - cumulative_tokens + col("n_tokens")
    )
