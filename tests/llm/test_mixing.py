import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count, lit

from clicksieve.llm import queries
from clicksieve.llm.mixing import choose_mixture, mix_sources
from tests.llm import corpus

TOKENS = np.array([9000, 900, 100])
COLUMNS = "doc_id long, text string, source string"


def test_exponent_achieves_target_entropy():
    exponent, weights = choose_mixture(TOKENS, 10_000, 0.7, max_epochs=100)
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.7 * np.log(3))
    assert weights[0] / weights[1] == pytest.approx(10**exponent)
    assert choose_mixture(TOKENS, 10_000, 0.1, max_epochs=100).exponent == 1


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = choose_mixture(TOKENS, 10_000, 0.99, max_epochs=3).weights
    assert weights[2] * 10_000 == pytest.approx(300)
    with pytest.raises(ValueError, match="passes"):
        choose_mixture(TOKENS, 40_000, None, max_epochs=3)


def test_grouping_sources_by_size_gives_same_mixture():
    source_counts = np.array([1, 3, 40])
    expanded = choose_mixture(TOKENS.repeat(source_counts), 10_000, 0.8, 100)
    grouped = choose_mixture(TOKENS, 10_000, 0.8, 100, source_counts)
    assert 0 < grouped.exponent == pytest.approx(expanded.exponent)
    assert grouped.weights.repeat(source_counts) == pytest.approx(expanded.weights)


def test_sources_meet_token_budgets_and_are_interleaved(spark):
    rng = random.Random(1)
    sources = ["large"] * 5000 + ["middle"] * 900 + [None] * 100
    rows = [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    docs = corpus.table(spark, rows, COLUMNS)
    mixed = mix_sources(docs, budget=80_000, target_entropy=0.8).collect()

    for source in set(sources):
        source_rows = [row for row in mixed if row.source == source]
        assert (
            abs(
                sum(row.n_tokens for row in source_rows)
                - 80_000 * source_rows[0].weight
            )
            <= 20.5
        )
        sample_counts = Counter(row.doc_id for row in source_rows).values()
        assert max(sample_counts) - min(sample_counts) <= 1 and max(sample_counts) <= 4
        assert 0.3 < np.mean([row.position for row in source_rows]) < 0.7
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    null_source_rows = sorted(
        (row for row in mixed if row.source is None), key=lambda row: row.position
    )
    epoch0_blocks, epoch1_blocks = (
        [row.block for row in null_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert epoch0_blocks != epoch1_blocks and sorted(epoch0_blocks) == sorted(
        epoch1_blocks
    )
    repartitioned_df = mix_sources(
        docs.repartition(3), budget=80_000, target_entropy=0.8
    )
    assert set(repartitioned_df.collect()) == set(mixed)
    salted_df = mix_sources(
        docs, budget=80_000, target_entropy=0.8, max_broadcast_bytes=0
    )
    assert Counter(salted_df.collect()) == Counter(mixed)


def test_handles_skewed_high_cardinality_sources(spark):
    docs = spark.range(450_000).selectExpr(
        "id AS doc_id",
        "'two words' AS text",
        "if(id % 3 = 0, 'crawl', string(id)) AS source",
    )
    # Equal weights and this budget give each of the 300,001 sources four tokens.
    mixed_df = mix_sources(docs, budget=4 * 300_001, target_entropy=1.0)
    counts_df = mixed_df.groupBy("source").agg(count("*").alias("uses"))
    assert counts_df.groupBy("uses").count().collect() == [(2, 300_001)]


def test_preserves_edge_case_rows_and_columns(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c " * 10**5, "x"), (2, None, "x")]
    rows += [(3, None, None), (4, "", "")]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows, COLUMNS))
    docs = docs.withColumn("epoch", lit("mine"))
    assert Counter(mix_sources(docs, describe=False).collect()) == Counter(
        docs.collect()
    )
    assert mix_sources(docs.limit(0)).collect() == []


def test_mixture_reduces_source_skew_and_preserves_total_tokens(spark, medium_data):
    before, after = Counter(), Counter()
    for row in corpus.read_rows(medium_data, "documents"):
        before[row["source"]] += len(corpus.WORD.findall(row["text"]))
    for row in queries.source_mixture(spark, medium_data).collect():
        after[row.source] += row.n_tokens
    assert after.total() == pytest.approx(before.total(), rel=0.02)
    assert np.std(list(after.values())) < 0.85 * np.std(list(before.values()))
