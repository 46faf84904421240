from collections import Counter
from statistics import mean

import pytest

from clicksieve import Settings
from clicksieve.operators.sampling import (
    allocate_test_quotas,
    split_by_class,
    stratified_sample,
)
from clicksieve.plans import scoring, sql, subscribers
from clicksieve.schemas import CLEAN_SUBSCRIBERS
from tests.building import BASE_ID
from tests.comparing import assert_same_rows, run_sql

SIZE = 6000
QUOTAS = {"a": 300, "b": 400}


@pytest.fixture(scope="module")
def people(spark):
    tier_expr = "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 3 = 1 THEN 'b' END"
    return spark.range(SIZE).selectExpr(
        f"id + {BASE_ID} AS id", f"{tier_expr} AS tier", "int(id % 7 = 0) AS label"
    )


def draw(df, seed=42) -> set:
    return set(stratified_sample(df, "tier", QUOTAS, "id", seed).collect())


def collect_test_rows(df) -> set:
    split_df = split_by_class(df, "label", "id", 0.2, 42).rows
    return set(split_df.filter("split = 'test'").drop("split").collect())


def test_stratified_sample_is_exact_unbiased_and_deterministic(people):
    sample = draw(people)
    assert Counter(row.tier for row in sample) == QUOTAS
    assert 0.45 < mean(row.id - BASE_ID for row in sample) / SIZE < 0.55
    assert draw(people.repartition(3)) == sample
    assert draw(people, seed=1) != sample


def test_split_is_exact_deterministic_and_independent_of_sample(people):
    test_rows = collect_test_rows(people)
    sample = draw(people)
    assert Counter(row.label for row in test_rows) == {0: 1028, 1: 172}
    assert collect_test_rows(people.repartition(3)) == test_rows
    assert 0.14 < len(test_rows & sample) / len(sample) < 0.26


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 70, 1: 31}, {0: 15, 1: 6}),
        ({1: 2, 0: 2}, {0: 1, 1: 0}),
        ({0: 10, 1: 5}, {0: 2, 1: 1}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_quotas_are_allocated_by_largest_remainder(sizes, quotas):
    assert allocate_test_quotas(sizes, 0.2) == quotas


def test_tiers_below_quota_are_fully_sampled_and_reported(spark, small_data, output):
    settings = Settings(quotas={"low": 5, "mid": 0, "high": 400})
    path = output.folder.path
    sample_df = subscribers.build_subscriber_sample(
        spark, small_data, path, settings=settings
    )
    cleaned_rows = run_sql(small_data, sql.build_query("clean_subscribers"))[1]
    high_tier_count = sum(row[-1] == "high" for row in cleaned_rows)
    exported_df = output.load_csv(subscribers.SAMPLE, CLEAN_SUBSCRIBERS)
    tier_by_id = {row.id: row.tier for row in exported_df.collect()}
    assert Counter(tier_by_id.values()) == {"low": 5, "high": high_tier_count}
    assert_same_rows(sample_df, [row for row in cleaned_rows if row[0] in tier_by_id])
    short_tiers = output.load_report(subscribers.SAMPLE)["short_tiers"]
    assert short_tiers == {"high": {"quota": 400, "drawn": high_tier_count}}


def test_sample_summary_reflects_tier_sizes_and_boundaries(spark, medium_data):
    summary_df = subscribers.sample_metric_summary(spark, medium_data).filter(
        "variable = 'ctor'"
    )
    tier_stats = {row.tier: row for row in summary_df.collect()}
    sizes = {tier: row.n + row.n_infinite for tier, row in tier_stats.items()}
    assert sizes == {"low": 300, "mid": 300, "high": 400, "all": 1000}
    assert tier_stats["low"].max_value == 0 < tier_stats["mid"].min_value
    assert tier_stats["mid"].max_value < 65 <= tier_stats["high"].min_value


def test_training_sample_uses_fill_values_from_full_dataset(spark, small_data):
    settings = Settings(quotas={"low": 7, "mid": 8, "high": 9})
    sample_df = scoring.draw_training_sample(spark, small_data, settings=settings)
    tier_by_id = {row.subscriber_id: row.tier for row in sample_df.collect()}
    query = sql.resolve_ctes("SELECT * EXCLUDE (is_listed) FROM features_with_ctor")
    assert Counter(tier_by_id.values()) == settings.quotas
    assert_same_rows(
        sample_df,
        [row for row in run_sql(small_data, query)[1] if row[0] in tier_by_id],
    )
