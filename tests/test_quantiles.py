import random

import numpy as np

from clicksieve.operators.quantiles import OrderStatistics, quantiles
from tests.building import BASE_ID, table

QUANTILES = [0, 0.01, 0.25, 0.5, 0.75, 0.99, 1]


def test_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    samples = {
        "long tail": rng.lognormal(3, 4, 3000),
        "both signs": rng.normal(0, 1e-3, 3001),
        "mostly one value": np.concatenate(
            [np.full(2000, 5.0), 5 + rng.random(900) * 1e-12]
        ),
        "narrow and far out": 1e15 + rng.integers(0, 500, 2000),
        "extremes": np.array([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e300]),
        "single": np.array([4.0]),
    }
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    actual = quantiles(
        table(spark, "name string, x double", rows), "x", QUANTILES, ["name"]
    )
    for name, values in samples.items():
        assert actual[(name,)] == np.quantile(values, QUANTILES).tolist()


def test_quantiles_ignore_null_and_non_finite_values(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, float("nan"), float("inf"), float("-inf")]
    rows = [("some", value) for value in values] + [("none", None)]
    actual = quantiles(
        table(spark, "name string, x double", rows), "x", [0.5], ["name"]
    )
    assert actual == {("some",): [2.5]}


def test_order_statistics_preserve_bigint_precision(spark):
    rng = random.Random(4)
    values = sorted(
        [BASE_ID + rng.randrange(3000) for _ in range(2000)] + [-(2**63), 2**63 - 1]
    )
    ranks = [0, 1, 777, 1500, len(values) - 1]
    stats = OrderStatistics(table(spark, "x long", [(value,) for value in values]), "x")
    assert stats.values_at({(): [*ranks, -1, len(values)]}) == {
        ((), r): values[r] for r in ranks
    }
