import numpy as np
import pytest

from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators.clustering import (
    SCALED_FEATURES,
    distinct_points,
    profile_clusters,
    robust_scale,
    with_bot_cluster,
)
from clicksieve.operators.kmeans import fit_kmeans
from clicksieve.operators.silhouette import mean_silhouettes, select_k
from clicksieve.plans import clusters, sql, training
from clicksieve.schemas import DOUBLE, FEATURES, schema
from tests import by_hand
from tests.building import create_data_dir, session, subscriber, table
from tests.comparing import assert_same_rows, run_sql

_rng = np.random.default_rng(11)
SHAPES = {
    "three blobs": np.vstack(
        [_rng.normal(mean, 1, (n, 3)) for mean, n in [(0, 900), (9, 300), (30, 40)]]
    ),
    "no structure": _rng.random((1200, 3)),
    "long tails": np.vstack([_rng.lognormal(0, 2.5, (800, 3)), np.zeros((700, 3))]),
    "dense and far out": np.vstack(
        [1e6 + _rng.normal(0, 1, (600, 3)), np.zeros((900, 3))]
    ),
    "a line": np.outer(_rng.exponential(1, 1000), [0, 1, 0]),
    "four points": np.array([[0.0, 0, 0]] * 5 + [[1e-9, 0, 0], [1, 0, 0], [1e9, 0, 0]]),
}


def build_distinct_points(spark, rows):
    return distinct_points(
        table(spark, schema(**dict.fromkeys(SCALED_FEATURES, DOUBLE)), rows)
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_fits_and_silhouettes_match_brute_force(spark, shape):
    values = SHAPES[shape]
    points = build_distinct_points(spark, values.tolist())
    fits = fit_kmeans(points, [2, 3, 4, 10], DEFAULTS)
    silhouettes = mean_silhouettes(points, fits)
    assert list(fits) == [
        k for k in (2, 3, 4, 10) if k <= len(np.unique(values, axis=0))
    ]
    for k, fit in fits.items():
        distances = by_hand.squared_distances(values, fit.centers)
        assert len(set(distances.argmin(axis=1))) == len(fit.centers) == k
        assert fit.inertia == pytest.approx(distances.min(axis=1).sum())
        assert (
            fit.inertia
            <= (1.02 if k == 2 else 1.05) * by_hand.best_inertia(values, k) + 1e-24
        )
        assert silhouettes[k] == pytest.approx(
            by_hand.silhouette(values, fit.centers), abs=0.01
        )
    if shape == "three blobs":
        assert select_k(silhouettes) == 3


def test_zero_iqr_feature_is_centred_but_not_scaled(spark):
    rows = [
        (n, proportion, 1.0, 1.0, 1.0) for n, proportion in enumerate([0.0] * 5 + [0.9])
    ]
    scaled_df = robust_scale(table(spark, FEATURES, rows)).select(
        "subscriber_id", *SCALED_FEATURES
    )
    assert_same_rows(
        scaled_df, [(n, proportion, 0.0, 0.0) for n, proportion, *_ in rows]
    )


@pytest.mark.parametrize("early_share", [0.8, 0.0], ids=["clicks early", "clicks more"])
def test_bot_cluster_is_identified_by_click_behaviour(spark, early_share):
    humans = [(n, 0.0, 60.0, 500.0 + n % 2, 1.0) for n in range(12)]
    bots = [(n, early_share, 1.0, 0.0, 9.0) for n in range(12, 15)]
    clustered_df = with_bot_cluster(table(spark, FEATURES, humans + bots), DEFAULTS)
    assert_same_rows(
        profile_clusters(clustered_df, "kmeans_bot"),
        [(0, 12, 0.0, 60.0, 500.5, 1.0), (1, 3, early_share, 1.0, 0.0, 9.0)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 1.0, 1.0)] * 3, [(0.0, None, 0.0), (1.0, None, 1.0)]], ids=str
)
def test_degenerate_input_returns_no_fits(spark, rows):
    assert fit_kmeans(build_distinct_points(spark, rows), [2], DEFAULTS) == {}


def test_consensus_labels_are_uncertain_without_clusters(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, activity_raw=session(1, "A", clicks=[0]))
    labels_df = clusters.consensus_labels(spark, data_dir).drop("subscriber_id")
    assert_same_rows(labels_df, [(None, 1, None, 1)])


def test_cluster_assignments_profile_and_labels_are_consistent(
    spark, small_data, output
):
    is_bot = {
        row[0]: row[2]
        for row in clusters.kmeans_bot_clusters(spark, small_data).collect()
    }
    labels = clusters.consensus_labels(spark, small_data, output.folder.path).collect()
    assert {row.subscriber_id: row.kmeans_bot for row in labels} == is_bot
    for row in labels:
        assert row.ver_b_bot == row.rule_bot
        assert row.ver_a_bot == (
            row.rule_bot if row.rule_bot == row.kmeans_bot else None
        )

    humans, bots = sorted(clusters.cluster_profile(spark, small_data).collect())
    assert bots.subscribers == sum(is_bot.values()) == len(is_bot) - humans.subscribers
    assert bots.clks_b4_opn_prop > humans.clks_b4_opn_prop
    set_a, set_b = output.load_report("list_labels")["labels"]
    assert set_a["uncertain"] == sum(row.ver_a_bot is None for row in labels)
    assert set_b["bots"] == sum(row.rule_bot for row in labels)


def test_elbow_and_silhouette_curves_use_same_near_optimal_fits(spark, medium_data):
    scaled_rows = run_sql(medium_data, sql.build_query("robust_scaled_features"))[1]
    values = np.array([row[1:] for row in scaled_rows])
    elbow = clusters.elbow_curve(spark, medium_data).collect()
    scores = clusters.choose_k_by_silhouette(spark, medium_data).collect()
    assert [row.k for row in elbow] == list(range(2, DEFAULTS.max_clusters + 1))
    for fit, score in zip(elbow, scores, strict=True):
        np.testing.assert_allclose(fit.centers, score.centers, rtol=1e-9, atol=1e-12)
        assert fit.inertia <= 1.05 * by_hand.best_inertia(values, fit.k)
        assert score.silhouette == pytest.approx(
            by_hand.silhouette(values, fit.centers), abs=0.01
        )
    assert [row for row in scores if row.chosen] == [
        max(scores, key=lambda row: row.silhouette)
    ]


def test_choose_k_for_sample_uses_only_sampled_subscribers(spark, tmp_path):
    humans = [session(n, "A", opens=[0], clicks=[60, 600 + n % 2]) for n in range(8)]
    scanners = [session(n, "A", clicks=range(n)) for n in (8, 9)]
    unsampled = session(10, "A", clicks=range(500))
    log = [
        row
        for session_events in [*humans, *scanners, unsampled]
        for row in session_events
    ]
    data_dir = create_data_dir(
        tmp_path, subscribers_raw=[*map(subscriber, range(10))], activity_raw=log
    )
    curve = clusters.choose_k_for_sample(spark, data_dir).collect()
    scaled = np.array([[0, 0, 0]] * 4 + [[0, 1, 0]] * 4 + [[1, -539, 6], [1, -539, 7]])
    exact_scores = [by_hand.silhouette(scaled, row.centers) for row in curve]
    assert {row.k: row.inertia for row in curve} == pytest.approx(
        {2: 2.5, 3: 0.5, 4: 0}
    )
    assert [row.silhouette for row in curve] == pytest.approx(exact_scores)
    assert [row.chosen for row in curve] == [
        score == max(exact_scores) for score in exact_scores
    ]


def test_non_convergence_is_logged(spark, caplog):
    points = build_distinct_points(spark, SHAPES["no structure"].tolist())
    assert (
        len(fit_kmeans(points, [10], Settings(kmeans_iterations=1))[10].centers) == 10
    )
    assert "had not settled after 1 passes for k in [10]" in caplog.text


def test_random_forests_train_on_labelled_sample(spark, small_data, output):
    settings = Settings(trees=3)
    rows = clusters.label_sample(
        spark, small_data, output.folder.path, settings=settings
    ).collect()
    for row in rows:
        assert row.ver_b_bot == row.rule_bot == any(row[6:10])
        assert row.ver_a_bot == (
            row.rule_bot if row.kmeans_bot == row.rule_bot else None
        )
    uncertain_count = sum(row.ver_a_bot is None for row in rows)
    assert (
        0
        < uncertain_count
        == output.load_report("sample_labels")["labels"][0]["uncertain"]
    )
    assert output.load_report("sample_rule_hits")[0]["hits"] == sum(
        row.rule_bot for row in rows
    )
    assert output.load_table(clusters.LABELLED_SAMPLE).count() == len(rows)

    metrics = training.train_detectors(spark, small_data, settings=settings).collect()
    row_counts = {row.label_set: row.train_rows + row.test_rows for row in metrics}
    assert row_counts == {"A": len(rows) - uncertain_count, "B": len(rows)}
