import pytest
from pyspark.sql.functions import col, lit, when

from clicksieve import Settings
from clicksieve.operators import forest
from clicksieve.operators.features import FillValues
from clicksieve.operators.metrics import held_out_metrics
from clicksieve.plans import training
from clicksieve.schemas import CLICK_COUNT, CLICK_GAP, FEATURES, INT, schema
from clicksieve.sources.models import load_detectors, save_detectors
from tests import by_hand
from tests.building import table
from tests.comparing import assert_same_rows

LABELLED = schema(FEATURES, is_bot=INT)
FILL = FillValues(latency=30.0, click_gap=900.0)
FEW_TREES = Settings(trees=9)


@pytest.fixture(scope="module")
def labelled(spark):
    """Synthetic subscriber features, labelled as bots when the click gap is short."""
    rows = [
        (n, 0.0, float(n % 17), n / 8, float(n % 3), int(n < 40)) for n in range(200)
    ]
    return table(spark, LABELLED, [*rows, (200, 0.0, 1.0, 1.0, 1.0, None)])


@pytest.fixture(scope="module")
def trained(labelled):
    return forest.train_forest(labelled, FILL, "is_bot", FEW_TREES)


def test_metrics_match_known_confusion_matrix(spark):
    confusion_matrix = {(0, 0): 109, (1, 0): 2, (1, 1): 89}
    rows = [
        ("good", "test", *cell)
        for cell, count in confusion_matrix.items()
        for _ in range(count)
    ]
    rows += [("good", "train", 1, 1), ("silent", "test", 1, 0)]
    predictions = table(
        spark, "model string, split string, label int, bot_score int", rows
    )
    assert_same_rows(
        held_out_metrics(predictions, "model"),
        [
            ("good", 1, 200, 109, 0, 2, 89, 1.0, 89 / 91, 178 / 180, 1.0, 2 / 180),
            ("silent", 0, 1, 0, 0, 1, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_class_weights_balance_training_rows():
    assert forest.balanced_weights({0: (6, 0), 1: (2, 1)}) == [
        (0, 6, 0, 2 / 3),
        (1, 2, 1, 2),
    ]
    assert forest.balanced_weights({0: (0, 1), 1: (1, 0)}) == [
        (0, 0, 1, None),
        (1, 1, 0, 1),
    ]


def test_min_weight_fraction_per_node_is_zero(trained):
    assert trained.detector.forest.getMinWeightFractionPerNode() == 0


def test_forest_learns_click_gap_threshold(spark, trained):
    (metrics,) = forest.evaluate(spark, {"B": trained}).collect()
    assert (metrics.train_rows, metrics.test_rows, metrics.tp + metrics.fn) == (
        160,
        40,
        8,
    )
    assert metrics.test_f1 >= 0.9


def test_training_is_independent_of_test_rows_and_partitioning(labelled, trained):
    test_ids = [
        row.subscriber_id for row in trained.rows.filter("split = 'test'").collect()
    ]
    perturbed_gap = when(col("subscriber_id").isin(test_ids), 50 - col(CLICK_GAP))
    perturbed_df = labelled.withColumn(
        CLICK_GAP, perturbed_gap.otherwise(col(CLICK_GAP))
    ).repartition(3)
    retrained = forest.train_forest(perturbed_df, FILL, "is_bot", FEW_TREES)
    assert_same_rows(
        retrained.detector.score(labelled), trained.detector.score(labelled).collect()
    )


def test_loaded_detector_scores_with_saved_fill_values(labelled, trained, output):
    untrained = forest.Detector(None, FILL, "too few bots")
    save_detectors(output.models("pair"), {"A": untrained, "B": trained.detector})
    loaded = load_detectors(output.models("pair"))
    assert loaded["A"] == untrained
    assert_same_rows(
        loaded["B"].score(labelled), trained.detector.score(labelled).collect()
    )

    def score_with_overrides(gap, clicks):
        overrides = {
            CLICK_GAP: lit(gap).cast("double"),
            CLICK_COUNT: lit(clicks).cast("double"),
        }
        return loaded["B"].score(labelled.withColumns(overrides)).drop(*overrides)

    assert_same_rows(
        score_with_overrides(None, None),
        score_with_overrides(FILL.click_gap, 0).collect(),
    )


@pytest.mark.parametrize(
    ("kept", "fill", "problem"),
    [
        ("subscriber_id >= 39", FILL, "class 1 has 1 rows"),
        ("subscriber_id < 0", FILL, "class 0 has 0 rows"),
        ("true", FillValues(latency=30.0, click_gap=None), "no value"),
    ],
)
def test_untrainable_detector_reports_reason_and_produces_no_scores(
    spark, labelled, kept, fill, problem
):
    result = forest.train_forest(labelled.filter(kept), fill, "is_bot", FEW_TREES)
    assert problem in result.detector.problem
    assert result.detector.score(labelled).dropna(subset=["bot_score"]).isEmpty()
    assert forest.evaluate(spark, {"B": result}).isEmpty()


def test_full_list_forest_predicts_held_out_rows(spark, medium_data, output):
    rows = training.train_forest_on_full_list(
        spark, medium_data, output.folder.path
    ).collect()
    test_predictions = [
        (row.label, row.bot_score) for row in rows if row.split == "test"
    ]
    assert len(test_predictions) == -(-len(rows) // 5)
    assert by_hand.f1(*zip(*test_predictions)) >= 0.95
    assert output.models(training.FULL_LIST_DETECTOR).published()

    set_a, set_b = training.evaluate_full_list_forests(spark, medium_data).collect()
    assert set_b.test_f1 == pytest.approx(by_hand.f1(*zip(*test_predictions)))
    assert set_a.test_f1 >= 0.95
    assert set_a.train_rows < set_b.train_rows
