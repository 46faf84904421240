"""Train random forests to predict a label set from the four imputed, unscaled features."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit, when

from clicksieve.config import Settings
from clicksieve.operators.features import FillValues
from clicksieve.operators.metrics import held_out_metrics
from clicksieve.operators.ranking import repartition_deterministically
from clicksieve.operators.sampling import TRAIN, Split, split_by_class
from clicksieve.schemas import DOUBLE, FEATURE_NAMES, FEATURES, INT, LONG, TEXT, schema
from clicksieve.small import create_literal_df
from clicksieve.sources.scratch import cached

logger = logging.getLogger(__name__)

CLASS_WEIGHTS_SCHEMA = schema(label=INT, train_rows=LONG, test_rows=LONG, weight=DOUBLE)

# Trees grow until their leaves are pure or they reach MLlib's maximum depth.
_TREE_PARAMS = {"maxDepth": 30, "maxBins": 256, "featureSubsetStrategy": "sqrt"}
_MIN_ROWS_PER_CLASS = 2
_PREDICTIONS_SCHEMA = schema(label_set=TEXT, label=INT, split=TEXT, bot_score=INT)


@dataclass(frozen=True)
class Detector:
    """A random forest with its training fill values, or the reason it could not be trained."""

    forest: RandomForestClassificationModel | None
    fill: FillValues
    problem: str | None = None

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``bot_score`` and ``bot_probability``, which are null if there is no trained model.

        Missing values are imputed only in the model input; the feature columns are unchanged.
        """
        if self.forest is None:
            scored_df = features.withColumn("bot_probability", lit(None).cast("double"))
        else:
            vector = array_to_vector(array(*self.fill.applied().values()))
            scored_df = self.forest.transform(
                features.withColumn("features", vector)
            ).withColumn("bot_probability", vector_to_array("probability")[1])
        prediction = (col("bot_probability") > 0.5).cast("int").alias("bot_score")
        return scored_df.select(*features.columns, prediction, "bot_probability")


@dataclass(frozen=True)
class TrainingResult:
    """A detector with its labelled rows, each marked as ``train`` or ``test`` in ``split``."""

    detector: Detector
    rows: DataFrame

    def predictions(self) -> DataFrame:
        return self.detector.score(self.rows)


def split_labelled_features(
    features: DataFrame, label_col: str, settings: Settings
) -> Split:
    """Return a stratified train/test split of the rows with a non-null ``label_col``."""
    labelled_df = features.filter(isnotnull(label_col)).select(
        *FEATURES.names, col(label_col).alias("label")
    )
    return split_by_class(
        labelled_df, "label", "subscriber_id", settings.test_share, settings.seed
    )


def balanced_weights(
    class_counts: Mapping[int, tuple[int, int]],
) -> list[tuple[int, int, int, float | None]]:
    """Return ``CLASS_WEIGHTS_SCHEMA`` rows that give each class the same total training weight."""
    train_counts = [n_train for n_train, _ in class_counts.values() if n_train]
    return [
        (
            label,
            n_train,
            n_test,
            sum(train_counts) / (len(train_counts) * n_train) if n_train else None,
        )
        for label, (n_train, n_test) in sorted(class_counts.items())
    ]


def train_forest(
    features: DataFrame, fill_values: FillValues, label_col: str, settings: Settings
) -> TrainingResult:
    """Fit a random forest on the training split of features already imputed with ``fill_values``.

    Untrainable data does not raise: the detector records the reason and returns null scores.
    """
    split_df, class_counts = split_labelled_features(features, label_col, settings)
    class_weights = balanced_weights(class_counts)
    if reason := _get_untrainable_reason(class_weights, fill_values):
        logger.warning("no forest can be trained on %s: %s", label_col, reason)
        return TrainingResult(Detector(None, fill_values, reason), split_df)

    (_, n_humans, _, human_weight), (_, n_bots, _, bot_weight) = class_weights
    train_df = repartition_deterministically(
        split_df.filter(col("split") == TRAIN), ["subscriber_id"], n_humans + n_bots
    )
    examples = train_df.select(
        "label",
        array_to_vector(array(*FEATURE_NAMES)).alias("features"),
        when(col("label") == 1, bot_weight).otherwise(human_weight).alias("weight"),
    )
    classifier = RandomForestClassifier(
        numTrees=settings.trees, seed=settings.seed, weightCol="weight", **_TREE_PARAMS
    )
    with cached(examples):
        model = classifier.fit(examples)
    # Copying drops the training summary, which holds the session and can't be sent to executors.
    return TrainingResult(Detector(model.copy(), fill_values), split_df)


def evaluate(
    spark: SparkSession, training_results: dict[str, TrainingResult]
) -> DataFrame:
    """Return held-out metrics and confusion counts, one row per label set with a trained model."""
    predictions = [
        result.predictions()
        .withColumn("label_set", lit(label_set))
        .select(*_PREDICTIONS_SCHEMA.names)
        for label_set, result in training_results.items()
        if result.detector.forest is not None
    ]
    combined_df = reduce(
        DataFrame.union, predictions, create_literal_df(spark, [], _PREDICTIONS_SCHEMA)
    )
    return held_out_metrics(combined_df, "label_set")


def _get_untrainable_reason(
    class_weights: list[tuple], fill_values: FillValues
) -> str | None:
    class_counts = {0: (0, 0), 1: (0, 0)} | {
        label: (n_train, n_test) for label, n_train, n_test, _ in class_weights
    }
    for label, (n_train, n_test) in class_counts.items():
        if n_train + n_test < _MIN_ROWS_PER_CLASS:
            return f"class {label} has {n_train + n_test} rows, and needs {_MIN_ROWS_PER_CLASS}"
        if not n_train:
            return f"all rows of class {label} are held out"
    if fill_values.latency is None or fill_values.click_gap is None:
        return "a feature has no value for anybody"
    return None
