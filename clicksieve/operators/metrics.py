"""Binary classification metrics as aggregate expressions, with 1 as the positive class."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from clicksieve.operators.sampling import TEST, TRAIN


class Confusion(NamedTuple):
    """The four counts of a confusion matrix. Metrics with a zero denominator evaluate to 0."""

    tn: Column
    fp: Column
    fn: Column
    tp: Column

    def precision(self) -> Column:
        return _ratio(self.tp, self.tp + self.fp)

    def recall(self) -> Column:
        return _ratio(self.tp, self.tp + self.fn)

    def f1(self) -> Column:
        return _ratio(2 * self.tp, 2 * self.tp + self.fp + self.fn)


def confusion_matrix(label: Column, prediction: Column) -> Confusion:
    """Count rows by label and prediction, excluding rows where either is null."""
    outcomes = [(0, 0), (0, 1), (1, 0), (1, 1)]
    return Confusion(
        *[
            count_if((label == y_true) & (prediction == y_pred))
            for y_true, y_pred in outcomes
        ]
    )


def held_out_metrics(predictions: DataFrame, group_col: str) -> DataFrame:
    """Evaluate ``bot_score`` against ``label`` on the test split and compare with the training split.

    A large ``f1_gap`` indicates overfitting.
    """
    is_train = col("split") == TRAIN
    is_test = col("split") == TEST
    train_matrix = confusion_matrix(when(is_train, col("label")), col("bot_score"))
    test_matrix = confusion_matrix(when(is_test, col("label")), col("bot_score"))
    return predictions.groupBy(group_col).agg(
        count_if(is_train).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        *[count.alias(name) for name, count in test_matrix._asdict().items()],
        test_matrix.precision().alias("test_precision"),
        test_matrix.recall().alias("test_recall"),
        test_matrix.f1().alias("test_f1"),
        train_matrix.f1().alias("train_f1"),
        (train_matrix.f1() - test_matrix.f1()).alias("f1_gap"),
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
