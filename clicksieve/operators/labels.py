"""Derive training labels, since there is no ground truth for which subscribers are scanners.

Label set B uses only the threshold rules. Label set A is stricter: it labels only the
subscribers for whom the rules and the clustering agree.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from clicksieve.config import Thresholds
from clicksieve.operators.profiling import aggregate_rows
from clicksieve.schemas import (
    CLICK_COUNT,
    CLICK_GAP,
    EARLY_CLICK_SHARE,
    FEATURES,
    LATENCY,
)

# Maps each rule to its field in ``Thresholds``.
RULE_THRESHOLD_FIELDS = {
    "rule_clks_b4_opn": "max_click_before_open_share",
    "rule_opn_to_clk": "min_open_to_click_seconds",
    "rule_min_clk_gap": "min_click_gap_seconds",
    "rule_click_counts": "max_clicks_per_session",
}
RULE_NAMES = list(RULE_THRESHOLD_FIELDS)
FLAG_COLUMNS = [*FEATURES.names, *RULE_NAMES, "rule_bot", "has_click_signal"]
LABEL_COLUMNS = {"A": "ver_a_bot", "B": "ver_b_bot"}


def rule_flags(
    feature_cols: Mapping[str, Column], thresholds: Thresholds
) -> dict[str, Column]:
    """Return a boolean column for each rule. A null feature never triggers a rule."""
    conditions = [
        feature_cols[EARLY_CLICK_SHARE] > thresholds.max_click_before_open_share,
        feature_cols[LATENCY] < thresholds.min_open_to_click_seconds,
        feature_cols[CLICK_GAP] < thresholds.min_click_gap_seconds,
        feature_cols[CLICK_COUNT] > thresholds.max_clicks_per_session,
    ]
    return {
        name: coalesce(condition, lit(False))
        for name, condition in zip(RULE_NAMES, conditions)
    }


def apply_rules(features: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add one flag per rule to imputed features, plus ``rule_bot``, which is 1 if any is triggered."""
    flags = rule_flags({name: col(name) for name in FEATURES.names}, thresholds)
    return features.withColumns(
        {**flags, "rule_bot": reduce(or_, flags.values()).cast("int")}
    )


def count_rule_hits(flags_df: DataFrame) -> DataFrame:
    """For each rule and for ``any``, count flagged subscribers and those flagged by only one rule."""
    hit_count = sum(col(name).cast("int") for name in RULE_NAMES)
    conditions = {**{name: col(name) for name in RULE_NAMES}, "any": hit_count > 0}
    return aggregate_rows(
        flags_df,
        [
            {
                "rule_name": name,
                "hits": count_if(is_triggered),
                "sole_hits": count_if(is_triggered & (hit_count == 1)),
            }
            for name, is_triggered in conditions.items()
        ],
    )


def consensus_label(first_label: Column, second_label: Column) -> Column:
    """Return the label where both methods agree, and null (uncertain) otherwise."""
    return when(first_label == second_label, first_label)


def with_label_sets(df: DataFrame) -> DataFrame:
    """Add both label sets to a DataFrame with ``kmeans_bot`` and ``rule_bot`` columns."""
    rule_label = col("rule_bot")
    consensus = consensus_label(col("kmeans_bot"), rule_label)
    return df.withColumns(
        {LABEL_COLUMNS["A"]: consensus, LABEL_COLUMNS["B"]: rule_label}
    )


def count_labels(labelled_df: DataFrame) -> DataFrame:
    """Count the humans, bots and uncertain subscribers in each label set."""
    return aggregate_rows(
        labelled_df,
        [
            {
                "label_set": label_set,
                "humans": count_if(col(column) == 0),
                "bots": count_if(col(column) == 1),
                "uncertain": count_if(isnull(column)),
            }
            for label_set, column in LABEL_COLUMNS.items()
        ],
    )
