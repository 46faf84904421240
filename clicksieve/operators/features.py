"""Compute the four click-timing features per subscriber and impute missing values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    rint,
    try_divide,
)
from pyspark.sql.types import DecimalType

from clicksieve.config import DEFAULTS, Settings, Thresholds
from clicksieve.operators.labels import apply_rules
from clicksieve.operators.profiling import melt
from clicksieve.operators.quantiles import quantiles
from clicksieve.operators.sessions import build_sessions
from clicksieve.schemas import (
    CLICK_COUNT,
    CLICK_GAP,
    EARLY_CLICK_SHARE,
    FEATURES,
    LATENCY,
    LONG,
    schema,
)
from clicksieve.sources.scratch import materialize

# Maps each feature to its session signal and the scale factor used to sum it as an integer.
# Floating-point sums are order-dependent, which could push a subscriber over a threshold.
_SIGNALS = {
    EARLY_CLICK_SHARE: ("clks_b4_opn", 1),
    LATENCY: ("opn_to_first_clk_gap", 1_000_000),
    CLICK_GAP: ("min_clk_time_gap", 1_000_000),
    CLICK_COUNT: ("click_counts", 1),
}
SIGNAL_SUMS_SCHEMA = schema(
    **{f"{signal}_sum": DecimalType(30) for signal, _ in _SIGNALS.values()},
    **{f"{signal}_count": LONG for signal, _ in _SIGNALS.values()},
)

# Approximate percentiles have a relative rank error of at most 1/2000.
SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class FillValues:
    """Imputation values for missing features; ``None`` if a feature is null for all subscribers.

    A missing latency gets a typical value, by default the median. A subscriber who never
    clicks twice is most likely human, and gets a long gap, by default the 99th percentile.
    """

    latency: float | None
    click_gap: float | None
    click_count: float = 0.0

    def applied(self) -> dict[str, Column]:
        """Return the four imputed features by name. Non-null values are never changed or capped."""
        return {
            EARLY_CLICK_SHARE: col(EARLY_CLICK_SHARE),
            LATENCY: coalesce(LATENCY, lit(self.latency)),
            CLICK_GAP: coalesce(CLICK_GAP, lit(self.click_gap)),
            CLICK_COUNT: coalesce(CLICK_COUNT, lit(self.click_count)),
        }


@dataclass(frozen=True)
class FeatureSet:
    """The materialized raw features of a population, with their fill values."""

    raw: DataFrame
    fill: FillValues

    @classmethod
    def from_events(
        cls, events: DataFrame, settings: Settings = DEFAULTS
    ) -> "FeatureSet":
        """Scan the events once and materialize one row per subscriber for downstream steps."""
        return cls.from_stored(
            materialize(subscriber_features(build_sessions(events))), settings
        )

    @classmethod
    def from_stored(
        cls, raw_features: DataFrame, settings: Settings = DEFAULTS
    ) -> "FeatureSet":
        return cls(raw_features, exact_fill_values(raw_features, settings))

    def filled(self) -> DataFrame:
        return fill_features(self.raw, self.fill)

    def flagged(self, thresholds: Thresholds) -> DataFrame:
        """Return the imputed features with the rule flags and ``rule_bot``."""
        return apply_rules(self.filled(), thresholds)


def subscriber_features(sessions: DataFrame) -> DataFrame:
    """Average each session signal per subscriber, ignoring nulls."""
    return with_means(signal_sums(sessions)).select(*FEATURES.names)


def signal_sums(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ``SIGNAL_SUMS_SCHEMA`` columns per subscriber and ``group_cols``.

    The sums are exact, so they can be updated incrementally.
    """

    def sum_signal(signal: str, scale: int) -> Column:
        if scale == 1:
            return F.sum(signal)
        return F.sum(rint(col(signal) * scale).cast("long").cast("decimal(20,0)"))

    return sessions.groupBy("subscriber_id", *group_cols).agg(
        *[
            sum_signal(signal, scale).alias(f"{signal}_sum")
            for signal, scale in _SIGNALS.values()
        ],
        *[count(signal).alias(f"{signal}_count") for signal, _ in _SIGNALS.values()],
    )


def with_means(sums_df: DataFrame) -> DataFrame:
    """Add the four features to the output of :func:`signal_sums`."""

    def average_signal(signal: str, scale: int) -> Column:
        return try_divide(
            col(f"{signal}_sum").cast("double"), col(f"{signal}_count") * scale
        )

    return sums_df.withColumns(
        {feature: average_signal(*source) for feature, source in _SIGNALS.items()}
    )


def feature_quantiles(
    features: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, dict[float, float | None]]:
    """Return exact quantiles by feature and probability; ``None`` for a feature without values."""
    results = quantiles(
        melt(features, names, "feature"), "value", probabilities, ["feature"]
    )
    return {
        name: dict(
            zip(probabilities, results.get((name,), [None] * len(probabilities)))
        )
        for name in names
    }


def exact_fill_values(features: DataFrame, settings: Settings = DEFAULTS) -> FillValues:
    """Compute fill values from the exact percentiles of materialized raw features."""
    probabilities = [settings.latency_fill, settings.gap_fill]
    percentiles = feature_quantiles(features, [LATENCY, CLICK_GAP], probabilities)
    return FillValues(
        percentiles[LATENCY][settings.latency_fill],
        percentiles[CLICK_GAP][settings.gap_fill],
    )


def estimated_fill_values(
    features: DataFrame, settings: Settings = DEFAULTS
) -> FillValues:
    """Estimate fill values in a single pass using mergeable quantile sketches."""
    estimates = features.agg(
        percentile_approx(LATENCY, settings.latency_fill, SKETCH_ACCURACY),
        percentile_approx(CLICK_GAP, settings.gap_fill, SKETCH_ACCURACY),
    )
    return FillValues(*estimates.first())


def fill_features(features: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute missing features and add ``has_click_signal`` to flag subscribers with any click."""
    return features.withColumns(
        {**fill_values.applied(), "has_click_signal": isnotnull(CLICK_COUNT)}
    )
