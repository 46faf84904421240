"""Evaluate the bot rules with a backtest and a sensitivity analysis of the settings."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators.features import (
    FillValues,
    fill_features,
    signal_sums,
    with_means,
)
from clicksieve.operators.labels import (
    RULE_THRESHOLD_FIELDS,
    RULE_NAMES,
    apply_rules,
    rule_flags,
)
from clicksieve.operators.profiling import aggregate_rows, melt
from clicksieve.operators.quantiles import quantiles
from clicksieve.operators.subscribers import is_eligible
from clicksieve.plans.features import raw_subscriber_features
from clicksieve.plans.sessions import email_sessions
from clicksieve.schemas import CLICK_GAP, LATENCY, TIME
from clicksieve.sources.inputs import read_subscribers
from clicksieve.sources.scratch import materialize

BACKTEST_CUT = datetime(2025, 7, 1)
VALUES_TO_TRY = {
    "min_sent": (1, 5, 20),
    "latency_fill": (0.5, 0.25, 0.75),
    "gap_fill": (0.99, 0.97),
    "rule_clks_b4_opn": (0, 0.25, 0.5),
    "rule_opn_to_clk": (2, 1, 4),
    "rule_min_clk_gap": (5, 2.5, 10),
    "rule_click_counts": (4, 2, 8),
}


def backtest_bot_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = BACKTEST_CUT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure how well each rule's flags agree between subscribers' earlier and later sessions.

    A session is earlier if its first open or click is before ``cut``; sessions with no timestamp
    are dropped. Each period is imputed and flagged independently, and subscribers present in both
    are compared. ``confirmed_share`` is the share of those flagged earlier who are also flagged
    later, and ``foreseen_share`` is the share of those flagged later who were also flagged earlier.
    """
    is_later = least("first_clk_time", "first_opn_time") >= lit(str(cut)).cast(TIME)
    sessions = (
        email_sessions(spark, data_dir)
        .withColumn("later", is_later)
        .dropna(subset="later")
    )
    raw = materialize(with_means(signal_sums(sessions, "later")))
    group_fills = _GroupFillValues(raw, "later", [settings])

    def flag_period(later: bool) -> DataFrame:
        filled = fill_features(
            raw.filter(col("later") == later), group_fills.of(later, settings)
        )
        return apply_rules(filled, settings.thresholds).withColumn(
            "any", col("rule_bot") == 1
        )

    def build_metrics(rule: str) -> dict[str, object]:
        before = col(f"before.{rule}")
        after = col(f"after.{rule}")
        flagged_both = count_if(before & after)
        return {
            "rule_name": rule,
            "flagged_neither": count_if(~before & ~after),
            "flagged_earlier_only": count_if(before & ~after),
            "flagged_later_only": count_if(~before & after),
            "flagged_both": flagged_both,
            "confirmed_share": try_divide(flagged_both, count_if(before)),
            "foreseen_share": try_divide(flagged_both, count_if(after)),
        }

    joined = (
        flag_period(False)
        .alias("before")
        .join(flag_period(True).alias("after"), "subscriber_id")
    )
    return aggregate_rows(joined, map(build_metrics, [*RULE_NAMES, "any"]))


def settings_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    values: Mapping[str, Sequence[float]] = VALUES_TO_TRY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the eligible subscribers whose bot flag changes as settings are varied one at a time.

    Valid keys in ``values`` are ``min_sent``, ``latency_fill``, ``gap_fill`` and any rule name,
    which varies that rule's threshold. ``newly_flagged`` and ``cleared`` are relative to the
    baseline ``settings``. The activity log is read once, regardless of the number of trials.
    """
    trials = [
        (name, v, _override_setting(settings, name, v))
        for name in values
        for v in values[name]
    ]
    configs = [settings, *(config for _, _, config in trials)]
    min_sent_values = sorted({config.min_sent for config in configs})
    eligible = read_subscribers(spark, data_dir).filter(is_eligible(min_sent_values[0]))
    sent_counts = eligible.select(col("id").alias("subscriber_id"), "sent")
    raw = materialize(
        raw_subscriber_features(spark, data_dir).join(sent_counts, "subscriber_id")
    )
    populations = raw.withColumn("minimum", explode(lit(min_sent_values))).filter(
        "sent >= minimum"
    )
    group_fills = _GroupFillValues(populations, "minimum", configs)

    def is_bot(config: Settings) -> Column:
        """Return the bot flag under ``config``, or null for subscribers below its ``min_sent``."""
        flags = rule_flags(
            group_fills.of(config.min_sent, config).applied(), config.thresholds
        )
        return when(col("sent") >= config.min_sent, greatest(*flags.values()))

    def build_metrics(
        index: int, name: str, value: float, config: Settings
    ) -> dict[str, object]:
        baseline_flag = col("bot_0")
        trial_flag = col(f"bot_{index}")
        fill_values = group_fills.of(config.min_sent, config)
        return {
            "setting": name,
            "setting_value": float(value),
            "scored": count(trial_flag),
            "flagged": count_if(trial_flag),
            "newly_flagged": count_if(trial_flag & ~baseline_flag),
            "cleared": count_if(~trial_flag & baseline_flag),
            "latency_fill_value": lit(fill_values.latency).cast("double"),
            "gap_fill_value": lit(fill_values.click_gap).cast("double"),
        }

    bot_flags = raw.select(
        *[is_bot(config).alias(f"bot_{i}") for i, config in enumerate(configs)]
    )
    return aggregate_rows(
        bot_flags, [build_metrics(i, *trial) for i, trial in enumerate(trials, 1)]
    )


class _GroupFillValues:
    """Exact fill values for a few groups under several configurations, computed in shared passes."""

    def __init__(self, raw: DataFrame, group: str, configs: Sequence[Settings]) -> None:
        self._shares = sorted(
            {q for config in configs for q in (config.latency_fill, config.gap_fill)}
        )
        melted = melt(raw, [LATENCY, CLICK_GAP], "feature", keep=[group])
        self._found = quantiles(melted, "value", self._shares, [group, "feature"])

    def of(self, group: object, config: Settings) -> FillValues:
        def get_quantile(feature: str, q: float) -> float | None:
            return dict(zip(self._shares, self._found.get((group, feature), ()))).get(q)

        return FillValues(
            get_quantile(LATENCY, config.latency_fill),
            get_quantile(CLICK_GAP, config.gap_fill),
        )


def _override_setting(settings: Settings, name: str, value: float) -> Settings:
    if name in RULE_THRESHOLD_FIELDS:
        thresholds = replace(
            settings.thresholds, **{RULE_THRESHOLD_FIELDS[name]: value}
        )
        return replace(settings, thresholds=thresholds)
    if name not in VALUES_TO_TRY:
        raise ValueError(f"{name} is none of {', '.join(VALUES_TO_TRY)}")
    return replace(settings, **{name: value})
