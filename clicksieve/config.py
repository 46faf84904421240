"""User-configurable settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

TIERS = LOW, MID, HIGH = "low", "mid", "high"


@dataclass(frozen=True)
class Thresholds:
    """Inclusive bounds on human behaviour. Violating any one flags a subscriber as a scanner."""

    max_click_before_open_share: float = 0.0
    min_open_to_click_seconds: float = 2.0
    min_click_gap_seconds: float = 5.0
    max_clicks_per_session: float = 4.0


@dataclass(frozen=True)
class Settings:
    """Parameters for cleaning, labelling, sampling and training.

    Attributes:
        thresholds: Thresholds for the four scanner detection rules.
        min_sent: Minimum number of emails sent to a subscriber for them to be classified.
        latency_fill: Quantile (0 to 1) used to impute missing latencies.
        gap_fill: Quantile (0 to 1) used to impute missing gaps between clicks.
        ctor_cutoff: Click-to-open rate, in percent, at which the ``high`` tier starts.
        quotas: Sample size per tier. Scanners are the minority class, so ``high`` is the largest.
        seed: Random seed for all sampling, splits and models.
        test_share: Fraction of labelled subscribers held out for testing.
        kmeans_starts: Number of k-means initialisations; the lowest-cost result is kept.
        kmeans_iterations: Maximum iterations per run, and maximum passes over the subscribers.
        max_clusters: Largest cluster count to try when selecting k.
        trees: Number of trees per random forest.
    """

    thresholds: Thresholds = Thresholds()
    min_sent: int = 1
    latency_fill: float = 0.5
    gap_fill: float = 0.99
    ctor_cutoff: float = 65.0
    quotas: Mapping[str, int] = field(
        default_factory=lambda: {LOW: 300, MID: 300, HIGH: 400}
    )
    seed: int = 42
    test_share: float = 0.2
    kmeans_starts: int = 10
    kmeans_iterations: int = 300
    max_clusters: int = 10
    trees: int = 100

    def __post_init__(self) -> None:
        if not self.quotas or not set(self.quotas) <= set(TIERS):
            raise ValueError(
                f"quotas must name one or more of the tiers {', '.join(TIERS)}"
            )
        if min(self.quotas.values()) < 0:
            raise ValueError("quotas must not be negative")
        if not (0 <= self.latency_fill <= 1 and 0 <= self.gap_fill <= 1):
            raise ValueError("latency_fill and gap_fill must lie between 0 and 1")
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie strictly between 0 and 1")
        if min(self.kmeans_starts, self.kmeans_iterations, self.trees) < 1:
            raise ValueError(
                "kmeans_starts, kmeans_iterations and trees must be at least 1"
            )
        if self.max_clusters < 2:
            raise ValueError("max_clusters must be at least 2")

    @classmethod
    def from_mapping(cls, values: Mapping) -> "Settings":
        """Build settings from a parsed configuration file, using defaults for missing keys."""
        return cls(
            **{**values, "thresholds": Thresholds(**values.get("thresholds", {}))}
        )


DEFAULTS = Settings()
