"""Immutable job settings. Derive variants with ``dataclasses.replace``."""

from dataclasses import dataclass, replace


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings.

    Attributes:
        lags: Offset in days of each ``lag_k`` feature.
        windows: Rolling window size in days of each ``rmean_n`` and ``rstd_n`` feature.
        gap: Days between the end of a rolling window and the target day.
        price_lags: Offset in days of each ``price_change_k`` feature.
        fill_prices: Whether to fill missing weekly prices when computing price changes.
        compare_prices: Whether to add ``dept_relative`` and ``cat_relative`` (price relative to the store's
            department and category) and ``price_scaled`` (price min-max scaled per series).
        holdout_days: Trailing days excluded from the group means and the mean, minimum and maximum price.
    """

    lags: tuple[int, ...] = (1, 2, 3, 7, 14, 28, 56, 112)
    windows: tuple[int, ...] = (7, 14, 30)
    gap: int = 7
    price_lags: tuple[int, ...] = (1, 7, 28)
    fill_prices: bool = True
    compare_prices: bool = False
    holdout_days: int = 0

    def __post_init__(self) -> None:
        _require(
            min([self.gap, *self.lags, *self.price_lags]) >= 1,
            "lags and gap must be at least 1 day",
        )
        _require(
            all(days >= 2 for days in self.windows),
            "a window must cover at least 2 days",
        )
        _require(self.holdout_days >= 0, "holdout_days must not be negative")

    @classmethod
    def from_json(cls, data: dict) -> "FeatureSettings":
        """Build settings from parsed JSON, converting lists back to tuples."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in data.items()
            }
        )

    @property
    def weekly(self) -> dict[str, str]:
        """Mapping from each optional weekly feature to its array column in a packed series."""
        names = (
            ("dept_relative", "cat_relative", "price_scaled")
            if self.compare_prices
            else ()
        )
        return {name: f"weekly_{name}" for name in names}

    @property
    def lookback(self) -> int:
        """Days of sales history needed to compute one day's features."""
        return max([1, *self.lags, *(self.gap + days - 1 for days in self.windows)])


@dataclass(frozen=True)
class SplitSettings:
    """Settings for splitting the history into a training period and two validation periods.

    Attributes:
        valid_days: Length of each validation period.
        weight_days: Trailing training days whose sales determine a series' weight in the overall error.
        min_segment_rows: Minimum training rows for a segment to get its own models.
    """

    valid_days: int = 28
    weight_days: int = 28
    min_segment_rows: int = 1000

    def __post_init__(self) -> None:
        _require(
            min(self.valid_days, self.weight_days) >= 1,
            "periods must last at least 1 day",
        )

    def train_end(self, num_days: int) -> int:
        """Return the last training day number for a history of ``num_days``, or 0 if there are no training days."""
        return max(num_days - 2 * self.valid_days, 0)

    def valid1_end(self, num_days: int) -> int:
        """Return the last day number before the second validation period."""
        return max(num_days - self.valid_days, 0)


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for turning model scores into forecasts.

    Attributes:
        horizon: Batch forecast horizon in days.
        max_horizon: Maximum supported horizon.
        cap: Maximum units per series and day, which keeps recursive forecasts from diverging.
        local_weight: Weight of the segment models when blended with the global model.
        context_days: Lookback window before a request's start date in which sales history must exist.
        history_days: Days of history before a request's start date to include in its report.
    """

    horizon: int = 28
    max_horizon: int = 90
    cap: float = 50.0
    local_weight: float = 0.5
    context_days: int = 120
    history_days: int = 28

    def __post_init__(self) -> None:
        periods = (self.horizon, self.max_horizon, self.context_days, self.history_days)
        _require(min(periods) >= 1, "periods must last at least 1 day")
        _require(self.cap > 0, "cap must be positive")
        _require(0 <= self.local_weight <= 1, "local_weight must lie between 0 and 1")


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Attributes:
        learning_rate: Shrinkage applied to each tree's Newton step.
        max_rounds: Maximum number of trees.
        patience: Rounds without improvement in validation loss before early stopping.
        max_leaves: Maximum leaves per tree. Must be a power of two because trees grow level-wise.
        min_leaf_rows: Minimum training rows per leaf.
        row_fraction: Fraction of rows sampled for each tree.
        feature_fraction: Fraction of features sampled for each tree.
        l1: L1 penalty on leaf values.
        l2: L2 penalty on leaf values.
        power: Variance power of the Tweedie loss.
        seed: Random seed for row and feature sampling.
    """

    learning_rate: float = 0.01
    max_rounds: int = 3000
    patience: int = 100
    max_leaves: int = 1024
    min_leaf_rows: int = 50
    row_fraction: float = 0.9
    feature_fraction: float = 0.9
    l1: float = 0.1
    l2: float = 0.1
    power: float = 1.1
    seed: int = 0

    def __post_init__(self) -> None:
        _require(self.learning_rate > 0, "learning_rate must be positive")
        _require(
            min(self.max_rounds, self.patience, self.min_leaf_rows) >= 1,
            "counts must be at least 1",
        )
        _require(2 <= self.max_leaves <= 4096, "max_leaves must lie between 2 and 4096")
        _require(self.max_leaves.bit_count() == 1, "max_leaves must be a power of two")
        _require(
            0 < self.row_fraction <= 1 and 0 < self.feature_fraction <= 1,
            "fractions must lie in (0, 1]",
        )
        _require(
            min(self.l1, self.l2, self.seed) >= 0,
            "penalties and seed must not be negative",
        )
        _require(1 < self.power < 2, "power must lie strictly between 1 and 2")

    @property
    def depth(self) -> int:
        """Maximum tree depth implied by ``max_leaves``."""
        return self.max_leaves.bit_length() - 1


# Fast preset: a few rounds at a high learning rate instead of thousands at a low one.
QUICK_BOOSTING = BoostingSettings(learning_rate=0.5, max_rounds=5)


@dataclass(frozen=True)
class StreamSettings:
    """Structured Streaming settings.

    Attributes:
        interval: Trigger interval between micro-batches, such as ``"1 minute"``. If empty, the stream processes
            the available files and stops.
        files_per_batch: Maximum files per micro-batch; 0 for no limit.
        buckets: Number of series hash buckets for each week's reports; 0 to derive it from the size of the sales
            export. The number is fixed on the stream's first run.
    """

    interval: str = ""
    files_per_batch: int = 1000
    buckets: int = 0


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    Attributes:
        model_dir: The ``out_dir`` of a training job. If set, its latest models are used instead of those in the
            input tables, along with the feature settings and label encodings they were trained on.
    """

    features: FeatureSettings = FeatureSettings()
    split: SplitSettings = SplitSettings()
    forecast: ForecastSettings = ForecastSettings()
    boosting: BoostingSettings = BoostingSettings()
    stream: StreamSettings = StreamSettings()
    model_dir: str = ""

    @property
    def training_features(self) -> FeatureSettings:
        """Feature settings that exclude both validation periods from the means."""
        return replace(self.features, holdout_days=2 * self.split.valid_days)


DEFAULTS = Settings()
