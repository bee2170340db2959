"""Feature engineering: model features per series and day."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import DATE_FEATURES, date_features
from shelfcast.functions.history import between, lag_features, rolling_features
from shelfcast.functions.prices import mean_price, price_features, lagged_price
from shelfcast.functions.timeline import Timeline
from shelfcast.kernels.vectors import FeatureVectorizer
from shelfcast.operators.dictionary import (
    CALENDAR_LABEL_COLUMNS,
    Dictionary,
    calendar_labels,
    code_column_names,
    unpivot_labels,
)
from shelfcast.operators.layout import (
    add_codegen_barrier,
    get_shuffle_partitions,
    repartition_by_keys,
)
from shelfcast.operators.price_context import with_relative_prices, with_scaled_prices
from shelfcast.operators.series import (
    sum_sales_by_chunk,
    unpack,
    with_forward_filled_prices,
)
from shelfcast.settings import FeatureSettings
from shelfcast.sources.schemas import (
    EVENT_COLUMNS,
    SEGMENT_KEY,
    SERIES_LABELS,
    get_benefit_columns,
    quote_identifier,
)
from shelfcast.sources.scratch import checkpoint

GROUP_MEAN_COLUMNS = {
    "store_id": "store_avg",
    "dept_id": "dept_avg",
    "cat_id": "cat_avg",
}

_CODE_COLUMNS = code_column_names(
    "item_id", "store_id", "dept_id", "cat_id", "state_id"
)


def compute_group_means(
    series: DataFrame,
    columns: Sequence[str],
    last_day: int,
    extra_labels: DataFrame | None = None,
) -> DataFrame:
    """Compute ``mean_sales`` over non-null sales up to ``last_day`` for each label of ``columns``.

    ``extra_labels`` are included with a null mean.
    """
    partial_sums = sum_sales_by_chunk(series, columns, between("history", 1, last_day))
    labels = unpivot_labels(partial_sums, columns, "units", "cells")
    if extra_labels is not None:
        labels = labels.unionByName(extra_labels, allowMissingColumns=True)
    return labels.groupBy("column_name", "label").agg(
        F.expr("try_divide(sum(units), sum(cells)) AS mean_sales")
    )


def with_group_means(series: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add store, department and category mean sales from a dictionary built on ``compute_group_means``."""
    return dictionary.look_up(series, "mean_sales", GROUP_MEAN_COLUMNS)


def sales_feature_exprs(
    timeline: Timeline, settings: FeatureSettings
) -> dict[str, str]:
    """Return SQL expressions for the lag and rolling-window features of a series' own sales."""
    return lag_features(timeline, settings.lags) | rolling_features(
        timeline, settings.windows, settings.gap
    )


def compute_next_day_features(
    series: DataFrame,
    timeline: Timeline,
    settings: FeatureSettings,
    *passthrough_cols: str,
) -> DataFrame:
    """Compute each series' lag and rolling features for the day after the history ends, filling nulls with 0."""
    feature_exprs = (
        f"coalesce({sql}, 0D) AS {name}"
        for name, sql in sales_feature_exprs(timeline, settings).items()
    )
    return series.withColumn(
        "date", F.lit(timeline.date(timeline.days + 1))
    ).selectExpr("id", "date", *feature_exprs, *passthrough_cols)


def is_continuous(name: str) -> bool:
    """Return whether a feature is a continuous measure of a series' own sales or prices."""
    return name.startswith(
        ("lag_", "rmean_", "rstd_", "sell_price", "price_")
    ) or name.endswith("_relative")


def feature_vector_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that assembles ``columns`` into an array of doubles, filling nulls with 0."""
    return f"array({', '.join(f'coalesce(double({quote_identifier(name)}), 0D)' for name in columns)})"


def downcast_to_32bit(df: DataFrame) -> DataFrame:
    """Downcast double columns to float and bigint columns to int. Integers that overflow become null."""
    target_types = {"double": "float", "bigint": "int"}
    casts = (
        f"try_cast({quote_identifier(name)} AS {target_types.get(dtype, dtype)}) AS {quote_identifier(name)}"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*casts)


@dataclass(frozen=True)
class FeatureSet:
    """The feature table in packed form, from which rows for any dates can be derived without a shuffle.

    Attributes:
        series: Packed series with their prices, label codes, group means and mean price.
        calendar: Per-date features shared by all series. Its size has been validated by ``timeline``.
        dictionary: The code and mean sales of each label.
    """

    series: DataFrame
    calendar: DataFrame
    dictionary: Dictionary
    timeline: Timeline
    settings: FeatureSettings

    @classmethod
    def fit(
        cls,
        series: DataFrame,
        calendar: DataFrame,
        timeline: Timeline,
        settings: FeatureSettings,
        dictionary: Dictionary | None = None,
    ) -> "FeatureSet":
        """Build features from packed series with prices. Fit codes and group means unless ``dictionary`` is given."""
        series = checkpoint(series)
        last_train_day = max(timeline.days - settings.holdout_days, 0)
        if dictionary is None:
            labels = compute_group_means(
                series,
                SERIES_LABELS,
                last_train_day,
                calendar_labels(calendar, timeline),
            )
            dictionary = Dictionary.number(labels)
        if settings.compare_prices:
            series = checkpoint(
                with_scaled_prices(
                    repartition_by_keys(with_relative_prices(series), "id"),
                    timeline,
                    last_train_day,
                )
            )
        series = with_forward_filled_prices(
            with_group_means(dictionary.encode(series, _CODE_COLUMNS), dictionary)
        )
        series = series.selectExpr(
            "*", f"{mean_price(timeline, last_train_day)} AS mean_price"
        )
        calendar = dictionary.encode(
            calendar.drop("d"), {name: name for name in CALENDAR_LABEL_COLUMNS}
        )
        calendar = calendar.withColumns(
            {name: F.expr(sql) for name, sql in DATE_FEATURES.items()}
        )
        return cls(series, calendar, dictionary, timeline, settings)

    @property
    def columns(self) -> list[str]:
        """Feature names in feature table order."""
        calendar_cols = [
            "d",
            "wm_yr_wk",
            "weekday",
            "wday",
            "month",
            "year",
            *EVENT_COLUMNS,
        ]
        return [
            *_CODE_COLUMNS,
            *calendar_cols,
            *get_benefit_columns(self.calendar.columns),
            "sell_price",
            *(name for name in DATE_FEATURES if name not in calendar_cols),
            *sales_feature_exprs(self.timeline, self.settings),
            "price_norm",
            *(f"price_change_{lag}" for lag in self.settings.price_lags),
            *GROUP_MEAN_COLUMNS.values(),
            *self.settings.weekly,
        ]

    @property
    def names(self) -> list[str]:
        """Feature names in feature vector order."""
        return sorted(self.columns)

    @property
    def vector_inputs(self) -> list[str]:
        """The columns of ``for_models`` that are only used to build feature vectors."""
        return [
            "prices",
            "filled_prices",
            "mean_price",
            "fixed",
            *self.settings.weekly.values(),
        ]

    def with_series(self, series: DataFrame) -> "FeatureSet":
        """Return a copy with ``series`` replaced, e.g. after a filter, repartition or join."""
        return replace(self, series=series)

    def with_columns(self, *exprs: str) -> "FeatureSet":
        """Return a copy with the given SQL expressions added to the series as columns."""
        return self.with_series(self.series.selectExpr("*", *exprs))

    def by_segment(self) -> "FeatureSet":
        """Range-partition and sort the series by segment and id. A large segment can span multiple partitions."""
        sort_keys = [*SEGMENT_KEY, "id"]
        partitioned = self.series.repartitionByRange(
            get_shuffle_partitions(self.series), *sort_keys
        )
        return self.with_series(
            checkpoint(partitioned.sortWithinPartitions(*sort_keys))
        )

    def table(self, dates: Column | None = None, *passthrough_cols: str) -> DataFrame:
        """Return ``id``, ``date``, ``sales``, the features and ``passthrough_cols`` for ``dates`` (default: all)."""
        # Filtering dates against the history also puts the unpacking in its own codegen stage. Fused with the feature
        # expressions, it generates a loop so large that the JVM takes seconds to compile it.
        history_end = F.expr(self.timeline.date_sql("size(history)"))
        valid_dates = F.filter(
            self.timeline.dates() if dates is None else dates,
            lambda date: date <= history_end,
        )
        daily_df = unpack(self.series, self.timeline, valid_dates).join(
            F.broadcast(self.calendar), "date"
        )
        sales_features = {
            name: F.expr(sql)
            for name, sql in sales_feature_exprs(self.timeline, self.settings).items()
        }
        feature_exprs = (
            f"{quote_identifier(_CODE_COLUMNS.get(name, name))} AS {quote_identifier(name)}"
            for name in self.columns
        )
        weekly_features = {
            name: lagged_price(self.timeline, 0, array_col)
            for name, array_col in self.settings.weekly.items()
        }
        features_df = daily_df.withColumns(
            sales_features
            | price_features(self.timeline, self.settings)
            | weekly_features
        )
        return add_codegen_barrier(
            features_df.selectExpr(
                "id", "date", "sales", *feature_exprs, *passthrough_cols
            )
        )

    def for_models(self, dates: Column | None = None) -> DataFrame:
        """Return the series as ``vectorizer`` input, with the day numbers of ``dates`` (default: all) in ``days``."""
        static_cols = [*_CODE_COLUMNS.values(), *GROUP_MEAN_COLUMNS.values()]
        series = self.series.withColumn(
            "days", self.timeline.dates() if dates is None else dates
        )
        return series.selectExpr(
            *(name for name in self.series.columns if name not in static_cols),
            f"transform(days, one -> {self.timeline.day_sql('one')}) AS days",
            f"{feature_vector_expr(static_cols)} AS fixed",
        )

    def vectorizer(self, horizon: int = 0) -> FeatureVectorizer:
        """Build the vectorizer that unpacks ``for_models`` rows inside a task.

        Its date features extend ``horizon`` days past the end of the history.
        """
        timeline = self.timeline
        future_days = self.calendar.sparkSession.range(
            len(timeline.week_keys) + 1, timeline.days + horizon + 1, numPartitions=1
        )
        future_calendar = future_days.selectExpr(
            f"{timeline.date_sql('int(id)')} AS date", *date_features()
        )
        calendar_table = (
            self.calendar.unionByName(future_calendar, allowMissingColumns=True)
            .toArrow()
            .sort_by("date")
            .drop_columns("date")
        )
        calendar_features = {
            name: np.append(np.nan, calendar_table[name].to_numpy())
            for name in calendar_table.column_names
        }
        return FeatureVectorizer(
            self.names,
            [*_CODE_COLUMNS, *GROUP_MEAN_COLUMNS.values()],
            calendar_features | {"d": np.arange(len(calendar_table) + 1.0)},
            np.array([0, *timeline.week_positions]),
            self.settings,
        )
