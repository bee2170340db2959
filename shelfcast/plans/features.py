"""Jobs that build the full feature table and individual feature groups."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import history, prices
from shelfcast.functions.dates import date_features, long_date_label
from shelfcast.operators.demand import quantile_cuts, relative_prices
from shelfcast.operators.dictionary import (
    Dictionary,
    calendar_labels,
    code_column_names,
    unpivot_labels,
)
from shelfcast.operators.features import (
    GROUP_MEAN_COLUMNS,
    compute_next_day_features,
    is_continuous,
    compute_group_means,
    with_group_means,
)
from shelfcast.operators.panel import build_priced_panel
from shelfcast.operators.scoring import build_model_inputs
from shelfcast.operators.series import unpack, with_forward_filled_prices
from shelfcast.operators.splits import build_labelled_examples
from shelfcast.plans.common import (
    load_features,
    load_model_index,
    load_priced_series,
    load_series,
    resolve_output_dir,
    load_serving_features,
    get_or_build_serving_store,
    get_or_build_feature_store,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SEGMENT_KEY, SERIES_KEY, SERIES_LABELS
from shelfcast.sources.tables import Table

# The lags used by the models, plus a 21-day lag.
REPORTED_LAGS = (1, 2, 3, 7, 14, 21, 28, 56, 112)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    rebuild: bool = True,
) -> DataFrame:
    """Build features for every series and day, save them with their label dictionary, and return the saved rows.

    If ``rebuild`` is false, a complete table built from the same inputs and settings is reused.
    """
    feature_store = get_or_build_feature_store(
        Inputs(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        settings.features,
        rebuild,
    )
    feature_store.unpack()
    return feature_store.table()


def read_segment_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    store: str | None = None,
    cat: str | None = None,
    item: str | None = None,
    start: dt.date | str | None = None,
) -> DataFrame:
    """Read the stored feature rows of one store and category for the context window before ``start``.

    The full table is built first if it is missing from ``out_dir`` or stale. Only the segment's partition is then read.
    Labels must match exactly. An unknown label or an empty selection raises an error.

    Args:
        store: Together with ``cat``, identifies the segment. Defaults to the segment with the most series, with ties
            broken by segment key.
        item: Single item to select. Defaults to all items.
        start: First forecast date. Defaults to the day after the history ends.
    """
    if (store is None) != (cat is None):
        raise ValueError("name both a store and a category, or neither")
    inputs = Inputs(spark, data_dir)
    feature_store = get_or_build_feature_store(
        inputs, resolve_output_dir(spark, out_dir), settings.features
    )
    feature_store.unpack()
    if store is None:
        store, cat = _get_largest_segment(inputs.sales_wide)
    start = (
        inputs.timeline.date(inputs.days + 1)
        if start is None
        else dt.date.fromisoformat(str(start))
    )
    context_days = settings.forecast.context_days
    in_context_window = F.col("date").between(
        start - dt.timedelta(context_days), start - dt.timedelta(1)
    )
    context_df = feature_store.selection(store, cat, item).filter(in_context_window)
    if context_df.isEmpty():
        raise ValueError(
            f"store {store!r}, category {cat!r}, item {item!r}: no rows in the {context_days} days before {start}"
        )
    return context_df


def serving_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the stored feature table for serving: only the global model's columns, downcast to 32 bits.

    The table is built first if it is missing from ``out_dir`` or stale. A server that must not trigger a build should
    call ``FeatureStore.snapshot`` directly, which also returns the store, category and item codes.
    """
    inputs = Inputs(spark, data_dir)
    models = load_model_index(inputs, settings)
    feature_store = get_or_build_serving_store(
        inputs, resolve_output_dir(spark, out_dir), settings
    )
    feature_store.unpack()
    return feature_store.snapshot(models).rows


def category_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign integer codes to the series and calendar labels, and save them for both training and serving."""
    inputs = Inputs(spark, data_dir)
    labels = (
        unpivot_labels(inputs.sales_wide, SERIES_LABELS)
        .union(calendar_labels(inputs.calendar, inputs.timeline))
        .distinct()
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/dictionary")
        .replace(Dictionary.number(labels).table)
        .read()
    )


def encode_with_saved_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each report's store and item with the saved dictionary, so new labels never change existing codes.

    The dictionary is built from the sales export only if it does not yet exist in ``out_dir``.
    """
    inputs = Inputs(spark, data_dir)
    dictionary_table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/dictionary")
    if not dictionary_table.version():
        dictionary_table.replace(
            Dictionary.number(
                unpivot_labels(inputs.sales_wide, SERIES_KEY).distinct()
            ).table
        )
    reports = inputs.read("sales_feed").select("report_id", *SERIES_KEY).distinct()
    return Dictionary(dictionary_table.read()).encode(
        reports, code_column_names(*SERIES_KEY)
    )


def lag_features(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = REPORTED_LAGS
) -> DataFrame:
    """Return each series' daily sales with one lagged sales column per day offset in ``lags``."""
    inputs = Inputs(spark, data_dir)
    lag_exprs = (
        f"{sql} AS {name}"
        for name, sql in history.lag_features(inputs.timeline, lags).items()
    )
    return unpack(load_series(inputs), inputs.timeline).selectExpr(
        "id", "date", "sales", *lag_exprs
    )


def rolling_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rolling mean and standard deviation of each series' sales, using the configured windows and gap."""
    inputs = Inputs(spark, data_dir)
    rolling_exprs = history.rolling_features(
        inputs.timeline, settings.features.windows, settings.features.gap
    )
    return unpack(load_series(inputs), inputs.timeline).selectExpr(
        "id", "date", *(f"{sql} AS {name}" for name, sql in rolling_exprs.items())
    )


def price_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each day's price relative to the series' mean price and to its earlier prices.

    Two alternative definitions are included for comparison: ``price_norm_train`` uses the mean over training days
    only, and ``unfilled_change_7`` does not forward-fill weeks with a missing price.
    """
    inputs = Inputs(spark, data_dir)
    timeline = inputs.timeline
    series = with_forward_filled_prices(load_priced_series(inputs)).selectExpr(
        "*",
        f"{prices.mean_price(timeline, timeline.days)} AS mean_price",
        f"{prices.mean_price(timeline, settings.split.train_end(timeline.days))} AS training_price",
    )
    feature_columns = prices.price_features(timeline, settings.features)
    return (
        unpack(series, timeline)
        .withColumns(feature_columns)
        .select(
            "id",
            "date",
            "sell_price",
            "price_norm",
            F.try_divide("sell_price", "training_price").alias("price_norm_train"),
            *(name for name in feature_columns if name.startswith("price_change_")),
            prices.price_change(timeline, 7).alias("unfilled_change_7"),
        )
    )


def group_mean_features(
    spark: SparkSession, data_dir: str, holdout_days: int = 56
) -> DataFrame:
    """Add store, department and category mean sales to each row, computed without the last ``holdout_days``."""
    inputs = Inputs(spark, data_dir)
    series = load_series(inputs)
    group_means = Dictionary.number(
        compute_group_means(
            series, list(GROUP_MEAN_COLUMNS), inputs.days - holdout_days
        )
    )
    return unpack(with_group_means(series, group_means), inputs.timeline).select(
        "id", "date", *GROUP_MEAN_COLUMNS.values()
    )


def relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each weekly price, including planned prices, by its department and category means in the same store."""
    inputs = Inputs(spark, data_dir)
    return relative_prices(load_priced_series(inputs), inputs.timeline)


def price_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each day's price to [0, 1] using its series' historical price range."""
    inputs = Inputs(spark, data_dir)
    timeline = inputs.timeline
    past_prices_expr = (
        f"slice(prices, 1, {len(set(timeline.week_keys[: timeline.days]))})"
    )
    series = load_priced_series(inputs).selectExpr(
        "*",
        f"array_min({past_prices_expr}) AS min_price",
        f"array_max({past_prices_expr}) AS max_price",
    )
    scaled_expr = (
        "try_divide(sell_price - min_price, max_price - min_price) AS price_scaled"
    )
    return build_priced_panel(series, timeline).selectExpr(
        "id", "date", "sell_price", "min_price", "max_price", scaled_expr
    )


def training_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build labelled examples with their split. Mean features exclude the validation days to prevent leakage.

    Feature names are stored under ``names`` in the ``features`` column's metadata and are persisted with the column.
    """
    features = load_features(Inputs(spark, data_dir), settings.training_features)
    examples = build_labelled_examples(
        features.table(), features.names, features.timeline.days, settings.split
    )
    return examples.withMetadata("features", {"names": features.names})


def latest_row(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each series' feature row for the last day (the forecast origin) without computing earlier rows."""
    features = load_features(Inputs(spark, data_dir), settings.features)
    return features.table(features.timeline.last_dates(1))


def align_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Align each series' latest features to each applicable model's feature order, using 0 for null or missing ones."""
    inputs = Inputs(spark, data_dir)
    models = load_model_index(inputs, settings)
    features = load_serving_features(inputs, settings)
    return build_model_inputs(features, models, features.timeline.last_dates(1))


def next_step_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lag and rolling features for each series' first forecast day, reading only the required day columns."""
    inputs = Inputs(spark, data_dir)
    lookback_timeline = inputs.timeline.tail(settings.features.lookback)
    return compute_next_day_features(
        load_series(inputs, inputs.timeline.day(lookback_timeline.first_date)),
        lookback_timeline,
        settings.features,
    )


def horizon_frame(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per series and forecast day, with date features, chart labels and planned prices."""
    inputs = Inputs(spark, data_dir)
    timeline = inputs.timeline
    series = load_priced_series(
        inputs, timeline.days + 1, timeline.days + settings.forecast.horizon
    )
    future_df = build_priced_panel(
        series, timeline, timeline.next_dates(settings.forecast.horizon)
    )
    return future_df.selectExpr(
        "id",
        "date",
        f"d - {timeline.days} AS step",
        *date_features(),
        f"{long_date_label('date')} AS date_label",
        "sell_price",
    )


def approx_feature_bins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, bins: int = 255
) -> DataFrame:
    """Compute approximate cut points for ``bins`` quantile bins of each sales and price feature's training values."""
    features = load_features(Inputs(spark, data_dir), settings.features)
    train_df = features.table(
        features.timeline.dates(1, settings.split.train_end(features.timeline.days))
    )
    return quantile_cuts(
        train_df, list(filter(is_continuous, features.columns)), bins, rank_error=0.0005
    )


def _get_largest_segment(series: DataFrame) -> tuple[str, str]:
    largest = (
        series.groupBy(SEGMENT_KEY).count().sort(F.desc("count"), *SEGMENT_KEY).first()
    )
    if largest is None:
        raise ValueError("there are no series to select from")
    return largest.store_id, largest.cat_id
