"""Train/validation splits and labelled training examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.history import between, non_null_count
from shelfcast.functions.literals import collect_bounded, collection_literal
from shelfcast.functions.timeline import Timeline
from shelfcast.operators.features import feature_vector_expr
from shelfcast.settings import SplitSettings
from shelfcast.sources.schemas import SEGMENT_KEY

# Every store is paired with every category, so the category list is embedded in the query plan as a literal.
MAX_CATEGORIES = 100_000


def get_split_ranges(num_days: int, settings: SplitSettings) -> dict[str, range]:
    """Return the day ranges of ``train``, ``valid1`` and ``valid2`` for a history of ``num_days`` days."""
    train_end = settings.train_end(num_days)
    valid1_end = settings.valid1_end(num_days)
    return {
        "train": range(1, train_end + 1),
        "valid1": range(train_end + 1, valid1_end + 1),
        "valid2": range(valid1_end + 1, num_days + 1),
    }


def split_name_expr(num_days: int, settings: SplitSettings) -> str:
    """Return a SQL expression that maps day number ``d`` to its split name."""
    cases = (
        f"WHEN d < {day_range.stop} THEN '{name}'"
        for name, day_range in get_split_ranges(num_days, settings).items()
    )
    return f"CASE {' '.join(cases)} END"


def summarize_splits(
    series: DataFrame, timeline: Timeline, settings: SplitSettings, lags: Sequence[int]
) -> DataFrame:
    """Return the date range, row count and missing lag rate of each non-empty split."""
    split_structs = []
    for name, day_range in get_split_ranges(timeline.days, settings).items():
        if day_range:
            non_null_lags_expr = " + ".join(
                non_null_count(
                    between("history", day_range[0] - lag, day_range[-1] - lag)
                )
                for lag in lags
            )
            split_structs.append(
                f"('{name}' AS split, {day_range[0]} AS first, {day_range[-1]} AS last, {non_null_lags_expr or '0L'} AS known)"
            )
    grouped = series.selectExpr(f"inline(array({', '.join(split_structs)}))").groupBy(
        "split", "first", "last"
    )
    return grouped.agg(
        F.expr("sum(last - first + 1) AS row_count"), F.expr("sum(known) AS known")
    ).selectExpr(
        "split",
        f"{timeline.date_sql('first')} AS first_date",
        f"{timeline.date_sql('last')} AS last_date",
        "row_count",
        f"try_divide({len(lags)} * row_count - known, {len(lags)} * row_count) AS lag_missing_rate",
    )


def compute_segment_status(
    series: DataFrame, num_days: int, settings: SplitSettings
) -> DataFrame:
    """Return row counts per split and training eligibility for every store-category pair, including empty ones."""
    series_counts = series.groupBy(SEGMENT_KEY).agg(F.count("*").alias("series_count"))
    categories = [
        row.cat_id
        for row in collect_bounded(
            series.select("cat_id").distinct(), MAX_CATEGORIES, "categories"
        )
    ]
    all_segments = (
        series_counts.select("store_id")
        .distinct()
        .withColumn(
            "cat_id", F.explode(collection_literal(categories, "array<string>"))
        )
    )
    row_count_exprs = (
        f"coalesce(series_count, 0) * {len(day_range)} AS {name}_rows"
        for name, day_range in get_split_ranges(num_days, settings).items()
    )
    status_expr = f"""
        CASE WHEN train_rows < {settings.min_segment_rows} THEN 'too_small'
             WHEN valid1_rows = 0 OR valid2_rows = 0 THEN 'empty_validation'
             ELSE 'eligible' END AS status"""
    return (
        all_segments.join(series_counts, SEGMENT_KEY, "left")
        .selectExpr(*SEGMENT_KEY, *row_count_exprs)
        .selectExpr("*", status_expr)
    )


def build_labelled_examples(
    feature_table: DataFrame,
    feature_names: Sequence[str],
    num_days: int,
    settings: SplitSettings,
) -> DataFrame:
    """Return the ``split``, ``label`` and ``features`` array of each row with non-null, non-negative sales."""
    return feature_table.filter("sales >= 0").selectExpr(
        "id",
        "date",
        f"{split_name_expr(num_days, settings)} AS split",
        "log1p(sales) AS label",
        f"{feature_vector_expr(feature_names)} AS features",
    )
