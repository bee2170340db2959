"""DuckDB reference queries for the feature jobs, using window functions. Tests compare job output against them."""

from shelfcast.plans.panel_sql import CELLS_CTE, LAGS, PANEL_CTE, SPLIT_EXPR

_SERIES_LABELS = ["item_id", "store_id", "dept_id", "cat_id", "state_id"]
_EVENT_COLUMNS = ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]
_CATEGORICAL_COLUMNS = [*_SERIES_LABELS, "weekday", *_EVENT_COLUMNS]
_ROLLING_WINDOWS = (7, 14, 30)
_SALES_FEATURES = [
    *(f"lag_{lag}" for lag in LAGS),
    *(f"{prefix}_{days}" for days in _ROLLING_WINDOWS for prefix in ("rmean", "rstd")),
]
_PRICE_FEATURES = ["price_norm", "price_change_1", "price_change_7", "price_change_28"]

FEATURE_NAMES = [
    *_SERIES_LABELS,
    *"d wm_yr_wk weekday wday month year".split(),
    *_EVENT_COLUMNS,
    *"snap_xa snap_xb snap_xc sell_price".split(),
    *"day dayofweek weekofyear is_weekend sin_dow cos_dow sin_month cos_month".split(),
    *_SALES_FEATURES,
    *_PRICE_FEATURES,
    *"store_avg dept_avg cat_avg".split(),
]

DATE_PARTS = {
    "day": "day(date)::INT",
    "month": "month(date)::INT",
    "year": "year(date)::INT",
    "dayofweek": "(isodow(date) - 1)::INT",
    "weekofyear": "week(date)::INT",
    "is_weekend": "(isodow(date) > 5)::INT",
    "sin_dow": "sin(2 * pi() * (isodow(date) - 1) / 7)",
    "cos_dow": "cos(2 * pi() * (isodow(date) - 1) / 7)",
    "sin_month": "sin(2 * pi() * month(date) / 12)",
    "cos_month": "cos(2 * pi() * month(date) / 12)",
}

_SERIES_WINDOW = "WINDOW in_order AS (PARTITION BY id ORDER BY date)"
_FORWARD_FILL_EXPR = "last_value(sell_price IGNORE NULLS) OVER in_order AS filled"
_ROLLING_EXPRS = ", ".join(
    f"CASE WHEN count(sales) OVER {frame} = {days} THEN {agg_func}(sales) OVER {frame} END AS {prefix}_{days}"
    for days in _ROLLING_WINDOWS
    for frame in [f"(in_order ROWS BETWEEN {days + 6} PRECEDING AND 7 PRECEDING)"]
    for prefix, agg_func in (("rmean", "avg"), ("rstd", "stddev_samp"))
)
_PRICE_CHANGE_EXPRS = ", ".join(
    f"filled / nullif(lag(filled, {lag}) OVER in_order, 0) - 1 AS price_change_{lag}"
    for lag in (1, 7, 28)
)

CODES_CTE = f"""
codes AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code
    FROM (SELECT DISTINCT column_name, label FROM cells UNPIVOT (label FOR column_name IN ({", ".join(_CATEGORICAL_COLUMNS)}))))"""


def label_code_expr(column: str, label: str) -> str:
    """Return a scalar subquery that looks up the code of ``label`` in ``column``, or null if the label is unknown."""
    return (
        f"(SELECT code FROM codes WHERE column_name = '{column}' AND label = {label})"
    )


def _lag_exprs(lags: tuple[int, ...]) -> str:
    return ", ".join(
        f"(lag(sales, {lag}) OVER in_order)::DOUBLE AS lag_{lag}" for lag in lags
    )


def _group_mean_joins(holdout: int) -> str:
    return " ".join(
        f"JOIN (SELECT {group}_id, avg(sales) FILTER (age >= {holdout}) AS {group}_avg FROM cells GROUP BY 1)"
        f" USING ({group}_id)"
        for group in ("store", "dept", "cat")
    )


def build_features_cte(source_table: str = "panel", holdout: int = 0) -> str:
    """Build the ``features`` CTE over ``source_table``.

    Label codes and means come from the sales export; the means exclude its last ``holdout`` days.
    """
    column_exprs = (
        DATE_PARTS
        | {
            name: f"coalesce({label_code_expr(name, f'r.{name}')}, -1)"
            for name in _CATEGORICAL_COLUMNS
        }
        | {"d": "n"}
    )
    return f"""{CODES_CTE},
windowed AS (
    SELECT *, {_lag_exprs(LAGS)}, {_ROLLING_EXPRS}, {_PRICE_CHANGE_EXPRS}, sell_price / nullif(mean_price, 0) AS price_norm
    FROM (SELECT *, {_FORWARD_FILL_EXPR} FROM {source_table} {_SERIES_WINDOW})
    JOIN (SELECT id, avg(sell_price) FILTER (age >= {holdout}) AS mean_price FROM panel GROUP BY id) USING (id)
    {_group_mean_joins(holdout)} {_SERIES_WINDOW}),
features AS MATERIALIZED (
    SELECT id, date, sales, {", ".join(f"{column_exprs.get(name, name)} AS {name}" for name in FEATURE_NAMES)}
    FROM windowed r)"""


def next_day_features_query(source_table: str) -> str:
    """Build a query for the lag and rolling sales features of the day after the last date in ``source_table``."""
    return f"""
SELECT id, date, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _SALES_FEATURES)}
FROM (SELECT id, date, {_lag_exprs(LAGS)}, {_ROLLING_EXPRS}
      FROM (SELECT id, date, sales FROM {source_table} UNION ALL SELECT id, max(date) + 1, NULL FROM {source_table} GROUP BY id)
      {_SERIES_WINDOW})
WHERE date > (SELECT max(date) FROM {source_table})"""


FEATURES_CTE = f"{PANEL_CTE}, {build_features_cte()}"
FEATURE_VECTOR_EXPR = f"[{', '.join(FEATURE_NAMES)}]::DOUBLE[]"

FEATURE_TABLE = f"WITH {FEATURES_CTE} FROM features"

LARGEST_SEGMENT_CONTEXT = f"""
WITH {FEATURES_CTE},
largest AS (SELECT store_id, cat_id FROM sales_wide GROUP BY ALL ORDER BY count(*) DESC, store_id, cat_id LIMIT 1)
SELECT f.* FROM features f, extent
WHERE d > last_n - 120 AND id IN (SELECT id FROM sales_wide JOIN largest USING (store_id, cat_id))"""

_DOUBLE_COLUMNS = [
    name
    for name in FEATURE_NAMES
    if name.startswith(("sin", "cos", "lag", "r", "price", "sell")) or "avg" in name
]
DOWNCAST_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT * REPLACE (try_cast(wm_yr_wk AS INT) AS wm_yr_wk, {", ".join(f"{name}::FLOAT AS {name}" for name in _DOUBLE_COLUMNS)})
FROM features"""

LABEL_CODES = f"WITH {CELLS_CTE}, {CODES_CTE} FROM codes"

ENCODED_REPORTS = f"""
WITH {CELLS_CTE}, {CODES_CTE}
SELECT *, coalesce({label_code_expr("store_id", "store_id")}, -1) AS store_code,
       coalesce({label_code_expr("item_id", "item_id")}, -1) AS item_code
FROM (SELECT DISTINCT report_id, store_id, item_id FROM sales_feed)"""

LAGGED_SALES = f"WITH {CELLS_CTE} SELECT id, date, sales, {_lag_exprs(tuple(sorted((*LAGS, 21))))} FROM cells {_SERIES_WINDOW}"

ROLLING_SALES = (
    f"WITH {CELLS_CTE} SELECT id, date, {_ROLLING_EXPRS} FROM cells {_SERIES_WINDOW}"
)

PRICE_RATIOS = f"""
WITH {PANEL_CTE}
SELECT id, date, sell_price, sell_price / nullif(avg(sell_price) OVER (PARTITION BY id), 0) AS price_norm,
       sell_price / nullif(avg(sell_price) FILTER (age >= 56) OVER (PARTITION BY id), 0) AS price_norm_train,
       {_PRICE_CHANGE_EXPRS}, sell_price / nullif(lag(sell_price, 7) OVER in_order, 0) - 1 AS unfilled_change_7
FROM (SELECT *, {_FORWARD_FILL_EXPR} FROM panel {_SERIES_WINDOW}) {_SERIES_WINDOW}"""

GROUP_MEANS = f"WITH {CELLS_CTE} SELECT id, date, store_avg, dept_avg, cat_avg FROM cells {_group_mean_joins(56)}"

RELATIVE_PRICES = f"""
WITH {PANEL_CTE}
SELECT id, wm_yr_wk, sell_price,
       sell_price / nullif(avg(sell_price) OVER (PARTITION BY store_id, dept_id, wm_yr_wk), 0) AS dept_relative,
       sell_price / nullif(avg(sell_price) OVER (PARTITION BY store_id, cat_id, wm_yr_wk), 0) AS cat_relative
FROM prices JOIN sales_wide USING (store_id, item_id) SEMI JOIN day_calendar USING (wm_yr_wk)
WHERE sell_price IS NOT NULL"""

SCALED_PRICES = f"""
WITH {PANEL_CTE}
SELECT id, date, sell_price, min(sell_price) OVER (PARTITION BY id) AS min_price,
       max(sell_price) OVER (PARTITION BY id) AS max_price,
       (sell_price - min_price) / nullif(max_price - min_price, 0) AS price_scaled
FROM panel"""

PRICE_CONTEXT_FEATURES = f"""
WITH {PANEL_CTE},
ranges AS (
    SELECT id, min(sell_price) AS lowest, max(sell_price) AS highest
    FROM panel, extent WHERE n <= last_n - 56 GROUP BY id)
SELECT id, date, dept_relative, cat_relative, (panel.sell_price - lowest) / nullif(highest - lowest, 0) AS price_scaled
FROM panel LEFT JOIN ranges USING (id) LEFT JOIN ({RELATIVE_PRICES}) USING (id, wm_yr_wk)"""

TRAINING_MATRIX = f"""
WITH {PANEL_CTE}, {build_features_cte(holdout=56)}
SELECT id, date, {SPLIT_EXPR} AS split, ln(1 + sales::DOUBLE) AS label,
       [{", ".join(f"coalesce({name}, 0)" for name in sorted(FEATURE_NAMES))}]::DOUBLE[] AS features
FROM (SELECT *, last_n - d AS age FROM features, extent) WHERE sales >= 0"""

LATEST_FEATURES = f"WITH {FEATURES_CTE} FROM features QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC) = 1"

ALIGNED_FEATURES = f"""
WITH {FEATURES_CTE},
latest AS (SELECT id, date, map({FEATURE_NAMES}, {FEATURE_VECTOR_EXPR}) AS known FROM features, extent WHERE d = last_n)
SELECT id, model_id, date, [coalesce(known[name], 0) FOR name IN m.features] AS feature_values,
       len([1 FOR name IN m.features IF map_contains(known, name) AND known[name] IS NULL])::INT AS null_count,
       len([1 FOR name IN m.features IF NOT map_contains(known, name)])::INT AS absent_count
FROM latest JOIN sales_wide w USING (id)
JOIN saved_models m ON member = 0 OR (m.store_id = w.store_id AND m.cat_id = w.cat_id)"""

NEXT_DAY_FEATURES = f"WITH {CELLS_CTE} {next_day_features_query('cells')}"

FUTURE_COVARIATES = f"""
WITH {PANEL_CTE},
coming AS (SELECT date, wm_yr_wk, (date - last_date)::INT AS step FROM day_calendar, extent WHERE step BETWEEN 1 AND 28)
SELECT id, date, step, {", ".join(f"{sql} AS {name}" for name, sql in DATE_PARTS.items())},
       strftime(date, '%b %d (%a)') AS date_label, sell_price
FROM (FROM sales_wide, coming) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)"""
