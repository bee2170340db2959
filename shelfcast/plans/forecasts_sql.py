"""Reference DuckDB SQL for the forecast jobs, using a recursive CTE. Tests compare job output against these queries."""

from shelfcast.plans.features_sql import (
    DATE_PARTS,
    FEATURE_NAMES,
    FEATURES_CTE,
    build_features_cte,
)
from shelfcast.plans.panel_sql import LAGS, PANEL_CTE
from shelfcast.plans.scoring_sql import SCORE_EXPR, TREES_CTE, leaves_subquery

# ``recent`` holds the sales before the forecast date, most recent first.
_RECURSIVE_FEATURE_EXPRS = {f"lag_{lag}": f"recent[{lag}]" for lag in LAGS} | {
    f"{prefix}_{days}": f"if(list_count(recent[7:{days + 6}]) = {days}, {agg_func}(recent[7:{days + 6}]), NULL)"
    for days in (7, 14, 30)
    for prefix, agg_func in (("rmean", "list_avg"), ("rstd", "list_stddev_samp"))
}


def recursive_forecast_cte(origins_query: str, feature_day_expr: str = "origin") -> str:
    """Build the ``forecasts`` CTE from a query returning ``id``, ``model_id``, the ``origin`` day and ``horizon``.

    Features not derived from dates or sales are read from the day given by ``feature_day_expr``.
    """
    dynamic_exprs = DATE_PARTS | _RECURSIVE_FEATURE_EXPRS
    next_step_query = f"""
        SELECT s.*, [{", ".join(dynamic_exprs.get(name, name) for name in FEATURE_NAMES)}]::DOUBLE[] AS x
        FROM (SELECT * REPLACE (step + 1 AS step, date + 1 AS date) FROM state WHERE step < horizon) s
        JOIN (SELECT * EXCLUDE (date) FROM features) f ON f.id = s.id AND f.d = {feature_day_expr}"""
    return f"""
state AS (
    SELECT s.id, model_id, origin, horizon, 0 AS step, max(date) AS date, list(sales::DOUBLE ORDER BY d DESC) AS recent
    FROM ({origins_query}) s JOIN features f ON f.id = s.id AND d BETWEEN origin - 111 AND origin
    GROUP BY s.id, model_id, origin, horizon
    UNION ALL
    SELECT id, model_id, origin, horizon, step, date, [least(exp({SCORE_EXPR}) - 1, 50)] || any_value(recent)[:111]
    FROM {leaves_subquery(next_step_query)} GROUP BY id, model_id, origin, horizon, step, date),
forecasts AS MATERIALIZED (
    SELECT id, origin, date, step, model_id, recent[1] AS forecast, round_even(recent[1], 0)::INT AS units
    FROM state WHERE step > 0)"""


_LATEST_ORIGINS = (
    "SELECT id, model_id, last_n AS origin, 28 AS horizon FROM routes, extent"
)
FORECASTS_CTE = (
    f"RECURSIVE {FEATURES_CTE}, {TREES_CTE}, {recursive_forecast_cte(_LATEST_ORIGINS)}"
)

BATCH_FORECAST = f"WITH {FORECASTS_CTE} SELECT * EXCLUDE (origin) FROM forecasts"

FORECAST_PREVIEW = f"""
WITH {FORECASTS_CTE}
SELECT store_id, cat_id, date, id, forecast, units FROM forecasts JOIN sales_wide USING (id) ORDER BY ALL LIMIT 5"""

LONG_HORIZON_FORECAST = f"""
WITH RECURSIVE {FEATURES_CTE}, {TREES_CTE},
{recursive_forecast_cte("SELECT id, model_id, last_n AS origin, 90 AS horizon FROM applies, extent WHERE member = 0")}
SELECT id, date, step, forecast FROM forecasts"""

KNOWN_FUTURE_FORECAST = f"""
WITH RECURSIVE {PANEL_CTE},
extended AS (
    FROM panel UNION ALL BY NAME
    SELECT *, substr(d, 3)::INT AS n
    FROM (SELECT COLUMNS('id$'), c.* FROM sales_wide, day_calendar c, extent WHERE date - last_date BETWEEN 1 AND 28)
    LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)),
{build_features_cte("extended")}, {TREES_CTE}, {recursive_forecast_cte(_LATEST_ORIGINS, "origin + step")}
SELECT id, date, step, forecast, units FROM forecasts"""

STEP_STATS = f"""
WITH {FORECASTS_CTE}
SELECT coalesce(step, 0) AS step, count(*) AS row_count, min(forecast) AS min_forecast, max(forecast) AS max_forecast,
       avg(forecast) AS mean_forecast, count(*) FILTER (forecast = 50) AS capped,
       count(*) FILTER (units = 0) AS zero_units
FROM forecasts GROUP BY ROLLUP (forecasts.step)"""

HISTORY_AND_FORECAST = f"""
WITH {FORECASTS_CTE}
SELECT id, date, store_id, item_id, 'actual' AS kind, NULL::INT AS step, sales, sell_price FROM panel
UNION ALL
SELECT id, date, store_id, item_id, 'forecast', step, units, NULL FROM forecasts JOIN sales_wide USING (id)"""

SEGMENT_SUMMARY = f"""
WITH {FORECASTS_CTE},
daily AS (
    SELECT store_id, cat_id, date, count(*) AS listed, sum(units)::BIGINT AS units
    FROM forecasts JOIN sales_wide USING (id) GROUP BY ALL)
SELECT store_id, cat_id, max(listed) AS series_count, sum(units)::BIGINT AS total,
       round_even(total * 10 / 28, 0) / 10 AS daily_avg, max(units) AS peak,
       first(date ORDER BY units DESC, date) AS peak_date, strftime(peak_date, '%b %d (%a)') AS peak_label
FROM daily GROUP BY store_id, cat_id"""

TOP_ITEMS = f"""
WITH {FORECASTS_CTE}
SELECT store_id, cat_id,
       row_number() OVER (PARTITION BY store_id, cat_id ORDER BY total DESC, item_id)::INT AS position,
       item_id, total, recent_units
FROM sales_wide
JOIN (SELECT id, sum(units)::BIGINT AS total FROM forecasts GROUP BY id) USING (id)
JOIN (SELECT id, coalesce(sum(sales), 0)::BIGINT AS recent_units FROM cells WHERE age < 28 GROUP BY id) USING (id)
QUALIFY position <= 5"""
