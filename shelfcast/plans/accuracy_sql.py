"""What the accuracy jobs return, stated in DuckDB SQL. Tests compare the jobs with it."""

from shelfcast.plans.features_sql import FEATURES_CTE
from shelfcast.plans.forecasts_sql import recursive_forecast_cte
from shelfcast.plans.panel_sql import CELLS_CTE, SPLIT_EXPR
from shelfcast.plans.scoring_sql import TREES_CTE, blended_cte, scores


def _baselines_cte(held_out: str = "56") -> str:
    return f"""
baselines AS (
    SELECT id, store_id, cat_id, held_out, count(sales) FILTER (age >= held_out) AS known_days,
           count(*) FILTER (age >= held_out AND change != 0) AS changes,
           avg(change * change) FILTER (age >= held_out AND change != 0) AS scale,
           coalesce(sum(sales) FILTER (age BETWEEN held_out AND held_out + 27), 0)::BIGINT AS units
    FROM (SELECT *, sales::DOUBLE - lag(sales) OVER (PARTITION BY id ORDER BY date) AS change FROM cells),
         (SELECT unnest([{held_out}]) AS held_out)
    GROUP BY id, store_id, cat_id, held_out),
naive AS (SELECT id, date, age, sales, lag(sales, 28) OVER (PARTITION BY id ORDER BY date) AS earlier FROM cells)"""


def _errors_subquery(paired: str, held_out: str = "56") -> str:
    """Per series and ``variant``, the errors of ``paired``: a query of these two, ``sales`` and ``guess``."""
    return f"""(
    SELECT *, CASE WHEN days > 0 AND known_days > 1 THEN coalesce(sqrt(mse / scale), 0) END AS rmsse
    FROM (SELECT id, variant, count(sales - guess) AS days, avg(pow(sales - guess, 2)) AS mse
          FROM ({paired}) GROUP BY ALL)
    JOIN baselines USING (id) WHERE held_out = {held_out})"""


_WRMSSE_EXPR = "coalesce(sum(rmsse * units) / nullif(sum(units) FILTER (rmsse IS NOT NULL), 0), avg(rmsse))"
_METRIC_EXPRS = (
    f"{_WRMSSE_EXPR} AS wrmsse, avg(rmsse) AS mean_rmsse, count(rmsse) AS scored"
)
_SKIPPED_COUNT_EXPR = "count(*) - count(rmsse) AS skipped"
_BLEND_ERRORS_SUBQUERY = _errors_subquery(
    "SELECT *, 0 AS variant, predicted AS guess FROM blended"
)

SERIES_SCALES = f"WITH {CELLS_CTE}, {_baselines_cte()} SELECT id, known_days, changes, scale FROM baselines"

SERIES_WEIGHTS = f"""
WITH {CELLS_CTE}, {_baselines_cte()}
SELECT id, units, coalesce(units / nullif(sum(units) OVER (), 0), 1 / count(*) OVER ()) AS weight
FROM baselines WHERE known_days > 1 AND id IN (SELECT id FROM cells WHERE age < 28 AND sales IS NOT NULL)"""

NAIVE_ERROR = f"""
WITH {CELLS_CTE}, {_baselines_cte()}
SELECT {_METRIC_EXPRS}, {_SKIPPED_COUNT_EXPR} FROM {_errors_subquery("SELECT *, 0 AS variant, earlier AS guess FROM naive WHERE age < 28")}"""

SERIES_ERRORS = f"WITH {blended_cte()}, {_baselines_cte()} SELECT id, days, mse, scale, rmsse FROM {_BLEND_ERRORS_SUBQUERY} WHERE rmsse >= 0"

BLEND_ERROR = f"""
WITH {blended_cte()}, {_baselines_cte()}
FROM (SELECT {_METRIC_EXPRS}, {_SKIPPED_COUNT_EXPR} FROM {_BLEND_ERRORS_SUBQUERY}),
     (SELECT min(predicted) AS min_predicted, max(predicted) AS max_predicted, avg(predicted) AS mean_predicted
      FROM blended)"""

_PREDICTIONS_BY_METHOD = """
    SELECT id, b.sales, unnest(['naive', 'global', 'segment', 'blend']) AS variant,
           unnest([earlier, exp(global_score) - 1, exp(coalesce(local_score, global_score)) - 1, predicted]) AS guess
    FROM blended b JOIN naive USING (id, date)"""
METHOD_ERRORS = f"""
WITH {blended_cte()}, {_baselines_cte()}
SELECT variant AS method, {_METRIC_EXPRS}, sqrt(sum(mse * days) / nullif(sum(days), 0)) AS rmse
FROM {_errors_subquery(_PREDICTIONS_BY_METHOD)} GROUP BY variant"""

_PREDICTIONS_BY_WEIGHT = f"""
    SELECT id, sales, {{'split': {SPLIT_EXPR}, 'share': share::INT}} AS variant,
           exp(coalesce(share / 100 * local_score + (1 - share / 100) * global_score, global_score)) - 1 AS guess
    FROM blended, range(0, 101, 10) shares(share)"""
ERRORS_BY_WEIGHT = f"""
WITH {blended_cte(56)}, {_baselines_cte()}
SELECT variant.split, variant.share AS local_percent, {_WRMSSE_EXPR} AS wrmsse, count(rmsse) AS scored
FROM {_errors_subquery(_PREDICTIONS_BY_WEIGHT)} GROUP BY variant"""

SEGMENT_ERRORS = f"""
WITH {blended_cte()}, {_baselines_cte()}
FROM (SELECT store_id, cat_id, count(rmsse) AS scored, {_WRMSSE_EXPR} AS blend_wrmsse FROM {_BLEND_ERRORS_SUBQUERY} GROUP BY ALL)
JOIN (SELECT store_id, cat_id, {_WRMSSE_EXPR} AS global_wrmsse
      FROM {_errors_subquery("SELECT *, 0 AS variant, exp(global_score) - 1 AS guess FROM blended")}
      GROUP BY ALL) USING (store_id, cat_id)
JOIN (SELECT store_id, cat_id, coalesce(sum(sales), 0)::BIGINT AS actual_units,
             coalesce(sum(predicted) FILTER (sales IS NOT NULL), 0) AS predicted_units
      FROM blended JOIN sales_wide USING (id) GROUP BY ALL) USING (store_id, cat_id)"""

_ORIGINS_TEMPLATE = "SELECT id, model_id, last_n - back AS origin, 28 AS horizon FROM routes, extent, unnest([{}]) backs(back)"
BACKTEST_ERRORS = f"""
WITH RECURSIVE {FEATURES_CTE}, {TREES_CTE}, {recursive_forecast_cte(_ORIGINS_TEMPLATE.format("28, 56, 84"))}, {_baselines_cte("28, 56, 84")},
paired AS (SELECT *, age + step AS variant FROM forecasts JOIN naive USING (id, date))
SELECT (SELECT last_date FROM extent) - variant AS origin, * EXCLUDE (variant)
FROM (SELECT variant, {_METRIC_EXPRS}, {_SKIPPED_COUNT_EXPR}
      FROM {_errors_subquery("SELECT *, forecast AS guess FROM paired", "variant")} GROUP BY variant)
JOIN (SELECT variant, {_WRMSSE_EXPR} AS naive_wrmsse
      FROM {_errors_subquery("SELECT *, earlier AS guess FROM paired", "variant")} GROUP BY variant) USING (variant)"""

ERRORS_BY_STEP = f"""
WITH RECURSIVE {FEATURES_CTE}, {TREES_CTE}, {recursive_forecast_cte(_ORIGINS_TEMPLATE.format("28"))}
SELECT cat_id, step, count(sales) AS cells, avg(sales) AS actual_mean,
       avg(forecast) FILTER (sales IS NOT NULL) AS forecast_mean, sqrt(avg(pow(sales - forecast, 2))) AS recursive_rmse,
       sqrt(avg(pow(sales - least(exp(score) - 1, 50), 2))) AS one_day_rmse
FROM forecasts JOIN {scores("age < 28", "routes")} USING (id, date) JOIN sales_wide USING (id) GROUP BY cat_id, step"""

PAST_FORECAST_ERRORS = f"""
WITH RECURSIVE {FEATURES_CTE}, {TREES_CTE}, {recursive_forecast_cte(_ORIGINS_TEMPLATE.format("28, 56, 84"))}
SELECT w.dept_id, step, ln(1 + sales::DOUBLE) - ln(1 + forecast) AS error
FROM forecasts JOIN features USING (id, date) JOIN sales_wide w USING (id) WHERE sales >= 0"""
