"""What the feed jobs return, stated in DuckDB SQL over all reports at once. Tests compare the jobs with it."""

from shelfcast.plans.features_sql import build_features_cte
from shelfcast.plans.forecasts_sql import recursive_forecast_cte
from shelfcast.plans.panel_sql import PANEL_CTE
from shelfcast.plans.scoring_sql import TREES_CTE

LATEST_REPORTS_CTE = """
reports AS (
    SELECT f.*, id, cat_id,
           CASE WHEN id IS NULL THEN 'unknown_series' WHEN c.date IS NULL THEN 'bad_date'
                WHEN coalesce(sales, -1) < 0 THEN 'bad_sales' END AS fault
    FROM (SELECT *, count(*) AS copies FROM sales_feed GROUP BY ALL) f
    LEFT JOIN sales_wide USING (store_id, item_id) LEFT JOIN day_calendar c ON c.date = f.date),
winners AS (
    SELECT id, date, sales, report_id, count(*) OVER (PARTITION BY id, date) AS versions
    FROM reports WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY reported_at DESC, report_id DESC) = 1)"""

MERGED_CTE = f"""{PANEL_CTE}, {LATEST_REPORTS_CTE},
grid AS (
    SELECT COLUMNS('id$'), c.*, substr(d, 3)::INT AS n
    FROM sales_wide, day_calendar c
    WHERE date <= (SELECT greatest(last_date, (SELECT max(date) FROM winners)) FROM extent)),
merged AS (
    SELECT grid.*, sell_price, coalesce(w.sales, if(age IS NULL, 0, c.sales)) AS sales, report_id,
           if(report_id IS NULL, if(age IS NULL, 'filled', 'kept'), if(age IS NULL, 'inserted', 'updated')) AS action
    FROM grid LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
    LEFT JOIN (SELECT id, date, sales, age FROM cells) c USING (id, date) LEFT JOIN winners w USING (id, date))"""

REPORT_STATUS = f"""
WITH {LATEST_REPORTS_CTE}
SELECT report_id, copies, id,
       coalesce(fault, if(report_id IN (SELECT report_id FROM winners), 'current', 'superseded')) AS status
FROM reports"""

MERGED_PANEL = (
    f"WITH {MERGED_CTE} SELECT id, date, sales, report_id, action FROM merged"
)

REFRESHED_FEATURES = f"WITH {MERGED_CTE}, {build_features_cte('merged')} FROM features"

REFRESHED_FORECAST = f"""
WITH RECURSIVE {MERGED_CTE}, {build_features_cte("merged")}, {TREES_CTE},
{recursive_forecast_cte("SELECT id, model_id, (SELECT max(n) FROM merged) AS origin, 28 AS horizon FROM routes")}
SELECT id, date, date - step AS origin, step, model_id, forecast, units FROM forecasts"""

WIDE_EXPORT = f"""
WITH {MERGED_CTE}
SELECT id, item_id, dept_id, cat_id, store_id, state_id, arg_max(d, n) AS last_d, list(sales ORDER BY n) AS daily_sales
FROM merged GROUP BY ALL"""

# The distance is exact here. The job's comes from sketches, and may differ by 0.005.
FEATURE_DRIFT = f"""
WITH {MERGED_CTE}, {build_features_cte("merged")},
compared AS MATERIALIZED (
    FROM (SELECT store_id, cat_id, d <= last_n - 56 AS is_train, d > last_n AS is_new,
                 COLUMNS('^(sales$|lag_|rmean_|rstd_|sell_price|price_)')::DOUBLE
          FROM (SELECT * EXCLUDE (store_id, cat_id) FROM features)
          JOIN (SELECT id, store_id, cat_id FROM sales_wide) USING (id), extent)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (store_id, cat_id, is_train, is_new))))),
gaps AS (
    SELECT store_id, cat_id, column_name,
           sum(trained) OVER up_to / sum(trained) OVER whole - sum(fresh) OVER up_to / sum(fresh) OVER whole AS gap
    FROM (SELECT store_id, cat_id, column_name, round(cell, 6) AS rounded, count(*) FILTER (is_train) AS trained,
                 count(*) FILTER (is_new) AS fresh
          FROM compared WHERE cell IS NOT NULL GROUP BY ALL)
    WINDOW whole AS (PARTITION BY store_id, cat_id, column_name), up_to AS (whole ORDER BY rounded))
SELECT * EXCLUDE (widest), if(train_count * new_count > 0, widest, NULL) AS distance
FROM (SELECT store_id, cat_id, column_name,
             count(cell) FILTER (is_train) AS train_count, count(cell) FILTER (is_new) AS new_count,
             count(*) FILTER (is_train AND cell IS NULL) AS train_nulls,
             count(*) FILTER (is_new AND cell IS NULL) AS new_nulls,
             avg(cell) FILTER (is_train) AS train_mean, avg(cell) FILTER (is_new) AS new_mean
      FROM compared GROUP BY ALL)
LEFT JOIN (SELECT store_id, cat_id, column_name, max(abs(gap)) AS widest FROM gaps GROUP BY ALL)
USING (store_id, cat_id, column_name)"""
