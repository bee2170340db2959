"""DuckDB reference queries for the final state of the streaming tables, used as expected results in tests."""

from shelfcast.plans.features_sql import next_day_features_query
from shelfcast.plans.feed_sql import MERGED_CTE, LATEST_REPORTS_CTE
from shelfcast.plans.forecasts_sql import FORECASTS_CTE
from shelfcast.plans.requests_sql import RESPONSES

LATEST_REPORTED_SALES = f"WITH {LATEST_REPORTS_CTE} FROM winners"

SEGMENT_TOTALS = f"""
WITH {MERGED_CTE}
SELECT store_id, cat_id, date, count(report_id) AS reported_series, sum(sales)::BIGINT AS units
FROM merged GROUP BY ALL HAVING reported_series > 0"""

LIVE_FEATURES = f"WITH {MERGED_CTE} {next_day_features_query('merged')}"

FORECAST_ERRORS = f"""
WITH {FORECASTS_CTE}, {LATEST_REPORTS_CTE}
SELECT store_id, cat_id, date, count(report_id) AS reported_series, sum(sales)::BIGINT AS actual_units,
       sum(units)::BIGINT AS forecast_units, sum(abs(coalesce(sales, 0) - units))::BIGINT AS abs_error,
       sum(pow(coalesce(sales, 0) - units, 2)) AS squared_error
FROM forecasts JOIN sales_wide USING (id) LEFT JOIN winners USING (id, date) GROUP BY ALL HAVING reported_series > 0"""

LIVE_RESPONSES = f"SELECT * EXCLUDE (dates, history, predicted) FROM ({RESPONSES})"
