"""Reference DuckDB SQL for the request jobs, evaluated per request. Tests compare job output against these queries."""

from shelfcast.plans.features_sql import CODES_CTE, FEATURES_CTE, label_code_expr
from shelfcast.plans.forecasts_sql import recursive_forecast_cte
from shelfcast.plans.panel_sql import CELLS_CTE
from shelfcast.plans.scoring_sql import TREES_CTE, scores

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x85]+"

_VALIDATED_REQUESTS_CTE = f"""
fields AS (
    SELECT request_id, doc ->> 'store' AS store_id, doc ->> 'cat' AS cat_id,
           nullif(regexp_replace(doc ->> 'dept', '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '') AS dept_id,
           nullif(regexp_replace(doc ->> 'item', '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '') AS item_id,
           try_cast(regexp_extract(doc ->> 'date', '^[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]$') AS DATE) AS start_date,
           try_cast(regexp_extract(doc -> 'horizon', '^(-?[0-9]+|"[0-9]+")$').trim('"') AS DOUBLE) AS horizon,
           json_type(doc, 'store') = 'VARCHAR' AND json_type(doc, 'cat') = 'VARCHAR'
           AND coalesce(json_type(doc, 'dept'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(doc, 'item'), 'NULL') IN ('VARCHAR', 'NULL') AS is_text
    FROM (SELECT DISTINCT request_id, if(json_valid(body), body, NULL) AS doc FROM forecast_requests)),
selected AS (
    SELECT request_id, id FROM fields r JOIN sales_wide w USING (store_id, cat_id)
    WHERE w.dept_id = coalesce(r.dept_id, w.dept_id) AND w.item_id = coalesce(r.item_id, w.item_id)),
statuses AS (
    SELECT request_id,
           CASE WHEN is_text IS NOT TRUE OR start_date IS NULL OR horizon IS NULL THEN 'malformed'
                WHEN horizon NOT BETWEEN 1 AND 90 THEN 'bad_horizon'
                WHEN store_id NOT IN (SELECT store_id FROM sales_wide)
                     OR cat_id NOT IN (SELECT cat_id FROM sales_wide) THEN 'unknown_label'
                WHEN item_id NOT IN (SELECT item_id FROM sales_wide) THEN 'unknown_item'
                WHEN request_id NOT IN (SELECT request_id FROM selected)
                     OR start_date <= first_date OR start_date - 120 > last_date THEN 'no_data'
                ELSE 'ok' END AS status
    FROM fields, extent),
accepted AS (
    SELECT request_id, store_id, cat_id, dept_id, item_id, start_date, horizon::INT AS horizon
    FROM fields JOIN statuses USING (request_id) WHERE status = 'ok')"""

VALIDATED_REQUESTS = f"""
WITH {CELLS_CTE}, {CODES_CTE}, {_VALIDATED_REQUESTS_CTE}
SELECT *, {", ".join(f"{label_code_expr(f'{name}_id', f'{name}_id')} AS {name}_code" for name in ("store", "cat", "item"))}
FROM statuses LEFT JOIN accepted USING (request_id)"""

REQUEST_CONTEXT = f"""
WITH {CELLS_CTE}, {_VALIDATED_REQUESTS_CTE}
SELECT request_id, count(DISTINCT id) AS series_count, min(date) AS first_date, max(date) AS last_date,
       count(*) AS row_count, count(sales) AS known_rows, coalesce(sum(sales), 0)::BIGINT AS units,
       coalesce(sum(sales) FILTER (start_date - date <= 28), 0)::BIGINT AS history_units
FROM accepted JOIN selected USING (request_id) JOIN cells USING (id)
WHERE start_date - date BETWEEN 1 AND 120 GROUP BY request_id"""

RESPONSES = f"""
WITH RECURSIVE {FEATURES_CTE}, {TREES_CTE}, {_VALIDATED_REQUESTS_CTE},
asked AS MATERIALIZED (
    SELECT request_id, id, start_date, horizon AS days, least(start_date - first_date, last_n)::INT AS origin,
           (start_date - first_date + horizon - origin)::INT AS reach
    FROM accepted JOIN selected USING (request_id), extent),
{recursive_forecast_cte("SELECT id, model_id, origin, max(reach) AS horizon FROM asked JOIN routes USING (id) GROUP BY ALL")},
past AS (
    SELECT request_id, list(strftime(date, '%b %d') ORDER BY date) AS past_labels, list(sold ORDER BY date) AS history,
           list(fitted ORDER BY date) AS predicted
    FROM (SELECT request_id, date, coalesce(sum(sales), 0)::BIGINT AS sold, sum(exp(score) - 1) AS fitted
          FROM asked JOIN {scores("member = 0")} USING (id) WHERE start_date - date BETWEEN 1 AND 28 GROUP BY ALL)
    GROUP BY request_id),
coming AS (
    SELECT request_id, list(strftime(date, '%b %d') ORDER BY date) AS labels, list(units ORDER BY date) AS forecast,
           sum(units)::BIGINT AS total, round_even(total * 10 / count(*), 0) / 10 AS daily_avg, max(units) AS peak,
           strftime(first(date ORDER BY units DESC, date), '%b %d (%a)') AS peak_date
    FROM (SELECT request_id, date, sum(units)::BIGINT AS units
          FROM asked JOIN forecasts USING (id, origin) WHERE date - start_date BETWEEN 0 AND days - 1 GROUP BY ALL)
    GROUP BY request_id),
reports AS (
    SELECT request_id, coalesce(past_labels, []) || labels AS dates, coalesce(history, []) AS history,
           coalesce(predicted, []) AS predicted, forecast, total, daily_avg, peak, peak_date
    FROM coming LEFT JOIN past USING (request_id))
SELECT request_id, status, start_date, horizon, reports.* EXCLUDE (request_id)
FROM statuses LEFT JOIN accepted USING (request_id) LEFT JOIN reports USING (request_id)"""

FORECAST_REPORTS = f"SELECT * EXCLUDE (start_date, horizon) FROM ({RESPONSES})"

SELECTION_REPORTS = f"""
WITH RECURSIVE {FEATURES_CTE}, {TREES_CTE},
{recursive_forecast_cte("SELECT id, model_id, last_n AS origin, 90 AS horizon FROM routes, extent")},
days AS (
    SELECT id, date, coalesce(sales, 0) AS sold, exp(score) - 1 AS fitted FROM {scores("member = 0 AND age < 28")}
    UNION ALL BY NAME SELECT id, date, units FROM forecasts),
sums AS (
    SELECT CASE grouping(dept_id, item_id) WHEN 0 THEN 'item' WHEN 1 THEN 'dept' ELSE 'cat' END AS level,
           store_id, cat_id, dept_id, item_id, model_id, date,
           count(*) AS series_count, sum(sold)::BIGINT AS sold, sum(fitted) AS fitted, sum(units)::BIGINT AS units
    FROM days JOIN sales_wide USING (id) JOIN routes USING (id)
    GROUP BY store_id, cat_id, model_id, date, ROLLUP (dept_id, item_id))
SELECT level, store_id, cat_id, coalesce(dept_id, '*') AS dept_id, coalesce(item_id, '*') AS item_id, series_count,
       model_id, min(date) FILTER (sold IS NULL) AS start_date,
       list(sold ORDER BY date) FILTER (units IS NULL) AS history,
       list(fitted ORDER BY date) FILTER (units IS NULL) AS predicted,
       list(units ORDER BY date) FILTER (sold IS NULL) AS forecast
FROM sums GROUP BY ALL"""
