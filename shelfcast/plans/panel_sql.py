"""Reference DuckDB SQL for the panel jobs, using one row per series and day. Tests compare job output against it."""

# ``n`` is the day number; ``age`` is the number of days from the row's date to the end of the history.
CELLS_CTE = """
cells AS (
    SELECT *, substr(d, 3)::INT AS n, (max(date) OVER () - date)::INT AS age
    FROM (FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_[0-9]+$'))))
    JOIN day_calendar USING (d)),
extent AS (SELECT min(date) AS first_date, max(date) AS last_date, max(n) AS last_n FROM cells)"""

PANEL_CTE = f"""{CELLS_CTE},
prices AS (SELECT DISTINCT * FROM sell_prices),
panel AS (FROM cells LEFT JOIN prices USING (store_id, item_id, wm_yr_wk))"""

SPLIT_EXPR = (
    "CASE WHEN age >= 56 THEN 'train' WHEN age >= 28 THEN 'valid1' ELSE 'valid2' END"
)
LAGS = (1, 2, 3, 7, 14, 28, 56, 112)

DAILY_PANEL = f"WITH {PANEL_CTE} SELECT * EXCLUDE (n, age) FROM panel"

MISSING_PRICES = f"""
WITH {PANEL_CTE}
SELECT count(*) AS panel_rows, count(*) - count(sell_price) AS missing_prices,
       100 * missing_prices / nullif(panel_rows, 0) AS missing_percent
FROM panel"""

SEGMENT_DATE_RANGES = f"""
WITH {CELLS_CTE}
SELECT store_id, cat_id, count(DISTINCT id) AS series_count, min(date) FILTER (sales IS NOT NULL) AS first_date,
       max(date) FILTER (sales IS NOT NULL) AS last_date
FROM cells GROUP BY ALL"""

DAILY_TOTALS = f"""
WITH {CELLS_CTE}
SELECT store_id, cat_id, date, coalesce(sum(sales), 0)::BIGINT AS units, count(sales) AS cells
FROM cells GROUP BY ALL"""

SPLIT_ROWS = (
    f"WITH {CELLS_CTE} SELECT id, date, sales, {SPLIT_EXPR} AS split FROM cells"
)

SPLIT_SUMMARY = f"""
WITH {CELLS_CTE},
lagged AS (
    SELECT date, {SPLIT_EXPR} AS split,
           {" + ".join(f"(lag(sales, {lag}) OVER in_order IS NULL)::INT" for lag in LAGS)} AS missing
    FROM cells WINDOW in_order AS (PARTITION BY id ORDER BY date))
SELECT split, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
       sum(missing) / (8 * count(*)) AS lag_missing_rate
FROM lagged GROUP BY split"""

SEGMENT_STATUS = f"""
WITH {CELLS_CTE},
pairs AS (FROM (SELECT DISTINCT store_id FROM sales_wide), (SELECT DISTINCT cat_id FROM sales_wide))
SELECT store_id, cat_id, count(*) FILTER (age >= 56) AS train_rows,
       count(*) FILTER (age BETWEEN 28 AND 55) AS valid1_rows, count(*) FILTER (age < 28) AS valid2_rows,
       CASE WHEN train_rows < 1000 THEN 'too_small' WHEN 0 IN (valid1_rows, valid2_rows) THEN 'empty_validation'
            ELSE 'eligible' END AS status
FROM pairs LEFT JOIN cells USING (store_id, cat_id) GROUP BY store_id, cat_id"""

RECENT_HISTORY = f"""
WITH {PANEL_CTE}
SELECT id, date, store_id, cat_id, item_id, sales, sell_price
FROM panel SEMI JOIN (FROM saved_models WHERE member = 1) USING (store_id, cat_id) WHERE age < 60"""

TRANSACTION_PANEL = """
WITH lines AS (
    SELECT l_suppkey AS id, l_shipdate::DATE AS date, l_quantity, 1 AS line
    FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL),
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM lines),
grid AS (FROM (SELECT DISTINCT id FROM lines), (SELECT date, row_number() OVER (ORDER BY date)::INT AS d FROM days))
SELECT id, date, d, coalesce(sum(l_quantity) FILTER (isfinite(l_quantity)), 0) AS sales, count(line) AS line_count
FROM grid LEFT JOIN lines USING (id, date) GROUP BY id, date, d"""
