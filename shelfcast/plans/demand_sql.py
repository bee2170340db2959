"""What the demand studies return, stated in DuckDB SQL. Tests compare the jobs with it."""

from shelfcast.plans.panel_sql import CELLS_CTE, PANEL_CTE

EVENT_UPLIFT = f"""
WITH {CELLS_CTE},
events AS (SELECT date, event_name_1 AS event_name FROM cells UNION SELECT date, event_name_2 FROM cells),
plain AS (
    SELECT state_id, cat_id, avg(sales) FILTER (event_name_1 IS NULL AND event_name_2 IS NULL) AS plain_mean
    FROM cells GROUP BY ALL)
SELECT event_name, state_id, cat_id, count(DISTINCT date) AS event_days, avg(sales) AS event_mean, plain_mean,
       event_mean / nullif(plain_mean, 0) AS uplift
FROM cells JOIN events USING (date) JOIN plain USING (state_id, cat_id)
WHERE event_name IS NOT NULL GROUP BY event_name, state_id, cat_id, plain_mean"""

BENEFIT_UPLIFT = f"""
WITH {CELLS_CTE},
flags AS (SELECT date, flag, pays FROM day_calendar UNPIVOT (pays FOR flag IN (COLUMNS('^snap_'))))
SELECT store_id, cat_id, weekday, count(sales) FILTER (pays = 1) AS benefit_cells,
       count(sales) FILTER (pays != 1) AS other_cells, avg(sales) FILTER (pays = 1) AS benefit_mean,
       avg(sales) FILTER (pays != 1) AS other_mean, benefit_mean / nullif(other_mean, 0) AS uplift
FROM cells JOIN flags USING (date) WHERE flag = 'snap_' || lower(state_id) GROUP BY store_id, cat_id, weekday"""

PRICE_ELASTICITY = f"""
WITH {PANEL_CTE},
centred AS (
    SELECT id, item_id, ln(sell_price) - avg(ln(sell_price)) OVER own AS x,
           ln(1 + sales::DOUBLE) - avg(ln(1 + sales::DOUBLE)) OVER own AS y,
           min(sell_price) OVER own < max(sell_price) OVER own AS varies
    FROM panel WHERE sales >= 0 AND sell_price > 0 WINDOW own AS (PARTITION BY id))
SELECT item_id, count(id) AS observations, count(DISTINCT id) FILTER (varies) AS varying_series,
       CASE WHEN varying_series > 0 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (SELECT DISTINCT item_id FROM sales_wide) LEFT JOIN centred USING (item_id) GROUP BY item_id"""

SALES_PROFILE = f"""
WITH {CELLS_CTE}
SELECT store_id, dept_id, count(sales) AS known_cells, count(*) FILTER (sales = 0) AS zero_cells,
       count(*) FILTER (sales > 50) AS over_cap_cells, max(sales) AS max_sales,
       {", ".join(f"quantile_disc(sales, 0.{p}) FILTER (sales > 0) AS p{p}" for p in (50, 90, 99))}
FROM cells GROUP BY ALL"""

# The counts that the job estimates.
EXACT_SELLING_ITEMS = f"""
WITH {CELLS_CTE}
SELECT level, place, wm_yr_wk, coalesce(sum(sales), 0)::BIGINT AS units,
       count(DISTINCT item_id) FILTER (sales > 0) AS selling_items
FROM cells, (VALUES ('store', store_id), ('state', state_id), ('total', '*')) places(level, place) GROUP BY ALL"""
