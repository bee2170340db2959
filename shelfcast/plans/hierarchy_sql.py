"""Reference DuckDB SQL for the hierarchy jobs. Tests compare job output against these queries."""

from shelfcast.plans.forecasts_sql import FORECASTS_CTE
from shelfcast.plans.panel_sql import CELLS_CTE, PANEL_CTE
from shelfcast.plans.scoring_sql import blended_cte

_MEMBERS_CTE = """
members AS (
    SELECT id, coalesce(nullif(concat_ws('_', place_level, product_level), ''), 'total') AS level, place, product
    FROM sales_wide,
         (VALUES (NULL, '*'), ('state', state_id), ('store', store_id)) places(place_level, place),
         (VALUES (NULL, '*'), ('cat', cat_id), ('dept', dept_id), ('item', item_id))
             products(product_level, product))"""

_WEIGHTS_CTE = """
weights AS (
    SELECT level, place, product, coalesce(sum(sales * sell_price) FILTER (age BETWEEN 56 AND 83), 0) AS revenue,
           coalesce(revenue / nullif(sum(revenue) OVER in_level, 0), 1 / count(*) OVER in_level) / 12 AS weight
    FROM panel JOIN members USING (id) GROUP BY level, place, product WINDOW in_level AS (PARTITION BY level))"""

_ERRORS_CTE = """
daily AS (
    SELECT level, place, product, c.age, coalesce(sum(c.sales), 0)::DOUBLE AS sold,
           coalesce(sum(predicted) FILTER (c.sales IS NOT NULL), 0) AS guess
    FROM cells c JOIN members USING (id) LEFT JOIN blended USING (id, date) GROUP BY ALL),
compared AS (
    SELECT *, sold - lag(sold) OVER in_order AS change, lag(sold, 28, 0) OVER in_order AS earlier,
           sum(sold) OVER in_order > sold AS has_begun
    FROM daily WINDOW in_order AS (PARTITION BY level, place, product ORDER BY age DESC)),
errors AS (
    SELECT level, place, product, avg(pow(sold - guess, 2)) FILTER (age < 28) AS mse,
           avg(change * change) FILTER (has_begun AND age >= 56) AS scale,
           coalesce(sqrt(mse / nullif(scale, 0)), 0) AS rmsse,
           coalesce(sqrt(avg(pow(sold - earlier, 2)) FILTER (age < 28) / nullif(scale, 0)), 0) AS naive_rmsse
    FROM compared GROUP BY level, place, product)"""

NODE_SALES = f"""
WITH {CELLS_CTE}, {_MEMBERS_CTE}
SELECT level, place, product, date, coalesce(sum(sales), 0)::BIGINT AS sales, count(*) - count(sales) AS unknown_cells
FROM cells JOIN members USING (id) GROUP BY ALL"""

NODE_WEIGHTS = f"WITH {PANEL_CTE}, {_MEMBERS_CTE}, {_WEIGHTS_CTE} FROM weights"

NODE_ERRORS = f"WITH {blended_cte()}, {_MEMBERS_CTE}, {_ERRORS_CTE} SELECT * EXCLUDE (naive_rmsse) FROM errors"

LEVEL_ERRORS = f"""
WITH {blended_cte()}, {_MEMBERS_CTE}, {_ERRORS_CTE}, {_WEIGHTS_CTE},
levels AS (
    SELECT level, count(*) AS nodes, 12 * sum(rmsse * weight) AS blend_wrmsse,
           12 * sum(naive_rmsse * weight) AS naive_wrmsse
    FROM errors JOIN weights USING (level, place, product) GROUP BY level)
FROM levels UNION ALL SELECT 'all', sum(nodes)::BIGINT, avg(blend_wrmsse), avg(naive_wrmsse) FROM levels"""

NODE_FORECASTS = f"""
WITH {FORECASTS_CTE}, {_MEMBERS_CTE}
SELECT level, place, product, date, sum(forecast) AS forecast, sum(units)::BIGINT AS units
FROM forecasts JOIN members USING (id) GROUP BY ALL"""
