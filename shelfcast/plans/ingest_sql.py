"""Reference DuckDB SQL for the raw table data quality check. Tests compare job output against this query."""

from shelfcast.plans.panel_sql import PANEL_CTE

STORE_QUALITY = f"""
WITH {PANEL_CTE}
SELECT store_id,
    (SELECT count(*) FROM sales_wide w WHERE w.store_id = s.store_id) AS series_count,
    (SELECT count(*) FROM cells c WHERE c.store_id = s.store_id AND sales IS NULL) AS null_cells,
    (SELECT count(*) FROM sell_prices p WHERE p.store_id = s.store_id) AS price_rows,
    (SELECT count(*) - count(DISTINCT (item_id, wm_yr_wk)) FROM sell_prices p
     WHERE p.store_id = s.store_id) AS repeated_prices,
    (SELECT count(*) FROM prices p WHERE p.store_id = s.store_id AND coalesce(sell_price, 0) <= 0) AS bad_prices,
    (SELECT count(*) FROM prices p LEFT JOIN sales_wide USING (store_id, item_id)
     WHERE p.store_id = s.store_id
       AND (id IS NULL OR wm_yr_wk NOT IN (SELECT wm_yr_wk FROM day_calendar))) AS stray_prices,
    (SELECT count(*) FROM panel p
     WHERE p.store_id = s.store_id AND sales > 0 AND sell_price IS NULL) AS unpriced_sale_days
FROM (SELECT store_id FROM sales_wide UNION SELECT store_id FROM sell_prices) s"""
