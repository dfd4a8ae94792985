"""DuckDB SQL equivalents of the ``reports`` plans."""

from salescast.plans.common_sql import SALES
from salescast.plans.preparation_sql import JOIN_DIMENSIONS, MONTHLY_SALES, PARSED_SHOPS

SALES_WITH_CATEGORY = f"""
SELECT s.*, item_category_id FROM ({SALES}) s LEFT JOIN item_catalog USING (item_id)
"""

_MONTH_COLUMNS = ", ".join(
    f"coalesce(sum(item_cnt_day) FILTER (date_block_num = {month}), 0) AS m{month}"
    for month in range(34)
)
PIVOT_ITEM_MONTH = f"""
SELECT item_id, {_MONTH_COLUMNS}
FROM ({SALES}) WHERE item_id IS NOT NULL AND date_block_num IS NOT NULL GROUP BY item_id
"""

INACTIVE_ITEMS = f"""
SELECT item_id, max(date_block_num) AS last_month,
       count(*) FILTER (date_block_num >= 21) AS recent_rows,
       coalesce(sum(item_cnt_day), 0) AS total_units
FROM ({SALES}) WHERE item_id IS NOT NULL AND date_block_num IS NOT NULL
GROUP BY item_id HAVING coalesce(sum(item_cnt_day) FILTER (date_block_num >= 21), 0) = 0
"""

SHOP_ACTIVITY = f"""
WITH history AS (
    SELECT shop_id, min(date_block_num) AS first_month, max(date_block_num) AS last_month,
           count(DISTINCT date_block_num) AS active_months,
           coalesce(sum(item_cnt_day) FILTER (date_block_num >= 21), 0) AS recent_units
    FROM shops LEFT JOIN ({SALES}) USING (shop_id) GROUP BY shop_id
)
SELECT shop_id,
       if(clean_name <> '', min(shop_id) OVER (PARTITION BY clean_name), shop_id)
           AS canonical_shop_id,
       if(active_months = 0, 'new', if(recent_units = 0, 'inactive', 'active')) AS status,
       first_month, last_month, active_months, recent_units,
       (SELECT count(*) FROM forecast_requests r WHERE r.shop_id = history.shop_id) AS requests
FROM history JOIN ({PARSED_SHOPS}) USING (shop_id)
"""

CITY_TYPE_MONTH_TOTALS = f"""
SELECT date_block_num,
       ['city_type', 'city', 'type', 'month'][grouping(shop_city, type_name) + 1] AS total_level,
       shop_city, type_name, sum(item_cnt_month) AS units,
       count(DISTINCT shop_id) AS shop_count, count(DISTINCT item_id) AS item_count
FROM ({MONTHLY_SALES}) {JOIN_DIMENSIONS}
GROUP BY date_block_num, CUBE (shop_city, type_name)
"""
