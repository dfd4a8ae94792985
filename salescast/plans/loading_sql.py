"""DuckDB SQL equivalents of the ``loading`` jobs."""

from salescast.plans.common_sql import KEYS_NOT_NULL, WITHIN_LIMITS
from salescast.plans.preparation_sql import MONTHLY_SALES

CATALOG_CSV_ROUNDTRIP = """
SELECT item_id, item_name, item_category_id, item_category_name
FROM item_catalog LEFT JOIN item_categories USING (item_category_id)
"""

UPSERT_LATE_SALES = """
SELECT * FROM (
    SELECT * REPLACE (if(isnan(item_price), NULL, item_price) AS item_price,
                      if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day)
    FROM late_sales
)
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY sent_at DESC, date_block_num DESC NULLS LAST, shop_id DESC NULLS LAST,
             item_id DESC NULLS LAST, item_price DESC NULLS LAST, item_cnt_day DESC NULLS LAST,
             sale_date DESC NULLS LAST
) = 1
"""

BOOKABLE_LATE_SALES = (
    f"SELECT * FROM ({UPSERT_LATE_SALES}) WHERE {WITHIN_LIMITS} AND {KEYS_NOT_NULL}"
)

MERGE_MONTHLY_SALES = f"""
WITH late AS (
    SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units
    FROM ({BOOKABLE_LATE_SALES}) GROUP BY ALL
)
SELECT date_block_num, shop_id, item_id,
       coalesce(item_cnt_month, 0) + coalesce(units, 0) AS item_cnt_month,
       coalesce(units, 0) AS late_cnt,
       if(sale_rows IS NULL, 'inserted', if(units IS NULL, 'unchanged', 'updated')) AS merge_action
FROM ({MONTHLY_SALES}) FULL JOIN late USING (date_block_num, shop_id, item_id)
"""
