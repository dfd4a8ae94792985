"""DuckDB SQL equivalents of the ``prices`` plans."""

from salescast.plans.common_sql import FILTERED_SALES, KEYS_NOT_NULL, SALES

MEDIAN_PRICE_BY_GROUP = f"""
SELECT date_block_num, shop_id, item_id, count(*) AS price_rows, median(item_price) AS median_price
FROM ({FILTERED_SALES}) WHERE item_price > 0 AND {KEYS_NOT_NULL} GROUP BY ALL
"""

_WITH_MEDIANS = f"""
({FILTERED_SALES}) s LEFT JOIN ({MEDIAN_PRICE_BY_GROUP}) USING (date_block_num, shop_id, item_id)
"""

CLEAN_SALES = f"""
SELECT s.* REPLACE (if(item_price < 0, median_price, item_price) AS item_price),
       s.item_price < 0 AS price_was_negative
FROM {_WITH_MEDIANS}
"""

NEGATIVE_PRICE_ROWS = f"""
SELECT s.*, coalesce(price_rows, 0) AS donor_rows FROM {_WITH_MEDIANS} WHERE item_price < 0
"""

REPAIR_PRICE_SINGLE_DONOR = f"""
WITH donor AS (
    SELECT median(item_price) FROM ({FILTERED_SALES})
    WHERE date_block_num = 4 AND shop_id = 32 AND item_id = 2973 AND item_price > 0
)
SELECT * REPLACE (if(item_price < 0, (FROM donor), item_price) AS item_price),
       s.item_price < 0 AS price_was_negative
FROM ({FILTERED_SALES}) s
"""

ITEM_PRICE_OUTLIERS = f"""
WITH priced AS (FROM ({SALES}) WHERE item_price > 0),
quartiles AS (
    SELECT item_id, quantile_cont(item_price, 0.25) AS q1, quantile_cont(item_price, 0.75) AS q3
    FROM priced GROUP BY item_id
)
SELECT priced.*, q1, q3, if(item_price < q1, 'low', 'high') AS side
FROM priced JOIN quartiles USING (item_id)
WHERE greatest(q1 - item_price, item_price - q3) > 1.5 * (q3 - q1) + 0.000001
"""

CATEGORY_PRICE_PROFILE = f"""
SELECT item_category_id, count(*) AS sale_rows, sum(item_cnt_day) AS units,
       quantile_cont(item_price, 0.25) AS price_q1,
       quantile_cont(item_price, 0.5) AS price_median,
       quantile_cont(item_price, 0.75) AS price_q3,
       if(count(DISTINCT item_price) > 1 AND count(DISTINCT item_cnt_day) > 1,
          corr(item_price, item_cnt_day), NULL) AS price_qty_corr
FROM ({FILTERED_SALES}) LEFT JOIN item_catalog USING (item_id)
WHERE item_price > 0 GROUP BY item_category_id
"""
