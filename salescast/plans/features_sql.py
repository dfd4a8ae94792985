"""DuckDB reference queries for ``features``."""

from salescast.plans.common_sql import FEATURE_TABLE
from salescast.plans.preparation_sql import (
    CODES,
    MODEL_CODES,
    MONTHLY_SALES,
    PARSED_SHOPS,
    REQUEST_TABLE,
    TRAINING_TABLE,
)

BUILD_FEATURE_TABLE = f"""
SELECT date_block_num, shop_id, item_id, NULL::BIGINT AS id, {CODES}, item_cnt_month
FROM ({TRAINING_TABLE})
UNION ALL
SELECT 34, shop_id, item_id, id, {CODES}, NULL FROM ({REQUEST_TABLE})
"""

TIME_SPLIT = f"""
SELECT CASE date_block_num WHEN 34 THEN 'forecast' WHEN 33 THEN 'valid' ELSE 'train' END
           AS split_name,
       date_block_num, shop_id, item_id,
       list_value(*COLUMNS(* EXCLUDE item_cnt_month))::DOUBLE[] AS features, item_cnt_month AS label
FROM ({FEATURE_TABLE}) WHERE date_block_num <= 34
"""

KFOLD_ASSIGN = f"""
SELECT date_block_num, shop_id, item_id,
       row_number() OVER sorted - 1 AS row_no, ntile(5) OVER sorted - 1 AS fold
FROM ({MONTHLY_SALES}) WINDOW sorted AS (ORDER BY date_block_num, shop_id, item_id)
"""

DICT_VECTORIZE = f"""
WITH indicators AS (
    SELECT shop_id, unnest(['shop_city=' || shop_city, 'shop_type=' || shop_type]) AS name
    FROM ({PARSED_SHOPS}) WHERE clean_name IS NOT NULL
),
vocabulary AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS place
    FROM (SELECT name FROM indicators SEMI JOIN sales_train USING (shop_id)
          UNION VALUES ('item_id'), ('shop_id'))
),
entries AS (
    SELECT id, 'item_id' AS name, item_id::DOUBLE AS amount FROM forecast_requests
    UNION ALL SELECT id, 'shop_id', shop_id FROM forecast_requests
    UNION ALL SELECT id, name, 1 FROM forecast_requests JOIN indicators USING (shop_id)
),
vectors AS (
    SELECT id, list(place ORDER BY place) AS places, list(amount ORDER BY place) AS amounts
    FROM entries JOIN vocabulary USING (name) WHERE amount <> 0 GROUP BY id
)
SELECT id, (SELECT count(*) FROM vocabulary) AS vector_size,
       coalesce(places, []) AS feature_indices, coalesce(amounts, []) AS feature_values
FROM forecast_requests LEFT JOIN vectors USING (id)
"""

CODE_COMBINATION_STATS = f"""
SELECT {MODEL_CODES}, count(*) FILTER (id IS NULL) AS train_rows, count(id) AS requests,
       avg(item_cnt_month) AS label_mean, var_pop(item_cnt_month) AS label_variance,
       min(item_cnt_month) AS label_min, max(item_cnt_month) AS label_max
FROM ({BUILD_FEATURE_TABLE}) GROUP BY ALL
"""
