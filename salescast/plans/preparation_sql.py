"""DuckDB SQL equivalents of the ``preparation`` plans."""

from salescast.plans.common_sql import (
    FILTERED_SALES,
    KEYS_NOT_NULL,
    clean_name_sql,
    label_encode_sql,
    trim_sql,
)

MONTHLY_SALES = f"""
SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS item_cnt_month, count(*) AS sale_rows
FROM ({FILTERED_SALES}) WHERE {KEYS_NOT_NULL} GROUP BY ALL
"""

PARSED_SHOPS = f"""
SELECT shop_id, {clean_name_sql("shop_name")} AS clean_name,
       string_split(clean_name, ' ')[1] AS shop_city,
       CASE WHEN clean_name LIKE '%мтрц%' THEN 'мтрц' WHEN clean_name LIKE '%трц%' THEN 'трц'
            WHEN clean_name LIKE '%трк%' THEN 'трк' WHEN clean_name LIKE '%тц%' THEN 'тц'
            WHEN clean_name LIKE '%тк%' THEN 'тк' WHEN clean_name IS NOT NULL THEN 'NO_DATA'
       END AS shop_type
FROM shops
"""

SHOP_FEATURES = f"""
SELECT *, {label_encode_sql("shop_city")} AS shop_city_code, {label_encode_sql("shop_type")} AS shop_type_code
FROM ({PARSED_SHOPS})
"""

CATEGORY_TYPE_SUBTYPE = f"""
SELECT item_category_id, rule_set, patched_name, len(pieces) AS piece_count,
       {trim_sql("pieces[1]")} AS type_name,
       {trim_sql("pieces[least(2, len(pieces))]")} AS subtype_name,
       (SELECT count(*) FROM item_catalog i WHERE i.item_category_id = c.item_category_id)
           AS item_count
FROM (
    SELECT *,
           CASE WHEN item_category_id = 32 THEN 'Карты оплаты'
                WHEN rule_set = 'intended' AND item_category_id BETWEEN 26 AND 31 THEN 'Игры'
                WHEN rule_set = 'intended' AND item_category_id IN (81, 82) THEN 'Чистые'
           END AS phrase,
           coalesce(replace(item_category_name, phrase, phrase || ' -'), item_category_name)
               AS patched_name,
           string_split(patched_name, '-') AS pieces
    FROM (SELECT *, unnest(['effective', 'intended']) AS rule_set FROM item_categories)
) c
"""

PARSED_ITEMS = f"""
SELECT item_id, item_category_id, patched_name, type_name, subtype_name
FROM item_catalog
LEFT JOIN (FROM ({CATEGORY_TYPE_SUBTYPE}) WHERE rule_set = 'effective') USING (item_category_id)
"""

ITEM_FEATURES = f"""
SELECT item_id, type_name, subtype_name,
       {label_encode_sql("type_name")} AS type_code, {label_encode_sql("subtype_name")} AS subtype_code
FROM ({PARSED_ITEMS})
"""

CODES = "shop_city_code, shop_type_code, type_code, subtype_code"
MODEL_CODES = ", ".join(f"coalesce({code}, -1) AS {code}" for code in CODES.split(", "))
JOIN_DIMENSIONS = f"""
LEFT JOIN ({SHOP_FEATURES}) USING (shop_id) LEFT JOIN ({ITEM_FEATURES}) USING (item_id)
"""

TRAINING_TABLE = f"""
SELECT date_block_num, shop_id, item_id, item_cnt_month, {CODES}
FROM ({MONTHLY_SALES}) {JOIN_DIMENSIONS}
"""

REQUEST_TABLE = (
    f"SELECT id, shop_id, item_id, {CODES} FROM forecast_requests {JOIN_DIMENSIONS}"
)

ITEM_NAME_CODES = f"""
SELECT *, {label_encode_sql("clean_name")} AS name_code,
       nullif(count(clean_name) OVER (PARTITION BY clean_name), 0) AS same_name_items
FROM (SELECT item_id, {clean_name_sql("item_name")} AS clean_name FROM item_catalog)
"""
