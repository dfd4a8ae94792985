"""DuckDB SQL equivalents of the ``sales_steps`` plans."""

from salescast.plans.audit_sql import SALES_AUDIT_REPORT
from salescast.plans.common_sql import (
    COMPLETE_FILTERED_SALES,
    FILTERED_SALES,
    SALES,
    column_profile_sql,
)
from salescast.plans.coverage_sql import CLASS_COUNTS, REQUEST_COVERAGE
from salescast.plans.prices_sql import CLEAN_SALES
from salescast.plans.reports_sql import SALES_WITH_CATEGORY

_DIMENSIONS = ("shops", "item_catalog", "item_categories")

EXPORTED_SALES = SALES

TABLE_SHAPES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM pragma_table_info('{table}')) AS column_count
    FROM {table}
    """
    for table in ("sales_train", *_DIMENSIONS, "forecast_requests", "sample_submission")
)

DIMENSION_PROFILE = column_profile_sql(*_DIMENSIONS)

MISSING_SALES_VALUES = (
    f"SELECT column_name, missing_count FROM ({column_profile_sql('sales_train')})"
)

DISTINCT_ITEM_COUNTS = f"""
SELECT sold_items, inactive_items, requested_items, requested_inactive_items
FROM ({SALES_AUDIT_REPORT})
"""

SALES_WITHIN_LIMITS = FILTERED_SALES

COMPLETE_SALES = f"SELECT * FROM ({SALES}) WHERE COLUMNS(*) IS NOT NULL"

SALES_TO_REPAIR = f"SELECT * FROM ({FILTERED_SALES}) WHERE item_price < 0"

PRICE_DONORS = f"""
SELECT * FROM ({FILTERED_SALES}) SEMI JOIN ({SALES_TO_REPAIR}) USING (date_block_num, shop_id, item_id)
WHERE item_price > 0
"""

REPAIRED_SALES = f"""
SELECT * EXCLUDE price_was_negative FROM ({CLEAN_SALES}) WHERE price_was_negative
"""

ITEM_MEDIAN_PRICES = f"""
SELECT item_id, count(*) AS price_rows, median(item_price) AS median_price
FROM ({FILTERED_SALES}) WHERE item_price > 0 AND item_id IS NOT NULL GROUP BY item_id
"""

SALES_WITH_CATEGORY_NAME = f"""
SELECT * FROM ({SALES_WITH_CATEGORY}) LEFT JOIN item_categories USING (item_category_id)
"""

REQUESTS_BESIDE_SALES = f"""
SELECT * FROM forecast_requests LEFT JOIN ({FILTERED_SALES}) USING (shop_id, item_id)
"""

_REQUESTS = f"SELECT id, shop_id, item_id FROM ({REQUEST_COVERAGE})"
REQUESTS_WITH_HISTORY = f"{_REQUESTS} WHERE coverage <> 'no_history'"
REQUESTS_WITHOUT_HISTORY = f"{_REQUESTS} WHERE coverage = 'no_history'"

REQUEST_HISTORY_FLAGS = f"""
WITH sold AS (SELECT DISTINCT shop_id, item_id FROM ({COMPLETE_FILTERED_SALES}))
SELECT *, EXISTS (FROM sold WHERE shop_id = r.shop_id) AS shop_sold,
       EXISTS (FROM sold WHERE item_id = r.item_id) AS item_sold,
       EXISTS (FROM sold WHERE shop_id = r.shop_id AND item_id = r.item_id) AS pair_sold
FROM forecast_requests r
"""

COVERAGE_TOTALS = f"SELECT {CLASS_COUNTS} FROM ({REQUEST_COVERAGE})"
