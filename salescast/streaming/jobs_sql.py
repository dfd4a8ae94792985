"""DuckDB reference queries for the streaming job results after all input is processed."""

from salescast.plans.common_sql import (
    COMPLETE_FILTERED_SALES,
    FILTERED_SALES,
    KEYS_NOT_NULL,
    SALES,
    WITHIN_LIMITS,
)
from salescast.plans.coverage_sql import REQUEST_COVERAGE
from salescast.plans.loading_sql import BOOKABLE_LATE_SALES
from salescast.plans.preparation_sql import CODES, JOIN_DIMENSIONS, MONTHLY_SALES

STREAM_MONTHLY_SALES = MONTHLY_SALES

STREAM_ENRICH_SALES = f"SELECT s.*, {CODES} FROM ({FILTERED_SALES}) s {JOIN_DIMENSIONS}"

STREAM_DAILY_QUALITY = f"""
SELECT sale_date, count(*) AS sale_rows,
       count(*) - count(sale_date) FILTER ({KEYS_NOT_NULL} AND item_price + item_cnt_day IS NOT NULL)
           AS incomplete_rows,
       count(*) FILTER ({WITHIN_LIMITS}) AS kept_rows,
       count(*) FILTER (item_cnt_day >= 1001 OR item_price >= 300000) AS outlier_rows,
       count(*) FILTER (item_price < 0) AS negative_prices,
       count(*) FILTER (item_cnt_day < 0) AS return_rows
FROM ({SALES}) GROUP BY sale_date
"""

STREAM_REQUEST_COVERAGE = f"""
SELECT id, coverage, count(sale_date) AS pair_rows, max(sale_date) AS last_sale_date
FROM ({REQUEST_COVERAGE}) LEFT JOIN ({COMPLETE_FILTERED_SALES}) USING (shop_id, item_id) GROUP BY ALL
"""

STREAM_CORRECTED_TOTALS = f"""
SELECT date_block_num, item_id, count(*) AS record_count, sum(item_cnt_day) AS units
FROM ({BOOKABLE_LATE_SALES}) GROUP BY ALL
"""
