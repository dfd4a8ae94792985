"""DuckDB reference queries for ``coverage``."""

from salescast.plans.common_sql import COMPLETE_FILTERED_SALES, FILTERED_SALES
from salescast.plans.reports_sql import INACTIVE_ITEMS

REQUEST_COVERAGE = f"""
SELECT id, shop_id, item_id, has_pair_history,
       if(has_pair_history, 'pair_history', if(item_sold, 'item_only', 'no_history')) AS coverage
FROM (
    SELECT *,
           EXISTS (FROM ({COMPLETE_FILTERED_SALES}) s
                   WHERE s.shop_id = r.shop_id AND s.item_id = r.item_id) AS has_pair_history,
           EXISTS (FROM (SELECT DISTINCT item_id FROM ({FILTERED_SALES})) s
                   WHERE s.item_id IS NOT DISTINCT FROM r.item_id) AS item_sold
    FROM forecast_requests r
)
"""

CLASS_COUNTS = """
count(*) FILTER (coverage = 'pair_history') AS pair_history,
count(*) FILTER (coverage = 'item_only') AS item_only,
count(*) FILTER (coverage = 'no_history') AS no_history
"""

COVERAGE_BY_SHOP = f"""
SELECT shop_id, count(*) AS requests, count(DISTINCT item_id) AS requested_items, {CLASS_COUNTS},
       pair_history / requests AS pair_share
FROM ({REQUEST_COVERAGE}) GROUP BY shop_id
"""

PAIR_HISTORY = f"""
SELECT id, s.* FROM ({COMPLETE_FILTERED_SALES}) s JOIN forecast_requests USING (shop_id, item_id)
"""

INACTIVE_ITEM_REQUESTS = f"""
SELECT * FROM forecast_requests SEMI JOIN ({INACTIVE_ITEMS}) USING (item_id)
"""

NEVER_SOLD_ITEMS = f"""
SELECT r.item_id, count(*) AS requests, count(DISTINCT r.shop_id) AS requesting_shops,
       c.item_id IS NOT NULL AS in_catalog, c.item_category_id
FROM forecast_requests r
ANTI JOIN ({FILTERED_SALES}) s ON s.item_id = r.item_id
LEFT JOIN item_catalog c ON c.item_id = r.item_id
WHERE r.item_id IS NOT NULL GROUP BY ALL
"""
