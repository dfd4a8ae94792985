"""DuckDB reference query for the only ``evaluation`` result that needs no trained model."""

from salescast.plans.preparation_sql import JOIN_DIMENSIONS, MONTHLY_SALES

LAST_MONTH_OUTCOMES = f"""
SELECT shop_id, item_id, least(greatest(coalesce(earlier.item_cnt_month, 0), 0), 20) AS forecast,
       coalesce(later.item_cnt_month, 0) AS actual
FROM (FROM ({MONTHLY_SALES}) WHERE date_block_num = 32) earlier
FULL JOIN (FROM ({MONTHLY_SALES}) WHERE date_block_num = 33) later USING (shop_id, item_id)
"""

RMSE_BY_SEGMENT = f"""
SELECT segment_kind, segment_name, count(*) AS pair_count,
       sqrt(avg((forecast - actual) ** 2)) AS rmse,
       sum(forecast) AS forecast_units, sum(actual) AS actual_units
FROM (
    SELECT unnest(['all', 'shop_city', 'shop_type', 'type_name']) AS segment_kind,
           unnest([NULL, shop_city, shop_type, type_name]) AS segment_name, forecast, actual
    FROM ({LAST_MONTH_OUTCOMES}) {JOIN_DIMENSIONS}
)
GROUP BY ALL
"""
