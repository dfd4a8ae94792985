"""DuckDB SQL equivalent of the only ``forecasts`` job that does not require a fitted model."""

from salescast.plans.preparation_sql import MONTHLY_SALES

LAST_MONTH_FORECASTS = f"""
SELECT id, least(greatest(coalesce(item_cnt_month, 0), 0), 20) AS item_cnt_month
FROM forecast_requests
LEFT JOIN (FROM ({MONTHLY_SALES}) WHERE date_block_num = 33) USING (shop_id, item_id)
"""

LAST_MONTH_SUBMISSION = f"""
SELECT id, f.item_cnt_month FROM sample_submission LEFT JOIN ({LAST_MONTH_FORECASTS}) f USING (id)
"""
