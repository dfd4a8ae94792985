"""DuckDB SQL equivalents of the ``model_steps`` jobs that do not require a fitted model."""

from salescast.plans.common_sql import FEATURE_TABLE
from salescast.plans.evaluation_sql import LAST_MONTH_OUTCOMES
from salescast.plans.features_sql import BUILD_FEATURE_TABLE
from salescast.plans.forecasts_sql import LAST_MONTH_FORECASTS
from salescast.plans.preparation_sql import MODEL_CODES, MONTHLY_SALES, TRAINING_TABLE

MONTHLY_UNITS = f"SELECT * EXCLUDE sale_rows FROM ({MONTHLY_SALES})"

CODED_ROWS = f"""
SELECT date_block_num, shop_id, item_id, item_cnt_month, id, {MODEL_CODES}
FROM ({BUILD_FEATURE_TABLE})
"""

TRAINING_MATRIX = f"SELECT {MODEL_CODES}, item_cnt_month FROM ({TRAINING_TABLE})"

TRAINING_SEQUENCES = f"""
SELECT date_block_num, shop_id, item_id,
       [[shop_city_code], [shop_type_code], [type_code], [subtype_code]]::DOUBLE[][] AS steps,
       item_cnt_month
FROM ({CODED_ROWS}) WHERE id IS NULL
"""

FEATURE_TABLE_ROWS = FEATURE_TABLE

FEATURES_WITHOUT_LABEL = f"SELECT * EXCLUDE item_cnt_month FROM ({FEATURE_TABLE})"

_ITEM_MEANS = f"""
SELECT id, coalesce(mean_units, 0) AS item_mean
FROM forecast_requests LEFT JOIN (
    SELECT item_id, avg(item_cnt_month) AS mean_units
    FROM ({MONTHLY_SALES}) WHERE date_block_num < 34 GROUP BY item_id
) USING (item_id)
"""

ITEM_MEAN_FORECAST = f"""
SELECT id, item_mean AS item_cnt_month FROM sample_submission LEFT JOIN ({_ITEM_MEANS}) USING (id)
"""

CLIPPED_ITEM_MEAN_FORECAST = f"""
SELECT *, if(item_cnt_month < 0, 0, if(item_cnt_month > 20, 20, item_cnt_month)) AS clipped
FROM ({ITEM_MEAN_FORECAST})
"""

ITEM_MEAN_SUBMISSION = (
    f"SELECT id, clipped AS item_cnt_month FROM ({CLIPPED_ITEM_MEAN_FORECAST})"
)

BLENDED_NAIVE_FORECAST = f"""
SELECT id, f.item_cnt_month AS last_month, item_mean,
       0.94 * last_month + 0.06 * item_mean AS item_cnt_month
FROM ({LAST_MONTH_FORECASTS}) f JOIN ({_ITEM_MEANS}) USING (id)
"""

LAST_MONTH_ERROR = f"""
SELECT count(*) AS pair_count, sqrt(avg((forecast - actual) ** 2)) AS rmse,
       sqrt(avg(actual ** 2)) AS zero_forecast_rmse
FROM ({LAST_MONTH_OUTCOMES})
"""
