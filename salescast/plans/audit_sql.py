"""DuckDB reference queries for ``audit``."""

from itertools import product

from salescast.plans.common_sql import (
    FEATURE_TABLE,
    FILTERED_SALES,
    SALES,
    column_profile_sql,
)
from salescast.plans.coverage_sql import INACTIVE_ITEM_REQUESTS, REQUEST_COVERAGE
from salescast.plans.reports_sql import INACTIVE_ITEMS

SALES_AUDIT_REPORT = f"""
SELECT (SELECT count(*) FROM sales_train) AS sales_rows,
       (SELECT count(DISTINCT item_id) FROM sales_train WHERE date_block_num IS NOT NULL)
           AS sold_items,
       (SELECT count(*) FROM ({INACTIVE_ITEMS})) AS inactive_items,
       count(DISTINCT item_id) AS requested_items,
       (SELECT count(DISTINCT item_id) FROM ({INACTIVE_ITEM_REQUESTS})) AS requested_inactive_items,
       (SELECT count(*) FROM ({FILTERED_SALES})) AS kept_rows,
       (SELECT count(*) FROM ({FILTERED_SALES}) WHERE item_price < 0) AS negative_prices,
       count(*) AS requests,
       count(*) FILTER (coverage = 'pair_history') AS pair_history,
       count(*) FILTER (coverage = 'no_history') AS no_history,
       count(*) FILTER (coverage = 'item_only') AS item_only
FROM ({REQUEST_COVERAGE})
"""

VALIDATE_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
           count(*) - count(t.{key}) AS null_rows,
           count(t.{key}) - count(listing.{key}) AS unlisted_rows,
           count(DISTINCT t.{key}) - count(DISTINCT listing.{key}) AS unlisted_ids,
           count(listing.{key}) = count(*) AS passed
    FROM {table} t LEFT JOIN {ref_table} listing ON t.{key} = listing.{key}
    """
    for key, ref_table, tables in [
        ("shop_id", "shops", ["sales_train", "forecast_requests"]),
        ("item_id", "item_catalog", ["sales_train", "forecast_requests"]),
        ("item_category_id", "item_categories", ["item_catalog"]),
        ("id", "sample_submission", ["forecast_requests"]),
        ("id", "forecast_requests", ["sample_submission"]),
    ]
    for table in tables
)

TABLE_PROFILE = column_profile_sql(
    "sales_train", "forecast_requests", "monthly_features"
)

HEAD_ROWS = f"""
SELECT row_number() OVER (
           ORDER BY sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day
       ) AS row_no, *
FROM ({SALES}) QUALIFY row_no <= 5
"""

DISTINCT_OUTLIERS = f"""
SELECT name AS column_name, value AS outlier_value, count(*) AS row_count
FROM (UNPIVOT ({SALES}) ON item_cnt_day, item_price)
WHERE value > if(name = 'item_price', 300000, 1001) GROUP BY ALL
"""

BOX_STATS = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name, count(v) AS value_count,
           min(v) AS min_value, min(v) FILTER (inside) AS whisker_low,
           max(q[1]) AS q1, max(q[2]) AS median, max(q[3]) AS q3,
           max(v) FILTER (inside) AS whisker_high, max(v) AS max_value,
           count(*) FILTER (NOT inside) AS outlier_count
    FROM (
        SELECT *, v BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM (SELECT {name} AS v,
                     (SELECT quantile_cont({name}, [0.25, 0.5, 0.75]) FROM ({query})) AS q
              FROM ({query}))
    )
    """
    for stage, query in {"raw": SALES, "filtered": FILTERED_SALES}.items()
    for name in ("item_cnt_day", "item_price")
)

_PEARSON = "if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)"
_SALES_NUMERIC_COLUMNS = [
    "date_block_num",
    "shop_id",
    "item_id",
    "item_price",
    "item_cnt_day",
]

CORR_MATRIX = " UNION ALL ".join(f"""
    SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS pair_rows, {_PEARSON} AS correlation
    FROM (SELECT {a} AS x, {b} AS y FROM ({SALES})) WHERE x IS NOT NULL AND y IS NOT NULL
    """ for a, b in product(_SALES_NUMERIC_COLUMNS, repeat=2))

CORR_TOP_MATRIX = f"""
WITH matrix AS ({CORR_MATRIX}),
ranks AS (
    SELECT col_a AS name, row_number() OVER (
               ORDER BY round(correlation, 12) DESC, list_position({_SALES_NUMERIC_COLUMNS}, col_a)
           ) AS rank_no
    FROM matrix WHERE col_b = 'item_cnt_day' AND correlation IS NOT NULL
)
SELECT col_a, col_b, a.rank_no AS rank_a, b.rank_no AS rank_b, correlation
FROM matrix JOIN ranks a ON a.name = col_a JOIN ranks b ON b.name = col_b
"""

TOP_CORRELATED = f"""
WITH correlations AS (
    SELECT name, count(*) AS pair_rows, {_PEARSON} AS correlation
    FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE, item_cnt_month AS y FROM ({FEATURE_TABLE}))
          ON COLUMNS(* EXCLUDE y) INTO NAME name VALUE x)
    WHERE y IS NOT NULL GROUP BY name
)
SELECT name AS column_name,
       row_number() OVER (ORDER BY round(correlation, 12) DESC, cid) AS rank_no,
       pair_rows, correlation
FROM correlations JOIN pragma_table_info('monthly_features') USING (name)
WHERE correlation IS NOT NULL QUALIFY rank_no <= 10
"""
