"""DuckDB SQL fragments shared by the reference queries."""

# Daily sales with NaN replaced by null, then filtered to drop outliers and incomplete rows.
SALES = """
SELECT sale_date, date_block_num, shop_id, item_id,
       if(isnan(item_price), NULL, item_price) AS item_price,
       if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
FROM sales_train
"""
WITHIN_LIMITS = "item_cnt_day < 1001 AND item_price < 300000"
KEYS_NOT_NULL = (
    "date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL"
)
FILTERED_SALES = f"SELECT * FROM ({SALES}) WHERE {WITHIN_LIMITS}"
COMPLETE_FILTERED_SALES = (
    f"SELECT * FROM ({FILTERED_SALES}) WHERE {KEYS_NOT_NULL} AND sale_date IS NOT NULL"
)

FEATURE_TABLE = (
    "SELECT CASE WHEN NOT isnan(COLUMNS(*)) THEN COLUMNS(*) END FROM monthly_features"
)

_WHITESPACE = r"\t-\r\x{85}\p{Z}"


def remove_punctuation_sql(expr: str) -> str:
    """Return an expression that keeps only letters, numbers, whitespace and underscores."""
    return rf"regexp_replace({expr}, '[^\p{{L}}\p{{N}}_{_WHITESPACE}]', '', 'g')"


def remove_digits_sql(expr: str) -> str:
    """Return an expression that removes decimal digits."""
    return rf"regexp_replace({expr}, '\p{{Nd}}', '', 'g')"


def trim_sql(expr: str) -> str:
    """Return an expression that trims Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"


def clean_name_sql(expr: str) -> str:
    """Return an expression that lowercases a name, removes punctuation and digits, and trims it."""
    return trim_sql(remove_digits_sql(remove_punctuation_sql(f"lower({expr})")))


def label_encode_sql(expr: str) -> str:
    """Return an expression that label-encodes strings from 0 in sort order, preserving nulls."""
    return (
        f"if({expr} IS NULL, NULL, dense_rank() OVER (ORDER BY {expr} NULLS LAST) - 1)"
    )


def column_profile_sql(*tables: str) -> str:
    """Return a query for the data type and missing value counts of each column in ``tables``."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, name AS column_name, cid + 1 AS column_no,
               CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END
                   AS data_type,
               (SELECT count(*) FROM {table}) AS row_count,
               coalesce(filled - if(type = 'DOUBLE', nans, 0), 0) AS non_null_count,
               (SELECT count(*) FROM {table}) - non_null_count AS missing_count,
               coalesce(if(type = 'DOUBLE', nans, 0), 0) AS nan_count
        FROM pragma_table_info('{table}')
        LEFT JOIN (
            SELECT name, count(*) AS filled, count(*) FILTER (value IN ('nan', '-nan')) AS nans
            FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*))
            GROUP BY name
        ) USING (name)
        """ for table in tables)
