"""DuckDB SQL equivalents of the ``name_steps`` jobs."""

from salescast.plans import common_sql, preparation_sql
from salescast.plans.preparation_sql import PARSED_ITEMS

_NAMES = """
SELECT 'shop' AS kind, shop_id AS id, shop_name AS name FROM shops
UNION ALL SELECT 'item', item_id, item_name FROM item_catalog
"""


def _transform_names_sql(expr: str) -> str:
    return f"SELECT *, {expr} AS result FROM ({_NAMES})"


LOWERCASE_NAMES = _transform_names_sql("lower(name)")
NAMES_WITHOUT_PUNCTUATION = _transform_names_sql(
    common_sql.remove_punctuation_sql("name")
)
NAMES_WITHOUT_DIGITS = _transform_names_sql(common_sql.remove_digits_sql("name"))
TRIMMED_NAMES = _transform_names_sql(common_sql.trim_sql("name"))

PARSED_SHOPS = preparation_sql.PARSED_SHOPS
SHOPS_PER_CITY = (
    f"SELECT shop_city, count(*) AS shops FROM ({PARSED_SHOPS}) GROUP BY ALL"
)
SHOPS_PER_TYPE = (
    f"SELECT shop_type, count(*) AS shops FROM ({PARSED_SHOPS}) GROUP BY ALL"
)
CITY_CODE_BOOK = f"""
SELECT *, {common_sql.label_encode_sql("shop_city")} AS shop_city_code FROM ({SHOPS_PER_CITY})
"""

PATCHED_CATEGORY_NAMES = (
    f"SELECT item_id, item_category_id, patched_name FROM ({PARSED_ITEMS})"
)

PATCH_CANDIDATES = r"""
SELECT item_id, item_category_name,
       regexp_replace(item_category_name, 'Игры|Карты оплаты|Чистые', '\0 -', 'g') AS patched_name
FROM item_catalog JOIN item_categories USING (item_category_id)
WHERE patched_name <> item_category_name
"""

CATEGORY_NAME_PIECES = f"""
SELECT item_id, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece
FROM (SELECT item_id, string_split(patched_name, '-') AS pieces FROM ({PARSED_ITEMS}))
"""

ITEMS_WITH_TYPES = f"SELECT * EXCLUDE patched_name FROM ({PARSED_ITEMS})"

ITEMS_PER_SUBTYPE = f"""
SELECT type_name, subtype_name, count(*) AS item_count,
       count(DISTINCT item_category_id) AS categories
FROM ({PARSED_ITEMS}) GROUP BY ALL
"""
