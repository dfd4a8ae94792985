"""Table schemas, declared as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

SALES = {
    "sale_date": "date",
    "date_block_num": "bigint",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "double",
}
LATE_SALES = {"record_id": "bigint", "sent_at": "timestamp_ntz", **SALES}
SALES_FILES = {"file_name": "string", "content": "string"}
SHOPS = {"shop_id": "bigint", "shop_name": "string"}
ITEMS = {"item_id": "bigint", "item_name": "string", "item_category_id": "bigint"}
CATEGORIES = {"item_category_id": "bigint", "item_category_name": "string"}
REQUESTS = {"id": "bigint", "shop_id": "bigint", "item_id": "bigint"}
TEMPLATE = {"id": "bigint"}
ASSORTMENT = {"date_block_num": "bigint", "shop_id": "bigint", "item_id": "bigint"}
SUBMISSION = {"id": "bigint", "item_cnt_month": "double"}
MONTHLY = {
    "date_block_num": "bigint",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_cnt_month": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
