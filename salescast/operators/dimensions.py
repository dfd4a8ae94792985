"""Shop and item dimensions, and the four label-encoded features used by the models.

Names are parsed on the dimension tables, never on the sales fact table.
"""

from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions import text
from salescast.operators.encoding import label_encode
from salescast.operators.joins import hint_hash_join, equi_join
from salescast.operators.ordering import with_row_index
from salescast.session import run_concurrently
from salescast.sources import files
from salescast.sources.folders import Outputs
from salescast.sources.workspace import materialize

CATEGORY_ID = "item_category_id"

SHOP_CODES = ["shop_city_code", "shop_type_code"]
ITEM_CODES = ["type_code", "subtype_code"]
CODES = [*SHOP_CODES, *ITEM_CODES]
UNKNOWN_CODE = -1

# Russian abbreviations for mall types, in order of precedence, and the fallback for other shops.
SHOP_TYPES = ("мтрц", "трц", "трк", "тц", "тк")
OTHER_SHOP_TYPE = "NO_DATA"

# Product types mapped to the ids of categories whose names lack the hyphen between type and
# subtype. The codes are built with the first set; the second adds the other known cases.
Patches = Mapping[str, Collection[int]]
EFFECTIVE_PATCHES = {"Карты оплаты": (32,)}
INTENDED_PATCHES = {
    "Игры": (26, 27, 28, 29, 30, 31),
    "Карты оплаты": (32,),
    "Чистые": (81, 82),
}
PATCH_SETS = {"effective": EFFECTIVE_PATCHES, "intended": INTENDED_PATCHES}


def encode_shops(shops: DataFrame) -> DataFrame:
    """Parse each shop name into ``clean_name``, ``shop_city`` and ``shop_type``."""
    name = F.col("clean_name")
    cleaned_df = shops.select(
        "shop_id", text.clean_name(F.col("shop_name")).alias("clean_name")
    )
    return cleaned_df.withColumns(
        {
            "shop_city": text.first_token(name),
            "shop_type": text.first_keyword(name, SHOP_TYPES, OTHER_SHOP_TYPE),
        }
    )


def code_shops(shops: DataFrame) -> DataFrame:
    """Parse shop names and label-encode the city and type in alphabetical order."""
    return label_encode(
        encode_shops(shops), dict(zip(["shop_city", "shop_type"], SHOP_CODES))
    )


def parse_categories(
    categories: DataFrame, patches: Patches = EFFECTIVE_PATCHES
) -> DataFrame:
    """Split names of the form "type - subtype". A name without a hyphen is used for both."""
    name = F.col("item_category_name")
    for phrase, category_ids in patches.items():
        needs_patch = F.col(CATEGORY_ID).isin(*category_ids)
        name = F.when(needs_patch, text.hyphenate_after(name, phrase)).otherwise(name)
    parts = text.split_on_hyphens(F.col("patched_name"))
    type_part = F.get(parts, 0)
    subtype_part = F.get(parts, 1)
    return categories.select(CATEGORY_ID, name.alias("patched_name")).withColumns(
        {
            "piece_count": F.array_size(parts).cast("bigint"),
            "type_name": text.strip_space(type_part),
            "subtype_name": text.strip_space(F.coalesce(subtype_part, type_part)),
        }
    )


def encode_categories(
    categories: DataFrame, items: DataFrame, patches: Patches = EFFECTIVE_PATCHES
) -> DataFrame:
    """Parse and label-encode categories alphabetically, fitting only on those used by an item."""
    parsed_df = parse_categories(categories, patches).drop(
        "patched_name", "piece_count"
    )
    used_categories = parsed_df.join(
        items.select(CATEGORY_ID).distinct(), CATEGORY_ID, "left_semi"
    )
    return label_encode(
        parsed_df,
        dict(zip(["type_name", "subtype_name"], ITEM_CODES)),
        fit_on=used_categories,
    )


def encode_items(
    items: DataFrame, categories: DataFrame, patches: Patches = EFFECTIVE_PATCHES
) -> DataFrame:
    """Return each item's type and subtype with their codes."""
    encoded_df = encode_categories(categories, items, patches)
    return (
        items.select("item_id", CATEGORY_ID)
        .join(encoded_df, CATEGORY_ID, "left")
        .drop(CATEGORY_ID)
    )


def encode_item_names(items: DataFrame) -> DataFrame:
    """Label-encode cleaned item names so that duplicate items share a ``name_code``."""
    name = text.clean_name(F.col("item_name")).alias("clean_name")
    cleaned_df = materialize(items.select("item_id", name))
    by_name = cleaned_df.dropna(subset=["clean_name"]).groupBy("clean_name")
    name_counts = by_name.agg(F.count("*").alias("same_name_items"))
    name_codes, _ = with_row_index(name_counts, ["clean_name"], "name_code")
    encoded_df = cleaned_df.join(name_codes, "clean_name", "left")
    return encoded_df.select("item_id", "clean_name", "name_code", "same_name_items")


def build_item_dimension(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Return category attributes keyed by ``item_id``, for items with a matching category.

    The result is materialized because Spark overestimates join sizes and would otherwise shuffle
    the sales when joining them to it.
    """
    return materialize(
        items.select("item_id", CATEGORY_ID)
        .join(categories, CATEGORY_ID)
        .drop(CATEGORY_ID)
    )


def join_dimensions(df: DataFrame, shops: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join the shop and item dimensions. Their columns are null for unmatched rows."""
    return equi_join(
        equi_join(df, hint_hash_join(shops), ["shop_id"]),
        hint_hash_join(items),
        ["item_id"],
    )


class CodeTables(NamedTuple):
    """Shop and item code lookup tables. A model is only valid with the tables it was trained on."""

    shops: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        shops: DataFrame,
        items: DataFrame,
        categories: DataFrame,
        patches: Patches = EFFECTIVE_PATCHES,
    ) -> "CodeTables":
        """Encode all shops and items in the dimension tables, including those without sales."""

        def build_shop_codes() -> DataFrame:
            return code_shops(shops).select("shop_id", *SHOP_CODES)

        def build_item_codes() -> DataFrame:
            encoded_df = encode_categories(categories, items, patches)
            return build_item_dimension(
                items, encoded_df.select(CATEGORY_ID, *ITEM_CODES)
            )

        return cls(
            *run_concurrently(shops.sparkSession, build_shop_codes, build_item_codes)
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the four code columns by shop and item. Unknown shops or items get null codes."""
        return join_dimensions(df, *self)

    def features(self, df: DataFrame) -> DataFrame:
        """Add the four code columns as model features, filling nulls with ``UNKNOWN_CODE``."""
        return self.attach(df).fillna(UNKNOWN_CODE, CODES)

    def save(self, path: str) -> None:
        """Write the tables under ``path``."""
        outputs = Outputs(self.shops.sparkSession, path)
        run_concurrently(
            outputs.spark, *(partial(outputs.write, *t) for t in self._asdict().items())
        )

    @classmethod
    def is_saved(cls, spark: SparkSession, path: str) -> bool:
        """Return whether ``save`` has finished writing to ``path``."""
        return all(
            files.exists(spark, f"{path}/{name}/_SUCCESS") for name in cls._fields
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CodeTables":
        """Read the tables written by ``save``."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))
