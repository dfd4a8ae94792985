"""Individual name cleaning, parsing and encoding steps, for tracing how a feature was derived."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions import text
from salescast.operators.dimensions import (
    INTENDED_PATCHES,
    parse_categories,
    encode_shops,
)
from salescast.operators.encoding import label_encode
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources.folders import Inputs


def _transform_names(
    inputs: Inputs, transform: Callable[[Column], Column]
) -> DataFrame:
    shops = inputs.shops.select(F.lit("shop"), "shop_id", "shop_name")
    items = inputs.items.select(F.lit("item"), "item_id", "item_name")
    return (
        shops.union(items)
        .toDF("kind", "id", "name")
        .withColumn("result", transform(F.col("name")))
    )


def _join_item_categories(inputs: Inputs, rules: Rules) -> DataFrame:
    categories = parse_categories(inputs.categories, rules.patches)
    return inputs.items.join(categories, "item_category_id", "left")


def lowercase_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert shop and item names to lowercase."""
    return _transform_names(Inputs(spark, input_dir), F.lower)


def names_without_punctuation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove punctuation and symbols from shop and item names."""
    return _transform_names(Inputs(spark, input_dir), text.strip_punctuation)


def names_without_digits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove digits from shop and item names."""
    return _transform_names(Inputs(spark, input_dir), text.strip_digits)


def trimmed_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from shop and item names."""
    return _transform_names(Inputs(spark, input_dir), text.strip_space)


def parsed_shops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the three string columns parsed from each shop name, before label encoding."""
    return encode_shops(Inputs(spark, input_dir).shops)


def shops_per_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count shops per parsed city. A count of one often indicates a typo or a non-city value."""
    return (
        parsed_shops(spark, input_dir)
        .groupBy("shop_city")
        .agg(F.count("*").alias("shops"))
    )


def shops_per_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count shops per matched mall keyword, including those with no match."""
    return (
        parsed_shops(spark, input_dir)
        .groupBy("shop_type")
        .agg(F.count("*").alias("shops"))
    )


def city_code_book(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mapping between cities and ``shop_city_code`` values."""
    return label_encode(
        shops_per_city(spark, input_dir), {"shop_city": "shop_city_code"}
    )


def patched_category_names(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each item's category name after patching and before splitting."""
    patched = _join_item_categories(Inputs(spark, input_dir), rules)
    return patched.select("item_id", "item_category_id", "patched_name")


def patch_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return items whose category name contains a known patch phrase, with the patched name."""
    inputs = Inputs(spark, input_dir)
    name = F.col("item_category_name")
    patched_name = reduce(text.hyphenate_after, INTENDED_PATCHES, name)
    categories = inputs.categories.withColumn("patched_name", patched_name).filter(
        patched_name != name
    )
    return inputs.items.join(categories, "item_category_id").select(
        "item_id", name, "patched_name"
    )


def category_name_pieces(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode each item's category name into all its tokens. Parsing keeps only the first two."""
    tokens = F.posexplode(text.split_on_hyphens(F.col("patched_name"))).alias(
        "index", "piece"
    )
    exploded = _join_item_categories(Inputs(spark, input_dir), rules).select(
        "item_id", tokens
    )
    return exploded.select(
        "item_id", (F.col("index").cast("bigint") + 1).alias("piece_no"), "piece"
    )


def items_with_types(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each item with its category type and subtype, before label encoding."""
    joined = _join_item_categories(Inputs(spark, input_dir), rules)
    return joined.select("item_id", "item_category_id", "type_name", "subtype_name")


def items_per_subtype(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count items and distinct source categories per type and subtype."""
    grouped = items_with_types(spark, input_dir, rules).groupBy(
        "type_name", "subtype_name"
    )
    return grouped.agg(
        F.count("*").alias("item_count"),
        F.count_distinct("item_category_id").alias("categories"),
    )
