"""Transform raw sales, shop and catalog data into label-encoded model input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.values import sum_or_zero
from salescast.months import MONTH
from salescast.operators import dimensions
from salescast.operators.activity import item_activity
from salescast.operators.dimensions import ITEM_CODES, CodeTables
from salescast.operators.monthly import (
    LABEL,
    build_monthly_labels,
    aggregate_monthly_totals,
)
from salescast.operators.profiling import stack
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources.folders import Inputs, Outputs
from salescast.sources.workspace import materialize

# Rules that ``settings_impact`` compares with the defaults when the caller passes none.
TRIAL_RULES = Rules(
    quantity_limit=1500, price_limit=5000, inactive_since=22, rule_set="intended"
)


def fit_codes(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> CodeTables:
    """Fit label encodings for all shops and items in an input directory."""
    return CodeTables.fit(inputs.shops, inputs.items, inputs.categories, rules.patches)


def load_or_fit_codes(
    inputs: Inputs, codes_dir: str, rules: Rules = DEFAULT_RULES
) -> CodeTables:
    """Load label encodings from ``codes_dir``, fitting and saving them first if none exist."""
    if not CodeTables.is_saved(inputs.spark, codes_dir):
        fit_codes(inputs, rules).save(codes_dir)
    return CodeTables.load(inputs.spark, codes_dir)


def with_dimension_names(
    rows: DataFrame, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the shop's city and type and the item's type and subtype as string columns."""
    shops = dimensions.encode_shops(inputs.shops).drop("clean_name")
    categories = dimensions.parse_categories(inputs.categories, rules.patches)
    items = dimensions.build_item_dimension(
        inputs.items, categories.drop("patched_name", "piece_count")
    )
    return dimensions.join_dimensions(rows, shops, items)


def monthly_sales(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate units sold by month, shop and item, excluding outliers."""
    return aggregate_monthly_totals(Inputs(spark, input_dir).sales, rules.limits)


def shop_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each shop's cleaned name, city and mall type, with city and type label encodings."""
    return dimensions.code_shops(Inputs(spark, input_dir).shops)


def item_features(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse each item's type and subtype from its category name and label-encode them."""
    inputs = Inputs(spark, input_dir)
    return dimensions.encode_items(inputs.items, inputs.categories, rules.patches)


def training_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write monthly units per shop and item, excluding outliers, with the four encoded features.

    Sales are aggregated first, so the encodings are joined to monthly rather than daily rows.
    """
    inputs = Inputs(spark, input_dir)
    encoded = fit_codes(inputs, rules).attach(
        build_monthly_labels(inputs.sales, rules.limits)
    )
    return Outputs(spark, output_dir).write("training_table", encoded)


def request_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the forecast requests with the same four encoded features as the training table."""
    inputs = Inputs(spark, input_dir)
    encoded = fit_codes(inputs, rules).attach(inputs.requests)
    return Outputs(spark, output_dir).write("request_table", encoded)


def settings_impact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = TRIAL_RULES,
) -> DataFrame:
    """Write the training table using custom rules and return a per-item diff against the defaults."""
    inputs = Inputs(spark, input_dir)
    by_month = inputs.sales.groupBy("item_id", MONTH)
    raw_totals = materialize(
        by_month.agg(sum_or_zero(F.col("item_cnt_day")).alias("item_cnt_day"))
    )
    items = (
        raw_totals.select("item_id")
        .union(inputs.items.select("item_id"))
        .dropna()
        .distinct()
    )
    scenarios = {
        "default": (DEFAULT_RULES, build_monthly_labels(inputs.sales)),
        "own": (rules, training_table(spark, input_dir, output_dir, rules)),
    }
    for scenario, (scenario_rules, monthly) in scenarios.items():
        totals = monthly.groupBy("item_id").agg(
            F.count("*").alias("n"), F.sum(LABEL).alias(LABEL)
        )
        activity = item_activity(raw_totals, scenario_rules.inactive_since)
        codes = dimensions.encode_items(
            inputs.items, inputs.categories, scenario_rules.patches
        )
        joined = items
        for table in (totals, activity, codes):
            joined = joined.join(table, "item_id", "left")
        metrics = F.struct(
            F.zeroifnull("n").alias("rows"),
            F.zeroifnull(LABEL).alias("units"),
            F.col("is_inactive").eqNullSafe(True).alias("inactive"),
            *ITEM_CODES,
        )
        items = joined.select(*items.columns, metrics.alias(scenario))
    field_names = items.schema["own"].dataType.fieldNames()
    metric_cols = (
        F.col(scenario)[name].alias(f"{scenario}_{name}")
        for name in field_names
        for scenario in scenarios
    )
    return items.select(
        "item_id", *metric_cols, (F.col("default") != F.col("own")).alias("changed")
    )


def category_type_subtype(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each category's parsed type and subtype under both patch sets, with its item count."""
    inputs = Inputs(spark, input_dir)
    parsed_categories = stack(
        dimensions.parse_categories(inputs.categories, patches).withColumn(
            "rule_set", F.lit(name)
        )
        for name, patches in dimensions.PATCH_SETS.items()
    )
    item_counts = inputs.items.groupBy("item_category_id").count()
    return parsed_categories.join(item_counts, "item_category_id", "left").select(
        "item_category_id",
        "rule_set",
        "patched_name",
        "piece_count",
        "type_name",
        "subtype_name",
        F.coalesce("count", F.lit(0)).alias("item_count"),
    )


def item_name_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode cleaned item names to identify duplicate catalog entries."""
    return dimensions.encode_item_names(Inputs(spark, input_dir).items)
