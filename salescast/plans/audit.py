"""Data quality checks and profiling of the input before model training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.values import sum_or_zero, replace_nans_with_null
from salescast.months import MONTH
from salescast.operators import cleaning, correlation, profiling
from salescast.operators.activity import item_counts
from salescast.operators.coverage import coverage_count_exprs, with_coverage
from salescast.operators.monthly import LABEL, item_month_matrix
from salescast.operators.ordering import take_ordered_rows
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.session import run_concurrently
from salescast.sources.folders import Inputs, Outputs
from salescast.sources.workspace import materialize

AUDIT_FIGURES = [
    "sales_rows",
    "sold_items",
    "inactive_items",
    "requested_items",
    "requested_inactive_items",
    "kept_rows",
    "negative_prices",
    "requests",
    "pair_history",
    "no_history",
    "item_only",
]

# Foreign keys as (table, key column, referenced table).
LINKS = [
    ("sales_train", "shop_id", "shops"),
    ("sales_train", "item_id", "item_catalog"),
    ("forecast_requests", "shop_id", "shops"),
    ("forecast_requests", "item_id", "item_catalog"),
    ("forecast_requests", "id", "sample_submission"),
    ("item_catalog", "item_category_id", "item_categories"),
    ("sample_submission", "id", "forecast_requests"),
]


def sales_audit_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Audit the sales and requests, write five detailed reports and return a one-row summary."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    sales, limits = inputs.sales, rules.limits
    item_months, counts = run_concurrently(
        spark,
        lambda: materialize(_aggregate_item_months(sales, rules)),
        lambda: materialize(cleaning.value_counts(sales, limits)),
    )
    report_builders = {
        "summary": lambda: _build_audit_summary(
            sales, item_months, inputs.requests, rules
        ),
        "columns": lambda: profiling.profile_columns(sales),
        "item_month_matrix": lambda: item_month_matrix(item_months),
        "outlier_values": lambda: cleaning.find_outlier_values(counts, limits),
        "box_stats": lambda: profiling.box_figures(counts),
        "negative_prices": lambda: cleaning.negative_prices(
            cleaning.drop_outliers(sales, limits)
        ),
    }

    def write_report(name: str) -> DataFrame:
        return outputs.write(name, report_builders[name]())

    summary, *_ = run_concurrently(
        spark, *(partial(write_report, name) for name in report_builders)
    )
    return summary


def _aggregate_item_months(sales: DataFrame, rules: Rules) -> DataFrame:
    """Pre-aggregate sales by item and month for the matrix and all counts except pair history."""
    within_limits = cleaning.is_within_limits(rules.limits)
    return sales.groupBy("item_id", MONTH).agg(
        sum_or_zero(F.col("item_cnt_day")).alias("item_cnt_day"),
        F.count("*").alias("sales_rows"),
        F.count_if(within_limits).alias("kept_rows"),
        F.count_if(within_limits & (F.col("item_price") < 0)).alias("negative_prices"),
    )


def _build_audit_summary(
    sales: DataFrame, item_months: DataFrame, requests: DataFrame, rules: Rules
) -> DataFrame:
    count_cols = ("sales_rows", "kept_rows", "negative_prices")
    sales_stats = item_months.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
    item_stats = item_counts(item_months, requests, rules.inactive_since)
    sold_items = item_months.filter(F.col("kept_rows") > 0)
    coverage = with_coverage(
        requests, cleaning.drop_outliers(sales, rules.limits), sold_items
    )
    request_stats = coverage.agg(
        F.count("*").alias("requests"), *coverage_count_exprs()
    )
    return profiling.merge_figures(sales_stats, item_stats, request_stats).select(
        *AUDIT_FIGURES
    )


def validate_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check referential integrity by counting null and orphaned values of each foreign key."""
    inputs = Inputs(spark, input_dir)
    table_names = {name for table, _, ref_table in LINKS for name in (table, ref_table)}
    tables = {name: inputs.declared(name) for name in table_names}
    return profiling.stack(
        profiling.check_link(tables[table], key, tables[ref_table]).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*"
        )
        for table, key, ref_table in LINKS
    )


def table_profile(
    spark: SparkSession,
    input_dir: str,
    tables: tuple[str, ...] = ("sales_train", "forecast_requests", "monthly_features"),
) -> DataFrame:
    """Report the data type and missing value counts of each column in the given tables."""
    inputs = Inputs(spark, input_dir)
    return profiling.stack(
        profiling.profile_columns(inputs.stored(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    )


def head_rows(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """Preview the earliest sales, sorting by all columns for a deterministic result."""
    sales = replace_nans_with_null(Inputs(spark, input_dir).sales)
    return take_ordered_rows(
        sales, [F.asc_nulls_last(name) for name in sales.columns], count, "row_no"
    )


def distinct_outliers(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the occurrences of each quantity and price above the outlier limits."""
    return cleaning.outlier_values(Inputs(spark, input_dir).sales, rules.limits)


def box_stats(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact box-plot statistics of quantity and price, before and after outlier removal."""
    counts = cleaning.value_counts(Inputs(spark, input_dir).sales, rules.limits)
    return profiling.box_figures(materialize(counts))


def corr_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns in the raw sales."""
    return correlation.correlation_matrix(Inputs(spark, input_dir).sales)


def top_correlated(spark: SparkSession, input_dir: str, count: int = 10) -> DataFrame:
    """Return the feature table columns with the highest signed correlation to monthly units."""
    return correlation.most_correlated(Inputs(spark, input_dir).features, LABEL, count)


def corr_top_matrix(spark: SparkSession, input_dir: str, count: int = 10) -> DataFrame:
    """Return heatmap data for the sales columns most correlated with the daily quantity."""
    sales = Inputs(spark, input_dir).sales
    matrix = materialize(correlation.correlation_matrix(sales))
    numeric_cols = correlation.numeric_columns(sales)
    ranks = correlation.strongest(matrix, "item_cnt_day", numeric_cols, count)
    for suffix in "ab":
        axis_ranks = ranks.select("column_name", "rank_no").toDF(
            f"col_{suffix}", f"rank_{suffix}"
        )
        matrix = matrix.join(axis_ranks, f"col_{suffix}")
    return matrix.select("col_a", "col_b", "rank_a", "rank_b", "correlation")
