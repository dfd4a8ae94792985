"""Ingestion and export jobs for sales CSV files, the item catalog and late-arriving sales."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.months import MONTH
from salescast.operators import corrections
from salescast.operators.joins import equi_join
from salescast.operators.monthly import MONTHLY_KEY
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources import exports, files, schemas
from salescast.sources.csv_files import CSV_FILES, read_csv
from salescast.sources.folders import Inputs, Outputs
from salescast.sources.landing import split_into_batches
from salescast.sources.tables import KeyedTable


def _open_exports(inputs: Inputs) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return one row per file in ``sales_files`` and a function that reads those files' lines."""
    source_path = inputs.locate("sales_files")
    files_df = files.listing(inputs.spark, source_path, CSV_FILES)
    if files.is_folder(inputs.spark, source_path) and not files_df.isEmpty():
        return files_df, partial(exports.lines_of_files, source_path)
    return inputs.declared("sales_files"), exports.lines_of_table


def ingest_sales_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the shops' CSV exports into a typed table and quarantine malformed lines.

    ``sales_files`` is either a table with one row per file or a directory of CSV files identified
    by relative path. Previously loaded files are skipped. Returns the ingestion status of every
    line loaded so far.
    """
    files_df, read_lines = _open_exports(Inputs(spark, input_dir))
    store = exports.ExportStore(
        spark, Outputs(spark, output_dir).path("loaded_exports")
    )
    new_files_df = store.unseen(files_df)
    if not new_files_df.isEmpty():
        store.load(new_files_df, read_lines(new_files_df))
    return store.every_line()


def infer_csv_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the column types of each export to detect schema drift between files."""
    files_df, read_lines = _open_exports(Inputs(spark, input_dir))
    return exports.infer_types(read_lines(files_df))


def load_csv_inferred(
    spark: SparkSession, input_dir: str, file_name: str | None = None
) -> DataFrame:
    """Load arbitrary CSV files as one row per value, inferring column types per file.

    If ``file_name`` is given, return only that file as a table, using its header as column names.
    """
    files_df, read_lines = _open_exports(Inputs(spark, input_dir))
    if file_name is None:
        return exports.parse_typed_values(read_lines(files_df))
    return exports.parse_typed_table(
        read_lines(files_df.filter(F.col("file_name") == file_name))
    )


def catalog_csv_roundtrip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog with its category names as CSV and read it back."""
    inputs = Inputs(spark, input_dir)
    catalog = equi_join(inputs.items, inputs.categories, ["item_category_id"])
    path = Outputs(spark, output_dir).write_csv("item_catalog.csv", catalog)
    return read_csv(spark, path, {**schemas.ITEMS, **schemas.CATEGORIES})


def late_records(inputs: Inputs, outputs: Outputs) -> KeyedTable:
    """Upsert each incoming batch of late sales and return the table of all records so far."""
    path = outputs.path("late_records")
    records = KeyedTable(inputs.spark, path, schemas.LATE_SALES, ["record_id"])
    for batch in split_into_batches(inputs.late_sales):
        corrections.upsert_batch(records, batch)
    return records


def get_or_create_monthly_totals(
    inputs: Inputs, outputs: Outputs, rules: Rules
) -> KeyedTable:
    """Return the monthly totals table, aggregating the history once per set of outlier limits."""
    path = outputs.path(f"merged_totals/{rules.limits.name}")
    schema = corrections.MERGED_TOTALS_SCHEMA
    totals = KeyedTable(
        inputs.spark, path, schema, MONTHLY_KEY, MONTH, compact_after=None
    )
    if totals.version() < 0:
        corrections.initialize_monthly_totals(totals, inputs.sales, rules.limits)
    return totals


def upsert_late_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving sales batch by batch and return the latest version of each record."""
    return late_records(Inputs(spark, input_dir), Outputs(spark, output_dir)).read()


def merge_monthly_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    compact: bool = False,
) -> DataFrame:
    """Incrementally merge late-arriving sales into the stored monthly totals.

    Only the first run aggregates the history. Later runs read just the late sales, which need not
    include earlier deliveries, and write only deltas. Set ``compact`` periodically to compact the
    deltas into a new snapshot. This rewrites every month's partition but keeps reads cheap.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    totals = get_or_create_monthly_totals(inputs, outputs, rules)
    corrections.merge_late_totals(totals, late_records(inputs, outputs), rules.limits)
    if compact:
        totals.compact()
    return totals.read().drop("history_cnt")
