"""Ingest raw CSV exports from shops, where each file may have a different schema.

Both readers return non-empty lines with the same schema: ``file_name``, the file's ``header`` fields
(null if the header is malformed), ``line_no`` and the raw ``line``. Later steps work line by line.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions import csv_text
from salescast.functions.values import all_of
from salescast.operators.ordering import repartition_across_cores
from salescast.sources import files
from salescast.sources.csv_files import CSV_FILES
from salescast.sources.schemas import SALES, Schema
from salescast.sources.tables import AppendTable
from salescast.sources.workspace import materialize

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_CHUNK_LINES = 1000


def lines_of_table(exports: DataFrame) -> DataFrame:
    """Split a DataFrame of ``file_name`` and ``content`` into one row per non-empty line.

    Lines are repartitioned in chunks so that a large file is parsed by multiple tasks.
    """
    content = F.regexp_replace("content", _BYTE_ORDER_MARK, "")
    split_df = exports.withColumn("lines", F.split(content, _LINE_END))
    split_df = split_df.withColumn("header", csv_text.split_fields(F.get("lines", 0)))
    chunk_starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(_CHUNK_LINES))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, _CHUNK_LINES)
    )
    repartitioned = repartition_across_cores(
        split_df.select(
            "file_name", "header", F.posexplode_outer(chunks).alias("chunk", "lines")
        ),
        by=["file_name", "chunk"],
    )
    lines = repartitioned.select(
        "file_name", "header", "chunk", F.posexplode_outer("lines")
    )
    line_no = F.col("chunk").cast("bigint") * _CHUNK_LINES + F.col("pos") + 1
    return _drop_empty_lines(
        lines.withColumns({"line_no": line_no, "line": F.col("col")})
    )


def lines_of_files(folder: str, listing: DataFrame) -> DataFrame:
    """Read the lines of the listed files in ``folder``, splitting large files across tasks.

    Files older than the oldest listed file are skipped, so load cost scales with the new data.
    """
    spark = listing.sparkSession
    min_mtime = listing.agg(F.unix_micros(F.min("modificationTime")))
    reader = spark.read.options(
        pathGlobFilter=CSV_FILES, recursiveFileLookup=True, lineSep="\n"
    )
    cutoff = F.timestamp_micros(F.lit(min_mtime.first()[0]).cast("bigint"))
    is_recent = F.col("_metadata.file_modification_time") >= cutoff
    raw_df = (
        reader.text(files.escape_glob(folder))
        .filter(is_recent)
        .select(
            files.relative_path(spark, folder).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    # Generated IDs are consecutive within a block. Materialize them so they stay stable.
    raw_df = materialize(raw_df)
    block_keys = ["file_name", "block"]
    block_stats = raw_df.groupBy(*block_keys).agg(
        F.count("*").alias("lines"), F.min("serial").alias("first")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("lines")
    listed_blocks = block_stats.join(listing, "file_name", "left_semi")
    offsets = materialize(
        listed_blocks.select(
            *block_keys, (preceding_lines + 1 - F.col("first")).alias("shift")
        )
    )
    lines = raw_df.join(offsets, block_keys).withColumn(
        "line_no", F.col("serial") + F.col("shift")
    )
    first_lines = lines.filter((F.col("block") == 0) & (F.col("line_no") == 1))
    headers = first_lines.select(
        "file_name", csv_text.split_fields(F.col("line")).alias("header")
    )
    return _drop_empty_lines(lines.join(materialize(headers), "file_name"))


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line") != "").select(
        "file_name", "header", "line_no", "line"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, which is null unless the line's field count matches its header."""
    split_df = lines.withColumn("fields", csv_text.split_fields(F.col("line")))
    matches_header = F.array_size("fields") == F.array_size("header")
    return split_df.withColumn("fields", F.when(matches_header, F.col("fields")))


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse data lines by column name, returning a ``status`` and, for valid lines, typed values."""
    text_cols = {
        f"{name}_text": csv_text.normalize_field(
            F.get("fields", (F.array_position("header", name) - 1).cast("int"))
        )
        for name in schema
    }
    typed_cols = {
        name: csv_text.PARSERS[dtype](F.col(f"{name}_text"))
        for name, dtype in schema.items()
    }
    all_valid = all_of(
        F.col(f"{name}_text").isNull() | F.col(name).isNotNull() for name in schema
    )
    status = (
        F.when(F.col("fields").isNull(), BAD_SHAPE)
        .when(all_valid, OK)
        .otherwise(BAD_VALUE)
    )
    data_lines = _with_fields(lines.filter(F.col("line_no") > 1))
    validated = (
        data_lines.withColumns(text_cols)
        .withColumns(typed_cols)
        .withColumn("status", status)
    )
    value_cols = (
        F.when(F.col("status") == OK, F.col(name)).alias(name) for name in schema
    )
    return validated.select("file_name", "line_no", "status", *value_cols, "line")


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines into one row per field. Header fields get a null ``value``."""
    fields = _with_fields(lines).select(
        "*", F.posexplode_outer("fields").alias("index", "field")
    )
    return fields.filter(F.isnotnull("index")).select(
        "file_name",
        "line_no",
        (F.col("index").cast("bigint") + 1).alias("column_no"),
        F.get("header", "index").alias("column_name"),
        F.when(F.col("line_no") > 1, csv_text.normalize_field(F.col("field"))).alias(
            "value"
        ),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file."""
    values = _explode_fields(lines)
    is_data = F.col("line_no") > 1
    value = F.col("value")
    group_keys = ["file_name", "column_no", "column_name"]
    counts = values.groupBy(*group_keys).agg(
        F.count(value).alias("value_count"),
        F.count_if(is_data & value.isNull()).alias("null_count"),
        F.count(csv_text.parse_integer(value)).alias("integers"),
        F.count(csv_text.parse_decimal(value)).alias("decimals"),
        F.bool_or(~is_data).alias("headed"),
    )
    dtype = (
        F.when(F.col("value_count") == 0, "empty")
        .when(F.col("integers") == F.col("value_count"), "bigint")
        .when(F.col("decimals") == F.col("value_count"), "double")
        .otherwise("string")
    )
    with_header = counts.filter("headed")
    return with_header.select(
        *group_keys, dtype.alias("inferred_type"), "value_count", "null_count"
    )


def parse_typed_values(lines: DataFrame) -> DataFrame:
    """Return one row per data field, with its value in the column for its inferred type."""
    join_keys = ["file_name", "column_no"]
    types = materialize(infer_types(lines).select(*join_keys, "inferred_type"))
    values = _explode_fields(lines.filter(F.col("line_no") > 1)).join(types, join_keys)
    typed_cols = (
        F.when(F.col("inferred_type") == dtype, F.col("value").cast(dtype)).alias(
            f"{dtype}_value"
        )
        for dtype in ("bigint", "double", "string")
    )
    location_cols = ["file_name", "line_no", "column_no", "column_name"]
    return values.select(*location_cols, "inferred_type", *typed_cols)


def parse_typed_table(lines: DataFrame) -> DataFrame:
    """Parse a single file using its header names and inferred types, preserving row order."""
    columns = infer_types(lines).orderBy("column_no").collect()
    if not columns:
        raise ValueError("There is no such file, or it has no usable header")
    typed_cols = (
        csv_text.normalize_field(F.get("fields", column.column_no - 1))
        .cast("string" if column.inferred_type == "empty" else column.inferred_type)
        .alias(column.column_name)
        for column in columns
    )
    data_lines = _with_fields(lines.filter(F.col("line_no") > 1)).filter(
        F.isnotnull("fields")
    )
    return data_lines.orderBy("line_no").select(*typed_cols)


class ExportStore:
    """Storage for ingested exports: a typed sales table and a quarantine table.

    Sales, quarantine and the manifest of loaded files are the three partitions of each load, so
    they are written in a single pass and committed atomically.
    """

    _COLUMNS = {"file_name": "string", "line_no": "bigint", "status": "string", **SALES}

    def __init__(self, spark: SparkSession, path: str):
        schema = {**self._COLUMNS, "line": "string", "table": "string"}
        self._loads = AppendTable(spark, path, schema, partition_by="table")

    def unseen(self, exports: DataFrame) -> DataFrame:
        """Return the rows whose ``file_name`` has not been loaded yet."""
        manifest = self._loads.read().filter(F.col("table") == "files")
        return exports.join(manifest, "file_name", "left_anti")

    def load(self, exports: DataFrame, lines: DataFrame) -> None:
        """Parse the files' lines, appending valid ones to sales and the rest to quarantine."""
        is_ok = F.col("status") == OK
        target_table = F.when(is_ok, "sales").otherwise("quarantine")
        routing_cols = {"table": target_table, "line": F.when(~is_ok, F.col("line"))}
        manifest = exports.select("file_name", F.lit("files").alias("table"))
        parsed = parse_lines(lines, SALES).withColumns(routing_cols)
        self._loads.append(
            parsed.unionByName(manifest, allowMissingColumns=True), rebalance=False
        )

    def sales(self) -> DataFrame:
        """Return the typed sales from all loads."""
        return self._loads.read().filter(F.col("table") == "sales").select(*SALES)

    def quarantine(self) -> DataFrame:
        """Return rejected lines from all loads with file name, line number, raw text and status."""
        rejected = self._loads.read().filter(F.col("table") == "quarantine")
        return rejected.select("file_name", "line_no", "line", "status")

    def every_line(self) -> DataFrame:
        """Return each loaded line with its status and, if valid, its parsed values."""
        return (
            self._loads.read().filter(F.col("table") != "files").select(*self._COLUMNS)
        )
