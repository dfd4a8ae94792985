"""Read and write UTF-8 CSV files with a header row, minimal quoting and doubled inner quotes."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.csv_text import normalize_field, to_iso_date_string
from salescast.functions.values import column
from salescast.sources.schemas import Schema

CSV_FILES = "*.[cC][sS][vV]"

# Maps alternative column names found in exports to their schema names.
COLUMN_ALIASES = {"date": "sale_date"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files, with nulls as empty fields and empty strings as ``""``."""
    writer = df.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    writer.csv(path, mode)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, default_type: str = "string"
) -> DataFrame:
    """Read a CSV file or directory, casting columns to their schema types by name.

    Columns keep their header order, and those not in the schema are cast to ``default_type``.
    Invalid values and headers that differ between files raise an error; use ``sources.exports``
    to load files that may be malformed.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        # If unset, this defaults to NUL and the parser drops a NUL that precedes a quote.
        charToEscapeQuoteEscaping='"',
        enforceSchema=False,
        # Only string columns can contain line breaks, and multiLine makes files non-splittable.
        multiLine="string" in schema.values(),
        # Use a sentinel that matches no value, so unquoted empty fields are null but quoted ones aren't.
        nullValue=uuid.uuid4().hex,
    )
    raw_df = normalize_column_names(raw_df, schema, path)
    dtypes = {name: schema.get(name, default_type) for name in raw_df.columns}
    return raw_df.withColumns(
        {name: _cast_or_fail(name, dtype) for name, dtype in dtypes.items()}
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with schema inference, which costs one extra pass over the data."""
    return spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        multiLine=True,
        inferSchema=True,
    )


def normalize_column_names(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Rename columns to their schema names, matching case-insensitively. Raise if any is missing."""
    canonical_names = {name: name for name in schema}
    canonical_names |= {
        alias: name
        for alias, name in COLUMN_ALIASES.items()
        if name in schema and name not in df.columns
    }
    names = [canonical_names.get(name.lower(), name) for name in df.columns]
    missing_cols = [name for name in schema if name not in names]
    if missing_cols:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_cols)}")
    return df if names == df.columns else df.toDF(*names)


def _cast_or_fail(name: str, dtype: str) -> Column:
    if dtype == "string":
        return column(name)
    text = normalize_field(column(name))
    value = (to_iso_date_string(text) if dtype == "date" else text).try_cast(dtype)
    cast_error = F.raise_error(F.concat(F.lit(f"{name} is not a {dtype}: "), text))
    return F.when(text.isNotNull(), F.coalesce(value, cast_error))
