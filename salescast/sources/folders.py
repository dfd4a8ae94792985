"""Table access for a job's input and output directories."""

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.values import column
from salescast.sources import files, schemas
from salescast.sources.csv_files import (
    CSV_FILES,
    read_csv,
    normalize_column_names,
    write_csv,
)
from salescast.sources.workspace import Scratch

TABLES = {
    "sales_train": schemas.SALES,
    "late_sales": schemas.LATE_SALES,
    "sales_files": schemas.SALES_FILES,
    "shops": schemas.SHOPS,
    "item_catalog": schemas.ITEMS,
    "item_categories": schemas.CATEGORIES,
    "forecast_requests": schemas.REQUESTS,
    "sample_submission": schemas.TEMPLATE,
    "monthly_features": schemas.MONTHLY,
    "assortment": schemas.ASSORTMENT,
}

# Alternative file or directory names for input tables.
TABLE_ALIASES = {"item_catalog": "items", "forecast_requests": "test"}

# Overwrite the whole table and write a _SUCCESS marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class Inputs:
    """Reader for input tables stored as ``NAME.parquet``, ``NAME/`` or ``NAME.csv``.

    Tables are loaded lazily, so the directory only needs the tables that the job reads.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def _find(self, table: str) -> str | None:
        names = (table, TABLE_ALIASES.get(table, table))
        suffixes = (".parquet", ".csv", "")
        paths = (
            f"{self.folder}/{name}{suffix}" for name in names for suffix in suffixes
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def holds(self, table: str) -> bool:
        """Return whether the table exists in the input directory."""
        return self._find(table) is not None

    def locate(self, table: str) -> str:
        """Return the path of a table's file or directory."""
        if path := self._find(table):
            return path
        raise FileNotFoundError(f"{self.folder} holds no table {table}")

    def require(self, *tables: str) -> None:
        """Fail fast if a required table or any of its declared columns is missing."""
        for table in tables:
            self.declared(table)

    def stored(self, table: str) -> DataFrame:
        """Read a table with all of its columns, in their stored order."""
        path = self.locate(table)
        if path.endswith(".csv") or any(files.find(self.spark, path, CSV_FILES)):
            default_type = "double" if table == "monthly_features" else "string"
            return read_csv(self.spark, path, TABLES[table], default_type)
        return normalize_column_names(
            self.spark.read.parquet(path), TABLES[table], path
        )

    def declared(self, table: str) -> DataFrame:
        """Read only a table's declared columns, cast to their declared types."""
        if table not in self._opened:
            columns = (
                column(name).cast(dtype) for name, dtype in TABLES[table].items()
            )
            self._opened[table] = self.stored(table).select(*columns)
        return self._opened[table]

    @property
    def sales(self) -> DataFrame:
        """Daily sales."""
        return self.declared("sales_train")

    @property
    def late_sales(self) -> DataFrame:
        """All versions of late-arriving sales records, reported after period close."""
        return self.declared("late_sales")

    @property
    def shops(self) -> DataFrame:
        """One row per shop."""
        return self.declared("shops")

    @property
    def items(self) -> DataFrame:
        """One row per catalog item."""
        return self.declared("item_catalog")

    @property
    def categories(self) -> DataFrame:
        """One row per item category."""
        return self.declared("item_categories")

    @property
    def requests(self) -> DataFrame:
        """The shop-item pairs to forecast."""
        return self.declared("forecast_requests")

    @property
    def template(self) -> DataFrame:
        """The IDs that a submission must contain."""
        return self.declared("sample_submission")

    @property
    def features(self) -> DataFrame:
        """A precomputed table of month, shop, item, label and any numeric features."""
        return self.stored("monthly_features")


class Outputs:
    """Writer for job outputs. Uses a scratch directory if no output directory is given.

    Each output has its own subdirectory, which is overwritten on rerun. The output directory
    itself, and any content not written by a job, is never overwritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(output_dir).rstrip("/") if output_dir else Scratch(spark).path

    def path(self, name: str) -> str:
        """Return the path of the named output's subdirectory."""
        return f"{self.folder}/{name}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
        **options: int | str,
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back with the same schema.

        Rebalancing coalesces each small partition into one file and splits large partitions. It is
        not worth the shuffle when there are only a few partitions.
        """
        if partition_by and rebalance:
            rows = rows.hint("rebalance", partition_by)
        writer = rows.write.options(**_WRITE_OPTIONS, **options)
        writer.parquet(self._claim(name), mode="overwrite", partitionBy=partition_by)
        written_df = self.spark.read.schema(rows.schema).parquet(self.path(name))
        return written_df.select(*map(column, rows.columns))

    def write_csv(self, name: str, rows: DataFrame) -> str:
        """Write a directory of CSV files with headers and return its path."""
        write_csv(rows, self._claim(name), mode="overwrite")
        return self.path(name)

    def _claim(self, name: str) -> str:
        """Mark a subdirectory as job output before writing. Raise if it exists without a marker."""
        parent, _, basename = self.path(name).rpartition("/")
        if not files.exists(self.spark, marker := f"{parent}/.{basename}.output"):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} exists and is not the output of a job"
                )
            files.touch(self.spark, marker)
        return self.path(name)
