"""Incremental ingestion of input tables, as a file stream or as a series of batch loads.

A Parquet directory, flat or partitioned, is streamed in place. Any other table is first staged as
multiple Parquet files. A stream tracks files by path only, so files may be added or removed but
never modified; a changed file size or modification time raises an error on the next start.
"""

import math
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.sources import files
from salescast.sources.folders import TABLES, Inputs, Outputs
from salescast.sources.schemas import to_ddl
from salescast.sources.tables import AppendTable

# Process a backlog in about this many batches to limit the progress lost on interruption.
# More batches are used if a batch would otherwise exceed BATCH_BYTES.
BACKLOG_BATCHES = 3
BATCH_BYTES = 64 << 30

_PIECES = 4 * BACKLOG_BATCHES
_PARQUET_FILES = "*.parquet"

# By default, a file stream ignores files more than a week older than the newest it has seen.
_ANY_AGE = "36500d"

_FILES = {"path": "string", "length": "bigint", "modificationTime": "timestamp"}


class LandingTable:
    """A streaming source table, with a file manifest stored in the output directory."""

    def __init__(self, inputs: Inputs, table: str, outputs: Outputs):
        self._inputs = inputs
        self._table = table
        self._outputs = outputs
        self._source = inputs.locate(table)
        self._seen = AppendTable(inputs.spark, outputs.path(f"{table}_files"), _FILES)
        self._in_place = self._is_parquet_folder()

    def stream(self, keeps_running: bool = False) -> DataFrame:
        """Stream the table with its declared schema, picking up files added to its directory."""
        self.note_files()
        spark = self._inputs.spark
        schema = TABLES[self._table]
        path = self._source if self._in_place else self._pieces()
        target_bytes = math.ceil(files.size(spark, path) / BACKLOG_BATCHES)
        reader = spark.readStream.schema(to_ddl(schema)).options(
            maxBytesPerTrigger=(
                BATCH_BYTES if keeps_running else min(max(target_bytes, 1), BATCH_BYTES)
            ),
            maxFileAge=_ANY_AGE,
            recursiveFileLookup=True,
        )
        file_path = files.relative_path(spark, path)
        return reader.parquet(path).select(
            [
                _column_or_partition_value(name, dtype, file_path)
                for name, dtype in schema.items()
            ]
        )

    def note_files(self) -> None:
        """Add new files to the manifest. Raise if a tracked file or a staged source has changed."""
        files_df = files.listing(self._inputs.spark, self._source)
        manifest_df = self._seen.read()
        untracked_df = files_df.join(manifest_df, list(_FILES), "left_anti")
        if self._seen.versions():
            if untracked_df.isEmpty():
                return
            changed_file = (
                untracked_df.join(manifest_df, "path", "left_semi")
                if self._in_place
                else untracked_df
            ).first()
            if changed_file:
                raise ValueError(
                    f"{changed_file.path} has changed since the stream began. To add rows over time, "
                    "deliver them as new Parquet files in the table's folder."
                )
        self._seen.append(untracked_df)

    def _is_parquet_folder(self) -> bool:
        spark = self._inputs.spark
        declared_schema = TABLES[self._table]
        if not files.is_folder(spark, self._source):
            return False
        first_file = files.listing(spark, self._source, _PARQUET_FILES).first()
        if first_file is None:
            return files.listing(spark, self._source).isEmpty()
        file_schema = dict(
            spark.read.parquet(files.escape_glob(first_file.path)).dtypes
        )
        return all(
            (
                file_schema[name] == dtype
                if name in file_schema
                else f"/{name}=" in first_file.path
            )
            for name, dtype in declared_schema.items()
        )

    def _pieces(self) -> str:
        """Stage the table in the output directory, only once since streams track files by name."""
        name = f"{self._table}_pieces"
        if not files.exists(self._inputs.spark, self._outputs.path(f"{name}/_SUCCESS")):
            df = self._inputs.declared(self._table)
            self._outputs.write(
                name, df, maxRecordsPerFile=math.ceil(df.count() / _PIECES)
            )
        return self._outputs.path(name)


def _column_or_partition_value(name: str, kind: str, path: Column) -> Column:
    """Return a column, falling back to the partition value in the path, such as ``shop_id=7``."""
    partition_value = F.regexp_extract(path, rf"(?:^|/){re.escape(name)}=([^/]*)/", 1)
    return F.coalesce(name, F.try_url_decode(partition_value).try_cast(kind)).alias(
        name
    )


def split_into_batches(
    rows: DataFrame, num_batches: int = BACKLOG_BATCHES
) -> Iterator[DataFrame]:
    """Split rows into batches by hash to limit the progress lost on interruption."""
    return (
        rows.filter(F.pmod(F.xxhash64("*"), F.lit(num_batches)) == i)
        for i in range(num_batches)
    )
