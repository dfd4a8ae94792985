"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet rather than cached, so losing an executor loses none of them, and Spark
knows their true size when it chooses how to join them.
"""

import itertools
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salescast.sources import files


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salescast-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique temporary directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self.path = f"{shared_folder(spark)}/salescast-{uuid.uuid4().hex}"
        self._table_numbers = itertools.count()
        self._file_system, self._location = files.resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def hold(
        self, rows: DataFrame, partition_by: str | None = None, **options: int
    ) -> DataFrame:
        """Materialize the rows as Parquet and return a DataFrame that reads them back."""
        table_path = f"{self.path}/table-{next(self._table_numbers)}"
        rows.write.options(**options).parquet(table_path, partitionBy=partition_by)
        return rows.sparkSession.read.schema(rows.schema).parquet(table_path)

    def remove(self) -> None:
        """Delete the directory immediately, invalidating any DataFrames that read from it."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage."""
    return Scratch(rows.sparkSession).hold(rows)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan to avoid starting Python workers."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)
