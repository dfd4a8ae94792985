"""Versioned Parquet tables that remain readable after an interrupted write.

Each change is written to a new ``version=N`` directory and is committed only once Spark writes its
``_SUCCESS`` marker. Committed versions are immutable. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.operators.joins import equi_join
from salescast.sources import files
from salescast.sources.folders import Outputs
from salescast.sources.schemas import Schema, to_ddl
from salescast.sources.workspace import create_local_df


class AppendTable:
    """An append-only table that commits each batch atomically as a new version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = files.find(self.spark, self.path, "version=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def append(
        self, df: DataFrame, version: int | None = None, rebalance: bool = True
    ) -> None:
        """Append a batch, overwriting any partial output from an interrupted attempt."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        outputs = Outputs(df.sparkSession, self.path)
        outputs.write(
            f"version={version}", df.select(*self.schema), self.partition_by, rebalance
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed versions."""
        return self.read_versions(self.versions()).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        schema = {**self.schema, "version": "bigint"}
        if not versions:
            return create_local_df(self.spark, [], to_ddl(schema))
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/version={v}" for v in versions)).select(
            *schema
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot and a change log.

    An upsert writes only the changed rows. After ``compact_after`` upserts, a new snapshot is
    written to keep reads cheap; older directories are left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        partition_by: str | None = None,
        compact_after: int | None = 16,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        change_schema = {**schema, "deleted": "boolean"}
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema, partition_by)
        self._changes = AppendTable(
            spark, f"{path}/changes", change_schema, partition_by
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max([-1, *self._snapshots.versions(), *self._changes.versions()])

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest version."""
        return self._merged(as_of, lambda df: df)

    def fetch(
        self, lookup_df: DataFrame, as_of: int | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows whose key appears in ``lookup_df``, merging only their changes.

        ``by`` overrides the join keys. Their values must be the same in all versions of a row.
        """
        join_keys = list(by) or self.keys
        keys_df = lookup_df.select(*join_keys).distinct().hint("rebalance")
        return self._merged(
            as_of,
            lambda df: equi_join(df, keys_df, join_keys, "left_semi", nulls_match=True),
        )

    def _merged(
        self, as_of: int | None, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshot_versions, change_versions = self._parts(
            self.version() if as_of is None else as_of
        )
        snapshot_df = filter_fn(
            self._snapshots.read_versions(snapshot_versions).drop("version")
        )
        if not change_versions:
            return snapshot_df
        changes_df = filter_fn(self._changes.read_versions(change_versions))
        changed_keys_df = changes_df.select(*self.keys)
        unchanged_df = equi_join(
            snapshot_df, changed_keys_df, self.keys, "left_anti", nulls_match=True
        )
        if len(change_versions) > 1:
            version_window = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
            changes_df = changes_df.withColumn(
                "age", F.row_number().over(version_window)
            ).filter("age = 1")
        return unchanged_df.unionByName(
            changes_df.filter(~F.col("deleted")).select(*self.schema)
        )

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_if: Column | None = None
    ) -> None:
        """Upsert rows and delete those matching ``delete_if``. Keys in ``df`` must be unique.

        An already committed ``version`` is skipped, so replaying a micro-batch is idempotent.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        df = df.withColumn("deleted", F.lit(False) if delete_if is None else delete_if)
        if current_version < 0:
            self._snapshots.append(df.filter(~F.col("deleted")), version)
            return
        self._changes.append(df, version)
        if self.compact_after and len(self._parts(version)[1]) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge the change log into a new snapshot."""
        version = self.version()
        if self._parts(version)[1]:
            self._snapshots.append(self.read(version), version)

    def _parts(self, as_of: int) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and later change versions up to ``as_of``."""
        snapshot_versions = [v for v in self._snapshots.versions() if v <= as_of][-1:]
        base_version = snapshot_versions[0] if snapshot_versions else -1
        return snapshot_versions, [
            v for v in self._changes.versions() if base_version < v <= as_of
        ]
