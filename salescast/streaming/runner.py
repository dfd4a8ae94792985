"""Streaming sources, sinks and triggers, with exactly-once writes across restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salescast.plans.rules import Rules
from salescast.sources import files
from salescast.sources.folders import Inputs, Outputs
from salescast.sources.landing import LandingTable
from salescast.sources.schemas import Schema
from salescast.sources.tables import KeyedTable


class StreamRunner:
    """Runs streaming queries with an available-now trigger or at an interval such as "1 minute"."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        every: str | None,
        rules: Rules,
    ):
        self.spark, self.every = spark, every
        self.inputs = Inputs(spark, input_dir)
        self.outputs = Outputs(spark, output_dir)
        self._landings: list[LandingTable] = []
        self._hold_to(rules)

    def _hold_to(self, rules: Rules) -> None:
        """Record the first run's rules and reject different ones, so no table mixes rule sets."""
        rules_dir = self.outputs.path("stream_rules")
        saved_names = [
            path.rpartition("/")[2] for path in files.find(self.spark, rules_dir, "*")
        ]
        if not saved_names:
            files.touch(self.spark, f"{rules_dir}/{rules.name}")
        elif rules.name not in saved_names:
            raise ValueError(
                f"The streams in {self.outputs.folder} began with the rules {saved_names[0]}. "
                f"Use a new output folder for {rules.name}."
            )

    def arriving(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        self._landings.append(LandingTable(self.inputs, table, self.outputs))
        return self._landings[-1].stream(keeps_running=bool(self.every))

    def table(self, name: str, schema: Schema, keys: Sequence[str]) -> KeyedTable:
        """Return a keyed table in the output directory for a stream to update."""
        return KeyedTable(self.spark, self.outputs.path(name), schema, keys)

    def append(self, **streams: DataFrame) -> list[DataFrame]:
        """Append each stream to the Parquet table of the same name and return those tables."""
        paths = {name: self.outputs.path(name) for name in streams}
        writers = {name: self._writer(name, df) for name, df in streams.items()}
        self._run(
            [
                writers[name].format("parquet").option("path", paths[name])
                for name in streams
            ]
        )
        return [
            self.spark.read.schema(streams[name].schema).parquet(paths[name])
            for name in paths
        ]

    def update(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``batch_fn`` with each micro-batch's new or updated rows and target table version.

        A replayed batch gets the same version. Version 0 is reserved for the initial state.
        """
        writer = self._writer(name, df).outputMode("update")
        self._run(
            [
                writer.foreachBatch(
                    lambda batch_df, batch_id: batch_fn(batch_df, batch_id + 1)
                )
            ]
        )

    def maintain(
        self, name: str, aggregate_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate after each batch; return the table."""
        table = self.table(name, dict(aggregate_df.dtypes), keys)

        def upsert_batch(batch_df: DataFrame, version: int) -> None:
            if version > table.version():
                table.upsert(batch_df, version)
            else:
                # Spark commits aggregation state only if the replayed batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

        self.update(name, aggregate_df, upsert_batch)
        return table.read()

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        checkpoint_dir = self.outputs.path(f"checkpoints/{name}")
        return df.writeStream.option("checkpointLocation", checkpoint_dir)

    def _run(self, writers: Sequence[DataStreamWriter]) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        active_queries = []
        try:
            active_queries.extend(
                writer.trigger(**trigger).start() for writer in writers
            )
            # Poll the queries round-robin so that a failure in one stops the others.
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        if self.every:
            for landing_table in self._landings:
                landing_table.note_files()
