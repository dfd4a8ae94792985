"""Pairwise comparison within buckets, using tiles of bounded size regardless of bucket skew.

A bucket's members are hash-partitioned into blocks, as is the subset that acts as probes. A tile
pairs a member block with a probe block, so each probe-member pair occurs in exactly one tile.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.joins import join_lookup
from salescast.sources.workspace import arrow_schema

Tile = dict[str, np.ndarray]

_TILE_KEYS = ["bucket", "member_block", "probe_block"]
_OUTPUT_ROWS = 10_000


def membership_fingerprint() -> Column:
    """Aggregate a bucket's nodes to a 128-bit hash, equal for buckets with the same members."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), "node")) for seed in range(2)))


def replicate_to_tiles(
    entries: DataFrame, entry_size: Column, block_size: int
) -> DataFrame:
    """Replicate each entry (``bucket``, ``node``, ``probes``) to every tile it belongs to.

    A block's total ``entry_size`` is about ``block_size``. ``is_member`` and ``is_probe`` give
    an entry's roles in the tile. Buckets with nothing to compare are dropped.
    """
    blocks_df = entries.groupBy("bucket").agg(
        F.count("*").alias("entries"),
        F.ceil(F.sum(entry_size) / block_size).alias("member_blocks"),
        F.ceil(F.sum(F.when(F.col("probes"), entry_size)) / block_size).alias(
            "probe_blocks"
        ),
    )
    active_df = blocks_df.filter(
        (F.col("entries") > 1) & F.col("probe_blocks").isNotNull()
    )
    member_block_id = F.pmod(F.xxhash64("node"), "member_blocks")
    probe_block_id = F.when(F.col("probes"), F.pmod(F.xxhash64("node"), "probe_blocks"))

    def tile_key(member_block: Column, probe_block: Column) -> Column:
        return F.struct(
            member_block.alias("member_block"), probe_block.alias("probe_block")
        )

    def block_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    member_tiles = F.transform(
        block_ids("probe_blocks"), lambda block: tile_key(member_block_id, block)
    )
    probe_tiles = F.transform(
        block_ids("member_blocks"), lambda block: tile_key(block, probe_block_id)
    )
    tiles = F.when(F.col("probes"), F.array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    tiled_df = join_lookup(entries, active_df, ["bucket"], "inner").select(
        "*", F.inline(tiles)
    )
    return tiled_df.select(
        *entries.columns,
        "member_block",
        "probe_block",
        (member_block_id == F.col("member_block")).alias("is_member"),
        probe_block_id.eqNullSafe(F.col("probe_block")).alias("is_probe"),
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    """Group sorted record batches into tiles. A tile may span several batches."""
    pending: Tile = {}
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending:
            columns = {
                name: np.concatenate([pending[name], columns[name]]) for name in columns
            }
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in _TILE_KEYS], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1)]
        for start, end in pairwise(starts):
            yield {name: values[start:end] for name, values in columns.items()}
        pending = {name: values[starts[-1] :] for name, values in columns.items()}
    if pending:
        yield pending


def map_tiles(
    tiled_df: DataFrame, compare: Callable[[Tile], Sequence[np.ndarray]], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile's columns. It must return columns matching ``schema``.

    Most tiles have two or three rows, too few to justify a grouped UDF's per-group transfer cost.
    """
    output_schema = arrow_schema(schema)

    def to_batch(results: list) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(parts) for parts in zip(*results)], schema=output_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for tile in _iter_tiles(batches):
            buffer.append(compare(tile))
            buffer_size += 1 + len(buffer[-1][0])
            if buffer_size >= _OUTPUT_ROWS:
                yield to_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_batch(buffer)

    return (
        tiled_df.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(process_partition, schema)
    )
