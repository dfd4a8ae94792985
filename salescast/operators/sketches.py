"""Data sketches for approximate queries without rescanning the sales."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.values import all_of
from salescast.months import MONTH
from salescast.operators.monthly import MONTHLY_KEY, SHOP_ITEM_KEY
from salescast.sources.folders import Outputs
from salescast.sources.workspace import create_local_df

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_LOG_REGISTERS = 14

# A split-block Bloom filter sets one bit in each 64-bit word of a key's block. At 16 bits per key,
# the false positive rate is about 0.1%.
_WORDS = [f"word_{i}" for i in range(8)]
_BITS_PER_KEY = 16


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Estimate quantiles per group (rank error 1 / ``accuracy``), with exact count, min and max."""
    grouped = df.dropna(subset=[value_col]).groupBy(*keys)
    stats = grouped.agg(
        F.count("*").alias("value_count"),
        F.min(value_col).alias("min_value"),
        F.percentile_approx(value_col, list(levels.values()), accuracy).alias(
            "estimates"
        ),
        F.max(value_col).alias("max_value"),
    )
    estimates = (F.col("estimates")[i].alias(name) for i, name in enumerate(levels))
    return stats.select(*keys, "value_count", "min_value", *estimates, "max_value")


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Return each month's row count and mergeable HLL sketches of items and shop-item pairs."""
    by_month = sales.dropna(subset=MONTHLY_KEY).groupBy(MONTH)
    return by_month.agg(
        F.count("*").alias("sale_rows"),
        F.hll_sketch_agg("item_id", _LOG_REGISTERS).alias("items"),
        F.hll_sketch_agg(F.xxhash64(*SHOP_ITEM_KEY), _LOG_REGISTERS).alias("pairs"),
    )


def estimate_cumulative_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct item and pair counts from the monthly sketches."""
    cumulative_window = Window.orderBy(MONTH)

    def estimate_to_date(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketch_col).over(cumulative_window)
        )

    return sketches.select(
        MONTH,
        "sale_rows",
        F.hll_sketch_estimate("items").alias("month_items"),
        F.hll_sketch_estimate("pairs").alias("month_pairs"),
        estimate_to_date("items").alias("items_to_date"),
        estimate_to_date("pairs").alias("pairs_to_date"),
    )


@dataclass(frozen=True)
class PairFilter:
    """A Bloom filter of shop-item pairs, stored as a table with one row per 512-bit block.

    It is built by an aggregation and probed by a join, so it scales with the number of pairs and
    never has to fit on a single machine.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, pairs: DataFrame) -> "PairFilter":
        """Build a filter from shop-item pairs, which may contain duplicates."""
        distinct_count = pairs.agg(
            F.approx_count_distinct(F.xxhash64(*SHOP_ITEM_KEY))
        ).first()[0]
        block_count = max(
            1, math.ceil(distinct_count * _BITS_PER_KEY / (64 * len(_WORDS)))
        )
        by_block = pairs.groupBy(_bloom_block_index(block_count).alias("block"))
        return cls(
            by_block.agg(
                *(F.bit_or(_bloom_bit_mask(word)).alias(word) for word in _WORDS)
            ),
            block_count,
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a membership flag, with rare false positives and no false negatives."""
        with_block = df.withColumn("block", _bloom_block_index(self.block_count))
        joined = with_block.join(self.blocks, "block", "left")
        keys_not_null = all_of(F.col(key).isNotNull() for key in SHOP_ITEM_KEY)
        bits_set = all_of(
            F.col(word).bitwiseAND(_bloom_bit_mask(word)) != 0 for word in _WORDS
        )
        return joined.select(
            *df.columns, (keys_not_null & bits_set).eqNullSafe(True).alias(flag_col)
        )

    def save(self, path: str) -> None:
        """Write the filter to a directory."""
        spark = self.blocks.sparkSession
        outputs = Outputs(spark, path)
        outputs.write("blocks", self.blocks)
        outputs.write(
            "size", create_local_df(spark, [[self.block_count]], "block_count bigint")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PairFilter":
        """Load a filter written by ``save``."""
        metadata = spark.read.parquet(f"{path}/size").first()
        return cls(spark.read.parquet(f"{path}/blocks"), metadata.block_count)


def _bloom_block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64(*SHOP_ITEM_KEY), F.lit(block_count))


def _bloom_bit_mask(word: str) -> Column:
    """Return the word's single-bit mask, using six bits of a second hash as the bit position."""
    position = F.shiftright(
        F.xxhash64(*SHOP_ITEM_KEY, F.lit(1)), 6 * _WORDS.index(word)
    ).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
