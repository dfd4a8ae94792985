"""Join helpers that handle skewed keys.

Adaptive query execution broadcasts a side that is small at runtime and splits skewed partitions in
a shuffle join. Splitting requires both sides to come directly from a shuffle, which is not the case
for a table just aggregated by the join key. Use ``join_lookup`` for such a table or, if the other
side is as large as the sales table, ``materialize`` it first. Its size is then known before any
shuffle, so a small table can be broadcast without shuffling the sales at all.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import all_of


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to an aggregate with one row per key, preserving the column order of ``df``."""
    return equi_join(df, lookup_df.hint("rebalance"), join_keys, how, nulls_match)


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a hash join for a table with about one row per key, to avoid sorting the other side.

    Spark already broadcasts small tables. For larger ones, each task builds a hash table from its
    partition and streams the probe side, so memory use does not depend on the probe side's size.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df if size_bytes <= broadcast_threshold else df.hint("shuffle_hash")


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join with optional null-safe equality, preserving the column order of ``left_df``."""
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    condition = all_of(
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_match_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    flag_col: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a non-null flag indicating whether each row's join key exists in ``lookup_df``."""
    distinct_keys = (
        lookup_df.select(*join_keys).distinct().withColumn(flag_col, F.lit(True))
    )
    joined_df = join_lookup(df, distinct_keys, join_keys, nulls_match=nulls_match)
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())
