"""Assign shingle sets to buckets so that every similar pair shares at least one bucket.

A single corpus-wide R-tree would have to be probed by every set, and hashed counts make its upper
bounding boxes too wide to prune anything. Sets are therefore partitioned first by prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006; Xiao, Wang, Lin and Yu, 2008), which has no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.tiles import membership_fingerprint
from salescast.operators.joins import join_lookup
from salescast.sources.workspace import Scratch


def meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check ``numerator / denominator >= threshold`` using exact integer arithmetic."""
    return (
        numerator.cast("bigint") * threshold.denominator
        >= denominator * threshold.numerator
    )


def filter_candidate_sets(
    classes: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune distinct sets whose overlap with all other sets combined cannot reach the threshold.

    Witnesses are shingles sampled by hash value alone, so a witness listed by only one set is
    unique to that set. This prunes most of a corpus while shuffling a fraction of its shingles.
    """
    set_hash = F.xxhash64("fingerprint").alias("owner")
    unshared_counts = (
        profiles.select(set_hash, "witnesses")
        .select("owner", F.explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(F.col("owner") == F.col("last_owner"))
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    with_counts = classes.select("*", set_hash).join(unshared_counts, "owner", "left")
    # If two sets collide on the 64-bit hash, the count is unreliable and neither can be pruned.
    has_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    may_match = meets_threshold(
        F.col("size") - F.zeroifnull("unshared"), F.col("size"), threshold
    )
    return (
        with_counts.withColumn("open", has_collision | may_match)
        .filter("open")
        .select(*classes.columns)
    )


def _get_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest shared with a similar set.

    ``rest`` counts the set's shingles from the current one through the most frequent, which is an
    upper bound on the overlap of such a pair.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    return (
        join_lookup(postings, shared_shingles, ["shingle"], "inner")
        .withColumn("rest", F.row_number().over(frequency_window))
        .filter(meets_threshold(F.col("rest"), F.col("size"), threshold))
        .withColumnRenamed("shingle", "bucket")
    )


def build_bucket_entries(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and the leader flag ``leads`` for each bucket entry.

    Near-duplicates share runs of shingles, producing buckets with identical members; only the
    rarest shingle's bucket is kept. The leader is the member with the lowest fraction of even rarer
    shingles, which among edited copies is the one closest to the original.
    """
    prefixes = scratch.hold(_get_prefix_shingles(sets, threshold))
    bucket_stats = prefixes.groupBy("count", "bucket").agg(
        F.count("*").alias("entries"),
        membership_fingerprint().alias("members"),
        F.min("size").alias("smallest"),
        F.max_by("node", F.struct(F.col("rest") / F.col("size"), "node")).alias(
            "leader"
        ),
    )
    distinct_buckets = (
        bucket_stats.filter(F.col("entries") > 1)
        .groupBy("members")
        .agg(F.min(F.struct("count", "bucket", "smallest", "leader")).alias("rarest"))
        .select("rarest.bucket", "rarest.smallest", "rarest.leader")
    )
    min_union_size = F.col("size") + F.col("smallest") - F.col("rest")
    return scratch.hold(
        prefixes.join(distinct_buckets, "bucket")
        .filter(meets_threshold(F.col("rest"), min_union_size, threshold))
        .select(
            "bucket", "node", "size", (F.col("node") == F.col("leader")).alias("leads")
        )
    )
