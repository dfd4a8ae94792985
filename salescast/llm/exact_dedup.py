"""Exact deduplication with an extendible hash index, using only built-in Spark expressions.

Each text is keyed by its 64-bit hash. The directory maps a key's leading bits to a bucket (a key
range); it starts with one slot and doubles while any bucket exceeds capacity. Each bucket is
processed by a single task, which resolves hash collisions by chaining and byte comparison, so
distinct texts are never merged. A hot key too large for a bucket, such as a text with millions of
copies, is salted across overflow pages. Merging those pages compares only one text per chain link.

Texts are shuffled once. The directory and entries are stored as Parquet in a shared folder.
"""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.rows import select_rows_by_key, row_key
from salescast.sources.folders import Outputs
from salescast.sources.workspace import Scratch

_BUCKETS_PER_PARTITION = 4
_PAGES_PER_BUCKET = 4

# The directory and hot keys are broadcast; this limits both to a few million small rows.
MAX_BUCKETS = 1 << 20

# Extra directory doublings allowed beyond the depth needed for uniformly distributed keys.
_EXTRA_DEPTH = 2

# Per-entry overhead added to the text size, so that empty texts also count toward bucket load.
_ENTRY_BYTES = 64


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def _leading_bits(depth: Column) -> Column:
    """Return the top ``depth`` bits of ``key``, using two shifts as a shift by 64 is a no-op."""
    return F.call_function("shiftright", F.shiftrightunsigned("key", 1), 63 - depth)


def _grow_directory(
    key_loads: DataFrame, capacity: int, max_depth: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the hash directory (``slot``, ``local_depth``, ``bucket``) and its global depth."""
    leaf_loads = key_loads.groupBy(_leading_bits(F.lit(max_depth))).agg(
        F.min("key").alias("key"), F.sum("load").alias("load")
    )
    overfull_slots = scratch.hold(
        leaf_loads.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth - 1)))
        )
        .groupBy("depth", _leading_bits(F.col("depth")).alias("slot"))
        .agg(F.sum("load").alias("load"))
        .filter(F.col("load") > capacity)
    )
    depth = overfull_slots.agg(F.max("depth") + 1).first()[0] or 0

    directory = (
        key_loads.sparkSession.range(1).toDF("slot").withColumn("local_depth", F.lit(0))
    )
    for level in range(depth):
        splits = overfull_slots.filter(F.col("depth") == level)
        directory = directory.join(splits, "slot", "left").select(
            F.explode(F.array(F.col("slot") * 2, F.col("slot") * 2 + 1)).alias("slot"),
            F.coalesce(F.col("depth") + 1, "local_depth").alias("local_depth"),
        )
    slots_per_bucket = F.pow(2, depth - F.col("local_depth")).cast("bigint")
    return (
        directory.withColumn(
            "bucket", F.col("slot") - F.col("slot") % slots_per_bucket
        ),
        depth,
    )


def _deduplicate_pages(bucketed: DataFrame) -> DataFrame:
    """Sort each page by key and content, and mark one row to keep per group of identical texts."""
    key_window = Window.partitionBy("key", "bucket", "page").orderBy("content")
    text_window = Window.partitionBy("key", "bucket", "page", "content").orderBy(
        F.desc("row_key")
    )
    group_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.repartition("bucket", "page")
        .withColumn("kept", F.row_number().over(text_window) == 1)
        .withColumn("keep_id", F.max("row_key.doc_id").over(group_window))
        .withColumn("group_size", F.count("*").over(group_window))
        .withColumn("link", F.dense_rank().over(key_window))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn(
            "content",
            F.when(F.col("kept") & F.col("page").isNotNull(), F.col("content")),
        )
    )


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Merge duplicate groups that span multiple overflow pages of the same key."""
    overflow = entries.filter(F.col("page").isNotNull())
    text_window = Window.partitionBy("key", "content")
    groups = overflow.filter("kept").select(
        "key",
        "page",
        "link",
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
        (
            F.row_number().over(text_window.orderBy(F.desc("row_key"), "page")) == 1
        ).alias("leads"),
    )
    merged = overflow.drop("keep_id", "group_size").join(
        groups, ["key", "page", "link"]
    )
    resolved = merged.withColumn("kept", F.col("kept") & F.col("leads")).drop("leads")
    return entries.filter(F.col("page").isNull()).unionByName(resolved)


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    num_buckets: int | None = None,
    key_bits: int = 64,
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    of the lowercased text, and ``row_key``. Exactly one row per group is kept, the one with the
    largest id, even if that row is duplicated. Null text is treated as empty and a null id sorts
    lowest. Other columns are ignored, and empty input returns an empty result.

    The index is written to ``index_dir``, or to scratch space by default. Bucket capacity is the
    total size in bytes divided by ``num_buckets``, which defaults to four per shuffle partition.
    Neither ``num_buckets`` nor ``key_bits`` (the hash key width) affects the result.
    """
    spark = docs.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        num_buckets or _BUCKETS_PER_PARTITION * num_partitions, MAX_BUCKETS
    )
    index = Outputs(spark, index_dir)
    texts = docs.select(
        row_key().alias("row_key"), ascii_lower(F.col("text")).alias("content")
    )
    keyed = texts.withColumn("key", F.shiftleft(F.xxhash64("content"), 64 - key_bits))

    with Scratch(spark) as scratch:
        load = F.sum(F.octet_length("content") + _ENTRY_BYTES).alias("load")
        key_loads = scratch.hold(keyed.groupBy("key").agg(load))
        capacity = math.ceil(
            (key_loads.agg(F.sum("load")).first()[0] or 1) / num_buckets
        )
        key_pages = key_loads.withColumn(
            "pages", F.ceil(F.col("load") * _PAGES_PER_BUCKET / capacity)
        )
        is_hot_key = F.col("pages") > 1
        max_depth = (num_buckets - 1).bit_length() + _EXTRA_DEPTH
        directory, depth = _grow_directory(
            key_pages.filter(~is_hot_key), capacity, max_depth, scratch
        )

        # Use left joins: for inner joins, Spark would recompute the lowercasing to filter null keys.
        bucketed = (
            keyed.withColumn("slot", _leading_bits(F.lit(depth)))
            .join(F.broadcast(index.write("directory", directory)), "slot", "left")
            .join(F.broadcast(key_pages.filter(is_hot_key)), "key", "left")
            .withColumn(
                "page", F.pmod(F.xxhash64("row_key", F.spark_partition_id()), "pages")
            )
            .select("bucket", "page", "key", "row_key", "content")
        )
        entries = index.write("entries", _deduplicate_pages(bucketed))
    return _merge_overflow_pages(entries).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "text_sha256", "row_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all original columns."""
    return select_rows_by_key(docs, find_exact_duplicates(docs).filter("kept"))
