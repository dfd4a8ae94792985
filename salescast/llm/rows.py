"""Helpers to add columns, select rows and sample tables whose ids may be duplicated or null."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.sources.workspace import materialize

# Number of candidates to rank, as a multiple of the requested sample size.
_OVERSAMPLING_FACTOR = 3


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = _temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.fieldNames()
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def with_stored_order(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index that follows the write order of a Parquet table.

    Spark reads the largest files first, so a sorted table loses its order on read. Restoring it
    needs only a row count per file. Rows not read directly from Parquet get null, and an existing
    column of the same name is replaced.
    """
    file_col = _temp_column_name()
    row_col = _temp_column_name()
    offset_col = _temp_column_name()
    try:
        metadata = df.metadataColumn("_metadata")
        meta_df = df.withColumns(
            {file_col: metadata["file_path"], row_col: metadata["row_index"]}
        )
    except AnalysisException:
        return df.withColumn(name, F.lit(None).cast("bigint"))

    # Part numbers are only padded to five digits, so longer file names must sort later.
    window = Window.orderBy(F.length(file_col), file_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_offset = F.zeroifnull(F.sum("count").over(window)).alias(offset_col)
    offsets_df = materialize(
        meta_df.groupBy(file_col).count().select(file_col, file_offset)
    )
    indexed_df = meta_df.join(offsets_df, file_col, "left").withColumn(
        name, F.col(offset_col) + F.col(row_col)
    )
    return indexed_df.drop(file_col, row_col, offset_col)


def row_key() -> Column:
    """Build a composite key that handles duplicate ids. As a struct, it also joins on null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` in ``keys_df``.

    Duplicate rows are dropped before the shuffle. The window and the join share that shuffle
    only if both keys have exactly the same type, including field nullability.
    """
    key = _temp_column_name()
    rank = _temp_column_name()
    keyed_df = docs.withColumn(key, row_key().cast(keys_df.schema["row_key"].dataType))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    deduped_df = keyed_df.withColumn(rank, row_number).filter(F.col(rank) == 1)
    return deduped_df.join(
        keys_df.select(F.col("row_key").alias(key)), key, "semi"
    ).drop(key, rank)


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is reproducible across runs."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def presample_filter(sample_size: int, total: Column | int) -> Column:
    """Downsample ``total`` distinct texts to a few times ``sample_size`` to limit ranking cost."""
    return lot("text") * total < _OVERSAMPLING_FACTOR * sample_size


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` distinct, non-empty texts with the lowest hashes, or all if fewer exist.

    One scan is enough unless most rows are duplicates or empty. In that case the sampled count
    gives an estimate of the number of distinct texts, and the next scan samples at a higher rate.
    """
    texts = docs.select("text").filter(F.col("text") != "")
    total = docs.count()
    while True:
        candidates_df = texts.filter(presample_filter(size, total)).distinct()
        sample_df = materialize(candidates_df.orderBy(lot("text")).limit(size))
        if (
            total <= _OVERSAMPLING_FACTOR * size
            or (n_sampled := sample_df.count()) == size
        ):
            return sample_df
        total = total * (n_sampled + 1) // (_OVERSAMPLING_FACTOR * size)
