"""Corpus pipeline that converts raw documents to token ids in training order.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the ``documents`` schema. Empty input produces empty output at every
stage, and extra columns are passed through unchanged.

Usage: ``python corpus_pipeline.py build --input DIR --output DIR``.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.cli import run_command
from salescast.llm.exact_dedup import drop_exact_duplicates
from salescast.llm.jaccard.join import drop_near_duplicates
from salescast.llm.language import identify_language, learn_dictionaries
from salescast.llm.mixing import mix_sources, build_round_robin_schedule
from salescast.llm.pieces.coding import PieceCoder, encode_pieces
from salescast.llm.queries import read_table
from salescast.llm.rows import with_stored_order
from salescast.sources import files
from salescast.sources.folders import Outputs
from salescast.sources.workspace import Scratch

log = logging.getLogger("salescast.llm.pipeline")


def _wrap_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and nest the row in ``document`` so operators cannot overwrite it."""
    return docs.select(*input_cols, F.struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is uncertain, including null texts and texts with no letters.

    Dictionaries are learned from rows with a language label; if there are none, every document is
    dropped. Duplicate rows are kept or dropped together.
    """
    classified_df = identify_language(
        _wrap_documents(docs, "text"), learn_dictionaries(docs)
    )
    return classified_df.filter(~F.col("rejected")).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Blank texts are all kept."""
    return drop_near_duplicates(docs)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents by source weight and sort them in training order.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    wrapped_df = _wrap_documents(docs, "doc_id", "text", "source")
    return mix_sources(wrapped_df, build_round_robin_schedule(docs)).select(
        "document.*"
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``piece_ids``, ``n_pieces`` and ``round_trip``.

    Null text produces no ids. ``sequence_no`` is the row's position in the stored output of the
    mixing stage, so sorting by it gives the training order.
    """
    ordered_df = with_stored_order(docs, "sequence_no")
    return encode_pieces(ordered_df, PieceCoder.load(), verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_by_curriculum),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.hold(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def _input_checksum(spark: SparkSession, input_dir: str) -> str:
    """Return a checksum that changes when an input file is added, removed or modified."""
    files_df = files.listing(spark, f"{input_dir}/documents.parquet")
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return files_df.agg(F.lower(F.hex(F.bit_xor(file_hash)))).first()[0]


def build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages, checkpointing each result so that an interrupted run can resume.

    Results are written to ``run-CHECKSUM/STAGE`` in the output directory. The checksum covers the
    input files, so a changed corpus starts a new run. After changing a stage, use a new output
    directory.
    """
    docs = read_table(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    run_dir = f"run-{_input_checksum(spark, input_dir)}"
    for name, stage in STAGES:
        path = outputs.path(f"{run_dir}/{name}")
        if not files.exists(spark, f"{path}/_SUCCESS"):
            outputs.write(f"{run_dir}/{name}", stage(spark, docs, input_dir))
        docs = spark.read.parquet(path)
        log.info("%d rows in %s", docs.count(), path)
    return docs


if __name__ == "__main__":
    run_command(
        argparse.ArgumentParser(description=__doc__.splitlines()[0]), {"build": build}
    )
