"""Queries that run each operator with its standard settings on a full table in an input directory.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding, label)
and ``conversations`` (conv_id, turn, role, text), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.chat import rotate_perspectives, with_token_masks
from salescast.llm.embedding_dedup import near_duplicate_vectors
from salescast.llm.exact_dedup import find_exact_duplicates
from salescast.llm.jaccard.join import find_near_duplicates
from salescast.llm.language import identify_language, learn_dictionaries
from salescast.llm.mixing import mix_sources, build_round_robin_schedule, word_count
from salescast.llm.pieces.coding import PieceCoder, encode_pieces
from salescast.llm.pii.detection import find_personal_data, fit_span_model
from salescast.llm.pii.patterns import PATTERN_KINDS
from salescast.llm.quality.scorer import QualityScorer
from salescast.llm.token_counts import length_histogram
from salescast.llm.vocabularies import BytePairs
from salescast.sources.workspace import materialize


def read_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def curriculum_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's words sampled and first position in a mix of 150% of the corpus."""
    size = word_count(F.col("text")).alias("size")
    sizes_df = materialize(
        read_table(spark, input_dir).select("doc_id", "source", size)
    )
    mix_df = mix_sources(
        sizes_df,
        build_round_robin_schedule(sizes_df),
        size=F.col("size"),
        keep_unused=True,
    )
    return mix_df.filter(F.zeroifnull("epoch") == 0).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
        F.col("position").alias("first_position"),
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    docs = read_table(spark, input_dir)
    pii_df = find_personal_data(docs.select("doc_id", "text"), fit_span_model(docs))
    pattern_spans = F.filter("pii_spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def token_length_histogram(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count documents per token length, and the tokens retained by truncating to that length."""
    return length_histogram(
        read_table(spark, input_dir), BytePairs.load(tokenizer_file)
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model trained on this corpus."""
    docs = read_table(spark, input_dir).select("doc_id", "text")
    return QualityScorer.fit(docs).score(docs).drop("text")


def chat_perspectives(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Build one training example per conversation and participant, with token masks."""
    examples = rotate_perspectives(read_table(spark, input_dir, "conversations"))
    return with_token_masks(examples.drop("messages"), BytePairs.load(tokenizer_file))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the ids to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, input_dir)
    dictionaries = learn_dictionaries(docs.filter(~held_out))
    flagged_df = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(flagged_df, dictionaries).drop("text")


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings at cosine similarity >= 0.98."""
    return near_duplicate_vectors(read_table(spark, input_dir, "embeddings"))


def sentence_pieces(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to its text."""
    docs = read_table(spark, input_dir).select("doc_id", "text")
    return encode_pieces(docs, PieceCoder.load(tokenizer_file), verify=True).drop(
        "text"
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from it."""
    return find_exact_duplicates(read_table(spark, input_dir)).drop("row_key")


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, input_dir)).drop("row_key")
