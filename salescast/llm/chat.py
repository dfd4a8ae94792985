"""Build chat training examples from dialogues with any number of speakers by rotating roles.

Each participant gets an example in which they are the assistant and the others are named users, so
each participant's turns contribute to the loss exactly once. The format is ChatML::

    <|im_start|>user name=ana
    Hello.<|im_end|>
    <|im_start|>assistant
    Hello, Ana.<|im_end|>
"""

import re
from collections.abc import Callable
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.rows import with_fields
from salescast.llm.texts import as_strings, as_struct
from salescast.llm.vocabularies import BytePairs
from salescast.operators.joins import join_lookup
from salescast.operators.ordering import with_row_index
from salescast.sources.workspace import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Matches the markup around a turn's content: the start and end markers and the role header line.
_CHAT_MARKER_PATTERN = re.compile(
    f"({re.escape(START)}|{re.escape(END)})((?<={re.escape(START)}).*\n)?"
)


def _escape_markers(text: Column) -> Column:
    """Escape ChatML marker prefixes so that message content cannot open or close a turn."""
    return F.replace(F.make_valid_utf8(text), F.lit("<|im_"), F.lit("< |im_"))


def _build_turns(conversations: DataFrame, speaker_column: str) -> DataFrame:
    """Map each row to a ``dialogue`` key and a ``turn`` struct that sorts in conversation order."""
    name = F.trim(
        F.regexp_replace(
            _escape_markers(F.col(speaker_column).cast("string")), r"\s+", " "
        )
    )
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("number"),
        F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        _escape_markers(F.coalesce("text", F.lit(""))).alias("content"),
    )
    return conversations.select(
        F.struct("conv_id").alias("dialogue"), turn.alias("turn")
    )


def _chunk_dialogues(turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect ``turns`` per dialogue and ``part``. Only dialogues over the limit need ranking."""
    turn_counts = turns.groupBy("dialogue").count()
    oversized = materialize(turn_counts.filter(F.col("count") > max_turns))
    ranked, _ = with_row_index(
        turns.join(oversized, "dialogue", "semi").distinct(),
        ["dialogue", "turn"],
        "position",
    )
    offsets = ranked.groupBy("dialogue").agg(F.min("position").alias("first"))
    part = F.floor((F.col("position") - F.col("first")) / max_turns).alias("part")
    chunked = join_lookup(ranked, offsets, ["dialogue"]).select(
        "dialogue", "turn", part
    )
    unchunked = turns.join(oversized, "dialogue", "anti").withColumn("part", F.lit(0))
    sorted_turns = F.sort_array(F.collect_set("turn")).alias("turns")
    return chunked.unionByName(unchunked).groupBy("dialogue", "part").agg(sorted_turns)


def _build_message(turn: Column) -> Column:
    speaker = turn["speaker"]
    non_user_role = F.when(speaker == SYSTEM, SYSTEM).when(
        speaker == F.col("assistant"), "assistant"
    )
    return F.struct(
        non_user_role.otherwise("user").alias("role"),
        F.when(non_user_role.isNull(), speaker).alias("name"),
        turn["content"].alias("content"),
    )


def _render_message(message: Column) -> Column:
    header = F.concat_ws(" name=", message["role"], message["name"])
    return F.concat(
        F.lit(START), header, F.lit("\n"), message["content"], F.lit(END + "\n")
    )


def _loss_spans(messages_column: str) -> Column:
    """Return the spans of rendered text that cover assistant content and its end markers."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        end = acc["at"] + F.length(_render_message(message)) - 1
        start = end - F.length(message["content"]) - len(END)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == "assistant", appended).otherwise(acc["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(messages_column, initial_state, accumulate_spans)["spans"]


def rotate_perspectives(
    conversations: DataFrame, speaker_column: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render each dialogue (``conv_id``, ``turn``, speaker, ``text``) once per participant.

    Returns ``conv_id``, ``part``, ``assistant`` (the speaker assigned that role), ``messages``,
    ``text`` and ``loss_spans`` (code point offsets, end exclusive). Dialogues longer than
    ``max_turns`` are split into consecutive parts without dropping turns, and each part is rendered
    once per participant who speaks in it.

    The ``system`` speaker keeps its role and is not a participant, so a part with only system turns
    produces no rows. Null or blank speakers become ``unknown``, null text is treated as empty, and
    rows with a null id form a single dialogue. Null turn numbers sort last, ties are broken by
    speaker and text, and duplicate rows are removed. Other columns are ignored. Empty input
    produces an empty result.
    """
    speakers = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    return (
        _chunk_dialogues(_build_turns(conversations, speaker_column), max_turns)
        .withColumn("assistant", F.explode(speakers))
        .withColumn("messages", F.transform("turns", _build_message))
        .select(
            "dialogue.conv_id",
            "part",
            "assistant",
            "messages",
            F.array_join(F.transform("messages", _render_message), "").alias("text"),
            _loss_spans("messages").alias("loss_spans"),
        )
    )


def _encode_piece(tokenizer: BytePairs, piece: str) -> np.ndarray:
    if piece in (START, END):
        return np.array([tokenizer.size + (piece == END)], np.int32)
    return np.array(tokenizer.encode(piece), np.int32)


def _encode(
    tokenize: Callable[[str], np.ndarray], text: str, spans: list[dict] | None
) -> tuple[np.ndarray, np.ndarray]:
    boundaries = [
        0,
        *(span[key] for span in spans or () for key in ("start", "end")),
        len(text),
    ]
    id_chunks, loss_flags = [tokenize("")], [False]
    for index, (start, end) in enumerate(pairwise(boundaries)):
        id_chunks += map(
            tokenize, filter(None, _CHAT_MARKER_PATTERN.split(text[start:end]))
        )
        loss_flags += [index % 2 == 1] * (len(id_chunks) - len(loss_flags))
    return np.concatenate(id_chunks), np.repeat(loss_flags, list(map(len, id_chunks)))


def with_token_masks(examples: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` of the same length to rendered examples.

    Tokens never cross a loss span boundary. A turn's content is encoded separately from its markup,
    so its ids are the same in every perspective and are cached within each batch. The start and end
    markers use the first two ids after the vocabulary. Null text produces no ids, and null spans
    exclude every token from the loss.
    """

    def encode_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        tokenize = cache(partial(_encode_piece, tokenizer))
        rows = zip(as_strings(texts), spans.to_pylist())
        ids, masks = zip(*(_encode(tokenize, *row) for row in rows))
        return as_struct(input_ids=ids, loss_mask=masks)

    encode_udf = F.arrow_udf(
        encode_batch, "input_ids array<int>, loss_mask array<boolean>"
    )
    return with_fields(examples, encode_udf.asNondeterministic()("text", "loss_spans"))
