"""Train a PII model for a corpus, and detect or redact PII in its documents."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.pii.crf import SemiMarkovModel, train
from salescast.llm.pii.examples import generate_synthetic_examples
from salescast.llm.pii.patterns import KINDS, Span, find_pattern_spans
from salescast.llm.pii.segments import ANCHOR
from salescast.llm.rows import presample_filter, lot, sample_texts, with_fields
from salescast.llm.texts import as_strings, as_struct, map_text_slices

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)


def fit_span_model(
    docs: DataFrame,
    annotated: DataFrame | None = None,
    examples: int = 6000,
    background_texts: int = 500,
    background_chars: int = 400,
) -> SemiMarkovModel:
    """Train a PII span model on synthetic data and optional annotated data.

    ``examples`` is the number of synthetic examples. Their context words come from the first
    ``background_chars`` characters of up to ``background_texts`` sampled documents. If given,
    ``annotated`` contributes up to ``examples`` more rows: short texts whose ``pii_spans`` lists
    every entity's ``kind``, ``start`` and ``end``. An empty corpus still produces a model.
    """
    prefixes_df = sample_texts(docs, background_texts).select(
        F.left("text", F.lit(background_chars))
    )
    training_data = generate_synthetic_examples(
        sorted(text for (text,) in prefixes_df.collect()), examples
    )
    if annotated is not None:
        non_null_df = annotated.select("text", "pii_spans").dropna()
        sampled_df = non_null_df.filter(presample_filter(examples, non_null_df.count()))
        for text, spans in (
            sampled_df.orderBy(lot("text"), "pii_spans").limit(examples).collect()
        ):
            training_data.append(
                (text, [Span(span.kind, span.start, span.end) for span in spans])
            )
    return train(training_data)


def _merge_spans(
    text: str, model_spans: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    """Return regex spans plus any model spans they don't fully cover, sorted by kind and start."""
    pattern_spans = find_pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        covered[start:end] = True
    extra_spans = [
        span for span in model_spans if not covered[span.start : span.end].all()
    ]
    merged = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in extra_spans
    ]
    return sorted(merged, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _redact_text(text: str, finds: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(finds, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect(model: SemiMarkovModel, redact: bool, texts: pa.Array) -> pa.Array:
    candidate_idx = pc.indices_nonzero(pc.match_substring_regex(texts, ANCHOR))
    candidates = as_strings(texts.take(candidate_idx))
    spans_by_text: list[list] = [[]] * len(texts)
    for i, text, model_spans in zip(
        candidate_idx.to_pylist(), candidates, model.find(candidates)
    ):
        spans_by_text[i] = _merge_spans(text, model_spans)
    extra_fields = (
        {"redacted": list(map(_redact_text, as_strings(texts), spans_by_text))}
        if redact
        else {}
    )
    return as_struct(
        pii_spans=pa.array(spans_by_text, pa.list_(_SPAN_TYPE)), **extra_fields
    )


def find_personal_data(
    docs: DataFrame, model: SemiMarkovModel, redact: bool = False
) -> DataFrame:
    """Add ``pii_spans`` with each detected span's ``kind``, ``start``, ``end`` and ``by_pattern``.

    The full text is scanned. Offsets are in code points with an exclusive end, and spans are sorted
    by kind, then start. If ``redact`` is set, also add ``redacted``, which replaces each span with
    a tag such as ``[EMAIL]``. Overlapping spans use the tag of the earliest span, with ties going
    to the longest.

    Null text is treated as empty and has no spans. Rows are processed independently, so duplicate
    rows get identical results and empty input produces an empty DataFrame.
    """
    schema = _SPANS_SCHEMA + (", redacted string" if redact else "")
    return with_fields(docs, map_text_slices(partial(_detect, model, redact), schema))
