"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import hashlib
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescast.llm.pii.crf import SemiMarkovModel
from salescast.llm.pii.detection import find_personal_data, fit_span_model
from salescast.llm.pii.examples import generate_synthetic_examples
from salescast.llm.pii.patterns import KINDS, PATTERN_KINDS, find_pattern_spans
from salescast.llm.pii.segments import Segments, extract_passages
from salescast.llm.queries import personal_data, read_table
from salescast.sources.workspace import create_local_df
from tests.llm.support import documents, documents_from_texts, stored
from tests.support import to_sorted_tuples

OUTSIDE_LABEL = len(KINDS)
FRAGMENTS = [*"a@.+- (é07", "300", "1.2.", "b.c", "4111111111111111", "+1555"]


@pytest.fixture(scope="module")
def model(spark, small):
    return fit_span_model(read_table(spark, small))


def reference_spans(text):
    def extract_digits(candidate):
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card(candidate):
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(extract_digits(candidate)[::-1])
        )
        luhn_checksum = sum(sum(divmod(n, 10)) for n in weighted)
        return 16 <= len(extract_digits(candidate)) <= 19 and luhn_checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def enumerate_segmentations(scores, start=0):
    """Yield each segmentation from token ``start`` as a list of (last token, length - 1, label)."""
    if start == len(scores):
        yield []
    for last in range(start, len(scores)):
        for label in np.flatnonzero(scores[last, last - start] > -1e8):
            for rest in enumerate_segmentations(scores, last + 1):
                yield [(last, last - start, label), *rest]


@pytest.mark.parametrize("seed", range(3))
def test_crf_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = SemiMarkovModel.untrained()
    model.weights[:] = rng.normal(0, 0.3, model.weights.shape)
    model.transitions[:] = rng.normal(0, 1, model.transitions.shape)
    segments = Segments([*extract_passages("a 1 b 2 c"), *extract_passages("7 d")])
    scores = model.segment_scores(segments, np.arange(6))[0]

    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(model.transitions)
    best_spans = set()
    for passage_idx, passage_scores in enumerate(scores):
        paths = list(enumerate_segmentations(passage_scores))
        transitions = [
            list(pairwise([OUTSIDE_LABEL, *(label for *_, label in path)]))
            for path in paths
        ]
        path_scores = np.array(
            [sum(passage_scores[segment] for segment in path) for path in paths]
        )
        path_scores += [
            sum(model.transitions[transition] for transition in path)
            for path in transitions
        ]
        for path, path_transitions, prob in zip(
            paths, transitions, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            np.add.at(marginals[passage_idx], tuple(np.transpose(path)), prob)
            np.add.at(transition_counts, tuple(np.transpose(path_transitions)), prob)
        entities = (
            segment
            for segment in paths[path_scores.argmax()]
            if segment[2] != OUTSIDE_LABEL
        )
        best_spans |= {
            (passage_idx, (KINDS[k], 2 * (last - n), 2 * last + 1))
            for last, n, k in entities
        }

    for actual, expected in zip(
        model.expectations(scores), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert set(model.best_spans(segments)) == best_spans


def test_detects_held_out_entities_with_exact_boundaries_and_types(model, medium):
    texts, annotations = zip(
        *generate_synthetic_examples(
            stored(medium)["text"].to_pylist()[-50:], 500, seed=99
        )
    )
    predicted = {
        (i, span) for i, spans in enumerate(model.find(texts)) for span in spans
    }
    expected = {(i, span) for i, spans in enumerate(annotations) for span in spans}
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


def test_model_redacts_pii_missed_by_patterns_without_false_positives(spark, model):
    non_pii_text = "Version 2.0 came out on 2021-03-04 and cost $19.99, see order 4111111111111112."
    cases = {
        "ask Dr. Mira Holt or call (614) 555-0142 now": "ask [PERSON] or call [PHONE] now",
        "write to mira [at] example [dot] org soon": "write to [EMAIL] soon",
        "they moved to 12 Mill Lane last year": "they moved to [ADDRESS] last year",
        "from 10.0.0.17 4111111111111111 was used": "from [IP] [CARD] was used",
        "🙂 mail josé.ruiz@example.org.": "🙂 mail [EMAIL].",
        non_pii_text: non_pii_text,
    }
    redacted_df = find_personal_data(
        documents_from_texts(spark, cases), model, redact=True
    )
    assert dict(to_sorted_tuples(redacted_df.select("text", "redacted"))) == cases


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [
        None,
        "",
        "x" * 500_000 + " a@b.org",
        "9" * 20_000 + ".1.1.1",
        "5 apples, " * 4000,
    ]
    docs = documents_from_texts(spark, texts).withColumn("pii_spans", F.lit("own"))
    rows = find_personal_data(docs.union(docs), model).orderBy("doc_id").collect()
    assert rows[::2] == rows[1::2]
    pattern_spans = [
        [span[:3] for span in row.pii_spans if span.by_pattern] for row in rows[::2]
    ]
    assert pattern_spans == [[], [], [("email", 500_001, 500_008)], [], []]
    assert rows[0].pii_spans == rows[-1].pii_spans == []
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_model_learns_new_format_from_annotations_with_empty_corpus(spark):
    rows = [(f"badge {i}/{i + 7}/x seen", [("ssn", 6, 15)]) for i in range(100, 200)]
    schema = "text string, pii_spans array<struct<kind: string, start: int, end: int>>"
    fitted_model = fit_span_model(
        documents(spark, []), create_local_df(spark, rows, schema), examples=400
    )
    assert fitted_model.find(["my badge 555/321/x is new"]) == [[("ssn", 9, 18)]]


def test_corpus_report_includes_all_pattern_matches_and_ignores_plain_prose(
    spark, medium
):
    texts = stored(medium).sort_by("doc_id")["text"].to_pylist()
    report = to_sorted_tuples(personal_data(spark, medium))
    for text, (_, *counts, digest, spans) in zip(texts, report, strict=True):
        expected_spans = ["{}:{}:{}".format(*span) for span in reference_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
        assert spans == "" or re.search(r"[0-9].*[0-9].*[0-9]|@", text)
