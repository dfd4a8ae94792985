"""Semi-Markov CRF that splits a passage into labelled segments and scores each as a unit.

A segment is either one non-entity token or an entity of up to ``MAX_TOKENS`` tokens. The score of
a labelling is the sum of its entity feature weights and label transition weights. The dynamic
programming routines process a batch of passages in lockstep, using arrays indexed by
(passage, last token, segment length - 1, label).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from salescast.llm.pii.patterns import KINDS, Span
from salescast.llm.pii.segments import (
    FEATURE_BITS,
    MAX_TOKENS,
    Passage,
    Segments,
    extract_passages,
)

_OUTSIDE = len(KINDS)
_NUM_LABELS = len(KINDS) + 1
_IMPOSSIBLE_SCORE = -1e9

# Characters per decoding batch, and tokens per segment-scoring block.
_BATCH_CHARACTERS = 100_000
_SCORING_BATCH_TOKENS = 8192

_TRAINING_BATCH_SIZE = 32
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class SemiMarkovModel:
    """CRF weights per hashed feature and entity type, plus label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls) -> "SemiMarkovModel":
        """Return a zero-initialised model, which scores all labellings equally."""
        return cls(
            np.zeros((1 << FEATURE_BITS, len(KINDS)), np.float32),
            np.zeros((_NUM_LABELS,) * 2),
        )

    def segment_scores(
        self, segments: Segments, steps: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return scores, a candidate mask and candidate features for segments ending at ``steps``.

        Positions past the end of a passage only allow the outside label, so every passage in a
        batch ends with that label.
        """
        last = segments.firsts[:, None] + np.minimum(steps, segments.lengths[:, None])
        last = last[:, :, None].repeat(MAX_TOKENS, axis=2)
        first = last - np.arange(MAX_TOKENS)
        is_candidate = segments.may_be_entity(first, last)
        features = segments.features(first[is_candidate], last[is_candidate])
        scores = np.full((*last.shape, _NUM_LABELS), _IMPOSSIBLE_SCORE)
        scores[is_candidate, :_OUTSIDE] = sum(
            self.weights.take(ids, axis=0) for ids in features
        )
        scores[:, :, 0, _OUTSIDE] = 0
        return scores, is_candidate, features

    def _opening(self, batch_size: int) -> np.ndarray:
        """Return the initial scores for entering each label 0, 1, ... tokens earlier."""
        entry_scores = np.full((batch_size, MAX_TOKENS, _NUM_LABELS), _IMPOSSIBLE_SCORE)
        entry_scores[:, 0] = self.transitions[_OUTSIDE]
        return entry_scores

    def best_spans(self, segments: Segments) -> Iterator[tuple[int, Span]]:
        """Run Viterbi decoding and yield (passage index, span) for each predicted entity."""
        batch_size = len(segments.lengths)
        num_steps = segments.lengths.max() + 1
        length_idx, prev_label = np.zeros(
            (2, batch_size, num_steps, _NUM_LABELS), np.int8
        )
        entry_scores = self._opening(batch_size)
        for block in np.array_split(
            np.arange(num_steps), -(-batch_size * num_steps // _SCORING_BATCH_TOKENS)
        ):
            for step, scores in zip(
                block, self.segment_scores(segments, block)[0].swapaxes(0, 1)
            ):
                end_scores = entry_scores + scores
                next_scores = end_scores.max(axis=1)[:, :, None] + self.transitions
                length_idx[:, step] = end_scores.argmax(axis=1)
                prev_label[:, step] = next_scores.argmax(axis=1)
                entry_scores = np.hstack(
                    [next_scores.max(axis=1)[:, None], entry_scores[:, :-1]]
                )

        for passage_idx, (offset, last) in enumerate(
            zip(segments.firsts, segments.lengths.tolist())
        ):
            label = _OUTSIDE
            while last >= 0:
                first = last - int(length_idx[passage_idx, last, label])
                if label != _OUTSIDE:
                    start = segments.start[offset + first]
                    end = segments.end[offset + last]
                    yield passage_idx, Span(KINDS[label], int(start), int(end))
                last = first - 1
                label = prev_label[passage_idx, first - 1, label]

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict entity spans for each full text, batching passages of similar length."""
        passages = [
            (i, passage)
            for i, text in enumerate(texts)
            for passage in extract_passages(text)
        ]
        passages.sort(key=lambda item: item[1][2] - item[1][1])
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        while passages:
            _, start, end = passages[-1][1]
            batch_size = max(_BATCH_CHARACTERS // (end - start), 1)
            text_indices, batch = zip(*passages[-batch_size:])
            del passages[-batch_size:]
            for passage_idx, span in self.best_spans(Segments(batch)):
                spans_by_text[text_indices[passage_idx]].append(span)
        return spans_by_text

    def expectations(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts using forward-backward.

        The forward pass sums over labellings and stores the softmax weights of each sum. The
        backward pass propagates probability mass back through those weights.
        """
        batch_size, num_steps = scores.shape[:2]
        entry_scores = self._opening(batch_size)
        segment_probs = np.empty_like(scores)
        transition_probs = np.empty((batch_size, num_steps, _NUM_LABELS, _NUM_LABELS))
        for step in range(num_steps):
            alpha, segment_probs[:, step] = _logsumexp_and_softmax(
                entry_scores + scores[:, step]
            )
            next_entry, transition_probs[:, step] = _logsumexp_and_softmax(
                alpha[:, :, None] + self.transitions
            )
            entry_scores = np.hstack([next_entry[:, None], entry_scores[:, :-1]])

        # Probability that a segment starts at each token, left-padded by MAX_TOKENS. From here on,
        # alpha is reused for the probability that a segment ends at the current token.
        start_probs = np.zeros((batch_size, MAX_TOKENS + num_steps, _NUM_LABELS))
        alpha = np.eye(_NUM_LABELS)[[_OUTSIDE] * batch_size]
        for step in reversed(range(num_steps)):
            transition_probs[:, step] *= start_probs[:, None, step + MAX_TOKENS]
            if step < num_steps - 1:
                alpha = transition_probs[:, step].sum(axis=2)
            segment_probs[:, step] *= alpha[:, None]
            start_probs[:, step : step + MAX_TOKENS] += segment_probs[:, step, ::-1]
        transition_counts = transition_probs.sum(axis=(0, 1))
        transition_counts[_OUTSIDE] += start_probs[:, MAX_TOKENS - 1].sum(axis=0)
        return segment_probs, transition_counts


def _logsumexp_and_softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of ``scores`` along axis 1."""
    max_score = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(np.maximum(scores - max_score, -60))
    total = exp_scores.sum(axis=1, keepdims=True)
    return (max_score + np.log(total))[:, 0], exp_scores / total


def _get_gold_segments(
    segments: Segments, passage_idx: int, spans: Sequence[Span], num_steps: int
) -> np.ndarray:
    """Return a passage's gold segments as rows of (last token, length - 1, label).

    Spans that are not candidates (too long or missing an anchor) are labelled as outside.
    """
    tokens = segments.firsts[passage_idx] + np.arange(segments.lengths[passage_idx])
    rows = {step: (step, 0, _OUTSIDE) for step in range(num_steps)}
    for kind, start, end in spans:
        covered = np.flatnonzero(
            (segments.end[tokens] > start) & (segments.start[tokens] < end)
        )
        is_unassigned = all(rows.get(step) == (step, 0, _OUTSIDE) for step in covered)
        if is_unassigned and 0 < len(covered) <= MAX_TOKENS:
            if segments.may_be_entity(tokens[covered[0]], tokens[covered[-1]]):
                rows[covered[-1]] = (covered[-1], len(covered) - 1, KINDS.index(kind))
                for step in covered[:-1]:
                    del rows[step]
    return np.array(list(rows.values()))


def _gradient(
    model: SemiMarkovModel, batch: Sequence[tuple[Passage, Sequence[Span]]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return active feature ids and the log-likelihood gradients for them and the transitions."""
    segments = Segments([passage for passage, _ in batch])
    num_steps = segments.lengths.max() + 1
    scores, is_candidate, features = model.segment_scores(
        segments, np.arange(num_steps)
    )
    segment_grad, transition_grad = (
        -expected for expected in model.expectations(scores)
    )
    for passage_idx, (_, spans) in enumerate(batch):
        last, length_idx, label = _get_gold_segments(
            segments, passage_idx, spans, num_steps
        ).T
        segment_grad[passage_idx, last, length_idx, label] += 1
        np.add.at(transition_grad, (np.append(_OUTSIDE, label[:-1]), label), 1)

    errors = segment_grad[is_candidate, :_OUTSIDE]
    above_threshold = np.abs(errors).max(axis=1) > 1e-4
    feature_ids, inverse = np.unique(features[:, above_threshold], return_inverse=True)
    feature_grad = np.zeros((len(feature_ids), len(KINDS)))
    np.add.at(feature_grad, inverse.reshape(len(features), -1), errors[above_threshold])
    return feature_ids, feature_grad, transition_grad


def train(
    examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 1, seed: int = 0
) -> SemiMarkovModel:
    """Maximise the conditional likelihood of the examples' spans with AdaGrad."""
    model = SemiMarkovModel.untrained()
    accumulators = SemiMarkovModel.untrained()
    passages = [
        (passage, spans)
        for text, spans in examples
        for passage in extract_passages(text)
    ]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        rng.shuffle(passages)
        for start in range(0, len(passages), _TRAINING_BATCH_SIZE):
            batch = passages[start : start + _TRAINING_BATCH_SIZE]
            feature_ids, feature_grad, transition_grad = _gradient(model, batch)
            for params, grad_sq_sum, idx, grad in (
                (model.weights, accumulators.weights, feature_ids, feature_grad),
                (model.transitions, accumulators.transitions, ..., transition_grad),
            ):
                grad_sq_sum[idx] += grad**2
                params[idx] += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum[idx] + 1)
    return model
