"""Detect and redact personal data (PII) in text using weak supervision.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation uses their
agreement to estimate each labeler's reliability per span kind, which gives every candidate a
probabilistic label without annotated data (Ratner et al., "Data Programming", 2016). A logistic span
classifier is trained on these labels, with span length and context as additional features.

Both models see a candidate only through its profile, a few low-cardinality features. Spark counts the
candidates in the corpus by profile, and the models are fitted on that bounded-size table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from sinkready.llm.batches import iter_chunks
from sinkready.llm.frames import expand_struct
from sinkready.llm.logistic import fit_ridge, sigmoid
from sinkready.llm.span_labelers import (
    KINDS,
    LABELERS,
    SHAPE_SIZES,
    Candidate,
    find_candidates,
)

_PROFILE_SIZES = (len(KINDS), *[3] * len(LABELERS), *SHAPE_SIZES)
_SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("is_base", pa.bool_()),
    ]
)

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of candidates.
_PRIOR_RELIABILITY = np.array([0.9, 0.8, 0.85])
_PRIOR_CANDIDATES = 20


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler ``reliability`` and classifier ``weights`` for each entry of ``KINDS``."""

    reliability: np.ndarray
    weights: np.ndarray

    def probabilities(self) -> np.ndarray:
        """For each possible profile, the probability that such a span is personal data."""
        profiles = np.indices(_PROFILE_SIZES).reshape(len(_PROFILE_SIZES), -1).T
        return sigmoid(
            (_build_features(profiles) * self.weights[profiles[:, 0]]).sum(axis=1)
        ).reshape(_PROFILE_SIZES)


def train_span_model(docs: DataFrame) -> SpanModel:
    """Train the model on all candidate spans in the corpus. Kinds with no candidates fall back to the priors."""

    def count_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            text
            for batch in batches
            for _, chunk in iter_chunks(batch["text"])
            for text in chunk.to_pylist()
        )
        counts = Counter(
            _encode_profile(candidate)
            for text in texts
            for candidate in find_candidates(text)
        )
        profiles = pa.array(list(counts), pa.list_(pa.int32()))
        yield pa.record_batch(
            {"profile": profiles, "n": pa.array(counts.values(), pa.int64())}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_profiles, "profile ARRAY<INT>, n BIGINT"
    )
    profile_counts = sorted(
        [*profile, n]
        for profile, n in partial_counts.groupBy("profile").sum("n").collect()
    )
    table = np.array(profile_counts, np.int64).reshape(-1, len(_PROFILE_SIZES) + 1)

    reliabilities, weights = [], []
    for kind in range(len(KINDS)):
        profiles, counts = (
            table[table[:, 0] == kind, :-1],
            table[table[:, 0] == kind, -1],
        )
        reliability, posterior = estimate_reliability(_extract_votes(profiles), counts)
        prior = np.append(_log_odds(reliability), np.zeros(sum(SHAPE_SIZES)))
        weights.append(
            fit_ridge(
                _build_features(profiles), posterior, counts, penalty=1.0, prior=prior
            )
        )
        reliabilities.append(reliability)
    return SpanModel(np.array(reliabilities), np.array(weights))


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and the probability that each row of votes marks personal data.

    Labelers are taken to err independently and to be no worse than chance. The share of true
    candidates is kept near a half, so that it never outweighs a labeler's lone vote.
    """
    reliability, class_prior = _PRIOR_RELIABILITY, 0.5
    for _ in range(200):
        posterior = sigmoid(votes @ _log_odds(reliability) + _log_odds(class_prior))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_CANDIDATES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_CANDIDATES
        )
        reliability = np.clip(estimate, 0.5, 0.999)
        class_prior = np.clip(
            (counts @ posterior + _PRIOR_CANDIDATES / 2)
            / (counts.sum() + _PRIOR_CANDIDATES),
            0.4,
            0.6,
        )
    return reliability, posterior


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``spans`` and ``redacted``, the text with each run of overlapping spans replaced by a placeholder like ``[email]``.

    Spans are (kind, start, end, is_base), with end-exclusive code point offsets, sorted by start and
    then by ``KINDS`` order. Base spans are valid e-mail addresses, IPv4 addresses, card numbers and
    international phone numbers; they are always included and may overlap. The classifier adds other
    candidates whose probability exceeds ``threshold``, unless they are contained in an earlier span.

    Each row is scanned independently and in full, regardless of its id. A null text has no spans and stays null.
    """
    accepted_profiles = model.probabilities() > threshold

    @arrow_udf(
        "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, is_base: BOOLEAN>>, redacted STRING"
    )
    def detect_and_redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, chunk in iter_chunks(batch):
                texts = chunk.to_pylist()
                spans_per_text = [
                    _build_spans(text, accepted_profiles) for text in texts
                ]
                redacted = [
                    _redact(text, spans) if spans else None
                    for text, spans in zip(texts, spans_per_text)
                ]
                columns = [
                    pa.array(spans_per_text, pa.list_(_SPAN)),
                    pa.array(redacted, pa.string()),
                ]
                yield pa.StructArray.from_arrays(columns, ["spans", "redacted"])

    return expand_struct(docs, detect_and_redact("text")).withColumn(
        "redacted", coalesce("redacted", "text")
    )


def _build_spans(text: str, accepted_profiles: np.ndarray) -> list[tuple]:
    matches = [
        candidate
        for candidate in find_candidates(text)
        if candidate.is_base or accepted_profiles[_encode_profile(candidate)]
    ]
    spans, max_end = [], 0
    for span in sorted(
        matches, key=lambda span: (span.start, not span.is_base, -span.stop)
    ):
        if span.is_base or span.stop > max_end:
            spans.append(span)
            max_end = max(max_end, span.stop)
    spans.sort(key=lambda span: (span.start, span.kind))
    return [
        (KINDS[span.kind].name, span.start, span.stop, span.is_base) for span in spans
    ]


def _redact(text: str, spans: list[tuple]) -> str:
    parts, max_end = [], 0
    for kind, start, end, _ in spans:
        if start >= max_end:
            parts += [text[max_end:start], f"[{kind}]"]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def _encode_profile(candidate: Candidate) -> tuple[int, ...]:
    return (candidate.kind, *(vote + 1 for vote in candidate.votes), *candidate.shape)


def _extract_votes(profiles: np.ndarray) -> np.ndarray:
    return profiles[:, 1 : 1 + len(LABELERS)] - 1


def _build_features(profiles: np.ndarray) -> np.ndarray:
    shapes = profiles[:, -len(SHAPE_SIZES) :].T
    return np.column_stack(
        [
            _extract_votes(profiles),
            *(np.eye(size)[values] for size, values in zip(SHAPE_SIZES, shapes)),
        ]
    )


def _log_odds(probability):
    return np.log(probability / (1 - probability))
