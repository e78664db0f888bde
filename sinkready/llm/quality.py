"""Document quality filter: two heuristic rules, then calibrated logistic regression on hashed n-grams.

Features are word unigrams and bigrams and character 3- and 4-grams, hashed into 2^24 buckets.
Spark selects the buckets most associated with each label and converts the labelled texts to counts
over those buckets, so the size of the training matrix is independent of text length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from sinkready.bounds import MAX_BROADCAST_ROWS
from sinkready.llm.batches import (
    iter_chunks,
    code_points,
    distinct_sorted,
    is_repeated,
    ngram_hashes,
    word_hashes,
)
from sinkready.llm.frames import expand_struct
from sinkready.llm.logistic import fit_ridge, log_losses, sigmoid, fit_l1_path
from sinkready.storage import staged

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS = ("quality", "toxic")

_SYMBOLS = list(b"#*$%&|<>")
_WHITE_SPACE = list(b" \t\n\v\f\r")
_BUCKET_BITS = 24
_PAGE_BITS = 7
_CHARS_PER_BATCH = 2**18
_CALIBRATION_SHARE = 4
_PENALTIES = np.array([0.3, 0.1, 0.03, 0.01])


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5
    max_toxicity: float = 0.7

    def fails_base(self, n_words, n_repeat_words):
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class Classifier:
    """Predicts the calibrated probability of one label from a text's n-gram counts in ``buckets``."""

    label: str
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return sigmoid(
            _build_features(self.label, counts, n_words) @ self.weights + self.intercept
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = Thresholds(),
    max_training_rows: int = 8_000,
    features_per_label: int = 768,
) -> list[Classifier]:
    """Fit a classifier for each of the 0/1 columns ``quality`` and ``toxic`` present in ``labels``.

    Samples at most ``max_training_rows`` labelled documents by id hash, then drops those that fail
    the heuristic rules. A quarter is held out for Platt scaling and for tuning the L1 penalty.
    Null labels and ids are ignored, and conflicting labels resolve to the maximum. A label is
    skipped unless both classes appear in the training data.
    """
    if max_training_rows > MAX_BROADCAST_ROWS:
        raise ValueError(f"max_training_rows must not exceed {MAX_BROADCAST_ROWS}")
    label_cols = [name for name in LABELS if name in labels.columns]
    if not label_cols:
        raise ValueError(f"labels needs one of the columns {LABELS}")
    doc_labels = (
        labels.select("doc_id", *label_cols)
        .dropna("all", subset=label_cols)
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        *(F.max(col(name).cast("boolean")).alias(name) for name in label_cols)
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", *label_cols).agg(F.max("text").alias("text"))
    examples = score_quality(examples, [], thresholds).select(
        "doc_id",
        "text",
        "n_words",
        "base_failed",
        *label_cols,
        (pmod(F.hash("doc_id"), lit(_CALIBRATION_SHARE)) == 0).alias("held_out"),
    )
    with staged(examples) as sample:
        sample = sample.where(~col("base_failed"))
        buckets_by_label = _select_top_buckets(
            sample.where(~col("held_out")), label_cols, features_per_label
        )
        table = (
            _with_bucket_counts(sample, list(buckets_by_label.values()))
            .toArrow()
            .sort_by("doc_id")
        )
    n_features = sum(map(len, buckets_by_label.values()))
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.float32).reshape(
        len(table), n_features
    )
    count_matrices = np.split(
        counts,
        np.cumsum([len(buckets) for buckets in buckets_by_label.values()], dtype=int),
        axis=1,
    )
    return [
        _fit_classifier(name, buckets, matrix, table)
        for (name, buckets), matrix in zip(buckets_by_label.items(), count_matrices)
    ]


def score_quality(
    docs: DataFrame,
    classifiers: Sequence[Classifier],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add the ``MEASURES``, ``base_failed``, ``kept``, ``quality_probability`` and ``toxic_probability`` columns.

    The measures count words (split on ASCII whitespace), code points in words, the characters
    ``#*$%&|<>``, non-blank lines that duplicate an earlier line, and words covered by a repeated
    word trigram. A document is kept if it passes the heuristic rules and both probabilities are
    within their thresholds. A label with no classifier has a null probability and rejects nothing.

    Each row is scored independently on its full text, regardless of its id. Null text is treated
    as empty, so it fails the minimum word count.
    """
    schema = ", ".join(f"{name} BIGINT" for name in MEASURES)

    @arrow_udf(
        f"{schema}, base_failed BOOLEAN, kept BOOLEAN, quality_probability DOUBLE, toxic_probability DOUBLE"
    )
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _BucketCounter([classifier.buckets for classifier in classifiers])
        for batch in batches:
            for _, texts in iter_chunks(batch):
                yield _score_batch(
                    list(_iter_texts_with_hashes(texts)),
                    counter,
                    classifiers,
                    thresholds,
                )

    # Mark the UDF nondeterministic to block pushdown of filters on its output, which would score each text twice.
    return expand_struct(docs, score.asNondeterministic()("text"))


def _score_batch(
    texts: list,
    counter: _BucketCounter,
    classifiers: Sequence[Classifier],
    thresholds: Thresholds,
) -> pa.Array:
    columns = dict(
        zip(
            MEASURES, np.array([_compute_measures(*text) for text in texts], np.int64).T
        )
    )
    probabilities = dict.fromkeys(LABELS, np.full(len(texts), np.nan))
    for classifier, counts in zip(classifiers, counter.count(texts)):
        probabilities[classifier.label] = classifier.probabilities(
            counts, columns["n_words"]
        )
    base_failed = thresholds.fails_base(columns["n_words"], columns["n_repeat_words"])
    rejected = (probabilities["quality"] < thresholds.min_quality) | (
        probabilities["toxic"] > thresholds.max_toxicity
    )
    columns |= {"base_failed": base_failed, "kept": ~(base_failed | rejected)}
    columns |= {
        f"{label}_probability": values for label, values in probabilities.items()
    }
    return pa.StructArray.from_arrays(
        [pa.array(values, from_pandas=True) for values in columns.values()], [*columns]
    )


def _iter_texts_with_hashes(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    hashes, bounds = word_hashes(texts)
    return zip(
        texts.to_pylist(),
        (hashes[start:stop] for start, stop in pairwise(bounds.tolist())),
    )


def _compute_measures(text: str, words: np.ndarray) -> tuple[int, ...]:
    data = text.encode()
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeat_starts = np.flatnonzero(is_repeated(ngram_hashes(words, 3)))
    n_repeat_words = (
        np.minimum(np.diff(repeat_starts), 3).sum() + 3 if len(repeat_starts) else 0
    )
    word_chars = len(text) - histogram[_WHITE_SPACE].sum()
    return (
        len(words),
        word_chars,
        histogram[_SYMBOLS].sum(),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def _iter_ngram_buckets(text: str, words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every n-gram in a text, in batches of bounded size."""
    shift = np.uint64(64 - _BUCKET_BITS)
    for tokens, ngram_sizes in ((words, (1, 2)), (code_points(text), (3, 4))):
        for n in ngram_sizes:
            for start in range(0, len(tokens), _CHARS_PER_BATCH):
                yield (
                    ngram_hashes(tokens[start : start + _CHARS_PER_BATCH + n - 1], n)
                    >> shift
                ).view(np.int64)


def _distinct_buckets(text: str, words: np.ndarray) -> np.ndarray:
    batches = (
        distinct_sorted(buckets.astype(np.int32))
        for buckets in _iter_ngram_buckets(text, words)
    )
    return distinct_sorted(np.concatenate([np.empty(0, np.int32), *batches]))


class _BucketCounter:
    """Counts n-grams for several bucket lists in a single pass over each text.

    Buckets map to columns through a two-level page table, since few pages contain a selected bucket.
    Page 0 and column 0 are catch-alls for unselected buckets.
    """

    def __init__(self, bucket_lists: Sequence[np.ndarray]):
        selected_buckets = np.unique(
            np.concatenate([np.empty(0, np.int64), *bucket_lists])
        )
        pages = np.unique(selected_buckets >> _PAGE_BITS)
        self._width = len(selected_buckets) + 1
        self._page_start = np.zeros(2 ** (_BUCKET_BITS - _PAGE_BITS), np.int32)
        self._page_start[pages] = np.arange(1, len(pages) + 1) << _PAGE_BITS
        self._column = np.zeros(
            (len(pages) + 1) << _PAGE_BITS, np.min_scalar_type(self._width)
        )
        self._column[self._slots(selected_buckets)] = np.arange(1, self._width)
        self._lists = [self._column[self._slots(buckets)] for buckets in bucket_lists]

    def _slots(self, buckets: np.ndarray) -> np.ndarray:
        return self._page_start.take(buckets >> _PAGE_BITS) + (
            buckets & (2**_PAGE_BITS - 1)
        )

    def count(self, texts: Sequence[tuple[str, np.ndarray]]) -> list[np.ndarray]:
        """Return a count matrix of shape (n_texts, n_buckets) for each bucket list."""
        if not self._lists:
            return []
        counts = np.zeros((len(texts), self._width), np.int64)
        for row, text in zip(counts, texts):
            for buckets in _iter_ngram_buckets(*text):
                row += np.bincount(
                    self._column.take(self._slots(buckets)), minlength=self._width
                )
        return [counts[:, columns].astype(np.float32) for columns in self._lists]


def _build_features(label: str, counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build binary presence features for toxicity and length-normalized features for quality.

    A single slur makes a text of any length toxic, whereas quality depends on the proportion of bad content.
    """
    if label == "toxic":
        return np.minimum(counts, 1)
    return np.sqrt(counts / np.maximum(n_words, 1).astype(np.float32)[:, None])


def _select_top_buckets(
    sample: DataFrame, labels: Sequence[str], limit: int
) -> dict[str, np.ndarray]:
    """Select the top ``limit`` buckets by chi-square on bucket presence, for each label that has both classes."""
    classes = [f"{label}_{value}" for label in labels for value in (0, 1)]
    flags = [col(label).eqNullSafe(bool(value)) for label in labels for value in (0, 1)]
    flagged = sample.select(
        "text", *(flag.alias(name) for flag, name in zip(flags, classes))
    )
    class_totals = flagged.select(
        *(count_if(name).alias(name) for name in classes)
    ).first()

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                doc_buckets = [
                    _distinct_buckets(*text) for text in _iter_texts_with_hashes(texts)
                ]
                buckets = distinct_sorted(np.concatenate(doc_buckets))
                counts = []
                for name in classes:
                    class_buckets = np.sort(
                        np.concatenate(
                            [
                                buckets[:0],
                                *compress(doc_buckets, batch[name][rows].to_pylist()),
                            ]
                        )
                    )
                    counts.append(
                        np.diff(
                            np.searchsorted(class_buckets, buckets),
                            append=len(class_buckets),
                        )
                    )
                yield pa.record_batch(
                    [buckets.astype(np.int64), *counts], ["bucket", *classes]
                )

    partial_counts = flagged.mapInArrow(
        count_documents, ", ".join(f"{name} BIGINT" for name in ["bucket", *classes])
    )
    buckets_by_label = {}
    with staged(
        partial_counts.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in classes)
        )
    ) as doc_freqs:
        for label in labels:
            (neg_freq, n_neg), (pos_freq, n_pos) = (
                (col(n), class_totals[n]) for n in (f"{label}_0", f"{label}_1")
            )
            if n_neg and n_pos:
                pooled_rate = (neg_freq + pos_freq + 0.5) / (n_neg + n_pos + 1)
                chi_square = (pos_freq / n_pos - neg_freq / n_neg) ** 2 / (
                    pooled_rate * (1 - pooled_rate)
                )
                top_rows = (
                    doc_freqs.orderBy(chi_square.desc(), "bucket")
                    .limit(limit)
                    .select("bucket")
                    .collect()
                )
                buckets_by_label[label] = np.array(
                    [row.bucket for row in top_rows], np.int64
                )
    return buckets_by_label


def _with_bucket_counts(
    sample: DataFrame, bucket_lists: Sequence[np.ndarray]
) -> DataFrame:
    """Replace the ``text`` column with its n-gram counts in the given buckets."""

    @arrow_udf("binary")
    def count_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _BucketCounter(bucket_lists)
        for batch in batches:
            for _, texts in iter_chunks(batch):
                matrices = counter.count(list(_iter_texts_with_hashes(texts)))
                yield pa.array(
                    [
                        b"".join(matrix[row].tobytes() for matrix in matrices)
                        for row in range(len(texts))
                    ]
                )

    return sample.withColumn("counts", count_ngrams("text")).drop("text")


def _fit_classifier(
    label: str, buckets: np.ndarray, counts: np.ndarray, table: pa.Table
) -> Classifier:
    features = _build_features(label, counts, table["n_words"].to_numpy())
    targets = table[label].cast(pa.float64()).to_numpy()
    has_label = ~np.isnan(targets)
    is_held_out = table["held_out"].to_numpy()
    train = has_label & ~is_held_out
    held_out = has_label & is_held_out

    candidates = []
    for weights, intercept in fit_l1_path(
        features[train], targets[train], _PENALTIES * np.sqrt(train.sum())
    ):
        margins = np.column_stack(
            [features[held_out] @ weights + intercept, np.ones(held_out.sum())]
        )
        slope, offset = fit_ridge(
            margins,
            targets[held_out],
            margins[:, 1],
            penalty=1.0,
            prior=np.array([1.0, 0.0]),
        )
        loss = log_losses(margins @ [slope, offset], targets[held_out]).sum()
        candidates.append(
            (
                loss,
                Classifier(label, buckets, slope * weights, slope * intercept + offset),
            )
        )
    return min(reversed(candidates), key=lambda candidate: candidate[0])[1]
