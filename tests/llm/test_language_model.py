import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sinkready.llm import jobs
from sinkready.llm.attention import Architecture, Batch, Network, Trainer
from sinkready.llm.batches import lengths_to_bounds, pack_arrays, unpack_arrays, words
from sinkready.llm.language_model import score_language
from sinkready.llm.subwords import SubwordEncoder, read_vocabulary
from tests.helpers import load
from tests.llm.corpus import (
    index_by_id,
    documents,
    split_lowercase_words,
    generate_text,
)

TINY_ARCHITECTURE = Architecture(
    window=6, stride=4, width=4, hidden=8, classes=4, embedded_subwords=10
)


def make_tiny_network(architecture=TINY_ARCHITECTURE):
    return Network(architecture, np.arange(1.0, 13), np.arange(12) % 2 == 0, seed=1)


def log_probability(network, ids):
    return network.log_probabilities(np.array(ids), np.array([0, len(ids)]))[0]


def assert_baseline(rows_by_id, texts, is_held_out):
    tokens = {
        doc_id: [*split_lowercase_words(text), ""] for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in texts if not is_held_out(doc_id) for token in tokens[doc_id]
    )
    total = counts.total()
    for doc_id, doc_tokens in tokens.items():
        row = rows_by_id[doc_id]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            is_held_out(doc_id),
            len(doc_tokens),
            total,
        )
        assert row["n_known"] == sum(token in counts for token in doc_tokens)
        expected = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-9)
        assert -math.inf < row["score"] < 0


def test_subword_encoding_round_trips_words():
    ranks = read_vocabulary()
    texts = ["a  b\n", "", "naïve   😀", "x" * 1_000 + " a"]
    encoder = SubwordEncoder(ranks)
    id_to_token = {rank: token for token, rank in ranks.items()}
    ids, bounds = encoder.encode(*words(pa.array(texts)))
    for text, token_ids in zip(texts, np.split(ids, bounds[1:-1])):
        assert token_ids[-1] == encoder.end
        assert b"".join(
            id_to_token[token_id] for token_id in token_ids[:-1]
        ).decode() == "".join(f" {w}" for w in split_lowercase_words(text))


@pytest.mark.parametrize("binary", [pa.binary(), pa.large_binary()])
def test_unpack_arrays_handles_sliced_input(binary):
    ids = np.arange(6, dtype=np.uint16)
    unpacked_ids, bounds = unpack_arrays(
        pack_arrays(ids, np.array([0, 2, 2, 5, 6])).cast(binary)[1:3], ids.dtype
    )
    assert (unpacked_ids.tolist(), bounds.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_overlapping_windows_predict_each_id_once():
    lengths = [1, 4, 5, 23]
    ids = np.random.default_rng(1).integers(0, 11, sum(lengths))
    windows, target_counts, _ = make_tiny_network().windows(
        ids, lengths_to_bounds(lengths)
    )
    assert [
        token
        for row, count in zip(windows, target_counts)
        for token in row[-TINY_ARCHITECTURE.stride :][:count]
    ] == list(ids)
    assert (windows[-1][:3] == windows[-2][-3:]).all()


@pytest.mark.parametrize("length", [1, 3, 4, 9])
def test_next_subword_distribution_is_normalized_and_causal(length):
    network = make_tiny_network()
    prefix = list(range(length))
    continuation_probs = np.exp(
        [log_probability(network, [*prefix, token]) for token in range(12)]
    )
    assert continuation_probs.sum() / np.exp(
        log_probability(network, prefix)
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("part, factor", [("query", 1e5), ("output", 2e3)])
def test_softmax_is_numerically_stable_for_large_logits(part, factor):
    network = make_tiny_network()
    TINY_ARCHITECTURE.parts(network.weights)[part][:] *= factor
    assert np.exp(
        [log_probability(network, [token]) for token in range(12)]
    ).sum() == pytest.approx(1, abs=1e-4)
    windows, target_counts, _ = network.windows(np.arange(12), np.array([0, 12]))
    assert np.isfinite(
        next(Batch(network).over(windows, target_counts)).gradient()
    ).all()


def test_gradient_matches_finite_differences():
    network = make_tiny_network()
    rng = np.random.default_rng(2)
    network.weights = network.weights + rng.normal(0, 0.3, len(network.weights))
    ids = rng.integers(0, 12, 30)
    initial_weights = network.weights.copy()
    gradient = next(
        Batch(network).over(*network.windows(ids, np.array([0, 30]))[:2])
    ).gradient()
    for i in range(len(initial_weights)):
        losses = []
        for step in (1e-6, -1e-6):
            network.weights = initial_weights + step * (
                np.arange(len(initial_weights)) == i
            )
            losses.append(-log_probability(network, ids) / 30)
        assert gradient[i] == pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-6)


def test_attention_learns_dependencies_beyond_previous_subword():
    """Train on triples of a random token, a filler token, and a repeat of the first token."""
    architecture = Architecture(window=8, stride=4, classes=12, embedded_subwords=12)
    first_ids = np.random.default_rng(3).integers(0, 8, 60_000)
    ids = np.column_stack([first_ids, np.full(len(first_ids), 9), first_ids]).ravel()
    network = make_tiny_network(architecture)
    Trainer(network, 0.02, seed=1).learn(ids[:-3_000], np.array([0, len(ids) - 3_000]))
    assert log_probability(network, ids[-3_000:]) / 1_000 > -1.5 * math.log(8)


@pytest.mark.parametrize("frequent_words", [1, 50])
def test_baseline_is_exact_for_edge_case_texts_regardless_of_lookup_strategy(
    spark, frequent_words
):
    texts = [
        None,
        "",
        "The the THE É é",
        "unseen " + "y" * 5_000,
        generate_text(1, 30_000),
        *(generate_text(n, 40) for n in range(20)),
    ]
    scored_df = score_language(
        documents(spark, texts), col("doc_id") % 3 == 0, frequent_words=frequent_words
    )
    assert_baseline(
        index_by_id(scored_df), dict(enumerate(texts)), lambda doc_id: doc_id % 3 == 0
    )


@pytest.mark.parametrize("frequent_words", [1, 20])
def test_baseline_is_exact_for_long_or_unseen_frequent_words(spark, frequent_words):
    prefix = "é" * 40
    texts = [
        f"{prefix}a " * 50
        + f"{prefix}{n % 4} "
        + ("unseen " * 60 if n % 3 == 0 else "seen")
        for n in range(12)
    ]
    scored_df = score_language(
        documents(spark, texts), col("doc_id") % 3 == 0, frequent_words=frequent_words
    )
    assert_baseline(
        index_by_id(scored_df), dict(enumerate(texts)), lambda doc_id: doc_id % 3 == 0
    )


def test_job_trains_on_80_percent_and_generalizes_to_held_out_split(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in load(data_dir, "documents")[0]}
    rows_by_id = index_by_id(jobs.language_scores(spark, data_dir))
    assert_baseline(
        rows_by_id, texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )

    held_out_ids = [doc_id for doc_id, row in rows_by_id.items() if row["held_out"]]
    ids, _ = SubwordEncoder(read_vocabulary()).encode(
        *words(
            pa.array([" ".join(split_lowercase_words(texts[n])) for n in held_out_ids])
        )
    )
    counts = np.unique(ids, return_counts=True)[1]
    best_unigram_score = counts @ np.log10(counts / len(ids))
    assert sum(rows_by_id[doc_id]["n_subwords"] for doc_id in held_out_ids) == len(ids)
    assert (
        sum(rows_by_id[doc_id]["score"] for doc_id in held_out_ids)
        > 0.9 * best_unigram_score
    )
