"""Scores of documents under language models learnt from the corpus itself.

There are two: a word unigram model as a baseline, and a self-attention network on subwords. Both
learn from every training document. The network is trained in stages over disjoint shares of them:
each task runs Adam on its own documents, and Spark averages the tasks' weights after each stage.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log10,
    log2,
    pmod,
    row_number,
    when,
)

from sinkready.llm.attention import Architecture, Network, Trainer
from sinkready.llm.batches import iter_chunks, pack_arrays, unpack_arrays, words
from sinkready.llm.frames import deduplicate_by_key, join_results
from sinkready.llm.subwords import SubwordEncoder, end_id, id_type, read_vocabulary
from sinkready.storage import staged, stored

_COUNT_CHUNK_BYTES = 2**23
_MAX_LITERAL_KEY_BYTES = 32
_LEVELS_PER_DOUBLING = 8

# (Fraction of documents in sixteenths, learning rate) per stage. Task weights diverge most at the
# start of training, so early stages are short.
_TRAINING_STAGES = ((1, 0.02), (3, 0.01), (12, 0.004))


def score_language(
    docs: DataFrame,
    held_out: Column,
    vocabulary_path: str | None = None,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    frequent_words: int = 200_000,
    seed: int = 1,
) -> DataFrame:
    """Score all documents with models trained on the rows where ``held_out`` is not true.

    A text is tokenised into its ASCII-lowercased words plus one end-of-text token. Adds:

    - ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (N below).
    - ``base_score``: the sum over tokens of log10((c + 0.5) / (N + 0.5 (V + 1))), where c is the token's
      training count, N is the number of training tokens and V is the number of distinct ones.
    - ``score``: the network's log10 probability of the same tokens, encoded as ``n_subwords`` subwords.

    A null text is treated as empty, so it has only the end-of-text token. Long texts are not truncated.
    With no training documents, the models fall back to their priors. Null and duplicate ids are handled
    as in ``deduplicate_by_key``. The trained network varies slightly with the input partitioning.

    Up to ``frequent_words`` of the most common words are counted map-side. Only the remaining words
    are shuffled, and none of them exceeds 2 / ``frequent_words`` of the corpus, which avoids
    hot keys. This setting does not affect the result.
    """
    docs = deduplicate_by_key(docs)
    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(held_out, lit(False)).alias("held_out"),
    )
    ranks = read_vocabulary(vocabulary_path)
    frequent_keys = _find_frequent_words(texts, frequent_words)

    with (
        staged(_tokenise(texts, frequent_keys, ranks, seed), "stage") as tokenised,
        staged(_rare_word_sums(tokenised)) as rare_stats,
    ):
        counts = _count_training_ids(tokenised, "word_ids", len(frequent_keys))
        rare_total, rare_distinct = rare_stats.select(
            F.sum("rare_trained"), F.sum("rare_firsts")
        ).first()
        train_tokens = int(counts.sum()) + (rare_total or 0)
        vocab_size = int(np.count_nonzero(counts)) + (rare_distinct or 0)
        log_normaliser = log10(lit(train_tokens + 0.5 * (vocab_size + 1)))

        network = _train_network(tokenised, ranks, architecture, epochs, seed)
        scores = (
            _score_documents(tokenised, counts, network)
            .join(rare_stats, "doc_id", "left")
            .fillna(0, ["rare_known", "rare_sum"])
        )
        scores = scores.select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("frequent_known") + col("rare_known")).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (
                col("frequent_sum") + col("rare_sum") - col("n_tokens") * log_normaliser
            ).alias("base_score"),
            "score",
            "n_subwords",
        )
        return join_results(docs, stored(scores, "language-scores"))


def _find_frequent_words(texts: DataFrame, limit: int) -> pa.Array:
    """Return up to ``limit`` word keys, including every word with a relative frequency above 2 / ``limit``.

    Each chunk emits only words that repeat in it or exceed 1 / ``limit`` of it, so a word is undercounted by at
    most that fraction of the corpus. Slots left after the heavy hitters go to the next highest frequency buckets.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_chunks(batch["text"], _COUNT_CHUNK_BYTES):
                encoded, _ = words(pc.ascii_lower(chunk))
                counts = np.bincount(encoded.indices)
                is_common = counts > min(1, len(encoded) / limit)
                yield pa.record_batch(
                    {
                        "word": _build_word_keys(encoded.dictionary.filter(is_common)),
                        "count": counts[is_common],
                    }
                )
                yield pa.record_batch(
                    {
                        "word": pa.nulls(1, encoded.dictionary.type),
                        "count": [len(encoded)],
                    }
                )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word STRING, count BIGINT"
    )
    with staged(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    ) as totals:
        total_words = (
            totals.filter(isnull("word")).select(F.sum("count")).first()[0] or 0
        )
        word_counts = totals.filter(isnotnull("word"))
        bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
        histogram = sorted(word_counts.groupBy(bucket).count().collect(), reverse=True)
        cumulative_sizes = accumulate(size for _, size in histogram)
        cutoff_bucket = next(
            (
                bucket_id
                for (bucket_id, _), size in zip(histogram, cumulative_sizes)
                if size > limit
            ),
            -1,
        )
        frequent = word_counts.filter(
            (col("count") > total_words / limit) | (bucket > cutoff_bucket)
        )
        return frequent.toArrow()["word"].combine_chunks()


def _build_word_keys(distinct_words: pa.Array) -> pa.Array:
    """Build bounded-length keys, replacing long words with a 128-bit hash prefixed by a space, which no word contains."""
    is_long = pc.greater(pc.binary_length(distinct_words), _MAX_LITERAL_KEY_BYTES)
    digests = [
        " " + xxhash.xxh3_128_hexdigest(word.encode())
        for word in distinct_words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(
            distinct_words, is_long, pa.array(digests, distinct_words.type)
        )
        if digests
        else distinct_words
    )


def _tokenise(
    texts: DataFrame, frequent_keys: pa.Array, ranks: dict[bytes, int], seed: int
) -> DataFrame:
    """Encode each document as subword ids, indices into ``frequent_keys`` and rare word keys, and assign its stage.

    Both id lists finish with an end-of-text token, whose id is one past the last vocabulary id.
    """

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(ranks)
        end_token_id = len(frequent_keys)
        for batch in batches:
            for row_slice, chunk in iter_chunks(batch["text"], _COUNT_CHUNK_BYTES):
                encoded, offsets = words(pc.ascii_lower(chunk))
                keys = _build_word_keys(encoded.dictionary)
                key_indices = encoded.indices.to_numpy()
                vocab_ids = (
                    pc.index_in(keys, frequent_keys)
                    .fill_null(end_token_id)
                    .to_numpy()
                    .astype(id_type(end_token_id))[key_indices]
                )
                is_rare = vocab_ids == end_token_id
                rare_offsets = np.searchsorted(np.flatnonzero(is_rare), offsets)
                word_offsets = offsets - rare_offsets
                word_ids = np.insert(
                    vocab_ids[~is_rare], word_offsets[1:], end_token_id
                )
                subword_ids, subword_offsets = encoder.encode(encoded, offsets)
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "held_out": batch["held_out"][row_slice],
                    "n_tokens": np.diff(offsets) + 1,
                    "word_ids": pack_arrays(
                        word_ids, word_offsets + np.arange(len(offsets))
                    ),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, keys.take(key_indices[is_rare])
                    ),
                    "n_subwords": np.diff(subword_offsets),
                    "ids": pack_arrays(subword_ids, subword_offsets),
                }
                yield pa.record_batch(columns)

    tokenised = texts.mapInArrow(
        tokenise_batches,
        "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, word_ids BINARY, rare ARRAY<STRING>,"
        " n_subwords BIGINT, ids BINARY",
    )
    stage_by_bucket = [
        stage
        for stage, (n_buckets, _) in enumerate(_TRAINING_STAGES)
        for _ in range(n_buckets)
    ]
    stage = get(
        lit(stage_by_bucket),
        pmod(F.hash(lit(seed), "doc_id"), lit(len(stage_by_bucket))),
    )
    return tokenised.withColumn("stage", when(col("held_out"), -1).otherwise(stage))


def _rare_word_sums(tokenised: DataFrame) -> DataFrame:
    """Aggregate each document's rare-word contributions to the baseline score, training token count and vocabulary size."""
    training_first_window = Window.partitionBy("word").orderBy("held_out")
    full_window = training_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_training = ~col("held_out")
    occurrences = tokenised.select(
        "doc_id", "held_out", explode("rare").alias("word")
    ).withColumns(
        {
            "count": count_if(is_training).over(full_window),
            "use": row_number().over(training_first_window),
        }
    )
    return occurrences.groupBy("doc_id").agg(
        count_if(col("count") > 0).alias("rare_known"),
        F.sum(log10(col("count") + 0.5)).alias("rare_sum"),
        count_if(is_training).alias("rare_trained"),
        count_if(is_training & (col("use") == 1)).alias("rare_firsts"),
    )


def _count_training_ids(
    tokenised: DataFrame, column: str, end_token_id: int
) -> np.ndarray:
    """Count the occurrences of each id up to ``end_token_id`` in a packed column of the training documents."""

    def count_ids(chunks: Iterator[tuple]) -> np.ndarray:
        return sum(
            (np.bincount(ids, minlength=end_token_id + 1) for ids, _ in chunks),
            np.zeros(end_token_id + 1),
        )

    return _sum_over_tasks(
        tokenised.filter("stage >= 0").select(col(column).alias("ids")),
        count_ids,
        end_token_id,
        end_token_id + 1,
    )


def _train_network(
    tokenised: DataFrame,
    ranks: dict[bytes, int],
    architecture: Architecture,
    epochs: int,
    seed: int,
) -> Network:
    end_token_id = end_id(ranks)
    is_word_start = np.zeros(end_token_id + 1, bool)
    is_word_start[
        [
            end_token_id,
            *(rank for token, rank in ranks.items() if token.startswith(b" ")),
        ]
    ] = True
    network = Network(
        architecture,
        _count_training_ids(tokenised, "ids", end_token_id),
        is_word_start,
        seed,
    )
    for stage, (_, learning_rate) in [*enumerate(_TRAINING_STAGES)] * epochs:
        _train_stage(
            network, tokenised.filter(col("stage") == stage), learning_rate, seed
        )
    return network


def _train_stage(
    network: Network, stage_docs: DataFrame, learning_rate: float, seed: int
) -> None:
    """Train a copy of the network per partition and update it in place to their average, weighted by subword count."""

    def train_partition(chunks: Iterator[tuple]) -> np.ndarray:
        trainer = Trainer(copy.deepcopy(network), learning_rate, seed)
        n_subwords = 0
        for ids, offsets in chunks:
            trainer.learn(ids, offsets)
            n_subwords += len(ids)
        return np.append(trainer.network.weights, 1.0) * n_subwords

    weighted_sums = _sum_over_tasks(
        stage_docs, train_partition, network.end, len(network.weights) + 1
    )
    if weighted_sums[-1]:
        network.weights[:] = weighted_sums[:-1] / weighted_sums[-1]


def _sum_over_tasks(
    tokenised: DataFrame, partition_fn: Callable, end_token_id: int, size: int
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's token ids and sum the resulting vectors element-wise in Spark."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(
            chunk
            for batch in batches
            for chunk in _iter_unpacked_chunks(batch["ids"], end_token_id)
        )
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    partial_sums = tokenised.select("ids").mapInArrow(
        map_partition, "place BIGINT, value DOUBLE"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)


def _score_documents(
    tokenised: DataFrame, counts: np.ndarray, network: Network
) -> DataFrame:
    """Compute each document's network score and, from ``counts``, the frequent-word part of its baseline score."""
    passthrough_columns = ["doc_id", "held_out", "n_tokens", "n_subwords"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_stats = {
            "frequent_known": (counts > 0).astype(np.int64),
            "frequent_sum": np.log10(counts + 0.5),
        }
        for batch in batches:
            scored, word_chunks = batch.select(passthrough_columns), list(
                _iter_unpacked_chunks(batch["word_ids"], len(counts) - 1)
            )
            for name, values in word_stats.items():
                sums = [
                    np.add.reduceat(values[ids], offsets[:-1])
                    for ids, offsets in word_chunks
                ]
                scored = scored.append_column(name, pa.array(np.concatenate(sums)))
            log_probs = [
                network.log_probabilities(*chunk)
                for chunk in _iter_unpacked_chunks(batch["ids"], network.end)
            ]
            yield scored.append_column(
                "score", pa.array(np.concatenate(log_probs) / np.log(10))
            )

    return tokenised.select(*passthrough_columns, "word_ids", "ids").mapInArrow(
        score_batches,
        "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_subwords BIGINT,"
        " frequent_known BIGINT, frequent_sum DOUBLE, score DOUBLE",
    )


def _iter_unpacked_chunks(
    packed_ids: pa.Array, end_token_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        unpack_arrays(chunk, id_type(end_token_id))
        for _, chunk in iter_chunks(packed_ids, 2**22)
    )
