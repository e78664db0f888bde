import random
from contextlib import ExitStack
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sinkready.llm import jobs, near_duplicates
from sinkready.llm.components import connected_components
from sinkready.llm.near_duplicates import (
    CirculantMinHash,
    SimilarityConfig,
    find_near_duplicates,
)
from tests.helpers import load, collect_tuples
from tests.llm.corpus import documents, make_df, split_lowercase_words, generate_text


def shingles(text):
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    intersection_sizes = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if n and 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return {
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in label_connected_components(
            shingle_sets, edges
        ).items()
    }


def apply_word_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs verified in each pass."""
    counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return counts


@pytest.fixture
def counted(spark):
    """Return a default similarity config and an accumulator counting the texts that tasks shingle with it."""
    n_texts = spark.sparkContext.accumulator(0)

    class CountingSimilarityConfig(SimilarityConfig):
        def shingle_sets(self, texts):
            n_texts.add(len(texts))
            return super().shingle_sets(texts)

    return CountingSimilarityConfig(), n_texts


def test_signatures_are_minima_over_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(6, seed=3)
    (hashes,) = SimilarityConfig().shingle_sets(pa.array([generate_text(1, 1_200)]))
    positions = minhash.first[hashes // np.uint64(2**64 // len(minhash.first))]
    assert minhash.signature(hashes).tolist() == [
        np.roll(minhash.second, -k)[positions].min() for k in range(6)
    ]


def test_connected_components_handles_shuffled_path_star_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(-20, 40), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ExitStack() as stack:
        actual = dict(
            connected_components(
                make_df(spark, edges, "a BIGINT, b BIGINT"), stack
            ).collect()
        )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_matches_brute_force_for_duplicates_chains_threshold_cases_and_shared_passage(
    spark, verified
):
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [f"{passage} {generate_text(100 + n, 25)}" for n in range(80)]
    texts += [
        apply_word_edits(texts[70], 1, 1),
        *(apply_word_edits(base, n, 1 + n % 5) for n in range(40)),
        base,
        base.upper(),
        base,
    ]
    texts += [
        " ".join(unique_words[start : start + 104]) for start in (36, 0, 24, 12, 48)
    ]
    texts += [" ".join(unique_words[200:stop]) for stop in (244, 234)]
    texts += [" ".join(unique_words[300:stop]) for stop in (344, 333)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a b",
        "a b",
    ]

    result_df = find_near_duplicates(documents(spark, texts)).drop("text")
    assert set(collect_tuples(result_df)) == brute_force_near_duplicates(
        dict(enumerate(texts))
    )
    assert sum(verified) < 80 * 79 / 2 / 2


def test_avoids_all_pairs_comparison_for_near_threshold_documents_sharing_a_passage(
    spark, verified
):
    texts = [
        " ".join([generate_text(3, 104), *(f"own{n}-{k}" for k in range(32 - n % 23))])
        for n in range(300)
    ]
    result_df = find_near_duplicates(documents(spark, texts)).drop("text")
    assert set(collect_tuples(result_df)) == brute_force_near_duplicates(
        dict(enumerate(texts))
    )
    assert sum(verified[1:]) < len(texts)


def test_finds_pair_whose_only_bucket_has_dissimilar_representative(spark):
    passage = generate_text(5, 100)
    texts = [
        f"{passage} {generate_text(6, 50)}",
        f"{passage} {generate_text(7, 50)}",
        f"{passage} {generate_text(7, 49)}",
    ]

    def all_in_same_bucket(seed):
        minhash = CirculantMinHash(1, seed)
        return (
            len(
                {
                    minhash.signature(hashes)[0]
                    for hashes in SimilarityConfig().shingle_sets(pa.array(texts))
                }
            )
            == 1
        )

    config = SimilarityConfig(
        bands=1, rows=1, seed=next(filter(all_in_same_bucket, range(100)))
    )
    result_df = find_near_duplicates(documents(spark, texts), config)
    assert collect_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]


def test_verification_shingles_each_text_once_despite_null_empty_and_duplicate_rows(
    spark, counted
):
    config, n_texts = counted
    cluster_ids = range(10 * spark.sparkContext.defaultParallelism)
    variants = dict(
        enumerate(
            apply_word_edits(generate_text(cluster_id, 300), n, 1)
            for cluster_id in cluster_ids
            for n in range(4)
        )
    )
    texts = {**variants, -1: None, -2: ""}
    rows = [*texts.items(), (3, texts[3]), (4, None), (None, texts[5])]

    result_df = find_near_duplicates(
        make_df(spark, rows, "doc_id BIGINT, text STRING"), config
    ).drop("text")
    assert collect_tuples(result_df) == sorted(
        brute_force_near_duplicates(texts), key=repr
    )
    assert n_texts.value == len(texts) + len(variants)


def test_later_passes_do_not_rescan_corpus_or_recompute_shingles(
    spark, counted, monkeypatch
):
    config, n_texts = counted
    texts = [f"{generate_text(3, 104)} {generate_text(100 + n, 60)}" for n in range(40)]
    input_counts = []

    def reject_all_pairs(pairs_df, texts_df, _):
        input_counts.append(texts_df.count())
        return pairs_df.select("a", "b").limit(0)

    monkeypatch.setattr(near_duplicates, "_verified", reject_all_pairs)
    find_near_duplicates(
        documents(spark, [*texts, generate_text(4, 50), None, ""]), config
    )
    corpus_count, unresolved_count, final_pass_count = input_counts
    assert 0 < unresolved_count == final_pass_count <= len(texts) < corpus_count
    assert n_texts.value == corpus_count + unresolved_count


@pytest.mark.parametrize("a, b", [("0L", "id"), ("id", "0L")])
def test_hot_key_pairs_are_split_into_bounded_groups(spark, a, b):
    pairs_df = spark.range(1, 5_001).selectExpr(
        f"{a} AS a", "5000L AS a_size", f"{b} AS b", "5000L AS b_size"
    )
    group_sizes = [
        row["count"]
        for row in near_duplicates._group_pairs(pairs_df)
        .groupBy("group")
        .count()
        .collect()
    ]
    assert sum(group_sizes) == 5_000
    assert max(group_sizes) * 5_000 < 1.25 * near_duplicates._SHINGLES_PER_VERIFIER


def test_small_pair_set_for_one_document_is_distributed_across_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    pairs_df = spark.range(1, 1_001).selectExpr(
        "0L AS a", "50L AS a_size", "id AS b", "50L AS b_size"
    )
    group_sizes = [
        row["count"]
        for row in near_duplicates._group_pairs(pairs_df)
        .groupBy("group")
        .count()
        .collect()
    ]
    assert max(group_sizes) < 3 * 1_000 / n_cores


def test_job_matches_brute_force(spark, small_data_dir):
    texts = {row["doc_id"]: row["text"] for row in load(small_data_dir, "documents")[0]}
    assert set(
        collect_tuples(jobs.near_duplicates(spark, small_data_dir))
    ) == brute_force_near_duplicates(texts)
