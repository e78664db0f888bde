import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sinkready.llm import jobs, sorted_runs
from sinkready.llm.repeated_passages import remove_repeated_passages
from tests.helpers import load
from tests.llm.corpus import index_by_id, documents, generate_text


def brute_force_deduplicate_passages(texts, window_size):
    """Count every byte window, then yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )


def assert_matches_brute_force(spark, texts, window_size, **options):
    actual = index_by_id(
        remove_repeated_passages(documents(spark, texts), window_size, **options)
    )
    for doc_id, (spans, kept_bytes) in enumerate(
        brute_force_deduplicate_passages(texts, window_size)
    ):
        assert [
            (span["start"], span["stop"]) for span in actual[doc_id]["removed_spans"]
        ] == spans
        assert actual[doc_id]["kept_bytes"] == kept_bytes


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=7
    )
)
def test_loser_tree_merges_runs_and_reports_common_prefix_lengths(runs):
    merged = list(
        sorted_runs.merge([sorted_runs.front_code(sorted(run)) for run in runs])
    )
    strings = sorted(string for run in runs for string in run)
    assert [string for _, _, string in merged] == strings
    assert [lcp for _, lcp, _ in merged] == [
        len(os.path.commonprefix(p)) for p in zip([b"", *strings], strings)
    ]
    assert all(string in runs[run_index] for run_index, _, string in merged)


def test_loser_tree_skips_known_prefix_in_comparisons(monkeypatch):
    strings = [b"x" * 500 + b"%04d" % number for number in range(400)]
    runs = [
        list(sorted_runs.front_code(strings[run_index::8])) for run_index in range(8)
    ]
    suffix_lengths = []
    original = sorted_runs.common_prefix
    monkeypatch.setattr(
        sorted_runs,
        "common_prefix",
        lambda a, b, start: suffix_lengths.append(len(a) - start)
        or original(a, b, start),
    )
    assert len(list(sorted_runs.merge(runs))) == 400
    assert sum(length > 4 for length in suffix_lengths) == 7


def test_removes_only_repeated_passages_of_at_least_200_bytes(spark):
    letters = "".join(random.Random(1).choices("abcdefghij", k=900))
    below_min = letters[:199]
    at_min = letters[200:400]
    intra_doc = letters[400:650]
    texts = [
        f"1{below_min}1",
        f"2{below_min}2",
        f"3{at_min}3",
        at_min,
        f"{intra_doc}|{intra_doc}",
        letters[650:800],
        letters[800:],
    ]
    texts += [
        letters[650:],
        "a" * 200,
        "b" * 201,
        "é" * 150,
        "\0" * 230,
        None,
        "",
        generate_text(1, 300),
        generate_text(1, 300),
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("suffixes_per_task", [50_000, 40])
def test_overlapping_excerpts_and_passage_shared_by_all_documents(
    spark, suffixes_per_task
):
    rng = random.Random(2)
    source = generate_text(2, 400)
    shared_passage = generate_text(3, 16)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(15, 60)]

    texts = [
        f"{sample_excerpt()}{generate_text(n, 3)}{shared_passage}{sample_excerpt()}"
        for n in range(50)
    ]
    assert_matches_brute_force(spark, texts, 30, suffixes_per_task=suffixes_per_task)


def test_binary_alphabet_and_text_longer_than_one_chunk(spark):
    rng = random.Random(3)
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices("a\0", k=length)) for length in (70_000, 300, 28, 27)],
        28,
    )


def test_job_reports_digest_of_remaining_bytes(spark, small_data_dir):
    rows, _ = load(small_data_dir, "documents")
    actual = index_by_id(jobs.repeated_passages(spark, small_data_dir))
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_deduplicate_passages([row["text"] for row in rows], 200)
    ):
        size = len((row["text"] or "").encode())
        expected = (
            row["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        assert tuple(actual[row["doc_id"]].values()) == expected
