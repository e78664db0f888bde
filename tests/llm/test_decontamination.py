import random

import numpy as np
import pytest

from sinkready.llm import jobs
from sinkready.llm.decontamination import (
    OverlapConfig,
    PassageIndex,
    find_contamination,
    normalised,
)
from tests.helpers import load
from tests.llm.corpus import index_by_id, documents, make_df, generate_text


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using unbanded DP."""
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[1:] + 1, costs[:-1] + (code_points != ord(char))),
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def add_typos(text, n_edits, rng):
    """Corrupt ``text`` with random insertions, deletions and substitutions."""
    for _ in range(n_edits):
        position, (n_deleted, replacement) = rng.randrange(len(text)), rng.choice(
            [(0, "#"), (1, ""), (1, "#")]
        )
        text = text[:position] + replacement + text[position + n_deleted :]
    return text


def test_passage_search_finds_all_matches_with_exact_edit_distances():
    rng, config = random.Random(1), OverlapConfig()
    passages = [
        generate_text(n, 40)[: rng.choice([30, 45, 99, 100])] for n in range(6)
    ] + ["ab" * 50]
    texts = []
    for n in range(150):
        passage = rng.choice(passages)
        edits = max(config.edits(len(passage)) + rng.randint(-2, 2), 0)
        texts.append(
            generate_text(n + 10, n % 7)
            + add_typos(passage, edits, rng)
            + generate_text(n + 200, n % 5)
        )
    texts += [passages[0][:20], passages[0][20:], ""]
    texts += ["".join("#" if i % 10 == 6 else c for i, c in enumerate(passages[6]))]

    actual = {}
    for match in PassageIndex(passages, config).search(texts):
        for text, passage, edits in zip(*match):
            actual[text, passage] = min(edits, actual.get((text, passage), edits))
    distances = {
        (t, p): min_substring_edit_distance(pattern, text)
        for t, text in enumerate(texts)
        for p, pattern in enumerate(passages)
    }
    assert actual == {
        (t, p): edits
        for (t, p), edits in distances.items()
        if edits <= config.edits(len(passages[p]))
    }
    assert 60 < len(actual) < 150


@pytest.mark.parametrize("passages_per_scan", [20_000, 5])
def test_detects_full_partial_and_reformatted_benchmark_items(spark, passages_per_scan):
    long_item = generate_text(1, 60)
    short_item = generate_text(2, 12)
    null_id_item = generate_text(3, 20)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, "yes"),
        (4, None),
        (None, null_id_item),
    ]
    texts = [
        f"{generate_text(4, 50_000)} {long_item[150:]}",
        short_item.upper().replace(" ", " \n") + long_item,
    ]
    texts += [null_id_item, long_item[:60], "yes", None]
    benchmark_df = make_df(spark, items, "item_id BIGINT, text STRING")
    rows_by_id = index_by_id(
        find_contamination(
            documents(spark, texts), benchmark_df, passages_per_scan=passages_per_scan
        )
    )
    expected = [
        (True, [1]),
        (True, [1, 2]),
        (True, []),
        (False, []),
        (False, []),
        (False, []),
    ]
    assert [
        (rows_by_id[n]["contaminated"], rows_by_id[n]["item_ids"]) for n in range(6)
    ] == expected


def test_rejects_config_with_vacuous_qgram_bound():
    with pytest.raises(ValueError, match="q-gram"):
        OverlapConfig(edit_percent=20)


def test_job_flags_all_exact_matches_with_few_extra_documents(spark, data_dir):
    items = [normalised(row["text"]) for row in load(data_dir, "benchmark")[0]]
    texts = {
        row["doc_id"]: normalised(row["text"] or "")
        for row in load(data_dir, "documents")[0]
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for doc_id, row in index_by_id(jobs.benchmark_overlap(spark, data_dir)).items()
        if row["contaminated"]
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
