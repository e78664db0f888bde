import random

from sinkready.llm import jobs, jobs_sql
from sinkready.llm.repeated_lines import remove_repeated_lines
from tests.helpers import assert_matches_sql, load, physical_plan
from tests.llm.corpus import index_by_id, documents, make_df, split_words


def brute_force_deduplicate_lines(texts):
    """Return each document's deduplicated text and removed line count, processing documents in ID order."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = "\n".join(lines[start : start + 3])
            if window in seen and split_words(window):
                removed |= {start, start + 1, start + 2}
            seen.add(window)
        deduplicated = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id] = (None if text is None else deduplicated, len(removed))
    return results


def outcome(result):
    return {
        doc_id: (row["text"], row["n_removed_lines"])
        for doc_id, row in index_by_id(result).items()
    }


def test_overlapping_and_adjacent_windows_merge_into_spans(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "x\na\nb\nc\nd\ny\nc\nd\ne",
        "a\nb\nc\na\nb\nc",
        "a\nb\nz",
    ]
    actual = index_by_id(remove_repeated_lines(documents(spark, texts)))
    assert [actual[n]["text"] for n in range(4)] == [texts[0], "x\ny", "", texts[3]]
    assert actual[1]["removed_spans"] == [
        {"start": 1, "stop": 5},
        {"start": 6, "stop": 9},
    ]
    assert actual[2]["removed_spans"] == [{"start": 0, "stop": 6}]


def test_random_and_edge_case_texts_with_boundary_ids(spark):
    rng = random.Random(1)
    lines = ["a", "b", "A", "a ", "", "é\r"]
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.randint(1, 15))) for n in range(-30, 30)
    }
    texts |= {
        -(2**63): "p\nq\nr",
        2**63 - 1: "p\nq\nr\ns",
        40: None,
        41: "",
        42: "\n" * 9,
        43: "same\n" * 30_000,
    }
    result = remove_repeated_lines(
        make_df(spark, texts.items(), "doc_id BIGINT, text STRING")
    )
    assert outcome(result) == brute_force_deduplicate_lines(texts)


def test_job_matches_brute_force_without_python_workers(spark, data_dir):
    result = jobs.repeated_lines(spark, data_dir)
    assert outcome(result) == brute_force_deduplicate_lines(
        {row["doc_id"]: row["text"] for row in load(data_dir, "documents")[0]}
    )
    assert_matches_sql(result, jobs_sql.REPEATED_LINES, data_dir)
    assert "Python" not in physical_plan(result)
