import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from sinkready.llm import jobs
from sinkready.llm.quality import MEASURES, score_quality, train_quality
from tests.helpers import load, physical_plan, collect_dicts
from tests.llm.corpus import index_by_id, documents, make_df, generate_text, split_words


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    ]


def get_quality_metrics(row):
    return [row[name] for name in (*MEASURES, "base_failed")]


def test_metrics_match_brute_force_for_edge_case_texts(spark):
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "a b\x1cc 😀 é",
        "#*$%&|<>!",
        "x\n\nx\n \n \nx \nx\r",
        "a a a a",
        "a b c",
    ]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)] + [
        " ".join(unique_words[:n] + unique_words[:25]) for n in (74, 75)
    ]
    texts += [generate_text(1, 60_000)]
    rows_by_id = index_by_id(score_quality(documents(spark, texts), []))
    assert [get_quality_metrics(rows_by_id[n]) for n in range(len(texts))] == [
        brute_force_quality_metrics(text) for text in texts
    ]
    assert all(
        row["kept"] != row["base_failed"] and row["quality_probability"] is None
        for row in rows_by_id.values()
    )


def test_predictions_match_labels_on_held_out_documents(spark, large_data_dir):
    docs_df, labels_df = (
        jobs.table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    is_test = col("doc_id") % 4 == 0
    classifiers = train_quality(docs_df, labels_df.filter(~is_test))
    scored_df = score_quality(
        docs_df.join(labels_df.filter(is_test).dropna(), "doc_id"), classifiers
    )
    rows = [row for row in collect_dicts(scored_df) if not row["base_failed"]]
    assert (
        np.mean([row["kept"] for row in rows if row["quality"] and not row["toxic"]])
        >= 0.98
    )
    assert np.mean([row["kept"] for row in rows if not row["quality"]]) <= 0.1
    assert (
        np.mean([(row["toxic_probability"] > 0.5) == row["toxic"] for row in rows])
        >= 0.95
    )


def test_probabilities_are_calibrated_under_noisy_labels(spark):
    rng = random.Random(1)
    texts = [
        generate_text(n, 60).replace(" ", "!! " if n % 2 else " ") for n in range(1_200)
    ]
    labels = [
        (n, int(rng.random() < (0.2 if n % 2 else 0.8))) for n in range(1_000)
    ] + [(None, 1), (1_001, None)]
    docs_df = documents(spark, texts)
    scored_df = score_quality(
        docs_df,
        train_quality(docs_df, make_df(spark, labels, "doc_id BIGINT, quality INT")),
    )
    held_out_rows = index_by_id(scored_df.filter("doc_id >= 1000"))
    for parity, expected_rate in ((0, 0.8), (1, 0.2)):
        errors = [
            row["quality_probability"] - expected_rate
            for n, row in held_out_rows.items()
            if n % 2 == parity
        ]
        assert np.abs(errors).mean() < 0.1
    assert physical_plan(scored_df.filter("kept")).count("ArrowEvalPython") == 1


def test_job_computes_metrics_for_every_document(spark, small_data_dir):
    rows_by_id = index_by_id(jobs.quality_verdicts(spark, small_data_dir))
    expected = {
        row["doc_id"]: brute_force_quality_metrics(row["text"])
        for row in load(small_data_dir, "documents")[0]
    }
    assert {
        doc_id: get_quality_metrics(row) for doc_id, row in rows_by_id.items()
    } == expected
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
