"""Test every operator and pipeline stage with nulls, duplicate rows, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import col, lit, reverse

import corpus_pipeline
from sinkready.llm.decontamination import find_contamination
from sinkready.llm.language_model import score_language
from sinkready.llm.mixing import Mixture, mix_sources
from sinkready.llm.near_duplicates import find_near_duplicates
from sinkready.llm.personal_data import find_personal_data, train_span_model
from sinkready.llm.quality import score_quality, train_quality
from sinkready.llm.repeated_lines import remove_repeated_lines
from sinkready.llm.repeated_passages import remove_repeated_passages
from sinkready.llm.url_filter import count_page_words, filter_urls
from sinkready.llm.warc import read_warc, write_warc
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import make_df, generate_text

ROWS = [
    (1, generate_text(1, 80), "en", "a", 1),
    (1, generate_text(1, 80), "en", "a", 1),
    (2, generate_text(2, 80), None, None, None),
    (2, None, "de", "b", 0),
    (3, None, None, "a", None),
    (4, "", "en", None, 0),
    (None, generate_text(3, 80), "en", "a", 1),
]

# Column names that collide with the operators' intermediate and output columns.
INTERNAL_COLUMN_NAMES = [
    "_step",
    "_use",
    "row",
    "count",
    "size",
    "rank",
    "leaf",
    "bucket",
    "name",
    "quality",
    "a.b",
]
RESULT_COLUMN_NAMES = [
    "KEPT",
    "spans",
    "removed_spans",
    "n_tokens",
    "held_out",
    "domain",
    "epoch",
    "host",
    "min_edits",
]


def make_labels(docs_df):
    return docs_df.select(
        "doc_id",
        (col("doc_id") % 2).alias("quality"),
        lit(None).cast("int").alias("toxic"),
    )


def make_benchmark_items(docs_df):
    return docs_df.select(col("doc_id").alias("item_id"), reverse("text").alias("text"))


def as_pages(docs_df):
    return docs_df.selectExpr(
        "*", "doc_id AS page_id", "'http://' || source AS url", "text AS html"
    )


EACH_ROW = [1, 1, 2, 2, 3, 4, None]
EACH_ID = [1, 2, 3, 4]
WITH_WORDS = [1, 2]
OPERATORS = {
    "near duplicates": (find_near_duplicates, EACH_ID),
    "quality": (
        lambda df: score_quality(df, train_quality(df, make_labels(df))),
        EACH_ROW,
    ),
    "repeated lines": (remove_repeated_lines, EACH_ID),
    "language model": (lambda df: score_language(df, col("lang") == "en"), EACH_ID),
    "mixing": (lambda df: mix_sources(df, Mixture(max_epochs=1)), WITH_WORDS),
    "urls": (
        lambda df: filter_urls(as_pages(df), count_page_words(as_pages(df))),
        EACH_ROW,
    ),
    "decontamination": (
        lambda df: find_contamination(df, make_benchmark_items(df)),
        EACH_ID,
    ),
    "personal data": (
        lambda df: find_personal_data(df, train_span_model(df)),
        EACH_ROW,
    ),
    "repeated passages": (remove_repeated_passages, EACH_ID),
}

# The mixture upsamples English, so document 1 is repeated in a second epoch.
STAGE_IDS = {"quality": [1, 1, 2, None], "mixing": [1, 1, 2]}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("odd"))
    docs_df = make_df(
        spark,
        ROWS,
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
        2,
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES}
    )
    labels_df = make_labels(docs_df).withColumn("quality", lit(1))
    dfs_by_name = {
        "documents": docs_df,
        "empty": docs_df.limit(0),
        "labels": labels_df,
        "benchmark": make_benchmark_items(docs_df),
    }
    for name, df in dfs_by_name.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return tables_dir


@pytest.fixture
def odd(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


@pytest.fixture
def empty(spark, tables):
    return spark.read.parquet(f"{tables}/empty.parquet")


def assert_valid_output(result_df, empty_result_df, expected_ids):
    rows = collect_dicts(result_df)
    assert sorted((row["doc_id"] for row in rows), key=repr) == expected_ids
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert generate_text(2, 80) in [row["text"] for row in rows]
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(odd, empty, name):
    operator, expected_ids = OPERATORS[name]
    assert_valid_output(operator(odd), operator(empty), expected_ids)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases(spark, odd, empty, tables, name, stage):
    result_df = stage(spark, odd, tables)
    assert_valid_output(
        result_df, stage(spark, empty, tables), STAGE_IDS.get(name, EACH_ID)
    )
    assert name == "mixing" or result_df.dtypes == odd.dtypes


def test_warc_round_trip_handles_edge_cases(spark, odd, empty, tmp_path):
    write_warc(as_pages(odd), f"{tmp_path}/odd")
    write_warc(as_pages(empty), f"{tmp_path}/empty")
    assert collect_tuples(read_warc(spark, f"{tmp_path}/odd"), "record_id") == [
        (f"<urn:page:{n}>",) for n in EACH_ID
    ]
    assert read_warc(spark, f"{tmp_path}/empty").collect() == []
