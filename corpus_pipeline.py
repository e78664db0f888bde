"""Build a training mixture from raw documents in five stages.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage reads the full output of the previous one. Results are written to Parquet between stages,
so losing an executor recomputes at most part of one stage. Every stage except the last preserves
its input columns, including extra ones, and empty input produces empty output. From the second
stage on, rows with a null ``doc_id`` are dropped and rows with the same ``doc_id`` count only once.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from sinkready.llm.decontamination import drop_contaminated
from sinkready.llm.frames import WORD_PATTERN
from sinkready.llm.jobs import MIXTURE, table
from sinkready.llm.mixing import mix_sources
from sinkready.llm.near_duplicates import drop_near_duplicates
from sinkready.llm.quality import score_quality, train_quality
from sinkready.llm.repeated_lines import remove_repeated_lines
from sinkready.storage import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, junk and toxic documents. Null or empty text counts as short."""
    classifiers = train_quality(docs, table(spark, sf_dir, "labels"))
    return (
        score_quality(_pack_documents(docs), classifiers).filter("kept").select("row.*")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, update ``n_chars``, and drop documents that lose all their words."""
    deduped_df = remove_repeated_lines(_pack_documents(docs))
    is_changed = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_changed, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.filter(~is_changed | col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to the target weights, with one row per copy. Documents with no words are dropped."""
    return mix_sources(docs, MIXTURE)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mixture."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the ID and text, plus the full row as a struct so operator output columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Make a training mixture from raw documents."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
