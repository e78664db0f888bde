"""Jobs that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from sinkready import storage
from sinkready.llm.decontamination import find_contamination
from sinkready.llm.language_model import score_language
from sinkready.llm.mixing import Mixture, mix_sources
from sinkready.llm.near_duplicates import find_near_duplicates
from sinkready.llm.personal_data import find_personal_data, train_span_model
from sinkready.llm.quality import MEASURES, score_quality, train_quality
from sinkready.llm.repeated_lines import remove_repeated_lines
from sinkready.llm.repeated_passages import remove_repeated_passages
from sinkready.llm.url_filter import Rule, count_page_words, filter_urls
from sinkready.llm.warc import RECORD_ID_PREFIX, read_warc, write_warc

MIXTURE = Mixture(
    domains={f"src{i}": "reference" if i < 16 else "books" for i in range(12, 20)},
    other_domain="web",
    domain_weights={"web": 0.5, "reference": 0.3, "books": 0.2},
    lang_weights={"en": 4, "de": 1.5, "fr": 1.5, "es": 1.5},
    max_epochs=2,
)

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(_load_texts(spark, sf_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, quality and toxicity probabilities, and filter decision."""
    docs = _load_texts(spark, sf_dir)
    scored = score_quality(docs, train_quality(docs, table(spark, sf_dir, "labels")))
    return scored.select(
        "doc_id",
        *MEASURES,
        "base_failed",
        "kept",
        "quality_probability",
        "toxic_probability",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate runs of three or more lines across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(_load_texts(spark, sf_dir))


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-probability under models trained on 80% of the corpus."""
    return score_language(
        _load_texts(spark, sf_dir), crc32(col("doc_id").cast("string")) % 5 == 1
    ).drop("text")


def warc_round_trip(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, with revisit records for duplicate payloads, and read the records back.

    A corrupt record fails the job.
    """
    output_dir = output_dir or storage.new_shared_path(spark, "warc")
    write_warc(table(spark, sf_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir).filter(
        ~col("record_type").eqNullSafe("metadata")
    )
    corrupt_record_error = raise_error(concat_ws(": ", "file", "offset", "error"))
    return records.select(
        when(isnull("error"), _extract_page_id("record_id"))
        .otherwise(corrupt_record_error)
        .alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        _extract_page_id("refers_to").alias("refers_to"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample documents according to ``MIXTURE``, with a token budget equal to the corpus word count."""
    mixed = mix_sources(table(spark, sf_dir, "documents"), MIXTURE)
    return mixed.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "n_taken"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the words in the URL."""
    pages = table(spark, sf_dir, "pages")
    return filter_urls(
        pages.select("page_id", "url"), count_page_words(pages), URL_RULES
    ).drop("url")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matched items."""
    flagged = find_contamination(
        _load_texts(spark, sf_dir), table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "min_edits")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's spans of personal data as ``kind:start:end``, with counts and a digest of the base spans."""
    docs = _load_texts(spark, sf_dir)
    base_spans = F.filter("spans", lambda span: span["is_base"])
    kinds = base_spans["kind"]
    return find_personal_data(docs, train_span_model(docs)).select(
        "doc_id",
        *(
            (size(kinds) - size(array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(_listed(base_spans), 256).alias("base_sha256"),
        _listed(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the rest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_passages(_load_texts(spark, sf_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "documents").select("doc_id", "text")


def _extract_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, f"{RECORD_ID_PREFIX}(-?[0-9]+)>", 1).cast(
        "long"
    )


def _listed(spans: Column) -> Column:
    formatted_spans = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted_spans, ",")
