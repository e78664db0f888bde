"""Profiling and audit reports for choosing settings, sizing a sink and detecting problems before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sinkready.operators.audits import (
    find_frequent_keys,
    find_lossy_values,
    count_round_trip_losses,
    find_inconsistently_ordered_keys,
)
from sinkready.operators.daily import with_utc_day
from sinkready.operators.flatten import select_non_tombstone_values
from sinkready.operators.profiles import (
    distinct_texts,
    fit_size_model,
    profile_size_by_dialect,
    compute_size_quantiles,
)
from sinkready.plans.tables import read_table
from sinkready.settings import PLAIN_JSON, Dialect, Settings


def dialect_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the serialised size of each nested entity field by JSON dialect."""
    return profile_size_by_dialect(
        _read_entities(spark, data_dir),
        [Dialect.PLAIN, Dialect.RELAXED, Dialect.EXTENDED],
    )


def text_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 serialised size of each field, to help choose column widths."""
    return compute_size_quantiles(_read_entities(spark, data_dir), [50, 90, 99])


def distinct_texts_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct serialised values per field and day. Low cardinality means a lookup table would save space."""
    entities_df = select_non_tombstone_values(
        with_utc_day(read_table(spark, data_dir, "entity_records")), "msg_day"
    )
    return distinct_texts(entities_df, "msg_day", PLAIN_JSON)


def text_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bytes added to a row per element, flag and attribute, to forecast sink storage."""
    feature_columns = {
        "per_element": "sub_elements",
        "per_flag": "flags",
        "per_attr": "attrs",
    }
    return fit_size_model(_read_entities(spark, data_dir), feature_columns)


def lossy_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find typed values that JSON or common JSON parsers cannot represent exactly."""
    columns = (
        "f_int64",
        "f_float32",
        "f_float64",
        "l_float64",
        "f_ts",
        "f_local_ts",
        "l_ts",
        "f_wide",
    )
    return find_lossy_values(
        read_table(spark, data_dir, "typed_rows"), "row_id", columns
    )


def round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per nested column that do not round-trip through extended JSON. Run before retiring a source."""
    return count_round_trip_losses(
        read_table(spark, data_dir, "nested_rows"), Settings(mode="EXTENDED")
    )


def key_text_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device keys with inconsistent tag order, which would produce multiple sink rows for the same key."""
    return find_inconsistently_ordered_keys(
        read_table(spark, data_dir, "keyed_records")
    )


def frequent_key_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serialised device keys that account for at least 1% of writes and would be hot keys in the sink."""
    return find_frequent_keys(
        read_table(spark, data_dir, "keyed_records"), 0.01, PLAIN_JSON
    )


def _read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_non_tombstone_values(read_table(spark, data_dir, "entity_records"))
