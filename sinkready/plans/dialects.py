"""Jobs that serialise columns of each data type in each JSON dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct, transform

from sinkready.functions.render import to_text
from sinkready.operators.stringify import declare_times, stringify
from sinkready.plans.tables import read_table
from sinkready.settings import DEFAULTS, MODES, PLAIN_JSON, Settings


def json_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise a struct of all common leaf types as compact JSON, without a wrapper or type tags."""
    return _stringify_columns(_read_nested_rows(spark, data_dir), PLAIN_JSON, "detail")


def json_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the ``detail`` struct in the default relaxed dialect, tagging only values JSON cannot represent."""
    return _stringify_columns(_read_nested_rows(spark, data_dir), DEFAULTS, "detail")


def json_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise nested columns as extended JSON, tagging every number so its type can be recovered."""
    return _stringify_columns(
        _read_nested_rows(spark, data_dir),
        Settings(mode="EXTENDED"),
        "detail",
        "bundles",
    )


def json_shell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise nested columns in the shell dialect, with constructors for longs, decimals, bytes and dates."""
    return _stringify_columns(
        _read_nested_rows(spark, data_dir), Settings(mode="SHELL"), "detail", "bundles"
    )


def json_wrapper_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise four columns with the wrapper key ``value``, so consumers can use the same JSON path for each."""
    return _stringify_columns(
        _read_nested_rows(spark, data_dir),
        Settings(wrapper="value"),
        "title",
        "grid",
        "bundles",
        "by_name",
    )


def wrapped_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise small integers, longs, floats and wide decimals, with one row per record and wrapped mode."""
    return _stringify_per_mode(
        _read_typed_rows(spark, data_dir),
        "f_int8",
        "f_int16",
        "f_int64",
        "f_float32",
        "f_wide",
    )


def wrapped_temporals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise dates, times of day and timestamps, with one row per record and wrapped mode."""
    return _stringify_per_mode(
        _read_typed_rows(spark, data_dir), "f_date", "f_time_ms", "f_ts", "f_local_ts"
    )


def plain_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise nulls as JSON ``null`` at every nesting level, so a converted column is never SQL NULL."""
    return _stringify_columns(
        _read_nested_rows(spark, data_dir),
        PLAIN_JSON,
        "title",
        "grid",
        "bundles",
        "by_slot",
    )


def plain_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise booleans and boolean arrays as plain JSON."""
    return _stringify_columns(
        _read_typed_rows(spark, data_dir), PLAIN_JSON, "f_bool", "l_bool"
    )


def plain_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise integers exactly and floats in their shortest round-trip representation."""
    numeric_columns = (
        "f_int8",
        "f_int16",
        "f_int32",
        "f_int64",
        "f_float32",
        "f_float64",
        "l_float64",
    )
    return _stringify_columns(
        _read_typed_rows(spark, data_dir), PLAIN_JSON, *numeric_columns
    )


def plain_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote and escape strings without parsing them, even if they contain JSON."""
    return _stringify_columns(
        _read_typed_rows(spark, data_dir), PLAIN_JSON, "f_string", "l_string"
    )


def plain_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise binary values as padded base64 without line breaks."""
    return _stringify_columns(
        _read_typed_rows(spark, data_dir), PLAIN_JSON, "f_bytes", "l_bytes"
    )


def plain_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise decimals as unquoted numbers, preserving precision and scale."""
    return _stringify_columns(
        _read_typed_rows(spark, data_dir),
        PLAIN_JSON,
        "f_decimal",
        "f_wide",
        "l_decimal",
    )


def plain_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise dates as ISO 8601 strings."""
    return _stringify_columns(
        _read_typed_rows(spark, data_dir), PLAIN_JSON, "f_date", "l_date"
    )


def plain_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise times of day as ISO 8601 strings, omitting trailing seconds and fractions that are zero."""
    return _stringify_columns(
        _read_typed_rows(spark, data_dir), PLAIN_JSON, "f_time_ms", "l_time_ms"
    )


def plain_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise timestamps as UTC strings with millisecond precision. Bigint epoch microseconds stay numeric."""
    return _stringify_columns(
        _read_typed_rows(spark, data_dir),
        PLAIN_JSON,
        "f_ts",
        "f_local_ts",
        "f_micros",
        "l_ts",
    )


def plain_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise a struct with nested structs, arrays and maps as a single JSON object."""
    return _stringify_columns(_read_nested_rows(spark, data_dir), PLAIN_JSON, "tree")


def plain_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise nested arrays and arrays of structs, preserving order, duplicates and nulls."""
    return _stringify_columns(
        _read_nested_rows(spark, data_dir), PLAIN_JSON, "grid", "bundles"
    )


def plain_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise maps with string, integer, boolean and date keys as JSON objects, preserving entry order."""
    return _stringify_columns(
        _read_nested_rows(spark, data_dir),
        PLAIN_JSON,
        "by_name",
        "by_slot",
        "by_flag",
        "by_day",
    )


def _read_nested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nested_rows")


def _read_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return declare_times(
        read_table(spark, data_dir, "typed_rows"), "f_time_ms", "l_time_ms"
    )


def _stringify_columns(rows: DataFrame, settings: Settings, *columns: str) -> DataFrame:
    return stringify(rows.select("row_id", *columns), settings, include=columns)


def _stringify_per_mode(rows: DataFrame, *columns: str) -> DataFrame:
    mode_structs = [
        struct(
            lit(mode).alias("mode"),
            *(to_text(rows.schema[column], dialect) for column in columns),
        )
        for mode, dialect in MODES.items()
    ]
    # The identity transform stops codegen from putting every conversion in one method, which the JVM would not compile.
    return rows.select(
        "row_id", inline(transform(array(*mode_structs), lambda row: row))
    )
