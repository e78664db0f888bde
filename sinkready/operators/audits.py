"""Pre-load audits for values and keys that would cause problems once serialized to text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sinkready.functions import sql
from sinkready.functions.leaves import significant_digits
from sinkready.functions.maps import render_canonical
from sinkready.functions.parse import parse_text
from sinkready.functions.render import render_text
from sinkready.messages import message_id_columns
from sinkready.operators.flatten import flatten_key
from sinkready.settings import DEFAULTS, Dialect, Settings, is_nested

MAX_SAFE_INTEGER = (
    2**53 - 1
)  # readers that parse numbers as doubles lose precision above this
MAX_DECIMAL_DIGITS = (
    34  # precision of the Decimal128 type used by Extended JSON readers
)


def find_lossy_values(
    df: DataFrame, key_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, ``column_name`` and ``risk``, with the number of ``hits`` at any nesting depth.

    The risks are ``unsafe_integer``, ``non_finite`` (JSON has no NaN or infinity),
    ``sub_millisecond`` (timestamps are serialized with millisecond precision) and ``wide_decimal``.
    """
    findings = [
        f"({sql.literal(name)} AS column_name, '{risk}' AS risk, {hits} AS hits)"
        for name in columns
        for risk, hits in _count_risk_hits(
            sql.identifier(name), df.schema[name].dataType
        ).items()
    ]
    findings_array = f"CAST(array({', '.join(findings)}) AS ARRAY<STRUCT<column_name: STRING, risk: STRING, hits: INT>>)"
    return df.select(key_column, inline(expr(findings_array))).filter(col("hits") > 0)


def count_round_trip_losses(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the serialized values (``texts``) and round-trip mismatches (``altered``) for each converted column."""
    dialect = settings.dialect

    def is_altered(field: StructField) -> sql.Sql:
        value = sql.identifier(field.name)
        serialized = render_text(value, field, dialect)
        parsed = sql.bind(
            serialized, lambda text: parse_text(text, field, dialect, check=False)
        )
        return sql.bind(
            parsed,
            lambda result: f"NOT {_null_safe_equal(f'{result}.value', value, field.dataType)}",
        )

    fields = [field for field in df.schema if settings.converts(field)]
    mismatch_flags = df.selectExpr(
        *(f"{is_altered(field)} AS _{i}" for i, field in enumerate(fields))
    )
    metrics = (
        f"({sql.literal(field.name)} AS column_name, count(*) AS texts, count_if(_{i}) AS altered)"
        for i, field in enumerate(fields)
    )
    return mismatch_flags.selectExpr(f"array({', '.join(metrics)}) AS _figures").select(
        inline("_figures")
    )


def find_inconsistently_ordered_keys(messages: DataFrame) -> DataFrame:
    """Find keys whose map entries appear in different orders, which would create duplicate sink rows.

    Each key is returned as plain JSON with sorted entries, along with its counts of distinct
    serializations (``spellings``) and distinct ``messages``.
    """
    key_field = messages.schema["msg_key"]
    canonical_key = sql.named_struct(
        (
            field.name,
            (
                render_canonical(field_expr, field)
                if is_nested(field.dataType)
                else field_expr
            ),
        )
        for field, field_expr in zip(
            key_field.dataType, sql.members("msg_key", key_field.dataType)
        )
    )
    id_columns = message_id_columns(messages)
    topic_columns = id_columns[:-2]
    return (
        messages.filter(isnotnull("msg_key"))
        .select(*id_columns, "msg_key")
        .dropDuplicates(id_columns)
        .selectExpr(
            *topic_columns,
            f"{canonical_key} AS _key",
            f"{render_text('msg_key', key_field, Dialect.PLAIN)} AS _spelling",
        )
        .groupBy(*topic_columns, "_key")
        .agg(
            count_distinct("_spelling").alias("spellings"), count("*").alias("messages")
        )
        .filter(col("spellings") > 1)
        .select(*topic_columns, "_key.*", "spellings", "messages")
    )


def find_frequent_keys(
    messages: DataFrame, min_share: float, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find converted keys that account for at least ``min_share`` of all keyed ``writes``, with exact counts.

    Key cardinality can be as high as the message count, so not every key is counted. The first pass builds
    a fixed-size heavy-hitters sketch with no false negatives, and the second counts only those candidates.
    """
    keys = flatten_key(
        messages.filter(isnotnull("msg_key")).select("msg_key"), settings
    )
    hashed = keys.select(struct("*").alias("_key")).withColumn(
        "_hash", xxhash64("_key")
    )
    candidates = hashed.freqItems(["_hash"], min_share / 2).first()[0]
    counts = hashed.groupBy(
        when(col("_hash").isin(candidates), col("_key")).alias("_key")
    ).count()
    summary = counts.agg(
        collect_list(struct("_key", "count")).alias("_counts"),
        F.sum("count").alias("_total"),
    )
    return (
        summary.select(inline("_counts"), "_total")
        .filter(isnotnull("_key") & (col("count") / col("_total") >= min_share))
        .select("_key.*", col("count").alias("writes"))
    )


def _null_safe_equal(left: sql.Sql, right: sql.Sql, data_type: DataType) -> sql.Sql:
    """Build a recursive null-safe equality expression, since Spark cannot compare maps natively."""
    match data_type:
        case StructType():
            pairs = zip(
                sql.members(left, data_type), sql.members(right, data_type), data_type
            )
            condition = " AND ".join(
                [
                    "true",
                    *(_null_safe_equal(a, b, field.dataType) for a, b, field in pairs),
                ]
            )
        case MapType():
            values_equal = _null_safe_equal(
                f"map_values({left})",
                f"map_values({right})",
                ArrayType(data_type.valueType),
            )
            condition = f"map_keys({left}) = map_keys({right}) AND {values_equal}"
        case ArrayType():
            elements_equal = sql.lambda_expr(
                lambda a, b: _null_safe_equal(a, b, data_type.elementType), arity=2
            )
            condition = f"size({left}) = size({right}) AND NOT array_contains(zip_with({left}, {right}, {elements_equal}), false)"
        case _:
            return f"({left} <=> {right})"
    return f"IF({left} IS NULL OR {right} IS NULL, {left} IS NULL AND {right} IS NULL, {condition})"


def _count_risk_hits(value: sql.Sql, data_type: DataType) -> dict[str, sql.Sql]:
    """Map each risk that applies to ``data_type`` to an expression counting the affected values in ``value``."""
    match data_type:
        case StructType():
            terms_by_risk = defaultdict(list)
            for field, field_expr in zip(data_type, sql.members(value, data_type)):
                for risk, hits in _count_risk_hits(field_expr, field.dataType).items():
                    terms_by_risk[risk].append(hits)
            return {risk: " + ".join(terms) for risk, terms in terms_by_risk.items()}
        case MapType():
            return _count_risk_hits(
                f"map_values({value})", ArrayType(data_type.valueType)
            )
        case ArrayType():
            element_hits = _count_risk_hits("_item", data_type.elementType)
            return {
                risk: f"ifnull(aggregate({value}, 0, (_sum, _item) -> _sum + {hits}), 0)"
                for risk, hits in element_hits.items()
            }
        case LongType():
            risk, condition = (
                "unsafe_integer",
                f"{value} < -{MAX_SAFE_INTEGER} OR {value} > {MAX_SAFE_INTEGER}",
            )
        case FloatType() | DoubleType():
            risk, condition = (
                "non_finite",
                f"isnan({value}) OR abs({value}) = double('Infinity')",
            )
        case TimestampType() | TimestampNTZType():
            risk, condition = (
                "sub_millisecond",
                f"unix_micros(CAST({value} AS TIMESTAMP_LTZ)) % 1000 != 0",
            )
        case DecimalType() if data_type.precision > MAX_DECIMAL_DIGITS:
            risk, condition = (
                "wide_decimal",
                f"length({significant_digits(value)}) > {MAX_DECIMAL_DIGITS}",
            )
        case _:
            return {}
    return {risk: f"IF({condition}, 1, 0)"}
