"""Profile the strings a conversion would produce, to help choose its settings and size the sink.

Each profile takes unconverted records and aggregates them map-side. The strings are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from sinkready.functions.render import to_text
from sinkready.functions.sql import identifier
from sinkready.settings import DEFAULTS, Dialect, Settings

_SKETCH_BITS = 14  # 0.8% standard error at 8 KiB per HLL sketch


def text_bytes(schema: StructType, settings: Settings = DEFAULTS) -> Column:
    """Return the total UTF-8 byte length of the converted fields in a row with the given ``schema``."""
    sizes = [
        octet_length(_text(field, settings))
        for field in _get_converted_fields(schema, settings)
    ]
    return sum(sizes, lit(0).cast("bigint"))


def profile_size_by_dialect(
    records: DataFrame, dialects: Sequence[Dialect], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the string count, total length and maximum length per converted field and dialect."""
    field_dialect_pairs = [
        (field, dialect)
        for field in _get_converted_fields(records.schema, settings)
        for dialect in dialects
    ]
    serialized = records.select(
        *(
            to_text(field, dialect, settings.wrapper).alias(f"_{i}")
            for i, (field, dialect) in enumerate(field_dialect_pairs)
        )
    )
    stats = [
        struct(
            lit(field.name).alias("field_name"),
            lit(dialect.value).alias("dialect"),
            expr("count(*) AS texts"),
            expr(f"sum(octet_length(_{i})) AS total_bytes"),
            expr(f"bigint(max(octet_length(_{i}))) AS max_bytes"),
            expr(f"bigint(max(length(_{i}))) AS max_chars"),
        )
        for i, (field, dialect) in enumerate(field_dialect_pairs)
    ]
    return (
        serialized.agg(array(*stats).alias("_figures"))
        .select(inline("_figures"))
        .filter(col("texts") > 0)
    )


def compute_size_quantiles(
    records: DataFrame, percentiles: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the string count (``texts``) and exact UTF-8 length percentiles (``p<n>``) per converted field.

    Percentiles come from a histogram, which stays small because k distinct lengths require k^2/2 bytes of text.
    """
    sizes = [
        struct(
            lit(field.name).alias("field_name"),
            octet_length(_text(field, settings)).alias("size"),
        )
        for field in _get_converted_fields(records.schema, settings)
    ]
    histogram = (
        records.select(inline(array(*sizes))).groupBy("field_name", "size").count()
    )
    field_window = Window.partitionBy("field_name")
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(field_window.orderBy("size")),
            "texts": F.sum("count").over(field_window),
        }
    )
    return ranked.groupBy("field_name", "texts").agg(
        *(
            expr(f"bigint(min(size) FILTER (WHERE rank * 100 >= texts * {n})) AS p{n}")
            for n in percentiles
        )
    )


def distinct_texts(
    records: DataFrame, group_column: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count strings (``texts``) and estimate their cardinality (``distinct_texts``) per group and converted field."""
    stats = [
        struct(
            lit(field.name).alias("field_name"),
            count("*").alias("texts"),
            hll_sketch_estimate(
                hll_sketch_agg(identifier(field.name), _SKETCH_BITS)
            ).alias("distinct_texts"),
        )
        for field in _get_converted_fields(records.schema, settings)
    ]
    hashes = [
        xxhash64(_text(field, settings)).alias(field.name)
        for field in _get_converted_fields(records.schema, settings)
    ]
    grouped = (
        records.select(group_column, *hashes)
        .groupBy(group_column)
        .agg(array(*stats).alias("_figures"))
    )
    return grouped.select(group_column, inline("_figures"))


def fit_size_model(
    records: DataFrame,
    feature_columns: Mapping[str, str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a least-squares regression of a row's text size on the element counts of its arrays and maps.

    ``feature_columns`` maps each coefficient name to its array or map column. The single result row
    has ``row_count``, ``intercept``, the coefficients and ``rmse``; all but the count are NULL if
    the fit is not unique. Spark sums the cross products exactly, and the small system of normal
    equations is solved with rational arithmetic, so the uniqueness check needs no tolerance.
    """
    counts = [
        greatest(size(identifier(column)), lit(0))
        for column in feature_columns.values()
    ]
    variables = [lit(1), *counts, text_bytes(records.schema, settings)]
    indices = range(len(variables))
    sums = (
        records.select(
            *(
                variable.cast("bigint").alias(f"_{i}")
                for i, variable in enumerate(variables)
            )
        )
        .selectExpr(
            *(
                f"sum(CAST(_{i} * _{j} AS DECIMAL(28, 0))) AS _{i}_{j}"
                for i in indices
                for j in indices
                if i <= j
            )
        )
        .first()
    )
    gram_matrix = [
        [Fraction(sums[f"_{min(i, j)}_{max(i, j)}"] or 0) for j in indices]
        for i in indices
    ]
    row_count = int(gram_matrix[0][0])
    names = ["intercept", *feature_columns, "rmse"]
    fit = _solve_least_squares(gram_matrix) or [None] * len(names)
    return records.sparkSession.range(1, numPartitions=1).select(
        lit(row_count).cast("bigint").alias("row_count"),
        *(lit(value).cast("double").alias(name) for name, value in zip(names, fit)),
    )


def _solve_least_squares(gram_matrix: list[list[Fraction]]) -> list[float] | None:
    """Compute the coefficients and RMSE from the Gram matrix of (1, features..., target)."""
    rows = list(gram_matrix)
    for k in range(len(rows) - 1):
        # In a Gram matrix, a zero pivot means that the feature is linearly dependent on earlier ones.
        if rows[k][k] == 0:
            return None
        pivot_row = [value / rows[k][k] for value in rows[k]]
        rows = [
            pivot_row if i == k else [a - row[k] * b for a, b in zip(row, pivot_row)]
            for i, row in enumerate(rows)
        ]
    *coefficients, squared_error = (row[-1] for row in rows)
    return [*map(float, coefficients), math.sqrt(squared_error / gram_matrix[0][0])]


def _get_converted_fields(schema: StructType, settings: Settings) -> list[StructField]:
    return [field for field in schema if settings.converts(field)]


def _text(field: StructField, settings: Settings) -> Column:
    return to_text(field, settings.dialect, settings.wrapper)
