"""Profile the structure of schemaless JSON documents."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from sinkready.functions import json_paths

cloudpickle.register_pickle_by_value(json_paths)


def profile_json_paths(
    df: DataFrame,
    group_column: str,
    json_column: str,
    *,
    extended: bool = False,
    detailed: bool = False,
) -> DataFrame:
    """Profile non-null JSON documents, returning one row per ``group_column`` (a string), ``path`` and ``kind``.

    Paths start at ``$``; an object field appends a dot and its name, and an array element appends ``[]``.
    ``occurrences`` counts values, ``documents`` counts documents containing at least one, and
    ``members`` counts object fields. An invalid JSON document is counted once, as ``not_json``.

    With ``extended``, documents are read as wrapped Extended JSON: the wrapper is stripped, each type tag
    counts as a single value of its own kind, and other documents are skipped. ``detailed`` quotes field names
    as JSON strings to distinguish a field named ``a.b`` from ``b`` nested in ``a``. It also classifies numbers
    by the types that can represent them: bigint or double (``integer``), only bigint (``long``),
    double (``number``) or neither (``wide``).

    Documents are scanned once and aggregated map-side; only counts are shuffled.
    """
    count_paths = partial(json_paths.count_paths, extended=extended, detailed=detailed)
    partial_counts = (
        df.filter(isnotnull(json_column))
        .select(group_column, json_column)
        .mapInArrow(count_paths, json_paths.COUNTS_SCHEMA)
    )
    totals = (
        F.sum(name).alias(name) for name in ("occurrences", "documents", "members")
    )
    return partial_counts.groupBy(
        col("source").alias(group_column), "path", "kind"
    ).agg(*totals)
