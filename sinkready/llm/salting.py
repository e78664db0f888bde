"""A lookup join and a per-key aggregate for keys as unevenly used as words are."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sinkready.bounds import MAX_BROADCAST_ROWS, MAX_METADATA_ROWS, find_hot_keys
from sinkready.storage import staged

MIN_ROWS_PER_SALT = 100
# A window moves a key with more rows than this into a second buffer, beside the sort's.
MAX_WINDOW_ROWS = 4096
_ROWS_PER_PROBE = 256


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """The inner join on ``key`` with a ``table`` of any size that has one row per key.

    Each key's rows are dealt by ``spread_by`` into as many parts as their number calls for, and its
    table row is copied to each part. Only those numbers are broadcast, under hashes of the keys, and
    parts are so large that fewer than ``MAX_BROADCAST_ROWS`` keys can need more than one.
    ``rows`` is read three times, so it should be cheap to compute.
    """
    part_size = max(rows.count() // MAX_BROADCAST_ROWS + 1, MIN_ROWS_PER_SALT)
    uses = rows.groupBy(xxhash64(key).alias("hash")).count()
    busy = uses.filter(col("count") > part_size).select(
        "hash", ceil(col("count") / part_size).alias("parts")
    )

    def with_parts(side: DataFrame, name: str) -> DataFrame:
        packed = side.select(
            col(key).alias("key"), struct(*side.drop(key).columns).alias(name)
        )
        return packed.join(
            broadcast(busy), xxhash64("key") == col("hash"), "left"
        ).fillna(1, "parts")

    parts = col("parts")
    own_salt = pmod(xxhash64(col("row")[spread_by]), parts)
    all_salts = sequence(lit(0), parts - 1)
    dealt = with_parts(rows, "row").select("key", "row", own_salt.alias("salt"))
    copied = with_parts(table, "entry").select(
        "key", "entry", explode(all_salts).alias("salt")
    )
    return dealt.join(copied, ["key", "salt"]).select(
        col("key").alias(key), "row.*", "entry.*"
    )


def with_key_aggregate(
    rows: DataFrame, key: str, name: str, aggregate: Column, steps: ExitStack
) -> DataFrame:
    """All ``rows``, each with the ``aggregate`` of the rows that have its ``key``, which is never null.

    A window does that in one shuffle, where grouping and joining back take two, but it gathers a
    key's rows in one task. So the busiest keys are reduced within tasks and broadcast instead. They
    are picked from a sample, which decides a key's route and never its value. ``rows`` is read up to
    four times, so it should be cheap to compute, and the result lasts as long as ``steps``.
    """
    probes = rows.select(key).sample(1 / _ROWS_PER_PROBE, seed=0)
    busy = (
        find_hot_keys(probes, key, MAX_WINDOW_ROWS // _ROWS_PER_PROBE)
        .orderBy(desc("count"))
        .limit(MAX_METADATA_ROWS)
    )
    totals = (
        rows.join(broadcast(busy), key, "left_semi")
        .groupBy(key)
        .agg(aggregate.alias(name))
    )
    totals = broadcast(steps.enter_context(staged(totals)))
    others = rows.join(totals, key, "left_anti").withColumn(
        name, aggregate.over(Window.partitionBy(key))
    )
    return others.unionByName(rows.join(totals, key))
