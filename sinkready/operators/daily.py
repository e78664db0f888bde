"""A flat table partitioned by the UTC date of ``msg_ts``, with a separate partition for NULL dates.

Each day is subpartitioned by load ID. The load log in ``_loads`` records the date range of each
completed load, and reads use the latest load that covers each day. Loads are therefore atomic,
including on days for which they have no rows, and existing data files are never modified or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.types import StringType, StructType

from sinkready.bounds import collect_metadata, metadata_frame
from sinkready.functions import sql
from sinkready.operators.flatten import flatten_value
from sinkready.settings import DEFAULTS, Settings
from sinkready.sinks.files import read_stored, overwrite_partitions
from sinkready.sinks.tables import VersionedTable

_LOAD_LOG_SCHEMA = "number INT, load_id STRING, first DATE, last DATE, columns STRING"


def with_utc_day(messages: DataFrame) -> DataFrame:
    """Add the UTC date as ``msg_day``. A plain cast to date would use the session time zone."""
    return messages.withColumn(
        "msg_day", expr("date_from_unix_date(int(floor(unix_seconds(msg_ts) / 86400)))")
    )


def is_loaded(spark: SparkSession, path: str) -> bool:
    """Return whether a full load has completed."""
    return _get_load_log_table(spark, path).exists()


def load_days(
    messages: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all non-tombstone messages and return the table as stored."""
    return _load(messages, path, settings, [], None, None)


def backfill_days(
    messages: DataFrame,
    path: str,
    start_date: dt.date,
    end_date: dt.date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reload the days from ``start_date`` to ``end_date`` inclusive, and return the whole table as stored.

    Only that range is read. Days in the range that no longer have messages become empty.
    """
    start_ts, end_ts = (
        dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        for day in (start_date, end_date + dt.timedelta(days=1))
    )
    full_load, *backfills = _read_load_log(messages.sparkSession, path)
    prior_loads = [
        full_load,
        *(
            load
            for load in backfills
            if load.first < start_date or load.last > end_date
        ),
    ]
    in_range_df = messages.filter(
        (col("msg_ts") >= start_ts) & (col("msg_ts") < end_ts)
    )
    return _load(in_range_df, path, settings, prior_loads, start_date, end_date)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the table, pruning the partitions of superseded or incomplete loads."""
    full_load, *backfills = loads = _read_load_log(spark, path)
    backfill_cases = [
        (f"msg_day BETWEEN '{b.first}' AND '{b.last}'", sql.literal(b.load_id))
        for b in reversed(backfills)
    ]
    schema = StructType.fromDDL(loads[-1].columns).add("load_id", StringType())
    current_load_id = sql.case_when(backfill_cases, sql.literal(full_load.load_id))
    return (
        read_stored(spark, path, schema)
        .filter(f"load_id = {current_load_id}")
        .drop("load_id")
    )


def _load(
    messages: DataFrame,
    path: str,
    settings: Settings,
    prior_loads: list,
    start_date: dt.date | None,
    end_date: dt.date | None,
) -> DataFrame:
    spark = messages.sparkSession
    load_id = uuid.uuid4().hex
    flat_df = flatten_value(
        with_utc_day(messages.filter(isnotnull("msg_value"))), settings
    )
    overwrite_partitions(
        flat_df.withColumn("load_id", lit(load_id)), path, "msg_day", "load_id"
    )
    entry = (
        prior_loads[-1].number + 1 if prior_loads else 1,
        load_id,
        start_date,
        end_date,
        sql.type_name(flat_df.schema),
    )
    _get_load_log_table(spark, path).replace(
        metadata_frame(spark, [*prior_loads, entry], _LOAD_LOG_SCHEMA)
    )
    return read_days(spark, path)


def _read_load_log(spark: SparkSession, path: str) -> list:
    return sorted(
        collect_metadata(_get_load_log_table(spark, path).read(), "backfills")
    )


def _get_load_log_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/_loads")
