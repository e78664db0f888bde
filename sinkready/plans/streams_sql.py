"""DuckDB SQL for the expected results of the jobs in :mod:`sinkready.plans.streams`."""

from sinkready.plans import sql_fragments as f

_READINGS = f.distinct_messages("keyed_records", f"topic, {f.POSITION}")

STREAM_STRINGIFY = f"""
SELECT topic, {f.POSITION}, {f.MSG_TS}, {f.key_fields(f.wrapped)}, {f.reading_fields(f.wrapped)} FROM keyed_records
"""

STREAM_DATABASE_SINK = f"""
SELECT topic, {f.POSITION}, {f.MSG_TS}, {f.reading_fields(lambda value: f.wrapped(value, "value"))}
FROM {_READINGS} WHERE msg_value IS NOT NULL
"""

STREAM_UPSERT_SINK = f"""
SELECT entity_id, {f.POSITION}, {f.entity_fields(f.plain)} FROM {f.LATEST_ENTITIES} WHERE msg_value IS NOT NULL
"""

STREAM_DROP_REDELIVERIES = f"""
SELECT topic, {f.POSITION}, {f.MSG_TS}, msg_value IS NULL AS tombstone, {f.reading_fields(f.plain)} FROM {_READINGS}
"""

STREAM_HOURLY_VOLUME = f"""
SELECT date_trunc('hour', {f.utc("msg_ts")}) AS hour_start, count(*) AS row_count,
    count(*) - count(msg_value) AS tombstones, sum(size)::BIGINT AS text_bytes, max(size) AS max_row_bytes
FROM (
    SELECT *, {f.entity_fields(f.wrapped)}, strlen(concat({", ".join(f.ENTITY_TEXTS)})) AS size
    FROM entity_records WHERE msg_ts IS NOT NULL
)
GROUP BY ALL
"""
