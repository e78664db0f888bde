"""DuckDB SQL queries that define the expected results of the jobs in :mod:`sinkready.plans.changes`."""

from sinkready.plans import sql_fragments as f


def _latest_readings_sql(source_sql: str) -> str:
    keyed_sql = f"(SELECT *, {f.key_fields(f.wrapped)} FROM {source_sql} WHERE msg_key IS NOT NULL)"
    return f"""
    SELECT topic, device, site, tags, {f.POSITION}, msg_value.note AS note, msg_value.seq AS seq
    FROM {f.latest_per_key(keyed_sql, "topic, device, site, tags")} WHERE msg_value IS NOT NULL
    """


_MESSAGES = f"""
SELECT {f.POSITION}, entity_id, msg_value IS NOT NULL AS live, {f.entity_fields(f.plain)}
FROM {f.distinct_messages("entity_records")} WHERE entity_id IS NOT NULL
"""
_ENTITY_WINDOW = "PARTITION BY entity_id ORDER BY msg_offset, msg_partition"
_CHANGED_FIELD_EXPRS = (
    f"if({name} IS DISTINCT FROM lag({name}) OVER w, '{name}', NULL)"
    for name in ("id", "title", *f.ENTITY_TEXTS)
)

SINK_UPSERT_LOAD = f"""
SELECT entity_id, {f.POSITION}, {f.MSG_TS}, {f.entity_fields(f.wrapped)}
FROM {f.LATEST_ENTITIES} WHERE msg_value IS NOT NULL
"""

TOPIC_KEY_UPSERT = _latest_readings_sql("keyed_records")

CANONICAL_KEY_UPSERT = _latest_readings_sql("""(
        SELECT * REPLACE (
            struct_update(msg_key, tags := map_from_entries(list_sort(map_entries(msg_key.tags)))) AS msg_key
        )
        FROM keyed_records WHERE msg_key IS NOT NULL
    )""")

SINK_MERGE_CHANGES = f"""
SELECT * EXCLUDE (loaded_at), 'kept' AS origin FROM sink_entities ANTI JOIN entity_records USING (entity_id)
UNION ALL
SELECT entity_id, {f.entity_fields(f.plain)}, 'plain', NULL,
    if(entity_id IN (SELECT entity_id FROM sink_entities), 'updated', 'inserted')
FROM {f.LATEST_ENTITIES} WHERE msg_value IS NOT NULL
"""

CHANGED_FIELDS_FEED = f"""
SELECT {f.POSITION}, entity_id,
    CASE WHEN NOT live THEN 'delete' WHEN NOT was_live THEN 'insert' ELSE 'update' END AS change,
    CASE WHEN live AND was_live THEN differing END AS changed
FROM (
    SELECT *, lag(live, 1, false) OVER w AS was_live, concat_ws(',', {", ".join(_CHANGED_FIELD_EXPRS)}) AS differing
    FROM ({_MESSAGES}) WINDOW w AS ({_ENTITY_WINDOW})
)
WHERE differing != ''
"""

SINK_HISTORY_LOAD = f"""
WITH marked AS (
    SELECT *, [title, attrs, holder] IS DISTINCT FROM lag([title, attrs, holder]) OVER ({_ENTITY_WINDOW}) AS opens
    FROM ({_MESSAGES})
), runs AS (
    SELECT entity_id, run, live, title, attrs, holder, min(msg_offset) AS from_offset, count(*) AS messages
    FROM (SELECT *, sum(opens::INT) OVER ({_ENTITY_WINDOW}) AS run FROM marked) GROUP BY ALL
)
SELECT entity_id, (sum(live::INT) OVER w)::BIGINT AS version_no, from_offset, lead(from_offset) OVER w AS to_offset,
    messages, NOT lead(live, 1, true) OVER w AS deleted, title, attrs, holder
FROM runs WINDOW w AS (PARTITION BY entity_id ORDER BY run) QUALIFY live
"""
