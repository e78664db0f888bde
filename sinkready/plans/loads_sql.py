"""DuckDB SQL for the expected results of the jobs in :mod:`sinkready.plans.loads`."""

from sinkready.plans import sql_fragments as f

TOPIC_VALUE_LOAD = f"""
SELECT {f.POSITION}, {f.MSG_TS}, entity_id, msg_value IS NULL AS tombstone, {f.entity_fields(f.wrapped)}
FROM entity_records
"""

KEY_VALUE_CHAIN_LOAD = f"""
SELECT topic, {f.POSITION}, {f.key_fields(f.plain)}, msg_value.note AS note,
    {f.texts("msg_value", ["seq", "counters"], lambda value: f.wrapped(value, "value", f.number_long))},
    {f.texts("msg_value", ["firmware"], lambda value: f.wrapped(value, "value", f.number_int))}
FROM keyed_records
"""

RELATIONAL_TABLE_LOAD = f"""
SELECT row_id, f_bool, f_int32, f_int64, f_string, f_bytes, f_decimal, f_date, {f.utc("f_ts")} AS f_ts, f_micros,
    {f.plain("l_bool")} AS l_bool, {f.plain("l_string")} AS l_string,
    {f.plain_array("l_decimal", "{}::VARCHAR".format)} AS l_decimal
FROM typed_rows
"""

CSV_FOLDER_EXPORT = f"""
SELECT row_id, title, {f.plain("grid")} AS grid, {f.plain("bundles")} AS bundles, {f.plain("by_name")} AS by_name
FROM nested_rows
"""

VECTOR_COLUMN_EXPORT = f"SELECT vec_id, {f.plain_array('embedding', f.plain_float)} AS embedding, label FROM embeddings"

ORDERS_WITH_LINES_EXPORT = f"""
SELECT o_orderkey, o_custkey, o_orderstatus, coalesce('[' || items || ']', 'null') AS items
FROM orders LEFT JOIN (
    SELECT l_orderkey, string_agg(
        '{{"line":' || {f.plain("l_linenumber")} || ',"part":' || {f.plain("l_partkey")}
            || ',"qty":' || {f.coalesce_json_null(f.plain_float("l_quantity"))} || '}}',
        ',' ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST
    ) AS items
    FROM lineitem GROUP BY l_orderkey
) ON o_orderkey = l_orderkey
"""

RESUME_FROM_OFFSETS = f"""
SELECT {f.POSITION}, entity_id, msg_value IS NULL AS tombstone, {f.entity_fields(f.plain)}
FROM {f.distinct_messages("entity_records")} LEFT JOIN committed_offsets USING (msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
"""

DAY_FOLDER_BACKFILL = f"""
WITH days AS (
    SELECT *, {f.utc("msg_ts")}::DATE AS msg_day, msg_day BETWEEN '2024-03-08' AND '2024-03-10' AS reloaded
    FROM entity_records WHERE msg_value IS NOT NULL
)
SELECT msg_day, {f.POSITION}, {f.entity_fields(f.wrapped)} FROM days WHERE reloaded IS NOT TRUE
UNION ALL
SELECT msg_day, {f.POSITION}, {f.entity_fields(f.plain)} FROM days WHERE reloaded
"""

OVERSIZE_TEXT_SPLIT = f"""
WITH converted AS (
    SELECT {f.POSITION}, {f.texts("msg_value", f.ENTITY_TEXTS, f.plain)} FROM {f.distinct_messages("entity_records")}
), numbered AS (
    SELECT *, unnest(range((length(body) + 254) // 255)) AS earlier
    FROM (UNPIVOT converted ON {", ".join(f.ENTITY_TEXTS)} INTO NAME field_name VALUE body)
    WHERE length(body) > 255
)
SELECT {f.POSITION}, field_name, (earlier + 1)::INT AS piece_no, substr(body, earlier * 255 + 1, 255) AS piece
FROM numbered
"""
