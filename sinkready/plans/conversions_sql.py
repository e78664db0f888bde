"""DuckDB SQL for the expected results of the jobs in :mod:`sinkready.plans.conversions`."""

from sinkready.plans.sql_fragments import MSG_TS, POSITION, plain, texts, wrapped

WHOLE_TABLE = f"""
SELECT msg_offset, msg_partition, {MSG_TS}, topic,
    {wrapped("headers")} AS headers, {wrapped("msg_key")} AS msg_key, {wrapped("msg_value")} AS msg_value
FROM keyed_records
"""

WITH_INCLUDED_PRIMITIVES = f"""
SELECT row_id, {wrapped("f_bool")} AS f_bool, f_int32, {wrapped("f_int64")} AS f_int64,
    {wrapped("f_string")} AS f_string, f_date, {wrapped("l_bool")} AS l_bool
FROM typed_rows
"""

WITH_EXCLUDED_FIELDS = f"""
SELECT {POSITION}, {texts("msg_value", ["id"], wrapped)}, msg_value.title AS title,
    {texts("msg_value", ["sub_elements"], wrapped)}, msg_value.flags AS flags,
    {texts("msg_value", ["attrs"], wrapped)}, msg_value.holder AS holder
FROM entity_records
"""

VALUE_IN_PLACE = f"""
SELECT topic, {POSITION}, {MSG_TS}, headers, msg_key.site AS key_site,
    CASE WHEN msg_value IS NOT NULL THEN struct_pack(
        note := msg_value.note, seq := msg_value.seq,
        counters := {wrapped("msg_value.counters")}, firmware := {wrapped("msg_value.firmware")}
    ) END AS msg_value
FROM keyed_records
"""

KEY_IN_PLACE = f"""
SELECT topic, {POSITION}, {MSG_TS}, headers,
    CASE WHEN msg_key IS NOT NULL THEN struct_pack(
        device := msg_key.device, site := {plain("msg_key.site")}, tags := {plain("msg_key.tags")}
    ) END AS msg_key,
    msg_value
FROM keyed_records
"""

TOMBSTONES_KEPT = f"""
SELECT topic, {POSITION}, msg_key IS NULL AS key_null, msg_value IS NULL AS value_null,
    {texts("msg_key", ["site"], plain)}, {texts("msg_value", ["firmware"], plain)}
FROM keyed_records
"""

SCHEMALESS_KEPT = f"SELECT topic, {POSITION}, {MSG_TS}, msg_key, payload FROM raw_messages WHERE schema_id IS NULL"

SECOND_PASS = f"""
SELECT row_id, title, {plain("grid")} AS grid, {wrapped(plain("by_name"), "by_name")} AS by_name FROM nested_rows
"""
