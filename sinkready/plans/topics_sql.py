"""DuckDB reference queries for the :mod:`sinkready.plans.topics` jobs that need no schema-driven serialization."""

from sinkready.plans import sql_fragments as f

_POSITION = f"topic, {f.POSITION}"
_MESSAGES = f.distinct_messages("raw_messages", _POSITION)


def _unwrap_nullable_union(avro_type: str) -> str:
    branches = f"list_filter(try_cast({avro_type} AS JSON[]), lambda branch: branch != '\"null\"')"
    return f"if(json_type({avro_type}) = 'ARRAY', {branches}[1], {avro_type})"


_KIND = "coalesce(typed ->> 'type', typed ->> '$')"

# Recursively pair each payload value with its declared type in the schema.
_OUTCOMES = f"""
WITH RECURSIVE messages AS (
    SELECT m.*, schema_text::JSON AS root FROM {_MESSAGES} m LEFT JOIN topic_schemas USING (schema_id)
), pairs AS (
    SELECT {_POSITION}, root AS declared, try_cast(payload AS JSON) AS node FROM messages WHERE root IS NOT NULL
    UNION ALL
    SELECT {_POSITION}, child[1], child[2] FROM (
        SELECT *, unnest(CASE json_type(node) || ' as ' || {_KIND}
            WHEN 'OBJECT as record'
                THEN [[x -> 'type', (node::MAP(TEXT, JSON))[x ->> 'name']] FOR x IN (typed -> 'fields')::JSON[]]
            WHEN 'OBJECT as map' THEN [[typed -> 'values', x] FOR x IN map_values(node::MAP(TEXT, JSON))]
            WHEN 'ARRAY as array' THEN [[typed -> 'items', x] FOR x IN node::JSON[]]
        END) AS child
        FROM (SELECT *, {_unwrap_nullable_union("declared")} AS typed FROM pairs)
    )
), checked AS (
    SELECT {_POSITION}, bool_and(CASE coalesce(json_type(node), 'NULL')
        WHEN 'NULL' THEN json_type(declared) = 'ARRAY'
        WHEN 'OBJECT' THEN kind IN ('record', 'map')
        WHEN 'ARRAY' THEN kind = 'array'
        WHEN 'VARCHAR' THEN kind = 'string'
        WHEN 'BOOLEAN' THEN kind = 'boolean'
        WHEN 'DOUBLE' THEN false
        ELSE (kind = 'int' AND try_cast(node AS INT) IS NOT NULL)
            OR (kind = 'long' AND try_cast(node AS BIGINT) IS NOT NULL)
    END) AS fits
    FROM (SELECT *, {_unwrap_nullable_union("declared")} AS typed, {_KIND} AS kind FROM pairs) GROUP BY ALL
)
SELECT *, CASE
    WHEN payload IS NULL THEN 'tombstone'
    WHEN schema_id IS NULL THEN 'schemaless'
    WHEN root IS NULL THEN 'unknown_schema'
    WHEN NOT fits THEN 'malformed'
    WHEN (root ->> 'type') IS DISTINCT FROM 'record' THEN 'not_struct'
    ELSE 'converted'
END AS outcome, outcome IN ('unknown_schema', 'malformed', 'not_struct') AS fails
FROM messages LEFT JOIN checked USING ({_POSITION})
"""

_FIELDS = f"""
SELECT schema_id, topic, field_no::INT AS field_no, field ->> 'name' AS field_name, (field -> 'type') AS declared,
    {_unwrap_nullable_union("declared")} AS typed, {_KIND} AS kind, kind IN ('record', 'array', 'map') AS is_nested
FROM topic_schemas, unnest((schema_text -> 'fields')::JSON[]) WITH ORDINALITY AS fields(field, field_no)
"""

DEAD_LETTER_SPLIT = f"""
SELECT {_POSITION}, schema_id, outcome, if(fails, payload, NULL) AS dead_payload FROM ({_OUTCOMES})
"""

STRICT_LOAD_UNTIL_FAILURE = f"""
SELECT topic, msg_partition, min(msg_offset) FILTER (fails) AS halt_offset, count(*) FILTER (NOT halted) AS loaded,
    count(*) FILTER (halted) AS waiting, max(msg_offset) FILTER (NOT halted) AS last_loaded
FROM (
    SELECT *, bool_or(fails) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS halted FROM ({_OUTCOMES})
)
GROUP BY ALL
"""

CONNECTOR_DRY_RUN = f"""
WITH chosen AS (
    SELECT *, CASE lower(coalesce(writer, 'bson'))
            WHEN 'mjson' THEN 'plain'
            WHEN 'bson' THEN if(output_mode IN ('EXTENDED', 'SHELL'), lower(output_mode), 'relaxed')
            ELSE 'invalid'
        END AS dialect,
        list_contains(string_split(coalesce(include_names, ''), ','), field_name) AS is_included,
        list_contains(string_split(coalesce(exclude_names, ''), ','), field_name) AS is_excluded
    FROM connector_settings LEFT JOIN ({_FIELDS}) USING (topic)
), listed AS (
    SELECT connector, topic, schema_id, dialect, dialect != 'invalid' AND schema_id IS NOT NULL AS runs,
        string_agg(field_name, ',' ORDER BY field_no) FILTER ((is_nested OR is_included) AND NOT is_excluded) AS taken,
        string_agg(field_name, ',' ORDER BY field_no) FILTER (is_nested AND is_excluded) AS kept
    FROM chosen GROUP BY ALL
), counts AS (
    SELECT topic, schema_id, count(payload) AS messages FROM {_MESSAGES} GROUP BY ALL
)
SELECT connector, schema_id, dialect, if(runs, coalesce(taken, ''), NULL) AS converted_fields,
    if(runs, coalesce(kept, ''), NULL) AS nested_left, coalesce(messages, 0) AS messages
FROM listed LEFT JOIN counts USING (topic, schema_id)
"""

SINK_COLUMN_TYPES = f"""
SELECT schema_id, field_no, field_name, is_nested AS converted, CASE
    WHEN is_nested OR meaning IN ('uuid', 'string', 'enum') THEN 'TEXT'
    WHEN meaning LIKE '%-micros' OR meaning IN ('local-timestamp-millis', 'long') THEN 'INT8'
    WHEN meaning IN ('bytes', 'fixed') THEN 'BYTEA'
    ELSE MAP {{
        'decimal': 'NUMERIC', 'date': 'DATE', 'time-millis': 'TIME', 'timestamp-millis': 'TIMESTAMP',
        'null': 'NULL', 'boolean': 'BOOL', 'int': 'INT4', 'float': 'FLOAT4', 'double': 'FLOAT8'
    }}[meaning]
END AS sink_type, NOT is_nested AND (json_type(declared) = 'ARRAY' OR kind = 'null') AS is_nullable
FROM (SELECT *, coalesce(typed ->> 'logicalType', kind) AS meaning FROM ({_FIELDS}))
"""

_SCHEMALESS = f"""
SELECT topic AS source, ({f.POSITION}) AS document, try_cast(payload AS JSON) AS node
FROM {_MESSAGES} WHERE schema_id IS NULL AND payload IS NOT NULL
"""
# DuckDB's JSON parser accepts non-finite numbers and trailing commas, so reject them explicitly.
_WITHOUT_STRINGS = f"regexp_replace(node, '{f.JSON_STRING}', '0', 'g')"
_IS_STRICT = rf"node IS NOT NULL AND NOT regexp_matches({_WITHOUT_STRINGS}, '(?i)nan|inf|,\s*[]}}]')"

SCHEMALESS_PATH_CENSUS = f"""
SELECT source AS topic, path, kind, count(*) AS occurrences, count(DISTINCT document) AS messages
FROM {f.json_values(f"FROM ({_SCHEMALESS}) WHERE {_IS_STRICT}")} GROUP BY ALL
UNION ALL
SELECT source, '$', 'not_json', count(*), count(*) FROM ({_SCHEMALESS}) WHERE NOT ({_IS_STRICT}) GROUP BY source
"""
