"""DuckDB SQL for the expected results of the jobs in :mod:`sinkready.plans.stored`.

These queries handle complete, truncated and missing values. They do not cover well-formed
JSON of the wrong type, which the jobs also count as unreadable.
"""

from sinkready.plans import sql_fragments as f

_TYPES = {
    "sub_elements": "STRUCT(id TEXT, value INT)[]",
    "flags": "BOOLEAN[]",
    "attrs": "MAP(TEXT, TEXT)",
    "holder": "STRUCT(name TEXT, age TINYINT)",
}


def _unwrap_json(json_expr: str) -> str:
    return f"json_extract(try_cast({json_expr} AS JSON), '$.*')[1]"


def _stored_json(column: str) -> str:
    untagged = rf"""regexp_replace({column}, '({f.JSON_STRING})|\{{"\$numberInt": "(-?\d+)"\}}', '\1\2', 'g')"""
    return f"""CASE text_form
        WHEN 'plain' THEN try_cast({column} AS JSON)
        WHEN 'relaxed' THEN {_unwrap_json(column)}
        ELSE {_unwrap_json(untagged)}
    END"""


def _comparable(value: str) -> str:
    return f"list_sort(map_entries({value}))" if value.endswith("attrs") else value


_DECODED_COLUMNS = ", ".join(
    f"{_stored_json(name)} IS NOT NULL AS has_{name}, ({_stored_json(name)})::{type_name} AS {name}"
    for name, type_name in _TYPES.items()
)
_SINK = f"(SELECT entity_id, id, title, true AS has_id, true AS has_title, {_DECODED_COLUMNS} FROM sink_entities)"
_MISMATCHED_FIELD_EXPRS = ", ".join(
    f"if(has_{name} AND {_comparable(name)} IS NOT DISTINCT FROM {_comparable(f'msg_value.{name}')}, NULL, '{name}')"
    for name in ("id", "title", *_TYPES)
)
_TAG = r"""regexp_extract(json_keys(node)::JSON, '^\["\$(?:number(Int|Long|Double|Decimal)|binary|date)"\]$')"""
_EXTENDED = f"""
SELECT field_name AS source, text_id AS document, {_unwrap_json("stored_text")} AS node
FROM archived_texts WHERE text_form = 'extended'
"""

EXTENDED_RECOVER_RECORDS = f"""
SELECT document AS text_id,
    CASE json_type(node) WHEN 'OBJECT' THEN 'recovered' WHEN 'NULL' THEN 'empty' ELSE 'unreadable' END AS outcome,
    (node ->> '/ok')::BOOLEAN AS ok,
    (node ->> '/qty/$numberInt')::INT AS qty,
    (node ->> '/serial/$numberLong')::BIGINT AS serial,
    (node ->> '/ratio/$numberDouble')::DOUBLE AS ratio,
    (node ->> '/price/$numberDecimal')::DECIMAL(12, 2) AS price,
    node ->> '/note' AS note,
    from_base64(node ->> '/digest/$binary/base64') AS digest,
    epoch_ms((node ->> '/due/$date/$numberLong')::BIGINT)::DATE AS due,
    epoch_ms((node ->> '/seen/$date/$numberLong')::BIGINT) AS seen
FROM ({_EXTENDED}) WHERE source = 'detail'
"""

EXTENDED_RECOVER_SCHEMA = f"""
SELECT source AS field_name, path,
    if({_TAG} != '', lower(regexp_replace(json_keys(node)[1], '^.(number)?', '')), kind) AS kind,
    count(*) AS occurrences, count(DISTINCT document) AS texts
FROM {f.json_values(f"FROM ({_EXTENDED}) WHERE node IS NOT NULL", is_leaf=f"{_TAG} != ''")} GROUP BY ALL
"""

SINK_DIALECT_MIGRATION = f"""
SELECT entity_id, id, title, {", ".join(f"if(has_{name}, {f.plain(name)}, NULL) AS {name}" for name in _TYPES)},
    {" + ".join(f"(NOT has_{name})::INT" for name in _TYPES)} AS unreadable
FROM {_SINK}
"""

SINK_CHILD_ROWS = f"""
SELECT entity_id, element_no::INT AS element_no, element IS NULL AS is_null,
    element.id AS element_id, element.value AS element_value
FROM (
    SELECT entity_id, unnest(sub_elements) AS element, generate_subscripts(sub_elements, 1) AS element_no FROM {_SINK}
)
"""

SINK_ATTR_COUNTS = f"""
SELECT entry.key AS attr_key, count(*) AS entities, count(*) - count(entry.value) AS null_values,
    count(DISTINCT entry.value) AS distinct_values
FROM (SELECT unnest(map_entries(attrs)) AS entry FROM {_SINK}) GROUP BY ALL
"""

SINK_RECONCILE = f"""
SELECT entity_id, verdict, if(verdict = 'differs', unequal, NULL) AS differing FROM (
    SELECT entity_id, concat_ws(',', {_MISMATCHED_FIELD_EXPRS}) AS unequal, CASE
        WHEN msg_offset IS NULL THEN 'sink_only'
        WHEN msg_value IS NULL THEN if(has_id, 'undeleted', 'deleted')
        WHEN has_id IS NULL THEN 'missing'
        ELSE if(unequal = '', 'equal', 'differs')
    END AS verdict
    FROM {_SINK} FULL JOIN {f.LATEST_ENTITIES} USING (entity_id)
)
"""

_SHELL_TOKENS = rf"""(?s){f.JSON_STRING}|(?:Number\w+|ISODate|new BinData)\([^)]*\)|NaN|-?Infinity|-?\d[\d.eE+-]*|."""
_QUOTED = """split_part(t, '"', 2)"""
_REWRITTEN = rf"""CASE
    WHEN t LIKE 'NumberLong(%' THEN {f.number_long("regexp_extract(t, '-?[0-9]+')")}
    WHEN t LIKE 'NumberDecimal(%' THEN {f.tagged("numberDecimal", _QUOTED)}
    WHEN t LIKE 'new BinData(%' THEN '{{"$binary": {{"base64": "' || {_QUOTED} || '", "subType": "00"}}}}'
    WHEN t LIKE 'ISODate(%' THEN '{{"$date": ' || {f.number_long(f"epoch_ms({_QUOTED}::TIMESTAMP)")} || '}}'
    WHEN regexp_full_match(t, '-?\d+') THEN {f.number_int("t")}
    WHEN regexp_matches(t, '^(-?\d|NaN|-?Infinity)') THEN {f.tagged("numberDouble", "t")}
    ELSE t
END"""

ARCHIVED_SHELL_TO_EXTENDED = f"""
SELECT text_id, if(json_type(try_cast(joined AS JSON)) = 'OBJECT', joined, NULL) AS extended_text FROM (
    SELECT *, array_to_string([{_REWRITTEN} FOR t IN regexp_extract_all(stored_text, '{_SHELL_TOKENS}')], '') AS joined
    FROM archived_texts WHERE text_form = 'shell'
)
"""
