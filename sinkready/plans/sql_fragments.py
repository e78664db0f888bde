"""DuckDB SQL fragments shared by the queries that compute the jobs' expected results.

The queries read the same tables as the jobs, registered as views with the same names. They use
none of the Spark code, so they validate it independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

ENTITY_TEXTS = ("sub_elements", "flags", "attrs", "holder")
KEY_TEXTS = ("site", "tags")
READING_TEXTS = ("counters", "firmware")
POSITION = "msg_partition, msg_offset"

JSON_STRING = r'"(?:[^"\\]|\\.)*"'


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


MSG_TS = f"{utc('msg_ts')} AS msg_ts"


def distinct_messages(table: str, key_columns: str = POSITION) -> str:
    return f"(SELECT DISTINCT ON ({key_columns}) * FROM {table})"


def latest_per_key(relation: str, key: str) -> str:
    window_spec = f"PARTITION BY {key} ORDER BY msg_offset DESC, msg_partition DESC"
    return f"(FROM {relation} QUALIFY row_number() OVER ({window_spec}) = 1)"


LATEST_ENTITIES = latest_per_key(
    "entity_records WHERE entity_id IS NOT NULL", "entity_id"
)


def coalesce_json_null(json_expr: str) -> str:
    return f"coalesce({json_expr}, 'null')"


def tagged(tag: str, expr: str) -> str:
    return f"""'{{"${tag}": "' || {expr} || '"}}'"""


def wrap(name: str, json_expr: str) -> str:
    return f"""'{{"{name}": ' || {coalesce_json_null(json_expr)} || '}}'"""


def plain(value: str) -> str:
    """Build SQL that serialises ``value`` as compact JSON. Supports boolean, integer, string and date leaf types."""
    return coalesce_json_null(f"to_json({value})::VARCHAR")


def wrapped(value: str, name: str = "", integer: Callable[[str], str] = str) -> str:
    """Build SQL like :func:`plain`, adding a wrapper object and spaces after separators.

    The wrapper key is ``name``, which defaults to the field name. ``integer`` formats each integer.
    """
    tokens = rf"regexp_extract_all({plain(value)}, '{JSON_STRING}|-?\d+|.')"
    token = rf"CASE WHEN t IN (',', ':') THEN t || ' ' WHEN regexp_matches(t, '^-?\d') THEN {integer('t')} ELSE t END"
    return wrap(
        name or value.rpartition(".")[2],
        f"array_to_string(list_transform({tokens}, lambda t: {token}), '')",
    )


def number_int(digits: str) -> str:
    return tagged("numberInt", digits)


def number_long(digits: str) -> str:
    return tagged("numberLong", digits)


def texts(
    struct_column: str, field_names: Sequence[str], render: Callable[[str], str]
) -> str:
    """Build a select list of serialised fields from a key or value struct. Each is NULL if the struct is NULL."""
    return ", ".join(
        f"CASE WHEN {struct_column} IS NOT NULL THEN {render(f'{struct_column}.{name}')} END AS {name}"
        for name in field_names
    )


def entity_fields(render: Callable[[str], str]) -> str:
    return f"msg_value.id AS id, msg_value.title AS title, {texts('msg_value', ENTITY_TEXTS, render)}"


def key_fields(render: Callable[[str], str]) -> str:
    return f"msg_key.device AS device, {texts('msg_key', KEY_TEXTS, render)}"


def reading_fields(render: Callable[[str], str]) -> str:
    return f"msg_value.note AS note, msg_value.seq AS seq, {texts('msg_value', READING_TEXTS, render)}"


def plain_array(array_expr: str, render: Callable[[str], str]) -> str:
    return coalesce_json_null(
        f"'[' || array_to_string(list_transform({array_expr}, lambda item: {coalesce_json_null(render('item'))}), ',') || ']'"
    )


def float_digits(number: str) -> str:
    """Build SQL that formats a float using DuckDB's shortest representation.

    Non-zero magnitudes outside [0.001, 10000000) use scientific notation.
    """
    text = f"({number})::VARCHAR"
    digits = rf"trim(regexp_replace(split_part({text}, 'e', 1), '\D', '', 'g'), '0')"
    exponent = f"split_part(if({text} LIKE '%e%', {text}, printf('%.16e', {text}::DOUBLE)), 'e', 2)::INT"
    return f"""CASE
        WHEN isnan({number}) THEN 'NaN'
        WHEN isinf({number}) THEN replace({text}, 'inf', 'Infinity')
        WHEN {number} = 0 OR (abs({number})::DOUBLE >= 0.001 AND abs({number}) < 1e7) THEN {text}
        ELSE if({number} < 0, '-', '') || {digits}[1] || '.' || greatest({digits}[2:], '0') || 'E' || {exponent}
    END"""


def plain_float(number: str) -> str:
    return f"""regexp_replace({float_digits(number)}, 'NaN|-?Infinity', '"\\0"')"""


def json_values(documents_sql: str, is_leaf: str = "false") -> str:
    """Build a recursive query that returns every JSON node with its path and type.

    ``documents_sql`` must return (source, document, node). Nodes matching ``is_leaf`` are not expanded.
    """
    return f"""(
    WITH RECURSIVE visited AS (
        SELECT source, document, '$' AS path, node FROM ({documents_sql})
        UNION ALL
        SELECT source, document, path || child.step, child.node FROM (
            SELECT *, unnest(CASE json_type(node)
                WHEN 'ARRAY' THEN [{{'step': '[]', 'node': item}} FOR item IN node::JSON[]]
                WHEN 'OBJECT'
                    THEN [{{'step': '.' || m.key, 'node': m.value}} FOR m IN map_entries(node::MAP(TEXT, JSON))]
            END) AS child
            FROM visited WHERE NOT ({is_leaf})
        )
    )
    SELECT *, CASE json_type(node)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        ELSE if(coalesce(node, 'null') = 'null', 'null', 'number')
    END AS kind
    FROM visited
    )"""
