"""Rewrite valid JSON to fit the limits of Spark's parser, not all of which are configurable.

The parser rejects field names over 50,000 characters, numbers over 1,000 digits and nesting deeper
than 1,000 levels. Long input that fails to parse is rewritten as follows, without changing whether
it is valid JSON or altering any value that a schema can describe:

- Long field names are replaced with placeholders and restored after parsing.
- Digit sequences are truncated to 400 digits, which still exceeds every numeric type.
- Containers at every 200th level are validated separately and replaced with 0. No schema is that
  deep, so they belong to fields that are either ignored or do not match the schema.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from sinkready.functions import sql
from sinkready.functions.sql import Sql

_SAFE_BYTES = 1_000
_LONG_NAME_THRESHOLD = 40_000
_MAX_LAYER_DEPTH = 200
_PLACEHOLDER_PREFIX = "long name "

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NAME_PATTERN = rf"(?s)({_STRING_PATTERN})(?=\s*+:)|{_STRING_PATTERN}"
# A field name token includes its colon to distinguish it from an identical string value.
_TOKEN_PATTERN = rf'(?s){_STRING_PATTERN}(?:\s*+:)?|[^"\[\]{{}}]++|.'


def rewrite_for_parser_limits(text: Sql) -> Sql:
    """Rewrite ``text`` if it is long and fails to parse; otherwise return it unchanged."""
    needs_rewrite = f"octet_length({text}) > {_SAFE_BYTES} AND try_parse_json({sql.enclose('[', text, ']')}) IS NULL"
    replace_name = sql.lambda_expr(
        lambda acc, name: f"replace({acc}, {name}, {_make_placeholder(name)})", arity=2
    )

    def shorten_token(token: Sql) -> Sql:
        renamed = f"IF(octet_length({token}) > {_LONG_NAME_THRESHOLD}, aggregate({_extract_long_names(token)}, {token}, {replace_name}), {token})"
        return f"""IF(startswith({token}, '"'), {renamed}, regexp_replace({token}, '([0-9]{{400}})[0-9]++', '$1'))"""

    tokens = f"transform(regexp_extract_all({text}, {sql.literal(_TOKEN_PATTERN)}, 0), {sql.lambda_expr(shorten_token)})"
    return f"IF({needs_rewrite}, {sql.bind(tokens, _flatten_deep_nesting)}, {text})"


def restore_long_names(fragment: Sql, text: Sql) -> Sql:
    """Restore the original field names in a fragment of the rewritten form of ``text``."""
    restore_name = sql.lambda_expr(
        lambda acc, name: f"replace({acc}, {_make_placeholder(name)}, {name})", arity=2
    )
    return f"IF(octet_length({text}) > {_LONG_NAME_THRESHOLD}, aggregate({_extract_long_names(text)}, {fragment}, {restore_name}), {fragment})"


def restore_long_keys(value: Sql, data_type: DataType, text: Sql) -> Sql:
    """Restore the original map keys in a value parsed from the rewritten form of ``text``."""
    if not _has_string_keyed_map(data_type):
        return value
    is_long = f"octet_length({text}) > {_LONG_NAME_THRESHOLD}"
    return sql.bind(
        value,
        lambda parsed: f"IF({is_long}, {_restore_map_keys(parsed, data_type, text)}, {parsed})",
    )


def _restore_map_keys(value: Sql, data_type: DataType, text: Sql) -> Sql:
    def restore_key(key: Sql, _: Sql) -> Sql:
        name = restore_long_names(sql.enclose('"', key, '"'), text)
        return f"IF({key} RLIKE '^{_PLACEHOLDER_PREFIX}[0-9a-f]{{64}}$', coalesce(string(try_parse_json({name})), {key}), {key})"

    if not _has_string_keyed_map(data_type):
        return value
    if isinstance(data_type, StructType):
        members = zip(data_type, sql.members(value, data_type))
        return sql.propagate_null(
            value,
            sql.named_struct(
                (f.name, _restore_map_keys(m, f.dataType, text)) for f, m in members
            ),
        )
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {sql.lambda_expr(lambda item: _restore_map_keys(item, data_type.elementType, text))})"
    restore_value = sql.lambda_expr(
        lambda _, item: _restore_map_keys(item, data_type.valueType, text), arity=2
    )
    entries = f"transform_values({value}, {restore_value})"
    if isinstance(data_type.keyType, StringType):
        return f"transform_keys({entries}, {sql.lambda_expr(restore_key, arity=2)})"
    return entries


def _has_string_keyed_map(data_type: DataType) -> bool:
    return any(
        isinstance(dtype, MapType) and isinstance(dtype.keyType, StringType)
        for dtype in sql.parts(data_type)
    )


def _extract_long_names(text: Sql) -> Sql:
    """Extract long field names verbatim, including their quotes."""
    is_long = sql.lambda_expr(
        lambda name: f"octet_length({name}) > {_LONG_NAME_THRESHOLD}"
    )
    return f"filter(regexp_extract_all({text}, {sql.literal(_NAME_PATTERN)}, 1), {is_long})"


def _make_placeholder(name: Sql) -> Sql:
    """Build a hash-based placeholder for a field name. Invalid names are left as is so they still fail to parse."""
    return f"""IF(try_parse_json({name}) IS NULL, {name}, concat('"{_PLACEHOLDER_PREFIX}', sha2({name}, 256), '"'))"""


def _flatten_deep_nesting(tokens: Sql) -> Sql:
    """Join the tokens into a JSON string, collapsing deeply nested layers.

    In the accumulator, ``text`` holds the current layer up to token index ``copied``, and ``above``
    is a stack of incomplete outer layers. Tokens are copied only at layer boundaries.
    """

    def build_layer_text(state: Sql, stop: Sql) -> Sql:
        return f"concat({state}.text, array_join(slice({tokens}, {state}.copied + 1, {stop} - {state}.copied), ''))"

    def update_state(state: Sql, token: Sql) -> Sql:
        depth, pos, stack = (f"{state}.{name}" for name in ("depth", "seen", "above"))
        is_opening = f"{token} IN ('[', '{{')"
        is_closing = f"{token} IN (']', '}}')"
        next_pos = f"{pos} + 1"
        replacement = f"IF(try_parse_json({build_layer_text(state, next_pos)}) IS NULL, '?', ' 0 ')"
        pushed_state = _build_state(
            f"{depth} + 1",
            next_pos,
            pos,
            "''",
            f"concat(array({build_layer_text(state, pos)}), {stack})",
        )
        popped_state = _build_state(
            f"{depth} - 1",
            next_pos,
            next_pos,
            f"concat({stack}[0], {replacement})",
            f"slice({stack}, 2, size({stack}))",
        )
        return sql.case_when(
            [
                (
                    f"{is_opening} AND {depth} % {_MAX_LAYER_DEPTH} = {_MAX_LAYER_DEPTH - 1}",
                    pushed_state,
                ),
                (
                    f"{is_closing} AND {depth} % {_MAX_LAYER_DEPTH} = 0 AND {depth} > 0",
                    popped_state,
                ),
            ],
            _build_state(
                f"{depth} + int({is_opening}) - int({is_closing})",
                next_pos,
                f"{state}.copied",
                f"{state}.text",
                stack,
            ),
        )

    initial_state = _build_state("0", "0", "0", "''", "CAST(array() AS ARRAY<STRING>)")
    finish = sql.lambda_expr(
        lambda state: f"IF({state}.depth = 0, {build_layer_text(state, f'{state}.seen')}, '?')"
    )
    return f"aggregate({tokens}, {initial_state}, {sql.lambda_expr(update_state, arity=2)}, {finish})"


def _build_state(*values: Sql) -> Sql:
    return sql.named_struct(zip(("depth", "seen", "copied", "text", "above"), values))
