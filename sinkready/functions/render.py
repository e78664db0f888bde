"""Serialize an arbitrarily nested column to JSON text, using only built-in expressions.

A subtree is serialized with a single ``to_json`` call when Spark's output matches the dialect.
Otherwise its serialized children are concatenated. Each child expression is used once, so the
expression size is linear in the schema size.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sinkready.functions import sql
from sinkready.functions.leaves import (
    LEAF_TYPES,
    STRING_TYPES,
    render_map_key,
    render_leaf,
)
from sinkready.functions.sql import Sql
from sinkready.functions.temporal import declared_type
from sinkready.settings import Dialect, is_nested

_SMALL_INTEGER_TYPES = {ByteType, ShortType, IntegerType}
_UNQUOTED_TYPES = {BooleanType, LongType, *_SMALL_INTEGER_TYPES}
_FLOAT_TYPES = {FloatType, DoubleType}
_TOKEN_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\w.+-]++|[\[\]{},:]++'

# Leaf types that to_json formats correctly for each dialect. Wrapped dialects add spaces after
# commas and colons in its output, so they exclude strings, which may contain those characters.
_NATIVE_LEAF_TYPES = {
    Dialect.PLAIN: {
        *_UNQUOTED_TYPES,
        *STRING_TYPES,
        BinaryType,
        DecimalType,
        DateType,
        VariantType,
    },
    Dialect.RELAXED: _UNQUOTED_TYPES,
    Dialect.EXTENDED: {BooleanType},
    Dialect.SHELL: {BooleanType, *_SMALL_INTEGER_TYPES},
}


class NoJsonFormError(TypeError):
    """Raised when a field contains a type that cannot be serialized to JSON."""


def to_text(
    field: StructField, dialect: Dialect = Dialect.RELAXED, wrapper: str = ""
) -> Column:
    """Serialize the top-level column described by ``field``. The result is never NULL.

    Example::

        orders.select(to_text(orders.schema["items"], Dialect.PLAIN))
    """
    return expr(render_text(sql.identifier(field.name), field, dialect, wrapper)).alias(
        field.name
    )


def render_text(
    value: Sql, field: StructField, dialect: Dialect, wrapper: str = ""
) -> Sql:
    """Build the SQL expression for :func:`to_text` from a value described by ``field``."""
    writer = _Writer(dialect, try_floats=dialect is Dialect.PLAIN)
    writer.require_json_form(field.dataType, field.name)
    text = writer.text(value, declared_type(field))
    return (
        sql.enclose("{" + writer.member_name(wrapper or field.name), text, "}")
        if dialect.wrapped
        else text
    )


class _Writer:
    def __init__(self, dialect: Dialect, try_floats: bool):
        self.dialect = dialect
        self.try_floats = try_floats
        self.native_leaves = _NATIVE_LEAF_TYPES[dialect]
        self.comma, self.colon = (", ", ": ") if dialect.wrapped else (",", ":")

    def text(self, value: Sql, data_type: DataType) -> Sql:
        if not is_nested(data_type):
            return _coalesce_json_null(render_leaf(value, data_type, self.dialect))
        if self._holds_only(self.native_leaves, data_type):
            return self._native(value)
        if self.try_floats and self._holds_only(
            self.native_leaves | _FLOAT_TYPES, data_type
        ):
            return self._native_unless_long_floats(value, data_type)
        if isinstance(data_type, StructType):
            return self._struct(value, data_type)
        return (
            self._array(value, data_type)
            if isinstance(data_type, ArrayType)
            else self._map(value, data_type)
        )

    def member_name(self, name: str) -> str:
        # Match Spark's uppercase hex digits in Unicode escapes; Python emits lowercase.
        escaped = (
            json.dumps(character, ensure_ascii=False)[1:-1] for character in name
        )
        return (
            '"'
            + "".join(text[:2] + text[2:].upper() for text in escaped)
            + '"'
            + self.colon
        )

    def require_json_form(self, data_type: DataType, path: str) -> None:
        match data_type:
            case StructType():
                for field in data_type:
                    self.require_json_form(field.dataType, f"{path}.{field.name}")
            case ArrayType():
                self.require_json_form(data_type.elementType, f"{path}[]")
            case MapType(keyType=key_type) if not isinstance(key_type, LEAF_TYPES):
                raise NoJsonFormError(
                    f"{path} has keys of type {key_type.simpleString()}, which cannot name JSON members"
                )
            case MapType():
                self.require_json_form(data_type.valueType, f"{path}.*")
            case _ if not isinstance(data_type, (*LEAF_TYPES, *self.native_leaves)):
                type_name = data_type.simpleString()
                raise NoJsonFormError(
                    f"{path} has type {type_name}, which has no {self.dialect.value} JSON form"
                )

    def _native(self, value: Sql) -> Sql:
        text = f"to_json({value}, map('ignoreNullFields', 'false'))"
        return _coalesce_json_null(
            f"replace(replace({text}, ',', ', '), ':', ': ')"
            if self.dialect.wrapped
            else text
        )

    def _native_unless_long_floats(self, value: Sql, data_type: DataType) -> Sql:
        """Serialize with ``to_json``, reformatting only rows whose floats may have excess digits.

        Excess digits occur only in floats with a long mantissa and an exponent.
        """

        def reformat_if_needed(text: Sql) -> Sql:
            if any(
                isinstance(nested_type, StructType)
                for nested_type in sql.parts(data_type)
            ):
                reformatted = self._with_floats_respelt(text, value, data_type)
            else:
                reformatted = _Writer(self.dialect, try_floats=False).text(
                    value, data_type
                )
            return f"IF(contains({text}, 'E') AND {text} RLIKE '[0-9]{{6}}E', {reformatted}, {text})"

        return sql.bind(self._native(value), reformat_if_needed)

    def _with_floats_respelt(self, text: Sql, value: Sql, data_type: DataType) -> Sql:
        """Shorten the floats in ``to_json`` output, using one expression per float type rather than per field.

        Tokens of each float type are found by casting that type to string and comparing the output.
        """
        float_types = [
            float_type
            for float_type in (FloatType(), DoubleType())
            if float_type in sql.parts(data_type)
        ]
        quoted_texts = [
            self._native(
                f"CAST({value} AS {sql.type_name(_replace_leaf_with_string(data_type, t))})"
            )
            for t in float_types
        ]
        tokens = ", ".join(
            f"regexp_extract_all({json_text}, {sql.literal(_TOKEN_PATTERN)}, 0)"
            for json_text in (text, *quoted_texts)
        )

        def reformat_token(zipped: Sql) -> Sql:
            token = f"{zipped}.`0`"

            def format_float(float_type: DataType) -> Sql:
                parsed = f"CAST({token} AS {float_type.simpleString()})"
                return sql.bind(
                    parsed, lambda bound: render_leaf(bound, float_type, self.dialect)
                )

            return sql.case_when(
                [
                    (f"{token} != {zipped}.`{i}`", format_float(t))
                    for i, t in enumerate(float_types, start=1)
                ],
                token,
            )

        return f"array_join(transform(arrays_zip({tokens}), {sql.lambda_expr(reformat_token)}), '')"

    def _struct(self, value: Sql, struct_type: StructType) -> Sql:
        parts = []
        for field, member in zip(struct_type, sql.members(value, struct_type)):
            parts.append(
                sql.literal(
                    (self.comma if parts else "{") + self.member_name(field.name)
                )
            )
            parts.append(self.text(member, declared_type(field)))
        return f"IF({value} IS NULL, 'null', {sql.concat(*parts, sql.literal('}'))})"

    def _array(self, value: Sql, array_type: ArrayType) -> Sql:
        render_element = sql.lambda_expr(
            lambda item: self.text(item, array_type.elementType)
        )
        return self._listed("[", f"transform({value}, {render_element})", "]")

    def _map(self, value: Sql, map_type: MapType) -> Sql:
        def render_entry(key: Sql, item: Sql) -> Sql:
            key_text = render_map_key(key, map_type.keyType)
            return sql.concat(
                key_text, sql.literal(self.colon), self.text(item, map_type.valueType)
            )

        return self._listed(
            "{",
            f"map_values(transform_values({value}, {sql.lambda_expr(render_entry, arity=2)}))",
            "}",
        )

    def _listed(self, prefix: str, items: Sql, suffix: str) -> Sql:
        return _coalesce_json_null(
            sql.enclose(
                prefix, f"array_join({items}, {sql.literal(self.comma)})", suffix
            )
        )

    def _holds_only(self, leaf_types: set[type], data_type: DataType) -> bool:
        """Return whether all leaves are in ``leaf_types`` and all field names and map keys are safe for ``_native``."""
        match data_type:
            case StructType():
                if self.dialect.wrapped and any(
                    "," in name or ":" in name for name in data_type.names
                ):
                    return False
                if sql.has_variables(data_type.names):
                    return False
                return all(
                    self._holds_only(leaf_types, declared_type(field))
                    for field in data_type
                )
            case ArrayType():
                return self._holds_only(leaf_types, data_type.elementType)
            case MapType():
                key_types = leaf_types & {*_UNQUOTED_TYPES, *STRING_TYPES}
                return type(data_type.keyType) in key_types and self._holds_only(
                    leaf_types, data_type.valueType
                )
        return type(data_type) in leaf_types


def _replace_leaf_with_string(data_type: DataType, leaf_type: DataType) -> DataType:
    """Recursively replace ``leaf_type`` with ``StringType``, leaving map keys unchanged."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(
                        field.name, _replace_leaf_with_string(field.dataType, leaf_type)
                    )
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(
                _replace_leaf_with_string(data_type.elementType, leaf_type)
            )
        case MapType():
            return MapType(
                data_type.keyType,
                _replace_leaf_with_string(data_type.valueType, leaf_type),
            )
    return StringType() if data_type == leaf_type else data_type


def _coalesce_json_null(text: Sql) -> Sql:
    return f"coalesce({text}, 'null')"
