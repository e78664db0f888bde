"""Parse JSON text into typed values with strict validation, using only built-in expressions.

``from_json`` alone is too permissive for schema validation: it ignores trailing text, accepts any
value as a string and returns partial results for malformed records. The text is therefore also
parsed as a variant, which preserves each value's JSON type, and validated against the schema. The
result still comes from ``from_json``, which unlike a variant preserves map entry order.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sinkready.functions import sql
from sinkready.functions.json_limits import restore_long_keys, rewrite_for_parser_limits
from sinkready.functions.json_values import (
    as_array,
    as_object,
    is_json_kind,
    parse_strict_json,
)
from sinkready.functions.leaf_encodings import (
    Encoding,
    from_spelling,
    payload_encoding,
    text_encoding,
)
from sinkready.functions.render import render_text
from sinkready.functions.shell import shell_to_extended_sql
from sinkready.functions.sql import Sql
from sinkready.functions.temporal import declared_type
from sinkready.settings import Dialect, is_nested


class MemberPolicy(Enum):
    """How strictly a JSON object's fields must match the struct schema."""

    EXACT = auto()  # No missing or extra fields, matching the serializer's output
    KNOWN = auto()  # Nullable fields may be missing
    ANY = (
        auto()
    )  # Also ignores unknown fields, so topic consumers can handle schema evolution


def from_text(column: str, field: StructField, dialect: Dialect) -> Column:
    """Deserialize a text column; the inverse of ``to_text``.

    Returns ``struct<value>``, or NULL if the text is NULL, truncated or does not match the field's
    type. This distinguishes a parsed null from a parse failure. Any wrapper name is accepted.
    """
    return expr(parse_text(sql.identifier(column), field, dialect))


def parse_text(
    text: Sql, field: StructField, dialect: Dialect, *, check: bool = True
) -> Sql:
    """Build the SQL expression for :func:`from_text`. Freshly serialized text can use ``check=False``."""
    if dialect is Dialect.SHELL:
        return sql.bind(
            shell_to_extended_sql(text),
            lambda extended: parse_text(extended, field, Dialect.EXTENDED, check=check),
        )
    reader = _Reader(
        partial(text_encoding, dialect=dialect), MemberPolicy.EXACT, dialect.wrapped
    )

    def parse(json_text: Sql) -> Sql:
        def validate(value: Sql) -> Sql:
            is_valid = f"{_round_trips(json_text, value, field, dialect)} OR {reader.is_readable(json_text, field)}"
            return f"IF({is_valid}, named_struct('value', {value}), NULL)"

        value = reader.value(json_text, field)
        return sql.bind(value, validate) if check else f"named_struct('value', {value})"

    return _parse_with_limit_fallback(parse, text, field)


def parse_payload(
    text: Sql,
    field: StructField,
    members: MemberPolicy = MemberPolicy.ANY,
    *,
    pairs: bool = False,
) -> Sql:
    """Parse a producer's JSON payload into ``struct<value>``, or NULL if it does not match the schema.

    With ``pairs``, maps with non-string keys are expected as arrays of ``[key, value]`` pairs.
    """
    reader = _Reader(payload_encoding, members, pairs=pairs)

    def parse(json_text: Sql) -> Sql:
        return f"IF({reader.is_readable(json_text, field)}, named_struct('value', {reader.value(json_text, field)}), NULL)"

    return _parse_with_limit_fallback(parse, text, field)


def _parse_with_limit_fallback(
    parse: Callable[[Sql], Sql], text: Sql, field: StructField
) -> Sql:
    """Parse text, rewriting it to fit parser limits unless the type has a variant, which would expose the rewrite."""
    if any(
        isinstance(nested_type, VariantType)
        for nested_type in sql.parts(field.dataType)
    ):
        return parse(text)
    result_type = StructType([StructField("value", field.dataType)])
    return restore_long_keys(
        sql.bind(rewrite_for_parser_limits(text), parse), result_type, text
    )


def _round_trips(text: Sql, value: Sql, field: StructField, dialect: Dialect) -> Sql:
    """Check whether the value serializes back to the input text, ignoring any simple wrapper name.

    This fast path accepts nearly all stored text at a fraction of the cost of full validation. It
    cannot detect nullability violations, so types with non-nullable parts are always fully validated.
    """
    if StructType([field]) != StructType([field]).toNullable():
        return "false"
    if dialect.wrapped:
        text = f"""regexp_replace({text}, '^[{{]"[0-9A-Za-z_]*"', '{{"v"')"""
    return f"{text} = {render_text(value, field, dialect, 'v')}"


class _Reader:
    """Builds validation, parsing and decoding expressions by traversing a schema."""

    def __init__(
        self,
        encoding_of: Callable[[DataType], Encoding | None],
        members: MemberPolicy,
        wrapped: bool = False,
        pairs: bool = False,
    ):
        self.encoding_of = encoding_of
        self.members = members
        self.wrapped = wrapped
        self.pairs = pairs

    def is_readable(self, text: Sql, field: StructField) -> Sql:
        data_type = declared_type(field)
        if not self.wrapped:
            return sql.bind(
                parse_strict_json(text),
                lambda v: f"{v} IS NOT NULL AND {self.fits(v, data_type, field.nullable)}",
            )
        wrapper_type = MapType(StringType(), data_type, field.nullable)
        return sql.bind(
            as_object(parse_strict_json(text)),
            lambda m: f"size({m}) = 1 AND {self._entries_fit(m, wrapper_type)}",
        )

    def value(self, text: Sql, field: StructField) -> Sql:
        """Parse text without validation. Invalid input yields an unspecified value, never an error."""
        data_type = declared_type(field)
        wire_type = self.wire_type(
            MapType(StringType(), data_type) if self.wrapped else data_type
        )
        # Wrap the text in an array so that from_json also accepts top-level scalars.
        wire = f"get(from_json({sql.enclose('[', text, ']')}, {sql.literal(sql.type_name(ArrayType(wire_type)))}), 0)"
        if self.wrapped:
            wire = f"get(map_values({wire}), 0)"
        return (
            wire
            if self.is_direct(data_type)
            else sql.bind(wire, lambda parsed: self.decode(parsed, data_type))
        )

    def fits(self, variant: Sql, data_type: DataType, nullable: bool) -> Sql:
        """Return true if the variant matches the type, else false or NULL. A NULL variant is a missing field."""
        if nullable and isinstance(data_type, VariantType):
            return "true"
        matches_type = self._fits_present(variant, data_type)
        return (
            f"IF(is_variant_null({variant}) OR {variant} IS NULL, true, {matches_type})"
            if nullable
            else matches_type
        )

    def wire_type(self, data_type: DataType) -> DataType:
        """Return the schema that ``from_json`` uses to read this type."""
        match data_type:
            case StructType():
                return StructType(
                    [
                        StructField(f.name, self.wire_type(declared_type(f)))
                        for f in data_type
                    ]
                )
            case ArrayType():
                return ArrayType(self.wire_type(data_type.elementType))
            case MapType() if self._is_in_pairs(data_type):
                return ArrayType(ArrayType(StringType()))
            case MapType():
                return MapType(StringType(), self.wire_type(data_type.valueType))
        encoding = self.encoding_of(data_type)
        return data_type if encoding is None else encoding.wire_type or StringType()

    def is_direct(self, data_type: DataType) -> bool:
        """Return whether ``from_json`` reads this type without further decoding."""
        match data_type:
            case StructType():
                return all(self.is_direct(declared_type(field)) for field in data_type)
            case ArrayType():
                return self.is_direct(data_type.elementType)
            case MapType():
                return isinstance(data_type.keyType, StringType) and self.is_direct(
                    data_type.valueType
                )
        return self.encoding_of(data_type) is None

    def decode(self, wire: Sql, data_type: DataType, numbered: bool = False) -> Sql:
        """Decode a value from its wire type. ``numbered`` means it already has positional field names.

        The outermost struct that needs positional names is cast once, including its nested types.
        Casting at each level would repeat the cast in the access path of every nested field.
        """
        if self.is_direct(data_type):
            return wire
        decode = partial(self.decode, numbered=numbered)
        match data_type:
            case StructType() if not numbered and sql.needs_positional_names(
                data_type.names
            ):
                positional_struct = f"CAST({wire} AS {sql.type_name(self._numbered_wire_type(data_type))})"
                return sql.bind(
                    positional_struct,
                    lambda bound: self.decode(bound, data_type, numbered=True),
                )
            case StructType():
                members = zip(
                    data_type,
                    sql.members(
                        wire,
                        sql.with_positional_names(data_type) if numbered else data_type,
                    ),
                )
                decoded_struct = sql.named_struct(
                    (f.name, decode(member, declared_type(f))) for f, member in members
                )
                return sql.propagate_null(wire, decoded_struct)
            case ArrayType():
                return f"transform({wire}, {sql.lambda_expr(lambda item: decode(item, data_type.elementType))})"
            case MapType() if self._is_in_pairs(data_type):
                return self._decode_pairs(wire, data_type)
            case MapType():
                decode_key = sql.lambda_expr(
                    lambda name, _: from_spelling(name, data_type.keyType), arity=2
                )
                decode_value = sql.lambda_expr(
                    lambda _, item: decode(item, data_type.valueType), arity=2
                )
                decoded_map = f"transform_keys(transform_values({wire}, {decode_value}), {decode_key})"
                return f"IF({_has_valid_keys(wire, data_type.keyType)}, {decoded_map}, NULL)"
        return self.encoding_of(data_type).decode(wire)

    def _numbered_wire_type(self, data_type: DataType) -> DataType:
        """Return the wire type with positional field names in each struct that ``decode`` traverses."""
        if (
            self.is_direct(data_type)
            or self._is_in_pairs(data_type)
            or not is_nested(data_type)
        ):
            return self.wire_type(data_type)
        if isinstance(data_type, ArrayType):
            return ArrayType(self._numbered_wire_type(data_type.elementType))
        if isinstance(data_type, MapType):
            return MapType(StringType(), self._numbered_wire_type(data_type.valueType))
        fields = [
            StructField(f.name, self._numbered_wire_type(declared_type(f)))
            for f in data_type
        ]
        return sql.with_positional_names(StructType(fields))

    def _is_in_pairs(self, data_type: DataType) -> bool:
        return (
            self.pairs
            and isinstance(data_type, MapType)
            and not isinstance(data_type.keyType, StringType)
        )

    def _decode_pairs(self, wire: Sql, map_type: MapType) -> Sql:
        """Decode ``[key, value]`` pairs into a map.

        Keys and values can differ in type, so both are read as text: strings unquoted, other values as JSON.
        """

        def decode_elements(index: int, data_type: DataType) -> Sql:
            def decode_element(pair: Sql) -> Sql:
                text = f"get({pair}, {index})"
                if self.wire_type(data_type) == StringType():
                    return self.decode(text, data_type)
                if self.wire_type(data_type) == VariantType():
                    return self.decode(
                        f"coalesce({parse_strict_json(text)}, CAST({text} AS VARIANT))",
                        data_type,
                    )
                return self.value(text, StructField("value", data_type))

            return f"transform({wire}, {sql.lambda_expr(decode_element)})"

        keys = decode_elements(0, map_type.keyType)
        values = decode_elements(1, map_type.valueType)
        return sql.bind(
            keys,
            lambda bound: f"IF({_are_distinct_non_null(bound)}, map_from_arrays({bound}, {values}), NULL)",
        )

    def _pairs_fit(self, pairs: Sql, map_type: MapType) -> Sql:
        def is_valid_pair(pair: Sql) -> Sql:
            is_valid_key = self.fits(f"get({pair}, 0)", map_type.keyType, False)
            is_valid_value = self.fits(
                f"get({pair}, 1)", map_type.valueType, map_type.valueContainsNull
            )
            return f"size({pair}) = 2 AND {is_valid_key} AND {is_valid_value}"

        keys = f"transform({pairs}, {sql.lambda_expr(lambda pair: f'to_json(get({pair}, 0))')})"
        return f"forall({pairs}, {sql.lambda_expr(is_valid_pair)}) AND {sql.bind(keys, _are_distinct_non_null)}"

    def _fits_present(self, variant: Sql, data_type: DataType) -> Sql:
        if not is_nested(data_type):
            encoding = self.encoding_of(data_type)
            return (
                _is_valid_encoded_leaf(variant, encoding)
                if encoding
                else _is_valid_plain_leaf(variant, data_type)
            )
        if isinstance(data_type, ArrayType):
            is_valid_element = sql.lambda_expr(
                lambda item: self.fits(
                    item, data_type.elementType, data_type.containsNull
                )
            )
            return f"forall({as_array(variant)}, {is_valid_element})"
        if self._is_in_pairs(data_type):
            pairs = f"try_cast({variant} AS ARRAY<ARRAY<VARIANT>>)"
            return sql.bind(pairs, lambda bound: self._pairs_fit(bound, data_type))
        validate = (
            self._members_fit
            if isinstance(data_type, StructType)
            else self._entries_fit
        )
        return sql.bind(
            as_object(variant), lambda members: validate(members, data_type)
        )

    def _members_fit(self, members: Sql, struct_type: StructType) -> Sql:
        values = [f"{members}[{sql.literal(name)}]" for name in struct_type.names]
        matched_count = f"size(array_intersect(map_keys({members}), array({', '.join(map(sql.literal, struct_type.names))})))"
        policy_checks = {
            MemberPolicy.EXACT: f"size({members}) = {len(struct_type)} AND {matched_count} = {len(struct_type)}",
            MemberPolicy.KNOWN: f"size({members}) = {matched_count}",
            MemberPolicy.ANY: f"{members} IS NOT NULL",
        }
        field_checks = (
            self.fits(value, declared_type(field), field.nullable)
            for value, field in zip(values, struct_type)
        )
        return " AND ".join([policy_checks[self.members], *field_checks])

    def _entries_fit(self, members: Sql, map_type: MapType) -> Sql:
        is_valid_value = sql.lambda_expr(
            lambda item: self.fits(item, map_type.valueType, map_type.valueContainsNull)
        )
        return f"forall(map_values({members}), {is_valid_value}) AND {_has_valid_keys(members, map_type.keyType)}"


def _has_valid_keys(members: Sql, key_type: DataType) -> Sql:
    """Check that a JSON object's keys parse to distinct, non-null values of ``key_type``."""
    if isinstance(key_type, StringType):
        return "true"
    keys = f"transform(map_keys({members}), {sql.lambda_expr(lambda name: from_spelling(name, key_type))})"
    return f"size(array_except({keys}, array(NULL))) = size({members})"


def _are_distinct_non_null(values: Sql) -> Sql:
    return f"size(array_except({values}, array(NULL))) = size({values})"


def _is_valid_plain_leaf(variant: Sql, data_type: DataType) -> Sql:
    match data_type:
        case IntegralType():
            return f"({is_json_kind(variant, 'BIGINT')} AND try_cast({variant} AS {data_type.simpleString()}) IS NOT NULL)"
        case DecimalType():
            exact_decimal = from_spelling(f"CAST({variant} AS STRING)", data_type)
            return f"(NOT {is_json_kind(variant, 'STRING')} AND {exact_decimal} IS NOT NULL)"
        case BooleanType():
            return is_json_kind(variant, "BOOLEAN")
        case VariantType():
            return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}))"
        case NullType():
            return "false"
    return is_json_kind(variant, "STRING")


def _is_valid_encoded_leaf(variant: Sql, encoding: Encoding) -> Sql:
    wire = f"try_cast({variant} AS {sql.type_name(encoding.wire_type or StringType())})"
    if encoding.wire_type is None:
        matches_wire_type = f"(NOT {is_json_kind(variant, 'STRING')} OR {wire} IN ('NaN', 'Infinity', '-Infinity'))"
    else:
        matches_wire_type = _Reader(lambda _: None, MemberPolicy.EXACT).fits(
            variant, encoding.wire_type, False
        )
    return f"({matches_wire_type} AND {encoding.decode(wire)} IS NOT NULL)"
