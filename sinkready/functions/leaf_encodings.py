"""Decode values that have no native JSON type, from each dialect and from producer payloads."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from sinkready.functions import sql
from sinkready.functions.json_values import is_json_kind
from sinkready.functions.leaves import significant_digits
from sinkready.functions.sql import Sql
from sinkready.functions.temporal import TEMPORAL_TYPES, TIME_TYPES, from_millis
from sinkready.settings import Dialect


class Encoding(NamedTuple):
    """The wire type used to parse a leaf, and a decoder that returns its value or NULL on failure."""

    wire_type: (
        DataType | None
    )  # None means a number or tagged value, passed to the decoder as text
    decode: Callable[[Sql], Sql]


def text_encoding(data_type: DataType, dialect: Dialect) -> Encoding | None:
    """Return the encoding of a leaf type in ``dialect``, or None if ``from_json`` already parses it losslessly."""
    parse_string = partial(from_spelling, data_type=data_type)
    if isinstance(data_type, (BinaryType, *TEMPORAL_TYPES)) and not dialect.wrapped:
        return Encoding(StringType(), parse_string)
    if isinstance(data_type, TEMPORAL_TYPES):
        return _date_tag_encoding(data_type, dialect)
    match data_type:
        case BinaryType():
            wire_type = _build_struct_type(
                {
                    "$binary": _build_struct_type(
                        {"base64": StringType(), "subType": StringType()}
                    )
                }
            )
            return Encoding(
                wire_type, lambda encoded: parse_string(f"({encoded}).`$binary`.base64")
            )
        case IntegralType() if dialect is Dialect.EXTENDED:
            return _number_tag_encoding(
                "$numberLong" if isinstance(data_type, LongType) else "$numberInt",
                parse_string,
            )
        case DecimalType():
            return (
                _number_tag_encoding("$numberDecimal", parse_string)
                if dialect.wrapped
                else None
            )
        case FractionalType() if dialect is Dialect.EXTENDED:
            return _number_tag_encoding("$numberDouble", parse_string)
        case FractionalType():
            return Encoding(
                None,
                lambda text: parse_string(
                    f"coalesce(get_json_object({text}, '$.$numberDouble'), {text})"
                ),
            )
    return None


def payload_encoding(data_type: DataType) -> Encoding | None:
    """Return the encoding of a leaf type in producer JSON, where logical types are serialized as their base types."""
    if isinstance(data_type, DateType):
        return Encoding(IntegerType(), lambda days: f"date_from_unix_date({days})")
    if isinstance(data_type, TEMPORAL_TYPES):
        return Encoding(LongType(), lambda millis: _decode_millis(millis, data_type))
    if isinstance(data_type, DecimalType):
        return Encoding(VariantType(), partial(_decode_decimal, data_type=data_type))
    return text_encoding(data_type, Dialect.PLAIN)


def from_spelling(text: Sql, data_type: DataType) -> Sql:
    """Parse a leaf from the plain, unquoted string used in map keys and type tags. Return NULL if invalid."""
    if isinstance(data_type, TIME_TYPES):
        return _decode_millis(
            _iso_to_millis(
                f"concat('1970-01-01T', {text}, IF(length({text}) = 5, ':00Z', 'Z'))"
            ),
            data_type,
        )
    value = f"try_cast({text} AS {data_type.simpleString()})"
    match data_type:
        case TimestampType() | TimestampNTZType():
            return _decode_millis(_iso_to_millis(text), data_type)
        case BinaryType():
            return f"try_to_binary({text}, 'base64')"
        case DecimalType():
            return f"IF({significant_digits(value)} = {significant_digits(text)}, {value}, NULL)"
    return value


def _number_tag_encoding(tag: str, decode: Callable[[Sql], Sql]) -> Encoding:
    return Encoding(
        _build_struct_type({tag: StringType()}),
        lambda encoded: decode(f"({encoded}).{sql.identifier(tag)}"),
    )


def _date_tag_encoding(data_type: DataType, dialect: Dialect) -> Encoding:
    if dialect is Dialect.EXTENDED:
        wire_type = _build_struct_type(
            {"$date": _build_struct_type({"$numberLong": StringType()})}
        )
        return Encoding(
            wire_type,
            lambda encoded: _decode_millis(
                f"try_cast(({encoded}).`$date`.`$numberLong` AS BIGINT)", data_type
            ),
        )

    def decode_epoch_or_iso(text: Sql) -> Sql:
        epoch_millis = (
            f"try_cast(get_json_object({text}, '$.$date.$numberLong') AS BIGINT)"
        )
        iso_millis = _iso_to_millis(f"get_json_object({text}, '$.$date')")
        return _decode_millis(f"coalesce({epoch_millis}, {iso_millis})", data_type)

    return Encoding(None, decode_epoch_or_iso)


def _decode_decimal(variant: Sql, data_type: DecimalType) -> Sql:
    """Decode a decimal from a JSON number or a base64-encoded, two's complement unscaled value."""

    def decode_unscaled(hex_digits: Sql) -> Sql:
        # Accumulate negative numbers from their inverted bytes to avoid intermediate overflow.
        sign_bit = f"int(nullif({hex_digits}, '') >= '8')"
        octets = f"transform(regexp_extract_all({hex_digits}, '..', 0), _x -> int(conv(_x, 16, 10)) - 255 * {sign_bit})"
        total = f"aggregate({octets}, CAST(0 AS DECIMAL(38)), (_high, _low) -> try_add(try_multiply(_high, 256), _low))"
        return f"CAST(try_subtract({total}, {sign_bit}) AS STRING)"

    text = f"CAST({variant} AS STRING)"
    scaled = f"concat({sql.bind(f'hex({from_spelling(text, BinaryType())})', decode_unscaled)}, 'E-{data_type.scale}')"
    decimal_text = f"IF({is_json_kind(variant, 'STRING')}, {scaled}, {text})"
    return sql.bind(decimal_text, partial(from_spelling, data_type=data_type))


def _decode_millis(millis: Sql, data_type: DataType) -> Sql:
    return sql.bind(millis, lambda bound: from_millis(bound, data_type))


def _iso_to_millis(text: Sql) -> Sql:
    return f"unix_millis(try_cast({text} AS TIMESTAMP_LTZ))"


def _build_struct_type(members: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type, False) for name, data_type in members.items()]
    )
