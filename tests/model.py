"""Row-by-row Python reference implementation of the serialization formats and schema validation rules."""

import base64
import datetime as dt
import json
import math
from decimal import Decimal

import numpy as np
import pyarrow as pa

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
NOT_JSON = object()


def quote_json_string(text):
    """Quote text as a JSON string, using uppercase hex for escapes that have no short form."""
    escapes = {
        '"': '\\"',
        "\\": "\\\\",
        "\b": "\\b",
        "\f": "\\f",
        "\n": "\\n",
        "\r": "\\r",
        "\t": "\\t",
    }
    return (
        '"'
        + "".join(
            escapes.get(c) or (f"\\u{ord(c):04X}" if c < " " else c) for c in text
        )
        + '"'
    )


def float_digits(value, single=False):
    if not math.isfinite(value):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[
            repr(float(value))
        ]
    number = np.float32(value) if single else np.float64(value)
    if number == 0 or 1e-3 <= abs(float(number)) < 1e7:
        return np.format_float_positional(number, trim="0")
    return (
        np.format_float_scientific(number, trim="0", exp_digits=1)
        .replace("e+", "e")
        .upper()
    )


def epoch_millis(value):
    if isinstance(value, dt.time):
        value = dt.datetime.combine(EPOCH.date(), value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return (
        value.replace(tzinfo=value.tzinfo or dt.timezone.utc) - EPOCH
    ) // dt.timedelta(milliseconds=1)


def format_temporal(value, dialect):
    millis = epoch_millis(value)
    timestamp = EPOCH + dt.timedelta(milliseconds=millis)
    iso_millis = timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    iso_trimmed = iso_millis.replace(".000", "")
    if dialect == "shell":
        return (
            f'ISODate("{iso_millis}")'
            if timestamp.year >= 100
            else f"new Date({millis})"
        )
    if dialect == "relaxed" and millis >= 0:
        return f'{{"$date": "{iso_trimmed}"}}'
    if dialect != "plain":
        return f'{{"$date": {{"$numberLong": "{millis}"}}}}'
    if isinstance(value, dt.time):
        return quote_json_string(
            value.isoformat(
                "milliseconds"
                if millis % 1000
                else "seconds" if value.second else "minutes"
            )
        )
    return quote_json_string(
        iso_trimmed if isinstance(value, dt.datetime) else value.isoformat()
    )


def format_number(value, arrow_type, dialect):
    if isinstance(value, Decimal):
        by_dialect = {"plain": str(value), "shell": f'NumberDecimal("{value}")'}
        return by_dialect.get(dialect, f'{{"$numberDecimal": "{value}"}}')
    if isinstance(value, float):
        digits = float_digits(
            value, single=dialect == "plain" and arrow_type == pa.float32()
        )
        if dialect == "extended" or (dialect == "relaxed" and not math.isfinite(value)):
            return f'{{"$numberDouble": "{digits}"}}'
        return (
            digits
            if dialect == "shell" or math.isfinite(value)
            else quote_json_string(digits)
        )
    is_long = arrow_type == pa.int64()
    if dialect == "extended":
        return f'{{"$number{"Long" if is_long else "Int"}": "{value}"}}'
    if dialect == "shell" and is_long:
        return (
            f"NumberLong({value})"
            if -(2**31) <= value < 2**31
            else f'NumberLong("{value}")'
        )
    return str(value)


def serialize_value(value, arrow_type, dialect):
    comma, colon = (",", ":") if dialect == "plain" else (", ", ": ")
    if value is None:
        return "null"
    if pa.types.is_struct(arrow_type):
        members = (
            quote_json_string(f.name)
            + colon
            + serialize_value(value.get(f.name), f.type, dialect)
            for f in arrow_type
        )
        return "{" + comma.join(members) + "}"
    if pa.types.is_map(arrow_type):
        entries = []
        for key, item in value.items() if isinstance(value, dict) else value:
            json_key = serialize_value(key, arrow_type.key_type, "plain")
            json_key = (
                json_key if json_key.startswith('"') else quote_json_string(json_key)
            )
            entries.append(
                json_key + colon + serialize_value(item, arrow_type.item_type, dialect)
            )
        return "{" + comma.join(entries) + "}"
    if pa.types.is_list(arrow_type):
        return (
            "["
            + comma.join(
                serialize_value(item, arrow_type.value_type, dialect) for item in value
            )
            + "]"
        )
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, str):
        return quote_json_string(value)
    if isinstance(value, bytes):
        encoded = quote_json_string(base64.b64encode(value).decode())
        by_dialect = {"plain": encoded, "shell": f"new BinData(0, {encoded})"}
        return by_dialect.get(
            dialect, f'{{"$binary": {{"base64": {encoded}, "subType": "00"}}}}'
        )
    if isinstance(value, (dt.date, dt.time)):
        return format_temporal(value, dialect)
    return format_number(value, arrow_type, dialect)


def serialize_field(value, field, dialect, wrapper=""):
    body = serialize_value(value, field.type, dialect)
    return (
        body
        if dialect == "plain"
        else "{" + quote_json_string(wrapper or field.name) + ": " + body + "}"
    )


def converts(field, include=(), exclude=()):
    return field.name not in exclude and (
        pa.types.is_nested(field.type) or field.name in include
    )


def convert(record, fields, dialect="relaxed", wrapper="", include=(), exclude=()):
    """Serialize a record's nested fields to strings. A null record produces None for every field."""
    if record is None:
        return {field.name: None for field in fields}
    return {
        f.name: (
            serialize_field(record.get(f.name), f, dialect, wrapper)
            if converts(f, include, exclude)
            else record.get(f.name)
        )
        for f in fields
    }


def strict_json(text):
    """Parse text as strict JSON, returning NOT_JSON if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return NOT_JSON


def fits(value, field):
    """Return whether a parsed payload conforms to the field's schema, ignoring unknown fields."""
    arrow_type = field.type
    if value is None:
        return field.nullable
    if pa.types.is_struct(arrow_type):
        return isinstance(value, dict) and all(
            fits(value.get(subfield.name), subfield) for subfield in arrow_type
        )
    if pa.types.is_map(arrow_type):
        return isinstance(value, dict) and all(
            fits(item, arrow_type.item_field) for item in value.values()
        )
    if pa.types.is_list(arrow_type):
        return isinstance(value, list) and all(
            fits(item, arrow_type.value_field) for item in value
        )
    if pa.types.is_integer(arrow_type):
        limit = 2 ** (arrow_type.bit_width - 1)
        return type(value) is int and -limit <= value < limit
    return isinstance(value, bool if arrow_type == pa.bool_() else str)
