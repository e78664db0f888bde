"""Serialize scalar values in each dialect. All expressions return NULL for NULL input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    VarcharType,
)

from sinkready.functions.sql import Sql, bind, enclose, lambda_expr, propagate_null
from sinkready.functions.temporal import (
    TEMPORAL_TYPES,
    TIME_TYPES,
    to_millis,
    utc_options,
)
from sinkready.settings import Dialect

STRING_TYPES = (StringType, CharType, VarcharType)
LEAF_TYPES = (
    NullType,
    BooleanType,
    NumericType,
    BinaryType,
    *STRING_TYPES,
    *TEMPORAL_TYPES,
)


class Notation(NamedTuple):
    """Format templates for a dialect, where @ is the placeholder for a value's digits or base64 string."""

    int32: str = "@"
    int64: str = "@"
    int64_beyond_32_bits: str = "@"
    finite: str = "@"
    non_finite: str = "@"
    decimal: str = "@"
    binary: str = "@"
    epoch_millis: str = "@"


# Extended JSON v2 type tags and MongoDB shell constructors.
_EXTENDED = Notation(
    int32='{"$numberInt": "@"}',
    int64='{"$numberLong": "@"}',
    int64_beyond_32_bits='{"$numberLong": "@"}',
    finite='{"$numberDouble": "@"}',
    non_finite='{"$numberDouble": "@"}',
    decimal='{"$numberDecimal": "@"}',
    binary='{"$binary": {"base64": @, "subType": "00"}}',
    epoch_millis='{"$date": {"$numberLong": "@"}}',
)
NOTATIONS = {
    Dialect.PLAIN: Notation(non_finite='"@"'),
    Dialect.RELAXED: _EXTENDED._replace(
        int32="@", int64="@", int64_beyond_32_bits="@", finite="@"
    ),
    Dialect.EXTENDED: _EXTENDED,
    Dialect.SHELL: Notation(
        int64="NumberLong(@)",
        int64_beyond_32_bits='NumberLong("@")',
        decimal='NumberDecimal("@")',
        binary="new BinData(0, @)",
        epoch_millis="new Date(@)",
    ),
}

# Start-of-year epoch milliseconds that bound the ranges in which wrapped dialects write ISO dates.
_YEAR_100 = -59_011_459_200_000
_YEAR_1970 = 0
_YEAR_10000 = 253_402_300_800_000

_ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def fill(template: str, text: Sql) -> Sql:
    """Substitute ``text`` for the @ placeholder in a ``Notation`` template."""
    prefix, suffix = template.split("@")
    return enclose(prefix, text, suffix)


def render_leaf(value: Sql, data_type: DataType, dialect: Dialect) -> Sql:
    """Serialize a value whose type is one of ``LEAF_TYPES``."""
    notation = NOTATIONS[dialect]
    text = f"CAST({value} AS STRING)"
    if isinstance(data_type, TEMPORAL_TYPES):
        return _render_temporal(value, data_type, dialect)
    match data_type:
        case NullType() | BooleanType():
            return text
        case LongType():
            fits_int32 = f"{value} >= {-(2**31)} AND {value} < {2**31}"
            return _if_else(
                fits_int32,
                fill(notation.int64, text),
                fill(notation.int64_beyond_32_bits, text),
            )
        case IntegralType():
            return fill(notation.int32, text)
        case FloatType() if dialect.wrapped:
            return render_leaf(f"CAST({value} AS DOUBLE)", DoubleType(), dialect)
        case FloatType() | DoubleType():
            finite = fill(notation.finite, _render_shortest_float(value, data_type))
            return _if_else(
                f"abs({value}) < double('Infinity')",
                finite,
                fill(notation.non_finite, text),
            )
        case DecimalType():
            return fill(notation.decimal, render_json_scalar(value))
        case BinaryType():
            return fill(notation.binary, render_json_scalar(value))
    return render_json_scalar(value)


def render_map_key(key: Sql, data_type: DataType) -> Sql:
    """Serialize a map key as a JSON string in the plain dialect, adding quotes if needed."""
    text = render_leaf(key, data_type, Dialect.PLAIN)
    if isinstance(data_type, (BinaryType, *STRING_TYPES, *TEMPORAL_TYPES)):
        return text
    return enclose('"', f"""replace({text}, '"')""", '"')


def render_json_scalar(value: Sql, options: Sql | None = None) -> Sql:
    """Serialize a scalar with Spark's JSON writer."""
    text = (
        f"to_json(array({value}), {options})" if options else f"to_json(array({value}))"
    )
    # to_json only accepts complex types. A negative offset drops the closing bracket without calling
    # length(), which would serialize the value twice. It is also faster than trimming.
    return propagate_null(
        value, f"substr(substr({text}, {-(2**31 - 1)}, {2**31 - 2}), 2)"
    )


def significant_digits(number: Sql) -> Sql:
    """Extract the digits of a decimal or decimal string, without sign, exponent, or leading and trailing zeros."""
    return f"btrim(translate(substring_index(upper(CAST({number} AS STRING)), 'E', 1), '+-.', ''), '0')"


def _if_else(condition: Sql, if_true: Sql, if_false: Sql) -> Sql:
    return if_true if if_true == if_false else f"IF({condition}, {if_true}, {if_false})"


def _render_temporal(value: Sql, data_type: DataType, dialect: Dialect) -> Sql:
    millis = to_millis(value, data_type)
    instant = f"timestamp_millis({millis})"
    iso = render_json_scalar(instant, utc_options(_ISO_INSTANT))
    short_iso = f"replace({iso}, '.000Z', 'Z')"
    epoch_text = fill(NOTATIONS[dialect].epoch_millis, f"CAST({millis} AS STRING)")
    match dialect:
        case Dialect.EXTENDED:
            return epoch_text
        case Dialect.RELAXED:
            in_range = f"{millis} >= {_YEAR_1970} AND {millis} < {_YEAR_10000}"
            return _if_else(in_range, fill('{"$date": @}', short_iso), epoch_text)
        case Dialect.SHELL:
            in_range = f"{millis} >= {_YEAR_100} AND {millis} < {_YEAR_10000}"
            return _if_else(in_range, fill("ISODate(@)", iso), epoch_text)
    if isinstance(data_type, DateType):
        return enclose('"', f"CAST({value} AS STRING)", '"')
    if isinstance(data_type, TIME_TYPES):
        time_text = render_json_scalar(instant, utc_options("HH:mm:ss.SSS"))
        return f"replace(replace({time_text}, ':00.000'), '.000')"
    return short_iso


def _render_shortest_float(value: Sql, data_type: DataType) -> Sql:
    """Format a finite number with the fewest digits that round-trip to the same value.

    A cast is enough for typical magnitudes. Before Java 19, it adds extra digits to some very small
    and very large values: 2e23 becomes 1.9999999999999998E23. These are rounded at increasing
    precision until a candidate round-trips. Subnormal numbers fall back to the cast.
    """
    if isinstance(data_type, FloatType):
        min_normal, lower_bound, upper_bound, scales = (
            2.0**-126,
            2.0**-27,
            2.0**25,
            (5, 6, 7, 8),
        )
    else:
        min_normal, lower_bound, upper_bound, scales = (
            2.0**-1022,
            2.0**-24,
            2.0**54,
            (14, 15, 16),
        )

    def find_shortest_round_trip(scientific: Sql) -> Sql:
        mantissa = f"CAST(split_part({scientific}, 'e', 1) AS DECIMAL(38, 36))"
        exponent = f"int(split_part({scientific}, 'e', 2))"
        # At a power of two, the farther rounding candidate may round-trip when the nearest does not.
        *shorter, longest = [("bround", scale) for scale in scales]
        roundings = [*shorter, ("floor", scales[-2]), ("ceil", scales[-2]), longest]
        candidates = f"array({', '.join(f'{name}({mantissa}, {scale})' for name, scale in roundings)})"
        format_candidate = lambda_expr(
            lambda m: f"IF({m} < 10, concat({m}, 'E', {exponent}), concat('1.0E', {exponent} + 1))"
        )
        round_trips = lambda_expr(
            lambda text: f"CAST({text} AS {data_type.simpleString()}) = abs({value})"
        )
        return f"filter(transform({candidates}, {format_candidate}), {round_trips})[0]"

    digits = bind(_render_scientific(f"double(abs({value}))"), find_shortest_round_trip)
    shortest = f"concat(IF({value} < 0, '-', ''), regexp_replace({digits}, '([.][0-9]+?)0*E', '$1E'))"
    is_extreme = f"abs({value}) >= {upper_bound}D OR (abs({value}) <= {lower_bound}D AND abs({value}) >= {min_normal}D)"
    return f"IF({is_extreme}, {shortest}, CAST({value} AS STRING))"


def _render_scientific(magnitude: Sql) -> Sql:
    """Format a double in scientific notation, computing large integers exactly because Java's output is rounded."""
    high, low = (
        f"CAST(bigint({magnitude} {operation} {2.0**62}D) AS DECIMAL(19))"
        for operation in "/%"
    )
    integer = f"string({high} * {2**62} + {low})"
    exact = bind(
        integer,
        lambda n: f"concat(left({n}, 1), '.', substr({n}, 2), 'e', length({n}) - 1)",
    )
    return f"IF({magnitude} >= {2.0**53}D AND {magnitude} < 1e37D, {exact}, format_string('%.20e', {magnitude}))"
