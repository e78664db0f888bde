"""Convert dates, times and timestamps to epoch milliseconds and UTC text, regardless of session time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    MapType,
    StructField,
)
from pyspark.sql.types import TimestampNTZType, TimestampType, TimeType

from sinkready.functions.sql import Sql, literal

# Field metadata that marks the field's integers as milliseconds since midnight.
TIME_OF_DAY = {"logicalType": "time-millis"}

MILLIS_PER_DAY = 86_400_000
_MAX_MILLIS = (2**63 - 1) // 1000


class TimeMillisType(IntegerType):
    """Marker type for an integer that represents a time of day. Used only during schema traversal."""


TIME_TYPES = (TimeMillisType, TimeType)
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType, *TIME_TYPES)


def declared_type(field: StructField) -> DataType:
    """Return the field's type, mapping integers to ``TimeMillisType`` if its metadata specifies ``time-millis``."""

    def apply_logical_type(data_type: DataType) -> DataType:
        match data_type:
            case IntegerType():
                return TimeMillisType()
            case ArrayType():
                return ArrayType(
                    apply_logical_type(data_type.elementType), data_type.containsNull
                )
            case MapType():
                return MapType(
                    data_type.keyType,
                    apply_logical_type(data_type.valueType),
                    data_type.valueContainsNull,
                )
        return data_type

    is_time_of_day = field.metadata.get("logicalType") == TIME_OF_DAY["logicalType"]
    return apply_logical_type(field.dataType) if is_time_of_day else field.dataType


def to_millis(value: Sql, data_type: DataType) -> Sql:
    """Convert to epoch milliseconds, rounding down. Dates use midnight, and times use the date 1970-01-01."""
    match data_type:
        case TimestampType():
            return f"unix_millis({value})"
        case DateType():
            return f"(unix_date({value}) * {MILLIS_PER_DAY}L)"
        case TimeMillisType():
            return f"CAST({value} AS BIGINT)"
        case TimeType():
            minutes = f"(hour({value}) * 60 + minute({value}))"
            return f"({minutes} * 60000L + CAST(extract(SECOND FROM {value}) * 1000 AS BIGINT))"
    # Split TIMESTAMP_NTZ into date and time, since casting to TIMESTAMP_LTZ would apply the session time zone.
    return f"({to_millis(f'CAST({value} AS DATE)', DateType())} + {to_millis(value, TimeType())})"


def from_millis(millis: Sql, data_type: DataType) -> Sql:
    """Convert epoch milliseconds to ``data_type``, or NULL if out of range; the inverse of :func:`to_millis`."""
    millis_of_day = f"CAST(pmod({millis}, {MILLIS_PER_DAY}) AS INT)"
    date = f"date_from_unix_date(CAST(({millis} - {millis_of_day}) DIV {MILLIS_PER_DAY} AS INT))"
    time_interval = f"make_dt_interval(0, 0, 0, {millis_of_day} * 0.001BD)"
    match data_type:
        case TimestampType():
            value = f"timestamp_millis({millis})"
        case DateType():
            value = date
        case TimeMillisType():
            value = millis_of_day
        case TimeType():
            value = f"TIME'00:00:00' + {time_interval}"
        case _:
            value = f"CAST({date} AS TIMESTAMP_NTZ) + {time_interval}"
    min_millis, max_millis = (
        (0, MILLIS_PER_DAY - 1)
        if isinstance(data_type, TIME_TYPES)
        else (-_MAX_MILLIS, _MAX_MILLIS)
    )
    return f"IF({millis} >= {min_millis} AND {millis} <= {max_millis}, {value}, NULL)"


def utc_options(pattern: str) -> Sql:
    """Build JSON writer options that format timestamps in UTC; ``date_format`` would use the session time zone."""
    return f"map('timeZone', 'UTC', 'timestampFormat', {literal(pattern)})"
