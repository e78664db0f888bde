"""Sort map entries into a canonical order so that equal values serialize identically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from sinkready.functions import sql
from sinkready.functions.leaves import LEAF_TYPES
from sinkready.functions.render import render_text
from sinkready.functions.sql import Sql
from sinkready.settings import Dialect


def sort_maps(field: StructField) -> Column:
    """Recursively sort every map in a top-level column by key, in ascending order."""
    return expr(_sort_maps(sql.identifier(field.name), field.dataType))


def render_canonical(value: Sql, field: StructField) -> Sql:
    """Serialize a value as plain JSON, with every map sorted by key in ascending order."""
    return render_text(_sort_maps(value, field.dataType), field, Dialect.PLAIN)


def _sort_maps(value: Sql, data_type: DataType) -> Sql:
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, StructType):
        members = zip(data_type, sql.members(value, data_type))
        return sql.propagate_null(
            value,
            sql.named_struct(
                (f.name, _sort_maps(item, f.dataType)) for f, item in members
            ),
        )
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {sql.lambda_expr(lambda item: _sort_maps(item, data_type.elementType))})"
    # File sources and from_json can produce maps with duplicate keys. Spark cannot rebuild these, so leave them as is.
    has_duplicate_keys = f"size(array_distinct(map_keys({value}))) < size({value})"
    return f"IF({has_duplicate_keys}, {value}, map_from_entries({_sort_map_entries(value, data_type)}))"


def _sort_map_entries(value: Sql, map_type: MapType) -> Sql:
    if isinstance(
        map_type.valueType, LEAF_TYPES
    ):  # These entries sort natively, which is faster than a comparator
        return f"sort_array(map_entries({value}))"
    sort_nested = sql.lambda_expr(
        lambda _, item: _sort_maps(item, map_type.valueType), arity=2
    )
    compare_keys = sql.lambda_expr(
        lambda a, b: f"IF({a}.key < {b}.key, -1, IF({a}.key > {b}.key, 1, 0))", arity=2
    )
    return f"array_sort(map_entries(transform_values({value}, {sort_nested})), {compare_keys})"


def _contains_map(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return any(_contains_map(field.dataType) for field in data_type)
        case ArrayType():
            return _contains_map(data_type.elementType)
    return isinstance(data_type, MapType)
