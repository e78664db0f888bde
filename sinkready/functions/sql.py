"""Helpers for composing Spark SQL expressions from a schema.

Expressions generated from a schema can have thousands of nodes. Each ``Column`` operation is a
round trip to the JVM, so they are built as SQL strings and passed to Spark in one call.

Prefer nesting large subexpressions in function calls. Spark's parser looks ahead to the end of a
CASE, CAST or bracketed expression, and retains kilobytes per token for the lifetime of the JVM.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

Sql = str

_VERBATIM = re.compile(r"(?:(?!\$\{|['\\])[ -~])*")
_variable_counter = itertools.count()


def literal(text: str) -> Sql:
    """Build a string literal, hex-encoding text that the parser might unescape or substitute."""
    if _VERBATIM.fullmatch(text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def identifier(name: str) -> Sql:
    return "`" + name.replace("`", "``") + "`"


def type_name(data_type: DataType) -> Sql:
    """Return the type's DDL string, with quoted field names and no NOT NULL constraints."""
    match data_type:
        case StructType(fields=fields):
            return (
                "STRUCT<"
                + ", ".join(
                    f"{identifier(f.name)}: {type_name(f.dataType)}" for f in fields
                )
                + ">"
            )
        case ArrayType(elementType=element_type):
            return f"ARRAY<{type_name(element_type)}>"
        case MapType(keyType=key_type, valueType=value_type):
            return f"MAP<{type_name(key_type)}, {type_name(value_type)}>"
    return data_type.simpleString()


def parts(data_type: DataType) -> Iterator[DataType]:
    """Recursively yield the type and its struct field, array element and map value types."""
    yield data_type
    match data_type:
        case StructType(fields=fields):
            yield from itertools.chain.from_iterable(
                parts(field.dataType) for field in fields
            )
        case ArrayType(elementType=nested_type) | MapType(valueType=nested_type):
            yield from parts(nested_type)


def concat(*exprs: Sql) -> Sql:
    return f"concat({', '.join(exprs)})"


def enclose(prefix: str, text: Sql, suffix: str) -> Sql:
    """Wrap ``text`` in a literal prefix and suffix, propagating NULL."""
    return concat(literal(prefix), text, literal(suffix)) if prefix or suffix else text


def named_struct(members: Iterable[tuple[str, Sql]]) -> Sql:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in members)
        + ")"
    )


def propagate_null(value: Sql, result: Sql) -> Sql:
    return f"IF({value} IS NULL, NULL, {result})"


def case_when(branches: Iterable[tuple[Sql, Sql]], otherwise: Sql = "NULL") -> Sql:
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def lambda_expr(body: Callable[..., Sql], arity: int = 1) -> Sql:
    """Build a lambda for a higher-order function, with unique variable names to avoid shadowing."""
    variables = [f"_v{next(_variable_counter)}" for _ in range(arity)]
    params = variables[0] if arity == 1 else f"({', '.join(variables)})"
    return f"{params} -> {body(*variables)}"


def bind(value: Sql, body: Callable[[Sql], Sql]) -> Sql:
    """Evaluate an expensive ``value`` once and reuse it in ``body``, even inside a conditional branch."""
    return f"transform(array({value}), {lambda_expr(body)})[0]"


def needs_positional_names(names: Sequence[str]) -> bool:
    """Return whether case-insensitive resolution or variable substitution makes these names unusable in SQL."""
    return len({name.casefold() for name in names}) < len(names) or has_variables(names)


def has_variables(names: Sequence[str]) -> bool:
    return any("${" in name for name in names)


def with_positional_names(struct_type: StructType) -> StructType:
    """Return the struct type with its fields renamed to ``_0``, ``_1``, etc."""
    return StructType(
        [
            StructField(f"_{i}", f.dataType, f.nullable, f.metadata)
            for i, f in enumerate(struct_type)
        ]
    )


def members(value: Sql, struct_type: StructType) -> list[Sql]:
    """Return an expression for each struct field in schema order, using positional names if needed."""
    if needs_positional_names(struct_type.names):
        struct_type = with_positional_names(struct_type)
        value = f"CAST({value} AS {type_name(struct_type)})"
    return [f"({value}).{identifier(name)}" for name in struct_type.names]


def with_members(
    value: Sql, struct_type: StructType, body: Callable[[list[Sql]], Sql]
) -> Sql:
    """Apply ``body`` to the struct's fields, emitting any positional cast once rather than per field."""
    if not needs_positional_names(struct_type.names):
        return body(members(value, struct_type))
    positional_type = with_positional_names(struct_type)
    return bind(
        f"CAST({value} AS {type_name(positional_type)})",
        lambda bound: body(members(bound, positional_type)),
    )
