"""Count the paths in JSON documents, one Arrow batch at a time.

A static SQL expression cannot traverse JSON of unknown depth, so this step runs in Python workers.
The module is shipped to the workers with the job and must not import the rest of the package.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa

# Maps each Extended JSON type tag to the kind of value it represents.
TAG_KINDS = {
    "$numberInt": "int",
    "$numberLong": "long",
    "$numberDouble": "double",
    "$numberDecimal": "decimal",
    "$binary": "binary",
    "$date": "date",
}
COUNTS_SCHEMA = "source STRING, path STRING, kind STRING, occurrences BIGINT, documents BIGINT, members BIGINT"


_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[^"\[\]{}]+|.', re.DOTALL)
_LAYER = 200


class _LongMarker:
    """Sentinel for a 64-bit integer that may lose precision as a double."""


class _InvalidJsonMarker:
    """Sentinel for input that is not exactly one strict JSON value."""


_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    _LongMarker: "long",
    float: "number",
    Decimal: "wide",
    type(None): "null",
    _InvalidJsonMarker: "not_json",
}


def count_paths(
    batches: Iterator[pa.RecordBatch], extended: bool, detailed: bool
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of (source, text) rows into counts by source, path and kind."""
    number_parsers = (
        {"parse_int": _parse_int, "parse_float": _parse_float}
        if detailed
        else {"parse_int": float}
    )
    decoder = json.JSONDecoder(**number_parsers, parse_constant=_reject_constant)
    for batch in batches:
        counts_by_source = defaultdict(lambda: (Counter(), Counter(), Counter()))
        for source, text in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist()
        ):
            try:
                value = decoder.decode(text)
            except ValueError:
                value = _InvalidJsonMarker()
            except RecursionError:
                value = _decode_in_layers(text, number_parsers)
            if extended:
                if not isinstance(value, dict) or len(value) != 1:
                    continue
                (value,) = value.values()
            occurrences, documents, members = counts_by_source[source]
            paths = _collect_paths(value, extended, detailed, members)
            occurrences.update(paths)
            documents.update(set(paths))
        rows = [
            (
                source,
                path.encode(errors="replace"),
                kind,
                count,
                documents[path, kind],
                members[path, kind],
            )
            for source, (occurrences, documents, members) in counts_by_source.items()
            for (path, kind), count in occurrences.items()
        ]
        if rows:
            columns = [
                pa.array(values, pa.string() if i < 3 else pa.int64())
                for i, values in enumerate(zip(*rows))
            ]
            yield pa.record_batch(
                columns,
                ["source", "path", "kind", "occurrences", "documents", "members"],
            )


def _decode_in_layers(text: str, number_parsers: dict) -> object:
    """Decode deeply nested JSON innermost layer first, using NaN as a placeholder for each decoded inner layer."""

    def pop_and_decode() -> object:
        tokens, children = layers.pop()
        return json.loads(
            "".join(tokens),
            **number_parsers,
            parse_constant=lambda _: children.popleft(),
        )

    layers, depth = [([], deque())], 0
    try:
        for token in _TOKEN.findall(text):
            if token in ("[", "{") and (depth := depth + 1) % _LAYER == 0:
                layers[-1][0].append(" NaN ")
                layers.append(([], deque()))
            layers[-1][0].append(token)
            if token in ("]", "}") and (depth := depth - 1) % _LAYER == _LAYER - 1:
                value = pop_and_decode()
                layers[-1][1].append(value)
        return pop_and_decode() if len(layers) == 1 else _InvalidJsonMarker()
    except (ValueError, IndexError):
        return _InvalidJsonMarker()


def _collect_paths(
    root: object, extended: bool, detailed: bool, members: Counter
) -> list[tuple[str, str]]:
    paths = []
    stack = [("$", root)]
    while stack:
        path, value = stack.pop()
        kind = _KINDS[type(value)]
        if kind == "array":
            element_path = path + "[]"
            stack += [(element_path, item) for item in value]
        elif (
            kind == "object"
            and extended
            and len(value) == 1
            and (tag := next(iter(value))) in TAG_KINDS
        ):
            kind = TAG_KINDS[tag]
        elif kind == "object":
            members[path, kind] += len(value)
            stack += [
                (f"{path}.{json.dumps(name) if detailed else name}", item)
                for name, item in value.items()
            ]
        paths.append((path, kind))
    return paths


def _parse_int(digits: str) -> object:
    if len(digits) > 20 or not -(2**63) <= int(digits) < 2**63:
        return Decimal(digits)
    return int(digits) if abs(int(digits)) <= 2**53 else _LongMarker()


def _parse_float(digits: str) -> float | Decimal:
    """Return a float if the number round-trips without loss; otherwise return a Decimal as a sentinel."""
    number = float(digits)
    is_exact = len(digits.lower().partition("e")[2]) < 9 and Decimal(
        repr(number)
    ) == Decimal(digits)
    return number if is_exact else Decimal()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
