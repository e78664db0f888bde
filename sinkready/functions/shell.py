"""Convert MongoDB shell syntax, which JSON parsers reject, to equivalent Extended JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from sinkready.functions import sql
from sinkready.functions.json_limits import rewrite_for_parser_limits
from sinkready.functions.json_values import as_object, parse_strict_json
from sinkready.functions.leaves import NOTATIONS, fill
from sinkready.functions.sql import Sql
from sinkready.settings import Dialect

# Matches text to leave unchanged: string literals and characters that cannot start a token.
# Possessive quantifiers prevent a stack overflow in the JVM regex engine on long input.
_PASSTHROUGH_PATTERN = r'(?:[^"NIn0-9-]++|null|"[^"\\]*+(?:\\.[^"\\]*+)*+"?)++'
_TOKEN_PATTERNS = (
    r'NumberLong\((?:-?\d++|"-?\d++")\)',
    r'NumberDecimal\("[^"\\]*+"\)',
    r'new BinData\(0, *+"[^"\\]*+"\)',
    r'ISODate\("[0-9-]++T[0-9:.]++Z"\)',
    r"new Date\(-?\d++\)",
    r"-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+",
    r"NaN|-?Infinity",
)
_SEGMENT_PATTERN = "(?s)" + "|".join((_PASSTHROUGH_PATTERN, *_TOKEN_PATTERNS, "."))


def shell_to_extended(column: str) -> Column:
    """Replace constructors and numeric literals with type tags, preserving everything else byte for byte.

    Returns NULL unless the result is a single complete JSON object.
    """
    rewritten = shell_to_extended_sql(sql.identifier(column))
    return expr(
        sql.bind(
            rewritten,
            lambda text: sql.propagate_null(
                sql.bind(rewrite_for_parser_limits(text), _parse_members), text
            ),
        )
    )


def _parse_members(text: Sql) -> Sql:
    return as_object(parse_strict_json(text))


def shell_to_extended_sql(text: Sql) -> Sql:
    """Build the SQL expression for :func:`shell_to_extended`, without validating the result."""
    segments = f"regexp_extract_all({text}, {sql.literal(_SEGMENT_PATTERN)}, 0)"
    return f"array_join(transform({segments}, {sql.lambda_expr(_rewrite_segment)}), '')"


def _rewrite_segment(piece: Sql) -> Sql:
    tags = NOTATIONS[Dialect.EXTENDED]
    string_arg = f"""split_part({piece}, '"', 2)"""
    digits = f"regexp_extract({piece}, '-?[0-9]+', 0)"
    millis = f"CAST(unix_millis(try_cast({string_arg} AS TIMESTAMP_LTZ)) AS STRING)"
    replacement = sql.case_when(
        [
            (f"NOT contains('NIn0123456789-', left({piece}, 1))", piece),
            (f"startswith({piece}, 'NumberLong(')", fill(tags.int64, digits)),
            (f"startswith({piece}, 'NumberDecimal(')", fill(tags.decimal, string_arg)),
            (
                f"startswith({piece}, 'new BinData(')",
                fill(tags.binary, sql.enclose('"', string_arg, '"')),
            ),
            (f"startswith({piece}, 'ISODate(')", fill(tags.epoch_millis, millis)),
            (f"startswith({piece}, 'new Date(')", fill(tags.epoch_millis, digits)),
            (f"{piece} RLIKE '^-?[0-9]+$'", fill(tags.int32, piece)),
            (f"{piece} RLIKE '^(-?[0-9]|NaN|-?Infinity)'", fill(tags.finite, piece)),
        ]
    )
    return f"coalesce({replacement}, {piece})"
