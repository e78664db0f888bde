"""DuckDB SQL for the expected results of the exact (non-approximate) jobs in :mod:`sinkready.plans.reports`."""

from sinkready.plans import sql_fragments as f

_DIALECTS = {
    "plain": f.plain,
    "relaxed": f.wrapped,
    "extended": lambda value: f.wrapped(value, integer=f.number_int),
}
_TEXTS = " UNION ALL ".join(
    f"SELECT '{name}' AS field_name, '{dialect}' AS dialect, {render(f'msg_value.{name}')} AS body"
    " FROM entity_records WHERE msg_value IS NOT NULL"
    for name in f.ENTITY_TEXTS
    for dialect, render in _DIALECTS.items()
)

_RISKS = {
    "unsafe_integer": (["[f_int64]"], "abs(v::HUGEINT) > 9007199254740991"),
    "non_finite": (["[f_float32]", "[f_float64]", "l_float64"], "NOT isfinite(v)"),
    "sub_millisecond": (["[f_ts]", "[f_local_ts]", "l_ts"], "epoch_us(v) % 1000 != 0"),
    "wide_decimal": (
        ["[f_wide]"],
        "length(trim(replace(v::VARCHAR, '.', ''), '-0')) > 34",
    ),
}

DIALECT_SIZE_PROFILE = f"""
SELECT field_name, dialect, count(*) AS texts, sum(strlen(body))::BIGINT AS total_bytes,
    max(strlen(body)) AS max_bytes, max(length(body)) AS max_chars
FROM ({_TEXTS}) GROUP BY ALL
"""

TEXT_SIZE_QUANTILES = f"""
SELECT field_name, count(*) AS texts, quantile_disc(strlen(body), 0.5) AS p50,
    quantile_disc(strlen(body), 0.9) AS p90, quantile_disc(strlen(body), 0.99) AS p99
FROM ({_TEXTS}) WHERE dialect = 'relaxed' GROUP BY ALL
"""

LOSSY_VALUE_AUDIT = " UNION ALL ".join(
    f"SELECT row_id, '{array_expr.strip('[]')}' AS column_name, '{risk}' AS risk,"
    f" len(list_filter({array_expr}, lambda v: {condition}))::INT AS hits FROM typed_rows WHERE hits > 0"
    for risk, (array_exprs, condition) in _RISKS.items()
    for array_expr in array_exprs
)

KEY_TEXT_SPLIT_AUDIT = f"""
SELECT topic, msg_key.device AS device, {f.plain("msg_key.site")} AS site,
    {f.plain("map_from_entries(list_sort(map_entries(msg_key.tags)))")} AS tags,
    count(DISTINCT {f.plain("msg_key.tags")}) AS spellings, count(*) AS messages
FROM {f.distinct_messages("keyed_records", f"topic, {f.POSITION}")} WHERE msg_key IS NOT NULL
GROUP BY ALL HAVING spellings > 1
"""

FREQUENT_KEY_TEXTS = f"""
FROM (SELECT {f.key_fields(f.plain)}, count(*) AS writes FROM keyed_records WHERE msg_key IS NOT NULL GROUP BY ALL)
WHERE writes * 100 >= (SELECT count(msg_key) FROM keyed_records)
"""
