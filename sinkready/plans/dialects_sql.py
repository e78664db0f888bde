"""DuckDB SQL for the expected results of the jobs in :mod:`sinkready.plans.dialects`."""

from __future__ import annotations

from collections.abc import Callable

from sinkready.plans import sql_fragments as f


def _select(table: str, **texts: str) -> str:
    return f"SELECT row_id, {', '.join(f'{f.coalesce_json_null(expr)} AS {name}' for name, expr in texts.items())} FROM {table}"


def _select_plain(table: str, *columns: str) -> str:
    return _select(table, **{column: f.plain(column) for column in columns})


def _select_scalar_and_array(suffix: str, render: Callable[[str], str]) -> str:
    return _select(
        "typed_rows",
        **{
            f"f_{suffix}": render(f"f_{suffix}"),
            f"l_{suffix}": f.plain_array(f"l_{suffix}", render),
        },
    )


def _int(value: str, mode: str) -> str:
    return f.number_int(value) if mode == "EXTENDED" else f"{value}::VARCHAR"


def _long(value: str, mode: str) -> str:
    shell = f"""'NumberLong(' || if(try_cast({value} AS INT) IS NULL, '"' || {value} || '"', {value}::VARCHAR) || ')'"""
    return {"EXTENDED": f.number_long(value), "SHELL": shell}.get(
        mode, f"{value}::VARCHAR"
    )


def _double(value: str, mode: str) -> str:
    digits = f.float_digits(value)
    tagged = f.tagged("numberDouble", digits)
    expr_by_mode = {
        "RELAXED": f"if(isfinite({value}), {digits}, {tagged})",
        "EXTENDED": tagged,
        "SHELL": digits,
    }
    return expr_by_mode.get(mode, f.plain_float(value))


def _decimal(value: str, mode: str = "PLAIN") -> str:
    fraction = f"split_part({value}::VARCHAR, '.', 2)"
    unscaled = f"({fraction}::BIGINT::VARCHAR)"
    exponent = f"length({unscaled}) - length({fraction}) - 1"
    scientific = f"if({value} < 0, '-', '') || rtrim({unscaled}[1] || '.' || {unscaled}[2:], '.') || 'E' || ({exponent})"
    digits = f"if(abs({value}) < 1 AND {exponent} < -6, {scientific}, {value}::VARCHAR)"
    expr_by_mode = {
        "PLAIN": digits,
        "SHELL": f"""'NumberDecimal("' || {digits} || '")'""",
    }
    return expr_by_mode.get(mode, f.tagged("numberDecimal", digits))


def _bytes(value: str, mode: str = "PLAIN") -> str:
    encoded = f"""'"' || to_base64({value}) || '"'"""
    expr_by_mode = {"PLAIN": encoded, "SHELL": f"'new BinData(0, ' || {encoded} || ')'"}
    return expr_by_mode.get(
        mode, f"""'{{"$binary": {{"base64": ' || {encoded} || ', "subType": "00"}}}}'"""
    )


def _instant(value: str, mode: str = "PLAIN") -> str:
    micros = f"epoch_us({value})"
    millis = f"({micros} - ({micros} % 1000 + 1000) % 1000) // 1000"
    iso_full = f"""strftime({f.utc(value)}, '"%Y-%m-%dT%H:%M:%S.%gZ"')"""
    iso_short = f"replace({iso_full}, '.000', '')"
    tagged_millis = f.number_long(f"({millis})")
    date = (
        f"if({micros} >= 0, {iso_short}, {tagged_millis})"
        if mode == "RELAXED"
        else tagged_millis
    )
    return {"PLAIN": iso_short, "SHELL": f"'ISODate(' || {iso_full} || ')'"}.get(
        mode, f"""'{{"$date": ' || {date} || '}}'"""
    )


def _time(millis: str) -> str:
    length = f"CASE WHEN {millis} % 60000 = 0 THEN 5 WHEN {millis} % 1000 = 0 THEN 8 ELSE 12 END"
    return f"""'"' || left(strftime(epoch_ms({millis}::BIGINT), '%H:%M:%S.%g'), {length}) || '"'"""


def _detail(mode: str) -> str:
    field_exprs = {
        "ok": "detail.ok::VARCHAR",
        "qty": _int("detail.qty", mode),
        "serial": _long("detail.serial", mode),
        "ratio": _double("detail.ratio", mode),
        "price": _decimal("detail.price", mode),
        "note": f.plain("detail.note"),
        "digest": _bytes("detail.digest", mode),
        "due": (
            f.plain("detail.due") if mode == "PLAIN" else _instant("detail.due", mode)
        ),
        "seen": _instant("detail.seen", mode),
    }
    space = "" if mode == "PLAIN" else " "
    fields_sql = ", ".join(
        f"""'"{name}":{space}' || {f.coalesce_json_null(expr)}"""
        for name, expr in field_exprs.items()
    )
    json_expr = f"CASE WHEN detail IS NOT NULL THEN '{{' || concat_ws(',{space}', {fields_sql}) || '}}' END"
    return json_expr if mode == "PLAIN" else f.wrap("detail", json_expr)


def _select_per_mode(**columns: tuple[Callable[[str, str], str], str]) -> str:
    return " UNION ALL ".join(
        _select(
            "typed_rows",
            mode=f"'{mode}'",
            **{
                name: f.wrap(name, render(value, mode))
                for name, (render, value) in columns.items()
            },
        )
        for mode in ("RELAXED", "EXTENDED", "SHELL")
    )


JSON_PLAIN = _select("nested_rows", detail=_detail("PLAIN"))
JSON_RELAXED = _select("nested_rows", detail=_detail("RELAXED"))
JSON_EXTENDED = _select(
    "nested_rows",
    detail=_detail("EXTENDED"),
    bundles=f.wrapped("bundles", integer=f.number_long),
)
JSON_SHELL = _select(
    "nested_rows",
    detail=_detail("SHELL"),
    bundles=f.wrapped("bundles", integer=lambda digits: _long(digits, "SHELL")),
)
JSON_WRAPPER_NAME = _select(
    "nested_rows",
    **{
        name: f.wrapped(name, "value")
        for name in ("title", "grid", "bundles", "by_name")
    },
)

WRAPPED_NUMBERS = _select_per_mode(
    f_int8=(_int, "f_int8"),
    f_int16=(_int, "f_int16"),
    f_int64=(_long, "f_int64"),
    f_float32=(_double, "f_float32::DOUBLE"),
    f_wide=(_decimal, "f_wide"),
)
WRAPPED_TEMPORALS = _select_per_mode(
    f_date=(_instant, "f_date"),
    f_time_ms=(_instant, "epoch_ms(f_time_ms::BIGINT)"),
    f_ts=(_instant, "f_ts"),
    f_local_ts=(_instant, "f_local_ts"),
)

PLAIN_NULL = _select_plain("nested_rows", "title", "grid", "bundles", "by_slot")
PLAIN_ARRAY = _select_plain("nested_rows", "grid", "bundles")
PLAIN_MAP = _select_plain("nested_rows", "by_name", "by_slot", "by_flag", "by_day")
PLAIN_STRUCT = _select(
    "nested_rows",
    tree=f.plain("""CASE WHEN tree IS NOT NULL THEN {
            'caption': tree.caption,
            'core': if(tree.core IS NULL, NULL, {'numbers': tree.core.numbers, 'digest': to_base64(tree.core.digest)}),
            'slots': tree.slots
        } END"""),
)

PLAIN_BOOLEAN = _select_plain("typed_rows", "f_bool", "l_bool")
PLAIN_STRING = _select_plain("typed_rows", "f_string", "l_string")
PLAIN_DATE = _select_plain("typed_rows", "f_date", "l_date")
PLAIN_BYTES = _select_scalar_and_array("bytes", _bytes)
PLAIN_TIME = _select_scalar_and_array("time_ms", _time)
PLAIN_NUMBER = _select(
    "typed_rows",
    **{name: f.plain(name) for name in ("f_int8", "f_int16", "f_int32", "f_int64")},
    **{name: f.plain_float(name) for name in ("f_float32", "f_float64")},
    l_float64=f.plain_array("l_float64", f.plain_float),
)
PLAIN_DECIMAL = _select(
    "typed_rows",
    f_decimal=_decimal("f_decimal"),
    f_wide=_decimal("f_wide"),
    l_decimal=f.plain_array("l_decimal", _decimal),
)
PLAIN_TIMESTAMP = _select(
    "typed_rows",
    f_ts=_instant("f_ts"),
    f_local_ts=_instant("f_local_ts"),
    f_micros=f.plain("f_micros"),
    l_ts=f.plain_array("l_ts", _instant),
)
