"""Property-based tests: for random schemas and values, serialization matches the reference model and round-trips."""

import datetime as dt

import pyarrow as pa
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from sinkready import Dialect, from_text, to_text
from tests import model
from tests.helpers import collect_dicts

INSTANTS = st.datetimes(dt.datetime(1000, 1, 1), dt.datetime(9999, 12, 31)).map(
    lambda instant: instant.replace(
        microsecond=instant.microsecond // 1000 * 1000, fold=0
    )
)
PRIMITIVE_STRATEGIES = {
    pa.bool_(): st.booleans(),
    pa.int8(): st.integers(-128, 127),
    pa.int32(): st.integers(-(2**31), 2**31 - 1),
    pa.int64(): st.integers(-(2**63), 2**63 - 1),
    pa.float32(): st.floats(width=32, allow_subnormal=False),
    pa.float64(): st.floats(allow_subnormal=False),
    pa.decimal128(30, 8): st.decimals(-(10**19), 10**19, places=8),
    pa.string(): st.text(max_size=8) | st.text('",:[]{}\\ ', max_size=4),
    pa.binary(): st.binary(max_size=70),
    pa.date32(): INSTANTS.map(dt.datetime.date),
    pa.timestamp("us", "UTC"): INSTANTS,
}
MAP_KEY_TYPES = [pa.string(), pa.int32(), pa.bool_(), pa.date32()]
FIELD_NAMES = st.sampled_from(
    ["a", "A", "b c", "d.e", 'q"`', "k:v,", "value", "$date", "é"]
)

ARROW_TYPES = st.recursive(
    st.sampled_from(list(PRIMITIVE_STRATEGIES)),
    lambda children: (
        children.map(pa.list_)
        | st.builds(pa.map_, st.sampled_from(MAP_KEY_TYPES), children)
        | st.dictionaries(FIELD_NAMES, children, min_size=1, max_size=4).map(pa.struct)
    ),
    max_leaves=6,
)


def build_value_strategy(arrow_type):
    if pa.types.is_struct(arrow_type):
        values = st.fixed_dictionaries(
            {field.name: build_value_strategy(field.type) for field in arrow_type}
        )
    elif pa.types.is_map(arrow_type):
        values = st.dictionaries(
            PRIMITIVE_STRATEGIES[arrow_type.key_type],
            build_value_strategy(arrow_type.item_type),
            max_size=3,
        )
    elif pa.types.is_list(arrow_type):
        values = st.lists(build_value_strategy(arrow_type.value_type), max_size=3)
    else:
        values = PRIMITIVE_STRATEGIES[arrow_type]
    return st.integers(0, 5).flatmap(lambda n: st.none() if n == 5 else values)


ARROW_ARRAYS = ARROW_TYPES.flatmap(
    lambda t: st.lists(build_value_strategy(t), min_size=6, max_size=12).map(
        lambda values: pa.array(values, t)
    )
)


@settings(
    max_examples=30,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(ARROW_ARRAYS)
def test_serialization_matches_reference_model_and_round_trips(spark, column):
    table = pa.table({"v": column})
    df = spark.createDataFrame(table)
    field = df.schema["v"]
    serialized_df = df.select(
        *(to_text(field, dialect).alias(dialect.value) for dialect in Dialect)
    )
    round_trip_df = serialized_df.select(
        "*", *(from_text(d.value, field, d).alias(f"from {d.value}") for d in Dialect)
    )
    for value, row in zip(
        column.to_pylist(), collect_dicts(round_trip_df), strict=True
    ):
        for dialect in Dialect:
            assert row[dialect.value] == model.serialize_field(
                value, table.field("v"), dialect.value
            )
            assert (
                model.serialize_field(
                    row[f"from {dialect.value}"]["value"], table.field("v"), "extended"
                )
                == row["extended"]
            )
            assert (
                dialect is Dialect.SHELL
                or model.strict_json(row[dialect.value]) is not model.NOT_JSON
            )
