"""Infer schemas for schemaless topics from all their payloads, and load the topics with those schemas."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract_all,
    size,
    try_element_at,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sinkready.bounds import broadcast_if_small, collect_metadata, metadata_frame
from sinkready.functions import sql
from sinkready.functions.parse import MemberPolicy
from sinkready.operators.census import profile_json_paths
from sinkready.operators.flat_tables import DEAD_LETTERS, split_into_tables, table_name
from sinkready.operators.routing import TOMBSTONE
from sinkready.settings import PLAIN_WRITER, Settings
from sinkready.sinks.files import write_tables
from sinkready.sources.payloads import decode_json
from sinkready.sources.registry import MessageSchema, get_distinct_schemas
from sinkready.storage import staged

# Spark's analyser fails on types nested much deeper than this, so deeper subtrees are stored as variants.
_MAX_TYPE_DEPTH = 32
_MAX_PATHS = 500_000

_LEAF_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "long": LongType(),
    "number": DoubleType(),
}
_PATH_SEGMENT_PATTERN = r'^\$|\[\]|\."[^"\\]*+(?:\\.[^"\\]*+)*+"'


def infer_schemas(
    messages: DataFrame, tolerance: float = 0.02
) -> dict[str, StructType]:
    """Infer a record schema for each topic that has JSON object payloads.

    To keep outliers from affecting the schema, each path gets the type shared by all but a ``tolerance``
    fraction of its values, and each object keeps the fields present in more than ``tolerance`` of its
    occurrences. A path with no dominant type, with dynamic keys, or with numbers that no single type
    represents exactly falls back to a variant, which can store any JSON value. A field is required
    if it is never null or missing.

    Rare fields and their descendants are pruned from the profile before it is collected to the driver.
    """
    builders: dict[str, _SchemaBuilder] = defaultdict(lambda: _SchemaBuilder(tolerance))
    with staged(
        profile_json_paths(messages, "topic", "payload", detailed=True)
    ) as profile:
        for row in collect_metadata(
            _drop_rare_paths(profile, tolerance), "usual members", _MAX_PATHS
        ):
            builders[row.topic].add(row)
    schemas = {
        topic: builder.record("$") for topic, builder in sorted(builders.items())
    }
    return {topic: schema for topic, schema in schemas.items() if schema.fields}


def load_with_inferred_schemas(
    messages: DataFrame, output_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Load each topic into a flat table using its inferred schema, quarantining nonconforming messages.

    Nested and variant fields are serialized as plain JSON. A payload with a field missing from the
    schema is quarantined rather than partially loaded. Returns one row per topic with its
    ``proposed_schema`` (NULL if none was inferred) and the ``loaded`` and ``quarantined`` counts.
    The inferred schemas are also written to ``<output_dir>/schemas``.
    """
    schemas = {
        topic: [MessageSchema(schema_id, StructField("value", schema, False), topic)]
        for schema_id, (topic, schema) in enumerate(
            infer_schemas(messages, tolerance).items(), start=1
        )
    }
    schemas_df = metadata_frame(
        messages.sparkSession,
        [
            (s.topic, s.schema_id, sql.type_name(s.record), s.record.json())
            for s in get_distinct_schemas(schemas)
        ],
        "topic STRING, schema_id BIGINT, proposed_schema STRING, schema_json STRING",
    )
    schema_ids = broadcast_if_small(schemas_df.select("topic", "schema_id"))
    with_schema_ids = messages.drop("schema_id").join(schema_ids, "topic", "left")
    decode = partial(decode_json, members=MemberPolicy.KNOWN)
    with split_into_tables(
        with_schema_ids,
        "topic",
        schemas,
        _VariantSettings(PLAIN_WRITER),
        decode,
        [TOMBSTONE],
    ) as outputs:
        written_tables = write_tables({**outputs, "schemas": schemas_df}, output_dir)

    loaded = [
        written_tables[table_name(topic)].selectExpr("topic", "true AS fits")
        for topic in schemas
    ]
    return (
        reduce(
            DataFrame.union,
            loaded,
            written_tables[DEAD_LETTERS].selectExpr("topic", "false AS fits"),
        )
        .groupBy("topic")
        .agg(
            count_if("fits").alias("loaded"),
            count_if(~col("fits")).alias("quarantined"),
        )
        .join(schemas_df, "topic", "left")
        .select("topic", "proposed_schema", "loaded", "quarantined")
    )


def _drop_rare_paths(profile: DataFrame, tolerance: float) -> DataFrame:
    """Drop fields that are rare in their parent object, along with their descendants, and add a ``parent`` column."""
    segmented = profile.withColumn(
        "steps", regexp_extract_all("path", lit(_PATH_SEGMENT_PATTERN), 0)
    )
    path_prefixes = (
        "transform(steps, (step, depth) -> array_join(slice(steps, 1, depth + 1), ''))"
    )
    paths = segmented.filter(size("steps") <= _MAX_TYPE_DEPTH + 1).withColumn(
        "lineage", expr(path_prefixes)
    )
    paths = paths.withColumn("parent", try_element_at("lineage", lit(-2)))

    object_counts = profile.filter("kind = 'object'").selectExpr(
        "topic", "path AS parent", "occurrences AS objects"
    )
    field_counts = (
        paths.filter(col("path").endswith('"'))
        .groupBy("topic", "parent", "path")
        .sum("occurrences")
    )
    rare_fields = field_counts.join(object_counts, ["topic", "parent"]).filter(
        col("sum(occurrences)") <= tolerance * col("objects")
    )
    ancestors = paths.select("topic", "path", explode("lineage").alias("ancestor"))
    excluded_paths = ancestors.join(
        rare_fields.selectExpr("topic", "path AS ancestor"),
        ["topic", "ancestor"],
        "left_semi",
    )
    return paths.join(excluded_paths, ["topic", "path"], "left_anti").select(
        *profile.columns, "parent"
    )


class _VariantSettings(Settings):
    """Settings that also convert variant fields, since flat sinks do not support them."""

    def converts(self, field: StructField) -> bool:
        return isinstance(field.dataType, VariantType) or super().converts(field)


class _SchemaBuilder:
    """Builds a Spark schema from the JSON path profile of one topic."""

    def __init__(self, tolerance: float):
        self.tolerance = tolerance
        self.kinds: dict[str, Counter] = defaultdict(Counter)
        self.member_count: Counter = Counter()
        self.usual_count: Counter = Counter()
        self.member_paths: dict[str, dict[str, str]] = defaultdict(dict)

    def add(self, row: Row) -> None:
        """Add a profile row for the root, an array element or a frequent field."""
        self.kinds[row.path][row.kind] = row.occurrences
        self.member_count[row.path] += row.members
        if row.path.endswith('"'):
            self.member_paths[row.parent][
                json.loads(row.path[len(row.parent) + 1 :])
            ] = row.path
            self.usual_count[row.parent] += row.occurrences

    def record(self, path: str, depth: int = 0) -> StructType:
        object_count = self.kinds[path]["object"]
        return StructType(
            [
                StructField(
                    name,
                    self._type(child_path, depth + 1),
                    self._values(child_path).total() < object_count,
                )
                for name, child_path in sorted(self.member_paths[path].items())
            ]
        )

    def _type(self, path: str, depth: int) -> DataType:
        kind_counts = self._values(path)
        kind = next(
            (
                kind
                for kind, count in kind_counts.items()
                if self._nearly_all(count, kind_counts.total())
            ),
            None,
        )
        if kind in ("string", "boolean"):
            return _LEAF_TYPES[kind]
        if kind == "array" and depth < _MAX_TYPE_DEPTH:
            return ArrayType(self._type(path + "[]", depth + 1))
        has_fixed_fields = self._nearly_all(
            self.usual_count[path], self.member_count[path]
        )
        if kind == "object" and depth < _MAX_TYPE_DEPTH and has_fixed_fields:
            return self.record(path, depth)
        numeric_counts = {
            kind: kind_counts[kind]
            for kind in ("integer", "long", "number", "wide")
            if kind_counts[kind]
        }
        if self._nearly_all(sum(numeric_counts.values()), kind_counts.total()):
            # A double would silently round, so a single value it cannot represent rules it out.
            for kind in ("long", "number"):
                if numeric_counts.keys() <= {"integer", kind}:
                    return _LEAF_TYPES[kind]
        return VariantType()

    def _values(self, path: str) -> Counter:
        return Counter(
            {kind: count for kind, count in self.kinds[path].items() if kind != "null"}
        )

    def _nearly_all(self, count: int, total: int) -> bool:
        return count > 0 and count >= (1 - self.tolerance) * total
