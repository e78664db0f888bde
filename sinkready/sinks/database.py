"""JDBC sink for flat tables in a relational database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType, StringType

from sinkready.functions.sql import identifier
from sinkready.operators.flatten import require_flat
from sinkready.storage import new_shared_path

URL_SETTING = "spark.sinkready.jdbc.url"

_STAGING_COPY_COLUMN = "staged_copy"
_STAGING_COPY_TYPE = "VARCHAR(36)"


def default_url(spark: SparkSession, output: str | None = None) -> str:
    """Return the session's configured JDBC URL, falling back to an embedded Derby database under ``output``."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        output_uri = urlsplit(output or new_shared_path(spark, "database"))
        if output_uri.scheme in ("", "file"):
            return f"jdbc:derby:{output_uri.path}/database;create=true"
    raise RuntimeError(
        f"an embedded database needs a local master and folder; pass a JDBC URL or set {URL_SETTING}"
    )


class DatabaseTable:
    """A table with a unique key, created from the schema of the first DataFrame written to it.

    New columns in later writes are added automatically. ``options`` are Spark JDBC options, such as
    ``user`` and ``password``. ``connections`` limits how many tasks access the database concurrently.
    Databases only index strings of bounded length, so string key columns use ``key_text_type``. A
    longer key fails the load and is never truncated; use a hash for keys of arbitrary length.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        key: Sequence[str],
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        key_text_type: str = "VARCHAR(1024)",
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.key = key
        self.options = dict(options or {})
        self.connections = connections
        self.key_text_type = key_text_type
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._quote = self._dialect.quoteIdentifier

    def upsert(self, df: DataFrame) -> None:
        """Idempotently upsert ``df``, which must have unique, non-null keys.

        Executors write to a staging table in parallel, and the database merges it in one
        transaction. A task that is lost after committing is retried and stages duplicate rows, so
        each staged row carries a random UUID that serves as the deduplication tiebreaker.
        """
        self.prepare(df)
        with self._staged(df) as staging_table:
            self._execute(*self._merge_statements(staging_table, self.name, df.columns))

    def apply(self, changes: DataFrame, order_by: Sequence[str]) -> None:
        """Apply ``changes`` (at most one per key): delete where the boolean ``tombstone`` is true, otherwise upsert.

        A change is applied only if it is newer by ``order_by`` than all previous changes to its key. The
        per-key high-water marks are stored in ``<name>_seen`` in the same transaction, so changes can
        be replayed or arrive out of order, and a stale change never restores a deleted key.
        """
        state_table = f"{self.name}_seen"
        df = changes.drop("tombstone")
        versions = changes.select(*self.key, *order_by)
        self.prepare(df)
        self._prepare(state_table, versions)
        is_newer = "1 = 0"
        for column in map(self._quote, reversed(order_by)):
            is_newer = (
                f"s.{column} > p.{column} OR (s.{column} = p.{column} AND ({is_newer}))"
            )
        is_stale = f"EXISTS (SELECT 1 FROM {state_table} p WHERE {self._same_key('p', 's')} AND NOT ({is_newer}))"
        is_upsert = f"s.{self._quote('tombstone')} = 0"
        with self._staged(
            changes.withColumn("tombstone", col("tombstone").cast("int"))
        ) as staging_table:
            self._execute(
                f"DELETE FROM {staging_table} s WHERE {is_stale}",
                *self._merge_statements(
                    staging_table, self.name, df.columns, is_upsert
                ),
                *self._merge_statements(staging_table, state_table, versions.columns),
            )

    def prepare(self, df: DataFrame) -> None:
        """Create the table from the schema of ``df``, or add any missing columns. Existing rows are preserved."""
        self._prepare(self.name, require_flat(df))

    def read(self, partition_column: str | None = None) -> DataFrame:
        """Read the table, range-partitioned on an integer column (by default the last integer key column, if any)."""
        df = self._load(self.name)
        candidates = [partition_column] if partition_column else self.key
        int_cols = [
            name
            for name in candidates
            if isinstance(df.schema[name].dataType, IntegralType)
        ]
        if not int_cols:
            return df
        column = self._quote(int_cols[-1])
        with self._statement() as statement:
            bounds = statement.executeQuery(
                f"SELECT MIN({column}), MAX({column}) FROM {self.name}"
            )
            bounds.next()
            low, high = bounds.getLong(1), bounds.getLong(2)
        return self._load(
            self.name,
            partitionColumn=int_cols[-1],
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        )

    def _prepare(self, table: str, df: DataFrame) -> None:
        try:
            existing_cols = self._load(table).columns
        except (AnalysisException, Py4JJavaError):
            # Assume the table is missing; any other error is raised again by this write.
            self._write(df.limit(0), table)
            self._execute(self._index(table, "UNIQUE INDEX"))
            return
        jdbc_utils = (
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        for name in (name for name in df.columns if name not in existing_cols):
            sink_type = jdbc_utils.getJdbcType(
                df._jdf.schema().apply(name).dataType(), self._dialect
            )
            self._execute(
                self._dialect.getAddColumnQuery(
                    table, name, sink_type.databaseTypeDefinition()
                )
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        staging_df = df.withColumn(
            _STAGING_COPY_COLUMN, expr("java_method('java.util.UUID', 'randomUUID')")
        )
        self._write(staging_df.limit(0), staging_table)
        try:
            self._write(staging_df, staging_table)
            self._execute(self._index(staging_table, "INDEX"))
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _load(self, table: str, **partition_options) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=table, fetchsize=1000
        )
        return reader.options(**self.options).load(**partition_options)

    def _write(self, df: DataFrame, table: str) -> None:
        col_types = dict.fromkeys(self.key, self.key_text_type) | {
            _STAGING_COPY_COLUMN: _STAGING_COPY_TYPE
        }
        string_cols = [
            f.name
            for f in df.schema
            if f.name in col_types and isinstance(f.dataType, StringType)
        ]
        writer = df.write.format("jdbc").options(
            url=self.url, dbtable=table, numPartitions=self.connections
        )
        if string_cols:
            writer.option(
                "createTableColumnTypes",
                ", ".join(f"{identifier(c)} {col_types[c]}" for c in string_cols),
            )
        writer.options(**self.options).mode("append").save()

    def _index(self, table: str, kind: str) -> str:
        return f"CREATE {kind} {table.rpartition('.')[2]}_key ON {table} ({', '.join(map(self._quote, self.key))})"

    def _same_key(self, left: str, right: str) -> str:
        return " AND ".join(
            f"{left}.{name} = {right}.{name}" for name in map(self._quote, self.key)
        )

    def _merge_statements(
        self, source: str, target: str, cols: Sequence[str], predicate: str = "1 = 1"
    ) -> list[str]:
        col_list = ", ".join(map(self._quote, cols))
        tiebreaker = self._quote(_STAGING_COPY_COLUMN)
        return [
            f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {source} s WHERE {self._same_key('s', target)})",
            f"INSERT INTO {target} ({col_list}) SELECT {col_list} FROM {source} s WHERE {predicate} AND NOT EXISTS"
            f" (SELECT 1 FROM {source} t WHERE {self._same_key('t', 's')} AND t.{tiebreaker} > s.{tiebreaker})",
        ]

    def _execute(self, *queries: str) -> None:
        with self._statement() as statement:
            for query in queries:
                statement.execute(query)
            statement.getConnection().commit()

    @contextmanager
    def _statement(self) -> Iterator:
        """Yield a JDBC statement in a transaction that is rolled back unless explicitly committed."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
        finally:
            connection.rollback()
            connection.close()
