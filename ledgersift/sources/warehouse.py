"""Named tables and output directories under one namespace.

Full overwrites are double-buffered across two slots in the table's directory. New data is written to
the inactive slot, and the version marker and catalog switch to it only after the write completes.
Readers therefore see either the full old version or the full new one, even during a write or after a failure.
"""

import re
import threading
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.sources.files import SharedPath
from ledgersift.sources.scratch import create_scratch_folder

_NAME = r"[A-Za-z_][A-Za-z0-9_]*"

# Markers left in a table's directory by a completed batch write and by a streaming sink.
_SUCCESS = "_SUCCESS"
_SINK_LOG = "_spark_metadata"

# The version marker's suffix counts the overwrites. For a view, the slot stores the SQL definition.
_VERSION_MARKER = "_version_"
_VIEW_QUERY = "_view.sql"

# Account IDs and amounts consist of digits, which compress poorly with Parquet's default codec.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}

_catalog_lock = threading.RLock()


def clustered(df: DataFrame, partition_by: str, *sort_by: str) -> DataFrame:
    """Rebalance and sort so each partition gets a few sorted files. Large partitions still span many tasks."""
    return df.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *sort_by
    )


def range_partition_and_sort(df: DataFrame, *sort_by: str) -> DataFrame:
    """Range-partition and sort so each file holds one key range and lookups can skip the other files."""
    return df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace and the directory that holds its tables, exports, models and checkpoints."""

    spark: SparkSession
    namespace: str
    location: str
    table_format: str = "parquet"
    # Maps each versioned table to the version registered in the catalog and, for a view, its source tables.
    _published: dict[str, tuple[int, list[str]]] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        table_format: str = "parquet",
    ) -> "Warehouse":
        """Open a warehouse, creating the namespace if needed. Uses the catalog's location if none is given."""
        for name in (namespace, table_format):
            if not re.fullmatch(rf"{_NAME}(\.{_NAME})*", name):
                raise ValueError(f"not a valid name: {name!r}")
        statement = f"CREATE NAMESPACE IF NOT EXISTS {namespace}"
        if location is None:
            spark.sql(statement)
            location = spark.catalog.getDatabase(namespace).locationUri
        else:
            location = SharedPath(spark, location).absolute()
            spark.sql(statement + " LOCATION {location}", location=location)
        return cls(spark, namespace, location, table_format)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage, for runs that only need temporary tables."""
        return cls.open(
            spark,
            f"ledgersift_{uuid.uuid4().hex}",
            str(create_scratch_folder(spark, "warehouse")),
        )

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified table name."""
        return f"{self.namespace}.{name}"

    def path(self, name: str) -> str:
        """Return the directory of a table or output, validating the name to prevent path traversal."""
        if not re.fullmatch(_NAME, name):
            raise ValueError(f"not a valid name: {name!r}")
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists in storage, based on its markers."""
        markers = (_VERSION_MARKER, _SUCCESS, _SINK_LOG)
        return any(
            entry.startswith(markers)
            for entry in SharedPath(self.spark, self.path(name)).names()
        )

    def table(self, name: str) -> DataFrame:
        """Read a table by name.

        Storage is the source of truth. A table is re-registered if it is missing from the catalog,
        as happens after a restart without a metastore, or if another application has replaced it.
        """
        table = self.qualified(name)
        catalog = self.spark.catalog
        with _catalog_lock:
            if version := self._version(name):
                self._publish(name, version)
            elif not catalog.tableExists(table):
                if not self.exists(name):
                    raise LookupError(f"{table} has not been built")
                catalog.createTable(table, self.path(name), self.table_format)
                if any(column.isPartition for column in catalog.listColumns(table)):
                    catalog.recoverPartitions(table)
            return self.spark.table(table)

    def size(self, name: str) -> int:
        """Return the current size in bytes of a table created by `replace`."""
        return self._slot(name, self._version(name)).size()

    def ensure(self, name: str, schema: StructType, partition_by: str) -> None:
        """Create a partitioned table if it does not exist, preserving any data already in its directory."""
        table = self.qualified(name)
        if not self.spark.catalog.tableExists(table):
            (SharedPath(self.spark, self.path(name)) / _SUCCESS).touch()
            self.spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) "
                f"USING {self.table_format} PARTITIONED BY ({partition_by}) LOCATION {{location}}",
                location=self.path(name),
            )
            self.spark.catalog.recoverPartitions(table)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a table and return its new contents. `df` may read from the same table."""
        return self._switch(name, df)

    def replace_with_view(self, name: str, query: str) -> DataFrame:
        """Create or replace `name` as a view. In `query`, `{other}` refers to another table in this warehouse."""
        return self._switch(name, self.spark.range(0), query)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. An interrupted write may be partially applied."""
        df.select(*self.table(name).columns).write.insertInto(self.qualified(name))

    def put_partition(
        self, name: str, df: DataFrame, partition_by: str, partition_value: int
    ) -> None:
        """Overwrite and register a single table partition, without listing the other partitions."""
        partition_df = df.withColumn(partition_by, F.lit(partition_value))
        self.ensure(name, partition_df.schema, partition_by)
        self._overwrite(name, partition_df, "dynamic").save(partitionBy=partition_by)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS PARTITION ({partition_by} = {partition_value:d})"
        )

    def export(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite an output directory and return its contents, without registering it in the catalog."""
        self._overwrite(name, df, "static").save(partitionBy=partition_by)
        reader = self.spark.read.format(self.table_format).schema(df.schema)
        return reader.load(self.path(name)).select(*df.columns)

    @property
    def _write_options(self) -> dict[str, str]:
        return _WRITE_OPTIONS.get(self.table_format, {})

    def _overwrite(
        self, name: str, df: DataFrame, overwrite_mode: str
    ) -> DataFrameWriter:
        writer = df.write.format(self.table_format).mode("overwrite")
        return writer.options(
            path=self.path(name), partitionOverwriteMode=overwrite_mode
        )

    def _version(self, name: str) -> int:
        entries = SharedPath(self.spark, self.path(name)).names()
        return max(
            (
                int(entry.removeprefix(_VERSION_MARKER))
                for entry in entries
                if entry.startswith(_VERSION_MARKER)
            ),
            default=0,
        )

    def _slot(self, name: str, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path(name)}/slot_{version % 2}")

    def _switch(self, name: str, df: DataFrame, query: str | None = None) -> DataFrame:
        table_dir = SharedPath(self.spark, self.path(name))
        current_version = self._version(name)
        inactive_slot = self._slot(name, current_version + 1)
        marker = table_dir / f"{_VERSION_MARKER}{current_version + 1}"
        df.write.format(self.table_format).mode("overwrite").save(
            str(inactive_slot), **self._write_options
        )
        if query:
            (inactive_slot / _VIEW_QUERY).write_text(query)
        with _catalog_lock:
            if current_version:
                (table_dir / f"{_VERSION_MARKER}{current_version}").move_to(marker)
            else:
                marker.touch()
            self._publish(name, current_version + 1, df.schema.toNullable())
            return self.spark.table(self.qualified(name))

    def _publish(
        self, name: str, version: int, schema: StructType | None = None
    ) -> None:
        """Register a table version in the catalog, unless it is already published."""
        published_version, sources = self._published.get(name, (None, []))
        if published_version == version:
            for source in sources:
                self.table(source)
            return
        table = self.qualified(name)
        slot = self._slot(name, version)
        sql = self.spark.sql
        query = (
            (slot / _VIEW_QUERY).read_text() if (slot / _VIEW_QUERY).exists() else ""
        )
        sources = sorted(set(re.findall(rf"{{({_NAME})}}", query)))
        for source in sources:
            self.table(source)

        describe_rows = (
            sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
            if self.spark.catalog.tableExists(table)
            else []
        )
        existing_metadata = {row[0]: row[1] for row in describe_rows}
        schema = (
            schema or self.spark.read.format(self.table_format).load(str(slot)).schema
        )
        if (
            not query
            and existing_metadata.get("Provider") == self.table_format
            and self.spark.table(table).schema == schema
        ):
            sql(f"ALTER TABLE {table} SET LOCATION {{location}}", location=str(slot))
        else:
            if existing_metadata:
                sql(
                    f"DROP {'VIEW' if existing_metadata['Type'] == 'VIEW' else 'TABLE'} {table}"
                )
            if query:
                sql(
                    f"CREATE VIEW {table} AS {query.format_map({source_name: self.qualified(source_name) for source_name in sources})}"
                )
            else:
                self.spark.catalog.createTable(
                    table, str(slot), self.table_format, schema, **self._write_options
                )
        self._published[name] = version, sources
