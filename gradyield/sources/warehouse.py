"""Warehouse storage: Parquet tables, exports and streaming checkpoints under one directory."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradyield.operators.checks import require_non_empty
from gradyield.schemas import FEED_TABLES, LOOKUP_TABLES, TABLE_SPECS, TableSpec
from gradyield.session import collect_bounded, run_concurrently, create_scratch_path
from gradyield.sources.catalog import register_table
from gradyield.sources.dataset import TableProvider
from gradyield.sources.filesystem import FileSystem
from gradyield.sources.versions import UNPARTITIONED, VersionedFolder

MAX_PARTITIONS = 100_000

_MAX_FILES_PER_TASK = 10

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """Storage for one ``namespace`` under ``root/namespace``. Assumes a single writer per table."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "gradyield"):
        if not (namespace.isascii() and namespace.isidentifier()):
            raise ValueError(f"{namespace!r} cannot be the name of a database")
        self.spark = spark
        self.namespace = namespace
        self._files = FileSystem(spark, root)
        self.path = self._files.absolute(f"{root}/{namespace}")

    @classmethod
    def scratch(
        cls, spark: SparkSession, source: TableProvider | None = None, *specs: TableSpec
    ) -> "Warehouse":
        """Create a temporary warehouse seeded with copies of the given tables from ``source``."""
        warehouse = cls(
            spark,
            create_scratch_path(spark, "warehouse"),
            f"trial_{uuid.uuid4().hex[:12]}",
        )
        if specs:
            warehouse.import_tables(source, specs)
        return warehouse

    def __getitem__(self, name: str) -> DataFrame:
        """Read the current version of a feed or lookup table."""
        return self.table(TABLE_SPECS[name]).read()

    def source_tables(self) -> dict[str, DataFrame]:
        """Return snapshots of the feed and lookup tables, isolated from later writes."""
        return {spec.name: self[spec.name] for spec in (*FEED_TABLES, *LOOKUP_TABLES)}

    def table(self, spec: TableSpec) -> "Table":
        return Table(self, spec)

    def import_tables(
        self,
        source: TableProvider,
        specs: Iterable[TableSpec] = (*FEED_TABLES, *LOOKUP_TABLES),
    ) -> None:
        """Overwrite tables from ``source``, e.g. to backfill history or load edited lookups."""

        def copy_table(spec: TableSpec) -> None:
            df = source[spec.name]
            needs_rebalance = bool(spec.partition) and _needs_repartition(
                df, spec.partition
            )
            self.table(spec).replace(df, progress={}, regroup=needs_rebalance)

        run_concurrently(self.spark, *(partial(copy_table, spec) for spec in specs))

    def register_tables(self) -> None:
        """Register the feed tables, lookup tables and all other ``listed`` tables in the catalog."""
        specs = {spec.name: spec for spec in (*FEED_TABLES, *LOOKUP_TABLES)}
        for name in self._files.names_in(self.path):
            stored_spec = VersionedFolder(
                self.spark, f"{self.path}/{name}"
            ).pointer.table
            if stored_spec:
                specs.setdefault(name, TableSpec.from_dict(stored_spec))
        for spec in specs.values():
            self.table(spec).register()

    def unused_versions(self) -> list[str]:
        """List the superseded and orphaned version directories of all tables and exports."""
        return [
            version_path
            for parent in (self.path, f"{self.path}/exports")
            for name in sorted(self._files.names_in(parent))
            for version_path in VersionedFolder(
                self.spark, f"{parent}/{name}"
            ).unused_versions()
        ]

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new version path, commit its output and return the path.

        The output must be partitioned by load. Each partition written replaces the matching
        partition of the export called ``name``.
        """
        folder = self.exported(name)
        version_path = folder.new_version()
        write_fn(version_path)
        folder.publish(version_path, folder.partitions_in(version_path))
        return version_path

    def exported(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/exports/{name}")

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.path}/checkpoints/{stream_name}"


class Table:
    """A versioned table. Writes are atomic and do not invalidate previously read DataFrames."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self.folder = VersionedFolder(warehouse.spark, f"{warehouse.path}/{spec.name}")
        self._spark = warehouse.spark
        self._namespace = warehouse.namespace

    @property
    def progress(self) -> Mapping[str, int]:
        """The loads and micro-batches committed to the current version."""
        return self.folder.pointer.progress

    def register(self) -> "Table":
        """Create or sync the catalog entry of a ``listed`` table, preserving existing data."""
        if self.spec.listed:
            register_table(self._spark, self._namespace, self.spec, self.folder)
        return self

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partition values without listing other files."""
        parts = None if partitions is None else self._parts(partitions)
        return self.folder.scan(self.spec, self.folder.locations(parts))

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(part.partition("=")[2] for part in self.folder.pointer.parts)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        values = df.select(self.spec.partition).distinct()
        string_values = values.select(F.col(self.spec.partition).cast("string"))
        rows = collect_bounded(string_values, MAX_PARTITIONS, "partitions")
        return sorted(value or _NULL_PARTITION for (value,) in rows)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        progress: Mapping[str, int] | None = None,
        allow_empty: bool = True,
        regroup: bool = True,
    ) -> "Table":
        """Overwrite the whole table or, if ``partitions`` is given, those plus any in ``df``.

        ``regroup`` rebalances by the partition column before writing, which splits large partitions
        across tasks and avoids small files. Disable it if each task already holds few partitions.
        """
        df = self.spec.conform(df)
        version_path = self.folder.new_version()
        if self.spec.partition:
            if regroup:
                df = df.hint("rebalance", self.spec.partition)
            df.write.partitionBy(self.spec.partition).parquet(version_path)
            written_parts = self.folder.partitions_in(version_path)
        else:
            df.write.parquet(version_path)
            written_parts = [UNPARTITIONED]
        if not allow_empty:
            require_non_empty(
                self.folder.scan(self.spec, [version_path]), self.spec.name
            )
        removed_parts = (
            self.folder.pointer.parts if partitions is None else self._parts(partitions)
        )
        self.folder.publish(
            version_path, written_parts, removed_parts, progress, self.spec
        )
        return self.register()

    def _parts(self, partitions: Iterable[str]) -> list[str]:
        return [f"{self.spec.partition}={value}" for value in partitions]


def _needs_repartition(df: DataFrame, partition_col: str) -> bool:
    """Return whether writing ``df`` without repartitioning would produce too many small files.

    Historical data is usually already ordered, so scanning one column can avoid a full shuffle.
    """
    task_partitions = df.select(
        F.spark_partition_id().alias("task"), partition_col
    ).distinct()
    num_files, num_tasks, num_partitions = task_partitions.agg(
        F.count("*"), F.count_distinct("task"), F.count_distinct(partition_col)
    ).first()
    return num_files > _MAX_FILES_PER_TASK * max(num_tasks, num_partitions)
