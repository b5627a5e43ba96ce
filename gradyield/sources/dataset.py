"""Read tables by logical name."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from gradyield.operators.checks import require_columns
from gradyield.schemas import LANDING_TABLES, TABLE_SPECS
from gradyield.sources.catalog import register_external_table, register_table
from gradyield.sources.filesystem import FileSystem
from gradyield.sources.versions import VersionedFolder


class TableProvider(Protocol):
    """Interface for table lookup by name, such as a ``Dataset``, a ``Warehouse`` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Dataset:
    """A read-only directory that stores each table as a ``<name>.parquet`` file or directory.

    Also supports reading the directory of a warehouse namespace.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        spec = TABLE_SPECS[name]
        versioned_folder = VersionedFolder(self.spark, f"{self.folder}/{name}")
        if versioned_folder.pointer.number:
            return versioned_folder.scan(spec, versioned_folder.locations())
        path = f"{self.folder}/{name}.parquet"
        if spec in LANDING_TABLES:
            # With an explicit schema, a column dropped upstream would silently be read as null.
            require_columns(self.spark.read.parquet(path).columns, spec.columns, name)
        return self.spark.read.schema(spec.ddl).parquet(path)

    def register(self, name: str, namespace: str) -> None:
        """Register a table in place. The namespace must not already have a table of that name."""
        versioned_folder = VersionedFolder(self.spark, f"{self.folder}/{name}")
        if versioned_folder.pointer.number:
            register_table(self.spark, namespace, TABLE_SPECS[name], versioned_folder)
        else:
            path = FileSystem(self.spark, self.folder).absolute(
                f"{self.folder}/{name}.parquet"
            )
            register_external_table(self.spark, namespace, TABLE_SPECS[name], path)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream of newly landed files."""
        reader = self.spark.readStream.schema(TABLE_SPECS[name].ddl)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = f"{self.folder}/{name}.parquet"
        if FileSystem(self.spark, path).is_file(path):
            # The file stream source treats a plain path as a directory, so match the file by glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(path)
