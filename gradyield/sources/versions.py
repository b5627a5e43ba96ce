"""Atomic overwrites using versioned directories and manifest files.

Spark cannot overwrite a directory that it is reading, and a failed overwrite loses data. Every
write therefore goes to a new ``version=...`` directory and is committed only once a small manifest
references it. After a failed run the previous manifest stays current. Nothing is ever deleted.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gradyield.errors import ConcurrentWriteError
from gradyield.schemas import TableSpec
from gradyield.sources.filesystem import FileSystem

UNPARTITIONED = ""


@dataclass(frozen=True)
class VersionManifest:
    """The committed state of a versioned folder.

    ``parts`` maps each partition directory (or ``UNPARTITIONED``) to the version that contains it.
    ``progress`` records which loads or micro-batches have been applied. It is committed atomically
    with the data, which gives exactly-once processing across restarts. ``table`` stores the table
    spec, so that a new session can register a table that it did not write.
    """

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    table: dict | None = None


class VersionedFolder:
    """A snapshot of the folder as of instantiation, plus any commits made by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._files = FileSystem(spark, path)
        self.pointer = self._latest_pointer()

    def locations(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the current paths of all partitions, or of those in ``parts`` that exist."""
        versions = self.pointer.parts
        selected_parts = versions if parts is None else versions.keys() & set(parts)
        return [
            f"{self.path}/{versions[part]}/{part}".rstrip("/")
            for part in sorted(selected_parts)
        ]

    def scan(self, spec: TableSpec, locations: list[str]) -> DataFrame:
        """Read the Parquet files at the given ``locations`` within this folder."""
        if not locations:
            return spec.conform(self._spark.range(0).drop("id")).limit(0)
        reader = self._spark.read.schema(spec.ddl)
        if not spec.partition:
            return reader.parquet(*locations)
        return (
            reader.option("basePath", self.path)
            .parquet(*locations)
            .selectExpr(*spec.columns)
        )

    def new_version(self) -> str:
        """Return a unique output path for the next version."""
        return (
            f"{self.path}/version=v{self.pointer.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        )

    def partitions_in(self, version_path: str) -> list[str]:
        """List the partition directories under ``version_path``."""
        return [name for name in self._files.names_in(version_path) if "=" in name]

    def publish(
        self,
        version_path: str,
        parts: Iterable[str],
        removed_parts: Iterable[str] = (),
        progress: Mapping[str, int] | None = None,
        spec: TableSpec | None = None,
    ) -> None:
        """Atomically drop ``removed_parts`` and commit ``parts`` from ``version_path``."""
        previous, removed_parts = self.pointer, set(removed_parts)
        retained = {
            part: version
            for part, version in previous.parts.items()
            if part not in removed_parts
        }
        written = dict.fromkeys(parts, version_path.rpartition("/")[2])
        progress = previous.progress if progress is None else dict(progress)
        manifest = VersionManifest(
            previous.number + 1, retained | written, progress, spec and asdict(spec)
        )
        try:
            self._files.create_text(
                self._pointer_path(manifest.number), json.dumps(asdict(manifest))
            )
        except FileExistsError:
            raise ConcurrentWriteError(f"{self.path} changed during this run") from None
        self.pointer = manifest

    def unused_versions(self) -> list[str]:
        """List superseded and orphaned versions for a retention policy to expire."""
        referenced = set(self.pointer.parts.values())
        in_flight_prefix = f"version=v{self.pointer.number + 1:08d}"
        return [
            f"{self.path}/{name}"
            for name in sorted(self._files.names_in(self.path))
            if name.startswith("version=")
            and name < in_flight_prefix
            and name not in referenced
        ]

    def _pointer_path(self, number: int) -> str:
        return f"{self.path}/_pointers/{number:08d}.json"

    def _latest_pointer(self) -> VersionManifest:
        """Load the latest manifest by exponential search, which relies on gapless numbering."""
        latest, stride = 0, 1
        while stride:
            if self._files.exists(self._pointer_path(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        if not latest:
            return VersionManifest()
        return VersionManifest(
            **json.loads(self._files.read_text(self._pointer_path(latest)))
        )
