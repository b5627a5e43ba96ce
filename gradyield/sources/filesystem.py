"""File utilities for any storage that Spark can access (HDFS, S3, local disk)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return ``path`` qualified with its scheme and resolved against the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str, max_bytes: int) -> str | None:
        """Read up to ``max_bytes`` of the first non-blank line, decompressing if needed."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._path(path))
        stream = self._fs.open(self._path(path))
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = getattr(self._jvm, "org.apache.hadoop.util.LineReader")(stream)
            line = getattr(self._jvm, "org.apache.hadoop.io.Text")()
            while reader.readLine(line, max_bytes, max_bytes):
                if (
                    text := line.toString().removeprefix("\N{BYTE ORDER MARK}")
                ).strip():
                    return text
            return None
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_temporary_folder(self, directory: str) -> None:
        """Create a directory that is deleted on application exit; fail if it already exists."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._fs.mkdirs(self._path(directory))
        self._fs.deleteOnExit(self._path(directory))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new, randomly named directory under ``parent`` and delete it on context exit."""
        temp_dir = f"{parent.rstrip('/')}/gradyield-{uuid.uuid4().hex}"
        self.make_temporary_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
