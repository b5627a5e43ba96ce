"""Detect each text file's layout from its first line in order to select the right reader."""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from gradyield.sources.filesystem import FileSystem

Paths = str | Sequence[str]

PEEK_BYTES = 1 << 20

_MAX_OPEN_FILES = 32


def group_files_by_layout(
    spark: SparkSession,
    paths: Paths,
    detect_layout: Callable[[str], Hashable],
    assume_uniform: bool = False,
) -> dict[Hashable, list[str]]:
    """Group the non-empty files under ``paths`` by applying ``detect_layout`` to their first line.

    Like a file listing, this costs one small request per file and no data scan: only the first line
    is read, up to ``PEEK_BYTES``, and each distinct layout is stored once. With ``assume_uniform``
    (e.g. for the output of a single write), only the first non-empty file determines the layout.
    Raises ``FileNotFoundError`` if a path does not exist.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    try:
        files = sorted(
            map(unquote, spark.read.text(paths, recursiveFileLookup=True).inputFiles())
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(error.getMessageParameters()["path"]) from None

    def read_layout(file: str) -> Hashable | None:
        line = FileSystem(spark, file).first_line(file, PEEK_BYTES)
        return None if line is None else detect_layout(line)

    if assume_uniform:
        return next(
            (
                {layout: paths}
                for layout in map(read_layout, files)
                if layout is not None
            ),
            {},
        )
    files_by_layout = defaultdict(list)
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for file, layout in zip(files, pool.map(read_layout, files)):
            if layout is not None:
                files_by_layout[layout].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file))
    return (
        dict.fromkeys(files_by_layout, paths)
        if len(files_by_layout) == 1
        else dict(files_by_layout)
    )
