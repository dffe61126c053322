"""Files that tasks write to, and read from, the folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from reviewlens.session import work_dir


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it.

    Hadoop writes local paths as ``file:/a``; Arrow wants ``file:///a``.
    """
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


def unique_name(prefix: str, partition: int, suffix: str) -> str:
    """A name no other attempt of the same task uses.

    A task that runs again after its executor was lost therefore never touches
    its first attempt's file; readers follow the committed index, which names
    only files of finished attempts.
    """
    return f"{prefix}-{partition:06d}-{uuid.uuid4().hex}.{suffix}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting its lineage."""
    path = work_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
