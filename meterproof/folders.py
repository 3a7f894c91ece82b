"""Hadoop file system paths, and scratch space in the shared checkpoint directory."""

from __future__ import annotations

import atexit
import itertools
import shutil
import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on any file system Spark supports: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        file_system, hadoop_path = self._resolve()
        return file_system.makeQualified(hadoop_path).toUri().toString()

    def exists(self) -> bool:
        file_system, hadoop_path = self._resolve()
        return file_system.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder doesn't exist."""
        file_system, hadoop_path = self._resolve()
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        file_system, hadoop_path = self._resolve()
        return file_system.getContentSummary(hadoop_path).getLength()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Fails if the path already exists."""
        file_system, hadoop_path = self._resolve()
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(content)

    def create(self) -> None:
        file_system, hadoop_path = self._resolve()
        if not file_system.mkdirs(hadoop_path):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: Folder) -> None:
        file_system, hadoop_path = self._resolve()
        if not file_system.rename(hadoop_path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")


@cache
def _local_temp_root() -> str:
    """Return a fallback checkpoint directory for local mode, deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="meterproof-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_root()


def new_checkpoint_folder(spark: SparkSession, prefix: str) -> Folder:
    """Name an unused folder inside the one that ``spark.checkpoint.dir`` gives."""
    return Folder(spark, _checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A dedicated folder on shared storage for materializing intermediate DataFrames.

    A materialized table is computed once, has no lineage and survives executor loss. As a context manager,
    the scratch space deletes its folder on exit. Otherwise the tables stay readable for results that
    depend on them, and the folder is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.folder = new_checkpoint_folder(spark, "scratch")
        self.folder.create()
        self._file_system, self._location = self.folder._resolve()
        self._file_system.deleteOnExit(self._location)
        self._numbers = itertools.count(1)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = (self.folder / f"table-{next(self._numbers)}").path
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
