"""Helpers for managing folders and job scratch space on the cluster's shared file system."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_temporary_tables_stack: ContextVar[ExitStack | None] = ContextVar(
    "temporary_tables", default=None
)


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop file system. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder does not exist."""
        file_system, path = (self / pattern)._resolve()
        if not (entries := file_system.globStatus(path)):
            return []
        # Concatenate the paths in the JVM, since fetching them individually costs several Py4J calls each.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return sorted(f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:])

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def rename_to(self, target: Folder) -> None:
        file_system, source_path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        file_system, path = self._resolve()
        self._java_class("org.apache.hadoop.fs.FileUtil").write(file_system, path, text)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def set_modified(self, epoch_millis: int) -> None:
        file_system, path = self._resolve()
        file_system.setTimes(path, epoch_millis, -1)

    def modified(self) -> int:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def _resolve(self):
        path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)


class ManagedFolder:
    """A new, uniquely named folder. Only managed folders can be removed, so a job cannot delete others' data."""

    def __init__(self, parent: Folder):
        self.folder = parent / uuid.uuid4().hex

    def publish_as(self, target: Folder) -> None:
        self.folder.rename_to(target)
        self.folder = target

    def remove(self, subpath: str = "") -> None:
        file_system, path = (self.folder / subpath)._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = self.folder._resolve()
        file_system.deleteOnExit(path)


def has_checkpoint(checkpoint: Folder) -> bool:
    """Return whether a streaming query has started any micro-batch at this checkpoint location."""
    return bool((checkpoint / "offsets").names("[0-9]*"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def scratch_root(spark: SparkSession) -> Folder:
    """The shared folder named in `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed when it ends.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        managed = ManagedFolder(
            Folder(spark, Path(tempfile.gettempdir(), "skyledger").as_uri())
        )
        sc.setCheckpointDir(managed.folder.path)
        managed.remove_at_exit()
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_job_folder(spark: SparkSession, name: str) -> Folder:
    """Return a unique scratch path for a job's tables and checkpoints."""
    folder = scratch_root(spark) / f"{name}-{uuid.uuid4().hex[:12]}"
    log.info("writing to %s", folder.path)
    return folder


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Create a scratch folder scoped to the enclosing `temporary_tables` block, or to the application if none."""
    managed = ManagedFolder(scratch_root(spark) / "intermediate")
    managed.folder.create()
    if (stack := _temporary_tables_stack.get()) is None:
        managed.remove_at_exit()
    else:
        stack.callback(managed.remove)
    return managed.folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates lineage, makes the result resilient to executor loss and gives the planner size statistics.
    """
    folder = new_scratch_folder(rows.sparkSession)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder.path, mode="append")
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove scratch tables created in the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as stack:
        stack.callback(
            _temporary_tables_stack.reset, _temporary_tables_stack.set(stack)
        )
        yield
