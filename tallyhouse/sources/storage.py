"""Path utilities for any Hadoop-compatible file system, and working directories that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet codec for intermediate copies of full exports.
COMPRESSION_CODEC = "zstd"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(f"\\{char}" if char in "[]{}*?" else char for char in path)


def uri_to_path(uri: str) -> str:
    """Decode a file URI reported by Spark into a path."""
    return unquote(uri)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths matching a glob pattern, relative to ``folder``. The list is empty if it does not exist."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    paths = (
        _java_class(spark, "hadoop.fs.FileUtil").stat2Paths(fs.globStatus(glob_path))
        or []
    )
    depth = pattern.count("/") + 1
    return ["/".join(str(path).split("/")[-depth:]) for path in paths]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all cluster nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/tallyhouse-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary working directory and delete it on exit."""
    folder = new_work_folder(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


class WorkFolder:
    """A new working directory whose named subdirectories keep stable paths when their contents are replaced."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = new_work_folder(spark, purpose)
        self._file_system, _ = _get_fs_and_path(spark, self._folder)
        self._location = _java_class(spark, "hadoop.fs.Path")

    def folder(self, name: str) -> str:
        """Return the path of a subdirectory, creating it if needed."""
        self._file_system.mkdirs(self._location(f"{self._folder}/{name}"))
        return f"{self._folder}/{name}"

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging directory that replaces the named subdirectory if the block succeeds."""
        staging = self.folder(f"draft-{uuid.uuid4().hex}")
        try:
            yield staging
            dest = self._location(self.folder(name))
            if not (
                self._file_system.delete(dest, True)
                and self._file_system.rename(self._location(staging), dest)
            ):
                raise OSError(f"{staging} could not take the place of {name}")
        finally:
            self._file_system.delete(self._location(staging), True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


def store(frame: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Materialize ``frame`` as a new Parquet table and read it back, which allows column pruning downstream."""
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.{name}")
