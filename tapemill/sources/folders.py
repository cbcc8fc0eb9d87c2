"""Directory and small-file utilities for any file system the session can access (HDFS, S3, local)."""

import functools
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tapemill-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, accessible to every executor.

    On a cluster, ``spark.checkpoint.dir`` must be set. A local session may leave it unset and falls back
    to a temporary directory that lasts for the lifetime of the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _local_temp_dir().name


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class WorkFolder:
    """A scratch directory under the shared directory, owned by this run and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.location = new_work_folder(spark, prefix)

    def remove(self) -> None:
        """Recursively delete the directory."""
        file_system, path = _resolve_hadoop_path(self._spark, self.location)
        file_system.delete(path, True)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the location's fully qualified URI, as it appears in ``_metadata.file_path`` for files under it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    _, qualified_path = _resolve_hadoop_path(
        spark, file_system.makeQualified(path).toString()
    )
    return qualified_path.toUri().toString().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, which is an atomic operation on any storage."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    file_system, path = _resolve_hadoop_path(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_location, location)
