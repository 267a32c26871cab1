"""Hadoop file system utilities and scratch storage shared across the cluster."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyward.errors import MissingInputError, StorageError

SUCCESS_MARKER = "_SUCCESS"

# Matches Spark's table output: markers, checksums, data files and partition directories.
_TABLE_FILES_GLOB = "{_*,.*,part-*,*=*}"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    return len(_glob_status(spark, pattern)) > 0


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sorted order that matches a glob pattern, or None if none match."""
    matches = _glob_status(spark, pattern)
    return matches[-1].getPath().toString() if matches else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise :class:`MissingInputError` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise :class:`StorageError` if overwriting the path would delete anything other than a table."""
    num_entries = len(_glob_status(spark, f"{path}/*"))
    has_other_files = num_entries > 0 and num_entries > len(
        _glob_status(spark, f"{path}/{_TABLE_FILES_GLOB}")
    )
    if has_other_files or is_file(spark, path):
        raise StorageError(
            f"Will not replace {path}: it holds something other than a table"
        )


def require_valid_folder_name(name: str) -> None:
    """Raise :class:`StorageError` if a batch name is not valid as a single directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise StorageError(
            f"Name {name!r} must be letters and digits, with '_', '.' or '-' inside"
        )


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 metadata file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 metadata file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


class WrittenFiles:
    """Tracks the data files of a just-completed write so that it can be rolled back."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._file_system, _ = _get_fs_and_path(spark, table_path)
        self._files = _glob_status(spark, f"{table_path}/part-*")

    def remove(self) -> None:
        """Delete only the tracked files, leaving the directory and its marker files in place."""
        for status in self._files:
            self._file_system.delete(status.getPath(), False)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise StorageError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyward-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallyward/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when an action ends instead of on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def scratch_path(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path to write to. It is deleted when the application exits."""
    path = new_scratch_path(spark, "scratch")
    with _shuffle_cleanup_enabled(spark):
        yield path
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and return a DataFrame that reads it back.

    The result survives executor loss, truncates the lineage and gives the optimizer accurate size
    statistics. The files are deleted by :func:`release_materialized` or when the application exits.
    """
    spark = frame.sparkSession
    with scratch_path(spark) as path:
        frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _scratch_folders[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They must not be read again."""
    for df in dfs:
        fs, hadoop_path = _get_fs_and_path(df.sparkSession, _scratch_folders.pop(df))
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


class Scratch:
    """Context manager that materializes intermediate DataFrames and deletes their files on exit."""

    def __init__(self) -> None:
        self._copies: list[DataFrame] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        release_materialized(*[df for df in self._copies if df in _scratch_folders])

    def write(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame for the duration of the ``with`` block."""
        self._copies.append(materialized_df := materialize(frame))
        return materialized_df


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on block exit, as streaming jobs require."""
    with Scratch() as scratch:
        yield scratch.write(frame)
