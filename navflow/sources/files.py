"""Hadoop FileSystem helpers for HDFS, object store and local paths."""

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class ScratchFolder:
    """A randomly named temporary directory, deleted on application exit unless kept.

    These are the only directories that the library ever deletes.
    """

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "scratch-"
    ) -> None:
        self.path = f"{parent}/{prefix}{uuid4().hex}"
        self._file_system, self._location = _resolve_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def keep(self) -> None:
        """Cancel the directory's deletion on application exit."""
        self._file_system.cancelDeleteOnExit(self._location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by the catalog."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file; the destination must not exist."""
    fs, src_path = _resolve_fs_and_path(spark, path)
    _, dst_path = _resolve_fs_and_path(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def can_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system of ``path`` supports :func:`concat`."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concat(spark: SparkSession, path: str, others: Sequence[str]) -> None:
    """Append files from the same directory to ``path`` with native concat, which removes them."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    sources = spark.sparkContext._gateway.new_array(_path_class(spark), len(others))
    sources[:] = list(map(_path_class(spark), others))
    fs.concat(hadoop_path, sources)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_whole(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False if the path already exists."""
    staging_dir = ScratchFolder(spark, path.rpartition("/")[0])
    staging_path = f"{staging_dir.path}/draft"
    fs, hadoop_path = _resolve_fs_and_path(spark, staging_path)
    try:
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        rename(spark, staging_path, path)
    except OSError:
        if exists(spark, path):
            return False
        raise
    finally:
        staging_dir.remove()
    return True


def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
