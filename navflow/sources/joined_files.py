"""Concatenate part files without routing all the data through a single node.

HDFS concatenates files by reassigning their blocks, which copies no data. On a file system mounted
by the executors, one task per part copies it to its offset in the output file. Object stores
support neither approach through Spark.
"""

import shutil
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from navflow.sources import files
from navflow.sources.small_tables import create_small_dataframe

_MOUNTED = "file:"


def can_join_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system of ``folder`` supports :func:`join_files`."""
    return _is_mounted(spark, folder) or files.can_concat(spark, folder)


def join_files(spark: SparkSession, groups: Sequence[Sequence[str]]) -> list[str]:
    """Concatenate each group of files, which share a directory, and return the output paths."""
    output_paths = [f"{group[0].rpartition('/')[0]}/whole" for group in groups]
    if groups and _is_mounted(spark, output_paths[0]):
        _copy_in_parallel(spark, dict(zip(output_paths, groups, strict=True)))
        return output_paths
    for output_path, group in zip(output_paths, groups, strict=True):
        files.touch(spark, output_path)
        files.concat(spark, output_path, group)
    return output_paths


def _is_mounted(spark: SparkSession, path: str) -> bool:
    return files.qualify_path(spark, path).startswith(_MOUNTED)


def _copy_in_parallel(spark: SparkSession, groups: Mapping[str, Sequence[str]]) -> None:
    """Copy each part to a fixed offset in its output file, so task retries are idempotent."""

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                with open(task["part"], "rb") as src, open(task["whole"], "r+b") as dst:
                    dst.seek(task["offset"])
                    shutil.copyfileobj(src, dst)
            yield batch

    tasks = []
    for target, group in groups.items():
        paths = (
            files.qualify_path(spark, path).removeprefix(_MOUNTED)
            for path in (target, *group)
        )
        output_path, *parts = map(Path, paths)
        output_path.touch(exist_ok=False)
        offsets = accumulate((part.stat().st_size for part in parts), initial=0)
        tasks += [
            (str(part), str(output_path), offset)
            for part, offset in zip(parts, offsets, strict=False)
        ]
    tasks_df = create_small_dataframe(
        spark, tasks, "part string, whole string, offset long"
    )
    tasks_df.mapInArrow(copy_parts, tasks_df.schema).write.save(
        format="noop", mode="append"
    )
