"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from navflow.session import overridden
from navflow.sources.files import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[ScratchFolder]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="navflow-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for a job with no configured output path."""
    return f"{shared_folder(spark)}/output-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    return ScratchFolder(spark, shared_folder(spark))


def scoped_folder(spark: SparkSession) -> ScratchFolder:
    """Create a :func:`scratch_folder` that the enclosing :func:`scratch_scope` deletes on exit."""
    scratch_dir = scratch_folder(spark)
    _scope.get([]).append(scratch_dir)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back.

    This is slightly more expensive than :func:`checkpoint`, but gives the optimizer accurate size
    statistics. A checkpoint keeps the estimated size, which is squared on every iteration of a
    loop with a self-join.
    """
    return _materialize(rows, scoped_folder(rows.sparkSession))


def checkpoint_with_metric(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Run :func:`checkpoint` and also return ``aggregate``, computed in the same pass."""
    return _materialize_with_metric(checkpoint, rows, aggregate)


def materialize_measuring(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and also return ``aggregate``, computed in the same pass."""
    return _materialize_with_metric(materialize, rows, aggregate)


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so streams do not accumulate them."""
    scratch_dir = scratch_folder(rows.sparkSession)
    try:
        yield _materialize(rows, scratch_dir)
    finally:
        scratch_dir.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch data written within the block on exit.

    This covers :func:`materialize` calls and any :class:`IterationState` created in the block.
    """
    scratch_dirs: list[ScratchFolder] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


class IterationState:
    """The materialized state of an iterative job, retaining only the latest version on disk."""

    def __init__(self) -> None:
        self._scope = _scope.get([])
        self._latest: ScratchFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` before deleting the previous version, which they may depend on."""
        scratch_dir = scratch_folder(rows.sparkSession)
        self._scope.append(scratch_dir)
        materialized_df = _materialize(rows, scratch_dir)
        if self._latest is not None:
            self._latest.remove()
            self._scope.remove(self._latest)
        self._latest = scratch_dir
        return materialized_df

    def advance_measuring(
        self, rows: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, Any]:
        """Run :meth:`advance` and also return ``aggregate``, computed in the same pass."""
        return _materialize_with_metric(self.advance, rows, aggregate)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _materialize_with_metric(
    materialize_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized_df = materialize_fn(
        rows.observe(observation, aggregate.alias("value"))
    )
    return materialized_df, observation.get["value"]


def _materialize(rows: DataFrame, scratch_dir: ScratchFolder) -> DataFrame:
    # The plan's shuffle files are not reused, so delete them without waiting for GC.
    with overridden(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.mode("append").parquet(scratch_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)
