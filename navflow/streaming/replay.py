"""Backfill a streaming job from a historical request log."""

import math
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame

from navflow import schemas
from navflow.sources.inputs import read_parquet
from navflow.sources.scratch import scratch_folder
from navflow.streaming.live_job import StreamingJob

# A single-file log is split so that each micro-batch has this many files to read in parallel.
_FILES_PER_BATCH = 4


def replay(log_path: str, job: StreamingJob, n_batches: int = 3) -> DataFrame:
    """Replay a Parquet file or directory through ``job`` in micro-batches and return its result.

    A multi-file directory is streamed in place. Spark cannot spread one file across batches, so a
    single file is first split into smaller files, in one pass that preserves row order.
    """
    requests = read_parquet(job.spark, log_path, schemas.REQUESTS)
    if len(requests.inputFiles()) > 1:
        _stream_in_place(log_path, job, n_batches)
        return job.result()

    rows_per_file = math.ceil(requests.count() / (n_batches * _FILES_PER_BATCH))
    temp_dir = scratch_folder(job.spark)
    try:
        requests.write.option("maxRecordsPerFile", rows_per_file).parquet(
            temp_dir.path, "append"
        )
        _stream_in_place(temp_dir.path, job, n_batches)
    finally:
        temp_dir.remove()
    return job.result()


def _stream_in_place(log_dir: str, job: StreamingJob, n_batches: int) -> None:
    """Process the first file and stop, then resume from the checkpoint for the remaining files."""
    first, *rest = sorted(
        job.spark.read.schema(schemas.REQUESTS).parquet(log_dir).inputFiles()
    )
    file_name = unquote(first.rpartition("/")[2])
    job.catch_up(log_dir, file_names=re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_name))
    job.catch_up(log_dir, math.ceil(len(rest) / max(n_batches - 1, 1)))
