"""Base class for streaming jobs: file source, checkpointing and query lifecycle.

Late events are always counted, so no watermark can ever evict state. Time-based counts are
therefore stored in layered tables rather than Spark's state store: each micro-batch writes only
its own rows, and historical days add no overhead.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from navflow import schemas
from navflow.operators.pageviews import page_views
from navflow.session import with_settings
from navflow.sources.layered_table import LayeredTable
from navflow.vocabulary import DEFAULT_SITE, Site

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class StreamingJob(ABC):
    """A streaming job over incoming log files that can be stopped and resumed at any point.

    Args:
        spark: The session to run in.
        root: A shared directory for this job's tables and checkpoint. They must stay in sync, so
            to start over, use a new directory instead of deleting the checkpoint.
        site: The configuration that identifies the encyclopedia in the request log.
    """

    output_mode = "append"
    stream_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self, spark: SparkSession, root: str, site: Site = DEFAULT_SITE
    ) -> None:
        self.spark = spark
        self.root = root
        self.site = site

    @abstractmethod
    def transform(self, views: DataFrame) -> DataFrame:
        """Transform the stream of classified page views into the input for :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the tables. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        max_files_per_batch: int | None = None,
        file_names: str = "*",
    ) -> StreamingQuery:
        """Start streaming the Parquet files under ``input_path``, resuming from the checkpoint.

        Args:
            input_path: A directory, glob or date-partitioned log. Files must appear atomically.
            trigger_interval: How often to poll for files, such as ``"1 hour"``. If omitted, the
                query stops after processing the available files.
            max_files_per_batch: File limit per micro-batch, to split a backlog across batches.
            file_names: A glob filter on file names. Other files are left for a later run.
        """
        session = with_settings(self.spark, self.stream_settings)
        reader = session.readStream.schema(schemas.REQUESTS).options(
            maxFileAge=_MAX_FILE_AGE, pathGlobFilter=file_names
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(page_views(reader.parquet(input_path), site=self.site))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self,
        input_path: str,
        max_files_per_batch: int | None = None,
        file_names: str = "*",
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_path, None, max_files_per_batch, file_names).awaitTermination()

    def _table(
        self, name: str, schema: str, key: Sequence[str], additive: bool = True
    ) -> LayeredTable:
        return LayeredTable(self.spark, f"{self.root}/{name}", schema, key, additive)
