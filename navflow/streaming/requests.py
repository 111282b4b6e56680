"""Exactly-once ingestion of human page views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from navflow.functions.dates import filed_date
from navflow.sources.keyed_table import KeyedTable
from navflow.sources.scratch import temporary
from navflow.streaming.live_job import StreamingJob

_VIEWS_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, lang string, referer string, page_title string, "
    "filed_date date"
)


class UniqueRequests(StreamingJob):
    """Human page views, deduplicated regardless of how often or how late they are redelivered.

    Duplicates of a request are identical, including the partition date, so a batch is only checked
    against the stored IDs for its own dates. No IDs are held in memory between batches.
    """

    @property
    def views(self) -> KeyedTable:
        """The table of deduplicated page views."""
        key = ("request_id", "filed_date")
        return KeyedTable(
            self.spark, f"{self.root}/views", _VIEWS_SCHEMA, key, "filed_date"
        )

    def transform(self, views: DataFrame) -> DataFrame:
        title = col("curr").alias("page_title")
        partition_date = filed_date().alias("filed_date")
        return views.select(
            "request_id", "ts", "lang", "referer", title, partition_date
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary(batch_df.distinct()) as distinct_views:
            self.views.insert_missing(distinct_views)

    def result(self) -> DataFrame:
        return self.views.read().drop("filed_date")
