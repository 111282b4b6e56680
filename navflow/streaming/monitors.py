"""Streaming monitors that aggregate by event time, so late events count in the correct window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, window

from navflow.functions.labels import source_or_page
from navflow.operators.pageviews import count_title_views
from navflow.operators.ranking import top_k
from navflow.sources.layered_table import LayeredTable
from navflow.streaming.live_job import StreamingJob

WINDOW = "24 hours"
SLIDE = "6 hours"


class HourlySources(StreamingJob):
    """Request counts per edition, hour and traffic source, grouping referring pages as ``page``."""

    @property
    def hours(self) -> LayeredTable:
        """The table of hourly request counts."""
        return self._table(
            "hourly_sources",
            "lang string, hour_start timestamp_ntz, source string, n_requests bigint",
            ("hour_start", "lang", "source"),
        )

    def transform(self, views: DataFrame) -> DataFrame:
        hour_start = window("ts", "1 hour")["start"].alias("hour_start")
        return views.select("lang", hour_start, source_or_page("prev").alias("source"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("n_requests"))
        self.hours.append(counts, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class TrendingTitles(StreamingJob):
    """Each edition's most viewed titles over a 24-hour window that slides every six hours."""

    @property
    def windows(self) -> LayeredTable:
        """The table of view counts per title and window."""
        return self._table(
            "window_counts",
            "lang string, window_start timestamp_ntz, page_title string, n_views bigint",
            ("window_start", "lang", "page_title"),
        )

    def transform(self, views: DataFrame) -> DataFrame:
        return views.select("lang", "curr", "ts")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per slide interval so that counts, not requests, are expanded into windows.
        slide_counts = count_title_views(batch_df, window("ts", SLIDE).alias("slide"))
        window_counts = slide_counts.select(
            "lang",
            window("slide.start", WINDOW, SLIDE)["start"].alias("window_start"),
            "page_title",
            "n_views",
        )
        self.windows.append(window_counts, batch_id)

    def result(self, k: int = 10) -> DataFrame:
        """Return the ``k`` most viewed titles per edition and window."""
        partition_cols = ["lang", "window_start"]
        ranked = top_k(
            self.windows.read(), partition_cols, [desc("n_views"), "page_title"], k
        )
        return ranked.select(*partition_cols, "rank", "page_title", "n_views")
