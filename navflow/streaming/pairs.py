"""Streaming aggregations of (origin, title) pairs."""

from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    col,
    count,
    day,
    lit,
    make_date,
    month,
    struct,
    year,
)
from pyspark.sql.internal import InternalFunction

from navflow.functions.dates import filed_date
from navflow.operators.pages import Snapshot
from navflow.operators.pairs import apply_min_count, count_pairs
from navflow.plans.incremental import DAILY_PAIRS_SCHEMA
from navflow.plans.transitions import (
    SnapshotLookups,
    resolve_target_articles,
    classify_transitions,
)
from navflow.sources.layered_table import LayeredTable
from navflow.sources.scratch import scratch_scope
from navflow.sources.small_tables import reads_little
from navflow.streaming.live_job import StreamingJob
from navflow.vocabulary import DEFAULT_MIN_COUNT, DEFAULT_SITE, Site

_PAIR = ("lang", "prev", "curr")

# A batch with more articles than this would read most Parquet pages of its month's counts anyway.
_MAX_NAMED_ARTICLES = 1000

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class PairCounts(StreamingJob):
    """Request counts per edition, partition date, origin and title, with no threshold.

    ``counts`` has the schema that :func:`navflow.plans.incremental.monthly_transitions` expects.
    """

    @property
    def counts(self) -> LayeredTable:
        """The table of daily pair counts."""
        return self._table("pair_counts", DAILY_PAIRS_SCHEMA, ("filed_date", *_PAIR))

    def transform(self, views: DataFrame) -> DataFrame:
        return views.select(*_PAIR, filed_date().alias("filed_date"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(count_pairs(batch_df, "filed_date"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().select(
            "lang",
            year("filed_date").alias("year"),
            month("filed_date").alias("month"),
            day("filed_date").alias("day"),
            "prev",
            "curr",
            "n",
        )


class MonthToDateTransitions(StreamingJob):
    """Month-to-date transitions per edition and partition month, against a fixed snapshot.

    Counts at or below the threshold stay in a separate table and are never published. Each batch
    looks up totals and writes rows only for the pairs it contains. The counts are sorted by
    article, so a small batch reads only the Parquet pages that contain its articles. The snapshot
    is bucketed and never shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        snapshot: Snapshot,
        min_count: int = DEFAULT_MIN_COUNT,
        site: Site = DEFAULT_SITE,
    ) -> None:
        super().__init__(spark, root, site)
        self.min_count = min_count
        self.lookups = SnapshotLookups.of(snapshot.indexed())
        self.key = ["filed_month", *_PAIR]
        self.counts = self._table(
            "month_counts",
            "lang string, prev string, curr string, curr_id bigint, n bigint, filed_month date",
            ["filed_month", "curr_id", *_PAIR],
        )
        self.published = self._table(
            "transitions",
            "lang string, prev string, curr string, type string, n bigint, filed_month date",
            self.key,
            additive=False,
        )

    def transform(self, views: DataFrame) -> DataFrame:
        return views.select(
            *_PAIR, make_date("year", "month", lit(1)).alias("filed_month")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            resolved = resolve_target_articles(
                count_pairs(batch_df, "filed_month"), self.lookups
            )
            batch_stats = self.counts.append_measuring(
                resolved, batch_id, _page_bounds()
            )
            totals = self._totals_changed_by(batch_id, batch_stats)
            classified = classify_transitions(
                apply_min_count(totals, self.min_count), self.lookups
            )
            self.published.append(classified.select(*self.key, "type", "n"), batch_id)

    def result(self) -> DataFrame:
        month_cols = [
            year("filed_month").alias("year"),
            month("filed_month").alias("month"),
        ]
        return self.published.read().select(
            "lang", *month_cols, "prev", "curr", "type", "n"
        )

    def _totals_changed_by(self, batch_id: int, batch_stats: Row) -> DataFrame:
        changed_keys = self.counts.keys_since(batch_id)
        pruning_filter = _page_pruning_filter(changed_keys, batch_stats)
        # Joining on the keys only avoids shuffling unchanged counts if Spark can broadcast them.
        if reads_little(changed_keys):
            return self.counts.read(pruning_filter, changed_keys)
        return self.counts.changed_since(batch_id, pruning_filter)


class ThresholdCrossings(StreamingJob):
    """The event time at which each pair first exceeded ``min_count`` requests.

    A pair is published in the batch where it crosses the threshold, and updated when late events
    change its timestamps. State per pair is bounded to its count and its earliest ``min_count + 1``
    timestamps. The state is not tied to a time window, so it is kept in Spark's state store, which
    only accesses changed pairs.
    """

    output_mode = "update"
    stream_settings: ClassVar = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_count: int = DEFAULT_MIN_COUNT,
        site: Site = DEFAULT_SITE,
    ) -> None:
        super().__init__(spark, root, site)
        self.min_count = min_count
        self.crossings = self._table(
            "crossings",
            "lang string, prev string, curr string, n bigint, "
            "first_ts timestamp_ntz, crossed_ts timestamp_ntz",
            _PAIR,
            additive=False,
        )

    def transform(self, views: DataFrame) -> DataFrame:
        n_required = self.min_count + 1
        # Spark's bounded-heap top-k aggregate, which has no public API yet.
        earliest = InternalFunction.collect_top_k(col("ts"), n_required, reverse=True)
        pairs = (
            views.dropna(subset=["ts", "curr"])
            .groupBy(*_PAIR)
            .agg(count("*").alias("n"), earliest.alias("earliest"))
        )
        ts_cols = {
            "first_ts": array_min("earliest"),
            "crossed_ts": array_max("earliest"),
        }
        return (
            apply_min_count(pairs, self.min_count).withColumns(ts_cols).drop("earliest")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.crossings.has_batch(batch_id):
            # The state store only commits once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        self.crossings.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.crossings.read()


def _page_bounds() -> Column:
    """Build the aggregate over resolved pairs that :func:`_page_pruning_filter` needs."""
    return struct(
        F.min("filed_month").alias("first"),
        F.max("filed_month").alias("last"),
        approx_count_distinct("curr_id").alias("n_articles"),
    )


def _page_pruning_filter(pairs: DataFrame, batch_stats: Row) -> Column:
    """Build a Parquet pushdown filter that retains all stored counts for the given pairs."""
    month_filter = col("filed_month").between(batch_stats.first, batch_stats.last)
    # The count is approximate, so only skip collecting article IDs if it is far above the limit.
    if batch_stats.n_articles > 2 * _MAX_NAMED_ARTICLES:
        return month_filter
    article_rows = (
        pairs.select("curr_id").distinct().limit(_MAX_NAMED_ARTICLES + 1).collect()
    )
    if len(article_rows) > _MAX_NAMED_ARTICLES:
        return month_filter
    return month_filter & col("curr_id").isin([row.curr_id for row in article_rows])
