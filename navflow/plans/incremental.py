"""Incrementally maintained daily count tables, so the request log is read only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, month, when, year

from navflow.functions.dates import DAY_PARTITION_COLUMNS, filed_date
from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import page_views
from navflow.operators.pairs import count_pairs, merge_pairs
from navflow.plans.transitions import to_transitions
from navflow.sources.keyed_table import KeyedTable
from navflow.sources.partitions import overwrite_partitions
from navflow.sources.scratch import checkpoint
from navflow.sources.small_tables import collect_bounded
from navflow.vocabulary import DEFAULT_MIN_COUNT, DEFAULT_SITE, Site

DAILY_PAIRS_SCHEMA = "lang string, prev string, curr string, n bigint, filed_date date"
DAILY_VIEWS_SCHEMA = (
    "lang string, page_title string, n bigint, n_late bigint, view_date date"
)


def overwrite_daily_counts(
    requests: DataFrame, path: str, site: Site = DEFAULT_SITE
) -> None:
    """Write pair counts for complete daily log partitions, without applying a threshold.

    Reprocessing a day overwrites its partition, even if the new result is empty, so writes are
    idempotent and batches may overlap.
    """
    days = collect_bounded(
        requests.select(*DAY_PARTITION_COLUMNS).distinct().select(filed_date()), "days"
    )
    counts = count_pairs(page_views(requests, site=site), *DAY_PARTITION_COLUMNS)
    daily_counts = counts.withColumn("filed_date", filed_date()).drop(
        *DAY_PARTITION_COLUMNS
    )
    overwrite_partitions(
        daily_counts.hint("rebalance", "filed_date"),
        path,
        "filed_date",
        [row[0] for row in days],
    )


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`overwrite_daily_counts`."""
    return spark.read.schema(DAILY_PAIRS_SCHEMA).parquet(path)


def monthly_transitions(
    daily_counts: DataFrame, snapshot: Snapshot, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Build transitions per edition and calendar month; the threshold applies to monthly totals."""
    month_cols = [year("filed_date").alias("year"), month("filed_date").alias("month")]
    pairs = merge_pairs(daily_counts.select("lang", *month_cols, "prev", "curr", "n"))
    return to_transitions(pairs, snapshot, min_count)


def daily_views_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of total and late-arriving view counts by edition, event date and title."""
    return KeyedTable(
        spark,
        path,
        DAILY_VIEWS_SCHEMA,
        ("lang", "view_date", "page_title"),
        "view_date",
    )


def store_on_time_views(views: DataFrame, table: KeyedTable, batch_id: str) -> None:
    """Upsert counts for views whose partition date is on or before their event date.

    ``views`` must cover complete hourly partitions so that duplicates of a request stay together.
    ``batch_id`` identifies the batch; replaying an already stored batch is a no-op.
    """
    _upsert_view_counts(views, table, f"on-time-{batch_id}", late=False)


def merge_late_views(views: DataFrame, table: KeyedTable, batch_id: str) -> None:
    """Upsert counts for views arriving after their event date; see :func:`store_on_time_views`."""
    _upsert_view_counts(views, table, f"late-{batch_id}", late=True)


def with_change_type(daily_views: DataFrame) -> DataFrame:
    """Add ``change``, marking rows as ``inserted``, ``updated`` or ``unchanged`` by late views."""
    change_type = (
        when(col("n_late") == 0, "unchanged")
        .when(col("n_late") == col("n"), "inserted")
        .otherwise("updated")
    )
    return daily_views.select(
        "lang", "view_date", "page_title", "n", "n_late", change_type.alias("change")
    )


def _upsert_view_counts(
    views: DataFrame, table: KeyedTable, merge_id: str, late: bool
) -> None:
    if table.has_merged(merge_id):
        return
    view_date = col("ts").cast("date")
    counts = (
        views.filter(col("curr").isNotNull() & ((filed_date() > view_date) == late))
        .groupBy("lang", view_date.alias("view_date"), col("curr").alias("page_title"))
        .agg(count_distinct("request_id").alias("n"))
        .withColumn("n_late", col("n") if late else lit(0))
    )
    table.add(checkpoint(counts), merge_id)
