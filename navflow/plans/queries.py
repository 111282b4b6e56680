"""Preconfigured batch job runs over a directory of input tables.

Each run writes its output to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navflow.functions.dates import DAY_PARTITION_COLUMNS
from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import page_views
from navflow.plans import (
    archive,
    backlog,
    incremental,
    job,
    publish,
    reissue,
    restate,
    retention,
    snapshots,
    transitions,
)
from navflow.sources.inputs import Inputs
from navflow.sources.request_log import read_requests, scan_requests, store_requests
from navflow.sources.scratch import output_folder, scratch_scope
from navflow.sources.warehouse import TABLE_NAME, Warehouse

EDITIONS = ("ar", "fa", "en")
JANUARY = ("2017-01-01", "2017-01-31")


def build_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the English transitions for January 2017 and overwrite the ``2017_01_en`` table."""
    inputs = Inputs(spark, data_dir)
    snapshot = Snapshot.from_dumps(inputs.dumps.only(["en"]))
    with scratch_scope():
        result = transitions.build_transitions(
            inputs.requests, snapshot, "en", *JANUARY
        )
        return Warehouse.fresh(spark).replace_table("2017_01_en", result)


def run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the Arabic snapshots and write a month spanning the year boundary to ``winter_ar``."""
    return job.run_job(
        Inputs(spark, data_dir),
        Warehouse.fresh(spark),
        table="winter_ar",
        lang="ar",
        start="2016-12-26",
        stop="2017-01-25",
        refresh_etl=True,
    )


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps for three editions and return a load report for the nine resulting tables."""
    dumps = Inputs(spark, data_dir).dumps
    warehouse = Warehouse.fresh(spark)
    snapshots.load_snapshots(dumps, warehouse, EDITIONS)
    return snapshots.build_load_report(dumps, warehouse, EDITIONS)


def publish_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish January 2017 for three editions and return the rows of the release files."""
    inputs = Inputs(spark, data_dir)
    return publish.publish_month(inputs, Warehouse.fresh(spark), "2017-01", EDITIONS)


def publish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all archived releases as verified exports and return their manifest."""
    manifest = publish.publish_archive(
        Inputs(spark, data_dir).releases, Warehouse.fresh(spark)
    )
    return manifest.drop(TABLE_NAME)


def reissue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish January 2017, reissue it with deduplicated requests, and compare the two versions."""
    inputs = Inputs(spark, data_dir)
    return reissue.reissue_month(inputs, Warehouse.fresh(spark), "2017-01", EDITIONS)


def expire_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log, redact user details in partitions before 2017-01-16, and read it back."""
    path = output_folder(spark)
    store_requests(Inputs(spark, data_dir).requests, path, by_source=False)
    retention.expire_request_log(spark, path, keep_from="2017-01-16")
    title = col("pageview_info")["page_title"].alias("page_title")
    return read_requests(spark, path, date.min, date.max).select(
        "request_id",
        *DAY_PARTITION_COLUMNS,
        "ts",
        "referer",
        "referer_class",
        "uri_path",
        title
    )


def run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued runs and report the status of each."""
    return backlog.run_backlog(Inputs(spark, data_dir), Warehouse.fresh(spark))


def merge_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily counts in two overlapping batches and aggregate them into monthly transitions."""
    inputs = Inputs(spark, data_dir)
    path = output_folder(spark)
    incremental.overwrite_daily_counts(
        scan_requests(inputs.requests, date.min, "2017-01-16"), path
    )
    incremental.overwrite_daily_counts(
        scan_requests(inputs.requests, "2017-01-15", date.max), path
    )
    daily_counts = incremental.read_daily_counts(spark, path)
    return incremental.monthly_transitions(
        daily_counts, Snapshot.from_dumps(inputs.dumps)
    )


def merge_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily counts for on-time views, then upsert the late-arriving views."""
    views = page_views(Inputs(spark, data_dir).requests)
    table = incremental.daily_views_table(spark, output_folder(spark))
    incremental.store_on_time_views(views, table, "whole-log")
    incremental.merge_late_views(views, table, "whole-log")
    return incremental.with_change_type(table.read())


def restate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the archive using current titles and write it to the ``restated_releases`` table."""
    inputs = Inputs(spark, data_dir)
    restated = restate.restate_releases(
        inputs.releases, Snapshot.from_dumps(inputs.dumps)
    )
    return Warehouse.fresh(spark).replace_table("restated_releases", restated)


def consolidate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive and legacy text tables into one history, quarantining invalid rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    return archive.consolidate_archive(inputs.releases, inputs.release_lines, warehouse)


def decoded_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January 2017 transitions for all editions, with percent-decoded referrer titles."""
    inputs = Inputs(spark, data_dir)
    views = page_views(scan_requests(inputs.requests, *JANUARY))
    return transitions.decoded_transitions(views, Snapshot.from_dumps(inputs.dumps))
