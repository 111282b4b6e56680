"""Predefined audit queries over a directory of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from navflow.audits import dumps, log, lookups, losses, month
from navflow.operators.flows import RELEASE_KEY
from navflow.operators.pages import (
    Snapshot,
    denormalize_pagelinks,
    denormalize_redirects,
)
from navflow.operators.pageviews import page_views
from navflow.operators.pairs import count_pairs, titles_to_ids
from navflow.plans.queries import EDITIONS, JANUARY
from navflow.plans.stages import build_stages
from navflow.sources.inputs import Inputs
from navflow.sources.request_log import scan_requests
from navflow.sources.scratch import checkpoint
from navflow.sources.warehouse import Warehouse


def audit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build January 2017 for three editions and write a report of all sanity checks."""
    return month.audit_month(
        Inputs(spark, data_dir), Warehouse.fresh(spark), "2017-01", EDITIONS
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each edition's page, redirect and link keys are unique."""
    return dumps.check_dump_keys(Inputs(spark, data_dir).dumps)


def redirect_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redirects that are dropped on import or cause traffic to be dropped."""
    inputs = Inputs(spark, data_dir)
    return dumps.redirect_faults(inputs.redirects, inputs.pages)


def count_article_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human views and those with a title in the path, per edition and hour."""
    return log.count_article_requests(page_views(Inputs(spark, data_dir).requests))


def log_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, null-timestamp and late rows in each hour partition of the log."""
    return log.log_delivery_report(Inputs(spark, data_dir).requests)


def referer_class_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged referrer class with the origin derived by the pipeline."""
    return log.referer_class_agreement(page_views(Inputs(spark, data_dir).requests))


def stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and requests at each stage of a trial run (English, 2017-01-01, no threshold)."""
    inputs = Inputs(spark, data_dir)
    views = page_views(
        scan_requests(inputs.requests, "2017-01-01", "2017-01-01"), ["en"]
    )
    snapshot = Snapshot.from_dumps(inputs.dumps.only(["en"]))
    return losses.stage_totals(
        build_stages(views, snapshot, min_count=0, keep=checkpoint)
    )


def dropped_traffic_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count January 2017's human views by outcome: published, or the drop reason."""
    inputs = Inputs(spark, data_dir)
    views = page_views(scan_requests(inputs.requests, *JANUARY))
    return losses.dropped_traffic_reasons(views, inputs.pages, _load_redirects(inputs))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and requests the January 2017 releases would retain at each threshold."""
    inputs = Inputs(spark, data_dir)
    views = page_views(scan_requests(inputs.requests, *JANUARY))
    return losses.threshold_sensitivity(views, Snapshot.from_dumps(inputs.dumps))


def clicks_on_redirect_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic on links from non-redirect pages to redirects."""
    inputs = Inputs(spark, data_dir)
    id_pairs = titles_to_ids(count_pairs(page_views(inputs.requests)), inputs.pages)
    pagelinks = denormalize_pagelinks(inputs.pagelinks, inputs.pages)
    return lookups.clicks_on_redirect_links(id_pairs, pagelinks)


def lookup_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up an article's archived inbound and outbound traffic, and one of its pairs."""
    archive = Inputs(spark, data_dir).releases
    lookup_filters = {
        "into": {"curr": "Velmora_Basin"},
        "out_of": {"prev": "Velmora_Basin"},
        "pair": {"prev": "Velmora_Basin", "curr": "Tarn_of_Oskeld"},
    }
    results = [
        lookups.lookup_transitions(archive, **filters).select(
            lit(name).alias("lookup"), "*"
        )
        for name, filters in lookup_filters.items()
    ]
    return reduce(DataFrame.unionByName, results)


def lookup_redirect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the redirect targets of four titles in each edition."""
    titles = ["Velmora", "Old_Velmora", "Editing_guide", "Velmora_Basin"]
    return lookups.lookup_redirect(_load_redirects(Inputs(spark, data_dir)), titles)


def lookup_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct links for three title pairs in each edition."""
    inputs = Inputs(spark, data_dir)
    title_pairs = [
        ("Velmora_Basin", "Tarn_of_Oskeld"),
        ("Velmora_Basin", "Oskeld"),
        ("Tarn_of_Oskeld", "Velmora_Basin"),
    ]
    return lookups.lookup_link(inputs.pagelinks, inputs.pages, title_pairs)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the title pair counts."""
    return lookups.preview(count_pairs(page_views(Inputs(spark, data_dir).requests)))


def _load_redirects(inputs: Inputs) -> DataFrame:
    return denormalize_redirects(inputs.redirects, inputs.pages)
