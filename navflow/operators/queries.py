"""Queries that run each operator on an input directory, across all editions and the full log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from navflow.functions.dates import DAY_PARTITION_COLUMNS
from navflow.operators import pages, pageviews, pairs
from navflow.operators.pages import Snapshot
from navflow.plans.stages import PipelineStages, build_stages
from navflow.sources.inputs import Inputs


def extract_page_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page title for each logged request."""
    requests = Inputs(spark, data_dir).requests
    return pageviews.extract_page_title(requests).select("request_id", "curr")


def filter_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human page views with their edition and requested title."""
    views = pageviews.page_views(Inputs(spark, data_dir).requests)
    return views.select(
        "request_id", "lang", *DAY_PARTITION_COLUMNS, "referer", "referer_class", "curr"
    )


def classify_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human page views with their referring title or traffic source."""
    views = pageviews.page_views(Inputs(spark, data_dir).requests)
    return views.select("request_id", "lang", *DAY_PARTITION_COLUMNS, "prev", "curr")


def count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by edition, referer and title, before joining to the pages table."""
    return pairs.count_pairs(pageviews.page_views(Inputs(spark, data_dir).requests))


def filter_main_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages in the main namespace."""
    return pages.filter_main_namespace(Inputs(spark, data_dir).pages)


def filter_non_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that are not flagged as redirects."""
    return pages.filter_non_redirects(Inputs(spark, data_dir).pages)


def add_sentinel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages plus five sentinel pages per edition for the traffic sources."""
    return pages.add_sentinel_pages(Inputs(spark, data_dir).pages)


def denormalize_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redirects whose source and target pages exist, with the attributes of both."""
    inputs = Inputs(spark, data_dir)
    return pages.denormalize_redirects(inputs.redirects, inputs.pages)


def denormalize_pagelinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links whose source and target pages exist, with the attributes of both."""
    inputs = Inputs(spark, data_dir)
    return pages.denormalize_pagelinks(inputs.pagelinks, inputs.pages)


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct links without resolving redirects."""
    return pages.distinct_links(denormalize_pagelinks(spark, data_dir))


def resolve_link_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct links after resolving one redirect hop."""
    return Snapshot.from_dumps(Inputs(spark, data_dir).dumps).links()


def titles_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map pair counts from titles to page ids, dropping pairs with an unknown title."""
    return pairs.titles_to_ids(
        count_pairs(spark, data_dir), Inputs(spark, data_dir).pages
    )


def resolve_curr_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirects and merge the id pairs; ``n_merged`` counts the input pairs per row."""
    id_pairs = titles_to_ids(spark, data_dir).withColumn("n_merged", lit(1))
    resolved = pairs.resolve_curr_redirects(
        id_pairs, denormalize_redirects(spark, data_dir)
    )
    return pairs.merge_pairs(resolved, ("n", "n_merged"))


def merge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum counts per id pair after redirect resolution, without applying a threshold."""
    return pairs.merge_pairs(_build_stages(spark, data_dir).resolved)


def apply_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged id pairs that exceed the default count threshold."""
    return _build_stages(spark, data_dir).frequent


def annotate_link_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent id pairs annotated with their link type."""
    return _build_stages(spark, data_dir).typed


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annotated id pairs, excluding self-loops."""
    return pairs.drop_self_loops(_build_stages(spark, data_dir).typed)


def ids_to_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annotated pairs between different articles or sources, with ids mapped to titles."""
    return _build_stages(spark, data_dir).result


def _build_stages(spark: SparkSession, data_dir: str) -> PipelineStages:
    inputs = Inputs(spark, data_dir)
    return build_stages(
        pageviews.page_views(inputs.requests), Snapshot.from_dumps(inputs.dumps)
    )
