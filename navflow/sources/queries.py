"""Predefined queries that run the sources and sinks against a directory of input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navflow.operators.pages import Snapshot
from navflow.sources import release_files, request_log, text_tables, warehouse
from navflow.sources.inputs import Inputs
from navflow.sources.scratch import output_folder
from navflow.sources.warehouse import Warehouse


def scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request log partitioned by date and read back 2016-12-31 and 2017-01-01."""
    path = output_folder(spark)
    request_log.store_requests(Inputs(spark, data_dir).requests, path)
    return request_log.read_requests(spark, path, "2016-12-31", "2017-01-01").select(
        "request_id",
        "webrequest_source",
        "year",
        "month",
        "day",
        "hour",
        "referer",
        "normalized_host.project",
        col("pageview_info")["page_title"].alias("page_title"),
    )


def scan_request_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw requests in the partition for 2017-02-01, hour 1."""
    requests = request_log.scan_request_hour(
        Inputs(spark, data_dir).requests, 2017, 2, 1, 1
    )
    return requests.select(
        "request_id",
        "ts",
        "webrequest_source",
        "agent_type",
        "is_pageview",
        "uri_path",
        "referer",
    )


def save_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ``resolved_links`` table with the redirect-resolved links of all editions."""
    links = Snapshot.from_dumps(Inputs(spark, data_dir).dumps).links()
    warehouse.save_relation(links, "resolved_links", folder=output_folder(spark))
    return spark.table("resolved_links")


def write_tsv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each archived release as a text table and return the written lines."""
    releases = Inputs(spark, data_dir).releases
    return text_tables.write_releases_as_text(releases, Warehouse.fresh(spark))


def load_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored text tables into a typed table and quarantine malformed lines."""
    lines = Inputs(spark, data_dir).release_lines
    return text_tables.load_release_files(lines, Warehouse.fresh(spark))


def export_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored text tables as gzip release files and return the exported lines."""
    path = output_folder(spark)
    release_files.export_release(Inputs(spark, data_dir).release_lines, path)
    return release_files.read_release(spark, path)
