"""Data quality checks to run on the request log before the pipeline consumes it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, when

from navflow.functions.dates import HOUR_PARTITION_COLUMNS, partition_hour_start
from navflow.functions.labels import FROM_PAGE
from navflow.functions.text import text_after
from navflow.functions.urls import form_decode
from navflow.vocabulary import DEFAULT_SITE, Site


def count_article_requests(views: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count all views and those with a title in the decoded path, per edition and hour partition.

    The pipeline reads titles from a different field, so this is an independent check of its input.
    """
    path = col("uri_path")
    has_title = length(text_after(col("decoded"), site.article_path)) > 0
    return (
        views.withColumn(
            "decoded", when(path.contains("%"), form_decode(path)).otherwise(path)
        )
        .groupBy("lang", *HOUR_PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_views"), count_if(has_title).alias("n_article_requests")
        )
    )


def log_delivery_report(requests: DataFrame) -> DataFrame:
    """Count total, duplicate, null-timestamp and late rows per source and hour partition."""
    partition_columns = ["webrequest_source", *HOUR_PARTITION_COLUMNS]
    is_late = col("ts") < col("hour_start")
    per_request = (
        requests.groupBy(*partition_columns, "request_id")
        .agg(count("*").alias("n_copies"), F.min("ts").alias("ts"))
        .withColumn("hour_start", partition_hour_start())
    )
    n_copies = col("n_copies")
    late_seconds = (col("hour_start") - col("ts")).cast("bigint")
    return per_request.groupBy(*partition_columns).agg(
        F.sum(n_copies).alias("n_rows"),
        F.sum(n_copies - 1).alias("n_repeats"),
        F.sum(when(isnull("ts"), n_copies).otherwise(0)).alias("n_untimed"),
        F.sum(when(is_late, n_copies).otherwise(0)).alias("n_late"),
        F.max(when(is_late, late_seconds)).alias("max_late_seconds"),
    )


def referer_class_agreement(views: DataFrame) -> DataFrame:
    """Cross-tabulate the logged referrer class and the derived ``origin`` to show mismatches."""
    origin = when(isnull("referer_title"), col("prev")).otherwise(FROM_PAGE)
    class_total = F.sum("n_requests").over(Window.partitionBy("lang", "referer_class"))
    return (
        views.groupBy("lang", "referer_class", origin.alias("origin"))
        .agg(count("*").alias("n_requests"))
        .withColumn("share", col("n_requests") / class_total)
    )
