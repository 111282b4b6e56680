"""Data quality checks for the page, redirect and link dumps."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from navflow.functions.aggregates import total, sum_if
from navflow.operators.pages import denormalize_redirects
from navflow.sources.inputs import Dumps
from navflow.vocabulary import MAIN_NAMESPACE

KEYED_TABLES = ("page_raw", "redirect_raw", "redirect", "pagelinks_raw")


def key_uniqueness(
    df: DataFrame, keys: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Check key uniqueness by comparing the row count with the exact distinct key count."""
    return (
        df.groupBy(*group_by, *keys)
        .agg(count("*").alias("n_copies"))
        .groupBy(*group_by)
        .agg(total("n_copies").alias("n_rows"), count("*").alias("n_keys"))
        .withColumn("is_unique", col("n_rows") == col("n_keys"))
    )


def check_dump_keys(dumps: Dumps, tables: Sequence[str] = KEYED_TABLES) -> DataFrame:
    """Run :func:`key_uniqueness` per edition on the three dumps and the denormalized redirects.

    The job requires unique pages and redirects, because duplicates would inflate its counts.
    """
    table_specs = {
        "page_raw": (dumps.pages, ["page_id"]),
        "redirect_raw": (dumps.redirects, ["rd_from"]),
        "redirect": (
            denormalize_redirects(dumps.redirects, dumps.pages),
            ["rd_from_page_id"],
        ),
        "pagelinks_raw": (dumps.pagelinks, ["pl_from", "pl_namespace", "pl_title"]),
    }
    checks = [
        key_uniqueness(*table_specs[name], ["lang"]).withColumn("table_name", lit(name))
        for name in tables
    ]
    # Aggregate to one row per edition first, so tables with no rows for it report zero counts.
    table_counts = [
        struct(
            lit(name).alias("table_name"),
            *[
                sum_if(col("table_name") == name, c).alias(c)
                for c in ("n_rows", "n_keys")
            ],
        )
        for name in tables
    ]
    return (
        reduce(DataFrame.unionByName, checks)
        .groupBy("lang")
        .agg(array(*table_counts).alias("tables"))
        .select("lang", inline("tables"))
        .withColumn("is_unique", col("n_rows") == col("n_keys"))
    )


def redirect_faults(raw_redirects: DataFrame, pages: DataFrame) -> DataFrame:
    """Return redirects that are dropped on import or lose traffic, each with its first ``fault``.

    In order of precedence: ``no_source`` and ``no_target`` (the page is missing), ``self``,
    ``double`` (the target is also a redirect), ``leaves_main`` and ``unflagged``. Pages flagged as
    redirects that have no row in the redirect dump are reported as ``no_row``.
    """
    redirect_ids = raw_redirects.select("lang", col("rd_from").alias("page_id"))
    double_redirect_lookup = redirect_ids.select(
        "lang",
        col("page_id").alias("rd_to_page_id"),
        lit(True).alias("redirects_again"),
    )
    leaves_main_namespace = (col("rd_from_page_namespace") == MAIN_NAMESPACE) & (
        col("rd_to_page_namespace") != MAIN_NAMESPACE
    )
    fault = (
        when(isnull("rd_from_page_is_redirect"), "no_source")
        .when(isnull("rd_to_page_is_redirect"), "no_target")
        .when(col("rd_to_page_id") == col("rd_from_page_id"), "self")
        .when(col("redirects_again"), "double")
        .when(leaves_main_namespace, "leaves_main")
        .when(~col("rd_from_page_is_redirect"), "unflagged")
    )
    invalid_redirects = (
        denormalize_redirects(raw_redirects, pages, "left")
        # Fill null join keys with the source id to avoid skew from redirects with no target.
        .withColumn("rd_to_page_id", coalesce("rd_to_page_id", "rd_from_page_id"))
        .join(double_redirect_lookup, ["lang", "rd_to_page_id"], "left")
        .select("lang", col("rd_from_page_id").alias("page_id"), fault.alias("fault"))
        .filter(col("fault").isNotNull())
    )
    unmatched_pages = pages.filter("page_is_redirect").join(
        redirect_ids, ["lang", "page_id"], "anti"
    )
    return invalid_redirects.unionByName(
        unmatched_pages.select("lang", "page_id", lit("no_row").alias("fault"))
    )
