"""Data quality report on a month's imported dumps and results, for review before publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from navflow.audits.dumps import check_dump_keys
from navflow.audits.releases import LEAK_PATTERNS, redirect_leak_totals, top_transitions
from navflow.functions.aggregates import total
from navflow.functions.labels import is_source
from navflow.plans.publish import build_month
from navflow.plans.snapshots import read_snapshot
from navflow.sources.inputs import Dumps, Inputs
from navflow.sources.small_tables import create_small_dataframe
from navflow.sources.warehouse import Warehouse, table_name
from navflow.vocabulary import DEFAULT_MIN_COUNT, SOURCE_IDS, TYPES

# Items of each check that are reported for every edition, even when no rows match.
REQUIRED_REPORT_ITEMS = {
    "keys": ("page_raw", "redirect_raw", "redirect"),
    "total": ("all",),
    "type": TYPES,
    "source": tuple(SOURCE_IDS),
    "redirect_leak": ("prev", "curr"),
    "namespace_leak": LEAK_PATTERNS,
}

_REPORT_KEY = ("lang", "check_name", "item")


def audit_month(
    inputs: Inputs,
    warehouse: Warehouse,
    month: str,
    langs: Sequence[str],
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Import the dumps, write each edition's result for ``month``, and audit the stored tables.

    Nothing is exported. For ``2017-01`` the job overwrites the snapshots, the result tables
    ``2017_01_<lang>`` and ``audit_2017_01``, which holds the output of :func:`build_audit_report`.

    Returns:
        The stored report.
    """
    results = build_month(inputs, warehouse, month, langs, min_count)
    report = build_audit_report(
        results, inputs.dumps, read_snapshot(warehouse, langs).redirects, langs
    )
    return warehouse.replace_table(table_name("audit", month), report)


def build_audit_report(
    results: DataFrame, dumps: Dumps, redirects: DataFrame, langs: Sequence[str]
) -> DataFrame:
    """Combine all sanity checks into one report. Failed checks are reported, not raised.

    For each ``lang``, ``check_name`` and ``item``, ``n_rows`` is the number of matching result
    rows and ``amount`` is their total request count. The checks are:

    * ``keys``: each dump's row count and distinct key count (``amount``), which should be equal.
    * ``total``, ``type`` and ``source``: totals overall, by type and by traffic source.
    * ``redirect_leak``: rows with a redirect title, counted separately for ``prev`` and ``curr``.
      There should be none.
    * ``namespace_leak``: rows whose ``curr`` looks like a talk or user page.
    * ``top_other``: the top ten pairs without a link, ranked by request count. ``prev`` and
      ``curr`` are populated only for these rows.
    """
    required_items = create_small_dataframe(
        results.sparkSession,
        [
            (lang, check, item)
            for lang in langs
            for check, items in REQUIRED_REPORT_ITEMS.items()
            for item in items
        ],
        "lang string, check_name string, item string",
    )
    key_counts = check_dump_keys(dumps.only(langs), REQUIRED_REPORT_ITEMS["keys"])
    leaks = redirect_leak_totals(results, redirects)
    counts = (
        _explode_report_items(results)
        .union(key_counts.select("lang", lit("keys"), "table_name", "n_rows", "n_keys"))
        .union(
            leaks.select("lang", lit("redirect_leak"), "side", "n_pairs", "n_requests")
        )
        .unionByName(required_items, allowMissingColumns=True)
        .groupBy(*_REPORT_KEY)
        .agg(total("n_rows").alias("n_rows"), total("amount").alias("amount"))
    )
    top_pairs = top_transitions(results, by=["lang"]).withColumns(
        {
            "check_name": lit("top_other"),
            "item": col("rank").cast("string"),
            "n_rows": lit(1),
            "amount": col("n"),
        }
    )
    return counts.unionByName(top_pairs, allowMissingColumns=True).select(
        *_REPORT_KEY, "prev", "curr", "n_rows", "amount"
    )


def _explode_report_items(results: DataFrame) -> DataFrame:
    """Explode each row into one row per matching report item, so the checks share a single scan."""
    items = [
        ("total", lit("all")),
        ("type", col("type")),
        ("source", when(is_source("prev"), col("prev"))),
        *[
            ("namespace_leak", when(col("curr").rlike(pattern), pattern))
            for pattern in LEAK_PATTERNS
        ],
    ]
    item_structs = [
        struct(lit(check).alias("check_name"), item.alias("item"))
        for check, item in items
    ]
    return results.select(
        "lang",
        inline(array(*item_structs)),
        lit(1).alias("n_rows"),
        col("n").alias("amount"),
    ).filter(col("item").isNotNull())
