"""Monthly publishing pipeline: build validated release files from raw dumps and the request log."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from navflow.arguments import Period, Run, check_edition, check_num_files
from navflow.audits.dumps import check_dump_keys
from navflow.audits.releases import (
    external_totals_by_source,
    find_namespace_leaks,
    find_redirect_leaks,
    top_transitions,
    totals_by_type,
)
from navflow.functions import tsv
from navflow.plans.job import execute_runs
from navflow.plans.snapshots import read_snapshot
from navflow.schemas import IntegrityError
from navflow.sources.exports import export_tables, read_exports, verify_exports
from navflow.sources.inputs import Dumps, Inputs
from navflow.sources.small_tables import create_small_dataframe
from navflow.sources.text_tables import (
    parse_lines,
    read_tsv_lines,
    write_release_tables,
)
from navflow.sources.warehouse import (
    TABLE_NAME,
    WarehouseSnapshot,
    Warehouse,
    table_name,
)
from navflow.vocabulary import DEFAULT_MIN_COUNT

log = logging.getLogger(__name__)

ARCHIVE_MANIFEST = "archive_manifest"

_MAX_QUOTED_FINDINGS = 3


def publish_month(
    inputs: Inputs,
    warehouse: Warehouse,
    month: str,
    langs: Sequence[str],
    min_count: int = DEFAULT_MIN_COUNT,
    num_files: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the snapshots, then build, validate and export one release per edition.

    All editions share a single scan of the log, and all outputs are published in one commit, which
    :meth:`Warehouse.undo` can roll back. For ``2017-01`` the job overwrites the snapshots, the
    ``2017_01_<lang>`` tables, their exports, and these audit reports:

    * ``keys_2017_01``: key uniqueness checks for each edition's dumps.
    * ``totals_2017_01``: pair and request counts per edition and type.
    * ``sources_2017_01``: request counts per edition and traffic source.
    * ``top_other_2017_01``: each edition's ten most frequent pairs with no matching link.
    * ``leaks_2017_01``: rows that reference a redirect or look like a talk or user page.

    Args:
        inputs: The request log and the dumps.
        warehouse: Destination for the snapshots, results, reports and exports.
        month: The partition month, formatted as ``YYYY-MM``.
        langs: The editions to publish.
        min_count: Exclusive lower bound on a pair's request count.
        num_files: Number of files per export. By default it depends on the data size.
        strict: Abort without publishing on duplicate page or redirect keys, leaked rows, or an
            export that does not match its source table. Otherwise the first two are only logged.

    Returns:
        The rows read back from the exports: ``lang``, ``prev``, ``curr``, ``type`` and ``n``.

    Raises:
        IntegrityError: If validation fails in strict mode.
        ConflictError: If another job concurrently modified one of the same tables.
    """
    check_num_files(num_files)
    lang_by_table = result_tables(month, langs)
    with warehouse.draft() as draft:
        results = build_month(inputs, draft, month, langs, min_count).select(
            *tsv.FIELDS, "lang"
        )
        redirects = read_snapshot(draft, langs).redirects
        for finding in _write_reports(
            results, inputs.dumps.only(langs), redirects, draft, month
        ):
            if strict:
                raise IntegrityError(
                    f"the release of {month} is not published: {finding}"
                )
            log.warning("the release of %s needs a look: %s", month, finding)
        export_tables(draft, list(lang_by_table), num_files)
        published = draft.current()
        if strict:
            _validate_export(verify_exports(published, list(lang_by_table)))
    return _with_edition(
        parse_lines(read_exports(published, list(lang_by_table)), ""), lang_by_table
    )


def publish_archive(
    releases: DataFrame, warehouse: Warehouse, num_files: int | None = None
) -> DataFrame:
    """Write and export all archived releases, then publish them atomically once verified.

    Rows that cannot be serialized as a TSV line go to the ``unwritable_release_rows`` table.

    Returns:
        The ``archive_manifest`` table, which users can verify their downloads against: each
        ``release_month`` and ``lang`` with its statistics from :func:`verify_exports`.

    Raises:
        IntegrityError: If an export does not match its source table. Nothing is published.
    """
    check_num_files(num_files)
    with warehouse.draft() as draft:
        table_names, table_lookup = write_release_tables(releases, draft)
        export_tables(draft, table_names, num_files)
        export_stats = table_lookup.join(
            verify_exports(draft.current(), table_names), TABLE_NAME
        )
        manifest = draft.replace_table(ARCHIVE_MANIFEST, export_stats)
        _validate_export(manifest)
    return manifest


def build_month(
    inputs: Inputs,
    warehouse: Warehouse,
    month: str,
    langs: Sequence[str],
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Reload the editions' snapshots and overwrite their result tables, such as ``2017_01_en``.

    Returns:
        The stored results: ``lang``, ``prev``, ``curr``, ``type`` and ``n``.
    """
    period = Period.month(month)
    lang_by_table = result_tables(month, langs)
    runs = [
        Run(name, lang, period, min_count, refresh_etl=True)
        for name, lang in lang_by_table.items()
    ]
    execute_runs(inputs, warehouse, runs)
    return read_month(warehouse.current(), month, langs)


def read_month(
    tables: WarehouseSnapshot, month: str, langs: Sequence[str]
) -> DataFrame:
    """Read the editions' results for a month: ``lang``, ``prev``, ``curr``, ``type`` and ``n``."""
    lang_by_table = result_tables(month, langs)
    # Built results contain no nulls, so a field that matches the null marker is a literal title.
    return _with_edition(
        parse_lines(read_tsv_lines(tables, list(lang_by_table))), lang_by_table
    )


def result_tables(month: str, langs: Sequence[str]) -> dict[str, str]:
    """Map each of the month's result table names to its edition."""
    return {table_name(month, check_edition(lang)): lang for lang in langs}


def _with_edition(df: DataFrame, lang_by_table: dict[str, str]) -> DataFrame:
    table_lookup = create_small_dataframe(
        df.sparkSession, lang_by_table.items(), f"{TABLE_NAME} string, lang string"
    )
    return df.join(table_lookup, TABLE_NAME).select("lang", *tsv.FIELDS)


def _validate_export(manifest: DataFrame) -> None:
    failed_export = manifest.filter(col("status") != "ok").first()
    if failed_export:
        raise IntegrityError(
            f"the export of {failed_export[TABLE_NAME]} does not read back as its table"
        )


def _write_reports(
    results: DataFrame,
    dumps: Dumps,
    redirects: DataFrame,
    warehouse: Warehouse,
    month: str,
) -> list[str]:
    """Write the audit reports and return a message for each one that has findings."""
    redirect_leaks = find_redirect_leaks(results, redirects).select(
        concat(lit("redirect as "), "side").alias("leak"), *results.columns
    )
    namespace_leaks = find_namespace_leaks(results).withColumnRenamed("pattern", "leak")
    reports = {
        "keys": check_dump_keys(dumps),
        "leaks": redirect_leaks.unionByName(namespace_leaks),
        "totals": totals_by_type(results, ["lang"]),
        "sources": external_totals_by_source(results, ["lang"]),
        "top-other": top_transitions(results, by=["lang"]),
    }
    table_names = [table_name(report, month) for report in reports]
    # The reports are independent and mostly small, so concurrent writes use the cluster better.
    with ThreadPoolExecutor(len(reports)) as pool:
        key_checks, leaks, *_ = pool.map(
            warehouse.replace_table, table_names, reports.values()
        )

    # Duplicate links are harmless, but duplicate pages and redirects inflate counts.
    duplicate_keys = key_checks.filter(
        ~col("is_unique") & (col("table_name") != "pagelinks_raw")
    )
    samples = (
        findings.head(_MAX_QUOTED_FINDINGS) for findings in (duplicate_keys, leaks)
    )
    return [
        f"{name} has rows such as {[tuple(row) for row in sample_rows]}"
        for name, sample_rows in zip(table_names, samples, strict=False)
        if sample_rows
    ]
