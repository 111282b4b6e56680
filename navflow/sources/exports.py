"""Warehouse exports: each result table's downloadable release files, versioned like any table.

An export is written to a new directory and published by an atomic commit, so readers never see a
mix of old and new files. Each export records the source table version it was built from.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    lit,
    md5,
    octet_length,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from navflow.functions import tsv
from navflow.sources import files
from navflow.sources.commit_log import retried
from navflow.sources.release_files import drop_headers, export_release
from navflow.sources.small_tables import create_small_dataframe
from navflow.sources.text_tables import read_tsv_lines
from navflow.sources.warehouse import EXPORT, TABLE_NAME, WarehouseSnapshot, Warehouse

_LINE = StructType().add("value", "string")


@retried
def export_tables(
    warehouse: Warehouse, names: Sequence[str], num_files: int | None = None
) -> None:
    """Atomically replace the exports of the given text tables.

    A concurrently replaced table is re-exported, so a slow export never supersedes a newer one.
    """
    with warehouse.transaction() as txn:
        sources = {name: txn.version(name, "text").folder for name in names}
        folder = txn.begin_write(names, EXPORT, sources, schema=_LINE.toDDL())
        export_release(read_tsv_lines(txn, list(sources)), folder, names, num_files)


def read_exports(tables: WarehouseSnapshot, names: Sequence[str]) -> DataFrame:
    """Read the exported rows of the given tables as ``table_name`` and ``line``."""
    if not names:
        return create_small_dataframe(
            tables.spark, [], f"{TABLE_NAME} string, line string"
        )
    # Data lines end with a number or the null marker, so they cannot be mistaken for the header.
    return drop_headers(tables.read_tables(names, _LINE, EXPORT), keep_strays=False)


def list_export_files(tables: WarehouseSnapshot, name: str) -> list[str]:
    """Return the paths of a table's release files."""
    folder = tables.location(name, EXPORT)
    file_names = files.list_names(tables.spark, folder)
    return [f"{folder}/{file}" for file in file_names if file.endswith(".gz")]


def refresh_exports(warehouse: Warehouse, names: Sequence[str]) -> None:
    """Atomically sync the exports of the given tables with their current versions.

    An earlier export of the matching version is restored without rewriting data. Otherwise a new
    one is written with the same file count as the last. Tables without an export are skipped.
    """
    with warehouse.draft() as draft:
        tables = draft.current()
        stale_by_num_files = defaultdict(list)
        for name in names:
            source = tables.version(name, "text").folder
            if (
                not tables.has_table(name, EXPORT)
                or tables.version(name, EXPORT).source == source
            ):
                continue
            reusable_versions = [
                version.number
                for version in draft.versions(name, EXPORT)
                if version.source == source
                and files.exists(draft.spark, draft.folder(version.folder))
            ]
            if reusable_versions:
                draft.roll_back({name: reusable_versions[-1]}, EXPORT)
            else:
                stale_by_num_files[len(list_export_files(tables, name)) or None].append(
                    name
                )
        for num_files, stale_names in stale_by_num_files.items():
            export_tables(draft, stale_names, num_files)


def roll_back_results(warehouse: Warehouse, target_versions: Mapping[str, int]) -> None:
    """Roll back result tables and their exports to earlier versions in a single commit."""
    with warehouse.draft() as draft:
        draft.roll_back(target_versions, "text")
        refresh_exports(draft, list(target_versions))


def verify_exports(tables: WarehouseSnapshot, names: Sequence[str]) -> DataFrame:
    """Read back each export and reconcile it with the lines expected from its source table.

    Both sides are aggregated map-side, so individual lines are never shuffled.

    Returns:
        For each ``table_name``, its export's ``n_lines``, ``n_bytes`` and ``checksum``, and a
        ``status`` of ``ok``, ``differs`` or ``missing``. ``n_bytes`` is the uncompressed size
        excluding headers. The checksum is the sum of the first 48 bits of every line's MD5, so it
        does not depend on how the lines are ordered or split across files.
    """
    names = list(dict.fromkeys(names))
    exported_names = [name for name in names if tables.has_table(name, EXPORT)]
    expected = read_tsv_lines(tables, names).withColumn(
        "line", tsv.strip_null_markers(col("line"))
    )
    placeholder_rows = create_small_dataframe(
        tables.spark,
        [(name, None, tables.has_table(name, EXPORT)) for name in names],
        f"{TABLE_NAME} string, line string, is_export boolean",
    )
    lines = placeholder_rows.union(expected.select("*", lit(False))).union(
        read_exports(tables, exported_names).select("*", lit(True))
    )
    is_export = col("is_export")
    totals = lines.groupBy(TABLE_NAME).agg(
        _summarize_lines(is_export).alias("found"),
        _summarize_lines(~is_export).alias("expected"),
        F.max(is_export).alias("is_export"),
    )
    is_match = col("found") == col("expected")
    status = when(~is_export, "missing").when(is_match, "ok").otherwise("differs")
    return totals.select(TABLE_NAME, "found.*", status.alias("status"))


def _summarize_lines(counts: Column) -> Column:
    line = when(counts, col("line"))
    digest = (
        conv(substring(md5(line), 1, 12), 16, 10).cast("long").cast("decimal(28, 0)")
    )
    return struct(
        count(line).alias("n_lines"),
        coalesce(F.sum(octet_length(line) + 1), lit(0)).alias("n_bytes"),
        coalesce(F.sum(digest).cast("string"), lit("0")).alias("checksum"),
    )
