"""Write, read and validate result tables stored as TSV."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, length, lit, ltrim, size, when
from pyspark.sql.types import StructType

from navflow.functions import tsv
from navflow.sources import files
from navflow.sources.small_tables import (
    broadcast_if_small,
    collect_bounded,
    create_small_dataframe,
)
from navflow.sources.warehouse import (
    TABLE_NAME,
    WarehouseSnapshot,
    Transaction,
    Warehouse,
    table_name,
)

log = logging.getLogger(__name__)

UNWRITABLE_ROWS_TABLE = "unwritable_release_rows"
LOADED_ROWS_TABLE = "loaded_release_rows"
QUARANTINE_TABLE = "quarantined_release_lines"

_RELEASE = ["release_month", "lang"]
_LINE_KEY = (TABLE_NAME, "file_name", "line_no")


def write_tsv_table(result: DataFrame, warehouse: Warehouse, name: str) -> int:
    """Overwrite a single text table; see :func:`write_tsv_tables`."""
    return write_tsv_tables(result.withColumn(TABLE_NAME, lit(name)), warehouse, [name])


def write_tsv_tables(
    results: DataFrame, warehouse: Warehouse, names: Sequence[str], note: str = ""
) -> int:
    """Atomically overwrite the named text tables, routing each row by its ``table_name``.

    ``note`` is recorded with the new table versions.

    Returns:
        The number of rows skipped because a field contains a tab or a line break.
    """
    lines = results.select(
        TABLE_NAME, tsv.to_line().alias("value"), tsv.is_tsv_safe().alias("fits")
    )
    has_bom = col("fits") & col("value").startswith(tsv.BYTE_ORDER_MARK)
    metrics = Observation()
    observed_df = lines.observe(
        metrics,
        count_if(~col("fits")).alias("left_out"),
        count_if(has_bom).alias("marked"),
    )
    with warehouse.transaction() as txn:
        non_bom_lines = observed_df.filter(col("fits") & ~has_bom).drop("fits")
        txn.write_tables(names, non_bom_lines, "text", note=note)
        if metrics.get["marked"]:
            _add_marked_lines(lines.filter(has_bom).drop("fits"), txn)
    n_skipped = metrics.get["left_out"]
    if n_skipped:
        log.warning("%d rows hold a tab or a line break and were not stored", n_skipped)
    return n_skipped


def read_tsv_lines(
    warehouse: Warehouse | WarehouseSnapshot, names: Sequence[str]
) -> DataFrame:
    """Read the raw lines of the named tables as ``table_name`` and ``line``."""
    raw_df = warehouse.read_tables(names, StructType().add("value", "string"), "text")
    return raw_df.select(
        TABLE_NAME, expr(tsv.RESTORED_LINE_SQL if names else "value").alias("line")
    )


def read_tsv_tables(
    warehouse: Warehouse | WarehouseSnapshot, names: Sequence[str]
) -> DataFrame:
    """Read the named text tables as typed rows with a ``table_name`` column."""
    return parse_lines(read_tsv_lines(warehouse, names), tsv.NULL_MARKER)


def parse_lines(lines: DataFrame, *null_markers: str) -> DataFrame:
    """Replace the ``line`` column with its four typed fields. Lines must be well-formed."""
    return (
        lines.withColumn("fields", tsv.split_line(col("line")))
        .withColumns(tsv.parse_typed_fields(col("fields"), *null_markers))
        .drop("line", "fields")
    )


def write_releases_as_text(releases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each release as a text table named like ``2016_08_en``.

    Rows that cannot be represented as TSV go to the ``unwritable_release_rows`` table.

    Returns:
        The written lines, as ``release_month``, ``lang`` and ``line``.
    """
    names, name_lookup = write_release_tables(releases, warehouse)
    return (
        read_tsv_lines(warehouse, names)
        .join(name_lookup, TABLE_NAME)
        .select(*_RELEASE, "line")
    )


def write_release_tables(
    releases: DataFrame, warehouse: Warehouse
) -> tuple[list[str], DataFrame]:
    """Write the tables for :func:`write_releases_as_text` in a single commit.

    Returns:
        The table names, and a lookup from ``table_name`` to ``release_month`` and ``lang``.
    """
    release_keys = collect_bounded(releases.select(*_RELEASE).distinct(), "releases")
    key_by_name = {table_name(*key): key for key in release_keys}
    name_lookup = broadcast_if_small(
        create_small_dataframe(
            warehouse.spark,
            [(name, *key) for name, key in key_by_name.items()],
            f"{TABLE_NAME} string, release_month string, lang string",
        )
    )
    with warehouse.draft() as draft:
        n_skipped = write_tsv_tables(
            releases.join(name_lookup, _RELEASE), draft, list(key_by_name)
        )
        unwritable_df = (
            releases.filter(~tsv.is_tsv_safe()) if n_skipped else releases.limit(0)
        )
        draft.replace_table(UNWRITABLE_ROWS_TABLE, unwritable_df)
    return list(key_by_name), name_lookup


def check_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status``: ``field_count``, ``header``, ``bad_count`` or ``ok``."""
    fields = tsv.split_line(col("line"))
    raw_count = tsv.parse_text_fields(fields, "", tsv.NULL_MARKER)["n"]
    status = (
        when(size(fields) != len(tsv.FIELDS), "field_count")
        .when(col("line") == tsv.HEADER, "header")
        .when(~raw_count.rlike(r"\A[0-9]{1,18}\z"), "bad_count")
        .otherwise("ok")
    )
    return lines.withColumn("status", status)


def load_release_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load valid lines into ``loaded_release_rows`` and quarantine the malformed ones.

    Returns:
        The stored position and status of every line, with the four parsed fields for valid lines.
    """
    checked = check_lines(lines)
    is_ok = col("status") == "ok"
    with warehouse.transaction() as txn:
        loaded_df = txn.write_table(
            LOADED_ROWS_TABLE,
            parse_lines(checked.filter(is_ok).drop("status"), "", tsv.NULL_MARKER),
        )
        quarantined_df = txn.write_table(QUARANTINE_TABLE, checked.filter(~is_ok))
    return (
        loaded_df.withColumn("status", lit("ok"))
        .unionByName(quarantined_df, allowMissingColumns=True)
        .select(*_LINE_KEY, "status", *tsv.FIELDS)
    )


def _add_marked_lines(lines: DataFrame, change: Transaction) -> None:
    spark = change.spark
    n_boms = length("value") - length(ltrim("value", lit(tsv.BYTE_ORDER_MARK)))
    staging = files.ScratchFolder(spark, change.root)
    try:
        writer = lines.withColumn("marks", n_boms).write.mode("append")
        writer.partitionBy(TABLE_NAME, "marks").text(staging.path)
        for path in files.glob(spark, f"{staging.path}/*/*/part-*"):
            table, bom_count, file_name = (
                part.rpartition("=")[2] for part in path.split("/")[-3:]
            )
            new_file_name = file_name.replace(".txt", f".marks-{bom_count}.txt")
            files.rename(
                spark, path, f"{change.location(table, 'text')}/{new_file_name}"
            )
    finally:
        staging.remove()
