"""Downloadable releases: gzip files with a header line and nulls written as empty fields."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from navflow.arguments import ArgumentError, check_num_files
from navflow.functions import tsv
from navflow.sources import files
from navflow.sources.joined_files import can_join_files, join_files
from navflow.sources.partitions import repartition_to_cores
from navflow.sources.scratch import checkpoint_with_metric
from navflow.sources.small_tables import broadcast_if_small, create_small_dataframe
from navflow.sources.warehouse import TABLE_NAME

BYTES_PER_FILE = 64 * 1024 * 1024

# Marker and staging files that Spark leaves after a completed or interrupted write.
_SPARK_FILES = ("_SUCCESS", "_temporary", ".spark-staging-")


def export_release(
    lines: DataFrame,
    path: str,
    names: Sequence[str] = (),
    num_files: int | None = None,
    bytes_per_file: int = BYTES_PER_FILE,
) -> None:
    """Export text tables to ``<path>/table_name=<name>``, overwriting the previous export.

    Args:
        lines: Rows with ``table_name`` and ``line``. Extra columns are only used to distribute
            duplicate lines across files.
        path: The root directory of the export.
        names: Tables to export even if empty, as header-only files. If given, only these tables
            and those in ``lines`` are overwritten; other exported tables are preserved.
        num_files: The number of files per table. Defaults to one per ``bytes_per_file``.
        bytes_per_file: The target uncompressed file size. If ``num_files`` results in larger
            files, they are compressed in parts and concatenated, if the file system supports it.

    Raises:
        ArgumentError: If a full overwrite is requested but ``path`` contains unrelated files.
    """
    check_num_files(num_files)
    existing_names = [] if names else files.list_names(lines.sparkSession, path)
    if not all(
        name.startswith((f"{TABLE_NAME}=", *_SPARK_FILES)) for name in existing_names
    ):
        raise ArgumentError(f"{path} holds more than an export, and is not replaced")
    n_files = lit(num_files) if num_files else ceil(col("bytes") / bytes_per_file)
    metrics = struct(F.sum("n_files"), F.max(col("bytes") / col("n_files")))
    layout, (n_tasks, max_file_bytes) = checkpoint_with_metric(
        _sizes(lines, names).withColumn("n_files", n_files), metrics
    )
    headers = layout.select(
        TABLE_NAME,
        explode(sequence(lit(0), col("n_files") - 1)).alias("file_no"),
        lit(False).alias("is_body"),
        lit(tsv.HEADER).alias("value"),
    )
    body = lines.join(broadcast_if_small(layout.drop("bytes")), TABLE_NAME).select(
        TABLE_NAME,
        pmod(xxhash64(*lines.columns), "n_files").alias("file_no"),
        lit(True).alias("is_body"),
        tsv.strip_null_markers(col("line")).alias("value"),
    )
    write_export = partial(
        _write_files, path=path, n_tasks=n_tasks or 1, keep_others=bool(names)
    )
    exceeds_target_size = num_files and (max_file_bytes or 0) > bytes_per_file
    if exceeds_target_size and can_join_files(lines.sparkSession, path):
        _concat_gzip_members(headers, body, path, write_export)
    else:
        write_export(body.unionByName(headers))


def read_release(
    spark: SparkSession, path: str, keep_stray_headers: bool = True
) -> DataFrame:
    """Read an export as ``table_name`` and ``line``, dropping each file's leading header.

    Preserving repeated header lines requires a second pass over the files.
    """
    if not files.glob(spark, f"{path}/{TABLE_NAME}=*"):
        return create_small_dataframe(spark, [], f"{TABLE_NAME} string, line string")
    raw_df = spark.read.schema(f"value string, {TABLE_NAME} string").text(
        path, lineSep="\n"
    )
    return drop_headers(raw_df, keep_stray_headers)


def drop_headers(raw_df: DataFrame, keep_strays: bool) -> DataFrame:
    """Drop file headers and return ``table_name`` and ``line``; see :func:`read_release`."""
    lines = raw_df.select(
        coalesce(TABLE_NAME, lit("")).alias(TABLE_NAME),
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
    )
    is_header = col("line") == tsv.HEADER
    if not keep_strays:
        return lines.filter(~is_header).drop("file")
    # Header lines are identical, so dropping any one per file is equivalent to dropping the first.
    copy_no = row_number().over(Window.partitionBy(TABLE_NAME, "file").orderBy("line"))
    duplicates = (
        lines.filter(is_header)
        .withColumn("copy_no", copy_no)
        .filter(col("copy_no") > 1)
    )
    return lines.filter(~is_header).unionByName(duplicates.drop("copy_no")).drop("file")


def _write_files(rows: DataFrame, path: str, n_tasks: int, keep_others: bool) -> None:
    """Overwrite the export with ``rows``, writing each file from a single task."""
    # A task writes one file per table, so the files of a table must go to different tasks.
    partition_id = pmod(
        F.hash(TABLE_NAME).cast("bigint") + col("file_no"), n_tasks
    ).cast("int")
    (
        rows.repartitionById(n_tasks, partition_id)
        .sortWithinPartitions(TABLE_NAME, "is_body")
        .select(TABLE_NAME, "value")
        .write.mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic" if keep_others else "static",
            maxRecordsPerFile=0,
        )
        .partitionBy(TABLE_NAME)
        .text(path, compression="gzip")
    )


def _concat_gzip_members(
    headers: DataFrame,
    body: DataFrame,
    path: str,
    write_export: Callable[[DataFrame], None],
) -> None:
    """Overwrite the export by concatenating gzip members compressed in parallel.

    Concatenated gzip members form a valid gzip file. Each task compresses the lines it reads,
    which avoids a shuffle. The previous export is preserved until all files are assembled. Spark
    then overwrites it with header-only placeholders, which are replaced by the assembled files.
    """
    spark = body.sparkSession
    # Stage next to the export so that both are on the same file system.
    parent_dir = files.qualify_path(spark, path).rpartition("/")[0]
    staging = files.ScratchFolder(spark, parent_dir, ".members-")
    try:
        # Headers go in the first partition, so their part files sort first by name.
        members = (
            headers.coalesce(1).unionByName(repartition_to_cores(body)).drop("is_body")
        )
        writer = members.write.mode("append").option("maxRecordsPerFile", 0)
        writer.partitionBy(TABLE_NAME, "file_no").text(staging.path, compression="gzip")
        part_dirs = files.glob(spark, f"{staging.path}/{TABLE_NAME}=*/file_no=*")
        src_paths = join_files(
            spark, [sorted(files.glob(spark, f"{d}/part-*")) for d in part_dirs]
        )

        write_export(headers)
        for table_dir, table_files in groupby(
            sorted(src_paths), lambda p: p.split("/")[-3]
        ):
            dst_paths = files.glob(spark, f"{path}/{table_dir}/part-*")
            for src_path, dst_path in zip(table_files, dst_paths, strict=True):
                files.rename(spark, dst_path, f"{src_path}.placeholder")
                files.rename(spark, src_path, dst_path)
    finally:
        staging.remove()


def _sizes(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each table's uncompressed ``bytes``; tables in ``names`` get at least one byte."""
    padding = [(name, 1) for name in names]
    return (
        lines.select(TABLE_NAME, (octet_length("line") + 1).alias("bytes"))
        .unionByName(
            create_small_dataframe(
                lines.sparkSession, padding, f"{TABLE_NAME} string, bytes int"
            )
        )
        .groupBy(TABLE_NAME)
        .agg(F.sum("bytes").alias("bytes"))
    )
