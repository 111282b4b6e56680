"""Write the date-partitioned request log and read it by day or hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navflow import schemas
from navflow.arguments import Period
from navflow.functions.dates import DAY_PARTITION_COLUMNS, partition_in_period
from navflow.session import overridden
from navflow.sources import files
from navflow.sources.partitions import repartition_to_cores
from navflow.sources.small_tables import create_small_dataframe

_DAY_PARTITION_GLOB = "year=*/month=*/day=*"

# By default, each task sorts its rows by partition in memory, using many times their on-disk size.
# With these settings it keeps one writer open per partition and only sorts when it exceeds the
# writer limit. Small input splits bound that sort, and small row groups bound the writers' buffers.
_CONCURRENT_WRITE_CONFIG = {
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.files.maxPartitionBytes": "32m",
}
_ROW_GROUP_BYTES = 16 * 2**20


def store_requests(requests: DataFrame, path: str, by_source: bool = True) -> None:
    """Write requests partitioned by source and day, overwriting only the affected partitions.

    Log files arrive in time order, so each task covers few days and a large log needs neither a
    shuffle nor a sort. With ``by_source=False``, each day is a single partition that can be
    overwritten as a whole when a retention cutoff is applied.
    """
    with overridden(requests.sparkSession, _CONCURRENT_WRITE_CONFIG):
        (
            repartition_to_cores(requests, *DAY_PARTITION_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("parquet.block.size", _ROW_GROUP_BYTES)
            .partitionBy(
                ["webrequest_source", *DAY_PARTITION_COLUMNS]
                if by_source
                else DAY_PARTITION_COLUMNS
            )
            .parquet(path)
        )


def append_requests(requests: DataFrame, path: str, *partition_cols: str) -> None:
    """Append requests partitioned by day, then by ``partition_cols``.

    Uses the same writer settings as :func:`store_requests`.
    """
    with overridden(requests.sparkSession, _CONCURRENT_WRITE_CONFIG):
        writer = requests.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(path, "append", [*DAY_PARTITION_COLUMNS, *partition_cols])


def read_requests(
    spark: SparkSession, path: str, start: date | str, stop: date | str
) -> DataFrame:
    """Read the days ``start`` through ``stop`` of a log written by :func:`store_requests`.

    Partitions are pruned before their files are listed, since listing a multi-year log is slow.
    """
    period = Period.of(start, stop)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    day_dirs = [
        day_dir
        for parent_dir in (path, f"{path}/webrequest_source=*")
        for day_dir in files.glob(spark, f"{parent_dir}/{_DAY_PARTITION_GLOB}")
        if period.start <= _parse_partition_date(day_dir) <= period.stop
    ]
    if not day_dirs:
        return create_small_dataframe(spark, [], schemas.REQUESTS.toDDL())
    requests = (
        spark.read.schema(schemas.REQUESTS).option("basePath", path).parquet(*day_dirs)
    )
    return requests.select(*schemas.REQUESTS.fieldNames())


def list_partition_dates(spark: SparkSession, path: str) -> list[date]:
    """Return the sorted partition dates of a log with one directory per day."""
    return sorted(
        map(_parse_partition_date, files.glob(spark, f"{path}/{_DAY_PARTITION_GLOB}"))
    )


def day_partition_path(path: str, day: date) -> str:
    """Return the partition path for ``day`` in a log with one directory per day."""
    return f"{path}/year={day.year}/month={day.month}/day={day.day}"


def scan_requests(
    requests: DataFrame, start: date | str, stop: date | str
) -> DataFrame:
    """Filter requests to the partitions from ``start`` through ``stop``, pruning all others."""
    return requests.filter(partition_in_period(Period.of(start, stop)))


def scan_request_hour(
    requests: DataFrame, year: int, month: int, day: int, hour: int
) -> DataFrame:
    """Return the requests in one hourly partition, regardless of their event time."""
    return requests.filter(
        (col("year") == year)
        & (col("month") == month)
        & (col("day") == day)
        & (col("hour") == hour)
    )


def _parse_partition_date(folder: str) -> date:
    return date(*[int(part.split("=")[1]) for part in folder.split("/")[-3:]])
