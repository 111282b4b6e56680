"""Apply a retention cutoff to the stored request log.

An expired daily partition retains only the data needed to build its release: human page views,
without timestamp or path, and with the referrer reduced to the parts that the job uses.

Overwriting a partition is not atomic, and its rows cannot be recovered from another source. The
redacted partitions are therefore staged in a hidden write-ahead journal inside the log directory,
which contains none of the data to be erased. The partitions are then overwritten from the journal,
and a run that finds an incompletely applied journal replays it first.

Dynamic partition overwrite only replaces partitions that receive rows. The journal therefore
stores a small sample of each day separately to trigger the overwrite, and the files containing the
remaining rows are then moved into place without being read.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from navflow.arguments import ArgumentError, parse_day
from navflow.functions.dates import DAY_PARTITION_COLUMNS
from navflow.functions.urls import is_url
from navflow.operators.pageviews import classify_referer, filter_pageviews
from navflow.sources import files
from navflow.sources.request_log import (
    append_requests,
    day_partition_path,
    store_requests,
    list_partition_dates,
)
from navflow.vocabulary import DEFAULT_SITE, Site

log = logging.getLogger(__name__)

DAYS_PER_PASS = 31

_JOURNALS = "_expiry"

# Partition column that flags the journal rows to copy, and their sampling rate (one in N).
_COPIED, _COPY_ONE_IN = "_copied", 100

# Marker files for a daily partition, followed by those for a journal.
_EXPIRED, _NO_ROWS = "_expired", "_no_rows"
_READY = "_ready"
_OVERWRITTEN = "_overwritten"
_APPLIED = "_applied"


def expire_request_log(
    spark: SparkSession,
    path: str,
    keep_from: date | str,
    site: Site = DEFAULT_SITE,
    days_per_pass: int = DAYS_PER_PASS,
) -> list[date]:
    """Overwrite each partition before ``keep_from`` with its :func:`reduce_requests` output.

    Newer and already expired partitions are neither read nor written. A reloaded partition loses
    its marker and is expired again. After an interruption, rerun this before any other write.

    Args:
        spark: The Spark session.
        path: A log written by ``store_requests`` with ``by_source=False``, so that each day is one
            directory. Concurrent writers are not supported.
        keep_from: The first day to retain unredacted.
        site: Configuration that identifies the encyclopedia in the log.
        days_per_pass: Maximum days per journal. Limits its size and the work lost on failure.

    Returns:
        The dates of the partitions overwritten by this run.
    """
    cutoff_date = parse_day(keep_from)
    if not files.exists(spark, path) or files.glob(
        spark, f"{path}/webrequest_source=*"
    ):
        raise ArgumentError(f"{path} is no request log with one folder per day")
    expired_days = []
    for marker in files.glob(spark, f"{path}/{_JOURNALS}/*/{_READY}"):
        previous_journal = marker.removesuffix(f"/{_READY}")
        if not files.exists(spark, f"{previous_journal}/{_APPLIED}"):
            expired_days += _apply_journal(spark, previous_journal, path)
            log.warning(
                "finished a run that had stopped; %s is no longer needed",
                previous_journal,
            )

    pending_days = _filter_unexpired_days(
        spark,
        path,
        [day for day in list_partition_dates(spark, path) if day < cutoff_date],
    )
    for offset in range(0, len(pending_days), days_per_pass):
        journal = files.ScratchFolder(spark, f"{path}/{_JOURNALS}")
        days = pending_days[offset : offset + days_per_pass]
        raw_requests = _read_log_parts(
            spark, path, [day_partition_path(path, day) for day in days]
        )
        _write_journal(reduce_requests(raw_requests, site), days, journal)
        expired_days += _apply_journal(spark, journal.path, path)
        journal.remove()
    for staging_dir in files.glob(spark, f"{path}/.spark-staging-*"):
        log.warning(
            "%s is left from a write that was killed, and may hold whole rows",
            staging_dir,
        )
    return sorted(expired_days)


def reduce_requests(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Filter to human page views and redact user details without changing their classification.

    ``ts`` and ``uri_path`` are set to null. Referrers retain their host and article title, if any;
    non-URL referrers are set to null. All other columns are unchanged, and duplicates are kept.
    """
    title_path = concat(lit(site.article_path), "referer_title")
    referer = concat(lit("https://"), "referer_host", coalesce(title_path, lit("/")))
    redacted = col("line").withField("referer", when(is_url(col("referer")), referer))
    for name in ("ts", "uri_path"):
        redacted = redacted.withField(
            name, lit(None).cast(requests.schema[name].dataType)
        )
    views = filter_pageviews(
        requests.withColumn("line", struct(requests["*"])), site=site
    )
    return classify_referer(views, site).select(redacted.alias("line")).select("line.*")


def _filter_unexpired_days(
    spark: SparkSession, path: str, days: Sequence[date]
) -> list[date]:
    return [
        day
        for day in days
        if not files.exists(spark, f"{day_partition_path(path, day)}/{_EXPIRED}")
    ]


def _read_log_parts(spark: SparkSession, path: str, parts: Sequence[str]) -> DataFrame:
    """Read the given directories or files of a log, merging their schemas."""
    return spark.read.options(basePath=path, mergeSchema=True).parquet(*parts)


def _write_journal(
    redacted: DataFrame, days: Sequence[date], journal: files.ScratchFolder
) -> None:
    """Stage the redacted rows in the journal, with an empty Parquet file for each empty day."""
    spark = redacted.sparkSession
    is_copied = monotonically_increasing_id() % _COPY_ONE_IN == 0
    append_requests(redacted.withColumn(_COPIED, is_copied), journal.path, _COPIED)
    for day in set(days) - set(list_partition_dates(spark, journal.path)):
        redacted.drop(*DAY_PARTITION_COLUMNS).limit(0).write.parquet(
            _journal_partition_path(journal.path, day, copied=True)
        )
        files.touch(spark, f"{day_partition_path(journal.path, day)}/{_NO_ROWS}")
    journal.keep()
    files.touch(spark, f"{journal.path}/{_READY}")


def _apply_journal(spark: SparkSession, journal: str, path: str) -> list[date]:
    """Overwrite log partitions from the journal, skipping those already marked as expired."""
    days = _filter_unexpired_days(spark, path, list_partition_dates(spark, journal))
    # A partition too small to have any sampled rows is copied in full.
    sampled_days = [
        day
        for day in days
        if files.exists(spark, _journal_partition_path(journal, day, copied=True))
    ]
    paths_to_copy = [
        _journal_partition_path(journal, day, copied=True) for day in sampled_days
    ]
    paths_to_copy += [
        day_partition_path(journal, day) for day in days if day not in sampled_days
    ]
    # Overwriting again on a retry would delete the files already moved into place.
    if days and not files.exists(spark, f"{journal}/{_OVERWRITTEN}"):
        redacted = _read_log_parts(spark, journal, paths_to_copy).drop(_COPIED)
        store_requests(redacted, path, by_source=False)
        for day in days:
            if files.exists(spark, f"{day_partition_path(journal, day)}/{_NO_ROWS}"):
                redacted.drop(*DAY_PARTITION_COLUMNS).limit(0).write.parquet(
                    day_partition_path(path, day), "overwrite"
                )
        files.touch(spark, f"{journal}/{_OVERWRITTEN}")
    for day in sampled_days:
        for file in files.glob(
            spark, f"{_journal_partition_path(journal, day, copied=False)}/part-*"
        ):
            files.rename(
                spark,
                file,
                f"{day_partition_path(path, day)}/{file.rpartition('/')[2]}",
            )
    for day in days:
        files.touch(spark, f"{day_partition_path(path, day)}/{_EXPIRED}")
    files.touch(spark, f"{journal}/{_APPLIED}")
    return days


def _journal_partition_path(journal: str, day: date, copied: bool) -> str:
    """Return the journal path for a day's rows to copy, or to move if ``copied`` is false."""
    return f"{day_partition_path(journal, day)}/{_COPIED}={str(copied).lower()}"
