"""Expressions on the request log's date and hour partition columns."""

from collections.abc import Callable
from datetime import date
from operator import ge, gt, le, lt

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, make_date, make_timestamp_ntz

from navflow.arguments import Period

MONTH_PARTITION_COLUMNS = ("year", "month")
DAY_PARTITION_COLUMNS = (*MONTH_PARTITION_COLUMNS, "day")
HOUR_PARTITION_COLUMNS = (*DAY_PARTITION_COLUMNS, "hour")


def filed_date() -> Column:
    """Build a date from the year, month and day partition columns."""
    return make_date(*DAY_PARTITION_COLUMNS)


def partition_hour_start() -> Column:
    """Return the start of the partition hour as TIMESTAMP_NTZ, matching the log's timestamps."""
    return make_timestamp_ntz(*HOUR_PARTITION_COLUMNS, lit(0), lit(0))


def partition_in_period(period: Period) -> Column:
    """Return whether the partition date falls within ``period``.

    The columns are compared directly to enable partition pruning, or Parquet row group skipping
    in an unpartitioned table.
    """
    return _compare_partition_date(period.start, gt, ge) & _compare_partition_date(
        period.stop, lt, le
    )


def _compare_partition_date(
    bound: date, strict_op: Callable, inclusive_op: Callable
) -> Column:
    year, month, day = map(col, DAY_PARTITION_COLUMNS)
    day_condition = (month == bound.month) & inclusive_op(day, bound.day)
    return strict_op(year, bound.year) | (year == bound.year) & (
        strict_op(month, bound.month) | day_condition
    )
