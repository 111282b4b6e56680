"""Aggregate expressions that return zero instead of null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def sum_if(condition: Column, column: str = "n") -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if there are none."""
    return total(when(condition, col(column)))
