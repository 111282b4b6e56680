"""Release archive filters and aggregations shared by the analyses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number

from navflow.functions.aggregates import sum_if
from navflow.functions.labels import is_source
from navflow.sources.small_tables import broadcast_if_small
from navflow.vocabulary import LINK, OTHER, SOURCE_COLUMNS

RELEASE_KEY = ("release_month", "lang")


def filter_positive_counts(releases: DataFrame) -> DataFrame:
    """Keep the archive rows with a positive count."""
    return releases.filter(col("n") > 0)


def arrivals(releases: DataFrame) -> DataFrame:
    """Keep positive-count rows with distinct, non-null endpoints, from pages or traffic sources."""
    return filter_positive_counts(releases).filter(col("prev") != col("curr"))


def filter_internal_transitions(releases: DataFrame) -> DataFrame:
    """Keep the arrivals that were published as page-to-page transitions."""
    return arrivals(releases).filter(col("type").isin(LINK, OTHER))


def sum_flows(df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``n`` by ``group_cols``, edition and pair."""
    return df.groupBy(*group_cols, "lang", "prev", "curr").agg(F.sum("n").alias("n"))


def inflow_by_origin(count_col: str = "n") -> list[Column]:
    """Return sums of ``count_col`` by ``prev``: one per source label, plus ``from_pages``."""
    source_sums = [
        sum_if(col("prev") == label, count_col).alias(name)
        for label, name in SOURCE_COLUMNS.items()
    ]
    return [*source_sums, sum_if(~is_source("prev"), count_col).alias("from_pages")]


def release_calendar(releases: DataFrame) -> DataFrame:
    """Build a lookup table of each release's chronological position within its edition.

    Columns: the release key, ``month_before``, ``month_after``, ``n_earlier`` (the number of older
    releases) and ``age`` (the number of newer ones, so 0 for the latest).
    """
    release_window = Window.partitionBy("lang").orderBy("release_month")
    position = row_number().over(release_window)
    return broadcast_if_small(
        releases.select(*RELEASE_KEY)
        .distinct()
        .withColumns(
            {
                "month_before": lag("release_month").over(release_window),
                "month_after": lead("release_month").over(release_window),
                "n_earlier": position - 1,
                "age": count("*").over(Window.partitionBy("lang")) - position,
            }
        )
    )


def with_release_age(releases: DataFrame) -> DataFrame:
    """Add ``age``: 0 for the rows of an edition's latest release, 1 for the one before, etc."""
    return releases.join(release_calendar(releases), [*RELEASE_KEY]).select(
        *releases.columns, "age"
    )
