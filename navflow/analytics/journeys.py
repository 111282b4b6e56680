"""Release diffs, reciprocal flows and two-step paths computed from the release archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    isnull,
    least,
    lit,
    stack,
    when,
)

from navflow.functions.aggregates import sum_if
from navflow.operators.flows import (
    RELEASE_KEY,
    arrivals,
    filter_positive_counts,
    filter_internal_transitions,
    release_calendar,
    sum_flows,
)
from navflow.operators.range_join import range_join
from navflow.operators.skew import skew_join
from navflow.sources.scratch import checkpoint
from navflow.vocabulary import DEFAULT_MIN_COUNT


def release_diff(releases: DataFrame) -> DataFrame:
    """Compare each release's pair counts with the edition's previous release (``base_month``).

    A missing pair's count is null rather than zero, since it may just be below the threshold.
    """
    null_count = lit(None).cast("bigint")
    # Emit each row as "after" for its own release and "before" for the next, so a single
    # aggregation replaces a full outer join.
    before_after = stack(
        lit(2),
        *("release_month", "month_before", null_count, "n"),
        *("month_after", "release_month", "n", null_count),
    ).alias("release_month", "base_month", "n_before", "n_after")
    delta = col("n_after") - col("n_before")
    change = (
        when(isnull("n_before"), "added")
        .when(isnull("n_after"), "removed")
        .when(delta > 0, "up")
        .when(delta < 0, "down")
        .otherwise("same")
    )
    return (
        filter_positive_counts(releases)
        .join(release_calendar(releases), [*RELEASE_KEY])
        .select("lang", "prev", "curr", before_after)
        .dropna(subset=["prev", "curr", "release_month", "base_month"])
        .groupBy(*RELEASE_KEY, "base_month", "prev", "curr")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
        .withColumns({"change": change, "delta": delta})
    )


def reciprocal_flows(releases: DataFrame) -> DataFrame:
    """Return article pairs with two-way traffic; ``balance`` ranges from -1 to 1 (0 if equal)."""
    is_forward = col("prev") < col("curr")
    n_ab, n_ba = col("n_ab"), col("n_ba")
    return (
        filter_internal_transitions(releases)
        .groupBy(
            "lang",
            least("prev", "curr").alias("title_a"),
            greatest("prev", "curr").alias("title_b"),
        )
        .agg(sum_if(is_forward).alias("n_ab"), sum_if(~is_forward).alias("n_ba"))
        .filter((n_ab > 0) & (n_ba > 0))
        .withColumn("balance", (n_ab - n_ba) / (n_ab + n_ba))
    )


def two_step_paths(
    releases: DataFrame, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Return two-hop paths whose expected traffic exceeds ``min_count``.

    The second hop is assumed independent of the first (Markov assumption), so expected traffic is
    ``first_n * second_n / inflow``, using the middle article's inflow. This gives each first hop a
    lower bound on ``second_n``, so a range join avoids matching it to every hop out of a hub.
    """
    join_keys = ["lang", "middle_title"]
    flows = checkpoint(sum_flows(filter_internal_transitions(releases)))
    first_hops = flows.toDF("lang", "first_title", "middle_title", "first_n")
    second_hops = flows.toDF("lang", "middle_title", "last_title", "second_n")
    middle_stats = (
        arrivals(releases)
        .groupBy("lang", col("curr").alias("middle_title"))
        .agg(F.sum("n").alias("inflow"))
        .join(
            second_hops.groupBy(*join_keys).agg(F.max("second_n").alias("heaviest")),
            join_keys,
        )
    )
    # Cast to decimal to keep the products exact and avoid 64-bit overflow.
    first_n = col("first_n").cast("decimal(19,0)")
    threshold = col("inflow").cast("decimal(19,0)") * min_count
    candidates = checkpoint(
        skew_join(first_hops, middle_stats, join_keys)
        .filter(first_n * col("heaviest") > threshold)
        .withColumn("lightest", call_function("div", threshold, first_n) + 1)
    )
    expected_n = col("first_n").cast("double") * col("second_n") / col("inflow")
    return (
        range_join(
            candidates, second_hops, join_keys, "lightest", "heaviest", "second_n"
        )
        .filter(col("first_title") != col("last_title"))
        .select(
            "lang",
            "first_title",
            "middle_title",
            "last_title",
            expected_n.alias("expected_n"),
        )
    )
