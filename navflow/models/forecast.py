"""Forecast each pair's count in an edition's latest release from the earlier releases."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lead,
    least,
    lit,
    ln,
    nvl,
    when,
)

from navflow.functions.labels import is_source
from navflow.models.linear import fit_linear
from navflow.operators.flows import RELEASE_KEY, arrivals, release_calendar
from navflow.sources.scratch import checkpoint_with_metric
from navflow.vocabulary import DEFAULT_MIN_COUNT

_PAIR_KEY = ("lang", "prev", "curr")


def forecast_pair_traffic(
    releases: DataFrame, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Forecast the latest count of every pair in the second-latest release.

    The model is a linear regression on log counts, fitted on all earlier consecutive months.
    It mostly learns how fast a spike reverts to the pair's baseline. A pair that is missing from
    a release had at most ``min_count`` requests, so its count is imputed as ``min_count``.

    Returns:
        The pair key, ``n_before``, ``n_actual`` (null if missing) and ``forecast``.
    """
    is_training = col("base_age") > 1
    examples, n_training = checkpoint_with_metric(
        _build_monthly_examples(releases, min_count), count_if(is_training)
    )

    level = _log_count_ratio(col("n_before"), min_count)
    baseline = col("usual_level")
    has_history = col("has_history").cast("int")
    predicted_level = level
    if n_training:
        features = [
            level,
            is_source("prev"),
            has_history,
            has_history * level,
            baseline,
            least(level, baseline),
            col("presence"),
        ]
        estimator = LinearRegression(solver="normal", regParam=1e-4)
        label = _log_count_ratio(col("n_actual"), min_count)
        predicted_level = fit_linear(
            estimator, examples.filter(is_training), features, label
        )

    forecast = (min_count * exp(greatest(predicted_level, lit(0.0)))).alias("forecast")
    return examples.filter(~is_training).select(
        *_PAIR_KEY, "n_before", "n_actual", forecast
    )


def _build_monthly_examples(releases: DataFrame, min_count: int) -> DataFrame:
    """Build one row per observed pair and base month, with its next count and history features."""
    pair_window = Window.partitionBy(*_PAIR_KEY).orderBy("n_earlier")
    history_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    n = col("n_before")
    n_months = greatest("n_earlier", lit(1))
    is_in_next_release = lead("n_earlier").over(pair_window) == col("n_earlier") + 1
    return (
        arrivals(releases)
        .join(release_calendar(releases), [*RELEASE_KEY])
        .groupBy(*_PAIR_KEY, "n_earlier", col("age").alias("base_age"))
        .agg(F.sum("n").alias("n_before"))
        .withColumns(
            {
                "n_actual": when(is_in_next_release, lead(n).over(pair_window)),
                "has_history": col("n_earlier") > 0,
                "usual_level": nvl(
                    F.sum(_log_count_ratio(n, min_count)).over(history_window), lit(0)
                )
                / n_months,
                "presence": count(n).over(history_window) / n_months,
            }
        )
        .filter(col("base_age") > 0)
    )


def _log_count_ratio(n: Column, min_count: int) -> Column:
    """Return ``ln(n / min_count)``, or 0 if ``n`` is null or below ``min_count``."""
    return ln(greatest(n, lit(min_count)) / min_count)
