"""Predict which links readers follow, including for articles without click history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, exp, lit, log1p, stack, when

from navflow.functions.aggregates import sum_if
from navflow.functions.labels import is_source
from navflow.models.linear import fit_linear
from navflow.operators.flows import filter_positive_counts, with_release_age
from navflow.operators.pages import Snapshot
from navflow.sources.scratch import checkpoint, checkpoint_with_metric

# Links from every fifth source page are held out of training for model evaluation.
HOLD_OUT_EVERY = 5

_ARTICLE_FEATURES = ("links_out", "links_in", "arrivals", "latest_arrivals")


def predict_link_use(releases: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Score every link between two articles with its probability of being ``used``.

    A link is used if its pair appears in its edition's latest release. The model is a logistic
    regression on both articles' link counts and external traffic. No feature uses an article's
    outbound clicks, so those of ``held_out`` articles cannot leak into any score.
    """
    archive = filter_positive_counts(with_release_age(releases))
    clicked_pairs = (
        archive.filter(col("age") == 0).select("lang", "prev", "curr").distinct()
    )
    links = checkpoint(
        snapshot.article_links(with_titles=True)
        .join(
            clicked_pairs.withColumn("used", lit(True)),
            ["lang", "prev", "curr"],
            "left",
        )
        .fillna(False, ["used"])
        .withColumn("held_out", col("from_id") % HOLD_OUT_EVERY == 0)
    )
    features = checkpoint(_build_article_features(links, archive))
    examples = links.drop("prev", "curr")
    for side in ("from", "to"):
        side_features = features.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("id", *_ARTICLE_FEATURES)}
        )
        examples = examples.join(side_features, ["lang", f"{side}_id"])
    positive_rate_expr = avg(when(~col("held_out"), col("used").cast("double")))
    examples, positive_rate = checkpoint_with_metric(examples, positive_rate_expr)

    # Fall back to a constant score if the training set is empty or has only one class.
    score = (
        lit(positive_rate or 0.0)
        if positive_rate in (None, 0.0, 1.0)
        else _fit_link_probability(examples)
    )
    return examples.select(
        "lang", "from_id", "to_id", "used", "held_out", score.alias("score")
    )


def _build_article_features(links: DataFrame, archive: DataFrame) -> DataFrame:
    endpoints = stack(lit(2), "from_id", "prev", lit(True), "to_id", "curr", lit(False))
    external_traffic = (
        archive.filter(is_source("prev"))
        .groupBy("lang", col("curr").alias("title"))
        .agg(
            F.sum("n").alias("arrivals"),
            sum_if(col("age") == 0).alias("latest_arrivals"),
        )
    )
    return (
        links.select("lang", endpoints.alias("id", "title", "out"))
        .groupBy("lang", "id", "title")
        .agg(
            count_if("out").alias("links_out"), count_if(~col("out")).alias("links_in")
        )
        .join(external_traffic, ["lang", "title"], "left")
        .fillna(0, list(_ARTICLE_FEATURES))
        .select("lang", "id", *[log1p(name).alias(name) for name in _ARTICLE_FEATURES])
    )


def _fit_link_probability(examples: DataFrame) -> Column:
    features = [
        col(f"{side}_{name}") for side in ("from", "to") for name in _ARTICLE_FEATURES
    ]
    estimator = LogisticRegression(maxIter=25, tol=1e-4, regParam=1e-3)
    log_odds = fit_linear(
        estimator, examples.filter(~col("held_out")), features, col("used")
    )
    return 1 / (1 + exp(-log_odds))
