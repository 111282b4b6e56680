"""Deduplicated request counts for logs that may contain redelivered lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from navflow.operators.bloom import mark_candidates
from navflow.sources.scratch import materialize_measuring

_PAIR_KEY = ("lang", "prev", "curr")


def count_pairs_with_dedup(views: DataFrame) -> DataFrame:
    """Count views by edition, referer and title, both raw (``n``) and deduplicated (``n_once``).

    Duplicates are rare, so a first pass finds them using only the request ids. The counting pass
    retains the id only for rows that a Bloom filter flags as possible duplicates, so all other
    rows are pre-aggregated before the shuffle as usual. Counts are exact despite false positives.
    """
    id_counts = views.groupBy("request_id").agg(count("*").alias("n_copies"))
    duplicate_ids, n_duplicate_ids = materialize_measuring(
        id_counts.filter(col("n_copies") > 1).select("request_id"), count("*")
    )
    candidate_id = when(col("is_candidate"), col("request_id")).alias("suspect")
    n_requests = when(col("suspect").isNull(), col("n_lines")).otherwise(1)
    return (
        mark_candidates(views, ["request_id"], duplicate_ids, n_duplicate_ids)
        .groupBy(*_PAIR_KEY, candidate_id)
        .agg(count("*").alias("n_lines"))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("n_lines").alias("n"), F.sum(n_requests).alias("n_once"))
    )
