"""Exact deduplication with a three-stage salted aggregation to avoid skew from large groups.

1. Each task pre-aggregates the duplicates in its own partition.
2. Partial results are merged across the few partitions that share a salt.
3. The top row from each salted group goes into a global aggregation.

Every stage groups by the full text as well as its digest, so a hash collision cannot merge two
different texts. Only built-in Spark operators are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from navflow.llm.columns import ascii_lower, row_key, take_rows
from navflow.sources.scratch import materialize

# Maximum number of input partitions per salted group, regardless of corpus size.
PARTITIONS_PER_SALT = 4


def find_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Null text is treated as empty, and null IDs sort lowest. If several rows tie on the ID, exactly
    one is kept. Other columns are ignored, and empty input returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns. Text can be any length.
        ignore_case: Whether to ignore ASCII case. Non-ASCII letters are never case-folded.

    Returns:
        One row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
        ``text_sha256`` (the digest of the normalized text) and ``row_key``.
    """
    text = coalesce(col("text"), lit(""))
    normalized = docs.select(
        row_key(), (ascii_lower(text) if ignore_case else text).alias("content")
    )
    salt = floor(spark_partition_id() / PARTITIONS_PER_SALT)
    # Spark's partial aggregation before the shuffle provides stage 1.
    salted = (
        normalized.withColumns({"text_sha256": digest(col("content")), "salt": salt})
        .groupBy("text_sha256", "salt", "content")
        .agg(sort_array(collect_list("row_key"), asc=False).alias("members"))
        .withColumn("salt_winner", struct(col("members")[0].alias("row_key"), "salt"))
    )
    group_summaries = (
        salted.groupBy("text_sha256", "content")
        .agg(
            collect_list("salt_winner").alias("salt_winners"),
            F.sum(size("members")).alias("group_size"),
        )
        .withColumn("winner", array_max("salt_winners"))
        .select(
            "text_sha256",
            "group_size",
            "winner",
            explode("salt_winners").alias("salt_winner"),
        )
    )
    return (
        salted.select("text_sha256", "salt_winner", "members")
        .join(group_summaries, ["text_sha256", "salt_winner"])
        .select("*", posexplode_outer("members").alias("place", "row_key"))
        .select(
            "row_key.doc_id",
            col("winner.row_key.doc_id").alias("keep_id"),
            "group_size",
            ((col("salt_winner") == col("winner")) & (col("place") == 0)).alias("kept"),
            "text_sha256",
            "row_key",
        )
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    kept_rows = find_exact_duplicates(docs, ignore_case).filter("kept")
    return take_rows(
        docs,
        row_key(),
        materialize(kept_rows.select("row_key", lit(1).alias("copies"))),
    )


def digest(content: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)
