"""Column expressions for text processing and for identifying rows with null or duplicate ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Substituted for null ids when ordering documents by id.
MAX_ID = 2**63 - 1

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using Spark's much faster ``lower`` for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return when(is_ascii, lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def row_key(*extra_cols: str) -> Column:
    """Build a ``row_key`` struct from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    This key is used to join results back to their documents. It is never null, and it
    distinguishes different texts with duplicate or null ids.
    """
    content_hash = xxhash64("text", *extra_cols).alias("content")
    return struct(col("doc_id").cast("long").alias("doc_id"), content_hash).alias(
        "row_key"
    )


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def row_hash(df: DataFrame) -> Column:
    """Hash every column that Spark can hash, for use as a deterministic tiebreaker."""
    return xxhash64(
        *(_quoted_col(name) for name, dtype in df.dtypes if _is_hashable(dtype))
    )


def row_fingerprint(df: DataFrame) -> Column:
    """Hash all columns, including maps, together with a null indicator for each."""
    values = [
        _quoted_col(name) if _is_hashable(dtype) else _quoted_col(name).cast("string")
        for name, dtype in df.dtypes
    ]
    return xxhash64(*values, *(value.isNull() for value in values))


def take_rows(docs: DataFrame, key: Column, selected_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is in ``selected_keys``, each repeated ``copies`` times.

    ``selected_keys`` must be unique on ``row_key``. Documents are deduplicated by key first.
    """
    # Cast to the stored key's exact type so the window and the join share one shuffle.
    join_key = key.cast(selected_keys.schema["row_key"].dataType.simpleString()).alias(
        "row_key"
    )
    keyed_docs = docs.select(join_key, row_hash(docs).alias("tie"), row_struct(docs))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("tie"))
    return (
        keyed_docs.withColumn("place", row_number)
        .filter(col("place") == 1)
        .join(selected_keys, "row_key")
        .select("row", explode(array_repeat(lit(True), col("copies").cast("int"))))
        .select("row.*")
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _is_hashable(dtype: str) -> bool:
    return "map<" not in dtype and "variant" not in dtype
