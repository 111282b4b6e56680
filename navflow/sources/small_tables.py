"""Helpers for tables that are small enough to broadcast."""

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from navflow.arguments import ArgumentError
from navflow.sources import files
from navflow.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000

_FEW_FILES = 64


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of job arguments via Arrow, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(rows: DataFrame, item_label: str) -> list[Row]:
    """Collect a small result to the driver, such as the dates a job should process.

    Raises:
        ArgumentError: If there are more than ``MAX_BROADCAST_ROWS`` rows.
    """
    head = rows.head(MAX_BROADCAST_ROWS + 1)
    if len(head) > MAX_BROADCAST_ROWS:
        raise ArgumentError(
            f"one run can take {MAX_BROADCAST_ROWS} {item_label} at most"
        )
    return head


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Evaluate a narrow summary table, such as one row per edition, and prepare it for a join.

    The table is broadcast if it has at most ``max_rows`` rows. Otherwise it is materialized and
    returned without a broadcast hint.
    """
    return _prepare_for_join(df, df.limit(max_rows + 1).toArrow(), max_rows)


def broadcast_unless_empty(df: DataFrame) -> DataFrame | None:
    """Prepare ``df`` like :func:`broadcast_if_small`, or return None if it is empty."""
    head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    return _prepare_for_join(df, head, MAX_BROADCAST_ROWS) if head.num_rows else None


def reads_little(rows: DataFrame) -> bool:
    """Return whether ``rows`` has few input files, together within Spark's broadcast threshold."""
    spark = rows.sparkSession
    threshold_conf = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold_conf).groups()
    threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit)
    paths = rows.inputFiles() if threshold_bytes > 0 else []
    if not 0 < len(paths) <= _FEW_FILES:
        return False
    return sum(files.size(spark, unquote(path)) for path in paths) <= threshold_bytes


def _prepare_for_join(df: DataFrame, head: pa.Table, max_rows: int) -> DataFrame:
    if head.num_rows > max_rows:
        return materialize(df)
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))
