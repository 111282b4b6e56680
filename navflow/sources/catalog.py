"""Register tables and views in the session catalog for SQL access.

Existing entries are repointed with ALTER, so they stay available during the update. An entry is
dropped and recreated only if its schema, layout or type (table or view) changes.
"""

import threading
import zlib

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table

from navflow.sources import files

# Checking and then updating an entry is not atomic, so guard against races between threads.
LOCK = threading.RLock()


def register_table(
    spark: SparkSession, name: str, folder: str, schema: str, layout: str = ""
) -> None:
    """Create or update the external table ``name`` over the Parquet files in ``folder``."""
    with LOCK:
        entry = _get_persistent_entry(spark, name)
        if entry and entry.description == _layout_comment(schema, layout):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_location(spark, folder)}")
        else:
            _drop(spark, name, entry)
            create_external_table(spark, name, folder, schema, layout)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or update the view ``name`` with the given query."""
    with LOCK:
        entry = _get_persistent_entry(spark, name)
        if entry and entry.tableType == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            _drop(spark, name, entry)
            spark.sql(f"CREATE VIEW {name} AS {query}")


def drop_if_exists(spark: SparkSession, name: str, is_view: bool) -> None:
    """Drop a view or external table if it exists with that type. Data files are preserved."""
    with LOCK:
        entry = _get_persistent_entry(spark, name)
        if entry and entry.tableType == ("VIEW" if is_view else "EXTERNAL"):
            _drop(spark, name, entry)


def create_external_table(
    spark: SparkSession, name: str, folder: str, schema: str, layout: str
) -> None:
    """Create an external table over Parquet files; ``name`` must not already exist."""
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {layout} "
        f"COMMENT '{_layout_comment(schema, layout)}' LOCATION {_location(spark, folder)}"
    )


def _get_persistent_entry(spark: SparkSession, name: str) -> Table | None:
    """Return the persistent catalog entry, after dropping any temporary view that shadows it."""
    entry = spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
    if entry and entry.isTemporary:
        spark.sql(f"DROP VIEW {name}")
        return _get_persistent_entry(spark, name)
    return entry


def _drop(spark: SparkSession, name: str, entry: Table | None) -> None:
    if entry:
        spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}")


def _layout_comment(schema: str, layout: str) -> str:
    return f"navflow table, layout {zlib.crc32(f'{schema} {layout}'.encode()):08x}"


def _location(spark: SparkSession, folder: str) -> str:
    escaped = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"'{escaped}'"
