"""Load the raw dumps into the per-edition tables that the main job reads."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, create_map, lit
from pyspark.sql.types import StructField, StructType

from navflow.arguments import ArgumentError
from navflow.functions.aggregates import total
from navflow.operators.pages import LINK_KEY, TITLE_KEY, Snapshot, SnapshotIndex
from navflow.schemas import PAGE
from navflow.session import shuffle_partitions
from navflow.sources.buckets import BucketSpec
from navflow.sources.commit_log import retried
from navflow.sources.inputs import Dumps
from navflow.sources.small_tables import create_small_dataframe
from navflow.sources.warehouse import (
    TABLE_NAME,
    WarehouseSnapshot,
    Transaction,
    Warehouse,
    table_name,
)

TABLES = ("page", "redirect", "pagelinks")

_INDEX = ("title-index", "link-index")
_ATTRIBUTES = {"page": "pages", "redirect": "redirects", "pagelinks": "pagelinks"}

# Name of the ``lang`` column in index tables. Spark only recognizes matching bucketing across a
# union of tables after their bucket columns have been renamed.
_EDITION = "edition"


def _edge_schema(kind: str) -> StructType:
    endpoints = ("from", "to")
    return StructType(
        [
            StructField(f"{kind}_{e}_{c.name}", c.dataType)
            for e in endpoints
            for c in PAGE
        ]
    )


_SCHEMAS = {
    "page": PAGE,
    "redirect": _edge_schema("rd"),
    "pagelinks": _edge_schema("pl"),
}
_SOURCE_COLUMNS = {
    "page": "page_id",
    "redirect": "rd_from_page_id",
    "pagelinks": "pl_from_page_id",
}


@retried
def load_snapshots(
    dumps: Dumps,
    warehouse: Warehouse,
    langs: Sequence[str],
    tables: Sequence[str] = TABLES,
    n_buckets: int | None = None,
) -> None:
    """Overwrite ``<lang>_<table>`` for each edition and table, with one write per table type.

    Editions that end up with all three tables also get the bucketed ``<lang>_title_index`` and
    ``<lang>_link_index``, which later runs join without shuffling them. All tables are committed
    atomically, so no run sees new pages with stale links. The writes run concurrently, so the small
    tables use the cores left idle by the pagelinks write. If a concurrent load overwrites one of
    the remaining tables, this load retries, keeping the indexes consistent with all three.

    Args:
        dumps: The raw dumps.
        warehouse: Destination for the tables.
        langs: The editions to load.
        tables: The tables to overwrite for each edition.
        n_buckets: Buckets per index table, which sets its file count and join parallelism. Editions
            processed together need a shuffle unless their bucket counts match, so this defaults to
            the count of the warehouse's other editions, or else the number of shuffle partitions.
    """
    unknown = sorted(set(tables) - set(TABLES))
    if unknown:
        raise ArgumentError(f"unknown snapshot tables {unknown}; choose from {TABLES}")
    snapshot = Snapshot.from_dumps(dumps.only(langs))
    n_buckets = n_buckets or _choose_bucket_count(warehouse.current(), langs)

    with warehouse.transaction() as txn, ThreadPoolExecutor(len(TABLES)) as pool:

        def load_table(table: str) -> None:
            _write(txn, langs, table, getattr(snapshot, _ATTRIBUTES[table]))

        list(pool.map(load_table, dict.fromkeys(tables)))
        complete_langs = [lang for lang in langs if has_snapshot(txn, lang)]
        if complete_langs:
            loaded = _read_tables(txn, complete_langs)

            def write_index(
                table: str, build_df: Callable[[], DataFrame], key: Sequence[str]
            ) -> None:
                _write(
                    txn,
                    complete_langs,
                    table,
                    build_df(),
                    BucketSpec([_EDITION, *key[1:]], n_buckets),
                )

            list(
                pool.map(
                    write_index,
                    _INDEX,
                    (loaded.titles, loaded.links),
                    (TITLE_KEY, LINK_KEY),
                )
            )


@retried
def rebucket_snapshots(warehouse: Warehouse, n_buckets: int) -> list[str]:
    """Rebucket all indexes to ``n_buckets`` in one commit and return the changed table names.

    Use this when the link data has outgrown its buckets, or when editions were loaded with
    different bucket counts. It needs no dumps or joins, only one shuffle per index.
    """
    if n_buckets < 1:
        raise ArgumentError(f"an index needs at least one bucket, not {n_buckets}")
    layouts = _index_layouts(warehouse.current())
    table_names = sorted(
        name for name, layout in layouts.items() if layout.n_buckets != n_buckets
    )
    if table_names:
        with warehouse.transaction() as txn, ThreadPoolExecutor(len(TABLES)) as pool:

            def rebucket_table(name: str) -> None:
                buckets = replace(layouts[name], n_buckets=n_buckets)
                txn.write_table(name, txn.read_table(name), buckets)

            list(pool.map(rebucket_table, table_names))
    return table_names


def has_snapshot(warehouse: Warehouse | WarehouseSnapshot, lang: str) -> bool:
    """Return whether all three tables of an edition have been loaded."""
    return all(warehouse.has_table(table_name(lang, table)) for table in TABLES)


def read_snapshot(warehouse: Warehouse, langs: Sequence[str]) -> Snapshot:
    """Read the snapshots of one or more editions. The result is isolated from later loads."""
    tables = warehouse.current()
    missing = [lang for lang in langs if not has_snapshot(tables, lang)]
    if missing or not langs:
        raise ArgumentError(
            f"no snapshot has been loaded for {missing}; use refresh_etl"
        )
    index_dfs = (
        tables.read_alike(_table_names_by_lang(langs, table).values())
        for table in _INDEX
    )
    index = SnapshotIndex(*(df.withColumnRenamed(_EDITION, "lang") for df in index_dfs))
    return replace(_read_tables(tables, langs), index=index)


def build_load_report(
    dumps: Dumps,
    warehouse: Warehouse,
    langs: Sequence[str],
    tables: Sequence[str] = TABLES,
) -> DataFrame:
    """Count the raw dump rows, stored rows and distinct source pages for each loaded table."""
    raw_dfs = {
        table: getattr(dumps.only(langs), _ATTRIBUTES[table]) for table in tables
    }
    report_parts = []
    for table in tables:
        table_by_lang = _table_names_by_lang(langs, table)
        name_rows = [(name,) for name in table_by_lang.values()]
        report_parts += [
            create_small_dataframe(warehouse.spark, name_rows, f"{TABLE_NAME} string"),
            raw_dfs[table].select(
                _look_up(table_by_lang, "lang").alias(TABLE_NAME), lit(1).alias("raw")
            ),
            warehouse.read_tables(list(table_by_lang.values()), _SCHEMAS[table])
            .groupBy(TABLE_NAME, col(_SOURCE_COLUMNS[table]).alias("source"))
            .agg(count("*").alias("stored")),
        ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_parts
        )
        .groupBy(TABLE_NAME)
        .agg(
            total("raw").alias("raw_rows"),
            total("stored").alias("stored_rows"),
            count("source").alias("n_sources"),
        )
    )


def _index_layouts(tables: WarehouseSnapshot) -> dict[str, BucketSpec]:
    suffixes = tuple(table_name("", table) for table in _INDEX)
    return {
        name: layout
        for name, layout in tables.layouts().items()
        if name.endswith(suffixes)
    }


def _choose_bucket_count(tables: WarehouseSnapshot, langs: Sequence[str]) -> int:
    target_tables = {table_name(lang, table) for lang in langs for table in _INDEX}
    other_counts = (
        b.n_buckets
        for name, b in _index_layouts(tables).items()
        if name not in target_tables
    )
    return max(other_counts, default=shuffle_partitions(tables.spark))


def _write(
    change: Transaction,
    langs: Sequence[str],
    table: str,
    df: DataFrame,
    buckets: BucketSpec | None = None,
) -> None:
    """Write one table per edition. ``lang`` is stored only as part of a bucket key."""
    table_by_lang = _table_names_by_lang(langs, table)
    routed_df = df.withColumn(TABLE_NAME, _look_up(table_by_lang, "lang"))
    output_df = (
        routed_df.withColumnRenamed("lang", _EDITION)
        if buckets
        else routed_df.drop("lang")
    )
    change.write_tables(list(table_by_lang.values()), output_df, buckets=buckets)


def _read_tables(tables: WarehouseSnapshot, langs: Sequence[str]) -> Snapshot:
    def read_table(table: str) -> DataFrame:
        lang_by_table = {
            name: lang for lang, name in _table_names_by_lang(langs, table).items()
        }
        df = tables.read_tables(list(lang_by_table), _SCHEMAS[table])
        return df.withColumn("lang", _look_up(lang_by_table, TABLE_NAME)).drop(
            TABLE_NAME
        )

    return Snapshot(*map(read_table, TABLES))


def _table_names_by_lang(langs: Sequence[str], table: str) -> dict[str, str]:
    return {lang: table_name(lang, table) for lang in langs}


def _look_up(mapping: dict[str, str], column: str) -> Column:
    entries = [lit(text) for entry in mapping.items() for text in entry]
    return create_map(*entries)[col(column)]
