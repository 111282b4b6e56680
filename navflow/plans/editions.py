"""Combine dumps from editions that assign page ids independently.

Each edition is allocated an id range, so a global id is the edition's offset plus the local id.
Ids can therefore be remapped as the dumps are read, without joining the links to an id map.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from navflow.arguments import ArgumentError
from navflow.schemas import PAGE_DUMP, PAGELINKS_DUMP, REDIRECT_DUMP, IntegrityError
from navflow.sources.inputs import Dumps
from navflow.sources.small_tables import MAX_BROADCAST_ROWS, create_small_dataframe
from navflow.sources.warehouse import Warehouse

# For example, page 17 of the second edition gets the global id 2000000000017.
IDS_PER_EDITION = 10**12

ID_MAP_TABLE = "page_id_map"

_DUMP_SCHEMAS = {
    "page_raw": PAGE_DUMP,
    "redirect_raw": REDIRECT_DUMP,
    "pagelinks_raw": PAGELINKS_DUMP,
}


def combine_edition_dumps(
    edition_dumps: Sequence[Dumps], warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``page_raw``, ``redirect_raw`` and ``pagelinks_raw`` with all editions' rows.

    Only the ids change. Duplicate rows are preserved, as are redirects and links with no source
    page. ``page_id_map`` maps each ``lang`` and ``local_id`` to its ``global_id``. Editions are
    numbered in language code order, so ids are stable as long as the set of editions is unchanged.

    Args:
        edition_dumps: Dumps that each contain one or more editions, identified by ``lang``.
        warehouse: Destination for the four tables.

    Returns:
        The id map enriched with the stored data for each id; see :func:`enrich_id_map`.

    Raises:
        IntegrityError: If a row has no edition or an out-of-range id, or if a stored id collides
            across editions. In that case no table is replaced.
    """
    if not edition_dumps:
        raise ArgumentError("need the dumps of at least one edition")
    source = reduce(Dumps.union, edition_dumps)
    offsets = _edition_id_offsets(source)

    def remap_and_write(table: str, dump: DataFrame) -> DataFrame:
        id_col, *other_cols = _DUMP_SCHEMAS[table].fieldNames()
        global_id = (col("block_start") + col(id_col)).alias(id_col)
        return txn.write_table(
            table, dump.join(offsets, "lang").select(global_id, *other_cols)
        )

    local_id = (col("id") % IDS_PER_EDITION).alias("local_id")
    with warehouse.transaction() as txn:
        stored = Dumps(
            *map(
                remap_and_write,
                _DUMP_SCHEMAS,
                (source.pages, source.redirects, source.pagelinks),
            )
        )
        id_map = txn.write_table(
            ID_MAP_TABLE,
            stored.ids()
            .distinct()
            .select("lang", local_id, col("id").alias("global_id")),
        )
        check_no_id_collisions(id_map)
    return enrich_id_map(id_map, stored)


def check_no_id_collisions(id_map: DataFrame) -> None:
    """Raise :class:`IntegrityError` if a ``global_id`` occurs with more than one ``lang``."""
    collision = (
        id_map.groupBy("global_id")
        .agg(F.min("lang").alias("one"), F.max("lang").alias("another"))
        .filter(col("one") != col("another"))
        .first()
    )
    if collision:
        raise IntegrityError(
            f"the id {collision.global_id} belongs to both {collision.one!r} and {collision.another!r}"
        )


def enrich_id_map(id_map: DataFrame, dumps: Dumps) -> DataFrame:
    """Add page attributes, redirect target (``rd_title``) and outgoing link count (``n_links``)."""
    pages = dumps.pages.select(
        col("page_id").alias("global_id"), "page_namespace", "page_title"
    )
    redirects = dumps.redirects.select(col("rd_from").alias("global_id"), "rd_title")
    link_counts = dumps.pagelinks.groupBy(col("pl_from").alias("global_id")).agg(
        count("*").alias("n_links")
    )
    return (
        id_map.join(pages, "global_id", "left")
        .join(redirects, "global_id", "left")
        .join(link_counts, "global_id", "left")
        .select(*id_map.columns, "page_namespace", "page_title", "rd_title", "n_links")
        .fillna(0, ["n_links"])
    )


def _edition_id_offsets(dumps: Dumps) -> DataFrame:
    """Validate ids and return a broadcast lookup from ``lang`` to id offset (``block_start``)."""
    is_valid = col("id").between(0, IDS_PER_EDITION - 1) & col("lang").isNotNull()
    editions = (
        dumps.ids()
        .groupBy("lang")
        .agg(count("*") - count_if(is_valid))
        .take(MAX_BROADCAST_ROWS + 1)
    )
    if len(editions) > MAX_BROADCAST_ROWS:
        raise IntegrityError(f"the dumps name more than {MAX_BROADCAST_ROWS} editions")
    for lang, n_invalid in editions:
        if n_invalid:
            raise IntegrityError(
                f"every row needs an edition and an id from 0 to {IDS_PER_EDITION - 1}, "
                f"which {n_invalid} rows of {lang!r} lack"
            )
    offsets = [
        (lang, i * IDS_PER_EDITION) for i, (lang, _) in enumerate(sorted(editions), 1)
    ]
    spark = dumps.pages.sparkSession
    return broadcast(
        create_small_dataframe(spark, offsets, "lang string, block_start bigint")
    )
