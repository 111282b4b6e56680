"""Consolidate archived releases and legacy text tables into a validated, deduplicated history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    regexp_extract,
    when,
)

from navflow.functions import tsv
from navflow.functions.aggregates import total
from navflow.functions.labels import is_source
from navflow.operators.flows import RELEASE_KEY
from navflow.schemas import IntegrityError
from navflow.sources.scratch import temporary
from navflow.sources.text_tables import check_lines
from navflow.sources.warehouse import TABLE_NAME, Warehouse
from navflow.vocabulary import DEFAULT_MIN_COUNT, EXTERNAL, LINK, OTHER

HISTORY_TABLE = "release_history"
QUARANTINE_TABLE = "release_history_quarantine"

_PAIR_KEY = (*RELEASE_KEY, "prev", "curr")

# Captures the year, month and edition from the name of a release's text table.
_RELEASE_NAME_PATTERN = r"(?s)\A([0-9]{4})_([0-9]{2})_(.+)\z"


def consolidate_archive(
    releases: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Overwrite ``release_history`` with the valid pairs from both inputs.

    Valid rows with the same pair and values are duplicates, so they are counted, never summed.
    All other rows go to ``release_history_quarantine`` with their ``origin``, line position and
    raw text (for text input), and the first applicable ``reason``:

    * ``field_count``, ``header`` or ``bad_count``: the line is malformed.
    * ``misnamed``: the source table name does not follow the ``2016_04_en`` format.
    * ``missing_title``, ``self_loop``, ``low_count`` or ``wrong_type``: the row is invalid. Other
      rows for the same pair are unaffected.
    * ``disagreement``: the pair's valid rows conflict on type or count, so all are quarantined.

    Returns:
        The stored history table, with the archive columns and ``n_copies``.

    Raises:
        IntegrityError: If the two tables do not account for every input row. Neither is replaced.
    """
    n_read = releases.count() + lines.count()
    combined = (
        releases.select(lit("past_releases").alias("origin"), *RELEASE_KEY, *tsv.FIELDS)
        .unionByName(_lines_to_releases(lines), allowMissingColumns=True)
        .withColumn("reason", coalesce("reason", _quarantine_reason(min_count)))
    )
    valid_rows = combined.filter(col("reason").isNull())
    with temporary(
        _aggregate_duplicates(valid_rows)
    ) as pairs, warehouse.transaction() as txn:
        conflicts = valid_rows.join(pairs.filter(~col("agree")), [*_PAIR_KEY], "semi")
        rejected = combined.filter(col("reason").isNotNull()).unionByName(
            conflicts.withColumn("reason", lit("disagreement"))
        )
        quarantine = txn.write_table(QUARANTINE_TABLE, rejected)
        history = txn.write_table(HISTORY_TABLE, pairs.filter("agree").drop("agree"))
        reconcile_row_counts(n_read, history, quarantine)
    return history


def reconcile_row_counts(
    n_read: int, history: DataFrame, quarantine: DataFrame
) -> None:
    """Raise :class:`IntegrityError` unless ``n_copies`` and quarantined rows sum to ``n_read``."""
    n_accepted = history.agg(total("n_copies")).first()[0]
    n_quarantined = quarantine.count()
    if n_accepted + n_quarantined != n_read:
        raise IntegrityError(
            f"{n_read} rows were read, but {n_accepted} were kept and {n_quarantined} quarantined"
        )


def _lines_to_releases(lines: DataFrame) -> DataFrame:
    """Parse text lines into the archive columns, setting ``reason`` on invalid lines."""
    has_valid_name = col(TABLE_NAME).rlike(_RELEASE_NAME_PATTERN)
    is_parsed = col("status") == "ok"
    year, month, lang = (
        regexp_extract(TABLE_NAME, _RELEASE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        check_lines(lines.select(TABLE_NAME, "file_name", "line_no", "line"))
        .withColumn("fields", when(is_parsed, tsv.split_line(col("line"))))
        .withColumns(
            {
                "origin": lit("release_lines"),
                "release_month": when(has_valid_name, concat_ws("-", year, month)),
                "lang": when(has_valid_name, lang),
                **tsv.parse_typed_fields(col("fields"), "", tsv.NULL_MARKER),
                "reason": when(~is_parsed, col("status")).when(
                    ~has_valid_name, "misnamed"
                ),
            }
        )
        .drop("fields", "status")
    )


def _quarantine_reason(min_count: int) -> Column:
    """Return the first failed check's name, or null for a valid row. Null values fail a check."""
    link_type = col("type")
    checks = {
        "missing_title": (col("prev") != "") & (col("curr") != ""),
        "self_loop": col("prev") != col("curr"),
        "low_count": col("n") > min_count,
        "wrong_type": when(is_source("prev"), link_type == EXTERNAL).otherwise(
            link_type.isin(LINK, OTHER)
        ),
    }
    return coalesce(
        *[when(~check.eqNullSafe(True), reason) for reason, check in checks.items()]
    )


def _aggregate_duplicates(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate pairs, adding a row count (``n_copies``) and a consistency flag (``agree``)."""
    # A valid row's type can be derived from ``prev`` and this flag. Unlike a string, a boolean
    # supports hash aggregation, which avoids a sort.
    is_link = col("type") == LINK
    link_type = (
        when(is_source("prev"), EXTERNAL).when(F.min(is_link), LINK).otherwise(OTHER)
    )
    return valid_rows.groupBy(*_PAIR_KEY).agg(
        link_type.alias("type"),
        F.min("n").alias("n"),
        count("*").alias("n_copies"),
        ((F.min(is_link) == F.max(is_link)) & (F.min("n") == F.max("n"))).alias(
            "agree"
        ),
    )
