"""Tests for archive consolidation. The invalid rows and lines are synthetic."""

import pytest

from navflow.plans.archive import (
    QUARANTINE_TABLE,
    reconcile_row_counts,
    consolidate_archive,
)
from navflow.schemas import IntegrityError
from tests.support import make_link_rows, rows

ARCHIVE_ROWS = [
    ("Ash", "Birch", "link", 20, None),
    ("Ash", "Birch", "link", 10, "low_count"),
    ("Ash", "Birch", "link", None, "low_count"),
    ("Ash", "Birch", "external", 20, "wrong_type"),
    ("Ash", "Birch", None, 20, "wrong_type"),
    ("Ash ", "Birch", "other", 2**40, None),
    ("other-search", "Ash", "external", 11, None),
    ("other-search", "Ash", "link", 11, "wrong_type"),
    ("Ash", "Ash", "link", 20, "self_loop"),
    ("", "Ash", "link", 20, "missing_title"),
    ("Ash", None, "link", 20, "missing_title"),
    ("Birch", "Cedar", "link", 30, "disagreement"),
    ("Cedar", "Ash", "link", 30, "disagreement"),
    ("Cedar", "Ash", "other", 30, "disagreement"),
]

LINES = [
    ("2016_04_en", "Ash\tBirch\tlink\t020", None),
    ("2016_04_zh_yue", "Ash\tBirch\tother\t12", None),
    ("2016_04_en", "Birch\tCedar\tlink\t31", "disagreement"),
    ("2016_04_en", "\\N\tCedar\tlink\t31", "missing_title"),
    ("2016_04_en", "prev\tcurr\ttype\tn", "header"),
    ("2016_04_en", "Ash\tBirch\tlink\t20\t", "field_count"),
    ("2016_04_en", "Ash\tBirch\tlink\t 21", "bad_count"),
    ("2016_04_", "Ash\tBirch\tlink\t20", "misnamed"),
    ("2016_4_en", "Ash\tBirch\tlink\t20", "misnamed"),
]


def test_every_row_is_kept_or_quarantined_with_its_reason(
    make_inputs, warehouse, as_if_large
):
    inputs = make_inputs(
        past_releases=[("2016-04", "en", *row[:4]) for row in ARCHIVE_ROWS],
        release_lines=[
            (table, "part-0", i, line) for i, (table, line, _) in enumerate(LINES)
        ],
    )
    history_df = consolidate_archive(inputs.releases, inputs.release_lines, warehouse)
    assert rows(history_df) == [
        ("2016-04", "en", "Ash", "Birch", "link", 20, 2),
        ("2016-04", "en", "Ash ", "Birch", "other", 2**40, 1),
        ("2016-04", "en", "other-search", "Ash", "external", 11, 1),
        ("2016-04", "zh_yue", "Ash", "Birch", "other", 12, 1),
    ]
    quarantine_df = warehouse.spark.table(QUARANTINE_TABLE)
    invalid_rows_df = quarantine_df.filter("origin = 'past_releases'")
    assert set(rows(invalid_rows_df.select("prev", "curr", "type", "n", "reason"))) == {
        row for row in ARCHIVE_ROWS if row[-1]
    }
    invalid_lines_df = quarantine_df.filter("origin = 'release_lines'")
    assert rows(invalid_lines_df.select("line_no", "table_name", "line", "reason")) == [
        (i, *line) for i, line in enumerate(LINES) if line[-1]
    ]
    with pytest.raises(
        IntegrityError, match="23 rows were read, but 5 were kept and 7 "
    ):
        reconcile_row_counts(
            len(ARCHIVE_ROWS) + len(LINES), history_df, invalid_lines_df
        )


def test_rerun_overwrites_history_and_quarantine(make_inputs, warehouse):
    for edges in ([("Ash", "Birch", 20), ("Ash", "Ash", 20)], [("Birch", "Ash", 30)]):
        inputs = make_inputs(past_releases=make_link_rows(edges))
        history_df = consolidate_archive(
            inputs.releases, inputs.release_lines, warehouse
        )
    assert rows(history_df) == [("2016-08", "en", "Birch", "Ash", "link", 30, 1)]
    assert warehouse.spark.table(QUARANTINE_TABLE).isEmpty()
