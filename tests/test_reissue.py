"""Tests for correcting a published month and rolling back the correction."""

import pytest

from navflow.operators.pageviews import page_views
from navflow.operators.repeats import count_pairs_with_dedup
from navflow.plans import reissue
from navflow.plans.publish import build_month
from tests.support import (
    Stopped,
    sum_plan_metric,
    requests,
    rows,
    site,
    union_tables,
    fail_on_nth_call,
    url,
)

LOWERED = requests(11, "Oak", url("Ash"))
WITHDRAWN = requests(6, "Elm", lang="ar")
LOG = LOWERED + LOWERED[:3] + 2 * WITHDRAWN + requests(11, "\\N")
DUMPS = union_tables(site(["Ash", "Oak", "\\N"]), site(["Elm"], lang="ar", first_id=10))
EXPECTED_CHANGES = [
    ("ar", "other-empty", "Elm", "external", 12, None, "withdrawn"),
    ("en", "Ash", "Oak", "other", 14, 11, "lowered"),
    ("en", "other-empty", "\\N", "external", 11, 11, "same"),
]


@pytest.fixture(scope="module")
def inputs(make_inputs):
    return make_inputs(**DUMPS, webrequest=LOG)


def notes(warehouse, table_name):
    return [version.note for version in warehouse.versions(table_name, "text")]


def test_reissue_uses_stored_snapshot(spark, inputs, make_inputs, warehouse):
    build_month(inputs, warehouse, "2017-01", ["ar", "en"])
    log_only_inputs = make_inputs(webrequest=LOG)
    assert (
        rows(reissue.reissue_month(log_only_inputs, warehouse, "2017-01", ["ar", "en"]))
        == EXPECTED_CHANGES
    )
    assert rows(spark.table("2017_01_ar")) == []

    warehouse.roll_back({"2017_01_ar": 1, "2017_01_en": 1}, "text")
    assert rows(spark.table("2017_01_ar")) == [("other-empty", "Elm", "external", 12)]
    assert notes(warehouse, "2017_01_en") == ["", reissue.CORRECTION]


def test_reissue_is_idempotent_across_failures_and_reruns(
    spark, inputs, warehouse, monkeypatch
):
    fail_on_nth_call(monkeypatch, reissue, "write_tsv_tables", call_no=2)
    with pytest.raises(Stopped):
        reissue.reissue_month(inputs, warehouse, "2017-01", ["ar", "en"])
    assert rows(spark.table("2017_01_ar").select("n")) == [(12,)]
    for _ in range(2):
        assert (
            rows(reissue.reissue_month(inputs, warehouse, "2017-01", ["ar", "en"]))
            == EXPECTED_CHANGES
        )
    assert notes(warehouse, "2017_01_ar") == ["", reissue.CORRECTION]


def test_dedup_shuffles_titles_only_for_candidate_duplicates(make_inputs):
    log = requests(5000, "Oak")
    pair_counts = count_pairs_with_dedup(
        page_views(make_inputs(webrequest=log + 2 * log[:50]).requests)
    )
    assert rows(pair_counts) == [("en", "other-empty", "Oak", 5100, 5000)]
    assert sum_plan_metric(pair_counts, "Exchange", "shuffleRecordsWritten") < 250
