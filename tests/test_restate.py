"""Tests for restating archived releases with current titles. Pages and counts are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from navflow.operators.pages import Snapshot
from navflow.operators.pairs import merge_pairs
from navflow.plans.restate import restate_releases
from tests.support import make_link_rows, plan_nodes, rows, settings, site

pytestmark = pytest.mark.usefixtures("as_if_large")


def run_restatement(inputs):
    return restate_releases(inputs.releases, Snapshot.from_dumps(inputs.dumps))


def archive_shuffle_sizes(df):
    """Return the partition sizes in bytes for each shuffle of archive rows."""
    stages = [
        node for node, _ in plan_nodes(df) if node.nodeName() == "ShuffleQueryStage"
    ]
    archive_stages = [
        stage for stage in stages if "release_month" in stage.output().toString()
    ]
    return [
        list(stage.mapStats().get().bytesByPartitionId()) for stage in archive_stages
    ]


def test_archive_is_shuffled_only_for_its_three_joins(make_inputs):
    dumps = site(["Ash", "Oak"], links=[("Ash", "Oak")])
    inputs = make_inputs(**dumps, past_releases=make_link_rows([("Ash", "Oak", 11)]))
    assert len(archive_shuffle_sizes(run_restatement(inputs))) == 3


def test_title_with_many_referrers_does_not_skew_partitions(spark, make_inputs):
    titles = [f"Title_{i}" for i in range(2000)]
    archive = make_link_rows([(title, "Oak", 11) for title in titles])
    inputs = make_inputs(**site([*titles, "Oak"]), past_releases=archive)
    with settings(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}):
        result = run_restatement(inputs)
        assert (
            max(max(sizes) / sum(sizes) for sizes in archive_shuffle_sizes(result))
            < 0.4
        )
    assert result.count() == len(titles)


def test_restatement_handles_edge_cases_and_duplicate_ids(make_inputs):
    dumps = site(
        ["Ash", "Oak"],
        {"Ash_tree": "Ash", "Oak_tree": "Oak"},
        [("Ash", "Oak_tree")] * 2,
    )
    dumps["page_raw"] += [(9, 0, False, title, "en") for title in ("Elm", "Fir", "Fir")]
    pairs_to_merge = [("Ash", "Oak", 1)] * 2 + [
        ("Ash_tree", "Oak", 4),
        ("Ash", "Oak_tree", 8),
    ]
    distinct_pairs = [("other-search", "Oak", 3), ("Ash", "Elm", 5), ("Ash", "Fir", 7)]
    invalid_titles = [
        (None, "Oak", 1),
        ("Ash", None, 1),
        ("", "Oak", 1),
        ("Ash", "other-search", 1),
    ]
    excluded_pairs = [("Ash", "Oak", None), ("Ash", "Oak", 0), ("Ash", "Ash_tree", 1)]
    archive = make_link_rows(
        pairs_to_merge + distinct_pairs + invalid_titles + excluded_pairs
    ) + make_link_rows(pairs_to_merge[:2], month=None)
    assert rows(
        run_restatement(make_inputs(**dumps, past_releases=archive)).drop("lang")
    ) == [
        ("2016-08", "Ash", "Elm", "other", 5, 1),
        ("2016-08", "Ash", "Fir", "other", 14, 2),
        ("2016-08", "Ash", "Oak", "link", 14, 4),
        ("2016-08", "other-search", "Oak", "external", 3, 1),
        (None, "Ash", "Oak", "link", 2, 2),
    ]
    assert rows(run_restatement(make_inputs(**dumps))) == []


def test_merge_pairs_result_is_unchanged_by_next_join(spark):
    def make_nullable_column(modulus):
        return nullif(col("id") % modulus, lit(0))

    pairs = (
        spark.range(100)
        .select(
            make_nullable_column(3), make_nullable_column(4), make_nullable_column(2)
        )
        .toDF("prev", "curr", "n")
    )
    expected = merge_pairs(pairs)
    actual = merge_pairs(pairs, next_join=["curr"])
    assert actual.dtypes == expected.dtypes and rows(actual) == rows(expected)
