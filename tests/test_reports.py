"""Tests for audits and reports on small inputs whose results can be verified by hand."""

import itertools

import pytest

from navflow.analytics.articles import traffic_concentration
from navflow.analytics.journeys import two_step_paths
from navflow.analytics.links import link_changes
from navflow.analytics.similarity import related_articles
from navflow.audits.dumps import key_uniqueness
from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import page_views
from tests.support import make_link_rows, requests, rows, site

RESULT_SCHEMA = "lang string, prev string, curr string, type string, n bigint"


def test_traffic_concentration_matches_definition(make_inputs):
    counts_by_lang = {
        "ar": [5, 5, 5, 5],
        "en": [50, 20, 20, 9, 1],
        "fa": [2**61, 2**61, 1],
        "de": [7],
    }
    archive = [
        row
        for lang, counts in counts_by_lang.items()
        for row in make_link_rows(
            [("Hub", f"Title_{i}", n) for i, n in enumerate(counts)], lang=lang
        )
    ]
    actual = traffic_concentration(
        make_inputs(past_releases=archive).releases
    ).collect()
    assert {row.lang: row.titles_for_half for row in actual} == {
        "ar": 2,
        "en": 1,
        "fa": 2,
        "de": 1,
    }
    for row in actual:
        counts = counts_by_lang[row.lang]
        abs_diff_sum = sum(abs(a - b) for a, b in itertools.product(counts, counts))
        assert row.gini == pytest.approx(abs_diff_sum / (2 * len(counts) * sum(counts)))


def test_two_step_path_threshold_is_exact_beyond_float_precision(make_inputs):
    large_n = 2**57
    edges = [
        ("A", "M", 10),
        ("M", "On_it", large_n),
        ("M", "Over", large_n + 1),
        ("M", "A", 2 * large_n),
    ]
    external_rows = [("2016-08", "en", "other-search", "M", "external", large_n - 10)]
    actual = rows(
        two_step_paths(
            make_inputs(past_releases=make_link_rows(edges) + external_rows).releases
        )
    )
    assert [row[1:4] for row in actual] == [("A", "M", "Over")]


def test_related_articles_at_threshold_boundaries(make_inputs):
    referrers = {
        "Base": "abc",
        "Half": "abcdef",
        "Under": "abcuvwx",
        "Two": "pq",
        "Twin": "pq",
    }
    edges = [(prev, title, 11) for title, prevs in referrers.items() for prev in prevs]
    actual = related_articles(
        make_inputs(past_releases=make_link_rows(edges * 2)).releases
    )
    assert rows(actual) == [("en", "Base", "Half", 3, 0.5)]


def test_link_changes_use_latest_release_containing_pair(make_inputs):
    archive = [
        ("2016-08", "en", "Ash", "Oak", "other", 11),
        ("2016-09", "en", "Ash", "Oak", "link", 12),
        ("2016-08", "en", "Ash", "Elm", "other", 13),
        ("2016-08", "en", "Oak", "Elm", "link", 14),
        ("2016-08", "en", "Oak", "Gone", "link", 15),
    ]
    dumps = site(["Ash", "Oak", "Elm"], links=[("Ash", "Oak"), ("Ash", "Elm")])
    inputs = make_inputs(**dumps, past_releases=archive)
    assert rows(link_changes(inputs.releases, Snapshot.from_dumps(inputs.dumps))) == [
        ("en", "Ash", "Elm", "added", "2016-08", 13),
        ("en", "Oak", "Elm", "removed", "2016-08", 14),
    ]
