"""Tests for the transition rules in both the optimized and the staged pipeline."""

import pytest

from navflow.audits.lookups import lookup_link, lookup_redirect, lookup_transitions
from navflow.audits.losses import stage_totals
from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import filter_pageviews, page_views
from navflow.operators.pairs import count_pairs
from navflow.plans.stages import build_stages
from navflow.plans.transitions import (
    build_transitions,
    decoded_transitions,
    to_transitions,
)
from navflow.sources.scratch import checkpoint
from navflow.vocabulary import Site
from tests.support import (
    SEARCH_REFERER_CLASS,
    make_request,
    requests,
    rows,
    site,
    union_tables,
    url,
)

PAGES = ["Ash", "Birch", "Cedar", '"Q"_5', "X", "Café", "Talk:Ash"]
REDIRECTS = {
    "Ash_tree": "Ash",
    "Betula": "Birch",
    "Betulas": "Betula",
    "Ash_talk": "Talk:Ash",
}
LINKS = [
    ("Ash", "Cedar"),
    ("Birch", "Ash_tree"),
    ("Cedar", "Birch"),
    ("Cedar", "Betula"),
]

INTERNAL_URL_TEMPLATE = "https://{lang}.encyclopedia.example"

# Case name -> (referrer, referrer class, requests per title, expected (prev, curr, type, n) or None).
CASES = {
    "dash": (
        "-",
        SEARCH_REFERER_CLASS,
        {"Ash": 11},
        ("other-empty", "Ash", "external", 11),
    ),
    "no-url": (
        "not a url",
        "external",
        {"Ash": 11},
        ("other-empty", "Ash", "external", 11),
    ),
    "app": (
        "app://a.example",
        "external",
        {"Ash": 11},
        ("other-empty", "Ash", "external", 11),
    ),
    "search": (
        "http://s.example/?a b",
        SEARCH_REFERER_CLASS,
        {"X": 11},
        ("other-search", "X", "external", 11),
    ),
    "blog": (
        "http://b.example",
        "external",
        {"X": 11},
        ("other-external", "X", "external", 11),
    ),
    "no-class": (
        "http://b.example/",
        None,
        {"Ash": 11},
        ("other-other", "Ash", "external", 11),
    ),
    "mobile-host-beats-class": (
        "https://{lang}.m.encyclopedia.example/wiki/Ash?a=b#c",
        "external",
        {"Cedar": 11},
        ("Ash", "Cedar", "link", 11),
    ),
    "host-case-matters": (
        "https://{lang}.Encyclopedia.example/wiki/Ash",
        "internal",
        {"Cedar": 11},
        ("other-internal", "Cedar", "external", 11),
    ),
    "other-edition": (
        url("Ash"),
        "internal",
        {"X": 11},
        ("other-internal", "X", "external", 11),
    ),
    "raw-quotes": (
        INTERNAL_URL_TEMPLATE + '/wiki/"Q"_5',
        "internal",
        {"Ash": 11},
        ('"Q"_5', "Ash", "other", 11),
    ),
    "one-letter": (
        INTERNAL_URL_TEMPLATE + "/wiki/X",
        None,
        {"Ash": 11},
        ("other-other", "Ash", "external", 11),
    ),
    "deeper-path": (
        INTERNAL_URL_TEMPLATE + "/x/wiki/Ash",
        "internal",
        {"Cedar": 11},
        ("Ash", "Cedar", "link", 11),
    ),
    "not-decoded": (
        INTERNAL_URL_TEMPLATE + "/wiki/Caf%C3%A9",
        "internal",
        {"Ash": 11},
        None,
    ),
    "from-talk-page": (
        INTERNAL_URL_TEMPLATE + "/wiki/Talk:Ash",
        "internal",
        {"Birch": 11},
        None,
    ),
    "unknown-titles": (None, None, {"No_such_page": 11, None: 11, "ash": 11}, None),
    "from-redirect": (
        INTERNAL_URL_TEMPLATE + "/wiki/Ash_tree",
        "internal",
        {"Birch": 11},
        None,
    ),
    "double-redirect": (None, None, {"Betulas": 11}, None),
    "redirect-leaves-articles": (None, None, {"Ash_talk": 11}, None),
    "at-threshold": (
        INTERNAL_URL_TEMPLATE + "/wiki/Ash",
        "internal",
        {"Cedar": 10},
        None,
    ),
    "over-threshold": (
        INTERNAL_URL_TEMPLATE + "/wiki/Ash",
        "internal",
        {"Cedar": 11},
        ("Ash", "Cedar", "link", 11),
    ),
    "merged-first": (
        None,
        None,
        {"Ash": 6, "Ash_tree": 5},
        ("other-empty", "Ash", "external", 11),
    ),
    "link-via-redirect": (
        INTERNAL_URL_TEMPLATE + "/wiki/Birch",
        None,
        {"Ash": 11},
        ("Birch", "Ash", "link", 11),
    ),
    "against-a-link": (
        INTERNAL_URL_TEMPLATE + "/wiki/Cedar",
        None,
        {"Ash": 11},
        ("Cedar", "Ash", "other", 11),
    ),
    "loop-via-redirect": (
        INTERNAL_URL_TEMPLATE + "/wiki/Ash",
        "internal",
        {"Ash_tree": 11},
        None,
    ),
    "label": (
        INTERNAL_URL_TEMPLATE + "/wiki/other-empty",
        None,
        {"X": 11},
        ("other-empty", "X", "external", 11),
    ),
    "linked-twice": (
        INTERNAL_URL_TEMPLATE + "/wiki/Cedar",
        None,
        {"Birch": 11},
        ("Cedar", "Birch", "link", 11),
    ),
}


@pytest.fixture(scope="module")
def case_results(make_inputs):
    """Run all cases in a single job by giving each its own language edition."""
    editions = []
    for i, (lang, (referer_template, referer_class, title_counts, _)) in enumerate(
        CASES.items()
    ):
        referer = referer_template and referer_template.format(lang=lang)
        request_log = [
            view
            for title, n in title_counts.items()
            for view in requests(n, title, referer, lang, referer_class=referer_class)
        ]
        editions.append(
            {
                **site(PAGES, REDIRECTS, LINKS, lang, 100 * i + 1),
                "webrequest": request_log,
            }
        )
    inputs = make_inputs(**union_tables(*editions))
    views = page_views(inputs.requests)
    snapshot = Snapshot.from_dumps(inputs.dumps)
    return {
        "fast": rows(to_transitions(count_pairs(views), snapshot)),
        "staged": rows(build_stages(views, snapshot).result),
    }


@pytest.mark.parametrize("form", ["fast", "staged"])
@pytest.mark.parametrize("case", CASES)
def test_transition_rule(case_results, form, case):
    expected = CASES[case][-1]
    actual = [row[1:] for row in case_results[form] if row[0] == case]
    assert actual == ([expected] if expected else [])


def test_date_range_is_inclusive_and_uses_partition_date(make_inputs):
    days = ["2016-12-30", "2016-12-31", "2017-01-01", "2017-01-02"]
    request_log = [make_request("Ash", ts="2016-12-29", filed=day) for day in days]
    inputs = make_inputs(
        **site(["Ash"]),
        webrequest=[*request_log, make_request("Ash", lang="ar", ts=days[1])]
    )
    snapshot = Snapshot.from_dumps(inputs.dumps)
    result = build_transitions(
        inputs.requests, snapshot, "en", days[1], days[2], min_count=0
    )
    assert rows(result) == [("other-empty", "Ash", "external", 2)]


def test_pageview_filter_rejects_mismatched_and_null_values(make_inputs):
    invalid_overrides = [
        {"webrequest_source": "upload"},
        {"webrequest_source": None},
        {"normalized_host": {"project_class": "dictionary", "project": "en"}},
        {"normalized_host": {"project_class": None, "project": "en"}},
        {"normalized_host": {"project_class": "encyclopedia", "project": None}},
        {"is_pageview": False},
        {"is_pageview": None},
        {"agent_type": "User"},
        {"agent_type": None},
    ]
    valid_request = make_request("Ash")
    inputs = make_inputs(
        webrequest=[
            valid_request,
            *[make_request("Ash", **fields) for fields in invalid_overrides],
        ]
    )
    assert rows(filter_pageviews(inputs.requests).select("request_id")) == [
        (valid_request["request_id"],)
    ]


def test_custom_site_uses_configured_hosts_and_paths(make_inputs):
    host = {"project_class": "atlas", "project": "en"}
    request_log = [
        make_request(
            "Cedar", "https://en.m.atlas.example/page/Ash", normalized_host=host
        )
    ]
    inputs = make_inputs(
        **site(PAGES, links=LINKS[:1]), webrequest=[*request_log, make_request("Ash")]
    )
    atlas = Site("atlas", "atlas.example", "/page/")
    snapshot = Snapshot.from_dumps(inputs.dumps)
    day = "2017-01-10"
    result = build_transitions(
        inputs.requests, snapshot, "en", day, day, min_count=0, site=atlas
    )
    assert rows(result) == [("Ash", "Cedar", "link", 1)]


def test_lookups_trace_redirect_through_stages(make_inputs):
    ash_id, birch_id, ash_tree_id = 1, 2, 8
    request_log = (
        requests(334, "Ash")
        + requests(32, "Ash_tree")
        + [make_request("Ash_tree", url("Birch"))]
    )
    inputs = make_inputs(**site(PAGES, REDIRECTS, LINKS), webrequest=request_log)
    snapshot = Snapshot.from_dumps(inputs.dumps)
    stages = build_stages(
        page_views(inputs.requests), snapshot, min_count=0, keep=checkpoint
    )

    assert rows(lookup_redirect(snapshot.redirects, ["Ash_tree", "Ash"])) == [
        ("en", "Ash_tree", ash_tree_id, ash_id, 0, "Ash", False)
    ]
    direct_links = lookup_link(
        inputs.pagelinks, inputs.pages, [("Birch", "Ash"), ("Birch", "Ash_tree")]
    )
    assert rows(direct_links.select("to_title", "n_links")) == [
        ("Ash", 0),
        ("Ash_tree", 1),
    ]
    assert rows(lookup_transitions(stages.id_pairs, -1, ash_id)) == [
        ("en", -1, ash_id, 334)
    ]
    assert rows(lookup_transitions(stages.resolved, curr=ash_tree_id)) == []
    assert rows(lookup_transitions(stages.frequent, -1, ash_id)) == [
        ("en", -1, ash_id, 366)
    ]
    assert rows(lookup_transitions(stages.typed, birch_id)) == [
        ("en", birch_id, ash_id, 1, "link")
    ]
    assert rows(lookup_transitions(stages.result, "Birch")) == [
        ("en", "Birch", "Ash", "link", 1)
    ]


def test_encoded_and_unencoded_titles_are_aggregated_before_threshold(make_inputs):
    title_counts = {
        "Café": 4,
        "Caf%C3%A9": 4,
        "Caf%c3%a9": 3,
        "Caf%E9": 20,
        "Caf%25C3%25A9": 20,
    }
    request_log = [
        view
        for title, n in title_counts.items()
        for view in requests(n, "Ash", url(title))
    ]
    inputs = make_inputs(**site(PAGES), webrequest=request_log)
    result = decoded_transitions(
        page_views(inputs.requests), Snapshot.from_dumps(inputs.dumps)
    )
    assert rows(result) == [("en", "Café", "Ash", "other", 11, 7)]
