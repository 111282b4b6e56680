"""Tests that simulated reader journeys (random walks) match the expected transition probabilities."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

from navflow.graph import walks
from navflow.graph.walks import simulate_reader_journeys
from navflow.operators.skew import ROWS_PER_SHARD_SETTING
from navflow.sources.inputs import Inputs
from navflow.vocabulary import SOURCE_IDS
from tests.support import make_link_rows, rows, settings


def latest_flows(release_rows):
    latest_month_by_lang = {
        lang: month for month, lang in sorted({row[:2] for row in release_rows})
    }
    flows = Counter()
    for month, lang, prev, curr, _, n in release_rows:
        is_valid = (
            None not in (prev, curr, n) and n > 0 and curr not in (prev, *SOURCE_IDS)
        )
        if month == latest_month_by_lang[lang] and is_valid:
            flows[lang, prev, curr] += n
    return flows


def assert_walks_match_flows(journeys, release_rows):
    flows = latest_flows(release_rows)
    entry_edges = sorted(
        (*edge, n) for edge, n in flows.items() if edge[1] in SOURCE_IDS
    )
    assert [journey[:4] for journey in journeys] == entry_edges

    inflow = Counter()
    outflows = defaultdict(Counter)
    outcome_counts = defaultdict(Counter)
    for (lang, prev, curr), n in flows.items():
        inflow[lang, curr] += n
        outflows[lang, prev][curr] = n
    for lang, _, first_title, _, path, n_clicks in journeys:
        assert (path[0], len(path) - 1) == (first_title, n_clicks)
        for title, next_title in pairwise([*path, None]):
            outcome_counts[lang, title][next_title] += 1

    for node, observed in outcome_counts.items():
        weights = outflows[node] + Counter(
            {None: inflow[node] - outflows[node].total()}
        )
        assert observed.keys() <= weights.keys()
        visits = observed.total()
        total_weight = weights.total()
        for outcome, weight in weights.items():
            p = weight / total_weight
            assert (
                abs(observed[outcome] - visits * p)
                <= 5 * math.sqrt(visits * p * (1 - p)) + 3
            )


def test_journeys_match_sample_release_probabilities(spark, larger_sample_dir):
    releases = Inputs(spark, larger_sample_dir).releases
    assert_walks_match_flows(rows(simulate_reader_journeys(releases)), rows(releases))


def test_hub_transitions_match_edge_weights_regardless_of_sharding(spark, make_inputs):
    edges = [(source, f"In{i}", 10) for i in range(1000) for source in SOURCE_IDS]
    edges += [(f"In{i}", "Hub", 80) for i in range(1000)]
    edges += [("Hub", f"Out{i}", 2**i) for i in range(16)]
    edges += [
        ("Out15", "Far", 2**62),
        ("Out15", "Wide", 2**62),
        ("Hub", "other-search", 10**6),
    ]
    release_rows = make_link_rows(edges) + make_link_rows(
        [("Hub", "Gone", 10**6)], month="2016-07"
    )
    releases = make_inputs(past_releases=release_rows).releases
    journeys = rows(simulate_reader_journeys(releases))
    assert_walks_match_flows(journeys, release_rows)
    sharded_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_SHARD_SETTING: "200",
    }
    with settings(spark, sharded_join_conf):
        assert rows(simulate_reader_journeys(releases.repartition(3))) == journeys
    assert rows(simulate_reader_journeys(releases, seed=1)) != journeys


def make_ring_graph(edge_weight, n_readers=5):
    """Build release rows for a bidirectional three-page ring with ``n_readers`` entry points."""
    titles = ["Ash", "Birch", "Cedar"]
    edges = [
        (prev, curr, edge_weight) for prev in titles for curr in titles if prev != curr
    ]
    for i in range(n_readers):
        edges += [("other-search", f"In{i}", 1), (f"In{i}", "Ash", 1)]
    return make_link_rows(edges)


def test_long_journeys_are_not_truncated(make_inputs):
    journeys = rows(
        simulate_reader_journeys(
            make_inputs(past_releases=make_ring_graph(4000)).releases
        )
    )
    assert max(journey[-1] for journey in journeys) > 4096
    assert_walks_match_flows(journeys, make_ring_graph(4000))


def test_walk_on_large_ring_completes_in_few_passes(make_inputs, monkeypatch):
    edges = [(f"T{i}", f"T{(i + 1) % 333}", 300) for i in range(333)]
    release_rows = make_link_rows([("other-search", "T0", 1), *edges])
    passes, original_click = [], walks._click
    monkeypatch.setattr(
        walks, "_click", lambda *args: passes.append(1) or original_click(*args)
    )
    journeys = rows(
        simulate_reader_journeys(make_inputs(past_releases=release_rows).releases)
    )
    assert_walks_match_flows(journeys, release_rows)
    assert journeys[0][-1] > 3000 and len(passes) < 30


def test_map_optimization_preserves_paths(make_inputs, monkeypatch):
    monkeypatch.setattr(walks, "PASSES_PER_MAP", 3)
    monkeypatch.setattr(walks, "MOVES_PER_MAP", 620)
    releases = make_inputs(past_releases=make_ring_graph(50, n_readers=200)).releases
    journeys = rows(simulate_reader_journeys(releases))
    assert max(journey[-1] for journey in journeys) > 8
    monkeypatch.setattr(walks, "PASSES_PER_MAP", 1000)
    assert rows(simulate_reader_journeys(releases)) == journeys
