"""Tests for the bow-tie decomposition, checked against a breadth-first search from each article."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from navflow.graph import bowtie, reachability
from navflow.graph.bowtie import link_bowtie
from navflow.operators.pages import Snapshot
from navflow.operators.skew import ROWS_PER_SHARD_SETTING
from tests.support import rows, settings, site, union_tables


def brute_force(lang, n_articles, links):
    successors, reach = defaultdict(set), []
    for a, b in links:
        successors[a].add(b)
    for start in range(n_articles):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {b for a in frontier for b in successors[a]} - visited
        reach.append(visited)
    sccs = [{b for b in reach[a] if a in reach[b]} for a in range(n_articles)]
    core = min(min(sccs, key=lambda scc: (-len(scc), min(scc))))
    zones = {(1, 1): "core", (1, 0): "in", (0, 1): "out", (0, 0): "apart"}
    return [
        (
            lang,
            a + 1,
            str(a),
            min(scc) + 1,
            len(scc),
            zones[core in reach[a], a in reach[core]],
        )
        for a, scc in enumerate(sccs)
    ]


def assert_matches_brute_force(make_inputs, **editions):
    """Compare ``link_bowtie`` with the brute-force result. Page ids overlap across editions."""
    dumps = [
        site(
            map(str, range(n_articles)),
            links=[map(str, link) for link in links],
            lang=lang,
        )
        for lang, (n_articles, links) in editions.items()
    ]
    actual = link_bowtie(Snapshot.from_dumps(make_inputs(**union_tables(*dumps)).dumps))
    assert rows(actual) == [
        row for lang in editions for row in brute_force(lang, *editions[lang])
    ]


@pytest.mark.parametrize("rows_per_task", [50_000, 10])
def test_sparse_graphs_with_many_components(spark, make_inputs, rows_per_task):
    rng = random.Random(0)
    sparse = [(rng.randrange(150), rng.randrange(150)) for _ in range(250)]
    # The highest-degree article is outside the core, and two components tie for largest.
    tied = [
        *pairwise([5, 6, 7, 5, 2, 1, 3, 2]),
        *[(n, 9) for n in (0, 4, 8)],
        (9, 10),
        (9, 11),
    ]
    with settings(spark, {ROWS_PER_SHARD_SETTING: str(rows_per_task)}):
        assert_matches_brute_force(
            make_inputs,
            ar=(3, []),
            en=(150, sparse + [(b, a) for a, b in sparse[:30]]),
            fa=(12, tied),
        )


def test_long_cycles_and_chains_converge_in_few_iterations(make_inputs, monkeypatch):
    calls, original = [], reachability.spread_labels
    monkeypatch.setattr(
        reachability, "spread_labels", lambda *a: calls.append(1) or original(*a)
    )
    cycle_with_tail = [*pairwise([*range(600), 0]), *pairwise(range(599, 900))]
    chain_of_pairs = [*pairwise(range(400)), *[(n + 1, n) for n in range(0, 400, 2)]]
    assert_matches_brute_force(
        make_inputs, en=(900, cycle_with_tail), fa=(400, chain_of_pairs)
    )
    assert len(calls) <= 8


def test_join_based_search_excludes_dense_core_edges(make_inputs, monkeypatch):
    counts, original = [], bowtie.strong_components
    monkeypatch.setattr(
        bowtie,
        "strong_components",
        lambda edges: counts.append(edges.count()) or original(edges),
    )
    rng = random.Random(0)
    core_edges = [tuple(rng.sample(range(100), 2)) for _ in range(2000)]
    peripheral_edges = [
        (100, 3),
        (101, 100),
        (5, 102),
        (102, 103),
        (103, 102),
        (101, 104),
    ]
    assert_matches_brute_force(make_inputs, en=(106, core_edges + peripheral_edges))
    assert counts[0] <= len(peripheral_edges)


def test_chained_representatives_do_not_split_component(make_inputs):
    # A long bidirectional path with hubs of increasing degree, each within reach of the next.
    spokes = [hub for i, hub in enumerate(range(7, 64, 8), 1) for _ in range(2 * i)]
    path = [*pairwise(range(64)), *enumerate(spokes, 64)]
    assert_matches_brute_force(
        make_inputs, en=(64 + len(spokes), path + [(b, a) for a, b in path])
    )
