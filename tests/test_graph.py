"""Tests comparing graph algorithms with single-machine references on small edge-case graphs."""

import heapq
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from navflow.graph.attribution import source_attribution
from navflow.graph.chains import resolve_redirect_chains
from navflow.graph.groups import navigation_communities, navigation_components
from navflow.graph.pagerank import link_pagerank, traffic_pagerank
from navflow.graph.paths import click_distance, likeliest_paths
from navflow.models.link_use import predict_link_use
from navflow.operators.pages import Snapshot
from navflow.operators.skew import ROWS_PER_SHARD_SETTING
from navflow.operators.sql import ARTICLE_LINKS, ARTICLES, MOVE_FLOWS
from navflow.sources import files
from navflow.sources.inputs import Inputs
from navflow.sources.scratch import IterationState, shared_folder
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_link_rows,
    rows,
    track_shuffled_rows_per_iteration,
    run_sql,
    settings,
    site,
    union_tables,
)


@pytest.fixture(scope="module")
def inputs(make_inputs):
    """Edge-case tables plus an edition with a hub, a long chain, a sink and an absorbing cycle."""
    hub = [(f"Leaf_{i}", "Front_Page", i + 1) for i in range(60)]
    chain = [(a, b, 1) for a, b in itertools.pairwise(["Front_Page", *"abcdefgh", "g"])]
    tied_paths = [("Front_Page", via, 1) for via in "xy"] + [
        (via, "z", 5) for via in "xy"
    ]
    tables = make_edge_case_tables()
    tables["past_releases"] += make_link_rows(hub + chain + tied_paths, lang="shapes")
    return make_inputs(**tables)


def flows_by_edition(data_dir):
    editions = defaultdict(dict)
    for lang, prev, curr, n in run_sql(data_dir, MOVE_FLOWS)[1]:
        editions[lang][prev, curr] = n
    return editions


def transition_probabilities(flows):
    out_weights = Counter()
    for (prev, _), n in flows.items():
        out_weights[prev] += n
    return {(prev, curr): n / out_weights[prev] for (prev, curr), n in flows.items()}


def exact_pagerank(nodes, flows):
    node_index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(node_index), len(node_index)))
    for (prev, curr), prob in transition_probabilities(flows).items():
        transition_matrix[node_index[prev], node_index[curr]] = 0.85 * prob
    transition_matrix += (1 - transition_matrix.sum(axis=1, keepdims=True)) / len(
        node_index
    )
    return dict(
        zip(node_index, np.linalg.matrix_power(transition_matrix, 1024)[0], strict=True)
    )


def modularity(flows, membership):
    strength = Counter()
    internal_weight = 0
    total_weight = sum(flows.values())
    for (a, b), n in flows.items():
        strength.update({membership[a]: n})
        strength.update({membership[b]: n})
        internal_weight += n * (membership[a] == membership[b])
    return internal_weight / total_weight - sum(
        (s / 2 / total_weight) ** 2 for s in strength.values()
    )


def louvain(flows):
    membership = {title: title for pair in flows for title in pair}
    while True:
        new_labels = _move_nodes(
            [(membership[a], membership[b], n) for (a, b), n in flows.items()]
        )
        if len(set(new_labels.values())) == len(new_labels):
            return membership
        membership = {title: new_labels[label] for title, label in membership.items()}


def _move_nodes(edges):
    neighbours = defaultdict(Counter)
    for a, b, n in edges:
        neighbours[a][b] += n
        neighbours[b][a] += n
    strength = {node: weights.total() for node, weights in neighbours.items()}
    labels = {node: node for node in strength}
    totals = dict(strength)
    volume = sum(strength.values())
    while True:
        previous_labels = dict(labels)
        for node in sorted(strength):
            totals[labels[node]] -= strength[node]
            weight_by_label = Counter({labels[node]: 0})
            for neighbour, n in neighbours[node].items():
                weight_by_label[labels[neighbour]] += n * (neighbour != node)
            gains = {
                c: n * volume - totals[c] * strength[node]
                for c, n in weight_by_label.items()
            }
            labels[node] = max(gains, key=gains.get)
            totals[labels[node]] += strength[node]
        if labels == previous_labels:
            return labels


def test_traffic_pagerank_is_within_tolerance(inputs, as_if_large):
    expected = {
        (lang, title): score
        for lang, flows in flows_by_edition(inputs.folder).items()
        for title, score in exact_pagerank(set(itertools.chain(*flows)), flows).items()
    }
    actual = {
        (lang, title): score
        for lang, title, score in rows(traffic_pagerank(inputs.releases))
    }
    assert actual == pytest.approx(expected, rel=0.01)
    assert sum(
        score for (lang, _), score in actual.items() if lang == "en"
    ) == pytest.approx(1)


def test_link_pagerank_includes_articles_without_links(inputs):
    nodes = defaultdict(list)
    links = defaultdict(dict)
    traffic = Counter()
    for page_id, *_, lang in run_sql(inputs.folder, ARTICLES)[1]:
        nodes[lang].append(page_id)
    for lang, from_id, to_id, *_ in run_sql(inputs.folder, ARTICLE_LINKS)[1]:
        links[lang][from_id, to_id] = 1
    for _, lang, _, curr, _, n in rows(inputs.releases):
        traffic[lang, curr] += max(n or 0, 0)
    expected = {}
    for lang in nodes:
        expected |= exact_pagerank(nodes[lang], links[lang])

    actual = link_pagerank(Snapshot.from_dumps(inputs.dumps), inputs.releases).collect()
    assert {row.page_id: row.score for row in actual} == pytest.approx(
        expected, rel=0.01
    )
    assert all(row.traffic == traffic[row.lang, row.page_title] for row in actual)


def test_pagerank_iterations_avoid_per_link_and_per_article_shuffles(
    spark, make_inputs, monkeypatch
):
    rng, ids = random.Random(0), range(1, 501)
    links = {tuple(rng.sample(ids, 2)): 1 for _ in range(1000)}
    inputs = make_inputs(
        **site(map(str, ids), links=[map(str, link) for link in links])
    )
    shuffled_row_counts = track_shuffled_rows_per_iteration(monkeypatch)
    with settings(spark, {ROWS_PER_SHARD_SETTING: "400"}):
        actual = link_pagerank(
            Snapshot.from_dumps(inputs.dumps), inputs.releases
        ).collect()
    expected = exact_pagerank(ids, links)
    assert {row.page_id: row.score for row in actual} == pytest.approx(
        expected, rel=0.01
    )
    assert max(shuffled_row_counts) < 2 * len(ids)


def test_likeliest_paths_match_dijkstra_and_trace_back_to_source(inputs):
    actual = rows(likeliest_paths(inputs.releases))
    for lang, flows in flows_by_edition(inputs.folder).items():
        edge_probs, best_probs, queue = (
            transition_probabilities(flows),
            {},
            [(-1.0, "Front_Page")],
        )
        while queue:
            neg_prob, title = heapq.heappop(queue)
            if title not in best_probs:
                best_probs[title] = -neg_prob
                for (prev, curr), prob in edge_probs.items():
                    if prev == title:
                        heapq.heappush(queue, (neg_prob * prob, curr))

        paths = {
            title: (prob, via)
            for edition, title, prob, via in actual
            if edition == lang
        }
        assert paths.keys() == best_probs.keys() - {"Front_Page"}
        for title, (prob, _) in paths.items():
            path = [title]
            while path[0] != "Front_Page" and len(path) <= len(best_probs):
                path.insert(0, paths[path[0]][1])
            assert path[0] == "Front_Page"
            path_prob = math.prod(edge_probs[edge] for edge in itertools.pairwise(path))
            assert math.isclose(prob, best_probs[title]) and math.isclose(
                prob, path_prob
            )


def test_click_distance_has_no_depth_limit(make_inputs):
    titles = ["Front_Page", *[f"Step_{i}" for i in range(1, 13)]]
    links = [
        *itertools.pairwise(titles),
        (titles[-1], titles[3]),
        ("Lonely", "Front_Page"),
    ]
    snapshot = Snapshot.from_dumps(
        make_inputs(**site([*titles, "Lonely"], links=links)).dumps
    )
    assert [row[-1] for row in rows(click_distance(snapshot))] == [*range(13), None]


def test_long_redirect_chains_and_long_cycles(make_inputs):
    chain = {f"Chain_{i}": f"Chain_{i - 1}" for i in range(1, 301)}
    cycle = {f"Ring_{i}": f"Ring_{(i + 1) % 70}" for i in range(70)}
    broken = {f"Broken_{i}": f"Broken_{i + 1}" for i in range(40)}
    dumps = make_inputs(**site(["Chain_0"], {**chain, **cycle, **broken})).dumps
    actual = [
        row[2:] for row in rows(resolve_redirect_chains(dumps.redirects, dumps.pages))
    ]
    assert actual == [
        *[("resolved", 1, "Chain_0", hops) for hops in range(1, 301)],
        *[("cycle", None, None, None)] * 70,
        *[("broken", None, None, None)] * 40,
    ]


def test_attribution_lookback_is_exactly_ten_hops(make_inputs):
    path = ["other-search", *[f"Step_{i:02}" for i in range(1, 12)]]
    archive = make_link_rows([(a, b, 11) for a, b in itertools.pairwise(path)])
    actual = (
        source_attribution(make_inputs(past_releases=archive).releases)
        .sort("title")
        .collect()
    )
    assert [row.from_search for row in actual] == [1.0] * 10 + [0.0]


def test_long_randomly_ordered_path_is_one_component(make_inputs):
    path = [f"Page_{i:03}" for i in range(150)]
    random.Random(0).shuffle(path)
    archive = make_link_rows(
        [(a, b, 11) for a, b in [*itertools.pairwise(path), ("Isle_B", "Isle_A")]]
    )
    actual = rows(navigation_components(make_inputs(past_releases=archive).releases))
    assert Counter(row[2:] for row in actual) == {
        ("Page_000", 150): 150,
        ("Isle_A", 2): 2,
    }


def test_communities_recover_cliques_and_separate_disconnected_components(
    make_inputs, as_if_large
):
    topics = [
        [f"{name}_{i}" for i in range(6)] for name in ("Birds", "Rivers", "Trees")
    ]
    strong = [
        (a, b, 50) for topic in topics for a, b in itertools.combinations(topic, 2)
    ]
    weak = [
        ("Birds_1", "Rivers_1", 11),
        ("Rivers_2", "Trees_2", 11),
        ("Isle_0", "Isle_1", 11),
    ]
    invalid = [
        ("Birds_1", "Birds_1", 999),
        ("Birds_1", None, 999),
        ("Birds_1", "Isle_0", 0),
    ]
    releases = make_inputs(
        past_releases=make_link_rows(strong + weak + invalid)
    ).releases
    actual = rows(navigation_communities(releases))
    assert len(actual) == 20
    for _, title, community, size in actual:
        assert (community, size) == (
            title[:-1] + "0",
            2 if title.startswith("Isle") else 6,
        )


def test_community_modularity_is_close_to_louvain(spark, larger_sample_dir):
    actual = rows(navigation_communities(Inputs(spark, larger_sample_dir).releases))
    for lang, flows in flows_by_edition(larger_sample_dir).items():
        membership = {
            title: label for edition, title, label, _ in actual if edition == lang
        }
        assert modularity(flows, membership) >= 0.9 * modularity(flows, louvain(flows))


def test_community_modularity_is_close_to_louvain_on_edge_case_graphs(make_inputs):
    rng = random.Random(0)
    cells = itertools.product(range(12), repeat=2)
    grid_edges = [
        pair for pair in itertools.combinations(cells, 2) if math.dist(*pair) == 1
    ]
    graphs = {
        "path": {(i, i + 1): 100 + i for i in range(199)},
        "grid": {pair: 100 + i for i, pair in enumerate(grid_edges)},
        "hubs": {(leaf % 8, leaf): 11 for leaf in range(8, 168)}
        | {(a, b): 60 + a for a, b in itertools.combinations(range(8), 2)},
        "dense": {
            (a, b): 11
            for a, b in itertools.combinations(range(120), 2)
            if rng.random() < (0.6 if a % 2 == b % 2 else 0.25)
        },
    }
    editions = {
        k: {(str(a), str(b)): n for (a, b), n in v.items()} for k, v in graphs.items()
    }
    archive = [
        row
        for lang, flows in editions.items()
        for row in make_link_rows([(*pair, n) for pair, n in flows.items()], lang=lang)
    ]
    actual = rows(navigation_communities(make_inputs(past_releases=archive).releases))
    for lang, flows in editions.items():
        membership = {
            title: label for edition, title, label, _ in actual if edition == lang
        }
        assert modularity(flows, membership) >= 0.9 * modularity(
            flows, louvain(flows)
        ), lang


@pytest.mark.parametrize("search", [click_distance, likeliest_paths])
def test_search_joins_only_frontier_and_cleans_up_old_iterations(
    spark, make_inputs, monkeypatch, search
):
    titles = ["Front_Page", *"abcdefg"]
    edges = list(itertools.pairwise(titles))
    inputs = make_inputs(
        **site(titles, links=edges),
        past_releases=make_link_rows((*e, 11) for e in edges),
    )
    plans = []
    dir_counts = []
    original_advance = IterationState.advance

    def record_and_advance(state, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        materialized_df = original_advance(state, df)
        dir_counts.append(len(files.list_names(spark, shared_folder(spark))))
        return materialized_df

    monkeypatch.setattr(IterationState, "advance", record_and_advance)
    search(
        Snapshot.from_dumps(inputs.dumps)
        if search is click_distance
        else inputs.releases
    )
    assert len(dir_counts) >= 3 and dir_counts[-1] <= dir_counts[0]
    assert re.search(r"Filter .*(clicks|is_new)", plans[-1])
    assert not re.search(r"Join .*(clicks|is_new)", plans[-1])


def test_page_ids_can_overlap_across_editions(make_inputs):
    english = site(
        ["Front_Page", "Ash", "Oak"], {"Tree": "Ash"}, [("Front_Page", "Tree")]
    )
    persian = site(
        ["Front_Page", "Sarv", "Bid"], {"Old": "Bid"}, [("Front_Page", "Bid")], "fa"
    )
    inputs = make_inputs(**union_tables(english, persian))
    snapshot = Snapshot.from_dumps(inputs.dumps)
    assert [row[-1] for row in rows(click_distance(snapshot))] == [
        0,
        1,
        None,
        0,
        None,
        1,
    ]
    assert rows(resolve_redirect_chains(inputs.redirects, inputs.pages)) == [
        ("en", 4, "resolved", 2, "Ash", 1),
        ("fa", 4, "resolved", 3, "Bid", 1),
    ]
    links = rows(predict_link_use(inputs.releases, snapshot))
    assert [row[:3] for row in links] == [("en", 1, 2), ("fa", 1, 3)]
