"""Model tests: held-out accuracy, data leakage, and exact reference results where available."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from navflow.models import queries
from navflow.models.automation import flag_automated_traffic
from navflow.models.embeddings import article_embeddings
from navflow.models.forecast import forecast_pair_traffic
from navflow.models.link_use import predict_link_use
from navflow.models.next_article import recommend_next_articles
from navflow.models.source_profiles import cluster_source_profiles
from navflow.operators.pages import Snapshot, select_articles, as_pair_endpoint
from navflow.operators.pageviews import page_views
from navflow.operators.sql import ARRIVALS, ARTICLE_LINKS, MOVE_FLOWS, MOVES
from navflow.sources.inputs import Inputs
from navflow.vocabulary import SOURCE_IDS
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    SEARCH_REFERER_CLASS,
    assert_same_rows,
    make_link_rows,
    make_request,
    rows,
    track_shuffled_rows_per_iteration,
    run_sql,
    site,
    url,
)


@pytest.fixture(scope="module")
def sample(spark, larger_sample_dir):
    return Inputs(spark, larger_sample_dir)


@pytest.fixture(scope="module")
def odd(make_inputs):
    return make_inputs(**make_edge_case_tables())


@pytest.fixture(scope="module")
def three_hubs(make_inputs):
    edges = [(f"Hub_{hub}", f"Title_{i}", 11) for hub in range(3) for i in range(200)]
    return make_inputs(past_releases=make_link_rows(edges))


def area_under_curve(positives, negatives):
    ranks = pd.Series([*positives, *negatives]).rank()
    n = len(positives)
    return (ranks[:n].sum() - n * (n + 1) / 2) / n / len(negatives)


def train_test_split_transitions(data_dir):
    """Return training counts by edition, prev and curr, and each edition's latest-month pairs."""
    archive = run_sql(data_dir, MOVES)[1]
    latest_month = {lang: month for month, lang, *_ in sorted(archive)}
    train_counts = defaultdict(lambda: defaultdict(Counter))
    test_pairs = set()
    for month, lang, prev, curr, _, n in archive:
        if month == latest_month[lang]:
            test_pairs.add((lang, prev, curr))
        else:
            train_counts[lang][prev][curr] += n
    return train_counts, test_pairs


def test_recommendations_match_brute_force_top_k(odd, as_if_large):
    expected = []
    for lang, graph in train_test_split_transitions(odd.folder)[0].items():
        in_degrees = Counter(curr for targets in graph.values() for curr in targets)
        for prev, out_edges in graph.items():
            scores = {title: n / len(graph) for title, n in in_degrees.items()}
            for via in out_edges.keys() & graph.keys():
                for title, n in graph[via].items():
                    path_prob = (
                        out_edges[via] / out_edges.total() * (n / graph[via].total())
                    )
                    scores[title] = max(scores[title], path_prob)
            top_k = sorted(
                (-s, t) for t, s in scores.items() if t != prev and t not in out_edges
            )[:5]
            expected += [
                (lang, prev, rank, t, -s) for rank, (s, t) in enumerate(top_k, 1)
            ]
    assert_same_rows(rows(recommend_next_articles(odd.releases)), expected)


def test_recommendations_beat_popularity_baseline_on_latest_release(sample):
    train_counts, test_pairs = train_test_split_transitions(sample.folder)
    popularity_hits = 0
    for lang, graph in train_counts.items():
        in_degrees = Counter(curr for targets in graph.values() for curr in targets)
        popular = [
            title for _, title in sorted((-n, title) for title, n in in_degrees.items())
        ]
        for prev, out_edges in graph.items():
            candidates = [
                title for title in popular if title != prev and title not in out_edges
            ]
            popularity_hits += sum(
                (lang, prev, title) in test_pairs for title in candidates[:5]
            )
    actual = recommend_next_articles(sample.releases).collect()
    assert (
        sum((row.lang, row.prev, row.recommended) in test_pairs for row in actual)
        > popularity_hits
    )


def test_link_use_is_predicted_for_held_out_articles_without_leakage(sample):
    snapshot = Snapshot.from_dumps(sample.dumps)
    actual = predict_link_use(sample.releases, snapshot).collect()
    used, unused = (
        [r.score for r in actual if r.held_out and r.used == u] for u in (True, False)
    )
    assert area_under_curve(used, unused) > 0.8

    held_out = as_pair_endpoint(select_articles(sample.pages), "prev").where(
        "prev_id % 5 = 0"
    )
    without_held_out = predict_link_use(
        sample.releases.join(held_out, ["lang", "prev"], "anti"), snapshot
    )
    scores = {(row.from_id, row.to_id): row.score for row in actual}
    assert {
        (r.from_id, r.to_id): r.score for r in without_held_out.collect()
    } == pytest.approx(scores)


def test_link_use_labels_every_link_between_articles(odd):
    archive = rows(odd.releases)
    latest_month = {lang: month for month, lang, *_ in archive}
    used = {
        row[1:4]
        for row in archive
        if row[0] == latest_month[row[1]] and (row[5] or 0) > 0
    }
    expected = [
        (lang, from_id, to_id, (lang, prev, curr) in used, from_id % 5 == 0)
        for lang, from_id, to_id, prev, curr in run_sql(odd.folder, ARTICLE_LINKS)[1]
    ]
    actual = rows(predict_link_use(odd.releases, Snapshot.from_dumps(odd.dumps)))
    assert [row[:5] for row in actual] == sorted(expected)
    assert all(0 <= row[5] <= 1 for row in actual)


def test_forecast_beats_naive_baseline_without_target_leakage(sample):
    forecasts = rows(forecast_pair_traffic(sample.releases))

    def squared_log_error(predict):
        return sum(
            math.log(predict(row) / max(row[4] or 0, 10)) ** 2 for row in forecasts
        )

    assert squared_log_error(lambda row: row[5]) < 0.8 * squared_log_error(
        lambda row: max(row[3], 10)
    )

    n = when(col("release_month") == "2016-11", 999).otherwise(col("n"))
    perturbed = rows(forecast_pair_traffic(sample.releases.withColumn("n", n)))
    assert [row[5] for row in perturbed] == pytest.approx([row[5] for row in forecasts])


def test_forecast_uses_per_edition_base_month(odd):
    months, counts = defaultdict(set), Counter()
    for month, lang, *_ in rows(odd.releases):
        months[lang].add(month)
    for month, lang, prev, curr, _, n in run_sql(odd.folder, ARRIVALS)[1]:
        counts[sorted(months[lang], reverse=True).index(month), lang, prev, curr] += n
    expected = [
        (*pair, n, counts.get((0, *pair)))
        for (lag, *pair), n in counts.items()
        if lag == 1
    ]
    actual = rows(forecast_pair_traffic(odd.releases))
    assert_same_rows([row[:5] for row in actual], expected)
    assert all(10 <= row[5] < math.inf for row in actual)


def test_forecast_falls_back_to_last_month_without_training_data(make_inputs):
    archive = make_link_rows([("A", "B", 40), ("A", "C", 3)]) + make_link_rows(
        [("A", "B", 70)], "2016-09"
    )
    actual = rows(forecast_pair_traffic(make_inputs(past_releases=archive).releases))
    assert_same_rows(
        actual, [("en", "A", "B", 40, 70, 40.0), ("en", "A", "C", 3, None, 10.0)]
    )


def test_oldest_of_many_releases_affects_forecast(make_inputs):
    rng = random.Random(0)
    archive = [
        (f"2016-{month:02}", "en", "A", f"B{i}", "link", rng.randrange(11, 99))
        for month in range(1, 13)
        for i in range(30)
    ]
    releases = make_inputs(past_releases=archive).releases
    n = when(col("release_month") == "2016-01", 1000 * col("n")).otherwise(col("n"))
    baseline = rows(forecast_pair_traffic(releases))
    perturbed = rows(forecast_pair_traffic(releases.withColumn("n", n)))
    assert [row[5] for row in perturbed] != pytest.approx(
        [row[5] for row in baseline], rel=1e-3
    )


def test_clusters_are_compact_and_converged(sample):
    actual = cluster_source_profiles(sample.releases).collect()
    points = np.array([r.shares for r in actual])
    labels = np.array([r.cluster for r in actual])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.98
    assert ((points - centroids[labels]) ** 2).sum() < 0.25 * len(points) * points.var(
        axis=0
    ).sum()


def test_profile_shares_follow_source_order(make_inputs):
    origins = [*SOURCE_IDS, "Oak"]
    edges = [(prev, "Ash", n) for n, prev in enumerate(origins, 1)] + [
        ("Ash", "Ash", 99)
    ]
    (row,) = cluster_source_profiles(
        make_inputs(past_releases=make_link_rows(edges)).releases
    ).collect()
    assert row.shares == pytest.approx([n / 21 for n in range(1, 7)])


@pytest.fixture(scope="module")
def two_topics(make_inputs):
    """Two dense topic clusters. Embeddings encoding only the topic would reach an AUC of 0.84."""
    rng = random.Random(0)
    pairs = [(a, b) for a in range(300) for b in range(a)]
    edges = [(a, b) for a, b in pairs if rng.random() < (0.02 if (a + b) % 2 else 0.6)]
    return make_inputs(
        past_releases=make_link_rows([(f"T{a}", f"T{b}", 11) for a, b in edges])
    )


@pytest.mark.parametrize(
    ("tables", "least"),
    [("sample", 0.9), ("odd", 0.9), ("three_hubs", 0.9), ("two_topics", 0.85)],
)
def test_embeddings_are_unit_vectors_and_similar_for_neighbours(request, tables, least):
    inputs = request.getfixturevalue(tables)
    neighbours = defaultdict(set)
    for lang, prev, curr, _ in run_sql(inputs.folder, MOVE_FLOWS)[1]:
        neighbours[lang, prev].add(curr)
        neighbours[lang, curr].add(prev)
    actual = rows(article_embeddings(inputs.releases))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(n)) for key, n in neighbours.items()
    )
    assert np.array([row[3] for row in actual]).shape == (len(neighbours), 16)
    assert np.linalg.norm([row[3] for row in actual], axis=1) == pytest.approx(1)

    for lang, n_titles in Counter(row[0] for row in actual).items():
        if n_titles >= 100:
            _, titles, _, vectors = zip(
                *[row for row in actual if row[0] == lang], strict=True
            )
            similarities = np.array(vectors) @ np.array(vectors).T
            adjacent = np.array(
                [[b in neighbours[lang, a] for b in titles] for a in titles]
            )
            non_adjacent = ~adjacent & ~np.eye(n_titles, dtype=bool)
            assert (
                area_under_curve(similarities[adjacent], similarities[non_adjacent])
                > least
            )


def test_embedding_iterations_have_bounded_shuffle_volume(two_topics, monkeypatch):
    shuffled_rows = track_shuffled_rows_per_iteration(monkeypatch)
    n_titles = article_embeddings(two_topics.releases).count()
    assert n_titles == 300 and max(shuffled_rows) < 2 * n_titles


def test_flags_bots_but_not_human_traffic_or_news_spikes(make_inputs):
    rng = random.Random(0)
    month_start = datetime(2017, 1, 1)
    hourly_weights = [1 + 0.6 * math.sin(hour / 24 * math.tau) for hour in range(24)]

    def sample_times(start, hours, n):
        return [
            start + timedelta(seconds=rng.randrange(hours * 3600)) for _ in range(n)
        ]

    def sample_human_times(n):
        hours = rng.choices(range(24), hourly_weights, k=n)
        return [
            sample_times(month_start + timedelta(rng.randrange(31), hours=h), 1, 1)[0]
            for h in hours
        ]

    # Synthetic traffic: human views of every article, a news spike, and three kinds of bot.
    titles = ["News", "Cron", "Crawl", "Flood", *[f"Plain_{i}" for i in range(40)]]
    search_url = "https://seek.example/"
    spike_start = datetime(2017, 1, 9, 17)
    traffic = [
        (title, referer, sample_human_times(200))
        for title in titles
        for referer in (search_url, "-")
    ]
    traffic += [
        ("News", referer, sample_times(spike_start, 3, 900))
        for referer in (search_url, "-")
    ]
    traffic += [
        (
            "Cron",
            url("News"),
            [month_start + timedelta(hours=7 * i, seconds=5) for i in range(40)],
        ),
        ("Crawl", url("News"), sample_times(month_start, 31 * 24, 1500)),
        ("Flood", "-", sample_times(datetime(2017, 1, 20, 6), 1, 700)),
    ]
    log = [
        make_request(title, referer, ts=ts, referer_class=SEARCH_REFERER_CLASS)
        for title, referer, times in traffic
        for ts in times
    ]
    log += [
        make_request("Plain_0", url("News"), ts=None, filed=month_start)
        for _ in range(500)
    ]
    inputs = make_inputs(**site(titles), webrequest=log)

    snapshot = Snapshot.from_dumps(inputs.dumps)
    actual = flag_automated_traffic(page_views(inputs.requests), snapshot).collect()
    assert sum(row.n for row in actual) == len(log)
    flagged = {(row.prev, row.curr): row for row in actual if row.flagged}
    assert {pair: row.reasons for pair, row in flagged.items()} == {
        ("News", "Cron"): "clockwork",
        ("News", "Crawl"): "sleepless",
        ("other-empty", "Flood"): "lone_surge",
    }
    assert flagged["other-empty", "Flood"].n_suspect == pytest.approx(700, abs=5)


def test_each_month_partition_is_evaluated_independently(make_inputs):
    # Synthetic traffic: a scheduled job in December, and a few human views in January.
    bot_times = [datetime(2016, 12, 1) + timedelta(hours=7 * i) for i in range(40)]
    human_times = [
        datetime(2017, 1, 1) + timedelta(seconds=91_237 * i) for i in range(15)
    ]
    log = [make_request("Ash", ts=ts) for ts in bot_times + human_times]
    inputs = make_inputs(**site(["Ash"]), webrequest=log)
    result = queries.flag_automated_traffic(inputs.spark, inputs.folder)
    assert rows(result.select("year", "month", "n", "flagged")) == [
        (2016, 12, 40, True),
        (2017, 1, 15, False),
    ]
