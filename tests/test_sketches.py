"""Tests comparing estimates with exact counts on a log that exceeds the sketches' capacity."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from navflow.audits.queries import preview
from navflow.operators.sql import CLASSIFIED_VIEWS
from navflow.sketches import queries
from navflow.vocabulary import SOURCE_IDS
from tests.odd_tables import make_edge_case_tables
from tests.support import make_link_rows, make_request, rows, run_sql, settings, url


@pytest.fixture(scope="module")
def folder(make_inputs):
    rng = random.Random(0)
    tables = make_edge_case_tables()
    tables["webrequest"] += [
        make_request(
            f"Title_{int(rng.paretovariate(0.5))}",
            url(f"Title_{rng.randrange(10**6)}") if rng.random() < 0.6 else None,
            ts=f"2017-01-0{rng.randrange(1, 4)}",
        )
        for _ in range(60_000)
    ]
    counts = [("A", "B", int(11 * rng.paretovariate(0.7))) for _ in range(120_000)]
    tables["past_releases"] += make_link_rows(counts)
    return make_inputs(**tables).folder


@pytest.fixture(scope="module")
def views(folder):
    columns = "lang, prev, curr, referer, make_date(year, month, day)::VARCHAR"
    return run_sql(folder, f"SELECT {columns} FROM ({CLASSIFIED_VIEWS})")[1]


def test_estimates_distinct_pairs_per_day_month_and_overall(spark, folder, views):
    pair_counts = defaultdict(Counter)
    for lang, prev, curr, _, day in views:
        for period in (day, day[:7], "all"):
            pair_counts[lang, period][prev, curr] += 1
    actual = rows(queries.approx_distinct_pairs(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, counts.total()) for key, counts in pair_counts.items()
    )
    for lang, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(pair_counts[lang, period]), rel=0.05, abs=2
        )


def test_estimates_distinct_referers(spark, folder, views):
    referer_counts = defaultdict(Counter)
    for lang, _, curr, referer, _ in views:
        if curr is not None:
            referer_counts[lang, curr][referer] += 1
    actual = rows(queries.approx_distinct_referers(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, counts.total()) for key, counts in referer_counts.items()
    )
    for lang, title, _, estimate in actual:
        exact_count = len(referer_counts[lang, title].keys() - {None, "", "-"})
        assert estimate == pytest.approx(exact_count, rel=0.1)


def test_finds_heavy_hitter_pairs(spark, folder, views):
    exact_counts = Counter(view[:3] for view in views if view[2] is not None)
    total = exact_counts.total()
    actual = {
        row[:3]: row[3:] for row in rows(queries.approx_heavy_pairs(spark, folder))
    }
    assert {
        pair for pair, n in exact_counts.items() if n >= 0.001 * total
    } <= actual.keys()
    for pair, (estimate, n_total) in actual.items():
        assert n_total == total and exact_counts[pair] >= 0.0005 * total
        assert estimate == pytest.approx(exact_counts[pair], abs=0.00025 * total)


def test_quantiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    valid_predicate = "n IS NOT NULL AND type IN ('link', 'other', 'external')"
    sql = f"SELECT release_month, lang, type, n FROM past_releases WHERE {valid_predicate} ORDER BY n"
    for *group, n in run_sql(folder, sql)[1]:
        groups[tuple(group)].append(n)
    actual = rows(queries.approx_count_quantiles(spark, folder))
    assert [row[:4] for row in actual] == sorted(
        (*g, p) for g in groups for p in (50, 90, 99)
    )
    for *group, percentile, n_pairs, value in actual:
        counts = groups[tuple(group)]
        min_rank = bisect_left(counts, value) + 1
        max_rank = bisect_right(counts, value)
        tolerance = 0.001 * n_pairs + 1
        assert n_pairs == len(counts) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_pairs * percentile / 100 <= max_rank + tolerance
        )


def test_sampling_is_unbiased_for_duplicates_and_independent_of_partitioning(
    spark, folder, views
):
    exact_counts = Counter(
        (lang, prev if prev in SOURCE_IDS else "page") for lang, prev, *_ in views
    )
    actual = rows(queries.sampled_source_totals(spark, folder))
    estimates = {row[:2]: row[3] for row in actual}
    assert (
        all(row[3] == 10 * row[2] for row in actual)
        and estimates.keys() <= exact_counts.keys()
    )
    for group, n in exact_counts.items():
        assert estimates.get(group, 0) == pytest.approx(n, abs=12 * math.sqrt(n) + 30)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert rows(queries.sampled_source_totals(spark, folder)) == actual


def test_preview_returns_exact_counts(spark, folder, views):
    exact_counts = Counter(view[:3] for view in views)
    actual = rows(preview(spark, folder))
    assert len(set(actual)) == 10 and all(
        exact_counts[row[:3]] == row[3] for row in actual
    )


def test_quantiles_preserve_counts_beyond_double_precision(make_inputs):
    large_count_rows = make_link_rows(
        [("Ash", f"Title_{i}", 2**53 + i) for i in range(1, 101)]
    )
    inputs = make_inputs(
        past_releases=large_count_rows + make_link_rows([("Ash", "Oak", 11)], lang="fa")
    )
    actual = rows(queries.approx_count_quantiles(inputs.spark, inputs.folder))
    assert [row[-1] for row in actual] == [
        2**53 + 50,
        2**53 + 90,
        2**53 + 99,
        11,
        11,
        11,
    ]
