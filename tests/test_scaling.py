"""Tests for query plan efficiency and skew handling on large logs with hot keys."""

import itertools
import random
import re
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    nullif,
    sequence,
    when,
)

from navflow.analytics.similarity import (
    find_signature_matches,
    generate_candidate_pairs,
    build_referrer_lists,
    related_articles,
)
from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import page_views
from navflow.operators.pairs import count_pairs, join_on_prev
from navflow.operators.range_join import range_join
from navflow.operators.ranking import rank_all, top_k
from navflow.operators.skew import (
    ROWS_PER_SHARD_SETTING,
    HotKeys,
    balanced_join,
    grid_join,
    skew_join,
)
from navflow.plans import transitions
from navflow.plans.transitions import (
    SnapshotLookups,
    build_transitions,
    resolve_target_articles,
)
from navflow.registry import discover_queries
from navflow.sources import small_tables
from navflow.sources.inputs import Inputs
from navflow.sources.request_log import scan_requests
from navflow.sources.small_tables import broadcast_if_small, create_small_dataframe
from tests.support import (
    final_plan,
    make_link_rows,
    make_request,
    rows,
    settings,
    site,
    url,
)

LOG_SCAN = re.compile(r"FileScan parquet \[[^\]]*webrequest_source")


@pytest.fixture
def separate_tasks(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plans of the intermediate DataFrames that the main job materializes."""
    captured_plans = []
    materialize = transitions.materialize_measuring

    def capture_plan_and_materialize(df, aggregate):
        captured_plans.append(final_plan(df))
        return materialize(df, aggregate)

    monkeypatch.setattr(
        transitions, "materialize_measuring", capture_plan_and_materialize
    )
    return captured_plans


def test_main_plan_scans_log_once_without_python_udfs(spark, sample_dir, plans):
    inputs = Inputs(spark, sample_dir)
    snapshot = Snapshot.from_dumps(inputs.dumps)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "10000", **no_broadcast_conf}
    ):
        result_df = build_transitions(
            inputs.requests, snapshot, "en", "2017-01-01", "2017-01-31"
        )
        plan = "".join([*plans, final_plan(result_df)])
    (scan,) = [line for line in plan.splitlines() if LOG_SCAN.search(line)]
    assert (
        "EqualTo(normalized_host.project,en)" in scan
        and "EqualTo(agent_type,user)" in scan
    )
    assert "uri_path" not in scan and "request_id" not in scan
    assert not re.search("Python|Cartesian", plan)
    broadcast_keys = re.findall(r"Broadcast\w+Join \[.*\], \[(\w+)#", plan)
    assert broadcast_keys == [
        "word",
        "word",
    ], "only the two Bloom filters are broadcast"
    assert (
        len(re.findall(r"Join \[[^\]]*pl_", plan)) == 1
    ), "the link dump is joined more than once"
    assert not re.search(
        r"Filter .*(RLIKE|regexp_)", plan
    ), "referrers are parsed twice"


@pytest.mark.parametrize(
    "name",
    [
        "decoded_transitions",
        "dropped_traffic_reasons",
        "threshold_sensitivity",
        "referer_class_agreement",
        "top_external_hosts",
        "mobile_desktop_transitions",
        "cross_edition_referrals",
        "approx_heavy_pairs",
    ],
)
def test_reports_scan_and_parse_log_once(spark, sample_dir, plans, name):
    report_df = discover_queries()[name](spark, sample_dir)
    plan = "".join([*plans, report_df._jdf.queryExecution().sparkPlan().toString()])
    assert len(LOG_SCAN.findall(plan)) == 1
    assert not re.search(r"Python|Cartesian|NestedLoop|Filter .*(RLIKE|regexp_)", plan)


def test_date_range_uses_predicate_pushdown_and_partition_pruning(spark, tmp_path):
    days = [
        date(2016, 11, 29) + timedelta(n)
        for n in (0, 1, 2, 31, 32, 33, 34, 63, 64, 398)
    ]
    records = [(day.year, day.month, day.day, day) for day in days]
    log_df = create_small_dataframe(
        spark, records, "year int, month int, day int, filed date"
    ).coalesce(1)
    ranges = [
        (days[4], days[5]),
        (days[1], days[1]),
        (days[2], date.max),
        (date.min, days[7]),
    ]
    for filter_type, partition_cols in {
        "PushedFilters": [],
        "PartitionFilters": log_df.columns[:3],
    }.items():
        log_df.write.partitionBy(*partition_cols).parquet(str(tmp_path / filter_type))
        for start, stop in ranges:
            scan_df = scan_requests(
                spark.read.parquet(str(tmp_path / filter_type)), start, stop
            )
            with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
                pushed_filters = re.search(
                    rf"{filter_type}: \[(.*?)\]", final_plan(scan_df)
                )[1]
            assert re.search(
                rf"(GreaterThanOrEqual\(day,|day#\d+ >= ){start.day}\)", pushed_filters
            )
            assert re.search(
                rf"(LessThanOrEqual\(day,|day#\d+ <= ){stop.day}\)", pushed_filters
            )
            assert rows(scan_df.select("filed")) == [
                (day,) for day in days if start <= day <= stop
            ]


def test_aqe_splits_skewed_title_with_many_referrers(spark, make_inputs):
    log = [make_request("Hot", url(f"Origin_{i}")) for i in range(5000)]
    inputs = make_inputs(**site(["Hot"]), webrequest=log)
    small_partition_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, small_partition_conf):
        lookups = SnapshotLookups.of(Snapshot.from_dumps(inputs.dumps))
        plan = final_plan(
            resolve_target_articles(count_pairs(page_views(inputs.requests)), lookups)
        )
    assert "skew=true" in plan


def test_join_on_prev_distributes_source_label_across_tasks(spark, separate_tasks):
    key_cols = [lit("en").alias("lang"), concat(lit("other-"), "name").alias("prev")]
    names_df = create_small_dataframe(spark, [("search",)], "name string").checkpoint()
    pairs_df = names_df.select(
        *key_cols, explode(sequence(lit(1), lit(4000))).alias("n")
    )
    joined_df = join_on_prev(
        pairs_df, names_df.select(*key_cols, lit(-4).alias("prev_id"))
    )
    assert joined_df.count() == 4000
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join_and_distributes_hot_key(
    spark, separate_tasks, how
):
    join_key = when(col("id") % 3 > 0, 0).otherwise(nullif(col("id"), lit(3)))
    facts_df = spark.range(3000).select("id", join_key.alias("key"))
    lookup_df = spark.range(0, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = skew_join(facts_df, lookup_df, ["key"], how)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.3


def test_balanced_join_distributes_hot_key_that_fits_in_one_task(spark, separate_tasks):
    facts_df = spark.range(3000).withColumn("key", greatest(col("id") - 2000, lit(0)))
    with settings(spark, {ROWS_PER_SHARD_SETTING: "50000"}):
        joined_df = balanced_join(facts_df, spark.range(1000).toDF("key"), ["key"])
    assert joined_df.count() == 3000 and largest_task_share(joined_df) < 0.4


@pytest.mark.parametrize("max_broadcast_rows", [100_000, 100])
def test_salts_all_hot_keys_regardless_of_broadcast_limit(
    spark, as_if_large, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(small_tables, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    facts_df = spark.range(1500 * 20).withColumn("key", col("id") % 1500)
    salted_df = HotKeys.find(facts_df, ["key"]).spread(facts_df)
    split_keys_df = (
        salted_df.groupBy("key").agg(count_distinct("salt").alias("n")).filter("n > 1")
    )
    assert split_keys_df.count() == 1500
    assert ("Broadcast" in final_plan(split_keys_df)) == (max_broadcast_rows > 1500)


def test_grid_join_emits_each_pair_once_and_balances_tasks(spark, separate_tasks):
    def make_join_input(value_col, group_sizes):
        records = [
            (key, i) for key, size in enumerate(group_sizes) for i in range(size)
        ]
        return create_small_dataframe(spark, records, f"key int, {value_col} int")

    left_df = make_join_input("a", [60, 40, 1, 1, 3])
    right_df = make_join_input("b", [70, 1, 50, 1])
    joined_df = grid_join(left_df, right_df, ["key"])
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.3


def test_range_join_is_exact_at_bucket_boundaries(spark):
    values = sorted(
        {
            max(2**power + offset, 1)
            for power in (0, 1, 3, 29, 62)
            for offset in (-1, 0, 1)
        }
    )
    ranges = [(0, low, high) for low in values for high in values]
    joined_df = range_join(
        create_small_dataframe(spark, ranges, "key int, low bigint, high bigint"),
        create_small_dataframe(
            spark, [(0, value) for value in values], "key int, value bigint"
        ),
        ["key"],
        "low",
        "high",
        "value",
    )
    assert rows(joined_df) == [
        (*r, v) for r in ranges for v in values if r[1] <= v <= r[2]
    ]


def test_ranks_large_group_across_tasks(spark, separate_tasks):
    rng = random.Random(0)
    records = [
        (max(rng.randrange(-40, 20), 0), rng.randrange(5), i) for i in range(3000)
    ]
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: (-record[1], record[2])):
        groups[record[0]].append(record)
    expected = [
        (*record, rank, len(group), sum(n for _, n, _ in group))
        for group in groups.values()
        for rank, record in enumerate(group, 1)
    ]
    df = create_small_dataframe(spark, records, "key int, n int, no int")
    ranked_df = rank_all(df, ["key"], [desc("n"), "no"], weight="n")
    assert rows(ranked_df) == sorted(expected)
    assert largest_task_share(ranked_df) < 0.5
    top_1500_df = top_k(df, ["key"], [desc("n"), "no"], 1500)
    assert rows(top_1500_df) == sorted(row[:4] for row in expected if row[3] <= 1500)


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(top_k(df, ["key"], ["id"], 3))
    )


def test_shared_hub_referrers_do_not_inflate_candidate_pairs(make_inputs):
    edges = [
        (prev, f"Title_{i}", 11)
        for i in range(200)
        for prev in [
            "Hub_A",
            "Hub_B",
            "Hub_C",
            *[f"Local_{i // 2}_{k}" for k in range(3)],
        ]
    ]
    referrer_lists = build_referrer_lists(
        make_inputs(past_releases=make_link_rows(edges)).releases, 3
    )
    assert generate_candidate_pairs(referrer_lists, 3, Fraction(1, 2)).count() == 100


@pytest.mark.parametrize("sizes", [[8], [3, 5, 9, 20, 35, 60]], ids=["even", "mixed"])
def test_similarity_join_is_exact_and_efficient_with_only_hub_referrers(
    make_inputs, sizes
):
    rng = random.Random(0)
    n_titles = 1000 if len(sizes) == 1 else 250
    referrer_sets = [
        set(rng.sample(range(100), rng.choice(sizes))) for _ in range(n_titles)
    ]
    for index, referrers in enumerate(referrer_sets[:60]):
        referrer_sets.append(
            set(rng.sample(sorted(referrers), len(referrers) // 2 + index % 2))
        )
    edges = [
        (f"Hub_{hub}", f"{index:04}", 11)
        for index, hubs in enumerate(referrer_sets)
        for hub in hubs
    ]
    releases_df = make_inputs(past_releases=make_link_rows(edges)).releases
    assert rows(related_articles(releases_df)) == [
        ("en", f"{i:04}", f"{j:04}", len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(referrer_sets), 2)
        if len(a & b) >= 3 and 2 * len(a & b) >= len(a | b)
    ]
    if len(sizes) == 1:
        # Matching on single referrers would generate about 80,000 candidate pairs.
        referrer_lists = build_referrer_lists(releases_df, 3)
        assert (
            find_signature_matches(referrer_lists, 3, Fraction(1, 2)).count() < 16_000
        )
        assert generate_candidate_pairs(referrer_lists, 3, Fraction(1, 2)).count() < 200


def test_broadcasts_summary_only_within_row_limit(spark, as_if_large):
    facts_df = spark.range(100)
    summary_df = spark.range(10)
    broadcast_join_df = facts_df.join(broadcast_if_small(summary_df, max_rows=10), "id")
    shuffle_join_df = facts_df.join(broadcast_if_small(summary_df, max_rows=9), "id")
    assert "Broadcast" in final_plan(
        broadcast_join_df
    ) and "Broadcast" not in final_plan(shuffle_join_df)
    assert rows(broadcast_join_df) == rows(shuffle_join_df) == rows(summary_df)
