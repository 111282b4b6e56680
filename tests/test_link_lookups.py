"""Shuffle volume and skew in joins on the links table, the largest after the request log."""

import pytest
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id

from navflow.cli import main
from navflow.operators.bloom import MAX_WORDS_SETTING, apply_bloom_filter
from navflow.operators.pages import (
    Snapshot,
    denormalize_pagelinks,
    denormalize_redirects,
    resolve_link_redirects,
)
from navflow.operators.pairs import annotate_link_type, join_on_prev_bucketed
from navflow.operators.skew import find_hot_key_hashes, lookup_join
from navflow.plans import snapshots
from navflow.plans.snapshots import load_snapshots, rebucket_snapshots, read_snapshot
from navflow.plans.transitions import SnapshotLookups, to_transitions
from navflow.sources.inputs import Dumps
from navflow.sources.scratch import materialize
from navflow.sources.small_tables import reads_little
from navflow.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    sum_plan_metric,
    plan_nodes,
    rows,
    settings,
    site,
    stages_run,
    fail_on_nth_call,
)

N_PAGES, N_LINKS = 10_000, 200_000


@pytest.fixture(scope="module")
def plain(spark):
    """A session with Spark's default skew settings and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def dumps(plain):
    """Dumps for two editions. Every tenth page redirects, and 20% of links target one redirect."""

    def make_table(n_rows, *columns):
        return materialize(plain.range(n_rows).selectExpr(*columns))

    lang_expr = "if(id % 10 = 3, 'ar', 'en') AS lang"
    return Dumps(
        make_table(
            N_PAGES,
            "id + 1 AS page_id",
            "0 AS page_namespace",
            "id % 10 = 0 AS page_is_redirect",
            "'Title_' || id AS page_title",
            lang_expr,
        ),
        make_table(
            N_PAGES // 10,
            "10 * id + 1 AS rd_from",
            "0 AS rd_namespace",
            "'Title_' || (10 * id + 1) AS rd_title",
            "'en' AS lang",
        ),
        make_table(
            N_LINKS,
            f"id % {N_PAGES} + 1 AS pl_from",
            "0 AS pl_namespace",
            f"'Title_' || if(id < {N_LINKS // 5}, 0, pmod(hash(id), {N_PAGES})) AS pl_title",
            lang_expr,
        ),
    )


@pytest.fixture(scope="module")
def pairs(plain, dumps):
    """Traffic along the links of a few pages, between other pages, and from an external source."""
    linked_pairs = dumps.pagelinks.filter("pl_from <= 200").selectExpr(
        "lang", "'Title_' || (pl_from - 1) AS prev", "pl_title AS curr"
    )
    prev_expr = "if(page_id < 99, 'Title_7', 'other-search')"
    other_pairs = dumps.pages.selectExpr("lang", prev_expr, "page_title")
    return materialize(
        linked_pairs.union(other_pairs).distinct().withColumn("n", lit(11).cast("long"))
    )


@pytest.fixture(scope="module")
def loaded(plain, dumps, tmp_path_factory):
    warehouse = Warehouse(plain, str(tmp_path_factory.mktemp("warehouse")))
    load_snapshots(dumps, warehouse, ["ar", "en", "fa"], n_buckets=6)
    return warehouse


def count_shuffled_rows(df, column):
    """Count the rows written by shuffles whose output includes the column."""
    shuffles = [node for node, _ in plan_nodes(df) if node.nodeName() == "Exchange"]
    matching = [node for node in shuffles if column in node.output().toString()]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in matching
    )


def largest_task_share(df):
    """Return the largest fraction of any large shuffle's bytes that falls in one partition."""
    stages = [
        node for node, _ in plan_nodes(df) if node.nodeName() == "ShuffleQueryStage"
    ]
    stage_sizes = [
        list(stage.mapStats().get().bytesByPartitionId()) for stage in stages
    ]
    return max(max(sizes) / sum(sizes) for sizes in stage_sizes if sum(sizes) > 20_000)


@pytest.mark.parametrize("langs", [["en"], ["ar", "en", "fa"]])
def test_bucketed_snapshot_is_joined_without_shuffle(dumps, pairs, loaded, langs):
    lang_pairs = pairs.filter(col("lang").isin(langs))
    result = to_transitions(lang_pairs, read_snapshot(loaded, langs))
    scan_ancestors = [
        [node.nodeName() for node in ancestors]
        for scan, ancestors in plan_nodes(result)
        if scan.nodeName().startswith("Scan") and "buckets_" in scan.nodeName()
    ]
    assert len(scan_ancestors) == 3 * len(langs)
    for names in scan_ancestors:
        assert "Exchange" not in names[: names.index("SortMergeJoin")]
    assert rows(result) == rows(to_transitions(lang_pairs, Snapshot.from_dumps(dumps)))
    assert {row.type for row in result.collect()} == {"link", "other", "external"}


def test_rebucket_aligns_separately_loaded_editions(
    plain, dumps, pairs, tmp_path, capsys
):
    def run_both_editions():
        result = to_transitions(pairs, read_snapshot(warehouse, ["ar", "en"]))
        scan_ancestors = [
            [node.nodeName() for node in ancestors]
            for scan, ancestors in plan_nodes(result)
            if scan.nodeName().startswith("Scan") and "buckets_" in scan.nodeName()
        ]
        is_shuffled = any(
            "Exchange" in names[: names.index("SortMergeJoin")]
            for names in scan_ancestors
        )
        return is_shuffled, rows(result)

    warehouse = Warehouse(plain, str(tmp_path))
    load_snapshots(dumps, warehouse, ["en"], n_buckets=3)
    load_snapshots(dumps, warehouse, ["ar"], n_buckets=5)
    is_shuffled, expected = run_both_editions()
    assert is_shuffled

    main(["rebucket", "--warehouse", warehouse.root, "--buckets", "5"])
    assert capsys.readouterr().out.split() == ["en_link_index", "en_title_index"]
    assert run_both_editions() == (False, expected)

    load_snapshots(dumps, warehouse, ["ar"])
    assert rebucket_snapshots(warehouse, 5) == [] and list(warehouse.commits()) == [
        1,
        2,
        3,
        4,
    ]


def test_source_label_does_not_skew_bucketed_join(pairs, loaded):
    origins = SnapshotLookups.of(read_snapshot(loaded, ["en"])).origins
    assert largest_task_share(join_on_prev_bucketed(pairs, origins)) < 0.25


def test_failed_load_leaves_previous_snapshot_intact(
    make_inputs, warehouse, monkeypatch
):
    load_snapshots(make_inputs(**site("AB", links=["AB"])).dumps, warehouse, ["en"])
    new_dumps = make_inputs(**site("ABC", links=["BA"])).dumps
    fail_on_nth_call(monkeypatch, snapshots, "_write", call_no=5)
    with pytest.raises(Stopped):
        load_snapshots(new_dumps, warehouse, ["en"])
    old_snapshot = read_snapshot(warehouse, ["en"])
    assert old_snapshot.pages.count() == 2 and rows(old_snapshot.links()) == [
        ("en", 1, 2)
    ]

    load_snapshots(new_dumps, warehouse, ["en"], ["pagelinks"])
    assert rows(read_snapshot(warehouse, ["en"]).links()) == [("en", 2, 1)]
    assert rows(old_snapshot.links()) == [("en", 1, 2)]


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(10**6, 0.02), (120, 0.35), (100, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(plain, max_words, most_others):
    with settings(plain, {MAX_WORDS_SETTING: str(max_words)}):
        filtered = apply_bloom_filter(
            plain.range(100_000), ["id"], plain.range(0, 100_000, 50), 2000
        )
    assert filtered.filter("id % 50 = 0").count() == 2000
    assert filtered.count() - 2000 <= most_others * 98_000
    assert sum_plan_metric(filtered, "BroadcastExchange", "numOutputRows") <= max_words


def test_only_candidate_links_are_shuffled(dumps):
    snapshot = Snapshot.from_dumps(dumps)
    all_links = snapshot.links_for_lookup()
    followed = all_links.filter("pl_from_page_id <= 500 AND pl_to_page_id % 4 = 0")
    with_extra_pairs = followed.union(
        followed.select("lang", "pl_to_page_id", lit(2)).limit(9)
    )
    lookup_keys = materialize(with_extra_pairs.toDF("lang", "prev_id", "curr_id"))

    unfiltered = annotate_link_type(lookup_keys, all_links)
    prefiltered = annotate_link_type(
        lookup_keys, snapshot.links_among(lookup_keys, lookup_keys.count(), 500)
    )
    assert rows(prefiltered) == rows(unfiltered)
    assert (
        count_shuffled_rows(prefiltered, "pl_from")
        < count_shuffled_rows(unfiltered, "pl_from") / 20
    )


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_lookup_join_matches_regular_join_without_shuffling_hot_keys(plain, how):
    key = expr("CASE id % 5 WHEN 0 THEN 2 WHEN 1 THEN 1 WHEN 2 THEN NULL ELSE id END")
    facts = plain.range(60_000).select("id", key.alias("key"))
    lookup = plain.range(0, 2000, 2).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(facts, lookup, ["key"], how)
    assert rows(joined) == rows(facts.join(lookup, "key", how))
    assert count_shuffled_rows(joined, "id") == 24_000


def test_table_is_small_only_below_broadcast_threshold(plain, tmp_path):
    path = str(tmp_path / "100% of a table")
    plain.range(10_000).write.parquet(path)
    for threshold, is_small in {
        "10485760b": True,
        "1MB": True,
        "1k": False,
        "-1": False,
    }.items():
        with settings(plain, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert reads_little(plain.read.parquet(path)) == is_small
            assert not reads_little(plain.range(10**12))


def test_hot_link_target_does_not_skew_partitions(dumps):
    links = denormalize_pagelinks(dumps.pagelinks, dumps.pages)
    links_as_redirects = dumps.pagelinks.toDF(*dumps.redirects.columns)
    materialized_links = materialize(links)
    redirects = denormalize_redirects(dumps.redirects, dumps.pages)
    for edges, is_hot_target in [
        (links, col("pl_to_page_id") == 1),
        (
            denormalize_redirects(links_as_redirects, dumps.pages),
            col("rd_to_page_id") == 1,
        ),
        (
            resolve_link_redirects(materialized_links, redirects),
            col("pl_to_page_id") == 2,
        ),
    ]:
        partition_counts = edges.groupBy(spark_partition_id()).agg(
            count_if(is_hot_target)
        )
        sizes = [n_rows for _, n_rows in partition_counts.collect()]
        assert sum(sizes) >= 0.18 * N_LINKS and max(sizes) <= N_LINKS / 8
        assert largest_task_share(partition_counts) < 0.15


def test_hot_link_targets_and_sources_are_detected_in_one_scan(plain, dumps):
    snapshot = Snapshot.from_dumps(dumps)
    with stages_run(plain) as stages:
        links = snapshot.links()
    # Pages and redirects are also scanned to look up the hot target.
    assert sum(stage.inputRecords() for stage in stages) < N_LINKS + 4 * N_PAGES
    assert count_shuffled_rows(links, "pl_from#") < 0.85 * N_LINKS


def test_hot_keys_are_detected_per_key_set(plain):
    facts = plain.range(60_000).selectExpr(
        "if(id % 5 = 0, 7, id) AS repeated", "if(id % 4 = 0, NULL, id) AS missing", "id"
    )
    key_sets = [[name] for name in facts.columns]
    seven_hash, null_hash = plain.sql(
        "SELECT xxhash64(7L), xxhash64(CAST(NULL AS BIGINT))"
    ).first()
    assert find_hot_key_hashes(facts, *key_sets) == [[seven_hash], [null_hash], []]
    assert find_hot_key_hashes(facts.limit(0), *key_sets) == [[], [], []]
