"""Tests that hard negative mining matches brute force and the index prunes by score bounds."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, struct

from navflow.llm import hard_negatives
from navflow.llm.hard_negatives import (
    ShardedIndex,
    mine_hard_negatives,
    with_positive_windows,
)
from navflow.llm.multi_index import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    Codebooks,
    Shard,
    Vectors,
    cell_order,
)
from navflow.sources.small_tables import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import sort_rows, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def table(spark, records):
    conflicting_cols = {
        name: lit("extra") for name in ("no", "vector", "is_anchor", "rank", "cell")
    }
    return with_conflicting_columns(
        create_small_dataframe(spark, records, EMBEDDINGS_SCHEMA)
    ).withColumns(conflicting_cols)


def make_clustered_vectors(n_rows, n_dims, n_clusters, noise_std):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, n_dims))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(n_clusters, size=n_rows)] + rng.normal(
        0, noise_std, (n_rows, n_dims)
    )


def brute_force(records, anchor_stride):
    valid_records = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in records
        if label is not None and vector is not None and None not in vector
        if sum((256 * x) ** 2 for x in vector) < 2**62
    ]
    triplets = []
    for i, (anchor_id, anchor, label) in enumerate(valid_records):
        if anchor_id is None or anchor_id % anchor_stride:
            continue
        scored = [
            (sum(map(int.__mul__, anchor, vector)), vec_id, other_label == label)
            for vec_id, vector, other_label in valid_records[:i]
            + valid_records[i + 1 :]
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        for positive_score, positive_id, _ in [hit for hit in scored if hit[2]][:5]:
            negatives = [
                hit
                for hit in scored
                if not hit[2] and 4 * positive_score <= 5 * hit[0] <= 5 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(negatives[:5], 1):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sort_rows(triplets)


def test_cell_order_yields_each_cell_once_by_descending_bound():
    first_bounds = np.array([3.0, 9.0, 3.0])
    second_bounds = np.array([0.5, -4.0, 7.0, 0.5])
    cells = list(cell_order(first_bounds, second_bounds))
    assert sorted(cells) == sorted(
        (a + b, i) for i, (a, b) in enumerate(product(first_bounds, second_bounds))
    )
    assert [bound for bound, _ in cells] == sorted(
        (bound for bound, _ in cells), reverse=True
    )


def test_shard_search_is_exact_and_prunes_most_rows_on_clustered_data():
    quantized = np.floor(256 * make_clustered_vectors(20_000, 32, 24, 0.02)).astype(
        np.int32
    )
    vectors = Vectors(
        quantized, np.zeros(len(quantized), int), np.arange(len(quantized))
    )
    codebooks = Codebooks.fit(quantized[:4000], 64)
    shard = Shard(codebooks, vectors, codebooks.cells(quantized))
    min_scores = np.full((200, 1), LOWEST_SCORE)
    max_scores = np.full((200, 1), HIGHEST_SCORE)
    _, _, top_ids = shard.search(
        vectors[:200], min_scores, max_scores, 5, same_label=True
    )

    scores = quantized[:200].astype(float) @ quantized.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        top_ids.tolist() == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert shard.n_scored < 0.2 * scores.size


def test_routing_prunes_shards_outside_query_score_window(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", 2)
    quantized = (
        np.floor(256 * make_clustered_vectors(3000, 16, 12, 0.02)).astype(int).tolist()
    )
    records = [(i, i, 0, vector) for i, vector in enumerate(quantized)]
    vectors_df = create_small_dataframe(
        spark, records, "no long, vec_id long, label int, vector array<int>"
    )
    index = ShardedIndex.build(vectors_df, 16, 1000, rows_per_shard=100)
    queries_df = vectors_df.withColumn(
        "windows", array(struct(lit(60_000).alias("low")))
    )
    (avg_fanout,) = index.route(queries_df, lit(0)).agg(avg(F.size("shards"))).first()
    assert index.n_shards == 30 and 0 < avg_fanout < 10


def test_anchors_with_rare_labels_avoid_full_index_scan(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", 2)
    # Most labels have two similar vectors, like a question-answer pair. The rest are singletons.
    quantized = np.floor(256 * make_clustered_vectors(1600, 16, 12, 0.02)).astype(int)
    vectors = [*quantized.tolist(), *(quantized[:1400] + 1).tolist()]
    records = [
        (i, i, i % 1600, i % 10 == 0, vector) for i, vector in enumerate(vectors)
    ]
    schema = "no long, vec_id long, label int, is_anchor boolean, vector array<int>"
    vectors_df = create_small_dataframe(spark, records, schema)
    index = ShardedIndex.build(vectors_df, 16, 1000, rows_per_shard=100)
    anchors_df = vectors_df.filter("is_anchor").withColumnRenamed("no", "anchor")
    routed_df = index.route(with_positive_windows(anchors_df, vectors_df, 5), lit(0))
    avg_fanout = dict(
        routed_df.groupBy(col("label") < 1400).agg(avg(F.size("shards"))).collect()
    )
    assert index.n_shards == 30 and 0 < avg_fanout[True] < 10 and avg_fanout[False] == 0


def test_small_label_groups_match_brute_force(spark):
    labels = [
        f"{size} {group}"
        for size in range(1, 9)
        for group in range(8)
        for _ in range(size)
    ]
    vectors = make_clustered_vectors(len(labels), 6, 3, 0.2).tolist()
    records = [(i, vectors[i][: 6 - i % 2], label) for i, label in enumerate(labels)]
    triplets_df = mine_hard_negatives(
        table(spark, records), col("vec_id") % 3 == 0, rows_per_shard=50
    )
    expected = brute_force(records, 3)
    assert rows(triplets_df) == expected and len(expected) > 500


@pytest.mark.parametrize("rows_per_shard", [None, 70])
def test_edge_case_vectors_match_brute_force(spark, monkeypatch, rows_per_shard):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", 16)
    if rows_per_shard:
        monkeypatch.setattr(hard_negatives, "VALUES_PER_SHARD", 400)
    rng = np.random.default_rng(1)
    # Coarsely quantized vectors produce many score ties, including at score window boundaries.
    coarse_vectors = rng.integers(-2, 3, (300, 7)) / 256
    vectors = [
        *make_clustered_vectors(500, 7, 9, 0.1).tolist(),
        *coarse_vectors.tolist(),
        *[[0.5] * 7] * 300,
    ]
    records = [
        (i, vector, f"label {rng.integers(4)}") for i, vector in enumerate(vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 7,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [1e30],
        [0.3, -0.2],
    ]
    edge_cases += [[-4e6 - step / 256, 3.0] for step in range(4)]
    records += [
        (2000 + 10 * i, vector, f"label {i % 2}") for i, vector in enumerate(edge_cases)
    ]
    records += [
        records[0],
        records[1],
        (10, vectors[11], "label 0"),
        (None, vectors[0], "label 1"),
    ]
    records += [
        (3000, vectors[0], None),
        (3010, vectors[0], "alone"),
        (-10, vectors[5], "label 2"),
    ]
    records += [
        (3020, vectors[0], "opposed"),
        (3030, [-x for x in vectors[0]], "opposed"),
    ]

    is_anchor = col("vec_id") % 10 == 0
    triplets_df = mine_hard_negatives(
        table(spark, records), is_anchor, rows_per_shard=rows_per_shard
    )
    expected = brute_force(records, 10)
    assert rows(triplets_df) == expected and len(expected) > 2000


@pytest.mark.parametrize(
    "records",
    [
        [],
        [(1, [1.0], "a")],
        [(0, [1.0], "a")],
        [(0, [], "a"), (1, [], "a"), (2, [], "b")],
    ],
    ids=["no rows", "no anchor", "one row", "no components"],
)
def test_minimal_inputs_return_expected_rows_and_schema(spark, records):
    triplets_df = mine_hard_negatives(table(spark, records), col("vec_id") == 0)
    assert rows(triplets_df) == brute_force(records, 10)
    assert [dtype for _, dtype in triplets_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]


def test_margin_excludes_negatives_scoring_close_to_positive(spark):
    scores = [100, 96, 95, 90, 80, 79]
    records = [
        (0, [1.0], 0),
        (1, [100.0], 0),
        *((score, [float(score)], 1) for score in scores),
    ]
    df = create_small_dataframe(
        spark, records, "vec_id long, embedding array<double>, label int"
    )
    triplets_df = mine_hard_negatives(df, df.vec_id == 0, scale=1, most_share=0.95)
    assert [row.negative_score for row in triplets_df.sort("rank").collect()] == [
        95,
        90,
        80,
    ]
