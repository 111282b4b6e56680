import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from navflow.llm import embedding_dedup, queries
from navflow.llm.embedding_dedup import find_near_duplicate_vectors
from navflow.llm.sign_hashes import LshParams
from navflow.operators.skew import ROWS_PER_SHARD_SETTING
from navflow.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    row_multiset,
    connected_components,
    min_component_ids,
    with_conflicting_columns,
)
from tests.support import settings


def make_embeddings_df(spark, records):
    df = create_small_dataframe(
        spark, records, "vec_id long, embedding array<double>, label int"
    )
    return with_conflicting_columns(df).coalesce(3)


def random_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to the input unit vector."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def l2_normalize(vector):
    if not vector or None in vector or not np.isfinite(vector).all() or not any(vector):
        return None
    return np.array(vector) / math.hypot(*vector)


def brute_force(records):
    ids = [record[0] for record in records]
    unit_vectors = [l2_normalize(record[1]) for record in records]
    valid_indices = [
        i
        for i, vector in enumerate(unit_vectors)
        if vector is not None and records[i][2] is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (records[a][2], len(unit_vectors[a]))
        == (records[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    membership = zip(
        ids, min_component_ids(ids, connected_components(len(ids), edges)), strict=True
    )
    return Counter(
        (vec_id, degrees[i], min_id, vec_id == min_id)
        for i, (vec_id, min_id) in enumerate(membership)
    )


def test_degrees_and_components_match_brute_force_with_tiled_buckets(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    chain = [np.eye(24)[0]]
    for _ in range(40):
        chain.append(random_vector_at_cosine(rng, chain[-1], rng.uniform(0.92, 0.99)))
    cluster = [
        random_vector_at_cosine(rng, np.eye(24)[1], rng.uniform(0.95, 0.999))
        for _ in range(100)
    ]
    similar_rows = [
        (vector.tolist(), 0) for vector in chain + cluster + cluster[:3] * 10
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0],
    ] * 2
    edge_cases += [[1e200, 1e200], [1e-200, 1e-200], [1.0, 1.0, 0.0], [-1.0, -1.0]]
    labelled = similar_rows + [
        (vector, label) for vector in edge_cases for label in (0, 1, None)
    ]
    records = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    records += [
        records[0],
        (None, *similar_rows[50]),
        (None, None, None),
        (records[1][0], [3.0], 0),
    ]
    with settings(spark, {ROWS_PER_SHARD_SETTING: "1000"}):
        result_df = find_near_duplicate_vectors(
            make_embeddings_df(spark, records), miss_rate=1e-7
        )
        assert row_multiset(result_df, "*") == brute_force(records)


@pytest.mark.parametrize("n_bits", [6, 14])
def test_high_recall_just_above_threshold_and_no_matches_just_below(
    spark, monkeypatch, n_bits
):
    monkeypatch.setattr(embedding_dedup, "BITS_RANGE", (n_bits, n_bits))
    rng = np.random.default_rng(1)
    records = []
    for pair_id in range(600):
        first = l2_normalize(rng.standard_normal(64).tolist())
        second = random_vector_at_cosine(
            rng, first, 0.9301 if pair_id < 500 else 0.9299
        )
        records += [
            (2 * pair_id, first.tolist(), 0),
            (2 * pair_id + 1, second.tolist(), 0),
        ]
    dropped = (
        find_near_duplicate_vectors(make_embeddings_df(spark, records))
        .filter("NOT kept")
        .collect()
    )
    assert len(dropped) >= 498 and all(
        row.component_id + 1 == row.vec_id < 1000 for row in dropped
    )


def test_query_finds_known_pairs_including_one_exactly_at_threshold(spark, tmp_path):
    # The second vector has norm 100, so its cosine similarity to the first is exactly 0.93.
    vectors = [
        [1.0, 0, 0, 0, 0],
        [93.0, 35, 11, 2, 1],
        [80.0, 50, 11, 2, 1],
        [0, 0, 0, 0, 1.0],
    ]
    records = [(i, vector, 0) for i, vector in enumerate(vectors)] + [
        (4, vectors[0], 1)
    ]
    make_embeddings_df(spark, records).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.near_duplicate_vectors(spark, str(tmp_path))
    assert sorted(row_multiset(result_df, *result_df.columns[:3])) == [
        *[(0, 1, 0), (1, 2, 0), (2, 1, 0)],
        *[(3, 0, 3), (4, 0, 4)],
    ]


def test_anisotropic_vectors_need_few_exact_cosine_comparisons(spark, monkeypatch):
    rng, n_vectors = np.random.default_rng(2), 6000
    matrix = np.array(
        [
            random_vector_at_cosine(rng, np.eye(64)[0], math.sqrt(0.7))
            for _ in range(n_vectors)
        ]
    )
    matrix[:100] = [
        random_vector_at_cosine(rng, vector, 0.94) for vector in matrix[100:200]
    ]
    original_compare = embedding_dedup._compare
    comparison_dfs = []

    def spy_compare(*args):
        comparison_dfs.append(original_compare(*args))
        return comparison_dfs[0]

    monkeypatch.setattr(embedding_dedup, "_compare", spy_compare)
    records = [(i, vector, 0) for i, vector in enumerate(matrix.tolist())]
    result = (
        find_near_duplicate_vectors(make_embeddings_df(spark, records))
        .sort("vec_id")
        .toArrow()
    )
    assert (
        result["n_links"].to_pylist()
        == ((matrix @ matrix.T >= 0.93).sum(axis=1) - 1).tolist()
    )
    assert comparison_dfs[0].groupBy().sum("n_cosines").first()[0] < 0.02 * math.comb(
        n_vectors, 2
    )


def test_selects_longer_hashes_for_anisotropic_vectors(spark):
    schemes = [
        LshParams.design(n_bits, 0.93, 1e-4, seed=0, n_words=8)
        for n_bits in range(6, 31)
    ]
    isotropic_vectors = np.random.default_rng(4).standard_normal((50_000, 64)) / 8
    ids = np.arange(50_000)

    def select_n_bits(matrix):
        table = pa.table(
            {"fingerprint": ids, "label": 0 * ids, "embedding": list(matrix)}
        )
        vectors_df = spark.createDataFrame(table)
        return embedding_dedup._select_cheapest_scheme(
            schemes, vectors_df, len(matrix), sample_size=500
        ).n_bits

    assert (
        select_n_bits(isotropic_vectors)
        < 11
        < select_n_bits(isotropic_vectors + 1.5 * np.eye(64)[0])
    )


@pytest.mark.parametrize("n_bits", [6, 14, 20])
def test_lsh_miss_rate_is_close_to_target(n_bits):
    rng = np.random.default_rng(3)
    scheme = LshParams.design(n_bits, 0.93, miss_rate=0.1, seed=0)
    left_vectors = np.array(
        [l2_normalize(rng.standard_normal(512).tolist()) for _ in range(4000)]
    )
    right_vectors = np.array(
        [random_vector_at_cosine(rng, vector, 0.93) for vector in left_vectors]
    )
    diff_bits = scheme.sketch(left_vectors) ^ scheme.sketch(right_vectors)
    shares_bucket = ((diff_bits[:, None] & scheme.masks()) == 0).all(axis=2).any(axis=1)
    within_max_distance = np.bitwise_count(diff_bits).sum(axis=1) <= scheme.max_distance
    assert 0.87 < (shares_bucket & within_max_distance).mean() < 0.95


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
