"""Find near-duplicate vectors using random-hyperplane LSH and exact cosine similarity.

Hashing is implemented in :mod:`navflow.llm.sign_hashes`. Only sketches are shuffled to buckets, a
few hash tables at a time, and large buckets are split into tiles. Full vectors are joined only to
rows with a candidate in their tile. Each pair is compared in the first table where it collides, so
each link is counted once. Tasks emit per-vector link counts and a spanning forest instead of the
pairs, and the forests are merged using distributed connected components.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from navflow.arguments import ArgumentError
from navflow.llm.arrays import as_lists
from navflow.llm.components import with_components
from navflow.llm.sign_hashes import BOTH, HIGH, LOW, LshParams
from navflow.operators.skew import (
    MIN_ROWS_PER_SHARD,
    balanced_join,
    rows_per_shard,
    skew_join,
)
from navflow.session import shuffle_partitions
from navflow.sources.scratch import materialize, materialize_measuring
from navflow.sources.small_tables import MAX_BROADCAST_ROWS

# Hyperplanes per table and words per sketch are tuned on the pairwise angles of a sample.
BITS_RANGE = (6, 30)
SKETCH_WORDS = (4, 8, 16)
SAMPLE_SIZE = 2048

# Approximate costs of shuffling one word to a bucket and of fetching and comparing a vector pair,
# relative to comparing one word of two sketches.
_SENDING_COST, _CANDIDATE_COST = 200, 1000

# Tiles do an all-pairs comparison, so each side is smaller than a join shard by this factor.
_TILE_COST = 50

# Maximum number of hash tables per shuffle. Shuffle files are released after each batch of tables.
_TABLES_PER_WAVE = 16

# Target number of values in a batch of tiles.
_VALUES_PER_PACK = 1 << 21

# Pair density at which one matrix multiplication is faster than gathering rows pair by pair.
_DENSE_SHARE = 1 / 16

_TILE = ["table", "tile", "side"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    miss_rate: float = 1e-4,
    seed: int = 0,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity meets the threshold.

    Similarity is computed in double precision. A vector is never linked if it or its label is null,
    or if it is empty, all zeros, or contains a null or non-finite value. Otherwise, identical
    vectors are always linked. Each row is a separate vector regardless of id; rows with null ids
    are linked but never supply a component id. Other columns are ignored, and empty input returns
    no rows.

    Args:
        vectors: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        min_cosine: Similarity threshold. Pairs below it are never linked; pairs exactly at it
            may be.
        miss_rate: False negative probability for a pair at the threshold. More similar pairs are
            missed far less often. Determines the number of hash tables.
        seed: Random seed for the hyperplanes.
        sample_size: Maximum number of vectors sampled to tune the hash size. All vectors are still
            hashed, and the miss rate is unaffected.

    Returns:
        One row per input row, with ``vec_id``, ``n_links`` to other rows, ``component_id`` (the
        smallest reachable id) and ``kept`` (whether that is the row's own id).
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ArgumentError("min_cosine and miss_rate must be between 0 and 1")
    if sample_size < 1:
        raise ArgumentError("the sample must hold a vector")
    fingerprint = struct(
        *(xxhash64(lit(salt), "label", "embedding") for salt in (0, 1))
    )
    fingerprinted = vectors.select(
        "vec_id", "label", "embedding", fingerprint.alias("fingerprint")
    )
    valid_vectors = fingerprinted.filter(_is_valid_vector())
    distinct_vectors = valid_vectors.groupBy("fingerprint").agg(
        *(first(name).alias(name) for name in ("label", "embedding")),
        count("*").alias("n_copies"),
        F.min("vec_id").alias("first_id"),
    )
    points, (n_points, width) = materialize_measuring(
        distinct_vectors.withColumn("point", monotonically_increasing_id()),
        struct(count("*"), F.max(size("embedding"))),
    )
    schemes = [
        LshParams.design(n_bits, min_cosine, miss_rate, seed, n_words)
        for n_bits in range(BITS_RANGE[0], BITS_RANGE[1] + 1)
        for n_words in SKETCH_WORDS
    ]
    scheme = _select_cheapest_scheme(
        list(filter(None, schemes)), points, n_points, sample_size
    )
    forests = _compare(
        *_find_candidates(points, n_points, scheme), width or 1, scheme, min_cosine
    )
    edges = forests.select(col("point").alias("src"), col("root").alias("dst"))
    n_links = coalesce("n_links", lit(0)) + col("n_copies") - 1
    degrees = forests.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    nodes = points.join(degrees, "point", "left").select(
        "fingerprint",
        "first_id",
        n_links.alias("n_links"),
        col("point").alias("component"),
    )
    members = with_components(nodes, edges)
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = balanced_join(members, component_ids, ["component"])
    invalid_vectors = fingerprinted.filter(~_is_valid_vector()).select(
        "vec_id", lit(0), "vec_id"
    )
    return (
        balanced_join(
            valid_vectors.select("vec_id", "fingerprint"), assignments, ["fingerprint"]
        )
        .select("vec_id", "n_links", "component_id")
        .union(invalid_vectors)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _blocking_key() -> Column:
    """Hash the label and dimension, which must match for two vectors to be compared."""
    return xxhash64("label", size("embedding")).alias("space")


def _select_cheapest_scheme(
    schemes: list[LshParams], points: DataFrame, n_points: int, sample_size: int
) -> LshParams:
    """Select the LSH scheme with the lowest estimated shuffle and comparison cost.

    Vectors with similar directions fall into few buckets and have similar sketches, so they need
    longer hashes and sketches than the row count alone suggests.
    """
    sample_key = pmod(xxhash64("fingerprint"), lit(max(n_points, 1))).alias("chance")
    keyed_points = points.select(
        sample_key, "fingerprint", _blocking_key(), "embedding"
    )
    oversampled = keyed_points.filter(col("chance") < 2 * sample_size).orderBy(
        "chance", "fingerprint"
    )
    sample = oversampled.limit(sample_size).select("space", "embedding").toArrow()
    blocking_keys = sample["space"].to_numpy()
    angles = [np.zeros(0)]
    for key in np.unique(blocking_keys):
        matrix = _to_scaled_matrix(sample["embedding"].filter(blocking_keys == key))
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        angles.append(np.arccos(cosines.clip(-1, 1)) / np.pi)
    n_pairs, bin_edges = np.histogram(np.concatenate(angles), 200, (0, 1))
    pairs_per_vector = n_pairs * n_points / max(len(sample), 1) ** 2
    midpoints = (bin_edges[1:] + bin_edges[:-1]) / 2

    def cost_per_vector(scheme: LshParams) -> float:
        cost_per_word = (
            _SENDING_COST + pairs_per_vector @ (1 - midpoints) ** scheme.n_bits
        )
        n_candidates = pairs_per_vector @ scheme.pass_rates(midpoints)
        return (
            scheme.n_tables * scheme.n_words * cost_per_word
            + _CANDIDATE_COST * n_candidates
        )

    return min(schemes, key=cost_per_vector)


def _compute_sketch(scheme: LshParams) -> Column:
    @arrow_udf("array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            dims = pc.list_value_length(embeddings).to_numpy()
            words = np.empty((len(embeddings), scheme.n_words), np.uint64)
            for dim in np.unique(dims):
                dim_mask = dims == dim
                words[dim_mask] = scheme.sketch(
                    _to_scaled_matrix(embeddings.filter(dim_mask))
                )
            yield as_lists(
                words.view(np.int64).ravel(), scheme.n_words * np.arange(len(words) + 1)
            )

    return sketch("embedding").alias("sketch")


def _find_candidates(
    points: DataFrame, n_points: int, scheme: LshParams
) -> tuple[DataFrame, int]:
    """Return the tile rows in any candidate pair, joined to their vectors, and the row count."""

    def filter_candidates(batch: pa.Table) -> pa.Table:
        batch = _sort_by_tile(batch)
        is_candidate = np.zeros(len(batch), bool)
        for a, b in _iter_candidate_pairs(batch, scheme):
            is_candidate[a] = is_candidate[b] = True
        return batch.filter(is_candidate).drop_columns("pack")

    sketches = materialize(
        points.select("point", _blocking_key(), _compute_sketch(scheme))
    )
    n_passes = math.ceil(scheme.n_tables / _TABLES_PER_WAVE)
    pass_results = []
    for tables in np.array_split(np.arange(scheme.n_tables), n_passes):
        tiles, n_added = _split_into_tiles(
            _assign_buckets(sketches, scheme, tables.tolist()), n_points
        )
        batches = _batch_tiles(
            tiles, (n_points * len(tables) + n_added) * (scheme.n_words + 8)
        )
        candidates = batches.applyInArrow(filter_candidates, tiles.schema.toNullable())
        pass_results.append(materialize_measuring(candidates, count("*")))
    candidate_dfs, row_counts = zip(*pass_results, strict=True)
    vectors = points.select("point", "label", "embedding", "n_copies")
    return reduce(DataFrame.union, candidate_dfs).join(vectors, "point"), sum(
        row_counts
    )


def _assign_buckets(
    sketches: DataFrame, scheme: LshParams, tables: list[int]
) -> DataFrame:
    """Explode each sketch into one row per hash ``table`` and compute its ``bucket``."""
    masks = ", ".join(
        f"'{word}'" for word in scheme.masks().view(np.int64)[tables].ravel()
    )
    mask = expr(f"array({masks})").cast("array<long>")
    offset = (col("table") - tables[0]) * scheme.n_words
    signature = [
        col("sketch")[i].bitwiseAND(mask[offset + i]) for i in range(scheme.n_words)
    ]
    return sketches.withColumn("table", explode(lit(tables))).select(
        "point",
        "sketch",
        "table",
        xxhash64("space", "table", *signature).alias("bucket"),
    )


def _split_into_tiles(entries: DataFrame, n_points: int) -> tuple[DataFrame, int]:
    """Assign a ``tile`` to each pair of slices in a bucket, and count rows added by replication."""
    spark = entries.sparkSession
    rows_per_task = max(n_points // shuffle_partitions(spark), MIN_ROWS_PER_SHARD)
    slice_size = min(max(rows_per_shard(spark) // _TILE_COST, 2), rows_per_task)
    bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > slice_size)
    skewed_buckets, (n_skewed, n_added) = materialize_measuring(
        bucket_sizes.withColumn("n_slices", ceil(col("count") / slice_size)),
        struct(count("*"), F.sum(col("count") * (col("n_slices") - 1))),
    )
    if n_skewed <= MAX_BROADCAST_ROWS:
        entries = entries.join(broadcast(skewed_buckets), "bucket", "left")
    else:
        entries = skew_join(entries, skewed_buckets, ["bucket"], "left")
    n_slices = coalesce("n_slices", lit(1))
    other_slice = col("other")
    row_slice = pmod(xxhash64("point"), n_slices)
    tiles = entries.withColumn("other", explode(sequence(lit(0), n_slices - 1))).select(
        "point",
        "sketch",
        "table",
        xxhash64(
            "bucket", least(row_slice, other_slice), greatest(row_slice, other_slice)
        ).alias("tile"),
        when(row_slice == other_slice, BOTH)
        .when(row_slice < other_slice, LOW)
        .otherwise(HIGH)
        .alias("side"),
    )
    return tiles, n_added or 0


def _batch_tiles(tiles: DataFrame, n_values: int) -> GroupedData:
    """Group whole tiles into batches so that one Python UDF call handles many small tiles."""
    n_tasks = shuffle_partitions(tiles.sparkSession)
    n_batches = n_tasks * (n_values // (n_tasks * _VALUES_PER_PACK) + 1)
    batched_tiles = tiles.withColumn("pack", pmod("tile", lit(n_batches)).cast("int"))
    return batched_tiles.repartitionById(n_tasks, "pack").groupBy("pack")


def _sort_by_tile(batch: pa.Table) -> pa.Table:
    return batch.take(np.lexsort([batch[name].to_numpy() for name in reversed(_TILE)]))


def _iter_candidate_pairs(
    batch: pa.Table, scheme: LshParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sketches = _lists_to_matrix(batch["sketch"]).view(np.uint64)
    return scheme.candidates(sketches, *(batch[name].to_numpy() for name in _TILE))


def _compare(
    candidates: DataFrame, n_rows: int, width: int, scheme: LshParams, min_cosine: float
) -> DataFrame:
    """Compute ``n_links``, ``n_cosines`` and the spanning tree ``root`` per batch and ``point``."""

    def compare_batch(batch: pa.Table) -> pa.Table:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        groups = (_sort_by_tile(batch.filter(dims == dim)) for dim in np.unique(dims))
        return pa.concat_tables(
            _link_similar_vectors(group, scheme, min_cosine) for group in groups
        )

    batches = _batch_tiles(candidates, n_rows * (width + scheme.n_words))
    schema = "point long, n_links long, n_cosines long, root long"
    return materialize(batches.applyInArrow(compare_batch, schema))


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Build a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    matrix = _lists_to_matrix(embeddings).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _link_similar_vectors(
    batch: pa.Table, scheme: LshParams, min_cosine: float
) -> pa.Table:
    matrix = _to_scaled_matrix(batch["embedding"])
    n_copies = batch["n_copies"].to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    labels = pc.index_in(batch["label"], batch["label"].unique()).to_numpy()
    points, nodes = np.unique_inverse(batch["point"].to_numpy())
    n_links, n_cosines = np.zeros((2, len(points)), np.int64)
    # Root each tree at its smallest point so that forests are consistent across batches.
    roots = np.arange(len(points))
    for a, b in _iter_candidate_pairs(batch, scheme):
        np.add.at(n_cosines, nodes[a], 1)
        is_similar = _dot_products(matrix, a, b) / (norms[a] * norms[b]) >= min_cosine
        is_link = is_similar & (labels[a] == labels[b])
        a, b = a[is_link], b[is_link]
        np.add.at(n_links, nodes[a], n_copies[b])
        np.add.at(n_links, nodes[b], n_copies[a])
        roots = _merge(roots, nodes[a], nodes[b])
    columns = [points, n_links, n_cosines, points[roots]]
    return pa.table(columns, ["point", "n_links", "n_cosines", "root"])


def _dot_products(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the dot product of each pair of rows indexed by ``a`` and ``b``."""
    left = matrix[a.min() : a.max() + 1]
    right = matrix[b.min() : b.max() + 1]
    if len(a) >= _DENSE_SHARE * len(left) * len(right):
        return (left @ right.T)[a - a.min(), b - b.min()]
    n_chunks = len(a) * matrix.shape[1] // _VALUES_PER_PACK + 1
    chunks = zip(np.array_split(a, n_chunks), np.array_split(b, n_chunks), strict=True)
    return np.concatenate(
        [np.vecdot(matrix[a_chunk], matrix[b_chunk]) for a_chunk, b_chunk in chunks]
    )


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair of nodes in a union-find forest, keeping all paths fully compressed."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
