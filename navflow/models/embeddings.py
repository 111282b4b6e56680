"""Compute article embeddings by orthogonal iteration on the navigation graph.

Randomly initialized vectors are averaged with their neighbours', which pulls connected titles
together. Every few steps, each edition's vectors are centred and whitened to keep them from
collapsing. The last dimension encodes node degree, which places a hub close to each of its
neighbours without placing them close to each other. The model is fully distributed, and each step
is one pass over the edges.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt, xxhash64

from navflow.arguments import ArgumentError
from navflow.graph.blocks import Arrays, MessageSpec, in_blocks
from navflow.graph.structure import Graph, add_reverse_edges
from navflow.sources.scratch import IterationState, materialize
from navflow.sources.small_tables import create_small_dataframe

STEPS_PER_PASS = 3

# Value of the last dimension for a title of mean degree; the others together have unit norm.
POPULARITY_WEIGHT = 1.5

# The final pass whitens only partially. Full whitening would give each noise dimension the same
# weight as the few dimensions that separate topics.
FINAL_WHITENING_STRENGTH = 0.5

# Capped because each edition's whitening matrix is broadcast to every executor.
MAX_EDITIONS = 10_000


def article_embeddings(
    releases: DataFrame, dimensions: int = 16, passes: int = 4, seed: int = 0
) -> DataFrame:
    """Compute a unit-norm embedding per title, so titles read together have similar vectors."""
    graph = Graph.of_movement(releases)
    edges = materialize(add_reverse_edges(graph.edges).drop("weight").distinct())
    degrees = edges.groupBy(col("src").alias("id")).agg(
        count("*").alias("n_neighbours")
    )
    nodes = materialize(graph.nodes.join(degrees, "id"))
    dim_cols = [f"x{dim}" for dim in range(dimensions - 1)]
    vectors = nodes.withColumns({dim: _seeded_uniform(dim, seed) for dim in dim_cols})

    def add_neighbour_mean(block: pa.Table, sums: Arrays) -> Arrays:
        n_neighbours = block["n_neighbours"].to_numpy()
        return {
            dim: block[dim].to_numpy() + sums[dim] / n_neighbours for dim in dim_cols
        }

    state = IterationState()
    with in_blocks(Graph(nodes, edges), MessageSpec(dim_cols)) as propagate:
        for pass_no in range(1, passes + 1):
            vectors = vectors.select("id", "lang", "n_neighbours", *dim_cols)
            smoothed = state.advance(
                _l2_normalize(
                    propagate(vectors, [add_neighbour_mean] * STEPS_PER_PASS), dim_cols
                )
            )
            strength = FINAL_WHITENING_STRENGTH if pass_no == passes else 1.0
            vectors = _l2_normalize(_whiten(smoothed, dim_cols, strength), dim_cols)

    popularity = POPULARITY_WEIGHT * sqrt(col("n_neighbours") / col("mean_neighbours"))
    embedding_cols = [*dim_cols, "popularity"]
    return (
        _l2_normalize(vectors.withColumn("popularity", popularity), embedding_cols)
        .join(nodes.select("id", "title"), "id")
        .select(
            "lang", "title", "n_neighbours", array(*embedding_cols).alias("embedding")
        )
    )


def _seeded_uniform(dim: str, seed: int) -> Column:
    """Hash the title, dimension and seed to a value in [-1, 1], so runs are reproducible."""
    return xxhash64("title", lit(dim), lit(seed)) / float(2**63)


def _l2_normalize(vectors: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    """Scale the vectors to unit length, leaving zero vectors unchanged."""
    squared_norm = " + ".join(f"{dim} * {dim}" for dim in dim_cols)
    return (
        vectors.withColumn("length", F.expr(f"sqrt({squared_norm}) + 1e-300"))
        .withColumns({dim: col(dim) / col("length") for dim in dim_cols})
        .drop("length")
    )


def _whiten(vectors: DataFrame, dim_cols: Sequence[str], strength: float) -> DataFrame:
    """Centre and whiten each edition's vectors, and add a ``mean_neighbours`` column."""
    n = len(dim_cols)
    second_moments = ", ".join(
        f"avg({min(a, b)} * {max(a, b)})" for a in dim_cols for b in dim_cols
    )
    moments = (
        vectors.groupBy("lang")
        .agg(
            avg("n_neighbours"),
            array(*map(avg, dim_cols)),
            F.expr(f"array({second_moments})"),
        )
        .head(MAX_EDITIONS + 1)
    )
    if len(moments) > MAX_EDITIONS:
        raise ArgumentError(f"embeddings are made for {MAX_EDITIONS} editions at most")
    transforms = create_small_dataframe(
        vectors.sparkSession,
        [
            (*row[:2], *_compute_whitening_transform(*row[2:], strength))
            for row in moments
        ],
        "lang string, mean_neighbours double, matrix array<double>, shift array<double>",
    )
    dot_products = (
        " + ".join(f"matrix[{i * n + j}] * {dim_cols[j]}" for j in range(n))
        for i in range(n)
    )
    whitened = {
        dim_cols[i]: F.expr(f"{expr} - shift[{i}]")
        for i, expr in enumerate(dot_products)
    }
    return (
        vectors.join(broadcast(transforms), "lang")
        .withColumns(whitened)
        .drop("matrix", "shift")
    )


def _compute_whitening_transform(
    mean: list[float], second_moments: list[float], strength: float
) -> tuple[list[float], list[float]]:
    """Return the flattened matrix power ``covariance^(-strength/2)`` and the transformed mean."""
    covariance = np.reshape(second_moments, (len(mean), -1)) - np.outer(mean, mean)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    # Clamp the eigenvalues to avoid amplifying rounding errors in zero-variance directions.
    matrix = (
        eigenvectors / np.maximum(eigenvalues, 1e-9) ** (strength / 2) @ eigenvectors.T
    )
    return matrix.ravel().tolist(), (matrix @ mean).tolist()
