"""Mine hard negatives: rows with another label that score almost as high as an anchor's positives.

The search is exact and uses the index in :mod:`navflow.llm.multi_index`. Cells are concatenated and
split into equal-sized shards, so a large cell spans several shards. Each anchor first probes the
shard with the highest score upper bound. Those hits tighten the lower bounds of its score windows,
and a second pass probes only the shards whose upper bound reaches one of them. Work is split into
tiles, each pairing one shard with one block of the queries routed to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from navflow.arguments import ArgumentError
from navflow.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from navflow.llm.multi_index import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    Codebooks,
    Shard,
    Vectors,
)
from navflow.operators.ranking import top_k
from navflow.session import shuffle_partitions
from navflow.sources.scratch import (
    IterationState,
    materialize,
    materialize_measuring,
    scratch_scope,
)
from navflow.sources.small_tables import broadcast_if_small, create_small_dataframe

SAMPLE_SIZE = 20_000
ROWS_PER_CELL = 128
MAX_CODEWORDS = 512

# Approximate maximum number of vector components in a shard or a query block.
VALUES_PER_SHARD = 1 << 21
_MIN_ROWS_PER_SHARD = 4096
_QUERIES_PER_SEARCH = 512

_RESULT = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)
_HITS = "anchor long, slot long, score long, vec_id long"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    least_share: float = 0.8,
    scale: int = 256,
    sample_size: int = SAMPLE_SIZE,
    rows_per_shard: int | None = None,
    most_share: float = 1.0,
) -> DataFrame:
    """Find the top-scoring hard negatives for each anchor-positive pair.

    Each component ``x`` is quantized to ``floor(scale * x)``, and scores are integer inner
    products. Rows rank by descending score, then ascending ID with nulls last. An anchor's
    positives are the top rows with the same label, excluding itself. A negative has a different
    label and scores between ``least_share`` and ``most_share`` times the positive's score,
    inclusive, so a positive that scores below zero has no negatives.

    A row is excluded if its label or vector is null, if any component is null or non-finite, or if
    its scaled norm is at least 2**31, where scores could overflow. Shorter and empty vectors are
    zero-padded. Rows with null or duplicate IDs are included. Other columns are ignored, and input
    with no rows or no anchors returns no rows.

    Args:
        embeddings: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        is_anchor: Predicate that selects the anchor rows.
        n_positives: Maximum number of positives per anchor.
        n_negatives: Maximum number of negatives per positive.
        least_share: Lower bound of the score window, as a fraction (0 to 1) of the positive score.
        scale: Quantization steps per unit.
        sample_size: Maximum number of rows used to fit the codebooks. Does not limit indexing.
        rows_per_shard: Shard size, derived by default from the task count and vector dimension.
            Neither this nor the sample affects the result.
        most_share: Upper bound of the score window. Rows that score nearly as high as a positive
            are often mislabelled positives, and a value such as 0.95 excludes them.

    Returns:
        A DataFrame with ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``.
    """
    min_ratio, max_ratio = (
        Fraction(ratio).limit_denominator(10_000) for ratio in (least_share, most_share)
    )
    if (
        min(n_positives, n_negatives, sample_size) < 1
        or not 0 <= min_ratio <= max_ratio <= 1
    ):
        raise ArgumentError(
            "counts must be positive, and 0 <= least_share <= most_share <= 1"
        )
    result = IterationState()
    with scratch_scope():
        metrics = struct(count_if("is_anchor"), F.max(size("vector")))
        quantized = _quantize_embeddings(embeddings, is_anchor, scale)
        rows, (n_anchors, dim) = materialize_measuring(quantized, metrics)
        if not n_anchors:
            return create_small_dataframe(embeddings.sparkSession, [], _RESULT)
        # Duplicate vectors tie on score, so only the first few per label can appear in the results.
        max_copies = max(n_positives + 1, n_negatives)
        candidates = top_k(
            rows, ["label", "vector"], [asc_nulls_last("vec_id"), "no"], max_copies
        )
        index = ShardedIndex.build(
            candidates.drop("rank"), dim, sample_size, rows_per_shard
        )

        anchors = rows.filter("is_anchor").withColumnRenamed("no", "anchor")
        positive_queries = with_positive_windows(anchors, rows, n_positives)
        positives = materialize(
            index.search(positive_queries, n_positives, same_label=True)
        )
        negative_queries = anchors.join(
            _build_negative_windows(positives, min_ratio, max_ratio), "anchor"
        )
        negatives = index.search(negative_queries, n_negatives, same_label=False)
        with_anchor_ids = positives.join(
            anchors.select("anchor", col("vec_id").alias("id")), "anchor"
        )
        pairs = with_anchor_ids.select(
            "anchor", col("rank") - 1, "id", "vec_id", "score"
        ).toDF("anchor", "slot", "anchor_id", "positive_id", "positive_score")
        triplets = pairs.join(negatives, ["anchor", "slot"]).withColumnsRenamed(
            {"vec_id": "negative_id", "score": "negative_score"}
        )
        return result.advance(
            triplets.select(*StructType.fromDDL(_RESULT).fieldNames())
        )


def with_positive_windows(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Add ``windows``, a single score window covering each anchor's top ``k`` same-label rows.

    A search can stop early once its window has ``k`` hits. A label with ``k`` rows or fewer never
    gets that many, so its anchors would scan the whole index. To avoid this, their window starts at
    the lowest score among the label's other rows, and matches nothing if there are none.
    """

    def windows_from(low: Column) -> Column:
        return array(_score_window(low, lit(HIGHEST_SCORE)))

    def score_member(member: Column) -> Column:
        products = zip_with(
            "own.vector", member.vector, lambda x, y: x.cast("long") * y
        )
        total = aggregate(
            array_compact(products), lit(0).cast("long"), lambda acc, x: acc + x
        )
        return when(member.no != col("own.no"), total).otherwise(HIGHEST_SCORE)

    if rows.groupBy("label").count().filter(col("count") <= k).isEmpty():
        return anchors.withColumn("windows", windows_from(lit(LOWEST_SCORE)))
    members = collect_list(struct("no", "is_anchor", "vector")).alias("members")
    label_groups = top_k(rows, ["label"], ["no"], k + 1).groupBy("label").agg(members)
    min_scores = (
        label_groups.filter(size("members") <= k)
        .select("members", explode("members").alias("own"))
        .filter("own.is_anchor")
        .select("own.no", array_min(transform("members", score_member)))
        .toDF("anchor", "low")
    )
    low = coalesce("low", lit(LOWEST_SCORE))
    return (
        anchors.join(min_scores, "anchor", "left")
        .withColumn("windows", windows_from(low))
        .drop("low")
    )


@dataclass(frozen=True)
class ShardedIndex:
    """A sharded multi-index for exact inner product search.

    Attributes:
        rows: Indexed rows: ``no``, ``vec_id``, ``label``, ``vector``, ``cell`` and ``shard``.
        directory: Broadcast codewords, their radii, and the shard range of each non-empty cell. Its
            size is bounded by ``MAX_CODEWORDS`` and the vector dimension, regardless of row count.
        n_shards: Number of shards.
    """

    rows: DataFrame
    directory: Broadcast
    n_shards: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        dim: int,
        sample_size: int,
        rows_per_shard: int | None = None,
    ) -> ShardedIndex:
        """Fit the codebooks on a sample and assign every row to a cell and a shard."""
        spark = rows.sparkSession
        dim = max(dim + dim % 2, 2)
        state = IterationState()
        rows, n_rows = state.advance_measuring(rows, count("*"))
        n_codewords = min(math.ceil(math.sqrt(n_rows / ROWS_PER_CELL)), MAX_CODEWORDS)
        sample_key = pmod(xxhash64("no"), lit(n_rows)).alias("chance")
        oversampled = rows.select(sample_key, "vector").filter(
            col("chance") < 2 * sample_size + 64
        )
        sample = oversampled.orderBy("chance").limit(sample_size).toArrow()["vector"]
        codewords = Codebooks.fit(_to_padded_matrix(sample, dim), n_codewords).words
        assigned = state.advance(
            _with_cells(rows, spark.sparkContext.broadcast(codewords))
        )

        radius_aggs = [
            F.max(col("distances")[half]).alias(f"radius_{half}") for half in (0, 1)
        ]
        cell_stats = assigned.groupBy("cell").agg(
            count("*").alias("size"), *radius_aggs
        )
        cells, sizes, *distances = (
            c.to_numpy() for c in cell_stats.toArrow().sort_by("cell").columns
        )
        radii = np.zeros((2, n_codewords))
        for half, codeword_ids in enumerate(np.divmod(cells, n_codewords)):
            np.maximum.at(radii[half], codeword_ids, distances[half])

        balanced_size = max(
            n_rows // shuffle_partitions(spark) + 1, _MIN_ROWS_PER_SHARD
        )
        shard_size = rows_per_shard or min(balanced_size, VALUES_PER_SHARD // dim + 1)
        offsets = lengths_to_offsets(sizes)
        shard_ranges = offsets[:-1] // shard_size, (offsets[1:] - 1) // shard_size
        layout = spark.createDataFrame(
            pa.table({"cell": cells, "at": offsets[:-1], "size": sizes})
        )
        position = col("at") + pmod(xxhash64("no"), "size")
        sharded = assigned.join(broadcast(layout), "cell").select(
            "no",
            "vec_id",
            "label",
            "vector",
            "cell",
            floor(position / shard_size).alias("shard"),
        )
        directory = spark.sparkContext.broadcast(
            (codewords, radii, cells, *shard_ranges)
        )
        return cls(sharded, directory, math.ceil(n_rows / shard_size))

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each score window, excluding the query's own row.

        Args:
            queries: DataFrame with ``anchor`` (the row number), ``label``, ``vector`` and
                ``windows``, an array of ``low`` and ``high`` score bounds.
            k: Maximum number of hits per window.
            same_label: Search rows with the query's label if true, or all other labels if false.

        Returns:
            ``anchor``, ``slot`` (the 0-based window index), ``score``, ``vec_id`` and ``rank``.
        """

        def select_top_hits(hits: DataFrame) -> DataFrame:
            return top_k(
                hits, ["anchor", "slot"], [desc("score"), asc_nulls_last("vec_id")], k
            )

        def tighten_window(window: Column, slot: Column) -> Column:
            return _score_window(greatest(window.low, col("floors")[slot]), window.high)

        queries = queries.select("anchor", "label", "vector", "windows")
        routed = self.route(queries, lit(None))
        hits = self._visit(routed, k, same_label)
        if self.n_shards == 1:
            return select_top_hits(hits)
        hits = materialize(hits)
        score_by_slot = map_from_entries(collect_list(struct("slot", "score"))).alias(
            "floors"
        )
        kth_scores = (
            select_top_hits(hits)
            .filter(col("rank") == k)
            .groupBy("anchor")
            .agg(score_by_slot)
        )
        tightened = routed.join(kth_scores, "anchor", "left").withColumn(
            "windows", transform("windows", tighten_window)
        )
        rerouted = self.route(tightened.drop("floors"), get("shards", 0))
        return select_top_hits(hits.union(self._visit(rerouted, k, same_label)))

    def route(self, queries: DataFrame, probed_shard: Column) -> DataFrame:
        """Set ``shards`` to the shards that could contain a hit, excluding ``probed_shard``.

        If ``probed_shard`` is null, only the shard with the highest upper bound is considered.
        """
        directory = self.directory

        @arrow_udf("array<long>")
        def choose_shards(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            router = _ShardRouter(*directory.value)
            for columns in batches:
                for start in range(0, len(columns[0]), router.batch_size):
                    yield router.choose(
                        *(c.slice(start, router.batch_size) for c in columns)
                    )

        shards = choose_shards(
            "vector", array_min("windows.low"), probed_shard.cast("long")
        )
        return materialize(queries.withColumn("shards", shards))

    def _visit(self, routed: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Probe each query's ``shards`` and return the top ``k`` hits per window and shard."""
        directory = self.directory

        def search_tile(rows: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_tile(
                Codebooks(directory.value[0]), rows, queries, k, same_label
            )

        probes = routed.withColumn("shard", explode("shards")).drop("shards")
        block_size = VALUES_PER_SHARD // Codebooks(directory.value[0]).width + 1
        n_blocks = ceil(count("*") / block_size).alias("n_blocks")
        block_counts = broadcast_if_small(probes.groupBy("shard").agg(n_blocks))
        query_block = pmod(xxhash64("anchor"), "n_blocks")
        all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
        tile = (col("block") * self.n_shards + col("shard")).cast("int")

        def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
            with_blocks = df.join(block_counts, "shard").withColumn("block", block)
            tiled = with_blocks.select(*df.columns, tile).toDF(*df.columns, "tile")
            n_partitions = shuffle_partitions(df.sparkSession)
            return tiled.repartitionById(n_partitions, "tile").groupBy("tile")

        tiles = group_by_tile(self.rows, all_blocks).cogroup(
            group_by_tile(probes, query_block)
        )
        return tiles.applyInArrow(search_tile, _HITS)


class _ShardRouter:
    """Routes queries by each shard's score upper bound, the maximum of its cells' bounds."""

    def __init__(
        self,
        codewords: np.ndarray,
        radii: np.ndarray,
        cells: np.ndarray,
        first_shards: np.ndarray,
        last_shards: np.ndarray,
    ) -> None:
        self._codebooks = Codebooks(codewords)
        self._radii = radii
        shards_per_cell = last_shards - first_shards + 1
        self._firsts, self._seconds = np.divmod(
            cells.repeat(shards_per_cell), self._codebooks.n_words
        )
        self._starts = run_offsets(concat_ranges(first_shards, shards_per_cell))[:-1]
        self.batch_size = (
            VALUES_PER_SHARD // (len(self._firsts) + self._codebooks.width) + 1
        )

    def choose(
        self, vectors: pa.Array, min_scores: pa.Array, probed_shards: pa.Array
    ) -> pa.Array:
        first, second = self._codebooks.bounds(
            _to_padded_matrix(vectors, self._codebooks.width), self._radii
        )
        cell_bounds = first[:, self._firsts] + second[:, self._seconds]
        bounds = np.maximum.reduceat(cell_bounds, self._starts, axis=1)
        shards = np.arange(bounds.shape[1])
        probed = probed_shards.fill_null(-1).to_numpy()[:, None]
        selected = np.where(
            probed < 0, shards == bounds.argmax(axis=1)[:, None], shards != probed
        )
        selected &= bounds >= min_scores.to_numpy()[:, None]
        return as_lists(
            np.nonzero(selected)[1], lengths_to_offsets(selected.sum(axis=1))
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows with a quantized integer ``vector`` and a unique row number ``no``."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Nulls propagate and Spark orders NaN above every number, so the filter below drops both.
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.select(
            col("vec_id").cast("long"),
            "label",
            is_anchor.alias("is_anchor"),
            scaled.alias("scaled"),
        )
        .filter(col("label").isNotNull() & (squared_norm < 2.0**62))
        .withColumn("vector", transform("scaled", lambda x: floor(x).cast("int")))
        .withColumn("no", monotonically_increasing_id())
        .drop("scaled")
    )


def _with_cells(rows: DataFrame, codewords: Broadcast) -> DataFrame:
    @arrow_udf("cell long, distances array<double>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        codebooks = Codebooks(codewords.value)
        values = _to_padded_matrix(vectors, codebooks.width)
        cells = codebooks.cells(values)
        distances = codebooks.distances(values, cells).T.ravel()
        columns = [cells, as_lists(distances, 2 * np.arange(len(cells) + 1))]
        return pa.StructArray.from_arrays(columns, ["cell", "distances"])

    return rows.withColumn("location", assign_cells("vector")).select(
        *rows.columns, "location.*"
    )


def _score_window(low: Column, high: Column) -> Column:
    return struct(low.cast("long").alias("low"), high.cast("long").alias("high"))


def _build_negative_windows(
    positives: DataFrame, min_ratio: Fraction, max_ratio: Fraction
) -> DataFrame:
    """Build each anchor's ``windows`` by rank. Scores below zero rank last and are skipped."""
    score = col("score").cast("decimal(19, 0)")
    low, high = (
        score * ratio.numerator / ratio.denominator for ratio in (min_ratio, max_ratio)
    )
    ranked = struct("rank", _score_window(ceil(low), floor(high)).alias("ends"))
    windows = sort_array(collect_list(ranked))["ends"].alias("windows")
    return positives.filter(col("score") >= 0).groupBy("anchor").agg(windows)


def _search_tile(
    codebooks: Codebooks, rows: pa.Table, queries: pa.Table, k: int, same_label: bool
) -> pa.Table:
    results = [
        pa.table(
            dict.fromkeys(("anchor", "slot", "score", "vec_id"), np.zeros(0, np.int64))
        )
    ]
    if not len(rows) or not len(queries):
        return results[0]
    rows = rows.sort_by("vec_id")
    labels = rows["label"].unique()

    def to_vectors(table: pa.Table, id_col: str) -> Vectors:
        codes = pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        return Vectors(
            _to_padded_matrix(table["vector"], codebooks.width),
            codes,
            table[id_col].to_numpy(),
        )

    shard = Shard(codebooks, to_vectors(rows, "no"), rows["cell"].to_numpy())
    for start in range(0, len(queries), _QUERIES_PER_SEARCH):
        batch = queries.slice(start, _QUERIES_PER_SEARCH)
        windows = batch["windows"].combine_chunks()
        lengths = pc.list_value_length(windows).to_numpy()
        # Pad queries that have fewer windows with the empty range [1, 0].
        lows, highs = (
            _pad_sequences(
                windows.flatten().field(bound).to_numpy(),
                lengths,
                lengths.max(),
                fill_value,
            )
            for bound, fill_value in (("low", 1), ("high", 0))
        )
        window_idx, scores, row_idx = shard.search(
            to_vectors(batch, "anchor"), lows, highs, k, same_label
        )
        query_idx, slot = np.divmod(window_idx, lows.shape[1])
        columns = [
            batch["anchor"].take(query_idx),
            slot,
            scores,
            rows["vec_id"].take(row_idx),
        ]
        results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    return _pad_sequences(pc.list_flatten(vectors).to_numpy(), lengths, dim, 0)


def _pad_sequences(
    values: np.ndarray, lengths: np.ndarray, width: int, fill_value: int
) -> np.ndarray:
    """Reshape flattened sequences into matrix rows, right-padding each to ``width``."""
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    padded = np.full((len(lengths), width), fill_value, values.dtype)
    padded[parent_indices(lengths), concat_ranges(0, lengths)] = values
    return padded
