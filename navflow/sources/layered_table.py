"""A merge-on-read table that writes each batch as an incremental layer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from navflow.sources import files

# Compact once this many layers each span the same number of batches.
LAYERS_PER_MERGE = 16

_BATCH = "batch_no"


class Layer(NamedTuple):
    """The stored rows for batches ``first`` through ``last``, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        """The layer's directory name."""
        return f"batches-{self.first}-{self.last}"


@dataclass(frozen=True)
class LayeredTable:
    """A table with one row per key, stored as layers of changes that are merged on read.

    Each batch is written as a layer. Tiered compaction merges layers into progressively larger
    ones, so write amplification and the number of layers to read grow logarithmically with the
    batch count. A layer is committed, and immutable, once its marker file exists. Batches
    therefore become visible atomically, and replayed batches are skipped. A table must have a
    single writer.

    Attributes:
        spark: The session used for reads and writes.
        path: The table directory.
        schema: The table schema as a DDL string.
        key: The columns that uniquely identify a row. Null is treated as a regular key value.
            Layers are sorted by the first two, so filters on them skip most Parquet pages.
        additive: Whether to sum the non-key columns per key. Otherwise the latest row is kept.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    additive: bool

    def append(self, changes: DataFrame, batch_no: int) -> None:
        """Write a batch in a single pass and compact layers if due. Batch numbers start at 0."""
        self._write(
            changes.withColumn(_BATCH, lit(batch_no).cast("bigint")), batch_no, batch_no
        )
        span = 1
        while (batch_no + 1) % (span * LAYERS_PER_MERGE) == 0:
            span *= LAYERS_PER_MERGE
        first_batch = batch_no + 1 - span
        if span > 1:
            to_compact = [
                layer
                for layer in self.layers()
                if first_batch <= layer.last <= batch_no
            ]
            self._write(self._combine(self._rows(to_compact)), first_batch, batch_no)

    def append_measuring(
        self, changes: DataFrame, batch_no: int, aggregate: Column
    ) -> Any:
        """Run :meth:`append` and return ``aggregate`` over ``changes`` without an extra pass."""
        if self.has_batch(batch_no):
            # A committed batch is not rewritten, so no action would populate the observation.
            self.append(changes, batch_no)
            return changes.agg(aggregate).first()[0]
        observation = Observation()
        self.append(changes.observe(observation, aggregate.alias("value")), batch_no)
        return observation.get["value"]

    def keys_since(self, batch_no: int) -> DataFrame:
        """Return the keys changed in or after ``batch_no``, once per layer containing them."""
        layers = [layer for layer in self.layers() if layer.last >= batch_no]
        return self._rows(layers).filter(col(_BATCH) >= batch_no).select(*self.key)

    def read(
        self, key_filter: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted by ``key_filter`` and ``keys``."""
        df = self._rows(self.layers())
        if key_filter is not None:
            df = df.filter(key_filter)
        if keys is not None:
            df = df.join(keys, [*self.key], "semi").select(*df.columns)
        return self._combine(df).drop(_BATCH)

    def changed_since(self, batch_no: int, key_filter: Column) -> DataFrame:
        """Return the rows of :meth:`read` changed in or after ``batch_no``, using a single scan."""
        df = self._rows(self.layers()).filter(key_filter)
        latest_batch = F.max(_BATCH).over(Window.partitionBy(*self.key))
        changed_df = df.withColumn(_BATCH, latest_batch).filter(col(_BATCH) >= batch_no)
        return self._combine(changed_df).drop(_BATCH)

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(self.spark, self._marker(Layer(batch_no, batch_no)))

    def layers(self) -> list[Layer]:
        """Return the minimal set of layers covering each batch exactly once, oldest first."""
        active_layers: list[Layer] = []
        for layer in sorted(
            self._finished(), key=lambda layer: (layer.first, -layer.last)
        ):
            if not active_layers or layer.first > active_layers[-1].last:
                active_layers.append(layer)
        return active_layers

    def superseded(self) -> list[str]:
        """List directories replaced by compaction. They can be deleted once no reader uses them."""
        superseded_layers = set(self._finished()) - set(self.layers())
        return [f"{self.path}/{layer.name}" for layer in sorted(superseded_layers)]

    def _finished(self) -> list[Layer]:
        marker_names = files.list_names(self.spark, f"{self.path}/_finished")
        return [Layer(*map(int, name.split("-")[1:])) for name in marker_names]

    def _marker(self, layer: Layer) -> str:
        return f"{self.path}/_finished/{layer.name}"

    def _write(self, df: DataFrame, first_batch: int, last_batch: int) -> None:
        layer = Layer(first_batch, last_batch)
        if not files.exists(self.spark, self._marker(layer)):
            sorted_df = df.sortWithinPartitions(*self.key[:2])
            sorted_df.write.mode("overwrite").parquet(f"{self.path}/{layer.name}")
            files.touch(self.spark, self._marker(layer))

    def _rows(self, layers: Sequence[Layer]) -> DataFrame:
        layer_dirs = [f"{self.path}/{layer.name}" for layer in layers]
        return self.spark.read.schema(f"{self.schema}, {_BATCH} bigint").parquet(
            *layer_dirs
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*self.key, _BATCH)]
        aggs = [
            (F.sum(c) if self.additive else max_by(c, _BATCH)).alias(c)
            for c in value_cols
        ]
        latest_batch = F.max(_BATCH).alias(_BATCH)
        return df.groupBy(*self.key).agg(*aggs, latest_batch).select(*df.columns)
