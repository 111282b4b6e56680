"""Approximate key counts across a DataFrame using a fixed number of hashed counters."""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from navflow.llm.arrays import as_binary, flatten, run_offsets

N_COUNTERS = 1 << 22

_SLICE_SCHEMA = "slice int, n_keys double, dtype string, grades binary"


def counter_index(keys: np.ndarray) -> np.ndarray:
    """Map each hashed key to its counter index."""
    return (keys & (N_COUNTERS - 1)).astype(np.intp)


def count_hashed(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    quantize: Callable[[np.ndarray], np.ndarray],
) -> tuple[Broadcast, float]:
    """Return a broadcast array of quantized counters and the total number of keys counted.

    Each counter is an upper bound on the counts of its keys. ``quantize`` must map counts to small
    non-negative integers, and 0 to 0. It runs on the executors, so only compressed, quantized
    values reach the driver. If all values are below 256, the array is 4 MB for any input size.
    """
    # With one counter slice per partition, a slice receives about as much as one partition sends.
    n_slices = max(df.rdd.getNumPartitions(), 1)
    slice_size = math.ceil(N_COUNTERS / n_slices)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_COUNTERS, np.uint32)
        for batch in batches:
            for keys in extract_keys(batch):
                np.add.at(counts, counter_index(keys), np.uint32(1))
        nonzero_indices = np.flatnonzero(counts > 0).astype(np.int32)
        offsets = run_offsets(nonzero_indices // slice_size)
        yield pa.record_batch(
            {
                "slice": nonzero_indices[offsets[:-1]] // slice_size,
                "counters": as_binary(nonzero_indices % slice_size, offsets),
                "counts": as_binary(counts[nonzero_indices], offsets),
            }
        )

    def aggregate_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(slice_size)
        for batch in batches:
            indices, _ = flatten(batch["counters"], np.int32)
            counts, _ = flatten(batch["counts"], np.uint32)
            sums += np.bincount(indices, counts, slice_size)
            slice_id = batch["slice"][:1]
        quantized = quantize(sums)
        downcast = quantized.astype(np.min_scalar_type(int(quantized.max())))
        yield pa.record_batch(
            {
                "slice": slice_id,
                "n_keys": [sums.sum()],
                "dtype": [downcast.dtype.name],
                "grades": [zlib.compress(downcast, 1)],
            }
        )

    partial_counts = df.mapInArrow(
        count_partition, "slice int, counters binary, counts binary"
    )
    slices = (
        partial_counts.groupBy("slice")
        .applyInArrow(aggregate_slice, _SLICE_SCHEMA)
        .collect()
    )
    table = np.zeros(
        (n_slices, slice_size), np.result_type("uint8", *{row.dtype for row in slices})
    )
    for row in slices:
        table[row.slice] = np.frombuffer(zlib.decompress(row.grades), row.dtype)
    broadcast_table = df.sparkSession.sparkContext.broadcast(table.ravel()[:N_COUNTERS])
    return broadcast_table, sum(row.n_keys for row in slices)
