import numpy as np

from navflow.llm.counters import N_COUNTERS, count_hashed


def test_combines_counter_slices_with_small_and_large_values(spark):
    keys_df = spark.range(0, 70_003, numPartitions=3).selectExpr(
        f"if(id < 3, 5, {N_COUNTERS - 1}) AS key"
    )
    counts, n_keys = count_hashed(
        keys_df, lambda batch: [batch["key"].to_numpy()], lambda n: n
    )
    assert (n_keys, len(counts.value)) == (70_003, N_COUNTERS)
    nonzero_indices = np.flatnonzero(counts.value)
    assert dict(zip(nonzero_indices, counts.value[nonzero_indices], strict=True)) == {
        5: 3,
        N_COUNTERS - 1: 70_000,
    }
