from bisect import bisect_left
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import xxhash64

from navflow.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import documents, make_edge_case_texts


def test_loads_are_balanced_and_keys_skip_only_full_shards(spark, as_if_large):
    records = [
        (7 if i % 3 == 0 else i, f"text {i}") for i in range(1001)
    ] + make_edge_case_texts()
    sharded = assign_shards(documents(spark, records), 8, virtual_nodes=16)
    rows = sharded.withColumn("hash", xxhash64("doc_id")).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(records)
    assert {row.position for row in rows} == {"extra"}

    loads = Counter(row.shard for row in rows)
    assert (
        sorted(loads) == list(range(8))
        and max(loads.values()) - min(loads.values()) <= 1
    )
    assert {(r.shard, r.slot) for r in rows} == {
        (s, n) for s in loads for n in range(loads[s])
    }

    ring_hashes, owners = build_hash_ring(8, 16)
    max_hops = {
        shard: max(row.hops for row in rows if row.shard == shard) for shard in loads
    }
    for row in rows:
        start_vnode = bisect_left(ring_hashes, row.hash)
        *skipped_shards, final_shard = (
            owners[(start_vnode + hop) % len(owners)] for hop in range(row.hops + 1)
        )
        assert final_shard == row.shard
        assert all(max_hops[shard] <= hop for hop, shard in enumerate(skipped_shards))


def test_adding_a_shard_causes_near_minimal_reassignment(spark):
    df = spark.range(9000, numPartitions=2).toDF("doc_id")
    before = dict(assign_shards(df, 8).select("doc_id", "shard").collect())
    after = dict(assign_shards(df, 9).select("doc_id", "shard").collect())
    assert 1000 <= sum(before[key] != after[key] for key in before) < 1600


def test_slack_bounds_loads_and_shards_are_written_in_slot_order(spark, tmp_path):
    sharded = assign_shards(
        spark.range(1000, numPartitions=2), 4, ["id"], 0.1, virtual_nodes=1
    )
    write_shards(sharded, str(tmp_path / "shards"))
    slots_by_shard = [
        [
            n.as_py()
            for file in sorted(shard_dir.glob("part-*"))
            for n in pq.read_table(file)["slot"]
        ]
        for shard_dir in Path(tmp_path, "shards").glob("shard=*")
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == 1000 and max(map(len, slots_by_shard)) == 275
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()


def test_shards_and_slots_match_sequential_ring_probing(spark):
    sharded = assign_shards(spark.range(803).toDF("doc_id"), 8, virtual_nodes=4)
    rows = sharded.withColumn("hash", xxhash64("doc_id")).collect()
    ring_hashes, owners = build_hash_ring(8, 4)
    queue = sorted(
        (bisect_left(ring_hashes, row.hash) % 32, row.hash, row.doc_id, 0)
        for row in rows
    )
    loads, expected = Counter(), {}
    for start_vnode, key_hash, doc_id, hops in queue:
        shard = owners[(start_vnode + hops) % 32]
        if loads[shard] < 100 + (shard < 3):
            expected[doc_id] = (shard, loads[shard], hops)
            loads[shard] += 1
        else:
            queue.append((start_vnode, key_hash, doc_id, hops + 1))
    assert {row.doc_id: (row.shard, row.slot, row.hops) for row in rows} == expected
