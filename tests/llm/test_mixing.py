import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from navflow.arguments import ArgumentError
from navflow.llm.mixing import mix_sources, plan_mix, allocate_by_weight
from tests.llm.corpus import (
    row_multiset,
    documents,
    make_edge_case_texts,
    random_text,
    split_words,
)


def make_records():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Zebra", "é", "￿", "😀", None]
    records = [
        (i, random_text(rng, rng.randrange(60)), None, rng.choice(sources))
        for i in range(900)
    ]
    edge_cases = [
        (doc_id, text, None, "odd") for doc_id, text in make_edge_case_texts()
    ]
    return records + edge_cases + [(-1, None, None, "wordless")]


RECORDS = make_records()


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, RECORDS), (3, 1, 2), share=1.5).collect()


def expected_redistributed_targets():
    sizes = Counter()
    for _, text, _, source in RECORDS:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        budget, uncapped = (
            1.5 * sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_copy_counts_match_sequential_systematic_sampling(spark, plan):
    scale = 1 << 24
    sample_hash = xxhash64(lit(0), "doc_id", xxhash64("text", "source"))
    offset = pmod(xxhash64(lit(0), "source"), lit(scale))
    docs = (
        documents(spark, RECORDS)
        .select("doc_id", "text", "source", sample_hash, offset)
        .collect()
    )
    sampling_order = sorted(
        (len(split_words(doc.text)), doc[3], i) for i, doc in enumerate(docs)
    )
    rates = {
        row.source: round(scale * row.target / row.source_size)
        for row in plan
        if row.size
    }
    remainders = {doc.source: doc[4] for doc in docs}
    expected = Counter()
    for size, _, i in sampling_order:
        doc_id, _, source, *_ = docs[i]
        copies, remainders[source] = divmod(
            remainders[source] + (size and rates[source]), scale
        )
        expected[doc_id, size, copies] += 1
    assert Counter((row.doc_id, row.size, row.copies) for row in plan) == expected


def test_plan_has_expected_sizes_and_targets(plan):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in RECORDS
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected_redistributed_targets()
    )


def test_each_source_is_within_one_document_of_its_target(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert row.taken == row.copies * row.size and row.copies <= 2
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
    for rows in rows_by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            r.size for r in rows
        )


def test_mix_matches_plan_after_repartitioning(spark, plan, as_if_large):
    docs = documents(spark, RECORDS[::-1]).repartition(2)
    mixed = mix_sources(docs, (3, 1, 2), share=1.5)
    assert mixed.dtypes == docs.dtypes
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert row_multiset(mixed, "doc_id", "source") == expected


def test_named_weights_exclude_unlisted_sources_and_seed_changes_sample(spark):
    docs = documents(spark, [(i, "word", None, "ab"[i % 2]) for i in range(200)])
    first, second = (
        row_multiset(mix_sources(docs, {"a": 1}, 0.25, seed=s), "doc_id")
        for s in (0, 1)
    )
    assert first.total() == second.total() == 50 and first != second
    assert all(doc_id % 2 == 0 for (doc_id,) in first)


def test_allocation_is_capped_when_total_exceeds_limits():
    assert allocate_by_weight(Fraction(100), {"a": 1, "b": 5}, {"a": 10, "b": 20}) == {
        "a": 10,
        "b": 20,
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), [1]).isEmpty()
    with pytest.raises(ArgumentError):
        plan_mix(documents(spark, []), {"a": -1})
