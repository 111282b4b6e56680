import random
from collections import Counter
from itertools import combinations

import pytest

from navflow.llm import jaccard_join
from navflow.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    row_multiset,
    connected_components,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    random_text,
    min_component_ids,
    split_words,
    words,
)


def make_near_duplicate_texts():
    """Build near-threshold edit chains, clusters and templates, plus texts without rare shingles."""
    rng = random.Random(0)
    texts = []
    for length in (12, 40, 150):
        texts.append(original := random_text(rng, length))
        for _ in range(12):
            texts.append(apply_random_edits(rng, texts[-1], 1 + length // 30))
        texts += [
            apply_random_edits(rng, original, rng.randrange(1 + length // 8))
            for _ in range(15)
        ]
        texts += [
            f"{original} {random_text(rng, rng.randrange(length // 3))}"
            for _ in range(8)
        ]
    texts += [" ".join(rng.choices("xyz", k=rng.randrange(5, 60))) for _ in range(60)]
    threshold_words = words(rng, 12)
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:10]),
        " ".join(threshold_words[3:]),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def shingles(text, n):
    tokens = split_words(text)
    n_shingles = max(len(tokens) - n + 1, bool(tokens))
    return frozenset(tuple(tokens[start : start + n]) for start in range(n_shingles))


def similar(shingle_sets):
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in pairs
        if a and meets_jaccard_threshold(a, b)
    }


def meets_jaccard_threshold(a, b):
    return 9 * len(a & b) >= 4 * (len(a) + len(b))


def expected_components(records, n):
    shingle_sets = [shingles(text, n) for _, text in records]
    ids = [doc_id for doc_id, _ in records]
    roots = connected_components(len(shingle_sets), similar(shingle_sets))
    return list(
        zip(ids, map(len, shingle_sets), min_component_ids(ids, roots), strict=True)
    )


def test_components_match_brute_force(spark):
    records = make_near_duplicate_texts() + make_edge_case_texts()
    result_df = find_near_duplicates(documents(spark, records), n_words=3)
    assert row_multiset(result_df, *result_df.columns[:3]) == Counter(
        expected_components(records, 3)
    )


def test_hot_keys_and_additional_group_leaders_do_not_change_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_POSTING", 0)
    records = make_near_duplicate_texts()
    docs_df = documents(spark, records + records[:5])
    deduped_df = drop_near_duplicates(docs_df, n_words=3)
    assert deduped_df.dtypes == docs_df.dtypes
    assert row_multiset(deduped_df, "doc_id") == Counter(
        {(row[2],) for row in expected_components(records, 3)}
    )


def test_finds_all_similar_pairs_of_representatives(spark):
    records = make_near_duplicate_texts()
    shingle_sets = [shingles(text, 3) for _, text in records]
    pairs_df, membership_df = find_similar_pairs(documents(spark, records), n_words=3)
    representatives = {
        doc_id: shingle_sets.index(shingle_set)
        for doc_id, shingle_set in enumerate(shingle_sets)
    }
    assert dict(membership_df.collect()) == representatives
    representative_ids = set(representatives.values())
    expected = [
        (*pair, score)
        for pair, score in similar(shingle_sets).items()
        if set(pair) <= representative_ids
    ]
    assert 0.8 in [similarity for *_, similarity in expected]
    assert row_multiset(pairs_df, "*") == Counter(expected)


def test_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    original = random_text(rng, 200)
    candidate_counts = []
    original_verify = jaccard_join._GroupJoin._verify

    def spy_verify(group_join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(group_join, candidates)

    monkeypatch.setattr(jaccard_join._GroupJoin, "_verify", spy_verify)
    docs_df = documents(
        spark, [(i, apply_random_edits(rng, original, 2)) for i in range(1000)]
    )
    assert row_multiset(find_near_duplicates(docs_df), "component_id") == {(0,): 1000}
    assert sum(candidate_counts) < 10_000


def test_templated_pages_are_filtered_at_group_level(spark, monkeypatch):
    rng = random.Random(2)
    template = random_text(rng, 93)
    match_counts = []
    original_method = jaccard_join._GroupJoin._meetings

    def record_match_counts(*args):
        match_counts.append(original_method(*args).count())
        return original_method(*args)

    monkeypatch.setattr(jaccard_join._GroupJoin, "_meetings", record_match_counts)
    # Only the last two pages have few enough unique words to be near duplicates.
    unique_word_ids = [range(10 + i % 3) for i in range(4000)] + [range(7)] * 2
    texts = [
        template + "".join(f" {i}.{n}" for n in word_ids)
        for i, word_ids in enumerate(unique_word_ids)
    ]
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), 4, 0.85)
    assert row_multiset(
        result_df.filter("doc_id <> component_id"), "doc_id", "component_id"
    ) == {(4001, 4000): 1}
    assert 0 < sum(match_counts) < 1000


def test_hash_collision_under_known_key_does_not_merge_documents(spark):
    docs_df = documents(
        spark, [(1, "the same three p乼乞"), (2, "the same three [ho=+@gb")]
    )
    assert row_multiset(find_near_duplicates(docs_df, n_words=4), "component_id") == {
        (1,): 1,
        (2,): 1,
    }


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        find_near_duplicates(documents(spark, []), similarity=0)
