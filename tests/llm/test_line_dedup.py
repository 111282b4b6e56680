import random
from collections import Counter

import numpy as np
import pytest

from navflow.llm import line_postings
from navflow.llm.arrays import flatten, mix64
from navflow.llm.counters import N_COUNTERS
from navflow.llm.line_dedup import remove_similar_lines
from navflow.llm.similarity import JaccardThreshold
from tests.llm.corpus import (
    row_multiset,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    random_text,
    split_words,
)


def make_texts_with_duplicate_lines():
    """Build texts with lines near the similarity threshold, both below and above the split length."""
    rng = random.Random(0)
    lines = ["", "  ", "Footer", "footer\r", "a b c d", "a b c d e", "d c b a a"] * 6
    for length in (5, 11, 40, 110, 130, 150, 500, 600, 3000):
        original = random_text(rng, length)
        lines += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 4))
            for _ in range(14)
        ]
    lines += [
        " ".join(rng.sample("abcdefghijkl", rng.randrange(1, 12))) for _ in range(150)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    return list(enumerate(texts))[::-1]


def brute_force(records, similarity):
    results, seen = {}, []
    for doc_id, text in sorted(
        set(records), key=lambda record: (record[0] is None, record[0])
    ):
        kept_lines = []
        lines = [] if text is None else text.split("\n")
        for line in lines:
            words = set(split_words(line))
            if not words or all(
                len(words & other) / len(words | other) < similarity for other in seen
            ):
                kept_lines.append(line)
            seen.append(words)
        deduped_text = None if text is None else "\n".join(kept_lines)
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(lines) - len(kept_lines),
        )
    return Counter(results[record] for record in records)


def run_line_dedup(spark, records, similarity):
    result = remove_similar_lines(documents(spark, records), similarity)
    return row_multiset(
        result.filter("place = 'extra'"), "doc_id", "text", "n_lines", "n_lines_removed"
    )


def test_line_dedup_matches_brute_force(spark):
    records = make_texts_with_duplicate_lines() + make_edge_case_texts()
    assert run_line_dedup(spark, records, 0.8) == brute_force(records, 0.8)


def test_sharded_posting_lists_find_all_matches(spark, as_if_large):
    records = make_texts_with_duplicate_lines()
    assert run_line_dedup(spark, records, 0.7) == brute_force(records, 0.7)


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_word_pair_postings_find_all_matches(spark, monkeypatch, similarity):
    monkeypatch.setattr(line_postings, "PAIRED_WORD_COUNT", 12)
    records = make_texts_with_duplicate_lines()
    assert run_line_dedup(spark, records, similarity) == brute_force(
        records, similarity
    )


def test_pairing_frequent_words_reduces_candidate_pairs():
    def count_candidate_pairs(word_count):
        rarity = np.full(N_COUNTERS, line_postings.rarity_classes(np.array(word_count)))
        postings = line_postings.build_postings(
            words, np.full(20_000, 15), rarity, JaccardThreshold.of(0.8)
        )
        lengths = np.unique_counts(
            flatten(postings, line_postings.POSTING)[0]["word"]
        ).counts
        return (lengths * (lengths - 1)).sum()

    words = mix64(np.random.default_rng(0).integers(1, 5000, 15 * 20_000, np.uint64))
    assert (
        count_candidate_pairs(line_postings.PAIRED_WORD_COUNT)
        < count_candidate_pairs(60) / 100
    )


def test_deduplicates_document_with_many_lines(spark):
    text = "\n".join(["x", "", "y"] * 100_000)
    expected_text = "x\n\ny" + "\n" * 99_999
    assert run_line_dedup(spark, [(1, text)], 0.8) == {
        (1, expected_text, 300_000, 199_998): 1
    }


def test_handles_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).isEmpty()
