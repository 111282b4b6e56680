import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from navflow.arguments import ArgumentError
from navflow.llm import blocks, excerpts, substring_dedup
from navflow.llm.substring_dedup import remove_repeated_substrings
from navflow.llm.suffix_sort import rank_suffixes
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_texts,
    random_text,
)


def make_texts_with_duplicate_substrings():
    rng = random.Random(0)
    passage = random_text(rng, 60, "ru")
    head = random_text(rng, 20)
    tail = random_text(rng, 20)
    texts = [
        f"{random_text(rng, 9)} {passage[rng.randrange(99) :]} {random_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, passage, 4) for _ in range(10)]
    texts += [
        head,
        *(f"<{n}{head[:n]}{n}>" for n in (49, 50, 51)),
        head[:50],
        head[:49],
    ]
    texts += [tail[:30], tail[30:60], tail[:60], f"{tail} {tail}"]
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)]
    return list(enumerate(texts))[::-1]


def brute_force(records, min_bytes):
    first_seen = {}
    rows = [
        (i, np.inf if i is None else i, (text or "").encode()) for i, text in records
    ]
    for _, sort_key, data in sorted(rows, key=lambda row: row[1]):
        for offset in range(len(data) - min_bytes + 1):
            first_seen.setdefault(data[offset : offset + min_bytes], sort_key)
    for doc_id, sort_key, data in rows:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if first_seen[data[offset : offset + min_bytes]] < sort_key:
                duplicate_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), sum(duplicate_mask), spans, kept_bytes


def run_substring_dedup(spark, records, min_bytes):
    rows = remove_repeated_substrings(documents(spark, records), min_bytes).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


@pytest.mark.parametrize("min_bytes", [8, 50])
def test_spans_match_brute_force(spark, min_bytes):
    records = make_texts_with_duplicate_substrings() + make_edge_case_texts()
    assert run_substring_dedup(spark, records, min_bytes) == Counter(
        brute_force(records, min_bytes)
    )


def test_hot_anchors_and_small_batches_do_not_affect_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(excerpts, "_WINDOWS_PER_STEP", 333)
    monkeypatch.setattr(excerpts, "_BYTES_PER_BATCH", 20_000)
    monkeypatch.setattr(substring_dedup, "_SUFFIXES_PER_SORT", 100)
    records = make_texts_with_duplicate_substrings()
    assert run_substring_dedup(spark, records, 50) == Counter(brute_force(records, 50))


@pytest.mark.parametrize("depth", [8, 13, 16, 50])
@pytest.mark.parametrize("weights", [[1], [40, 1], [1, 1, 1], [1] * 256])
def test_suffix_ranks_match_naive_sort(depth, weights):
    data = bytes(random.Random(depth).choices(range(len(weights)), weights, k=3000))
    starts = np.arange(len(data) - depth + 1)
    prefixes = [data[start : start + depth] for start in starts]
    sorted_prefixes = sorted(prefixes)
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    assert ranks.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


def test_handles_empty_and_null_input_and_validates_min_bytes(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
    assert run_substring_dedup(spark, [(1, None)], 50) == {(1, 0, 0, (), b""): 1}
    with pytest.raises(ArgumentError):
        remove_repeated_substrings(documents(spark, []), 7)
