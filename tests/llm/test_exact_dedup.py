import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from navflow.llm import exact_dedup
from navflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import row_multiset, documents, make_edge_case_texts
from tests.support import final_plan

RECORDS = [
    (i, "Hot" if i % 3 else f"text {i % 20}") for i in range(300)
] + make_edge_case_texts()


def expected_dedup_rows():
    groups = defaultdict(list)
    for doc_id, text in RECORDS:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content
            ).hexdigest()


@pytest.fixture(autouse=True)
def a_salt_per_partition(monkeypatch):
    monkeypatch.setattr(exact_dedup, "PARTITIONS_PER_SALT", 1)


def test_duplicate_groups_match_brute_force(spark, as_if_large):
    result_df = find_exact_duplicates(documents(spark, RECORDS)).drop("row_key")
    assert row_multiset(result_df, "*") == Counter(expected_dedup_rows())


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest", lambda content: lit("the same for all"))
    result_df = find_exact_duplicates(documents(spark, RECORDS))
    assert row_multiset(result_df, *result_df.columns[:4]) == Counter(
        row[:4] for row in expected_dedup_rows()
    )


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs_df = documents(spark, RECORDS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = Counter((row[0], "extra") for row in expected_dedup_rows() if row[3])
    assert row_multiset(deduped_df, "doc_id", "kept") == expected


def test_plan_uses_native_operators_partial_aggregation_and_one_scan(
    spark, sample_dir, as_if_large
):
    plan = final_plan(
        find_exact_duplicates(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Window", plan)
    assert plan.count("FileScan") == 1 and plan.count("partial_collect_list") == 2


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
