import random

import corpus_pipeline
from navflow.sources import files
from navflow.sources.scratch import materialize, shared_folder
from tests.llm.corpus import (
    SYLLABLES,
    row_multiset,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    random_text,
)
from tests.support import plan_nodes


def test_each_stage_removes_targeted_documents_and_keeps_clean_ones(spark):
    rng = random.Random(0)
    langs = [*SYLLABLES] * 20
    clean = [
        (i, random_text(rng, 200, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(langs)
    ]
    digits_only = (100, "1 2 3")
    duplicate = (-1, clean[0][1].upper())
    near_duplicate = (101, apply_random_edits(rng, clean[3][1], 2) + " end")
    edge_cases = [(doc_id, text, "en") for doc_id, text in make_edge_case_texts()]
    docs = input_docs = documents(
        spark, [*clean, digits_only, duplicate, near_duplicate, *edge_cases]
    )

    expected_ids = set(range(len(clean))) | {100, -1, 101}
    for (_, stage), removed_id in zip(
        corpus_pipeline.STAGES, (100, -1, 101), strict=False
    ):
        docs = materialize(stage(spark, docs, ""))
        expected_ids.remove(removed_id)
        assert docs.dtypes == input_docs.dtypes
        assert set(
            row_multiset(docs.filter("doc_id BETWEEN -1 AND 101"), "doc_id")
        ) == set(zip(expected_ids))
    deduped_counts = row_multiset(docs, "doc_id", "text")
    assert max(deduped_counts.values()) == 1

    mixed = materialize(corpus_pipeline.mix(spark, docs, ""))
    copies = row_multiset(mixed, "doc_id", "text")
    assert (
        mixed.dtypes == input_docs.dtypes
        and copies.keys() <= deduped_counts.keys()
        and max(copies.values()) == 2
    )
    encoded = corpus_pipeline.encode(spark, mixed, "").filter(
        "round_trip AND n_tokens > 0"
    )
    assert row_multiset(encoded, "doc_id") == row_multiset(mixed, "doc_id")


def test_language_filter_warns_and_keeps_texts_with_letters_when_unlabeled(
    spark, caplog
):
    docs = documents(spark, [(1, "some words"), (2, "1 2 3"), (3, None)])
    assert row_multiset(
        corpus_pipeline.filter_languages(spark, docs, ""), "doc_id"
    ) == {(1,): 1}
    assert "no language" in caplog.text


def test_mix_distinguishes_rows_by_all_columns_in_one_shuffle(spark, as_if_large):
    docs = documents(
        spark, [(None, "equal text", lang, "web") for lang in ("en", "de")]
    )
    mixed = corpus_pipeline.mix(spark, materialize(docs), "")
    assert sorted(row_multiset(mixed, "lang").values()) == [1, 2]
    shuffles = [node for node, _ in plan_nodes(mixed) if node.nodeName() == "Exchange"]
    assert sum("row#" in node.output().toString() for node in shuffles) == 1


def test_handles_empty_input_and_cleans_up_intermediate_files(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    before = files.glob(spark, f"{shared_folder(spark)}/scratch-*")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert (
        len(files.glob(spark, f"{shared_folder(spark)}/scratch-*")) == len(before) + 1
    )
