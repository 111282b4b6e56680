import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, when

from navflow.llm import queries
from navflow.llm.language_id import (
    Ngrams,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    row_multiset,
    documents,
    make_edge_case_texts,
    random_text,
)

NGRAMS = Ngrams(max_order=2, bits=20)


def make_training_records():
    rng = random.Random(0)
    labelled = [
        (i, random_text(rng, 40, lang), lang)
        for i, lang in enumerate([*SYLLABLES, "en"] * 10)
    ]
    return [
        *labelled,
        (50, random_text(rng, 40), None),
        (51, None, "fr"),
        (52, "123", "fr"),
    ]


TRAINING_RECORDS = make_training_records()


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_RECORDS), NGRAMS)


def extract_ngrams(text):
    normalized = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
    ngrams = [
        normalized[start : start + n]
        for n in (1, 2)
        for start in range(len(normalized) - n + 1)
    ]
    return [ngram for ngram in ngrams if ngram.strip()]


def posteriors_without_hashing(text):
    log_scores = {}
    for lang in SYLLABLES:
        train_texts = [
            train_text for _, train_text, label in TRAINING_RECORDS if label == lang
        ]
        counts = Counter(
            ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
        )
        smoothed_total = counts.total() + 0.1 * 2**NGRAMS.bits
        log_likelihood = sum(
            math.log((counts[ngram] + 0.1) / smoothed_total)
            for ngram in extract_ngrams(text)
        )
        log_scores[lang] = log_likelihood / 2 + math.log(len(train_texts))
    return {
        lang: math.exp(score) / sum(map(math.exp, log_scores.values()))
        for lang, score in log_scores.items()
    }


def test_scores_match_reference_naive_bayes(spark, model):
    assert model.languages == ["de", "en", "ru"]
    texts = ["e", "N", "sh, ge!", "Öß", "я th", "s 1 g", "ПР"]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        expected = posteriors_without_hashing(row.text)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(max(expected.values()), rel=1e-4)


def test_only_texts_without_letters_are_undetermined(spark, model):
    records = make_edge_case_texts() + [(1, "́"), (2, "ª"), (3, "Ⅷ ²")]
    rows = identify_languages(documents(spark, records), model).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(records)
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred in SYLLABLES) == (0 < row.score <= 1) == has_letter


def test_invalid_utf8_does_not_fail_the_job(spark, model):
    # A deliberately invalid UTF-8 byte, followed by "thing".
    invalid_utf8_df = spark.sql("SELECT CAST(X'FF7468696E67' AS string) AS text")
    assert row_multiset(identify_languages(invalid_utf8_df, model), "lang_pred") == {
        ("en",): 1
    }


def test_filter_drops_undetermined_and_low_confidence_texts(spark, model):
    docs_df = documents(spark, enumerate(["thing sheer", "keitung", None, "42", "x"]))
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert row_multiset(filtered_df, "doc_id", "score") == {
        (0, "extra"): 1,
        (1, "extra"): 1,
    }
    assert row_multiset(
        filter_by_language(docs_df, model, languages=["de"]), "doc_id", "lang"
    ) == {(1, "de"): 1}


def test_held_out_accuracy(spark, larger_sample_dir):
    ground_truth_df = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    held_out_df = queries.document_languages(spark, larger_sample_dir).filter(
        "held_out"
    )
    rows = (
        held_out_df.join(ground_truth_df, "doc_id")
        .select("lang", "lang_pred")
        .collect()
    )
    assert len(rows) > 200 and sum(
        lang == lang_pred for lang, lang_pred in rows
    ) >= 0.95 * len(rows)


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
    predictions_df = identify_languages(documents(spark, [(1, "word")]), empty_model)
    assert row_multiset(predictions_df, "lang_pred", "score") == {("und", 0.0): 1}


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    baseline_df, result_df = (
        queries.document_languages(spark, str(path)) for path in (sample_dir, tmp_path)
    )
    assert row_multiset(baseline_df, "*") == row_multiset(result_df, "*")


def test_breaks_ties_alphabetically_by_language(spark):
    duplicates_df = documents(spark, [(1, "same words", "nl"), (2, "same words", "af")])
    predictions_df = identify_languages(
        duplicates_df, train_language_model(duplicates_df)
    )
    assert row_multiset(predictions_df, "lang_pred", "score") == {("af", 0.5): 2}
