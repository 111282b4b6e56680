"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last return rows from their input. See each stage's operator for how it handles nulls,
empty and very long texts, duplicate rows and ids, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from navflow.llm.exact_dedup import drop_exact_duplicates
from navflow.llm.jaccard_join import drop_near_duplicates
from navflow.llm.language_id import filter_by_language, train_language_model
from navflow.llm.mixing import mix_sources
from navflow.llm.queries import MIX_SHARE, MIX_WEIGHTS
from navflow.llm.sentence_pieces import tokenize
from navflow.sources.scratch import IterationState, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no identifiable language.

    The model is trained on the documents' ``lang`` column, and null values are filled with the
    prediction. If no document is labeled, a warning is logged and every text with a letter is kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, n_words=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the target source weights."""
    return mix_sources(docs, MIX_WEIGHTS, MIX_SHARE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids, verified by round-trip decoding."""
    return tokenize(docs).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each to Parquet in the shared directory.

    Each checkpoint is deleted once the next is written, so only the final output remains.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    state = IterationState()
    for _, stage in STAGES:
        with scratch_scope():
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs
