"""Predefined queries that each run a training-data operator over a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from navflow.llm.embedding_dedup import find_near_duplicate_vectors
from navflow.llm.exact_dedup import find_exact_duplicates
from navflow.llm.jaccard_join import find_near_duplicates
from navflow.llm.language_id import identify_languages, train_language_model
from navflow.llm.line_dedup import remove_similar_lines
from navflow.llm.mixing import plan_mix
from navflow.llm.sentence_pieces import tokenize
from navflow.llm.sharding import assign_shards
from navflow.llm.substring_dedup import remove_repeated_substrings
from navflow.llm.token_files import read_token_files, write_token_files
from navflow.sources.partitions import repartition_to_cores
from navflow.sources.scratch import scratch_folder

# Default mix: source weights cycle through 3, 1 and 2, with a budget of 1.5 times the corpus size.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.85 Jaccard similarity of 4-word shingles."""
    docs = _read_documents(spark, data_dir)
    return find_near_duplicates(docs, n_words=4, similarity=0.85).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the default mix, repeating it at most once."""
    return plan_mix(_read_documents(spark, data_dir), MIX_WEIGHTS, MIX_SHARE).drop(
        "row_key"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards whose row counts differ by at most one."""
    content = coalesce("text", lit("")).cast("binary")
    doc_metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, 8).select(
        *doc_metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches and component at 0.93 cosine similarity."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that share 80% of their words with an earlier line."""
    return remove_similar_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 50+ bytes; return per-document stats and a hash of the remaining text."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    docs = repartition_to_cores(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return tokenize(docs).drop("text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("row_key")


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write byte-level BPE token files and return each document's offset, length and checksum."""
    path = f"{scratch_folder(spark).path}/stream"
    write_token_files(_read_documents(spark, data_dir), path)
    return read_token_files(spark, path, as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
