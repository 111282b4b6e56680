"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. Only the counts are shuffled, and the model size
depends only on the number of languages and features. Scoring broadcasts the log-probability matrix
and multiplies it with each batch's sparse count matrix, so it needs no shuffle.
"""

import logging
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    make_valid_utf8,
    struct,
)

from navflow.arguments import ArgumentError
from navflow.llm.arrays import (
    flatten,
    lengths_to_offsets,
    run_offsets,
    text_chunk_slices,
)
from navflow.llm.columns import row_struct

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Upper bound on languages times features, which caps the broadcast matrix at 128 MB.
MAX_MODEL_CELLS = 1 << 25

_CHUNK_SIZE = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# N-grams without a letter hash to this feature. They carry no language signal, so training reuses
# the slot for the document count, and scoring gives it zero weight.
_BLANK = 0


@dataclass(frozen=True)
class Ngrams:
    """Feature extractor for n-grams of 1 to ``max_order`` characters, hashed to ``bits`` bits."""

    max_order: int = 3
    bits: int = 17

    def fold(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return lowercased code points, text offsets, and whether each text contains a letter.

        Everything except letters and combining marks maps to 0. Each text is zero-padded at both
        ends, so no n-gram contains letters from two texts.
        """
        padding = " " * self.max_order
        padded = pc.binary_join_element_wise(padding, texts.fill_null(""), padding, "")
        codepoints = np.frombuffer(
            str(flatten(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        lowercase_table = np.zeros(max(codepoints.max(), 127) + 1, np.uint32)
        is_letter = np.zeros(len(lowercase_table), bool)
        for codepoint in [
            *range(128),
            *np.unique(codepoints[codepoints > 127]).tolist(),
        ]:
            category = unicodedata.category(chr(codepoint))[0]
            lowercase_table[codepoint] = (
                ord(chr(codepoint).lower()[0]) if category in "LM" else 0
            )
            is_letter[codepoint] = category == "L"
        codepoints = codepoints.astype(np.intp)
        has_letter = np.logical_or.reduceat(is_letter.take(codepoints), offsets[:-1])
        return lowercase_table.take(codepoints), offsets, has_letter

    def count(
        self, codepoints: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse (text, feature, count) chunks of bounded size, for the caller to sum."""
        n_texts = len(offsets) - 1
        cell_dtype = np.promote_types(
            np.min_scalar_type(n_texts << self.bits), np.uint32
        )
        rows = np.repeat(
            np.arange(n_texts, dtype=cell_dtype) << self.bits, np.diff(offsets)
        )
        n_starts = len(codepoints) - self.max_order + 1
        for start in range(0, n_starts, 2 * _CHUNK_SIZE):
            stop = min(start + 2 * _CHUNK_SIZE, n_starts)
            cells = np.empty((self.max_order, stop - start), cell_dtype)
            hashes = np.zeros(stop - start, np.uint32)
            for order in range(self.max_order):
                hashes += codepoints[start + order : stop + order] * np.uint32(
                    2 * order + 1
                )
                hashes *= _HASH_MULTIPLIER
                np.bitwise_or(
                    rows[start:stop], hashes >> (32 - self.bits), out=cells[order]
                )
            cells = np.sort(cells, axis=None)
            runs = run_offsets(cells)
            distinct = cells[runs[:-1]].astype(np.intp)
            yield distinct >> self.bits, distinct & ((1 << self.bits) - 1), np.diff(
                runs
            )


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes classifier fitted by :func:`train_language_model`.

    Attributes:
        ngrams: The feature extractor.
        languages: The sorted class labels.
        log_priors: The log of each language's fraction of the training documents.
        log_probabilities: One row per language and one column per feature.
    """

    ngrams: Ngrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column with the predicted language ``lang_pred`` and its ``score``."""
        ngrams, log_priors = self.ngrams, self.log_priors
        labels = pa.array([*self.languages, UNDETERMINED])
        weights_bc = spark.sparkContext.broadcast(self.log_probabilities)

        @arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in text_chunk_slices(texts, _CHUNK_SIZE):
                    lang_idx, scores = _classify(
                        texts[chunk], ngrams, log_priors, weights_bc.value
                    )
                    fields = [labels.take(lang_idx), pa.array(scores)]
                    yield pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return predict_language(make_valid_utf8(text))


def train_language_model(
    labelled_docs: DataFrame, ngrams: Ngrams = Ngrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated, and other columns are ignored. If no row qualifies, the model has no
    languages.

    Raises:
        ArgumentError: If the model would have more than ``MAX_MODEL_CELLS`` weights.
    """
    n_features = 1 << ngrams.bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_features, np.int64))
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in text_chunk_slices(texts, _CHUNK_SIZE):
                    codepoints, _, has_letter = ngrams.fold(texts[chunk])
                    single_text_offsets = np.array([0, len(codepoints)])
                    for _, features, counts in ngrams.count(
                        codepoints, single_text_offsets
                    ):
                        totals[lang][features] += counts * (features != _BLANK)
                    totals[lang][_BLANK] += has_letter.sum()
        for lang, total in totals.items():
            if total[_BLANK]:
                nonzero = np.flatnonzero(total)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(nonzero)),
                        "feature": nonzero,
                        "n": total[nonzero],
                    }
                )

    max_languages = MAX_MODEL_CELLS // n_features
    lang_counts = (
        labelled_docs.filter(col("lang").isNotNull())
        .select("lang", make_valid_utf8("text").alias("text"))
        .mapInArrow(count_partition, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(collect_list(struct("feature", "n")).alias("cells"))
        .limit(max_languages + 1)
        .toArrow()
        .sort_by("lang")
    )
    if lang_counts.num_rows > max_languages:
        raise ArgumentError(
            f"{ngrams.bits}-bit features allow {max_languages} languages at most"
        )
    counts = np.zeros((lang_counts.num_rows, n_features))
    for row, cells in zip(counts, lang_counts["cells"], strict=True):
        row[cells.values.field("feature").to_numpy()] = cells.values.field(
            "n"
        ).to_numpy()
    return LanguageModel(
        ngrams,
        lang_counts["lang"].to_pylist(),
        *_estimate_log_probabilities(counts, smoothing),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and its posterior probability ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties resolve to the first language in sort order. Each row is classified
    independently, using only its text. Existing ``lang_pred`` and ``score`` columns are
    overwritten, and empty input returns no rows.
    """
    prediction = model.predict(docs.sparkSession, col("text"))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any) with at least ``min_score``.

    Predictions match :func:`identify_languages`. A null ``lang`` is filled with the prediction, and
    all other values are unchanged. If the model has no languages, this logs a warning and keeps
    every text that contains a letter.
    """
    if not model.languages:
        log.warning(
            "no language has been learned, so only texts without a letter are dropped"
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = inline(array(model.predict(docs.sparkSession, col("text"))))
    is_allowed = col("lang_pred").isin(
        [*(model.languages if languages is None else languages)]
    )
    labelled_row = (
        col("row").withField("lang", coalesce("row.lang", "lang_pred")).alias("row")
    )
    return (
        docs.select(row_struct(docs), prediction)
        .filter(is_allowed & (col("score") >= min_score))
        .select(labelled_row if "lang" in docs.columns else "row")
        .select("row.*")
    )


def _estimate_log_probabilities(
    counts: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    log_priors = np.log(counts[:, _BLANK] / counts[:, _BLANK].sum())
    smoothed = counts + smoothing
    smoothed[:, _BLANK] = smoothing
    log_probabilities = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True), dtype=np.float32
    )
    log_probabilities[:, _BLANK] = 0
    return log_priors, log_probabilities


def _classify(
    texts: pa.Array,
    ngrams: Ngrams,
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (``n_languages`` if undetermined) and its probability."""
    n_languages = len(log_priors)
    if not n_languages:
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    codepoints, offsets, has_letter = ngrams.fold(texts)
    log_likelihoods = np.zeros((n_languages, len(texts)))
    for rows, features, counts in ngrams.count(codepoints, offsets):
        row_starts = run_offsets(rows)[:-1]
        counts = counts.astype(np.float64)
        for total, weights in zip(log_likelihoods, log_probabilities, strict=True):
            total[rows[row_starts]] += np.add.reduceat(
                weights.take(features) * counts, row_starts
            )
    # Every n-gram order covers the same text, so average the log-likelihoods to avoid overcounting.
    log_posteriors = log_likelihoods / ngrams.max_order + log_priors[:, None]
    scores = 1 / np.exp(log_posteriors - log_posteriors.max(axis=0)).sum(axis=0)
    return (
        np.where(has_letter, log_posteriors.argmax(axis=0), n_languages),
        scores * has_letter,
    )
