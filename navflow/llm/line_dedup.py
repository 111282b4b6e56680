"""Near-duplicate line removal using an exact set-similarity join.

1. Count word frequencies across the corpus to order words by rarity.
2. Deduplicate identical lines, keeping the first occurrence.
3. Scan the prefix index (see :mod:`navflow.llm.line_postings`) for each line's closest earlier
   candidate. One match is enough to remove a line, so the cost is linear in the cluster size.
4. Fetch the text of lines that have a candidate, and verify the pairs on their word sets.
5. Rescan the few unresolved lines, this time against all their candidates.

Long posting lists are sharded. The first scan runs within each shard, the second across all shards.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline_outer,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from navflow.llm.arrays import (
    flatten,
    parent_indices,
    chunk_slices,
    concat_ranges,
    text_chunk_slices,
)
from navflow.llm.columns import MAX_ID, WORD_PATTERN, ascii_lower, row_struct
from navflow.llm.counters import count_hashed
from navflow.llm.line_postings import (
    INDEXED,
    MAX_LINES,
    PARTIAL,
    PLACE,
    PLACE_DDL,
    POSTING,
    PROBES,
    build_postings,
    rarity_classes,
    scan,
)
from navflow.llm.pairs import join_pair_items
from navflow.llm.similarity import JaccardThreshold
from navflow.llm.words import flatten_terminated, hash_words
from navflow.operators.skew import rows_per_shard
from navflow.sources.scratch import materialize, materialize_measuring


def remove_similar_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove lines whose word set meets the Jaccard threshold with that of any earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. An earlier line
    counts as a match even if it is also removed. Words are split on ASCII whitespace, with A to Z
    lowercased. Blank lines are kept, and null text stays null. Invalid UTF-8 bytes become the
    replacement character.

    Null ids are treated as the maximum id. Different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and all get the same result. Empty input
    returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` of any length.
        similarity: The minimum Jaccard similarity for a match, inclusive.

    Returns:
        Every row with its deduplicated ``text``, original ``n_lines``, and ``n_lines_removed``.
        Existing columns with those names are overwritten, and all others pass through.
    """
    threshold = JaccardThreshold.of(similarity)
    texts = docs.select(
        _text_start_position().alias("place"), make_valid_utf8("text").alias("text")
    )
    rarity, _ = count_hashed(texts.select("text"), _iter_word_hashes, rarity_classes)
    unique_lines = materialize(
        _build_line_index(texts, rarity, threshold)
        .groupBy("digest")
        .agg(F.min("place").alias("place"), F.first("postings").alias("postings"))
        .drop("digest")
    )
    # Materialize the candidates to release the index shuffle before the text shuffle starts.
    candidates = materialize(
        _with_text(materialize(_best_candidate_pairs(unique_lines, threshold)), texts)
    )
    matched = _verify_candidates(
        candidates.filter("is_earlier").select("place", "other"), candidates, threshold
    )

    possible_duplicates = candidates.filter(col("is_earlier") | col("partial")).select(
        "place"
    )
    unresolved = possible_duplicates.join(matched, "place", "anti")
    unresolved, n_unresolved = materialize_measuring(unresolved, count("*"))
    if n_unresolved:
        lines = _build_line_index(
            candidates.select("place", "text"), rarity, threshold
        ).drop("digest")
        pairs = _all_candidate_pairs(lines, unresolved, threshold)
        matched = matched.union(_verify_candidates(pairs, candidates, threshold))
    return _filter_lines(
        docs, unique_lines.select("place").join(matched, "place", "anti")
    )


def _text_start_position() -> Column:
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(doc_id, xxhash64("text"), lit(0)).cast(PLACE_DDL)


def _text_start_for_line(position_col: str) -> Column:
    return col(position_col).withField("line_no", lit(0)).alias("start")


def _iter_word_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for chunk in text_chunk_slices(batch["text"], MAX_LINES):
        yield hash_words(*flatten_terminated(batch["text"][chunk]))[0]


def _iter_posting_words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield flatten(batch["postings"], POSTING)[0]["word"]


def _build_line_index(
    texts: DataFrame, rarity: Broadcast, threshold: JaccardThreshold
) -> DataFrame:
    """Return the ``place``, ``digest`` and ``postings`` of each non-blank line."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], 8 * MAX_LINES):
                yield from _index_texts(batch[chunk], rarity.value, threshold)

    return texts.mapInArrow(
        index_partition, f"place {PLACE_DDL}, digest binary, postings binary"
    )


def _index_texts(
    texts: pa.RecordBatch, rarity: np.ndarray, threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_terminated(texts["text"])
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    n_lines = np.diff(np.searchsorted(line_offsets, offsets))
    doc_ids, text_hashes, first_lines = (
        texts["place"].field(f).to_numpy() for f in PLACE.names
    )
    fields = [
        doc_ids.repeat(n_lines),
        text_hashes.repeat(n_lines),
        concat_ranges(first_lines, n_lines),
    ]
    positions = pa.StructArray.from_arrays(
        [*fields[:2], fields[2].astype(np.int32)], PLACE.names
    )
    buffer = memoryview(data)
    for chunk in chunk_slices(line_offsets, MAX_LINES):
        word_hashes, word_offsets = hash_words(
            data, line_offsets[chunk.start : chunk.stop + 1]
        )
        n_words = np.diff(word_offsets)
        lines = chunk.start + np.flatnonzero(n_words)
        spans = zip(
            line_offsets[lines].tolist(), line_offsets[lines + 1].tolist(), strict=True
        )
        yield pa.record_batch(
            {
                "place": positions.take(lines),
                "digest": pa.array(
                    [xxh3_128_digest(buffer[a:b]) for a, b in spans], pa.binary()
                ),
                "postings": build_postings(
                    word_hashes, n_words[n_words > 0], rarity, threshold
                ),
            }
        )


def _count_shards(lines: DataFrame) -> tuple[Broadcast, float]:
    """Return the shard count for each hash counter's posting lists, and the total posting count."""
    shard_size = rows_per_shard(lines.sparkSession)
    return count_hashed(
        lines.select("postings"), _iter_posting_words, lambda n: np.ceil(n / shard_size)
    )


def _with_salt(lines: DataFrame) -> DataFrame:
    return lines.withColumn("salt", xxhash64("place"))


def _best_candidate_pairs(lines: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per line that may have a match, with its best candidate as ``other``."""
    shard_counts, n_postings = _count_shards(lines)

    def route_to_shard(
        batch: pa.RecordBatch, counters: np.ndarray, line_idx: np.ndarray
    ) -> tuple:
        n_shards = shard_counts.value[counters]
        roles = PROBES | INDEXED | PARTIAL * (n_shards > 1)
        return (
            np.arange(len(line_idx)),
            batch["salt"].to_numpy()[line_idx] % n_shards,
            roles,
        )

    sort_key = struct((~col("is_earlier")).alias("is_later"), "distance", "other")
    return (
        scan(_with_salt(lines), route_to_shard, n_postings, threshold, exhaustive=False)
        .groupBy("place")
        .agg(F.min(sort_key).alias("best"), F.max("partial").alias("partial"))
        .select(
            "place",
            "best.other",
            (~col("best.is_later")).alias("is_earlier"),
            "partial",
        )
    )


def _all_candidate_pairs(
    lines: DataFrame, probe_keys: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair each ``place`` in ``probe_keys`` with every earlier ``other`` that passes the filters.

    Long posting lists are sharded as a grid, with probe lines split across its rows and all lines
    split across its columns.
    """
    lines = materialize(_with_salt(lines))
    probes = materialize(lines.join(probe_keys, "place"))
    (columns, n_postings), (rows, _) = _count_shards(lines), _count_shards(probes)

    def route_to_grid(
        batch: pa.RecordBatch, counters: np.ndarray, line_idx: np.ndarray
    ) -> tuple:
        roles = batch["role"].to_numpy()[line_idx]
        salts = batch["salt"].to_numpy()[line_idx]
        n_rows, n_columns = (
            shards.value[counters].astype(np.int64) for shards in (rows, columns)
        )
        is_probe = roles == PROBES
        n_copies = np.where(is_probe, n_columns, n_rows)
        shard = salts % np.where(is_probe, n_rows, n_columns)
        first = np.where(is_probe, shard * n_columns, shard)
        step = np.where(is_probe, 1, n_columns)
        copies = parent_indices(n_copies)
        return (
            copies,
            first[copies] + step[copies] * concat_ranges(0, n_copies),
            roles[copies],
        )

    scan_input = lines.withColumn("role", lit(INDEXED)).unionByName(
        probes.withColumn("role", lit(PROBES))
    )
    pairs = scan(scan_input, route_to_grid, n_postings, threshold, exhaustive=True)
    return pairs.select("place", "other").distinct()


def _with_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` of the line at each ``place``."""
    lines_by_doc = lines.groupBy(_text_start_for_line("place")).agg(
        collect_list(struct(*lines.columns)).alias("wanted")
    )

    def attach_text(split: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("text", split[line.place.line_no])
        )

    lines_with_text = _evaluate_once(F.split("text", "\n"), attach_text)
    joined = texts.withColumnRenamed("place", "start").join(lines_by_doc, "start")
    return joined.select(inline_outer(lines_with_text))


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return each ``place`` whose word set meets the threshold with that of its ``other``."""

    def to_word_set(text: Column) -> Column:
        return array_distinct(
            regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)
        )

    def are_similar(sets: Column) -> Column:
        overlap_and_sets = array_intersect(sets[0], sets[1]), sets[0], sets[1]
        return threshold.is_reached(
            *(size(words).cast("long") for words in overlap_and_sets)
        )

    pairs_with_text = join_pair_items(pairs, lines.select("place", "text"))
    is_match = _evaluate_once(
        transform(array("place_text", "other_text"), to_word_set), are_similar
    )
    return materialize(pairs_with_text.filter(is_match).select("place"))


def _filter_lines(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Keep only blank lines and lines whose ``place`` is in ``retained_lines``."""

    def select_lines(lines: Column) -> Column:
        blank_indices = transform(
            lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i)
        )
        line_numbers = concat(
            array_compact(blank_indices), coalesce("numbers", array())
        )
        selected = transform(sort_array(line_numbers), lambda i: lines[i])
        return struct(
            selected.alias("staying"), size(lines).cast("long").alias("n_lines")
        )

    lines_by_doc = retained_lines.groupBy(_text_start_for_line("place")).agg(
        collect_list("place.line_no").alias("numbers")
    )
    text_lines = coalesce(F.split("row.text", "\n"), array())
    updated_row = (
        col("row")
        .withField(
            "text", when(col("cut.n_lines") > 0, array_join("cut.staying", "\n"))
        )
        .withField("n_lines", col("cut.n_lines"))
        .withField("n_lines_removed", col("cut.n_lines") - size("cut.staying"))
    )
    return (
        docs.select(_text_start_position().alias("start"), row_struct(docs))
        .join(lines_by_doc, "start", "left")
        .withColumn("cut", _evaluate_once(text_lines, select_lines))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]
