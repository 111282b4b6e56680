"""Cross-document deduplication of long substrings using a distributed suffix array.

Suffixes only match if they share their first ``min_bytes`` bytes, so the array is built in
independent partitions:

1. Each corpus block counts its anchors (see :mod:`navflow.llm.excerpts`).
2. Each block deduplicates the excerpts with a repeated anchor and sends them to its bucket.
3. Each bucket runs a deep-shallow sort on the suffixes of its excerpts. For each run of equal
   suffixes, it reports those outside the run's earliest document.
4. Each block removes the reported byte spans from its texts.

Hashes are used only for partitioning. Suffix equality is checked on the actual bytes.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from navflow.arguments import ArgumentError
from navflow.llm.arrays import (
    as_binary,
    as_lists,
    changes,
    flatten,
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from navflow.llm.blocks import (
    PARCELS,
    Blocks,
    KeyCounts,
    build_messages,
    group_by_receiver,
    to_bucketed_keys,
    pack,
    unpack_messages,
)
from navflow.llm.columns import MAX_ID
from navflow.llm.excerpts import Excerpts, TextBlock, deduplicate_excerpts
from navflow.llm.suffix_sort import rank_suffixes
from navflow.operators.skew import rows_per_shard
from navflow.sources.scratch import materialize

MIN_BYTES_RANGE = range(8, 2001)

_SUFFIXES_PER_SORT = 1 << 16

# Metadata sent to a bucket with each excerpt. ``number`` is the sender's local ID for the excerpt.
_LABEL = np.dtype(
    [("number", "<u4"), ("first_id", "<i8"), ("n_bytes", "<u2"), ("key", "<u2")]
)

_RESULT = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, "
    "kept binary"
)


def remove_repeated_substrings(docs_df: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a lower ``doc_id``.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches are found in the original
    input, may overlap, and never cross document boundaries. Duplicates within a document, or
    between rows with the same ID, are kept. A null ID is treated as the largest. Other columns are
    ignored, and empty input returns no rows.

    Args:
        docs_df: Documents with ``doc_id`` and ``text`` columns. Texts can be any length.
        min_bytes: Minimum length of a duplicate to remove. Must be in ``MIN_BYTES_RANGE``.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
        ``spans`` as ``start`` and ``stop`` offsets, and the ``kept`` bytes. A span boundary may
        split a multi-byte character.
    """
    if min_bytes not in MIN_BYTES_RANGE:
        raise ArgumentError(f"min_bytes must be in {MIN_BYTES_RANGE}, not {min_bytes}")
    blocks = Blocks.of(docs_df)
    n_blocks = blocks.n_blocks
    hot_threshold = rows_per_shard(docs_df.sparkSession)

    def extract_anchors(block: pa.Table) -> np.ndarray:
        return TextBlock.of(block, min_bytes).runs()[2]

    def send_excerpts(block: pa.Table, counts: pa.Table) -> pa.Table:
        batches = TextBlock.of(block, min_bytes).excerpts(
            KeyCounts(counts, n_blocks), hot_threshold
        )
        return _pack_excerpts(block, batches, n_blocks)

    def find_duplicates(messages: pa.Table) -> pa.Table:
        return _build_repeat_reports(messages, min_bytes)

    def remove_duplicates(block: pa.Table, messages: pa.Table) -> pa.Table:
        texts = TextBlock.of(block, min_bytes)
        is_report = messages["is_report"]
        counts = KeyCounts(messages.filter(pc.invert(is_report)), n_blocks)
        starts, stops = _collect_removal_spans(
            texts.excerpts(counts, hot_threshold), messages.filter(is_report)
        )
        return _remove_spans(texts, starts, stops)

    counts_df = materialize(blocks.count_keys(extract_anchors))
    excerpts_df = blocks.apply(counts_df, send_excerpts, PARCELS)
    reports_df = group_by_receiver(excerpts_df).applyInArrow(find_duplicates, PARCELS)
    responses_df = reports_df.withColumn("is_report", lit(True)).unionByName(
        counts_df.withColumn("is_report", lit(False))
    )
    return blocks.apply(responses_df, remove_duplicates, _RESULT)


def _pack_excerpts(
    block: pa.Table, batches: Iterable[Excerpts], n_buckets: int
) -> pa.Table:
    """Pack distinct excerpts into messages with metadata as keys and compressed bytes as values."""
    compressor = zstandard.ZstdCompressor(level=1)
    receivers, keys, values = [], [], []
    n_sent = 0
    for batch in batches:
        buckets = to_bucketed_keys(batch.keys, n_buckets) >> 32
        order = np.argsort(buckets)
        data, offsets = flatten(batch.contents.take(order))
        fields = [
            n_sent + order,
            batch.first_ids[order],
            np.diff(offsets),
            batch.keys[order],
        ]
        metadata = np.rec.fromarrays(fields, _LABEL).view(np.ndarray)
        for start, stop in pairwise(run_offsets(buckets[order]).tolist()):
            receivers.append(buckets[order[start]])
            keys.append(metadata[start:stop].tobytes())
            values.append(compressor.compress(data[offsets[start] : offsets[stop]]))
        n_sent += len(order)
    packed = (pa.array(column, pa.binary()) for column in (keys, values))
    return build_messages(block, np.array(receivers), *packed)


def _build_repeat_reports(messages: pa.Table, min_bytes: int) -> pa.Table:
    """Build replies with the span to remove from each excerpt, as 16-bit start and stop offsets."""
    metadata, message_offsets = flatten(messages["keys"], _LABEL)
    decompressor = zstandard.ZstdDecompressor()
    data = b"".join(map(decompressor.decompress, messages["values"].to_pylist()))
    excerpts = as_binary(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets(metadata["n_bytes"].astype(int)),
    )
    codes, contents, keys, first_ids = deduplicate_excerpts(
        excerpts, metadata["key"], metadata["first_id"]
    )

    order = np.argsort(keys, kind="stable")
    key_runs = run_offsets(keys[order])
    n_windows = pc.binary_length(contents).to_numpy()[order] - min_bytes + 1
    spans = np.zeros(len(contents), np.int64)
    for batch in chunk_slices(
        lengths_to_offsets(n_windows)[key_runs], _SUFFIXES_PER_SORT
    ):
        batch_idx = order[key_runs[batch.start] : key_runs[batch.stop]]
        spans[batch_idx] = _find_repeated_spans(
            contents.take(batch_idx), first_ids[batch_idx], min_bytes
        )

    removal_spans = np.where(
        metadata["first_id"] > first_ids[codes], metadata["n_bytes"], spans[codes]
    )
    senders = np.repeat(messages["sender"].to_numpy(), np.diff(message_offsets))
    match_idx = np.flatnonzero(removal_spans)
    return pack(
        messages,
        senders[match_idx],
        metadata["number"][match_idx],
        removal_spans[match_idx],
    )


def _find_repeated_spans(
    contents: pa.Array, first_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the packed duplicate span of each excerpt, or 0 if it has none.

    All windows in an excerpt overlap, so its duplicate windows form a single contiguous span.
    """
    data, offsets = flatten(contents)
    n_windows = np.diff(offsets) - min_bytes + 1
    excerpt_idx = parent_indices(n_windows)
    window_starts = concat_ranges(0, n_windows)
    ranks = rank_suffixes(data, offsets[excerpt_idx] + window_starts, min_bytes)
    doc_ids = first_ids[excerpt_idx]
    min_doc_ids = np.full(len(ranks), MAX_ID)
    np.minimum.at(min_doc_ids, ranks, doc_ids)

    duplicate_idx = np.flatnonzero(doc_ids > min_doc_ids[ranks])
    runs = run_offsets(excerpt_idx[duplicate_idx])
    first = duplicate_idx[runs[:-1]]
    last = duplicate_idx[runs[1:] - 1]
    spans = np.zeros(len(contents), np.int64)
    spans[excerpt_idx[first]] = window_starts[first] << 16 | (
        window_starts[last] + min_bytes
    )
    return spans


def _collect_removal_spans(
    batches: Iterable[Excerpts], reports: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the spans to remove from a block, both ascending."""
    _, excerpt_ids, removal_spans = unpack_messages(reports)
    starts = [np.zeros(0, np.int64)]
    stops = [np.zeros(0, np.int64)]
    n_sent = 0
    for batch in batches:
        reported_spans = np.zeros(len(batch.contents), np.int64)
        in_batch = (excerpt_ids >= n_sent) & (
            excerpt_ids < n_sent + len(reported_spans)
        )
        reported_spans[excerpt_ids[in_batch] - n_sent] = removal_spans[in_batch]
        n_sent += len(reported_spans)
        full_spans = pc.binary_length(batch.contents).to_numpy()[batch.codes]
        spans = np.where(
            batch.ids > batch.first_ids[batch.codes],
            full_spans,
            reported_spans[batch.codes],
        )
        match_idx = np.flatnonzero(spans)
        starts.append(batch.starts[match_idx] + (spans[match_idx] >> 16))
        stops.append(batch.starts[match_idx] + (spans[match_idx] & 0xFFFF))
    return np.concatenate(starts), np.concatenate(stops)


def _remove_spans(texts: TextBlock, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
    text_idx = texts.text_at(starts)
    is_first = changes(text_idx)
    is_first[1:] |= starts[1:] > stops[:-1]
    starts = starts[is_first]
    stops = stops[np.roll(is_first, -1)]
    text_idx = text_idx[is_first]

    span_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts.ids)))
    cumulative_removed = lengths_to_offsets(stops - starts)[span_offsets]
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    text_starts = texts.offsets[text_idx]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return pa.table(
        {
            "doc_id": pc.struct_field(texts.row_keys, "doc_id"),
            "n_bytes": np.diff(texts.offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": as_lists(spans, span_offsets),
            "kept": as_binary(
                texts.data[keep_mask], texts.offsets - cumulative_removed
            ),
        }
    )
