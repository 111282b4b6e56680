"""Detect faults in chat transcripts and repair their structure at minimum edit cost.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs.
Roles are matched on their first letter. The edits and their costs are Keep (0), Rerole (2), Delete
(3) and Insert an empty turn (2). Blank and duplicate rows must be deleted, and retaining a
truncated row costs an extra 1.

Spark sorts the rows and flags faults; :mod:`navflow.llm.edit_search` receives one letter per row.
Long conversations are split into parts, which are searched in parallel for every combination of
start and end state. Only these few costs per part are gathered in a single task.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lag,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_subtract,
    udf,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from navflow.arguments import ArgumentError
from navflow.llm import edit_search
from navflow.llm.arrays import as_binary, flatten, lengths_to_offsets, run_offsets
from navflow.sources.scratch import materialize, temporary
from navflow.sources.small_tables import broadcast_unless_empty

ROWS_PER_PART = 512

FAULTS = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# When classifying a conversation as long, this many bytes of text count as one extra row.
_BYTES_PER_ROW = 1 << 14

_SORT_COLUMNS = ("turn", "role", "opening", "digest")
_SORT_PREFIX_LENGTH = 100
_AUDITS_PER_BATCH = 4096


def repair_conversations(
    df: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Annotate each row with its fault and its edits in the conversation's minimum-cost repair.

    Rows are ordered by turn, nulls first, then by role, the first 100 characters of text and the
    text digest. Ties between repairs go to the edit script that sorts first in ASCII order. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Repeated rows are flagged as duplicates. There is no limit on text or conversation length.
    Other columns are ignored, and empty input returns no rows.

    Args:
        df: Turns with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        rows_per_part: Longer conversations are split across tasks. Does not affect the result.

    Returns:
        The four input columns plus the following. ``place`` increases within a conversation.
        ``fault`` is the first match, if any, of ``blank`` (whitespace only), ``duplicate`` (same
        role and text as an earlier row) or ``truncated`` (no trailing ``.``, ``!`` or ``?``).
        ``gap`` counts the turn numbers missing before the row, and ``is_illegal`` flags an invalid
        role transition from the previous row. ``edits`` holds the row's one-letter edit codes,
        ``cost`` their cost, and ``repaired`` the turns that replace the row.
    """
    return reduce(DataFrame.union, _repair(df, rows_per_part))


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode repairs into turns with ``conv_id``, sort key ``place``, ``role`` and ``text``."""
    turns = repairs.select("conv_id", "place", posexplode("repaired"))
    # Each input row produces at most three turns.
    return turns.select(
        "conv_id", (3 * col("place") + col("pos")).alias("place"), "col.*"
    )


def audit_conversations(
    df: DataFrame, expected: DataFrame | None = None, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Aggregate the faults and edits from :func:`repair_conversations` by conversation.

    Short conversations are aggregated in the partition that repaired them. SHA-256 cannot be
    parallelized, so a long conversation's repaired turns stream through one task without buffering.

    Args:
        df: Turns with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        expected: Additional ``conv_id`` values to report. Those with no rows are treated as empty.
        rows_per_part: Longer conversations are split across tasks. Does not affect the result.

    Returns:
        One row per ``conv_id``, with counts of missing turn numbers (``gaps``), rows with each
        fault and ``illegal`` role transitions; the repair's ``cost`` and edit script (``audit``);
        and ``repaired_sha256``, the digest of the repaired turns formatted as ``role:text`` lines.
    """
    lines = transform("repaired", lambda t: concat(lit("\n"), t.role, lit(":"), t.text))
    columns = [
        "conv_id",
        col("gap").alias("gaps"),
        *(col("fault").eqNullSafe(fault).cast("long").alias(fault) for fault in FAULTS),
        col("is_illegal").cast("long").alias("illegal"),
        "cost",
        "edits",
        array_join(lines, "").alias("lines"),
    ]
    short_repairs, *long_repairs = _repair(df, rows_per_part)
    repartitioned = [
        repairs.repartition("conv_id").sortWithinPartitions("place")
        for repairs in long_repairs
    ]
    sorted_repairs = reduce(DataFrame.union, repartitioned, short_repairs).select(
        *columns
    )
    schema = sorted_repairs.toDF(
        "conv_id", *_COUNT_COLUMNS, "audit", "repaired_sha256"
    ).schema
    audits = sorted_repairs.mapInArrow(
        partial(_aggregate_audits, schema=to_arrow_schema(schema)), schema
    )
    if expected is None:
        return audits
    expected_ids = expected.select(col("conv_id").alias("listed")).distinct()
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (
        audits.join(expected_ids, col("conv_id").eqNullSafe(col("listed")), "full")
        .withColumn("conv_id", coalesce("conv_id", "listed"))
        .drop("listed")
        .fillna(dict.fromkeys(_COUNT_COLUMNS, 0) | defaults)
    )


def _repair(df: DataFrame, rows_per_part: int) -> list[DataFrame]:
    """Return repairs for short conversations (contiguous and sorted), then for any long ones."""
    if rows_per_part < 1:
        raise ArgumentError("a part needs at least one row")
    turns = df.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    weight = F.sum(1 + floor(octet_length("text") / _BYTES_PER_ROW)).alias("weight")
    weights = turns.groupBy("key").agg(weight)
    long_keys = broadcast_unless_empty(
        weights.where(col("weight") > rows_per_part).select("key")
    )
    if long_keys is None:
        return [_apply_edits(_prepare_short_conversations(turns), ["key"])]
    short_convs = _prepare_short_conversations(turns.join(long_keys, "key", "anti"))
    long_convs = _prepare_long_conversations(
        turns.join(long_keys, "key", "semi"), rows_per_part
    )
    return [
        _apply_edits(short_convs, ["key"]),
        _apply_edits(long_convs, ["key", "part"]),
    ]


def _with_sort_keys(turns: DataFrame) -> DataFrame:
    prefix = substring("text", 1, _SORT_PREFIX_LENGTH)
    return turns.withColumns({"opening": prefix, "digest": unhex(sha2("text", 256))})


def _prepare_short_conversations(turns: DataFrame) -> DataFrame:
    """Prepare short conversations for :func:`_apply_edits`; all windows share one shuffle."""
    turn_window = Window.partitionBy("key").orderBy(*_SORT_COLUMNS)
    first_position = F.min("place").over(Window.partitionBy("key", "role", "digest"))
    return (
        _with_sort_keys(turns)
        .withColumn("place", row_number().over(turn_window).cast("long"))
        .withColumn("is_first", col("place") == first_position)
        .transform(_with_faults)
        .withColumn("way", lit(edit_search.START + edit_search.COMPLETE))
        .withColumn("before_part", lit(None).cast("struct<turn: long, role: string>"))
    )


def _prepare_long_conversations(turns: DataFrame, rows_per_part: int) -> DataFrame:
    """Split long conversations into parts for :func:`_apply_edits` and add boundary states."""
    # Materialized row ids let range partitioning split even a group of identical rows.
    with temporary(
        _with_sort_keys(turns).withColumn("no", monotonically_increasing_id())
    ) as turns_with_id:
        sorted_turns = materialize(
            turns_with_id.repartitionByRange("key", *_SORT_COLUMNS, "no")
            .sortWithinPartitions("key", *_SORT_COLUMNS, "no")
            .withColumn("place", monotonically_increasing_id())
            .withColumn("part", col("place") - col("place") % rows_per_part)
        )
    first_positions = sorted_turns.groupBy("key", "role", "digest").agg(
        F.min("place").alias("place")
    )
    first_flags = first_positions.select("place", lit(True).alias("is_first"))
    flagged_turns = _with_faults(
        sorted_turns.join(first_flags, "place", "left").fillna(False, ["is_first"])
    )
    return flagged_turns.join(_plan_parts(flagged_turns), ["key", "part"])


def _with_faults(turns: DataFrame) -> DataFrame:
    """Add each row's ``fault`` and the ``letter`` that encodes the row for the edit search."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(col("last") == "", "blank")
        .when(~col("is_first"), "duplicate")
        .when(~col("last").isin(*_SENTENCE_ENDS), "truncated")
    )
    initial = substring("role", 1, 1)
    role = when(initial.isin(*"sua"), initial).otherwise("o")
    letter = (
        when(col("fault").isNull(), role)
        .when(col("fault") == "truncated", upper(role))
        .otherwise("x")
    )
    return (
        turns.withColumn("last", last_char)
        .withColumn("fault", fault)
        .withColumn("letter", letter)
    )


def _plan_parts(flagged_turns: DataFrame) -> DataFrame:
    """Compute each part's start and end states (``way``) and preceding row (``before_part``)."""
    transitions_type = "array<struct<entry: string, end: string, cost: long>>"

    @udf(
        f"struct<onward: {transitions_type}, closing: {transitions_type}>",
        useArrow=True,
    )
    def search_part(run: str) -> tuple[list, list]:
        return edit_search.crossings(run, is_last=False), edit_search.crossings(
            run, is_last=True
        )

    def plan_conversation(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        part_transitions = (
            parts["onward"].to_pylist()[:-1] + parts["closing"][-1:].to_pylist()
        )
        selected = edit_search.choose_boundary_states(
            [
                [tuple(t.values()) for t in transitions]
                for transitions in part_transitions
            ]
        )
        previous_rows = parts["last_row"].take(
            pa.array([None, *range(len(parts) - 1)], pa.int64())
        )
        boundary_states = pa.array([start + end for start, end in selected])
        return pa.table(
            [parts["key"], parts["part"], boundary_states, previous_rows],
            plan_schema.fieldNames(),
        )

    letters = sort_array(collect_list(struct("place", "letter")))["letter"]
    parts = flagged_turns.groupBy("key", "part").agg(
        array_join(letters, "").alias("run"),
        max_by(struct("turn", "role"), "place").alias("last_row"),
    )
    plan_schema = parts.toDF("key", "part", "way", "before_part").schema
    with_transitions = parts.withColumn("ways", search_part("run"))
    return materialize(
        with_transitions.select("key", "part", "last_row", "ways.*")
        .groupBy("key")
        .applyInArrow(plan_conversation, plan_schema)
    )


def _apply_edits(turns: DataFrame, partition_cols: list[str]) -> DataFrame:
    turn_window = Window.partitionBy(*partition_cols).orderBy("place")
    unbounded_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    problem = concat(
        "way", array_join(collect_list("letter").over(unbounded_window), "")
    )
    previous_row = coalesce(
        lag(struct("turn", "role")).over(turn_window), "before_part"
    )
    step = arrow_udf(_find_steps, "edits string, roles string")("problem", "row_no")
    role_transition = concat(substring("before.role", 1, 1), substring("role", 1, 1))
    return (
        turns.withColumns(
            {
                "problem": problem,
                "before": previous_row,
                "row_no": row_number().over(turn_window) - 1,
            }
        )
        .withColumn("step", step)
        .select(
            "key.conv_id",
            "turn",
            "role",
            "text",
            "place",
            "fault",
            greatest(try_subtract("turn", "before.turn") - 1, lit(0)).alias("gap"),
            coalesce(~role_transition.isin(*_VALID_ROLE_TRANSITIONS), lit(False)).alias(
                "is_illegal"
            ),
            "step.edits",
            _edit_cost(col("step.edits")).alias("cost"),
            _edits_to_turns(col("step.edits"), col("step.roles")).alias("repaired"),
        )
    )


def _find_steps(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Compute each row's repair step, caching results for parts with the same encoding."""

    @lru_cache(maxsize=1 << 12)
    def solve(problem: str) -> list[tuple[str, str]]:
        start = problem[0]
        end = problem[1]
        run = problem[2:]
        return edit_search.steps_by_row(
            run, edit_search.find_min_cost_script(run, start, end)[1], start
        )

    step_type = pa.struct({"edits": pa.string(), "roles": pa.string()})
    for problems, row_numbers in batches:
        encoded = problems.dictionary_encode()
        solutions = [solve(problem) for problem in encoded.dictionary.to_pylist()]
        offsets = lengths_to_offsets([len(steps) for steps in solutions])[
            encoded.indices.to_numpy()
        ]
        steps = pa.array([step for steps in solutions for step in steps], step_type)
        yield steps.take(offsets + row_numbers.to_numpy())


def _edit_cost(edits: Column) -> Column:
    truncation_cost = (
        col("fault").eqNullSafe("truncated").cast("long") * edit_search.TRUNCATED_COST
    )
    row_cost = (
        when(edits.contains("D"), edit_search.DELETE_COST)
        .when(edits.contains("R"), edit_search.REROLE_COST + truncation_cost)
        .otherwise(truncation_cost)
    )
    return row_cost + (length(edits) - 1) * edit_search.INSERT_COST


def _edits_to_turns(edits: Column, roles: Column) -> Column:
    def build_turn(edit: Column, index: Column) -> Column:
        assigned_role = when(substring(roles, index + 1, 1) == "u", "user").otherwise(
            "assistant"
        )
        return struct(
            when(edit == "K", col("role")).otherwise(assigned_role).alias("role"),
            when(edit == "I", "").otherwise(col("text")).alias("text"),
        )

    return transform(array_remove(split(edits, ""), "D"), build_turn)


def _aggregate_audits(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    segments = (
        segment for batch in batches for segment in _iter_conversation_segments(batch)
    )
    audits = (
        _build_audit_row(*conversation)
        for conversation in groupby(segments, itemgetter(0))
    )
    while audit_rows := list(islice(audits, _AUDITS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(audit_rows, pa.struct(schema)))


def _iter_conversation_segments(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Aggregate one batch into a ``(conv_id, counts, edits, lines)`` tuple per conversation."""
    boundaries = run_offsets(
        batch["conv_id"].dictionary_encode("encode").indices.to_numpy()
    )
    counts = np.add.reduceat(
        np.column_stack([batch[name] for name in _COUNT_COLUMNS]), boundaries[:-1]
    )
    buffers = (flatten(batch[name]) for name in ("edits", "lines"))
    concatenated = (
        as_binary(data, offsets[boundaries]).to_pylist() for data, offsets in buffers
    )
    return zip(
        batch["conv_id"].take(boundaries[:-1]).to_pylist(),
        counts,
        *concatenated,
        strict=True,
    )


def _build_audit_row(conv_id: object, segments: Iterator[tuple]) -> tuple:
    totals = 0
    script = bytearray()
    hasher = hashlib.sha256()
    has_lines = False
    for _, counts, edits, lines in segments:
        totals += counts
        script += edits
        # Every line is prefixed with a newline, so strip it from the first one.
        hasher.update(lines if has_lines else lines[1:])
        has_lines |= bool(lines)
    return conv_id, *totals.tolist(), script.decode(), hasher.hexdigest()
