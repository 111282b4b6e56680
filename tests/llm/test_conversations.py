"""Tests for conversation repair against the reference search. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from navflow.llm import edit_search
from navflow.llm.conversations import (
    audit_conversations,
    repair_conversations,
    get_repaired_turns,
)
from navflow.sources.small_tables import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.llm.plain_repair import find_min_cost_repair, repair
from tests.support import final_plan, sort_rows, rows, settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def table(spark, records):
    conflicting_cols = {
        name: lit("extra") for name in ("key", "part", "fault", "edits", "cost", "no")
    }
    return with_conflicting_columns(
        create_small_dataframe(spark, records, TURNS_SCHEMA)
    ).withColumns(conflicting_cols)


def reference_edit_script(sequence):
    faults = [
        "blank" if c == "x" else "truncated" if c.isupper() else None for c in sequence
    ]
    return find_min_cost_repair(sequence.lower(), faults)[:2]


def make_edge_case_turns():
    rng = random.Random(0)
    roles = (
        ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "agent", "User", "", None]
    )
    endings = [".", "!", "?", ". \n", "", ",", ".\xa0", "…"]
    records = [(None, 0, "user", "No id."), (None, 1, "assistant", "Nor here")]
    records += [
        (-1, None, None, None),
        (-2, 7, "system", "Alone."),
        (-3, 0, "user", " \t\r\n"),
    ]
    records += [(-4, 0, "user", "long " * 400_000), (-4, 2**40, "assistant", "Yes.")]
    records += [(-5, 3, "user", "Again.")] * 40
    for conv_id in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 45])):
            text = f"é{rng.randrange(30)}{rng.choice(endings)}"
            turn_number = rng.choice([turn] * 8 + [None, turn + 3])
            record = (
                conv_id,
                turn_number,
                rng.choice(roles),
                rng.choice([text] * 12 + ["", None]),
            )
            records += [record] * rng.choice([1] * 12 + [0, 2])
    rng.shuffle(records)
    return records


def test_all_short_sequences_match_reference_cost_and_tie_breaking():
    for sequence in (
        "".join(c) for n in range(5) for c in product("suaoxSUAO", repeat=n)
    ):
        assert edit_search.find_min_cost_script(sequence) == reference_edit_script(
            sequence
        ), sequence


def test_concatenated_chunk_scripts_match_full_sequence_script():
    rng = random.Random(0)
    for _ in range(600):
        sequence = "".join(
            rng.choices(
                rng.choice(["suaoxSUAO", "uaUA", "xxs"]), k=rng.randrange(1, 30)
            )
        )
        chunk_size = rng.randrange(1, 8)
        chunks = [
            sequence[start : start + chunk_size]
            for start in range(0, len(sequence), chunk_size)
        ]
        transitions = [
            edit_search.crossings(chunk, i == len(chunks))
            for i, chunk in enumerate(chunks, 1)
        ]
        chunk_states = zip(
            chunks, edit_search.choose_boundary_states(transitions), strict=True
        )
        script = "".join(
            edit_search.find_min_cost_script(chunk, *states)[1]
            for chunk, states in chunk_states
        )
        assert (
            script
            == edit_search.find_min_cost_script(sequence)[1]
            == reference_edit_script(sequence)[1]
        ), sequence


@pytest.mark.parametrize("letters", ["u", "o", "s", "suaoxSUAO"])
def test_search_steps_are_bounded_for_sequences_with_many_faults(letters, monkeypatch):
    sequence = "".join(random.Random(0).choices(letters, k=512))
    original_moves = edit_search._moves
    calls = []
    monkeypatch.setattr(
        edit_search, "_moves", lambda *args: calls.append(1) or original_moves(*args)
    )
    assert edit_search.find_min_cost_script(sequence) == reference_edit_script(sequence)
    assert len(calls) < 400 * len(sequence)


@pytest.mark.parametrize("rows_per_part", [512, 4])
def test_edge_case_repairs_match_reference(spark, rows_per_part):
    records = make_edge_case_turns()
    conversations = defaultdict(list, {999: []})
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn, role or "", text or ""))
    expected = {conv_id: repair(turns) for conv_id, turns in conversations.items()}

    turns_df = table(spark, records)
    conv_ids_df = create_small_dataframe(spark, [(999,), (-1,)], "conv_id long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        audits = rows(audit_conversations(turns_df, conv_ids_df, rows_per_part))
    assert audits == sort_rows(
        (conv_id, *result[0]) for conv_id, result in expected.items()
    )
    repairs_df = repair_conversations(turns_df, rows_per_part)
    transcripts = defaultdict(list)
    for turn in sorted(
        get_repaired_turns(repairs_df).collect(), key=lambda turn: turn.place
    ):
        transcripts[turn.conv_id].append((turn.role, turn.text))
    assert transcripts == {
        conv_id: result[1] for conv_id, result in expected.items() if result[1]
    }


def test_short_conversations_are_shuffled_once(spark):
    turns_df = table(spark, [(i % 9, i, "user", f"Turn {i}.") for i in range(50)])
    plan = final_plan(audit_conversations(turns_df))
    assert plan.count("Exchange hashpartitioning") == plan.count("ArrowEvalPython") == 1


def test_conversation_with_many_duplicates_is_spread_across_partitions(spark):
    turns_df = table(spark, [(1, 0, "user", "Once more.")] * 3000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_costs_df = (
            repair_conversations(turns_df, 16).groupBy(spark_partition_id()).sum("cost")
        )
        costs = [cost for _, cost in partition_costs_df.collect()]
    assert sum(costs) == 2999 * 3 + 2 and max(costs) < sum(costs) / 2


def test_empty_input_returns_no_rows(spark):
    turns_df = table(spark, [])
    assert (
        rows(repair_conversations(turns_df))
        == rows(audit_conversations(turns_df))
        == []
    )
