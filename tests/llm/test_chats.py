"""Tests for repairing message arrays within each row. All chat turns are synthetic."""

from navflow.llm.chats import repair_chats
from navflow.sources.small_tables import create_small_dataframe

CHATS_SCHEMA = "conv_id int, messages array<struct<role: string, content: string>>, edits int, cost int"
ASK = ("user", "Why?")
AGAIN = ("user", "Well?")
ANSWER = ("assistant", "Because.")


def test_repairs_rows_independently_and_preserves_other_columns(spark):
    long_chat = [
        (role, f"Turn {i}.") for i in range(300) for role in ("user", "assistant")
    ]
    cases = [
        ([ASK, ANSWER], [ASK, ANSWER], "KK", 0),
        ([ASK, ASK, None, ("user", None), ANSWER], [ASK, ANSWER], "KDDDK", 9),
        ([ASK, AGAIN], [ASK, ("assistant", "Well?")], "KR", 2),
        ([ANSWER], [("user", ""), ANSWER], "IK", 2),
        ([("user", " ")], [], "D", 3),
        ([*long_chat, ASK], [*long_chat, ASK, ("assistant", "")], "K" * 601 + "I", 2),
        ([], [], "", 0),
        (None, None, "", 0),
    ]
    records = [(i, messages, -1, None) for i, (messages, *_) in enumerate(cases)]
    actual = (
        repair_chats(create_small_dataframe(spark, records * 2, CHATS_SCHEMA))
        .sort("conv_id")
        .collect()
    )
    expected = [
        (i, repaired, edits, None, cost)
        for i, (_, repaired, edits, cost) in enumerate(cases)
    ]
    assert actual[::2] == actual[1::2] == expected


def test_empty_input_returns_no_rows(spark):
    assert repair_chats(create_small_dataframe(spark, [], CHATS_SCHEMA)).isEmpty()
