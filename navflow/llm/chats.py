"""Repair conversations stored in chat training format, with one array of messages per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from navflow.llm.columns import row_struct
from navflow.llm.conversations import repair_conversations
from navflow.sources.scratch import materialize

_MESSAGES_SCHEMA = "array<struct<role: string, content: string>>"


def repair_chats(chats: DataFrame) -> DataFrame:
    """Apply the minimum-cost repair to each row's ``messages``; see :func:`repair_conversations`.

    Each row is a separate conversation, including duplicate rows. Null and empty arrays are
    returned unchanged at zero cost. A null message, role or content is treated as empty. Messages
    retain only ``role`` and ``content``. Empty input returns no rows.

    Returns:
        Every row with its repaired ``messages``, one-letter edit codes (``edits``) and total
        ``repair_cost``. Existing columns with those names are overwritten; all others pass through.
    """
    chats_with_id = materialize(
        chats.select(monotonically_increasing_id().alias("conv_id"), row_struct(chats))
    )
    turns = chats_with_id.select(
        "conv_id", posexplode("row.messages").alias("turn", "message")
    )
    repairs = repair_conversations(
        turns.select(
            "conv_id", "turn", "message.role", col("message.content").alias("text")
        )
    )
    # collect_list is safe here: each group was exploded from a single row, so it fits in one.
    steps = sort_array(collect_list(struct("place", "edits", "repaired"))).alias(
        "steps"
    )
    chat_repairs = repairs.groupBy("conv_id").agg(steps, F.sum("cost").alias("cost"))
    repaired = coalesce(flatten("steps.repaired").cast(_MESSAGES_SCHEMA), array())
    updated_row = (
        col("row")
        .withField("messages", when(col("row.messages").isNotNull(), repaired))
        .withField("edits", concat_ws("", "steps.edits"))
        .withField("repair_cost", coalesce("cost", lit(0)))
    )
    return (
        chats_with_id.join(chat_repairs, "conv_id", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )
