"""Converting a chat service's event log into training text with a loss mask.

An event has a ``conv_id``, a sequence number ``seq`` within the conversation, the ``turn`` of the
message that it applies to, a ``kind``, and optionally a ``role`` and a ``text``:

- ``message``, ``edit`` and ``regenerate`` overwrite the message's text;
- ``delta`` appends to it, as in a streamed reply;
- ``delete`` removes the message until a later event overwrites it.

To limit skew, conversations are split into *parts* with a bounded number of turns. Most have a
single part, while very long ones are spread across many tasks. Reconstruction and rendering
together need one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lag,
    last,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from fundtrail.operators.ranking import with_row_number

TURNS_PER_PART = 1024
EVENT_TYPES = ("message", "edit", "regenerate", "delta", "delete")
PART_KEY = ("conv_id", "part")

# Chat template: each turn is rendered as OPEN + role + SAYS + text + CLOSE.
OPEN = "<turn><role>"
SAYS = "</role>"
CLOSE = "</turn>\n"
# Matches the rest of a control tag after its "<", including any existing escape backslashes.
CONTROL_TAG_SUFFIX = r"(\\*+/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    """Escape the template's control tags by inserting a backslash after their ``<``."""
    return regexp_replace(text, "<" + CONTROL_TAG_SUFFIX, r"<\\$1")


def unescape(text: Column) -> Column:
    """Unescape control tags. This is the exact inverse of ``escape``."""
    return regexp_replace(text, r"<\\" + CONTROL_TAG_SUFFIX, "<$1")


def number_turns(df: DataFrame) -> DataFrame:
    """Renumber the turns of final messages (``conv_id``, ``turn``, ``role``, ``text``) from 0.

    Rows are not deduplicated. They are ordered by turn, nulls last, with ties broken by role and
    text. A null role or text becomes an empty string.
    """
    df = df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    order_cols = [col("turn").asc_nulls_last(), "role", "text"]
    numbered_df = with_row_number(df, ["conv_id"], order_cols, "place")
    return numbered_df.selectExpr("conv_id", "place - 1 AS turn", "role", "text")


def reconstruct(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log into final messages: ``conv_id``, ``part``, ``turn``, ``role``, ``text``.

    Events are applied in ``seq`` order, nulls first. Ties put deltas last, then sort by kind and
    text; duplicate events are applied once. A message takes the first non-null role among its
    events, or an empty string. A null kind defaults to ``message``, unknown kinds are ignored, and
    a null text is treated as empty. A null ``conv_id`` or ``turn`` forms its own group, and a null
    turn has a null part. Extra columns are ignored, and empty input gives empty output.
    """
    log_df = events_df.selectExpr(
        "conv_id",
        f"turn div {turns_per_part} AS part",
        "turn",
        "seq",
        "coalesce(kind, 'message') AS kind",
        "kind <=> 'delta' AS is_delta",
        "role",
        "coalesce(text, '') AS text",
    ).filter(col("kind").isin(*EVENT_TYPES))
    order_cols = ("seq", "is_delta", "kind", "text")
    newest_first = Window.partitionBy(*PART_KEY).orderBy("turn", *map(desc, order_cols))
    preceding_rows = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    message_key = struct("turn")
    event_key = struct("turn", *order_cols)
    last_reset = last(when(~col("is_delta"), message_key), ignorenulls=True).over(
        preceding_rows
    )
    is_applied = ~last_reset.eqNullSafe(message_key) & ~lag(event_key).over(
        newest_first
    ).eqNullSafe(event_key)
    applied_events = sort_array(collect_list(when(col("applies"), struct(*order_cols))))
    first_role = F.min(when(col("role").isNotNull(), struct("seq", "role")))["role"]
    return (
        log_df.withColumn("applies", is_applied)
        .groupBy(*PART_KEY, "turn")
        .agg(
            coalesce(first_role, lit("")).alias("role"),
            array_join(applied_events["text"], "").alias("text"),
            expr("any(applies AND kind = 'delete')").alias("is_deleted"),
        )
        .filter("NOT is_deleted")
        .drop("is_deleted")
    )


def render(
    messages_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render one row per ``conv_id`` and ``part``, with ``n_turns``, ``text`` and ``loss_spans``.

    The spans (zero-based ``start`` and ``length``, in code points) cover exactly the escaped texts
    of the trained roles, in order. Concatenating a conversation's parts gives its full text.
    """
    prefix = concat(lit(OPEN), escape(col("role")), lit(SAYS))
    turns_df = messages_df.select(
        *PART_KEY, "turn", "role", escape(col("text")).alias("said")
    )
    turns_df = turns_df.withColumn("block", concat(prefix, "said", lit(CLOSE)))
    end_offset = F.sum(length("block")).over(
        Window.partitionBy(*PART_KEY).orderBy("turn")
    )
    span = struct(
        (end_offset - len(CLOSE) - length("said")).cast("int").alias("start"),
        length("said").alias("length"),
    )
    turns_df = turns_df.select(
        *PART_KEY,
        "turn",
        "block",
        when(col("role").isin(*trained_roles), span).alias("span"),
    )
    blocks = sort_array(collect_list(struct("turn", "block")))["block"]
    return turns_df.groupBy(*PART_KEY).agg(
        count("*").alias("n_turns"),
        array_join(blocks, "").alias("text"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def parse_rendered(rendered_df: DataFrame) -> DataFrame:
    """Parse rendered text, adding the columns ``turns`` (role and text) and ``loss_text``."""

    def parse_turn(block: Column) -> Column:
        role = substr(substring_index(block, SAYS, 1), lit(len(OPEN) + 1))
        text = substring_index(block, SAYS, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_span_text(span: Column) -> Column:
        return unescape(substring("text", span["start"] + 1, span["length"]))

    blocks = array_remove(split("text", CLOSE), "")
    return rendered_df.withColumns(
        {
            "turns": transform(blocks, parse_turn),
            "loss_text": array_join(transform("loss_spans", extract_span_text), ""),
        }
    )
