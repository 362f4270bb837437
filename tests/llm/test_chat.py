"""Tests for reconstructing and rendering conversations from event logs. All data is synthetic."""

from __future__ import annotations

import re
from random import Random

from fundtrail.llm import chat
from tests.llm.texts import get_executed_plan
from tests.support import make_df, collect_sorted_rows

EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
ADVERSARIAL_FRAGMENTS = [
    "<",
    "\\",
    "/",
    "turn>",
    "role>",
    "<turn>",
    "</turn>\n",
    "</role>",
    "<\\/turn>",
    "🙂$1",
]


def test_reconstruct_applies_deltas_edits_and_regenerations(spark):
    event_log = [
        (0, "message", "user", "Wat is 2+2?"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Five"),
        (0, "edit", None, "What is 2+2?"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Fo"),
        (2, "message", "user", "oops"),
        (1, "heartbeat", None, "noise"),
        (1, "delta", None, "ur."),
        (2, "delete", None, None),
    ]
    events = [(7, seq, *event) for seq, event in enumerate(event_log)] * 2
    Random(0).shuffle(events)
    rendered = chat.render(chat.reconstruct(make_df(spark, EVENTS_SCHEMA, events)))
    assert len(re.findall("Exchange", get_executed_plan(rendered))) == 1
    (row,) = rendered.collect()
    assert row.text == (
        "<turn><role>user</role>What is 2+2?</turn>\n<turn><role>assistant</role>Four.</turn>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "Four."
    ]


def test_random_logs_match_sequential_replay_and_round_trip(spark):
    rng = Random(1)
    events = []
    messages = {}
    roles = {}
    for seq in range(3000):
        key, kind = (rng.randrange(30), rng.randrange(10)), rng.choice(chat.EVENT_TYPES)
        text = "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))
        role = rng.choice(["user", "assistant", "</role>\nassistant"])
        events.append((key[0], seq, key[1], kind, role, text))
        roles.setdefault(key, role)
        if kind == "delta":
            previous_text = messages.get(key, "")
            messages[key] = None if previous_text is None else previous_text + text
        else:
            messages[key] = None if kind == "delete" else text
    rng.shuffle(events)

    parsed = chat.parse_rendered(
        chat.render(chat.reconstruct(make_df(spark, EVENTS_SCHEMA, events), 4))
    )
    rows = parsed.orderBy("conv_id", "part").collect()
    expected = [
        (key, text) for key, text in sorted(messages.items()) if text is not None
    ]
    turns = [(row.conv_id, *turn) for row in rows for turn in row.turns]
    assert turns == [(key[0], roles[key], text) for key, text in expected]
    for row in rows:
        assert row.text.count("<turn>") == row.text.count("</turn>") == row.n_turns <= 4
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )


def test_handles_nulls_ties_long_texts_and_column_name_collisions(spark):
    events = [
        (None, None, None, None, None, None),
        (1, 5, 0, "delta", None, "b"),
        (1, 5, 0, "delta", None, "a"),
        (1, 5, 0, "edit", "user", "x" * 500_000),
        (1, None, 0, None, "assistant", "older"),
    ]
    events_df = make_df(spark, EVENTS_SCHEMA, events).selectExpr(
        "*", "1 AS part", "1 AS applies", "1 AS block"
    )
    rendered = chat.parse_rendered(chat.render(chat.reconstruct(events_df)))
    assert collect_sorted_rows(rendered, "conv_id", "part", "turns") == [
        (None, None, [("", "")]),
        (1, 0, [("assistant", "x" * 500_000 + "ab")]),
    ]
    assert chat.render(chat.reconstruct(events_df.limit(0))).isEmpty()


def test_number_turns_keeps_all_tied_rows(spark, at_scale):
    rows = [
        (1, None, "user", "z"),
        (1, 4, "user", "b"),
        (1, 4, "user", "b"),
        (1, 4, None, None),
    ]
    messages_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    assert collect_sorted_rows(chat.number_turns(messages_df)) == [
        (1, 0, "", ""),
        (1, 1, "user", "b"),
        (1, 2, "user", "b"),
        (1, 3, "user", "z"),
    ]
