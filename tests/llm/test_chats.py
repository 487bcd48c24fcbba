"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import hashlib
import json
from random import Random

from pyspark.sql.functions import lit

from lakewarden.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    MessageListSpec,
    to_json_records,
    parse_chat_records,
)
from lakewarden.llm.chat_template import audit_chats, format_chats, parse_chat, unescape
from tests.samples import make_df_from_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def read(spark, records: list, layouts=LAYOUTS) -> list:
    lines = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    records_df = make_df_from_tuples(
        spark, enumerate(lines), "conv_id long, record string"
    ).withColumn("position", lit(0))
    return (
        parse_chat_records(records_df.withColumn("text", lit("extra")), layouts)
        .orderBy("conv_id")
        .collect()
    )


def test_all_layouts_parse_to_same_turns(spark):
    parts = [{"type": "text", "text": "Hi\n\n"}, {"type": "text", "text": "there"}]
    records = [
        {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "Yo"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi\n\nthere"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        {
            "contents": [
                {"role": "user", "parts": parts},
                {"role": "model", "parts": [{"text": "Yo"}]},
            ]
        },
        {"instruction": "Hi", "input": "there", "output": "Yo", "system": None},
        {"instruction": "Hi\n\nthere", "context": "", "response": "Yo"},
        {"prompt": "Hi\n\nthere", "completion": "Yo", "meta": {"tags": [{"a": 1}]}},
        {"prompt": "Hi\n\nthere", "response": "Yo"},
        {"question": "Hi\n\nthere", "answer": "Yo"},
    ]
    rows = read(spark, records)
    assert [row.layout for row in rows] == [layout.name for layout in LAYOUTS[:8]]
    assert all(
        row.turns == [("user", "Hi\n\nthere"), ("assistant", "Yo")] for row in rows
    )


def test_fingerprint_depends_on_schema_and_unknown_schemas_match_no_layout(spark):
    turn = {"who": "me", "said": {"words": "a"}}
    records = [
        {"log": [turn], "id": 1},
        {"id": 2, "log": [turn, turn]},
        {"log": turn, "id": 1},
    ]
    custom_layout = ChatLayout(
        "log",
        ("log[].who",),
        (MessageListSpec("log[]", "who", "said.words", {"me": "user"}),),
    )
    one_turn, two_turns, unmatched, *malformed = read(
        spark, [*records, None, "{", "7", "[" * 50_000], [custom_layout]
    )
    assert one_turn.fingerprint == two_turns.fingerprint != unmatched.fingerprint
    assert two_turns.turns == [("user", "a")] * 2
    assert all(
        row.layout is None and row.turns == [] for row in [unmatched, *malformed]
    )


def test_template_round_trips_any_text_and_loss_spans_cover_only_assistant_text(spark):
    rng = Random(4)
    fragments = [
        "\\",
        "#",
        "### ",
        "assistant",
        ": ",
        ":",
        "<",
        "/",
        "</turn>",
        "\n",
        "$0",
        "😀",
        " ",
    ]
    turns = [
        (
            i // 5,
            i % 5,
            rng.choice(["user", "assistant", *fragments]),
            "".join(rng.choices(fragments, k=size)),
        )
        for i, size in enumerate(rng.choices(range(9), k=1000))
    ]
    for row in format_chats(
        to_json_records(
            make_df_from_tuples(spark, turns, TURN_SCHEMA), "conv_id", "turn"
        )
    ).collect():
        expected = [
            (role, text) for conv_id, _, role, text in turns if conv_id == row.conv_id
        ]
        assert (
            parse_chat(row.text) == expected
            and row.text.count("###") == row.text.count("</turn>") == 5
        )
        assert [unescape(row.text[slice(*span)]) for span in row.loss_spans] == [
            t for r, t in expected if r == "assistant"
        ]


def test_long_conversation_with_nulls_and_ties_is_split_and_reassembled_in_order(spark):
    turns = [
        (None, position, "assistant", f"#{position}") for position in range(-3, 20)
    ]
    turns += [
        (None, 20, None, None),
        *[(None, 20, "user", "again")] * 9,
        (None, None, "user", "é" * 1_000_000),
    ]
    turns_df = make_df_from_tuples(spark, turns[::-1], TURN_SCHEMA).withColumns(
        {"record": lit(1), "position": lit("extra")}
    )
    formatted_df = format_chats(
        to_json_records(turns_df, "conv_id", "turn"), turns_per_part=4
    )
    assert max(len(parse_chat(row.text)) for row in formatted_df.collect()) == 4

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in turns)
    assistant_text = "".join(text for *_, role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    assert [tuple(row)[:5] for row in audit_chats(formatted_df).collect()] == [
        (None, len(turns), digests[0], len(assistant_text), digests[1])
    ]


def test_is_whole_flags_only_single_part_conversations_and_each_conversation_is_audited_once(
    spark,
):
    positions_by_conv = {
        1: [0, 1, 2, 3],
        2: [0, 1, 2, 3, 4],
        3: [0] * 5,
        4: [8, 9],
        5: [0, None],
        None: [None],
    }
    turns = [
        (conv_id, position, "user", "hi")
        for conv_id, positions in positions_by_conv.items()
        for position in positions
    ]
    formatted_df = format_chats(
        to_json_records(
            make_df_from_tuples(spark, turns, TURN_SCHEMA), "conv_id", "turn"
        ),
        turns_per_part=4,
    )
    assert {row.conv_id for row in formatted_df.where("is_whole").collect()} == {
        1,
        4,
        None,
    }

    audit_rows = audit_chats(formatted_df).collect()
    assert len(audit_rows) == len(positions_by_conv)
    assert {row.conv_id: row.n_turns for row in audit_rows} == {
        conv_id: len(positions) for conv_id, positions in positions_by_conv.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(
        format_chats(
            to_json_records(
                make_df_from_tuples(spark, [], TURN_SCHEMA), "conv_id", "turn"
            )
        )
    ).isEmpty()
