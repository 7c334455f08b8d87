"""Tests for chat formatting. All conversations are synthetic."""

import random

from reelmood.llm.chat import ChatTemplate, format_chats
from tests.llm.support import uses_python_udf, table, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(turn_start="", role_end=":", turn_end=";")


def make_conversation_rows(chats: dict[int, list[str]]) -> list[tuple]:
    roles = ("user", "assistant")
    return [
        (i, 10 * pos + i, roles[pos % 2], text)
        for i, turns in chats.items()
        for pos, text in enumerate(turns)
    ]


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(1)
    chats = {i: rng.choices("ab", k=rng.randint(1, 7)) for i in range(120)}
    result = format_chats(
        with_conflicting_columns(table(spark, SCHEMA, make_conversation_rows(chats)))
    )
    maximal_ids = [
        i
        for i, turns in chats.items()
        if not any(other[:-1][: len(turns)] == turns for other in chats.values())
    ]
    duplicate_groups = {
        i: [j for j in chats if chats[j] == chats[i]] for i in maximal_ids
    }
    expected = [
        (i, len(chats[i]), len(conv_ids))
        for i, conv_ids in duplicate_groups.items()
        if i == min(conv_ids)
    ]
    assert (
        sorted((row.conv_id, row.n_turns, row.n_copies) for row in result.collect())
        == expected
    )
    assert not uses_python_udf(result)


def test_loss_spans_cover_assistant_turns(spark):
    [row] = format_chats(
        table(
            spark, SCHEMA, make_conversation_rows({1: ["hi 🙂", "héllo", "more", ""]})
        )
    ).collect()
    assert row.text.startswith(
        "<|im_start|>user\nhi 🙂<|im_end|>\n<|im_start|>assistant\nhéllo<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "héllo<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "user", "q"),
        (1, 0, "user", "q"),
        (1, 0, "system", "s"),
    ]
    rows += [(None, 0, "user", "x"), (2, 0, "user", "s"), (3, 0, "user", "y" * 500_000)]
    actual = {
        row.conv_id: row.text
        for row in format_chats(table(spark, SCHEMA, rows), PLAIN_TEMPLATE).collect()
    }
    assert actual == {
        1: "system:s;user:q;unknown:;",
        2: "user:s;",
        3: f"user:{'y' * 500_000};",
    }


def test_conversation_spanning_partitions_is_rendered_in_parts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [str(i) for i in range(1000)]
    rows = make_conversation_rows({1: turns[:700], 2: turns})
    parts = sorted(
        format_chats(
            table(spark, SCHEMA, rows), PLAIN_TEMPLATE, turns_per_part=300
        ).collect()
    )
    assert [(row.conv_id, row.part, row.n_turns) for row in parts] == [
        (2, part, 1000) for part in range(4)
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"{role}:{text};" for i, _, role, text in rows if i == 2
    )


def test_empty_table(spark):
    assert format_chats(table(spark, SCHEMA, [])).isEmpty()
