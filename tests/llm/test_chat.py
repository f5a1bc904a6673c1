"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from orderlake.llm.chat import (
    Role,
    Template,
    assemble_conversations,
    format_segments,
    parse_turns,
)
from orderlake.llm.queries import conversation_digests
from orderlake.llm.tables import read_corpus_table
from tests.llm.support import (
    read_table_rows,
    sha256,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CHAT_TEMPLATE = Template(
    opener="<|start|>", separator="\n", closer="<|end|>", escape="~"
)


def conversations(spark, rows, template=Template()):
    turns = with_conflicting_columns(
        create_df(spark, TURN_SCHEMA, rows), "state count position loss segments"
    )
    formatted = assemble_conversations(format_segments(turns, template), template)
    parsed = formatted.withColumn("turns", parse_turns(col("text"), template))
    return {row.conv_id: row for row in parsed.collect()}


def test_markup_and_loss_flags(spark):
    rows = [(1, 1, "assistant", "4"), (1, 0, "user", r"\### Assistant: </turn> 2+2")]
    formatted = conversations(spark, rows)[1]
    assert (
        formatted.text
        == "### User: \\0\\1 Assistant: \\2 2+2</turn>\n### Assistant: 4</turn>\n"
    )
    assert [segment.text for segment in formatted.segments if segment.loss] == ["4"]
    with_closer_loss = conversations(spark, rows, Template(loss_on_closer=True))[1]
    assert [segment.text for segment in with_closer_loss.segments if segment.loss] == [
        "4",
        "</turn>\n",
    ]


@pytest.mark.parametrize("template", [Template(), CHAT_TEMPLATE])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\~#012?:\n <|>",
        "###",
        "### User: ",
        "</turn>",
        "</turn",
        "<|end|>",
        "😀",
        "User",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "User"]
    rows = [
        (n // 5, n, rng.choice([*roles, random_text()]), random_text())
        for n in range(1500)
    ]
    actual = conversations(spark, rows, template)
    assert [tuple(turn) for n in range(300) for turn in actual[n].turns] == [
        r[2:] for r in rows
    ]


def test_state_machine_validates_role_order(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
    cases = {
        "suaua": (True, True),
        "uatta": (True, True),
        "uau": (True, False),
        "a": (False, True),
        "uua": (False, True),
        "usa": (False, True),
        "uax": (False, False),
    }
    rows = [
        (n, turn, roles[r], "hi")
        for n, case in enumerate(cases)
        for turn, r in enumerate(case)
    ]
    actual = conversations(spark, rows)
    assert {
        case: (actual[n].in_order, actual[n].complete) for n, case in enumerate(cases)
    } == cases
    assistant_only = Template(
        {"assistant": Role("Bot", (), may_start=True, may_end=True)}
    )
    assert conversations(spark, rows, assistant_only)[3].in_order


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
    ]
    rows += [
        (1, 2, "user", "a"),
        (None, 0, "user", long_text),
        (None, 1, "assistant", ""),
    ]
    actual = conversations(spark, rows)
    assert actual[1].turns == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert not actual[1].in_order
    assert (
        actual[None].turns == [("user", long_text), ("assistant", "")]
        and actual[None].in_order
    )
    assert conversations(spark, []) == {}


def test_long_conversation_is_validated_across_partitions(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], str(n))
        for n in range(30_000)
        if n != 20_000
    ]
    segments = format_segments(create_df(spark, TURN_SCHEMA, rows)).withColumn(
        "task", spark_partition_id()
    )
    actual = segments.toArrow().sort_by("position").to_pydict()
    assert (
        actual["position"] == list(range(3 * len(rows)))
        and len(set(actual["task"])) > 1
    )
    assert actual["text"][1::3] == [row[3] for row in rows]
    assert [body for body, ok in zip(actual["text"], actual["in_order"]) if not ok][
        1::3
    ] == ["20001"]


def test_sample_conversation_digests_match_without_python_udfs(spark, tables):
    rows = sorted(
        read_table_rows(tables, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = []
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        turns = [row[2:] for row in turns]
        loss_text = "".join(body for role, body in turns if role == "assistant")
        digest = sha256("".join(f"{role}\n{body}\n" for role, body in turns))
        expected.append(
            (conv_id, len(turns), digest, len(loss_text), sha256(loss_text))
        )
    digests = conversation_digests(read_corpus_table(spark, tables, "conversations"))
    assert sort_rows(row[:5] for row in digests.collect()) == sort_rows(expected)
    assert not any(
        keyword in get_executed_plan(digests)
        for keyword in ("Python", "Arrow", "Pandas")
    )
