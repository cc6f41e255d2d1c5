"""Test that formatted conversations round-trip exactly. All chat turns are synthetic."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from foldwise.llm import jobs
from foldwise.llm.chat_templates import (
    CHATML_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
)
from foldwise.llm.chats import audit_chats, format_chats, extract_loss_text
from foldwise.sources.outputs import create_summary_df
from tests.llm.plain import sha256

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_turns(rows) -> dict:
    ordered = sorted(
        (turn is None, turn or 0, role or "", text or "", str(conv))
        for conv, turn, role, text in rows
    )
    return {
        row[0]: [turn[2:4] for turn in ordered if turn[4] == str(row[0])]
        for row in rows
    }


def reference_digests(rows) -> dict:
    digests = {}
    for conv_id, turns in reference_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests[conv_id] = (
            len(turns),
            sha256(transcript.encode()),
            len(loss_text),
            sha256(loss_text.encode()),
        )
    return digests


def make_adversarial_rows(template: ChatTemplate) -> list[tuple]:
    """Build texts and roles from full, partial and escaped control strings and backslashes, plus edge-case rows."""
    rng, fragments = random.Random(4), ["\\", "\\\\", "$1", "𠮷", "\n", " ", "x", "\0"]
    for control in template.controls:
        fragments += [
            control,
            control[:1],
            control[1:],
            control[:-1],
            f"{control[0]}\\{control[1:]}",
            "\\".join(control),
        ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system", "tool", "Assistant", None]
    rows = [
        (
            i % 40,
            rng.choice([*range(9), None]),
            rng.choice([*roles, make_fuzz_text()]),
            make_fuzz_text(),
        )
        for i in range(600)
    ]
    return [
        *rows,
        *rows[:9],
        (None, 0, "assistant", None),
        (-1, 0, "assistant", "long [INST] é" * 50_000),
    ]


def test_format_chats_adds_markers_merges_turns_and_computes_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "Hi </s>"),
        (1, 0, "system", "Be kind"),
        (1, 1, "user", r"a\b"),
    ]
    turns = create_summary_df(
        spark, [*rows, (1, 3, "assistant", "𠮷"), (1, 4, "tool", "")], SCHEMA
    )
    (chat,) = format_chats(turns).collect()
    assert (
        chat.text
        == r"<s><<SYS>>Be kind<</SYS>>[INST]a\b[/INST][REPLY]Hi <\/s>[NEXT]𠮷</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        r"Hi <\/s>",
        "𠮷",
    ]
    (chat,) = format_chats(
        turns, learned_roles=["user", "assistant"], learn_closing=True
    ).collect()
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        r"a\b[/INST]",
        r"Hi <\/s>",
        "𠮷</s>",
    ]


@pytest.mark.parametrize(
    "template", [INSTRUCTION_TEMPLATE, CHATML_TEMPLATE], ids=["instruction", "chatml"]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rows = make_adversarial_rows(template)
    turns = create_summary_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS size", "2 AS part", "3 AS pieces", "4 AS `a.b`"
    )
    parsed_columns = {"turns": template.read_turns(col("text"))}
    parsed_columns["learned"] = extract_loss_text(
        col("text"), col("loss_spans"), template
    )
    chats = format_chats(turns, template).withColumns(parsed_columns).collect()
    expected = reference_turns(rows)
    assert {chat.conv_id: chat.turns for chat in chats} == expected
    for chat in chats:
        assert chat.learned == "".join(
            text for role, text in chat.turns if role == "assistant"
        )
        block_roles = [role for role, _ in groupby(role for role, _ in chat.turns)]
        n_markers = (
            bool(template.begin)
            + len(chat.turns)
            + sum(1 + (role not in template.roles) for role in block_roles)
        )
        assert (
            len(re.findall("|".join(map(re.escape, template.controls)), chat.text))
            == n_markers
        )


def test_splits_long_conversation_without_data_loss(spark):
    rows = make_adversarial_rows(INSTRUCTION_TEMPLATE)[:100] + [
        (None, i // 3, "assistant", f"turn {i // 2}") for i in range(300)
    ]
    formatted = format_chats(
        create_summary_df(spark, rows, SCHEMA), part_bytes=500
    ).cache()
    parts = formatted.filter("conv_id IS NULL").collect()
    assert (
        len(parts) > 8
        and max(len(part.text) for part in parts) < 700
        and not any(p.is_whole for p in parts)
    )
    audit = audit_chats(formatted).collect()
    assert {row.conv_id: row[1:5] for row in audit} == reference_digests(rows) and len(
        audit
    ) == len(reference_turns(rows))
    assert sum(row.formatted_chars for row in audit) == sum(
        len(row.text) for row in formatted.collect()
    )


def test_job_preserves_all_turns_without_python_udfs(spark, tables, capsys):
    formatted = jobs.formatted_chats(spark, tables.folder)
    rows = list(tables.read("conversations").itertuples(index=False))
    assert {
        row.conv_id: row[1:5] for row in audit_chats(formatted).collect()
    } == reference_digests(rows)
    formatted.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_handles_empty_input_and_rejects_ambiguous_templates(spark):
    assert (
        audit_chats(format_chats(create_summary_df(spark, [], SCHEMA))).collect() == []
    )
    for role_markers in (
        ("<a>", "<a>", "<c>"),
        ("<a>", "><", "<c>"),
        ("<a>", "x<a>y", "<c>"),
        ("##", "<b>", "<c>"),
    ):
        with pytest.raises(ValueError, match="arkers"):
            ChatTemplate("", {}, role_markers, "<d>")
