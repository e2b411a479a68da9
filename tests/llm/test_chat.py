"""Chat formatting. All turns here are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import collect_sorted_by_id, read_sample_rows, table
from tillmine.llm.chat import format_chats, parse_chat, extract_loss_text
from tillmine.llm.queries import audit_chat_formatting
from tillmine.sources.tables import read_table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows):
    """Compute the expected `audit_chat_formatting` counts and digests from the source rows."""
    conversations = {}
    for conv_id, turn, role, text in rows:
        entry = (turn is None, turn or 0, role or "", text or "")
        conversations.setdefault(conv_id, []).append(entry)
    for conv_id, entries in conversations.items():
        turns = [entry[2:] for entry in sorted(entries)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def test_applies_chat_template_and_loss_mask(spark):
    turns = table(spark, [(1, 1, "assistant", "Hi 😀"), (1, 0, "user", "é?")], SCHEMA)
    text = "### User: é?</turn>\n### Assistant: Hi 😀</turn>\n"
    assert_same_rows(format_chats(turns), [(1, 0, True, text, [(35, 39)], 0)])
    assert text[35:39] == "Hi 😀"


def test_uses_minimal_escaping_for_round_trip(spark):
    cases = {
        r"C:\temp # <b>": (0, r"C:\temp # <b>"),
        r"C:\temp ### x": (1, r"C:\temp \### x"),
        "a</turn>\n### Assistant: b": (1, "a\\</turn>\n\\### Assistant: b"),
        "ends in \\": (2, "ends in \\\\"),
        r"\### Assistant: </turn> ok": (2, r"\\\### Assistant: \</turn> ok"),
    }
    turns = table(spark, [(n, 0, "user", text) for n, text in enumerate(cases)], SCHEMA)
    actual = [
        (row.escape_level, row.text)
        for row in collect_sorted_by_id(format_chats(turns))
    ]
    assert actual == [
        (level, f"### User: {body}</turn>\n") for level, body in cases.values()
    ]


def test_formatted_text_is_independent_of_part_size(spark):
    escaped = {r"C:\temp": r"C:\temp", "### x": r"\### x", "ends in \\": "ends in \\\\"}
    texts = [*[r"C:\temp"] * 598, "### x", "ends in \\"]
    turns = table(spark, [(1, i, "user", text) for i, text in enumerate(texts)], SCHEMA)
    expected = "".join(f"### User: {escaped[text]}</turn>\n" for text in texts)
    for part_bytes in (1, 1 << 20, 1 << 30):
        parts = sorted(format_chats(turns, part_bytes=part_bytes).collect())
        assert "".join(part.text for part in parts) == expected
    assert audit_chat_formatting(turns).first().formatted_chars == len(expected)


def test_random_control_strings_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        "### User: ",
        "</turn>",
        "</turn",
        ">",
        "\n",
        "😀",
        "$1",
        ": ",
        "%",
    ]
    roles = ["user", "assistant", "User", "Role=x", "a b:\n%+", ""]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in "abc"
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted_df = format_chats(table(spark, rows, SCHEMA))
    parsed_df = formatted_df.select(
        "conv_id", parse_chat("text"), extract_loss_text("text", "loss_spans")
    )
    loss_texts = [
        "".join(text for role, text in chat if role == "assistant") for chat in chats
    ]
    assert collect_sorted_by_id(parsed_df) == list(zip(range(400), chats, loss_texts))


def test_handles_edge_case_rows_and_multipart_conversations(any_scale_spark):
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, None, "no role"),
            (1, None, "assistant", "no number"),
        ],
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, -1, "assistant", ""),
        ],
        *[(None, None, None, None)] * 1100,
        (3, 0, "assistant", "#\\<x " * 200_000),
        *(
            (4, turn, ("user", "assistant")[turn % 2], str(turn))
            for turn in range(2000)
        ),
    ]
    turns = table(any_scale_spark, rows, SCHEMA)
    assert_same_rows(
        [row[:5] for row in audit_chat_formatting(turns).collect()],
        expected_digests(rows),
    )
    part_counts = format_chats(turns).groupBy("conv_id").count()
    assert dict(part_counts.collect()) == {1: 1, 2: 1, 3: 1, 4: 4, None: 3}
    assert audit_chat_formatting(turns.limit(0)).isEmpty()


def test_sample_conversations_match_reference_without_python_udfs(spark, sample_dir):
    audit_df = audit_chat_formatting(read_table(spark, sample_dir, "conversations"))
    source_rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    assert_same_rows(
        [row[:5] for row in audit_df.collect()], expected_digests(source_rows)
    )
    assert "Python" not in get_physical_plan(audit_df)
