r"""Render conversations as training text and validate each one with a round-trip parse.

Grammar:

    chat    = turn*
    turn    = "### " label ": " body "</turn>" newline
    label   = "System" | "User" | "Assistant" | "Tool" | "Role=" URL-encoded role
    body    = ("\" ("\" | control) | any character that does not begin a control)*
    control = "###" | "</turn>"

A backslash before any other character is literal, so most code and formulas need no escaping.
This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column
from tillmine.llm.documents import let, sanitize_text
from tillmine.operators.ordering import with_running_totals
from tillmine.runtime.sizing import lookup_join, measure

STANDARD_ROLES = ("system", "user", "assistant", "tool")
CUSTOM_ROLE_PREFIX = "Role="
TURN_END = "</turn>\n"
CONTROL_PATTERN = "###|</turn>"
ESCAPABLE_PATTERN = rf"\\|{CONTROL_PATTERN}"
# Pattern to backslash-escape on each attempt. The last level can represent any text.
ESCAPE_LEVELS = (None, CONTROL_PATTERN, ESCAPABLE_PATTERN)
# Each match is anchored to the previous one and never backtracks, so parsing takes linear time.
TURN_PATTERN = rf"(?s)\G### ([^:\s]++): ((?:[^\\#<]++|\\(?:{ESCAPABLE_PATTERN})|(?!{CONTROL_PATTERN}).)*+){TURN_END}"
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
# Overhead added to each turn's text size, which also limits the number of turns per part.
TURN_OVERHEAD_BYTES = 2048


def format_chats(
    turns: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Render one-row-per-turn input as `(conv_id, part, is_whole, text, loss_spans, escape_level)`.

    Each turn is rendered, parsed back and compared with the source, with stricter escaping until
    they match; `escape_level` is the highest level any turn needed. `loss_spans` locate the bodies
    of turns in `loss_roles` as zero-based, end-exclusive code point offsets into `text`.

    Most conversations fit in part 0 and have `is_whole` set. Those larger than `part_bytes` are
    split at turn boundaries so that no task has to collect one in full. Concatenating the parts in
    order gives the same text regardless of the split points.

    A null text or role is treated as empty. Turns with a null number sort last, ties sort by role
    and text, and duplicate rows become repeated turns. Rows with a null id form one conversation.
    There is no limit on text length, and empty input returns no rows.
    """
    turn_number = F.col(turn_column)
    entry = F.struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("number"),
        _turn(sanitize_text(role_column), sanitize_text(text_column)).alias("turn"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    chat_key = F.struct(F.col(id_column).alias("conv_id"))
    entries = _with_parts(
        turns.select(chat_key.alias("chat"), entry.alias("entry")), part_bytes
    )
    sorted_turns = F.sort_array(F.collect_list("entry"))["turn"]
    parts = entries.groupBy("chat", "part", "is_whole").agg(sorted_turns.alias("turns"))
    validated = _render_and_validate(F.col("turns"), loss_roles)
    return parts.select(
        "chat.conv_id", "part", "is_whole", F.inline(F.array(validated))
    )


def parse_chat(text: ColumnOrName) -> Column:
    """Parse rendered text into `(role, text)` turns, stopping at the first syntax error."""
    labels, bodies = (
        F.regexp_extract_all(text, F.lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        labels, bodies, lambda label, body: _turn(_decode_role(label), _unescape(body))
    )


def extract_loss_text(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return _unescape(as_column(text).substr(start + 1, length))

    return F.array_join(F.transform(spans, extract_span), "")


def _with_parts(entries: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's `part`; only oversized conversations need a range-partitioned running sum."""
    turn_bytes = F.octet_length("entry.turn.text").cast("long") + TURN_OVERHEAD_BYTES
    chat_sizes = entries.groupBy("chat").agg(F.sum(turn_bytes).alias("weight"))
    oversized_chats = measure(
        chat_sizes.where(F.col("weight") > part_bytes).select("chat")
    )
    unsplit_entries = entries.withColumns(
        {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    )
    if not oversized_chats.n_rows:
        return unsplit_entries
    entries_to_split = lookup_join(entries, oversized_chats, ["chat"], "semi")
    entries_to_split = entries_to_split.withColumn("origin", F.spark_partition_id())
    running_totals = with_running_totals(
        entries_to_split, {"so_far": turn_bytes}, ["entry", "origin"], ["chat"]
    ).frame
    part = F.floor((F.col("so_far") - turn_bytes) / part_bytes)
    split_entries = running_totals.select("chat", "entry", part, F.lit(False))
    return lookup_join(unsplit_entries, oversized_chats, ["chat"], "anti").union(
        split_entries
    )


def _render_and_validate(turns: Column, loss_roles: Sequence[str]) -> Column:
    """Return `(text, loss_spans, escape_level)`, checking that each turn and the full text round-trip."""

    def build_piece(turn: Column) -> Column:
        header = F.concat(F.lit("### "), _encode_role(turn["role"]), F.lit(": ")).alias(
            "head"
        )
        in_loss = turn["role"].isin(*loss_roles).alias("in_loss")
        *attempts, fallback = (
            F.struct(
                header,
                _escape(turn["text"], level),
                in_loss,
                F.lit(level).alias("level"),
            )
            for level in range(len(ESCAPE_LEVELS))
        )
        validated = (
            F.when(parse_chat(_render_turn(piece)) == F.array(turn), piece)
            for piece in attempts
        )
        return F.coalesce(*validated, fallback)

    def concat_and_validate(pieces: Column) -> Column:
        def validate_round_trip(text: Column) -> Column:
            result = F.struct(
                text.alias("text"),
                _loss_spans(pieces).alias("loss_spans"),
                F.array_max(pieces["level"]).alias("escape_level"),
            )
            error = F.raise_error("A conversation does not parse back to itself")
            return F.when(parse_chat(text) == turns, result).otherwise(error)

        return let(
            F.array_join(F.transform(pieces, _render_turn), ""), validate_round_trip
        )

    return let(F.transform(turns, build_piece), concat_and_validate)


def _escape(text: Column, level: int) -> Column:
    pattern = ESCAPE_LEVELS[level]
    return (F.regexp_replace(text, pattern, r"\\$0") if pattern else text).alias("body")


def _render_turn(piece: Column) -> Column:
    return F.concat(piece["head"], piece["body"], F.lit(TURN_END))


def _loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["position"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        extended_spans = F.concat(
            acc["spans"], F.array(F.struct(start, end)).cast(SPANS_TYPE)
        )
        spans = F.when(piece["in_loss"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + len(TURN_END)).alias("position"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).cast("long").alias("position"),
        F.array().cast(SPANS_TYPE).alias("spans"),
    )
    return F.aggregate(pieces, initial, accumulate_spans)["spans"]


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _encode_role(role: Column) -> Column:
    custom_label = F.concat(F.lit(CUSTOM_ROLE_PREFIX), F.url_encode(role))
    return F.when(role.isin(*STANDARD_ROLES), F.initcap(role)).otherwise(custom_label)


def _decode_role(label: Column) -> Column:
    custom_role = F.try_url_decode(F.substr(label, F.lit(len(CUSTOM_ROLE_PREFIX) + 1)))
    return F.when(label.startswith(CUSTOM_ROLE_PREFIX), custom_role).otherwise(
        F.lower(label)
    )


def _unescape(body: Column) -> Column:
    return F.regexp_replace(body, rf"\\({ESCAPABLE_PATTERN})", "$1")
