"""Format conversations for fine-tuning as templated text with loss mask spans.

Turns are collected and sorted as structs, consecutive turns with the same role are merged by an array aggregation,
and the result is concatenated into text. This takes one shuffle and uses only native Spark expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from foldwise.llm.chat_templates import INSTRUCTION_TEMPLATE, ChatTemplate
from foldwise.llm.frames import column
from foldwise.operators.joins import lookup_join
from foldwise.operators.ordering import running_totals
from foldwise.runtime import materialize

PART_BYTES = 16 * 2**20
MAX_PART_TURNS = 4_096


def format_chats(
    df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    learned_roles: Sequence[str] = ("assistant",),
    learn_closing: bool = False,
    part_bytes: int = PART_BYTES,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Aggregate one row per turn into ``conv_id``, ``part``, ``is_whole``, ``text`` and ``loss_spans`` per conversation.

    Each span holds the zero-based ``start`` and ``end`` code point offsets of one turn from ``learned_roles``. With
    ``learn_closing``, the last span of a block also covers its closing marker. Markers inside texts and roles are
    escaped and merged turns are separated by a marker, so ``template.read_turns`` recovers every input row.

    A conversation that exceeds ``part_bytes`` or ``MAX_PART_TURNS`` is never collected in a single task. It is split
    at turn boundaries into parts of roughly that size, with increasing part numbers. A single turn is never split.

    Null texts and roles are treated as empty strings, and a null id is a valid grouping key. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows are kept as repeated turns. No other columns are
    read. Empty input returns no rows.
    """
    role, text = (
        coalesce(column(name).cast("string"), lit(""))
        for name in (role_column, text_column)
    )
    turn_no = column(turn_column)
    turn = struct(
        isnull(turn_no).alias("is_last"),
        turn_no.alias("number"),
        role.alias("role"),
        text.alias("text"),
    )
    size = greatest(
        octet_length(text).cast("long") + octet_length(role),
        lit(-(-part_bytes // MAX_PART_TURNS)),
    )
    turns_df = df.select(
        column(id_column).alias("conv_id"), turn.alias("turn"), size.alias("size")
    )

    def format_parts(subset_df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
        grouped_df = subset_df.groupBy("conv_id", part.alias("part")).agg(
            sort_array(collect_list("turn")).alias("turns")
        )
        rendered_turns = _render_turns(
            _blocks(col("turns")), template, learned_roles, learn_closing
        )
        return grouped_df.select(
            "conv_id", "part", rendered_turns.alias("pieces")
        ).select(
            "conv_id",
            "part",
            lit(is_whole).alias("is_whole"),
            concat(lit(template.begin), array_join("pieces.text", "")).alias("text"),
            _spans(col("pieces"), len(template.begin)).alias("loss_spans"),
        )

    sizes_df = turns_df.groupBy("conv_id").agg(
        (F.sum("size") > part_bytes).alias("is_long")
    )
    long_ids_df = materialize(sizes_df.where("is_long"))
    if long_ids_df.isEmpty():
        return format_parts(turns_df, lit(0).cast("long"), True)
    flagged_df = lookup_join(turns_df, long_ids_df, ["conv_id"], ["turn"])
    # row_no is only a tiebreaker, so that duplicate rows can also be distributed across tasks.
    long_turns_df = materialize(
        flagged_df.where("is_long").withColumn("row_no", monotonically_increasing_id())
    )
    running_sizes_df = running_totals(
        long_turns_df, ["conv_id"], ["turn", "row_no"], ["size"]
    )
    parts_df = format_parts(
        running_sizes_df, expr(f"(running_size - size) DIV {part_bytes}"), False
    )
    return format_parts(
        flagged_df.where("is_long IS NULL"), lit(0).cast("long"), True
    ).unionByName(parts_df)


def _blocks(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def make_block(role: Column, texts: Column) -> Column:
        return array(struct(role.alias("role"), texts.alias("texts")))

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        new_texts = array(turn["text"])
        merged = concat(
            F.slice(blocks, 1, F.size(blocks) - 1),
            make_block(turn["role"], concat(last_block["texts"], new_texts)),
        )
        return when(last_block["role"] == turn["role"], merged).otherwise(
            concat(blocks, make_block(turn["role"], new_texts))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role string, texts array<string>>>"),
        append_turn,
    )


def _render_turns(
    blocks: Column,
    template: ChatTemplate,
    learned_roles: Sequence[str],
    learn_closing: bool,
) -> Column:
    """Render each turn's ``text`` with its markers, plus the ``head`` and ``tail`` lengths excluded from the loss."""

    def render_block(block: Column) -> Column:
        role, texts = block["role"], block["texts"]

        def render_turn(text: Column, index: Column) -> Column:
            prefix = when(index == 0, template.opening(role)).otherwise(
                template.next_turn
            )
            suffix = when(index == F.size(texts) - 1, template.closing(role)).otherwise(
                ""
            )
            return struct(
                concat(prefix, template.escape(text), suffix).alias("text"),
                role.isin(list(learned_roles)).alias("is_learned"),
                length(prefix).alias("head"),
                (lit(0) if learn_closing else length(suffix)).alias("tail"),
            )

        return transform(texts, render_turn)

    return flatten(transform(blocks, render_block))


def _spans(rendered_turns: Column, start_offset: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["position"] + length(turn["text"])
        span = struct(
            (acc["position"] + turn["head"]).alias("start"),
            (end - turn["tail"]).alias("end"),
        )
        spans = when(turn["is_learned"], concat(acc["spans"], array(span))).otherwise(
            acc["spans"]
        )
        return struct(end.alias("position"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start int, end int>>")
    return aggregate(
        rendered_turns,
        struct(lit(start_offset).alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and return counts and checksums per ``conv_id`` to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text
    covered by the loss spans. Split conversations are hashed incrementally, one part at a time.
    """
    turns = template.read_turns(col("text"))
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = extract_loss_text(col("text"), col("loss_spans"), template)
    parsed_df = formatted_df.withColumns(
        {"lines": lines, "learned": loss_text, "chars": length("text")}
    )
    unsplit_audit_df = parsed_df.where("is_whole").selectExpr(
        "conv_id",
        "bigint(size(lines)) AS n_turns",
        "sha2(array_join(lines, ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(chars) AS formatted_chars",
    )
    schema = unsplit_audit_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in conv_parts:
                turns_hash.update("".join(part["lines"]).encode())
                loss_hash.update(part["learned"].encode())
                n_turns += len(part["lines"])
                loss_chars += len(part["learned"])
                formatted_chars += part["chars"]
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield pa.record_batch([[value] for value in values], arrow_schema)

    parts_df = parsed_df.where("NOT is_whole").select(
        "conv_id", "part", "lines", "learned", "chars"
    )
    sorted_parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return unsplit_audit_df.unionByName(sorted_parts_df.mapInArrow(hash_parts, schema))
