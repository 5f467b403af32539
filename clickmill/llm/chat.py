"""Vectorized formatting of conversations as training texts with a loss mask.

For each batch of conversations, segment offsets are computed from the segment lengths, and each column (markers,
roles, texts) is then scattered into one preallocated Arrow buffer. No per-turn strings are created.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
)

from clickmill.arrays import lengths_to_offsets, ranges
from clickmill.llm.batches import (
    SLICE_BYTES,
    flatten_text_bytes,
    list_array,
    slice_by_weight,
)
from clickmill.llm.corpus import text_or_empty
from clickmill.operators.joins import join_dimension
from clickmill.operators.ordering import add_running_totals
from clickmill.sources.storage import materialize

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

_FORMATTED_SCHEMA = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, stop: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role``, the role, ``before_text``, the text and ``after_text``.

    Roles and texts are escaped: backslashes are doubled, and a backslash is inserted after the first character of
    each control string (the three markers and the ``reserved`` strings). Escaped values contain no control strings,
    and removing the escape backslashes restores the original.
    """

    before_role: str = "[ROLE]"
    before_text: str = "[/ROLE]"
    after_text: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        initials = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or initials & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, no backslash, and none may begin in another"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.before_role, self.before_text, self.after_text, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.before_role)
            for turn in formatted.split(self.after_text)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.before_text))) for turn in turns
        ]


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1024
) -> DataFrame:
    """Format rows of ``(conv_id, turn, role, text)`` as ``(conv_id, part, text, loss_spans, is_whole)``.

    ``loss_spans`` are the ``(start, stop)`` code point offsets of the escaped texts of the template's loss roles. Each
    conversation becomes one row with part 0. To avoid collecting it in one task, a conversation with more than
    ``max_turns`` turns is split into consecutive parts of that many turns, with ``is_whole`` set to false.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by role and text;
    duplicate rows are kept. Rows with a null id form one conversation. Other columns are ignored, and empty input
    gives empty output.
    """
    turn = struct(
        col("turn").isNull().alias("is_last"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    turns = turns.select(col("conv_id").cast("bigint"), turn.alias("turn"))
    long_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > max_turns)
        .select("conv_id")
    )

    short_df = join_dimension(
        turns, long_ids, ["conv_id"], "left_anti", match_nulls=True
    )
    whole_df = _format_parts(
        short_df.withColumn("part", lit(0).cast("bigint")), template
    )
    whole_df = whole_df.withColumn("is_whole", lit(True))
    if long_ids.isEmpty():
        return whole_df
    long_df = join_dimension(
        turns, long_ids, ["conv_id"], "left_semi", match_nulls=True
    ).withColumn("one", lit(1))
    long_df = add_running_totals(long_df, ["conv_id"], ["turn"], {"number": "one"})
    parts_df = _format_parts(
        long_df.withColumn("part", floor((col("number") - 1) / max_turns)), template
    )
    return whole_df.union(parts_df.withColumn("is_whole", lit(False)))


def _format_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn_offsets = lengths_to_offsets(batch["texts"].value_lengths().to_numpy())
            sizes = np.diff(
                lengths_to_offsets(
                    pc.binary_length(batch["texts"].flatten()).to_numpy()
                )[turn_offsets]
            )
            for chunk in slice_by_weight(batch, sizes, SLICE_BYTES):
                text, spans = render_conversations(
                    chunk["roles"], chunk["texts"], template
                )
                yield chunk.select(["conv_id", "part"]).append_column(
                    "text", text
                ).append_column("loss_spans", spans)

    parts_df = turns.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    escaped_cols = (
        transform(f"turns.{name}", template.escape).alias(f"{name}s")
        for name in ("role", "text")
    )
    return parts_df.select("conv_id", "part", *escaped_cols).mapInArrow(
        format_batches, _FORMATTED_SCHEMA
    )


def render_conversations(
    roles: pa.ListArray, texts: pa.ListArray, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Return the formatted text and loss spans of conversations given as lists of escaped roles and texts."""
    turn_cnts = texts.value_lengths().to_numpy()
    turn_offsets, roles, texts = (
        lengths_to_offsets(turn_cnts),
        roles.flatten(),
        texts.flatten(),
    )
    before_role, before_text, after_text = (
        pa.repeat(marker, len(texts)) for marker in template.controls[:3]
    )
    segments = [before_role, roles, before_text, texts, after_text]

    def segment_offsets(length_fn) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack(
                [length_fn(segment).to_numpy() for segment in segments]
            ).ravel()
        )

    byte_offsets = segment_offsets(pc.binary_length)
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for idx, segment in enumerate(segments):
        data, offsets = flatten_text_bytes(segment)
        output[ranges(byte_offsets[idx : -1 : len(segments)], np.diff(offsets))] = data
    offsets_buffer = pa.py_buffer(
        byte_offsets[turn_offsets * len(segments)].astype(np.int32)
    )
    formatted = pa.StringArray.from_buffers(len(turn_cnts), offsets_buffer, buffer)

    turn_start, _, _, start, stop = (
        segment_offsets(pc.utf8_length)[:-1].reshape(-1, len(segments)).T
    )
    conv_start = np.repeat(turn_start[turn_offsets[:-1]], turn_cnts)
    in_loss = pc.is_in(roles, pa.array(template.loss_roles, roles.type)).to_numpy(
        zero_copy_only=False
    )
    spans = pa.StructArray.from_arrays(
        [(start - conv_start)[in_loss], (stop - conv_start)[in_loss]], ["start", "stop"]
    )
    return formatted, list_array(spans, lengths_to_offsets(in_loss)[turn_offsets])
