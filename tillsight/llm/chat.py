"""Conversation formatting and loss masking for training, with any chat template.

A template is treated as an opaque function from turns to text. Turn boundaries are found by
rendering successively longer prefixes of the conversation. If a rendering does not start with the
previous one, the template rewrites history, for example by dropping earlier reasoning. This is
reported, because the model would be trained on a context that it never sees at inference time.
Within a turn, the text is located by rendering two different placeholders and comparing the output.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.operators.joins import lookup_join
from tillsight.operators.ranking import with_positions
from tillsight.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CONTROL_OPENER = re.compile(r"<(?=\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(?=\\*\|)")
_CHATML_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

_POSITION_FIELDS = [
    (name, pa.int64()) for name in ("start", "end", "text_start", "text_end")
]
_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_parts": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), *_POSITION_FIELDS])),
        "loss_spans": pa.list_(pa.struct(_POSITION_FIELDS[:2])),
        "first_rewrite": pa.int64(),
    }
)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class TurnSpan(NamedTuple):
    """Code point offsets of a rendered turn, including its markers, and of its text alone."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """A formatted conversation, its turn spans and the first turn that changed earlier output."""

    formatted: str
    turns: list[TurnSpan]
    first_rewrite: int | None


Template = Callable[[Sequence[Turn]], str]


def escape(text: str) -> str:
    """Escape every ``<|`` so that message text cannot inject control tokens."""
    return _CONTROL_OPENER.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED_OPENER.sub("<", text)


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML (the default): each between markers, its role on the first line."""
    return "".join(
        f"{TURN_START}{quote(role)}\n{escape(text)}{TURN_END}\n" for role, text in turns
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of :func:`chatml` back into turns."""
    return [
        Turn(unquote(role), unescape(text))
        for role, text in _CHATML_TURN_PATTERN.findall(formatted)
    ]


def render(turns: Sequence[Turn], template: Template = chatml) -> Rendering:
    """Format a conversation with an arbitrary template and compute its turn spans.

    If the template rewrites history, offsets from prefix renderings are not valid in the final one.
    Text spans are then located in the final rendering only, and each turn is assumed to end with
    its text.
    """
    formatted, ends, first_rewrite = "", [], None
    for turn_index in range(len(turns)):
        previous, formatted = formatted, template(turns[: turn_index + 1])
        if first_rewrite is None and not formatted.startswith(previous):
            first_rewrite = turn_index
        ends.append(len(formatted))

    if first_rewrite is None:
        text_spans = [
            _find_text_span(template, turns[: i + 1], i, end)
            for i, end in enumerate(ends)
        ]
    else:
        text_spans = [
            _find_text_span(template, turns, i, len(formatted))
            for i in range(len(turns))
        ]
        ends = [
            *accumulate((span[1] if span else 0 for span in text_spans[:-1]), max),
            len(formatted),
        ]
    turn_spans = [
        TurnSpan(turn.role, start, end, *(text_span or (end, end)))
        for turn, start, end, text_span in zip(turns, [0, *ends], ends, text_spans)
    ]
    return Rendering(formatted, turn_spans, first_rewrite)


def format_conversations(
    df: DataFrame,
    template: Template = chatml,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 256,
) -> DataFrame:
    """Render each conversation and compute its turn spans and loss mask spans.

    :func:`chatml` renders each turn independently, so conversations longer than ``max_turns`` are
    split into consecutive parts of that size. The parts can be rendered in separate tasks and
    concatenate to the full rendering. Other templates may depend on any earlier turn, so they
    receive whole conversations, and rendering time is quadratic in the number of turns.

    A null role or text is treated as an empty string. Rows are ordered by ``turn`` (nulls last),
    then by role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    and any extra columns are dropped.

    Args:
        df: Input with columns ``conv_id``, ``turn``, ``role`` and ``text``.
        template: Any function from turns to text.
        loss_roles: Roles whose text contributes to the training loss.
        max_turns: Maximum number of turns per part with the default template.

    Returns:
        ``conv_id``, zero-based ``part``, ``n_parts``, the ``formatted`` text, ``turns`` (see
        :class:`TurnSpan`), ``loss_spans`` (``start`` and ``end`` in code points), and
        ``first_rewrite``: the conversation's first turn that changed earlier output, or null.
    """
    turns_df = df.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("is_unnumbered"),
        col("turn").cast("bigint"),
        *(coalesce(col(c).cast("string"), lit("")).alias(c) for c in Turn._fields),
    )
    sort_cols = turns_df.columns[1:]
    parts_df = (
        _split_long_conversations(turns_df, sort_cols, max_turns)
        if template is chatml
        else _with_single_part(turns_df)
    )
    parts_df = parts_df.groupBy("conv_id", "part", "n_parts")
    parts_df = parts_df.agg(sort_array(collect_list(struct(*sort_cols))).alias("turns"))
    render_batches = partial(_render_parts, template=template, loss_roles=loss_roles)
    return parts_df.mapInArrow(render_batches, from_arrow_schema(_SCHEMA))


def _with_single_part(turns_df: DataFrame) -> DataFrame:
    return turns_df.selectExpr("*", "0L AS part", "1L AS n_parts")


def _split_long_conversations(
    turns_df: DataFrame, sort_cols: list[str], max_turns: int
) -> DataFrame:
    """Split long conversations into parts of up to ``max_turns`` using distributed row numbers."""
    turn_counts_df = turns_df.groupBy("conv_id").count()
    long_ids_df = materialize(
        turn_counts_df.where(col("count") > max_turns).select("conv_id")
    )
    unsplit_df = _with_single_part(turns_df)
    if long_ids_df.isEmpty():
        return unsplit_df
    numbered_df = with_positions(
        lookup_join(turns_df, long_ids_df, "conv_id", "left_semi"),
        ["conv_id"],
        sort_cols,
    )
    split_df = numbered_df.selectExpr(
        *turns_df.columns,
        f"(position - 1) DIV {max_turns} AS part",
        f"(group_size - 1) DIV {max_turns} + 1 AS n_parts",
    )
    return lookup_join(unsplit_df, long_ids_df, "conv_id", "left_anti").unionByName(
        split_df
    )


def _render_parts(
    batches: Iterator[pa.RecordBatch], template: Template, loss_roles: Collection[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        messages = batch["turns"].flatten()
        turns = map(
            Turn, messages.field("role").to_pylist(), messages.field("text").to_pylist()
        )
        sizes = batch["turns"].value_lengths().to_pylist()
        renderings = (
            render([next(turns) for _ in range(size)], template) for size in sizes
        )
        formatted, turn_spans, first_rewrites = zip(*renderings)
        loss_spans = [
            [
                (turn.text_start, turn.text_end)
                for turn in part
                if turn.role in loss_roles
            ]
            for part in turn_spans
        ]
        columns = [
            *batch.columns[:-1],
            formatted,
            turn_spans,
            loss_spans,
            first_rewrites,
        ]
        yield pa.record_batch(columns, schema=_SCHEMA)


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, length: int
) -> tuple[int, int] | None:
    """Return a turn's text span in a rendering of the given length, or None if it is omitted."""
    first, second = (
        template(
            [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
        )
        for placeholder in "ab"
    )
    if first == second:
        return None
    start = min(_common_prefix_length(first, second), length)
    return start, max(
        length - _common_prefix_length(first[start:][::-1], second[start:][::-1]), start
    )


def _common_prefix_length(first: str, second: str) -> int:
    """Find the length of the common prefix using binary search."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first[low:middle] == second[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
