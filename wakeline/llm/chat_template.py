"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

All conversation processing uses built-in Spark functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.evaluation import with_pushdown_barrier
from wakeline.llm.expressions import array_indices, running_totals


def escape(text: Column) -> Column:
    r"""Escape special tokens by adding a backslash to each ``<|``, ``<\|``, ``<\\|`` and so on.

    The result contains no special tokens and is otherwise unchanged. ``unescape`` is the inverse.
    """
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``start``, role, newline, text, ``end``, newline.

    Text is escaped and roles are URL-encoded, so message content cannot inject a turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        well_formed = all(
            re.fullmatch(r"<\|\w+\|>", token) for token in (self.start, self.end)
        )
        if not well_formed or self.start == self.end:
            raise ValueError(
                "a template needs two different control strings of the form <|name|>"
            )

    def format(self, conversations: DataFrame) -> DataFrame:
        """Render each row's ``turns``, returning ``conv_id``, ``formatted`` and ``loss_spans``.

        Each turn with a role in ``trained_roles`` gets one span covering its text, with ``start``
        and an exclusive ``end`` in code points, and ``byte_start`` and ``byte_end`` in UTF-8 bytes.
        A null ``turns`` array produces nulls and an empty one produces an empty string. A null
        role or text is treated as empty.
        """

        def render_turn_parts(turn: Column) -> Column:
            role = F.coalesce(turn.role, F.lit(""))
            return F.array(
                F.concat(F.lit(self.start), F.url_encode(role), F.lit("\n")),
                escape(F.coalesce(turn.text, F.lit(""))),
                F.lit(f"{self.end}\n"),
            )

        def build_loss_span(turn_index: Column) -> Column:
            text_index = 3 * turn_index + 1
            return F.struct(
                F.col("chars")[text_index].alias("start"),
                F.col("chars")[text_index + 1].alias("end"),
                F.col("bytes")[text_index].alias("byte_start"),
                F.col("bytes")[text_index + 1].alias("byte_end"),
            )

        turns = F.col("turns")
        parts_df = conversations.select(
            "conv_id", with_pushdown_barrier(turns).alias("turns")
        )
        parts_df = parts_df.withColumn(
            "parts",
            with_pushdown_barrier(F.flatten(F.transform(turns, render_turn_parts))),
        )
        for unit, length_fn in (("chars", "length"), ("bytes", "octet_length")):
            lengths = F.expr(f"transform(parts, part -> {length_fn}(part))")
            parts_df = parts_df.withColumn(unit, with_pushdown_barrier(lengths))
            parts_df = parts_df.withColumn(
                unit, with_pushdown_barrier(running_totals(F.col(unit)))
            )
        trained_indices = F.filter(
            array_indices(turns), lambda i: turns[i].role.isin(*self.trained_roles)
        )
        return parts_df.select(
            "conv_id",
            F.array_join("parts", "").alias("formatted"),
            F.transform(trained_indices, build_loss_span).alias("loss_spans"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse text produced by ``format`` back into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            role = F.substring_index(segment, "\n", 1)
            text_length = F.length(segment) - F.length(role) - len(self.end) - 2
            text = F.substring(segment, F.length(role) + 2, text_length)
            return F.struct(
                F.url_decode(role).alias("role"), unescape(text).alias("text")
            )

        segments = F.split(formatted, re.escape(self.start))
        return F.transform(F.filter(segments, lambda _, i: i > 0), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and joined without a separator."""

    def concat_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span.byte_start + 1
            length = span.byte_end - span.byte_start
            span_bytes = F.substring(encoded, start.cast("int"), length.cast("int"))
            return unescape(span_bytes.cast("string"))

        return F.array_join(F.transform(loss_spans, extract_span), "")

    # Passing the bytes through a one-element array encodes the text once, not once per span.
    return F.transform(F.array(formatted.cast("binary")), concat_spans)[0]
