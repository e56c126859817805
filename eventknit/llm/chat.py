"""Format conversations with text, images, audio and documents for training, using only Spark SQL.

A turn becomes `<|im_start|>role\\ncontent<|im_end|>\\n`. The content is its parts concatenated in
order: text with special tokens escaped, and a placeholder such as `<|image|>` for each attachment.
Offsets are zero-based and measured in code points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.operators.skew import broadcast_if_small

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Encodes a newline inside a role, since a literal newline would terminate the role.
ROLE_SEPARATOR = "<|newline|>"
# Per-turn overhead: two markers, the role and two newlines.
TOKENS_PER_TURN = 5
TURNS_PER_SEGMENT = 256
# Duplicate turn numbers may grow a segment up to this multiple of its target turn count.
MAX_SEGMENT_SKEW = 4

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, "
    "pages: int>"
)


def escape(text: Column) -> Column:
    """Insert a backslash after each `<` that could start a special token or an escape sequence.

    This includes a trailing `<`, which could combine with the start of the next part.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_to_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element `parts` array."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Converts a part to a struct of `kind`, rendered `content`, `uri` and `n_tokens`.

    Override a method to match another model's tokenizer or encoders. An attachment of unknown or
    invalid size counts as one token.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on part type. A null type is text; an unknown type is a generic `attachment`."""
        return (
            F.when(
                F.coalesce(part.type, F.lit("text")) == "text", self.visit_text(part)
            )
            .when(part.type == "image", self.visit_image(part))
            .when(part.type == "audio", self.visit_audio(part))
            .when(part.type == "document", self.visit_document(part))
            .otherwise(placeholder("attachment", part, F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part, counting one token per whitespace-separated word."""
        n_words = F.regexp_count(F.coalesce(part.text, F.lit("")), F.lit(r"\S+"))
        return _build_piece("text", escape(part.text), F.lit(None), n_words)

    def visit_image(self, part: Column) -> Column:
        n_patch_cols, n_patch_rows = (
            F.ceil(F.greatest(dimension, F.lit(1)) / self.patch_pixels)
            for dimension in (part.width, part.height)
        )
        return placeholder("image", part, n_patch_cols * n_patch_rows)

    def visit_audio(self, part: Column) -> Column:
        n_frames = F.ceil(part.seconds * self.audio_tokens_per_second)
        return placeholder("audio", part, n_frames.try_cast("int"))

    def visit_document(self, part: Column) -> Column:
        return placeholder(
            "document", part, part.pages.cast("long") * self.tokens_per_page
        )


def placeholder(kind: str, part: Column, n_tokens: Column) -> Column:
    return _build_piece(
        kind, F.lit(f"<|{kind}|>"), part.uri, F.greatest(n_tokens, F.lit(1))
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `PART_SCHEMA`).

    A conversation produces one row per `turns_per_segment` turn numbers, so long conversations are
    distributed across tasks. If it has too many duplicate turn numbers, as with a null or
    placeholder id, it is segmented by row position instead, and the boundaries may differ between
    runs. Concatenating its texts in `segment` order always gives the same result. Output columns:

    - `conv_id`, `segment`, `n_turns` and the formatted `text`.
    - `loss_spans`: `start` and `length` of each text part of the `trained_roles`.
    - `attachments`: `kind`, `uri`, `start` and `n_tokens` of each placeholder, in order.
    - `n_tokens`: the token count with every placeholder expanded.

    Every input row is a turn, including duplicates. Null turn numbers sort last, and ties are
    broken by role and then content. A null role, text or parts array is treated as empty, and null
    ids form one conversation. Other columns are ignored.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_SEPARATOR))
    segment = F.coalesce(F.floor(F.col("turn") / turns_per_segment), F.lit(2**63 - 1))
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_SCHEMA}>"))
    rendered_turns = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        F.col("role").isin(*trained_roles).alias("is_trained"),
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
        F.transform(parts, visitor.visit).alias("pieces"),
    )

    rendered_turns = _split_oversized_segments(rendered_turns, turns_per_segment)
    window = Window.partitionBy("conv_id", "segment").orderBy(*_turn_order())
    text = F.concat("header", F.array_join("pieces.content", ""), F.lit(TURN_END))
    end_offset = F.sum(F.length(text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = rendered_turns.withColumn("start", end_offset - F.length(text))

    pieces = _with_start_offsets(F.col("pieces"), F.col("start") + F.length("header"))
    loss_spans = F.transform(
        F.filter(pieces, lambda piece: (piece.kind == "text") & F.col("is_trained")),
        lambda piece: F.struct(
            piece.start.alias("start"),
            F.length(piece.content).cast("long").alias("length"),
        ),
    )
    attachments = F.transform(
        F.filter(pieces, lambda piece: piece.kind != "text"),
        lambda piece: piece.dropFields("content"),
    )
    turn = F.struct(
        "start",
        text.alias("text"),
        loss_spans.alias("loss"),
        attachments.alias("attachments"),
    )
    segments = turns_with_offsets.groupBy("conv_id", "segment").agg(
        F.count("*").alias("n_turns"),
        F.sum(_array_sum(F.col("pieces.n_tokens")) + TOKENS_PER_TURN).alias("n_tokens"),
        F.sort_array(F.collect_list(turn)).alias("turns"),
    )
    return segments.select(
        "conv_id",
        "segment",
        "n_turns",
        F.array_join("turns.text", "").alias("text"),
        F.flatten("turns.loss").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        "n_tokens",
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text into an array of turns, each with its `role` and unescaped `text`."""

    def parse_turn(turn: Column) -> Column:
        header_end = F.instr(turn, "\n")
        role = F.substring(turn, len(TURN_START) + 1, header_end - len(TURN_START) - 1)
        return F.struct(
            unescape(F.replace(role, F.lit(ROLE_SEPARATOR), F.lit("\n"))).alias("role"),
            unescape(F.substr(turn, header_end + 1)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(text, rf"\Q{TURN_END}\E"), lambda turn: turn != ""), parse_turn
    )


def extract_loss_text(text: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    spans = F.transform(
        loss_spans, lambda span: F.substring(text, span.start + 1, span.length)
    )
    return unescape(F.array_join(spans, ""))


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("header"), F.col("pieces")]


def _split_oversized_segments(turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Re-segment conversations that have an oversized segment, using a distributed sort."""
    segment_sizes = turns.groupBy(
        F.col("conv_id").alias("crowded_id"), "segment"
    ).count()
    oversized = segment_sizes.filter(
        F.col("count") > MAX_SEGMENT_SKEW * turns_per_segment
    )
    if oversized.isEmpty():
        return turns
    oversized = broadcast_if_small(oversized.select("crowded_id").distinct())
    join_condition = F.col("conv_id").eqNullSafe(F.col("crowded_id"))
    sorted_turns = turns.join(oversized, join_condition, "left_semi").orderBy(
        "conv_id", *_turn_order()
    )
    segment = F.expr(f"monotonically_increasing_id() div {turns_per_segment}")
    resegmented = storage.materialize(sorted_turns.withColumn("segment", segment))
    return turns.join(oversized, join_condition, "left_anti").unionByName(resegmented)


def _build_piece(kind: str, content: Column, uri: Column, n_tokens: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        content.alias("content"),
        uri.cast("string").alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _with_start_offsets(pieces: Column, base_offset: Column) -> Column:
    """Add a `start` offset to each of a turn's pieces, beginning at `base_offset`."""

    def append_end_offset(starts: Column, piece: Column) -> Column:
        return F.array_append(
            starts, F.element_at(starts, -1) + F.length(piece.content)
        )

    starts = F.slice(
        F.aggregate(pieces, F.array(base_offset), append_end_offset), 1, F.size(pieces)
    )
    return F.zip_with(
        pieces, starts, lambda piece, start: piece.withField("start", start)
    )
