"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on
each side form its completion, which comes with a character-level loss mask. Only built-in DataFrame
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dimhist.operators.joins import KeyTable
from dimhist.operators.timeline import with_window_columns, sum_before
from dimhist.sources.scratch import materialize

TURNS_PER_ROW = 1024

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    The loss mask covers the text and ``closing`` of turns whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def message(self, role: Column | str, text: Column | str) -> tuple[Column, Column]:
        """Return a turn's ``role`` and ``text`` columns, with nulls replaced by defaults."""
        role_or_default = coalesce(role, lit(self.unknown_role))
        return role_or_default.alias("role"), coalesce(text, lit("")).alias("text")

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = lit(self.closing + self.separator)
        rendered = transform(
            turns, lambda turn: concat(self._header(turn), turn.text, suffix)
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of ``render(turns)`` as 0-based, half-open code point spans."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc.length + length(self._header(turn))
            stop = start + length(turn.text) + len(self.closing)
            span = struct(start.alias("start"), stop.alias("stop"))
            with_span = array_append(acc.spans, span)
            spans = when(turn.role == self.trained_role, with_span).otherwise(acc.spans)
            return struct(
                (stop + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = array().cast("array<struct<start: int, stop: int>>")
        initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        return aggregate(turns, initial, add_turn).spans

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn.role, lit(self.after_role))


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    *,
    template: ChatTemplate = CHAT_ML,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Apply ``format_turns`` to chosen and rejected turns stored in separate DataFrames."""
    columns = "conv_id", "turn", "role", "text", "is_chosen"
    chosen_df, rejected_df = (
        df.select(id, turn, role, text, lit(is_chosen)).toDF(*columns)
        for df, is_chosen in ((chosen, True), (rejected, False))
    )
    return format_turns(
        chosen_df.union(rejected_df), template=template, turns_per_row=turns_per_row
    )


def format_turns(
    turns: DataFrame,
    *,
    template: ChatTemplate = CHAT_ML,
    id: str = "conv_id",
    is_chosen: Column | str = "is_chosen",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render each pair of conversations, given as one row per side and turn and paired by ``id``.

    The result has ``id``, ``part``, ``prompt_turns``, ``prompt``, the completions ``chosen`` and
    ``rejected``, and their loss masks ``chosen_mask`` and ``rejected_mask``. Each pair produces one
    row (part 0) unless it has more than ``turns_per_row`` turns. Longer pairs continue in parts 1,
    2 and so on, so that no task holds an unbounded conversation. Concatenating the parts gives the
    full prompt and completions.

    Turns are equal if their role and text match. They are sorted by ``turn`` (nulls last), then by
    role and text, and duplicate rows are dropped. A null text defaults to an empty string, a null
    role to the template's ``unknown_role``, and a null ``is_chosen`` to false. Rows with a null id
    form a single pair. A side that is missing or ends within the common prefix has an empty
    completion. If the two sides are identical, both completions are empty.
    """
    if turns_per_row < 1:
        raise ValueError("a row needs room for at least one turn")
    sort_keys = isnull(turn).alias("unnumbered"), col(turn).alias("number")
    side = when(coalesce(is_chosen, lit(False)), "chosen").otherwise("rejected")
    df = turns.select(id, side, struct(*sort_keys, *template.message(role, text)))
    return _format_parts(
        _split_into_parts(df.toDF("id", "side", "turn"), turns_per_row), template
    )


def format_message_lists(
    pairs: DataFrame,
    *,
    template: ChatTemplate = CHAT_ML,
    id: Column | str = "conv_id",
    chosen: str = "chosen",
    rejected: str = "rejected",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Like ``format_turns``, but for one row per pair with two message arrays. Needs no shuffle.

    Returns one row per input row, without a ``part`` column. A null array is treated as empty, and
    a null message is treated as having a null role and text.
    """

    def to_turn(message: Column) -> Column:
        return struct(*template.message(message[role], message[text]))

    sides = (coalesce(transform(side, to_turn), array()) for side in (chosen, rejected))
    parts = pairs.select(id, lit(0), lit(False), *sides)
    return _format_parts(
        parts.toDF("id", "part", "has_forked", *_SIDES), template
    ).drop("part")


def _format_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Split both turn arrays at their first mismatch and render the prompt and completions."""
    matches = zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    first_mismatch = array_position(array_append(matches, False), False)
    prefix_length = when(col("has_forked"), 0).otherwise(first_mismatch - 1).cast("int")
    prompt_turns = col("prompt_turns")
    completions = {side: F.slice(side, prompt_turns + 1, size(side)) for side in _SIDES}
    return parts.withColumn("prompt_turns", prefix_length).select(
        "id",
        "part",
        "prompt_turns",
        template.render(F.slice("chosen", 1, prompt_turns)).alias("prompt"),
        *(template.render(turns).alias(side) for side, turns in completions.items()),
        *(
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
    )


def _split_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Chunk each side's turns into arrays of at most ``max_turns``.

    ``has_forked`` is true if the two sides diverged in an earlier part.
    """
    turn_counts = turns.groupBy("id", "side").count()
    long_ids = KeyTable.of(
        turn_counts.filter(col("count") > max_turns).select("id").distinct()
    )
    short_df = long_ids.join_to(turns, ["id"], "anti") if long_ids.count else turns
    unsplit_pairs = _collect_turns(short_df.withColumn("part", lit(0).cast("long")))
    unsplit_pairs = unsplit_pairs.withColumn("has_forked", lit(False))
    if not long_ids.count:
        return unsplit_pairs

    long_df = long_ids.join_to(turns, ["id"], "semi").distinct()
    numbered = with_window_columns(
        long_df, ["turn"], {"position": sum_before(lit(1))}, ["id", "side"]
    )
    parts = materialize(
        _collect_turns(numbered.withColumn("part", floor(col("position") / max_turns)))
    )
    fork_part = F.min(when(col("chosen") != col("rejected"), col("part"))).alias("fork")
    parts = KeyTable.of(parts.groupBy("id").agg(fork_part)).join_to(parts, ["id"])
    has_forked = coalesce(col("part") > col("fork"), lit(False))
    return unsplit_pairs.unionByName(
        parts.withColumn("has_forked", has_forked).drop("fork")
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's turns into a sorted array. The sides reference turns by hash, so a turn
    that appears on both sides within a task is shuffled only once."""

    def collect_hashes(side: str) -> Column:
        return collect_set(when(col("side") == side, xxhash64("turn"))).alias(side)

    def resolve_turns(side: str) -> Column:
        matched = F.filter("turns", lambda turn: array_contains(side, xxhash64(turn)))
        return transform(
            matched, lambda turn: turn.dropFields("unnumbered", "number")
        ).alias(side)

    all_turns = sort_array(collect_set("turn")).alias("turns")
    pairs = turns.groupBy("id", "part").agg(all_turns, *map(collect_hashes, _SIDES))
    return pairs.select("id", "part", *map(resolve_turns, _SIDES))
