"""Format conversations as training text with a loss mask, using only Spark SQL functions.

A `ChatTemplate` defines the delimiters, the roles that contribute to the loss and the valid role
order. The order is modeled as a finite-state machine whose state is the previous turn's role.
"""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    lag,
    lit,
    max_by,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

# The initial state, before a conversation's first turn.
START = None

_ESCAPE = "\\"
# Partition conversations into pages of this many turn numbers, so no task needs a whole one.
_TURNS_PER_PAGE = 1024


def _alternating_roles() -> dict[str | None, tuple[str, ...]]:
    return {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `after_role`, text, `closing` and `after_turn`.

    In text and roles, a backslash is escaped as \\0, `opening` as \\1 and `closing` as \\2. In
    roles, `after_role` is also escaped as \\3. Escaping prevents turn injection and is reversible.

    `transitions` maps each state to its allowed next roles. Only text from `loss_roles`
    contributes to the loss, along with the following `closing` if `learn_to_stop` is set.
    """

    opening: str = "<turn>"
    after_role: str = "\n"
    closing: str = "</turn>"
    after_turn: str = "\n"
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=_alternating_roles
    )
    final_roles: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    learn_to_stop: bool = False

    def __post_init__(self):
        markers = (self.opening, self.closing, self.after_role)
        # Reject markers that could be formed by an escape sequence or by text plus the next marker.
        reserved_chars = "".join(marker[1:] for marker in markers) + "0123"
        is_prefix = (
            sum(marker.startswith(other) for marker in markers for other in markers) > 3
        )
        if is_prefix or any(
            _ESCAPE in marker or marker[0] in reserved_chars for marker in markers
        ):
            raise ValueError(f"these markers cannot be told apart from text: {markers}")

    def escape(self, text: Column, is_role: bool = False) -> Column:
        return functools.reduce(_replace, self._codes(is_role), text)

    def unescape(self, text: Column, is_role: bool = False) -> Column:
        return functools.reduce(
            _replace, [pair[::-1] for pair in self._codes(is_role)[::-1]], text
        )

    def allows(self, state: Column, role: Column) -> Column:
        checks = [
            state.eqNullSafe(s) & role.isin(*roles)
            for s, roles in self.transitions.items()
        ]
        return functools.reduce(operator.or_, checks, lit(False))

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of segments, each with its `text` and `loss` flag."""
        is_loss_role = role.isin(*self.loss_roles)
        parts = [
            (
                concat(
                    lit(self.opening), self.escape(role, True), lit(self.after_role)
                ),
                False,
            ),
            (self.escape(text), is_loss_role),
            (self.closing, is_loss_role & lit(self.learn_to_stop)),
            (self.after_turn, False),
        ]
        return array(
            *[
                struct(lit(t).alias("text"), lit(loss).alias("loss"))
                for t, loss in parts
            ]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            body = substring_index(raw_turn, self.closing, 1)
            parts = split(body, re.escape(self.after_role), 2)
            role = self.unescape(parts[0], is_role=True)
            text = self.unescape(parts[1])
            return struct(role.alias("role"), text.alias("text"))

        raw_turns = split(formatted, re.escape(self.opening))
        return transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)

    def _codes(self, is_role: bool) -> list[tuple[str, str]]:
        special_tokens = [_ESCAPE, self.opening, self.closing] + [
            self.after_role
        ] * is_role
        return [
            (token, f"{_ESCAPE}{index}") for index, token in enumerate(special_tokens)
        ]


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate and format each row of `turns` (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, the 1-based `position`, `role`, an `in_order` flag and `segments`.
    An out-of-order turn is flagged rather than dropped, and its role becomes the new state.

    Null roles and text are treated as empty. Rows with a null `conv_id` form one conversation.
    Turns are sorted by number (nulls last), role and text. Duplicate rows count as separate turns.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    page = floor(col("turn") / _TURNS_PER_PAGE).alias("page")
    paged_df = turns.select("conv_id", page, "turn", role, text)

    # Prepend a boundary row to each page that summarizes all preceding turns.
    turn_rows = paged_df.withColumns({"is_turn": lit(True), "turns": lit(1)})
    with_boundaries = turn_rows.unionByName(
        _page_boundaries(paged_df), allowMissingColumns=True
    )
    page_window = Window.partitionBy("conv_id", "page").orderBy(
        "is_turn", asc_nulls_last("turn"), "role", "text"
    )
    running_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_state = with_boundaries.withColumns(
        {
            "state": lag("role").over(page_window),
            "position": F.sum("turns").over(running_window),
        }
    )
    return with_state.where("is_turn").select(
        "conv_id",
        "position",
        "role",
        template.allows(col("state"), col("role")).alias("in_order"),
        template.segments(col("role"), col("text")).alias("segments"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate the output of `format_turns` into one training example per `conv_id`.

    Returns `segments`, their concatenated `text`, `in_order` (all turns valid), `first_error` (the
    first out-of-order position, if any) and `is_complete` (the last role is in `final_roles`).
    Each example is a single row; use `format_turns` for conversations too large for one row.
    """
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    grouped_turns = format_turns(turns, template).groupBy("conv_id")
    return grouped_turns.agg(
        flatten(sorted_turns["segments"]).alias("segments"),
        bool_and("in_order").alias("in_order"),
        F.min(when(~col("in_order"), col("position"))).alias("first_error"),
        max_by("role", "position").isin(*template.final_roles).alias("is_complete"),
    ).withColumn("text", array_join(col("segments.text"), ""))


def _page_boundaries(paged_df: DataFrame) -> DataFrame:
    """Return the preceding `role` and `turns` count for each page after a conversation's first."""
    last_role = F.max(struct(col("turn").isNull(), "turn", "role"))["role"]
    pages = paged_df.groupBy("conv_id", "page").agg(
        last_role.alias("last"), count("*").alias("size")
    )
    conv_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("page"))
    return pages.select(
        "conv_id",
        "page",
        lag("last").over(conv_window).alias("role"),
        (F.sum("size").over(conv_window) - col("size")).alias("turns"),
        lit(False).alias("is_turn"),
    ).where(col("turns") > 0)


def _replace(text: Column, change: tuple[str, str]) -> Column:
    return replace(text, *map(lit, change))
