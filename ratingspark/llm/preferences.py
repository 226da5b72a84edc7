"""Format preference pairs as a shared prompt and two completions with loss masks.

Everything runs inside the JVM, and texts are shuffled once and never materialised. Conversations
are grouped into sections that cover a bounded range of turn numbers, so even a very long one is
distributed across tasks. Nearly every conversation fits in a single section.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from ratingspark.cluster import materialise
from ratingspark.operators.skew import lookup_join

SIDES = ("chosen", "rejected")
_LAST_SECTION = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``open``, role, ``after_role``, text, ``close``, ``separator``.

    The loss covers the text and ``close`` of the turns whose role is in ``trained_roles``. The
    defaults follow the ChatML format.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def header(self, turn: Column) -> Column:
        return concat(lit(self.open), turn["role"], lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = lit(self.close + self.separator)
        rendered = transform(
            turns, lambda turn: concat(self.header(turn), turn["text"], suffix)
        )
        return array_join(rendered, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the loss mask for ``render(turns)`` as ``[start, end)`` spans in code points."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self.header(turn))
            end = start + length(turn["text"]) + len(self.close)
            span = struct(start.alias("start"), end.alias("end"))
            is_trained_role = turn["role"].isin(*self.trained_roles)
            prev_spans = acc["spans"]
            spans = when(is_trained_role, array_append(prev_spans, span)).otherwise(
                prev_spans
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        return aggregate(turns, initial, add_turn)["spans"]


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), section_turns: int = 1024
) -> DataFrame:
    """Split each conversation pair into a prompt (the longest common prefix) and two completions.

    ``turns`` has ``conv_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
    ``text``. Two turns match if they have the same number, role and text.

    The result has one row per ``conv_id`` and ``section``, which is the turn number divided by
    ``section_turns``. It contains ``n_prompt_turns``, the ``prompt``, the completions ``chosen``
    and ``rejected``, and their loss masks ``chosen_spans`` and ``rejected_spans``. ``trainable`` is
    true if both completions have at least one loss span. For a multi-section conversation, each full
    text is the concatenation of its sections, and spans are relative to the start of their section.

    A null text is treated as empty, a null role becomes ``unknown``, and null turn numbers sort
    last. Rows are deduplicated, and turns that share a number are ordered by role and text. Rows
    without a ``conv_id`` or a valid side are dropped. If the sides are identical, both completions
    are empty. If one side is missing, the prompt is empty.
    """
    turn_number = coalesce(col("turn").cast("bigint"), lit(_LAST_SECTION))
    turn = struct(
        turn_number.alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    valid_turns = turns.filter(col("conv_id").isNotNull() & col("side").isin(*SIDES))
    valid_turns = valid_turns.select("conv_id", "side", turn.alias("entry"))
    valid_turns = valid_turns.withColumn(
        "section", expr(f"entry.turn DIV {section_turns}")
    )
    grouped_turns = valid_turns.groupBy("conv_id", "section").agg(
        *(
            sort_array(collect_set(when(col("side") == side, col("entry")))).alias(side)
            for side in SIDES
        )
    )
    sections = _split_at_first_difference(grouped_turns)

    # Matching turns after the first divergence belong to the completions, not the prompt.
    is_after_divergence = col("section") > col("fork")
    completion_prefix = when(is_after_divergence, col("prompt")).otherwise(array())
    parts = lookup_join(
        sections,
        _find_early_divergences(valid_turns),
        "conv_id",
        "left",
        skewed_like=valid_turns,
    ).select(
        "conv_id",
        "section",
        when(is_after_divergence, array()).otherwise(col("prompt")).alias("prompt"),
        *(concat(completion_prefix, side).alias(side) for side in SIDES),
    )
    rendered = parts.select(
        "conv_id",
        "section",
        size("prompt").alias("n_prompt_turns"),
        *(template.render(col(part)).alias(part) for part in ("prompt", *SIDES)),
        *(template.loss_spans(col(side)).alias(f"{side}_spans") for side in SIDES),
    )
    is_trainable = (size("chosen_spans") > 0) & (size("rejected_spans") > 0)
    return rendered.withColumn("trainable", is_trainable)


def _find_early_divergences(turns: DataFrame) -> DataFrame:
    """Return the section where each pair first diverges as ``fork``, unless it is the last section.

    Only multi-section conversations are checked, and texts are compared by digest.
    """
    section_ranges = turns.groupBy("conv_id").agg(
        F.min("section").alias("first"), F.max("section").alias("last")
    )
    multi_section = materialise(section_ranges.filter("first < last").drop("first"))
    leading_turns = lookup_join(turns, multi_section, "conv_id").filter(
        "section < last"
    )
    is_chosen = col("side") == SIDES[0]
    digest = unhex(sha2("entry.text", 256))
    distinct_turns = leading_turns.groupBy(
        "conv_id", "section", "entry.turn", "entry.role", digest
    ).agg((F.min(is_chosen) == F.max(is_chosen)).alias("one_sided"))
    divergences = (
        distinct_turns.filter("one_sided")
        .groupBy("conv_id")
        .agg(F.min("section").alias("fork"))
    )
    return materialise(divergences)


def _split_at_first_difference(sections: DataFrame) -> DataFrame:
    """Move the leading turns that both sides of a section share into ``prompt``."""
    matches = zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    n_shared = (array_position(array_append(matches, False), False) - 1).cast("int")
    return sections.withColumn("n_shared", n_shared).select(
        "conv_id",
        "section",
        F.slice("chosen", 1, col("n_shared")).alias("prompt"),
        *(F.slice(side, col("n_shared") + 1, size(side)).alias(side) for side in SIDES),
    )
