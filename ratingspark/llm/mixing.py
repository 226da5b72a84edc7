"""Weighted source mixing with a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words from one source. Slot ``i`` maps to
the golden-ratio point ``i / φ mod 1`` and is assigned to the source whose cumulative weight
interval contains that point. These points are evenly spread, so every window of the mix is close
to the target proportions, which random sampling only achieves on average. A source's k-th slot is
then filled with its k-th shuffled block.

Only sizes are shuffled, never texts. Rows are ranked across range partitions, so a skewed source is
split across tasks, and the number of sources is unbounded.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    substr,
    try_divide,
    when,
    xxhash64,
)

from ratingspark.cluster import materialise, run_concurrently
from ratingspark.llm.expressions import text_or_empty, words
from ratingspark.llm.ordering import running_total
from ratingspark.operators.ranking import number_rows
from ratingspark.operators.skew import lookup_join, repeat_rows

GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
N_STRIDE_CANDIDATES = 16


@dataclass(frozen=True)
class Mix:
    """A data mixing plan.

    Attributes:
        documents: ``doc_id``, ``source``, ``size``, and that source's ``source_size`` and
            ``target``. All sizes are in words.
        pieces: Document spans to read, ordered by ``slot`` and then ``slot_offset``. Each covers
            ``n_words`` words starting at ``first_word``. ``epoch`` is the index of the pass over
            the source. Also includes all columns of ``documents``.
    """

    documents: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``documents`` with the number of words ``taken`` from each, including repeats."""
        columns = self.documents.columns
        zero_counts_df = self.documents.withColumn("n_words", lit(0))
        counts_df = self.pieces.select(*columns, "n_words").union(zero_counts_df)
        return counts_df.groupBy(*columns).agg(F.sum("n_words").alias("taken"))


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by name in code point order, nulls last."""
    return array(*map(lit, map(float, weights)))[col("source_no") % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    map_args = chain.from_iterable(
        (name, float(weight)) for name, weight in weights.items()
    )
    return coalesce(create_map(*map(lit, map_args))[col("source")], lit(float(default)))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix in which each source contributes its target word count, rounded to an integer.

    Only ``doc_id``, ``source`` and ``text`` are read. A null text has no words, and a null source
    is treated as its own source. Rows are deduplicated by id, source and size. An empty input
    produces an empty mix. The result is deterministic regardless of row order or partitioning.

    Args:
        documents: The corpus.
        weight: Source weight expression over ``source``, ``source_no`` or ``source_size``.
        budget: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum passes over a source. Any shortfall is reallocated to others by weight.
        block_words: Words per block. Only the last block of each source may be smaller.
        seed: Random seed for shuffling documents and blocks.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The budget may not be negative; epochs and block size must be positive"
        )
    sizes_df = documents.select(
        "doc_id",
        # Non-null join key that sorts the null source last.
        coalesce(concat(lit("+"), "source"), lit("~")).alias("source_key"),
        size(words(text_or_empty())).cast("bigint").alias("size"),
    )
    sizes_df = materialise(sizes_df.distinct()).withColumn(
        "draw", xxhash64("doc_id", lit(seed))
    )
    offsets_df = running_total(
        sizes_df, ["source_key", "draw", "doc_id", "size"], col("size"), "start"
    )

    sources_df = _allocate_budget(
        _summarise_sources(offsets_df), weight, budget, max_epochs
    )
    sources_df = sources_df.withColumn("quota", F.round("target").cast("bigint"))
    sources_df = sources_df.withColumn("n_blocks", ceil(col("quota") / block_words))
    sources_df = materialise(
        running_total(sources_df, ["source_no"], col("n_blocks"), "first_block")
    )

    enriched_df = lookup_join(
        offsets_df, sources_df, "source_key", skewed_like=sizes_df
    )
    pieces_df = _split_into_pieces(enriched_df, max_epochs, block_words)
    scheduled_df = pieces_df.join(
        _schedule_blocks(sources_df, block_words, seed), "block"
    )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return Mix(
        enriched_df.select(*columns),
        scheduled_df.select(
            "slot", "slot_offset", *columns, "epoch", "first_word", "n_words"
        ),
    )


def _summarise_sources(offsets_df: DataFrame) -> DataFrame:
    """Return one numbered row per source with its size and start offset in the shuffled corpus."""
    sources_df = offsets_df.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_start")
    )
    source_name = when(col("source_key") != "~", substr("source_key", lit(2)))
    return number_rows(
        sources_df.withColumn("source", source_name), ["source_key"], "source_no"
    )


def _allocate_budget(
    sources_df: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its limit.

    Uses water-filling: ``level`` is the number of words per unit of weight and never decreases.
    """
    weight = greatest(weight.cast("double"), lit(0.0))
    limit = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= limit
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_level = sources_df.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", least(weight * level, limit))
        level = next_level


def _schedule_blocks(sources_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign a ``slot`` to each ``block``. Blocks are numbered consecutively across sources."""
    spark = sources_df.sparkSession
    n_slots = sources_df.agg(F.sum("n_blocks")).first()[0] or 0
    blocks_df = repeat_rows(sources_df, "n_blocks").select(
        "source_no",
        (col("first_block") + col("copy_no")).alias("block"),
        expr(f"copy_no * {block_words} DIV source_size").alias("epoch"),
    )
    blocks_df = materialise(blocks_df)
    # Scaled by the slot count, a source's cumulative weight interval is its range of block numbers.
    point = col("id").cast("decimal(19, 0)") * golden_stride(n_slots) % max(n_slots, 1)
    points_df = (
        spark.range(n_slots).select("id", point.cast("bigint")).toDF("slot", "block")
    )
    slots_df = points_df.join(blocks_df, "block").select("source_no", "slot")
    shuffled_order = ["source_no", "epoch", xxhash64("block", lit(seed)), "block"]
    # Each source has as many slots as blocks, so joining on rank pairs rows of the same source.
    ranked_slots_df, ranked_blocks_df = run_concurrently(
        spark,
        lambda: number_rows(slots_df, ["source_no", "slot"], "rank"),
        lambda: number_rows(blocks_df, shuffled_order, "rank"),
    )
    return ranked_slots_df.join(ranked_blocks_df, "rank").select("block", "slot")


def golden_stride(n: int) -> int:
    """Return a stride near ``n / φ`` such that ``i * stride mod n`` permutes ``range(n)``.

    Golden-ratio points on this grid give every source exactly its number of slots. Among nearby
    strides, the one with the smallest sum of continued fraction terms spreads most evenly.
    """

    def sum_partial_quotients(divisor: int) -> int:
        total, dividend = 0, n
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    if n < 2:
        return 1
    candidates = count(max(1, round(n * GOLDEN_FRACTION) - N_STRIDE_CANDIDATES // 2))
    coprime_strides = (stride for stride in candidates if math.gcd(stride, n) == 1)
    return min(islice(coprime_strides, N_STRIDE_CANDIDATES), key=sum_partial_quotients)


def _split_into_pieces(
    enriched_df: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Concatenate each source's documents, repeat up to its quota and split at block boundaries."""
    epochs_df = enriched_df.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    begin = col("start") - col("source_start") + col("epoch") * col("source_size")
    spans_df = epochs_df.withColumns(
        {"begin": begin, "end": least(begin + col("size"), "quota")}
    )
    overlapping_blocks = expr(
        f"sequence(begin DIV {block_words}, (end - 1) DIV {block_words})"
    )
    pieces_df = spans_df.filter("begin < end").withColumn(
        "block_no", explode(overlapping_blocks)
    )
    block_start = col("block_no") * block_words
    piece_start = greatest("begin", block_start)
    return pieces_df.withColumns(
        {
            "block": col("first_block") + col("block_no"),
            "slot_offset": piece_start - block_start,
            "first_word": piece_start - col("begin"),
            "n_words": least("end", block_start + block_words) - piece_start,
        }
    )
