"""Generating and auditing identity columns without moving a whole table to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, cols, bit_mask
from snapdiff.operators.skew import (
    SLICE,
    broadcast_if_small,
    long_array_literal,
    profile_skew,
    null_safe_join,
)
from snapdiff.sources.scratch import ScratchSpace
from snapdiff.validation import check_integer


def with_sequence(
    df: DataFrame,
    order_by: str,
    name: str,
    seed: int = 1,
    step: int = 1,
    n_rows: int | None = None,
) -> DataFrame:
    """Add the identity column ``name``: ``seed``, ``seed + step``, ... in ascending ``order_by``, without gaps.

    Rows are numbered within slices of ``order_by``, and the sizes of the earlier slices are added. That column must be
    an integer that is unique and never null, so that a retried task gives the same numbers.
    """
    check_integer(df, order_by)
    spread = profile_skew(df, order_by=order_by, n_rows=n_rows)
    sliced = spread.with_slice(df, order_by)
    sizes = dict(sliced.groupBy(SLICE).count().collect()) if spread.cuts else {}
    rows_before = list(
        accumulate(
            (sizes.get(number, 0) for number in range(len(spread.cuts))), initial=0
        )
    )

    within = F.row_number().over(Window.partitionBy(SLICE).orderBy(col(order_by)))
    position = F.get(long_array_literal(rows_before), F.col(SLICE)) + within - 1
    return sliced.withColumn(name, seed + step * position).drop(SLICE)


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    scratch: ScratchSpace,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... for each value of ``within``, in the order of any columns ``order_by``, nulls last.

    The rows are sorted by all tasks together and stored with their places, so no retry can change a number. Ties, which
    may be a third of the rows, are broken by where each row was stored before, and so are spread over tasks too.
    """
    tie = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    order = [value.asc_nulls_last() for value in cols([*within, *order_by])]
    ordered = (
        scratch.store(df)
        .withColumn("__tie", tie)
        .orderBy(*order, "__tie")
        .drop("__tie")
    )
    placed = scratch.store(
        ordered.withColumn("__place", F.monotonically_increasing_id())
    )
    placed = placed.withColumn("__task", F.shiftright("__place", 33))

    # One row for each task that has rows of a group, so these windows are small.
    runs = placed.groupBy(*cols(within), "__task").agg(
        F.min("__place").alias("__start"), F.count("*").alias("__rows")
    )
    before = F.sum("__rows").over(
        Window.partitionBy(*cols(within)).orderBy("__task")
    ) - F.col("__rows")
    offset = (before - F.col("__start") + 1).alias("__offset")
    offsets, n_runs = scratch.store_with_count(
        runs.select(*cols(within), "__task", offset)
    )
    joined = null_safe_join(
        placed, broadcast_if_small(offsets, n_runs), [*within, "__task"], "inner"
    )
    return joined.withColumn(name, F.col("__place") + F.col("__offset")).drop(
        "__place", "__task", "__offset"
    )


def find_sequence_gaps(df: DataFrame, identity: str) -> DataFrame:
    """``[gap_start, gap_end, n_absent]``: the runs of values that ``identity`` skips between its lowest and highest."""
    blocks = build_id_bitmaps(df, identity).filter(F.col("block").isNotNull())
    sliced = profile_skew(df, order_by=identity).with_slice(blocks, "lowest")

    def between(spans: DataFrame, window: WindowSpec) -> DataFrame:
        return spans.select(
            F.col("highest").alias("id"), F.lead("lowest").over(window).alias("next_id")
        )

    # One row per slice, so a single window over them is small whatever the table's size.
    slices = sliced.groupBy(SLICE).agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )
    neighbours = (
        between(slices, Window.orderBy("lowest"))
        .union(between(sliced, Window.partitionBy(SLICE).orderBy("lowest")))
        .union(_find_gaps_within_blocks(blocks))
    )
    before, after = F.col("id"), F.col("next_id")
    return neighbours.filter(after - 1 > before).select(
        (before + 1).alias("gap_start"),
        (after - 1).alias("gap_end"),
        (after - 1 - before).alias("n_absent"),
    )


def id_block_number(identity: str) -> Column:
    return F.shiftright(col(identity).cast("long"), 6)


def build_id_bitmaps(
    df: DataFrame, identity: str, within: Sequence[str] = ()
) -> DataFrame:
    """``[*within, block, n_rows, lowest, highest, bits]``: the ids in blocks of 64, with a bit for each one present.

    A dense identity column shrinks up to 64 times before it is shuffled.
    """
    check_integer(df, identity)
    value = col(identity).cast("long")
    return df.groupBy(*cols(within), id_block_number(identity).alias("block")).agg(
        F.count("*").alias("n_rows"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.bit_or(bit_mask(value)).alias("bits"),
    )


def _find_gaps_within_blocks(blocks: DataFrame) -> DataFrame:
    """Each id whose successor is absent, and the next id of its block. ``x & ~(x - 1)`` is the lowest bit of ``x``."""
    return (
        blocks.filter("bit_count(bits) <= highest - lowest")
        .selectExpr("block * 64 AS base", "bits", "explode(sequence(0, 61)) AS at")
        .withColumn("above", F.expr("shiftrightunsigned(bits, at + 1)"))
        .filter("bit_get(bits, at) = 1 AND bit_get(above, 0) = 0 AND above > 0")
        .selectExpr(
            "base + at", "base + at + 1 + bit_count((above & ~(above - 1)) - 1)"
        )
    )
