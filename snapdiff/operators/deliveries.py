"""Deduplicate, parse and audit text lines with at-least-once delivery: ``[line_id, batch_id, received_at, raw_line]``.

A redelivered line keeps its ``line_id``, and only its first delivery counts. Rows with the same ``line_id`` and
``received_at`` are assumed to be exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import cols
from snapdiff.functions.lines import (
    LOADED,
    get_field_text,
    parse_int_field,
    classify_line,
    split_line,
)
from snapdiff.operators.counting import union_all
from snapdiff.operators.skew import profile_skew


def deduplicate_deliveries(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the first delivery for each combination of ``line_id`` and any ``extra_keys``."""
    earliest = F.min(F.struct("received_at", "batch_id", "raw_line"))
    return (
        lines.groupBy("line_id", *extra_keys)
        .agg(earliest.alias("first"))
        .select("line_id", *extra_keys, "first.*")
    )


def is_loaded() -> Column:
    return F.col("outcome") == LOADED


def parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``outcome`` and one integer column per field, null unless the line is loaded. Malformed lines never raise."""
    raw_fields = F.col("__fields")
    return (
        lines.withColumn("__fields", split_line(F.col("raw_line")))
        .withColumns(
            {
                name: parse_int_field(get_field_text(raw_fields, index))
                for index, name in enumerate(fields)
            }
        )
        .withColumn("outcome", classify_line(raw_fields, cols(fields)))
        .withColumns(
            {
                name: F.when(is_loaded(), value)
                for name, value in zip(fields, cols(fields))
            }
        )
        .drop("__fields")
    )


def audit_batches(lines: DataFrame) -> DataFrame:
    """Return delivery counts per batch, as ``[batch_id, n_rows, n_first, n_repeats, n_conflicts]``.

    A conflict is a redelivery whose text differs from the first delivery. Deliveries are compared in a window over
    ``line_id``. Hot lines with too many deliveries for one task are not shuffled; they are broadcast-joined to their
    first deliveries instead, whose number is bounded by ``profile_skew``.
    """

    def select_flags(
        df: DataFrame, count_as_row: bool, is_first: Column | bool, first_text: Column
    ) -> DataFrame:
        flags = {
            "n_rows": count_as_row,
            "n_first": is_first,
            "n_conflicts": ~F.col("raw_line").eqNullSafe(first_text),
        }
        return df.select(
            "batch_id", *(F.lit(flag).alias(name) for name, flag in flags.items())
        )

    is_hot = profile_skew(lines, ["line_id"]).is_hot(["line_id"])
    delivery_window = (
        Window.partitionBy("line_id")
        .orderBy("received_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    non_hot_flags_df = select_flags(
        lines.filter(~is_hot),
        True,
        F.row_number().over(delivery_window) == 1,
        F.first("raw_line").over(delivery_window),
    )

    hot_first_deliveries_df = deduplicate_deliveries(lines.filter(is_hot))
    first_texts_df = F.broadcast(
        hot_first_deliveries_df.select("line_id", F.col("raw_line").alias("first_text"))
    )
    hot_flags_df = select_flags(
        lines.filter(is_hot).join(first_texts_df, "line_id"),
        True,
        False,
        F.col("first_text"),
    )

    return (
        union_all(
            [
                non_hot_flags_df,
                hot_flags_df,
                select_flags(hot_first_deliveries_df, False, True, F.col("raw_line")),
            ]
        )
        .groupBy("batch_id")
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in ("n_rows", "n_first", "n_conflicts")
            )
        )
        .selectExpr(
            "batch_id",
            "n_rows",
            "n_first",
            "n_rows - n_first AS n_repeats",
            "n_conflicts",
        )
    )
