"""Streaming comparisons: new keys, changed counts, surplus rows and two-way count deltas.

All jobs keep running per-key counts in Spark's state store. The original is loaded into state once, in the first batch,
so later batches neither read nor join it. Rows are pre-aggregated before the shuffle, which handles hot keys, and final
results do not depend on arrival order or batch boundaries.

Each job returns its streaming query; see ``run_stream`` for the ``every`` trigger interval.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapdiff.functions.columns import cols
from snapdiff.operators.counting import is_changed, tally
from snapdiff.plans.running_tables import AppendOnlyTable, UpsertTable
from snapdiff.session import get_shuffle_partitions
from snapdiff.sources.parquet import stream_parquet
from snapdiff.sources.workspace import Table, Workspace
from snapdiff.streaming.batches import MicroBatch, run_stream

COPIES_PER_CHUNK = 65_536


def compare_stream_to_original(
    original_path: str, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return running per-key counts for a stream and a static Parquet table, which the first batch reads in full.

    In update mode, each batch contains only the keys that it updated.
    """
    schema = new_df.select(*cols(keys)).schema
    return tally(
        stream_parquet(
            new_df.sparkSession, original_path, schema, bytes_per_batch=None
        ),
        new_df,
        keys,
    )


def emit_new_keys(
    workspace: Workspace,
    output_table: Table,
    original_path: str,
    new_df: DataFrame,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Append each key missing from the Parquet table at ``original_path`` to ``output_table`` when it first arrives."""
    unknown_df = compare_stream_to_original(original_path, new_df, keys).filter(
        "oc = 0"
    )
    output_table.create_if_absent(unknown_df.select(*cols(keys)).schema)

    def append_keys(batch: MicroBatch) -> None:
        first_seen_df = _add_prior_counts(batch.rows, keys).filter("__earlier = 0")
        AppendOnlyTable(output_table).append(
            first_seen_df.select(*cols(keys)), batch.progress
        )

    return run_stream(
        _union_with_arrivals(unknown_df, new_df, keys),
        "update",
        workspace,
        {output_table: append_keys},
        every,
    )


def track_changed_counts(
    workspace: Workspace,
    output_table: UpsertTable,
    original_path: str,
    new_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``[*keys, nc]`` in ``output_table`` for received keys whose running count differs from the original."""
    received_df = compare_stream_to_original(
        original_path, new_df, output_table.keys
    ).filter("nc > 0")
    return _upsert_changed_keys(
        workspace, output_table, received_df, [F.col("nc")], every
    )


def track_count_deltas(
    workspace: Workspace,
    output_table: UpsertTable,
    old_df: DataFrame,
    new_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``[*keys, oc, nc, balance]`` in ``output_table`` for keys whose counts differ between two streams."""
    metric_cols = [
        F.col("oc"),
        F.col("nc"),
        (F.col("nc") - F.col("oc")).alias("balance"),
    ]
    return _upsert_changed_keys(
        workspace,
        output_table,
        tally(old_df, new_df, output_table.keys),
        metric_cols,
        every,
    )


def emit_surplus(
    workspace: Workspace,
    output_table: Table,
    original_path: str,
    new_df: DataFrame,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Append ``[*keys, copy_no]`` to ``output_table`` for each occurrence of a key beyond its count in the original."""
    surplus_df = compare_stream_to_original(original_path, new_df, keys).filter(
        "nc > oc"
    )
    output_table.create_if_absent(
        surplus_df.select(*cols(keys), F.col("nc").alias("copy_no")).schema
    )

    def append_copies(batch: MicroBatch) -> None:
        range_bounds = {
            "__first": F.greatest("oc", "__earlier") + 1,
            "__last": F.col("nc"),
        }
        ranges_df = _add_prior_counts(batch.rows, keys).withColumns(range_bounds)
        AppendOnlyTable(output_table).append(
            _explode_copy_ranges(ranges_df.filter("__first <= __last"), keys),
            batch.progress,
        )

    return run_stream(
        _union_with_arrivals(surplus_df, new_df, keys),
        "update",
        workspace,
        {output_table: append_copies},
        every,
    )


def _union_with_arrivals(
    counts_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the count updates with the input rows, so that each key's occurrences in a batch can be counted."""
    return counts_df.unionByName(new_df.select(*cols(keys)), allowMissingColumns=True)


def _add_prior_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a ``_union_with_arrivals`` batch by key, adding the count from previous batches as ``__earlier``."""
    prior_count = F.max("nc") - F.count_if(F.col("nc").isNull())
    return rows.groupBy(*cols(keys)).agg(
        F.max("oc").alias("oc"), F.max("nc").alias("nc"), prior_count.alias("__earlier")
    )


def _upsert_changed_keys(
    workspace: Workspace,
    output_table: UpsertTable,
    counts_df: DataFrame,
    figures: Sequence[Column],
    every: str | None,
) -> StreamingQuery:
    updates_df = counts_df.select(
        *cols(output_table.keys), *figures, is_changed().alias(output_table.PRESENT)
    )
    output_table.create_if_absent(updates_df.schema)

    def upsert_batch(batch: MicroBatch) -> None:
        output_table.upsert(batch.rows, batch.number, batch.progress)

    return run_stream(
        updates_df, "update", workspace, {output_table.table: upsert_batch}, every
    )


def _explode_copy_ranges(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per number from ``__first`` to ``__last``. Long ranges are chunked to spread them across tasks."""
    start = F.col("__start")
    chunk = F.sequence(start, F.least(start + COPIES_PER_CHUNK - 1, "__last"))
    return (
        ranges_df.withColumn(
            "__start",
            F.explode(F.sequence("__first", "__last", F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(get_shuffle_partitions(ranges_df.sparkSession), *cols(keys), start)
        .select(*cols(keys), F.explode(chunk).alias("copy_no"))
    )
