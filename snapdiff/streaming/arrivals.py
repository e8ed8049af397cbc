"""Streaming jobs that ingest raw lines and monitor incoming data.

No job uses a watermark, so late rows are never dropped. Each job returns its streaming query; see ``run_stream`` for
the ``every`` trigger interval.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapdiff.functions.columns import any_of, col, cols, total
from snapdiff.functions.keys import has_null_key
from snapdiff.functions.missing import is_default, looks_blank
from snapdiff.operators.counting import key_counts
from snapdiff.operators.deliveries import deduplicate_deliveries, is_loaded, parse_lines
from snapdiff.operators.history import DATE
from snapdiff.plans.running_tables import UpsertTable, CounterTable
from snapdiff.sources.workspace import Table, Workspace
from snapdiff.streaming.batches import MicroBatch, run_stream
from snapdiff.streaming.comparisons import compare_stream_to_original

HOURLY_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, n_rows BIGINT, n_invalid BIGINT, n_unknown BIGINT"
)


def load_line_stream(
    workspace: Workspace,
    loaded_table: UpsertTable,
    quarantine_table: UpsertTable,
    lines_df: DataFrame,
    fields: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate lines by ``line_id``, upserting parsed fields to one table and invalid raw lines to quarantine.

    The delivery with the earliest ``received_at`` is kept, regardless of processing order. If an earlier delivery
    arrives late, it replaces the stored one, and the line moves between the tables if necessary.
    """
    parsed_df = parse_lines(deduplicate_deliveries(lines_df), fields)

    def make_writer(
        table: UpsertTable, condition: Column, columns: Sequence[str]
    ) -> Callable[[MicroBatch], None]:
        def build_updates(df: DataFrame) -> DataFrame:
            value_cols = [
                F.when(condition, col(name)).alias(name)
                for name in ["batch_id", *columns]
            ]
            return df.select("line_id", *value_cols, condition.alias(table.PRESENT))

        table.create_if_absent(build_updates(parsed_df).schema)
        return lambda batch: table.upsert(
            build_updates(batch.rows), batch.number, batch.progress
        )

    writers = {
        loaded_table.table: make_writer(loaded_table, is_loaded(), fields),
        quarantine_table.table: make_writer(
            quarantine_table, ~is_loaded(), ["outcome", "raw_line"]
        ),
    }
    return run_stream(parsed_df, "update", workspace, writers, every)


def monitor_unknown_keys(
    workspace: Workspace,
    hourly_table: CounterTable,
    original_path: str,
    lines_df: DataFrame,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``[hour_start, n_rows, n_invalid, n_unknown]`` per hour of ``sent_at``, falling back to ``received_at``.

    A stateful count emits a marker row for each key in the batch that is missing from the original. The batch is
    pre-aggregated by hour and key before it is matched to the markers, so a hot key contributes one row per hour.
    """
    hour = _truncate_to_hour(F.coalesce("sent_at", "received_at"))
    parsed_df = parse_lines(lines_df, keys).select(
        hour.alias("hour_start"), is_loaded().alias("__valid"), *cols(keys)
    )
    markers_df = (
        compare_stream_to_original(original_path, parsed_df.filter("__valid"), keys)
        .filter("oc = 0")
        .select(*cols(keys))
    )
    hourly_table.table.create_if_absent(HOURLY_SCHEMA)

    def add_batch(batch: MicroBatch) -> None:
        is_valid = F.col("__valid")
        is_marker = is_valid.isNull()
        increments_df = (
            key_counts(batch.rows, parsed_df.columns, "__rows")
            .withColumn(
                "__unknown", F.max(is_marker).over(Window.partitionBy(*cols(keys)))
            )
            .filter(~is_marker)
            .groupBy("hour_start")
            .agg(
                total("__rows").alias("n_rows"),
                total("__rows", where=~is_valid).alias("n_invalid"),
                total("__rows", where=is_valid & F.col("__unknown")).alias("n_unknown"),
            )
        )
        hourly_table.add(increments_df, batch.progress)

    combined_df = parsed_df.unionByName(markers_df, allowMissingColumns=True)
    return run_stream(
        combined_df, "update", workspace, {hourly_table.table: add_batch}, every
    )


def profile_snapshots(
    workspace: Workspace,
    profile_table: Table,
    history_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Any],
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``[snapshot_date, n_rows, n_null, n_blank, n_default, grew]`` in ``profile_table``.

    The state and the table have one row per date, so each batch overwrites the table and late rows update past dates.
    """
    key_fields = [history_df.schema[key] for key in keys]
    counts_df = history_df.groupBy(DATE).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_null_key(keys)).alias("n_null"),
        F.count_if(any_of(map(looks_blank, key_fields))).alias("n_blank"),
        F.count_if(
            any_of(is_default(field, defaults.get(field.name)) for field in key_fields)
        ).alias("n_default"),
    )
    profile_table.create_if_absent(
        counts_df.withColumn("grew", F.lit(None).cast("boolean")).schema
    )

    def overwrite_profile(batch: MicroBatch) -> None:
        has_grown = F.col("n_rows") > F.lag("n_rows").over(Window.orderBy(DATE))
        profile_table.replace(batch.rows.withColumn("grew", has_grown), batch.progress)

    return run_stream(
        counts_df, "complete", workspace, {profile_table: overwrite_profile}, every
    )


def _truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this avoids the session time zone, where DST may skip an hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
