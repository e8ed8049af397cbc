"""Streaming jobs that process all available input and return their output table. Reruns process only new files."""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.plans.running_tables import UpsertTable, CounterTable
from snapdiff.queries.comparisons import DIFF_COUNTS_SQL, DIFF_KEYS_SQL
from snapdiff.queries.deliveries import LOAD_TEXT_LINES_SQL, parsed_lines_sql
from snapdiff.queries.shared import same_key_sql, tally_sql
from snapdiff.sources.dataset import (
    COLUMN_DEFAULTS,
    KEYS,
    PAIRS,
    stream_table,
    table_path,
)
from snapdiff.sources.workspace import Workspace
from snapdiff.streaming.arrivals import (
    load_line_stream,
    monitor_unknown_keys,
    profile_snapshots,
)
from snapdiff.streaming.comparisons import (
    emit_new_keys,
    emit_surplus,
    track_count_deltas,
    track_changed_counts,
)


def _get_original_path_and_stream(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame]:
    return table_path(data_dir, "original_data"), stream_table(
        spark, data_dir, "replacement_data"
    )


STREAM_NEW_KEYS_SQL = DIFF_KEYS_SQL


def stream_new_keys(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Announce each key that the original lacks, once, as the replacement streams in."""
    ws = Workspace(spark, workspace)
    sink = ws.table("new_keys")
    emit_new_keys(ws, sink, *_get_original_path_and_stream(spark, data_dir), KEYS)
    return sink.read()


STREAM_CHANGED_COUNTS_SQL = DIFF_COUNTS_SQL


def stream_changed_counts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain a table of the keys whose running count differs from their count in the original snapshot."""
    ws = Workspace(spark, workspace)
    sink = UpsertTable(ws.table("changed_counts"), KEYS)
    track_changed_counts(ws, sink, *_get_original_path_and_stream(spark, data_dir))
    return sink.read()


STREAM_SURPLUS_SQL = f"SELECT id1, id2, unnest(generate_series(oc + 1, nc)) AS copy_no FROM {tally_sql()}"


def stream_surplus(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Emit each surplus row as soon as a key's running count exceeds its count in the original snapshot."""
    ws = Workspace(spark, workspace)
    sink = ws.table("extra_copies")
    emit_surplus(ws, sink, *_get_original_path_and_stream(spark, data_dir), KEYS)
    return sink.read()


STREAM_BOTH_SIDES_SQL = (
    f"SELECT *, nc - oc AS balance FROM {tally_sql()} WHERE oc <> nc"
)


def stream_both_sides(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain a table of the keys whose row counts differ between two streams."""
    ws = Workspace(spark, workspace)
    sink = UpsertTable(ws.table("unbalanced_keys"), KEYS)
    track_count_deltas(
        ws, sink, *(stream_table(spark, data_dir, name) for name in PAIRS["drift"])
    )
    return sink.read()


STREAM_LOAD_LINES_SQL = (
    f"SELECT * EXCLUDE (outcome) FROM ({LOAD_TEXT_LINES_SQL}) WHERE outcome = 'loaded'"
)


def stream_load_lines(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load a stream of lines into a typed table exactly once, despite redeliveries, malformed lines and restarts."""
    ws = Workspace(spark, workspace)
    sink, quarantine = (
        UpsertTable(ws.table(name), ["line_id"]) for name in ("loaded", "quarantine")
    )
    load_line_stream(
        ws, sink, quarantine, stream_table(spark, data_dir, "load_lines"), KEYS
    )
    return sink.read()


STREAM_HOURLY_UNKNOWN_KEYS_SQL = f"""
    SELECT date_trunc('hour', coalesce(sent_at, received_at)) AS hour_start, count(*) AS n_rows,
           count(*) FILTER (outcome <> 'loaded') AS n_invalid,
           count(*) FILTER (outcome = 'loaded' AND NOT known) AS n_unknown
    FROM (
        SELECT *, EXISTS (FROM original_data o WHERE {same_key_sql("o", "l")}) AS known
        FROM {parsed_lines_sql("load_lines")} l
    )
    GROUP BY ALL
"""


def stream_hourly_unknown_keys(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count, per hour of sending, the delivered rows that are invalid or carry a key that the original lacks."""
    ws = Workspace(spark, workspace)
    sink = CounterTable(ws.table("hourly"), ["hour_start"])
    original_path = table_path(data_dir, "original_data")
    lines_df = stream_table(spark, data_dir, "load_lines")
    monitor_unknown_keys(ws, sink, original_path, lines_df, KEYS)
    return sink.read()


STREAM_SNAPSHOT_PROFILE_SQL = """
    SELECT snapshot_date, count(*) AS n_rows, count(*) FILTER (id1 IS NULL OR id2 IS NULL) AS n_null,
           count(*) FILTER (0 IN (id1, id2)) AS n_blank, count(*) FILTER (-1 IN (id1, id2)) AS n_default,
           count(*) > lag(count(*)) OVER (ORDER BY snapshot_date) AS grew
    FROM snapshot_history GROUP BY snapshot_date
"""


def stream_snapshot_profile(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Incrementally profile each archived snapshot's row count and missing values as its rows arrive."""
    ws = Workspace(spark, workspace)
    sink = ws.table("snapshot_profile")
    profile_snapshots(
        ws,
        sink,
        stream_table(spark, data_dir, "snapshot_history"),
        KEYS,
        COLUMN_DEFAULTS,
    )
    return sink.read()
