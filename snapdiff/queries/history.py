"""Jobs over the archive of daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.history import (
    count_intervals,
    counts_as_of,
    summarize_late_arrivals,
    find_reappearing_keys,
    forecast_volume,
)
from snapdiff.operators.questions import differences
from snapdiff.plans.archive import (
    apply_retention,
    repair,
    compute_retention_stats,
    archive_snapshots,
)
from snapdiff.plans.backfill import backfill_changes
from snapdiff.queries.shared import same_key_sql
from snapdiff.sources.dataset import KEYS, read_table
from snapdiff.sources.signatures import compute_input_signature
from snapdiff.sources.workspace import Workspace

RETENTION_DAYS = 7

_CALENDAR_SQL = """
    calendar AS (
        SELECT snapshot_date, row_number() OVER days AS position,
               lag(snapshot_date) OVER days AS previous_date, lead(snapshot_date) OVER days AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM snapshot_history) WINDOW days AS (ORDER BY snapshot_date)
    ),
    counts AS (
        SELECT calendar.*, id1, id2, count(*) AS n
        FROM snapshot_history JOIN calendar USING (snapshot_date) GROUP BY ALL
    )
"""

BACKFILL_HISTORY_DIFFS_SQL = f"""
    WITH {_CALENDAR_SQL}
    SELECT coalesce(b.snapshot_date, a.next_date) AS snapshot_date,
           coalesce(a.snapshot_date, b.previous_date) AS previous_date,
           coalesce(a.id1, b.id1) AS id1, coalesce(a.id2, b.id2) AS id2, coalesce(a.n, 0) AS oc, coalesce(b.n, 0) AS nc
    FROM (FROM counts WHERE next_date IS NOT NULL) a
    FULL JOIN (FROM counts WHERE previous_date IS NOT NULL) b
        ON a.next_date = b.snapshot_date AND {same_key_sql("a", "b")}
    WHERE a.n IS DISTINCT FROM b.n
"""


def backfill_history_diffs(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the diff between each archived snapshot and the previous one, stored by snapshot date."""
    changes_table = Workspace(spark, workspace).table("daily_changes")
    backfill_changes(
        changes_table, read_table(spark, data_dir, "snapshot_history"), KEYS
    )
    return changes_table.read()


HISTORY_KEY_INTERVALS_SQL = f"""
    WITH {_CALENDAR_SQL}
    SELECT id1, id2, min(snapshot_date) AS valid_from, arg_max_null(next_date, position) AS valid_to, n
    FROM (SELECT *, position - row_number() OVER (PARTITION BY id1, id2, n ORDER BY position) AS run FROM counts)
    GROUP BY id1, id2, n, run
"""


def history_key_intervals(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Store the archive as validity intervals (SCD Type 2), from which any snapshot's key counts can be reconstructed."""
    intervals_table = Workspace(spark, workspace).table("key_intervals")
    intervals_table.replace(
        count_intervals(read_table(spark, data_dir, "snapshot_history"), KEYS)
    )
    return intervals_table.read()


HISTORY_NET_CHANGES_SQL = """
    SELECT id1, id2, count(*) FILTER (snapshot_date = (SELECT min(snapshot_date) FROM snapshot_history)) AS oc,
           count(*) FILTER (snapshot_date = (SELECT max(snapshot_date) FROM snapshot_history)) AS nc
    FROM snapshot_history GROUP BY id1, id2 HAVING oc <> nc
"""


def history_net_changes(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Diff the first and latest archived snapshots, reconstructing both from the stored validity intervals."""
    intervals_df = history_key_intervals(spark, data_dir, workspace)
    first_date, last_change_date = intervals_df.agg(
        F.min("valid_from"), F.max(F.coalesce("valid_to", "valid_from"))
    ).collect()[0]
    return differences(
        counts_as_of(intervals_df, first_date),
        counts_as_of(intervals_df, last_change_date),
        KEYS,
        weight="n",
    )


HISTORY_RETURNING_KEYS_SQL = f"""
    WITH {_CALENDAR_SQL}
    SELECT b.id1, b.id2, b.snapshot_date AS returned_on, max(a.snapshot_date) AS last_seen,
           min(b.position - a.position - 1)::INT AS n_missed
    FROM counts a JOIN counts b ON {same_key_sql("a", "b")} AND a.position < b.position
    GROUP BY ALL HAVING n_missed > 0
"""


def history_returning_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that reappear after being absent from one or more snapshots."""
    return find_reappearing_keys(read_table(spark, data_dir, "snapshot_history"), KEYS)


LATE_ROW_IMPACT_SQL = """
    SELECT snapshot_date, sum(late + prompt)::BIGINT AS n_rows, sum(late)::BIGINT AS late_rows, count(*) AS n_keys,
           count(*) FILTER (prompt = 0) AS keys_missed, count(*) FILTER (prompt > 0 AND late > 0) AS keys_undercounted
    FROM (
        SELECT snapshot_date, id1, id2, count(*) FILTER (loaded_at::DATE > snapshot_date) AS late,
               count(*) FILTER (loaded_at::DATE <= snapshot_date) AS prompt
        FROM snapshot_history GROUP BY ALL
    )
    GROUP BY ALL
"""


def late_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's late-arriving rows and the keys that a same-day diff would have missed or undercounted."""
    return summarize_late_arrivals(
        read_table(spark, data_dir, "snapshot_history"), KEYS, "loaded_at"
    )


FORECAST_SNAPSHOT_VOLUME_SQL = """
    WITH grid AS (
        SELECT id2, unnest((SELECT list(DISTINCT snapshot_date) FROM snapshot_history)) AS snapshot_date, 0 AS n
        FROM (SELECT DISTINCT id2 FROM snapshot_history)
    ),
    volumes AS (
        SELECT id2, snapshot_date - (SELECT max(snapshot_date) FROM snapshot_history) AS x, sum(n) AS y
        FROM (FROM grid UNION ALL SELECT id2, snapshot_date, 1 FROM snapshot_history) GROUP BY id2, snapshot_date
    )
    SELECT id2, greatest(regr_intercept(y, x) FILTER (x < 0), 1) AS expected_rows,
           (sum(y) FILTER (x = 0))::BIGINT AS actual_rows, actual_rows / expected_rows AS ratio
    FROM volumes GROUP BY id2 HAVING count(*) >= 3
"""


def forecast_snapshot_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest snapshot's row count per id2 with a linear forecast from the earlier snapshots."""
    return forecast_volume(read_table(spark, data_dir, "snapshot_history"), ["id2"])


EXPIRE_SNAPSHOTS_SQL = """
    SELECT snapshot_date, snapshot_date + 7 <= max(snapshot_date) OVER () AS expired,
           if(expired, 0, n_rows) AS stored_rows, if(expired, n_keys, 0) AS counted_keys,
           if(expired, n_rows, 0) AS counted_rows
    FROM (
        SELECT snapshot_date, count(*) AS n_rows, count(DISTINCT [id1, id2]) AS n_keys FROM snapshot_history GROUP BY 1
    )
"""


def expire_snapshots(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Archive the snapshots, keep only key counts for those past the 7-day retention, and return retention stats."""
    ws = Workspace(spark, workspace)
    history_df = read_table(spark, data_dir, "snapshot_history")
    archive_table = ws.table("archive")
    counts_table = ws.table("expired_counts")
    input_signature = compute_input_signature(history_df)
    if archive_table.progress.get("inputs") != input_signature:
        archive_table.drop()
        counts_table.drop()
        archive_snapshots(archive_table, history_df, input_signature)
    apply_retention(archive_table, counts_table, KEYS, RETENTION_DAYS)
    return compute_retention_stats(archive_table, counts_table)


REPAIR_HISTORY_SQL = """
    WITH remaining AS (
        SELECT snapshot_date, id AS source_id, id1, id2, min(loaded_at) AS loaded_at, count(*) AS n_loads
        FROM snapshot_history WHERE id IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT snapshot_date, id, id1, id2, loaded_at, 1 FROM snapshot_history WHERE id IS NULL
    ),
    judged AS (
        SELECT *, coalesce(max(source_id) OVER (PARTITION BY snapshot_date), 0) AS highest,
               source_id IS NOT NULL AND row_number() OVER claims = 1 AS keeps
        FROM remaining WINDOW claims AS (PARTITION BY snapshot_date, source_id ORDER BY loaded_at, id1, id2)
    )
    SELECT snapshot_date, if(keeps, source_id, highest + row_number() OVER others) AS id,
           source_id, id1, id2, loaded_at, n_loads
    FROM judged WINDOW others AS (PARTITION BY snapshot_date, keeps ORDER BY loaded_at, id1, id2, source_id)
"""


def repair_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Repair the archive's primary key by quarantining duplicate loads and reassigning null or conflicting IDs."""
    ws = Workspace(spark, workspace)
    repaired_table = ws.table("repaired_history")
    repair(
        repaired_table,
        ws.table("removed_repeats"),
        read_table(spark, data_dir, "snapshot_history"),
        KEYS,
    )
    return repaired_table.read()
