"""Backfill of the changes between consecutive archived snapshots, partitioned by date."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from snapdiff.operators.history import DATE, changes_between_snapshots, snapshot_dates
from snapdiff.sources.workspace import Table

DATES_PER_COMMIT = 32


def backfill_changes(
    changes: Table,
    history: DataFrame,
    keys: Sequence[str],
    redo: Collection[date] = (),
    dates_per_commit: int = DATES_PER_COMMIT,
) -> list[date]:
    """Write the missing or stale partitions of ``changes``, plus those in ``redo``, and return the dates written.

    Dates are processed in batches that read each snapshot once; an interruption loses at most one batch. Each partition
    records its baseline date, so a snapshot archived out of order also causes the next date to be recomputed.
    """
    dates = snapshot_dates(history)
    if not changes.exists:
        changes.create(changes_between_snapshots(history, keys, dates, ()).schema)

    previous_dates = dict(zip(dates[1:], dates))
    completed = changes.progress
    pending = [
        day
        for day in previous_dates
        if day in redo or completed.get(str(day)) != str(previous_dates[day])
    ]
    for start in range(0, len(pending), dates_per_commit):
        batch = pending[start : start + dates_per_commit]
        changes_df = changes_between_snapshots(history, keys, dates, batch)
        baselines = {str(day): str(previous_dates[day]) for day in batch}
        # Rebalance to avoid small files while still splitting any date that is too large for one task.
        changes.replace_partitions(
            changes_df.hint("rebalance", DATE), DATE, batch, baselines
        )
    return pending
