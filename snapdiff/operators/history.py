"""Comparisons across a history of full snapshots, identified by a non-null ``snapshot_date`` column.

Each distinct date is one snapshot. With at most one snapshot per day, the list of dates is small enough to collect and
broadcast, and per-key windows stay small once rows have been aggregated by date.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import cols, total
from snapdiff.operators.counting import is_changed, key_counts, side_count_aggregates
from snapdiff.sources.literals import create_literal_df

DATE = "snapshot_date"


def snapshot_dates(history: DataFrame) -> list[date]:
    return sorted(row[DATE] for row in history.select(DATE).distinct().collect())


def changes_between_snapshots(
    history: DataFrame,
    keys: Sequence[str],
    dates: Sequence[date],
    target_dates: Collection[date],
) -> DataFrame:
    """Return ``[snapshot_date, previous_date, *keys, oc, nc]`` for keys that changed on each of ``target_dates``.

    ``dates`` lists all snapshot dates in order. Only the target snapshots and their predecessors are read, in one scan.
    """
    date_mapping = []
    for previous, current in zip(dates, dates[1:]):
        if current in target_dates:
            date_mapping += [
                (previous, current, previous, 1, 0),
                (current, current, previous, 0, 1),
            ]
    schema = f"__read DATE, {DATE} DATE, previous_date DATE, oc BIGINT, nc BIGINT"
    return (
        history.filter(F.col(DATE).isin(sorted({row[0] for row in date_mapping})))
        .select(F.col(DATE).alias("__read"), *cols(keys))
        .join(
            F.broadcast(create_literal_df(history.sparkSession, date_mapping, schema)),
            "__read",
        )
        .groupBy(DATE, "previous_date", *cols(keys))
        .agg(*side_count_aggregates())
        .filter(is_changed())
    )


def count_intervals(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse consecutive snapshots in which a key has the same count into ``[*keys, valid_from, valid_to, n]``.

    ``valid_to`` is the first snapshot date after the interval, or null if the interval includes the latest snapshot.
    """
    counts = key_counts(history, [DATE, *keys]).join(
        _build_calendar(history.sparkSession, snapshot_dates(history)), DATE
    )
    key_window = Window.partitionBy(*cols(keys)).orderBy("__position")

    def in_same_run(offset: int) -> Column:
        is_adjacent = (
            F.lead("__position", offset)
            .over(key_window)
            .eqNullSafe(F.col("__position") + offset)
        )
        return is_adjacent & F.lead("n", offset).over(key_window).eqNullSafe(F.col("n"))

    # Keep only the first and last row of each run, so its end date is in either the current row or the next one.
    boundaries = counts.withColumns(
        {"__first": ~in_same_run(-1), "__last": ~in_same_run(1)}
    ).filter("__first OR __last")
    valid_to = F.when(F.col("__last"), F.col("__next_date")).otherwise(
        F.lead("__next_date").over(key_window)
    )
    return (
        boundaries.withColumn("valid_to", valid_to)
        .filter("__first")
        .select(*cols(keys), F.col(DATE).alias("valid_from"), "valid_to", "n")
    )


def counts_as_of(intervals: DataFrame, as_of_date: date | None) -> DataFrame:
    """Reconstruct ``[*keys, n]`` for the latest snapshot as of ``as_of_date`` from ``count_intervals`` output."""
    as_of_date = F.lit(as_of_date).cast("date")
    is_valid = (F.col("valid_from") <= as_of_date) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date)
    )
    return intervals.filter(is_valid).drop("valid_from", "valid_to")


def find_reappearing_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``[*keys, returned_on, last_seen, n_missed]`` for each time a key reappears after missing snapshots."""
    calendar = _build_calendar(history.sparkSession, snapshot_dates(history))
    key_window = Window.partitionBy(*cols(keys)).orderBy("__position")
    return (
        history.select(DATE, *cols(keys))
        .distinct()
        .join(calendar, DATE)
        .select(
            *cols(keys),
            F.col(DATE).alias("returned_on"),
            F.lag(DATE).over(key_window).alias("last_seen"),
            (F.col("__position") - F.lag("__position").over(key_window) - 1).alias(
                "n_missed"
            ),
        )
        .filter(F.col("n_missed") > 0)
    )


def summarize_late_arrivals(
    history: DataFrame, keys: Sequence[str], loaded_at_col: str
) -> DataFrame:
    """Count each snapshot's late-arriving rows, and the keys a comparison run on its date would miss or undercount."""
    is_late = F.col(loaded_at_col).cast("date") > F.col(DATE)
    per_key = history.groupBy(DATE, *cols(keys)).agg(
        F.count("*").alias("__all"), F.count_if(is_late).alias("__late")
    )
    n_total, n_late = F.col("__all"), F.col("__late")
    return per_key.groupBy(DATE).agg(
        F.sum(n_total).alias("n_rows"),
        F.sum(n_late).alias("late_rows"),
        F.count("*").alias("n_keys"),
        F.count_if(n_late == n_total).alias("keys_missed"),
        F.count_if((n_late > 0) & (n_late < n_total)).alias("keys_undercounted"),
    )


def forecast_volume(history: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare each group's row count in the latest snapshot with its linear trend.

    Returns ``[*group_cols, expected_rows, actual_rows, ratio]``. The trend is a least-squares fit over all earlier
    snapshots, of which there must be at least two, and ``expected_rows`` is floored at 1. Snapshots with no rows for a
    group contribute nothing to its sums, so they do not need to be zero-filled.
    """
    dates = snapshot_dates(history)
    # Measure days relative to the latest snapshot so that the forecast equals the intercept.
    day_offsets = [(earlier_date - dates[-1]).days for earlier_date in dates[:-1]]
    sum_x = float(sum(day_offsets))
    sum_xx = float(sum(x * x for x in day_offsets))
    day_offset = F.datediff(DATE, F.lit(max(dates, default=None)).cast("date"))

    sum_y = F.count_if(day_offset < 0)
    sum_xy = total(day_offset)
    intercept = F.try_divide(
        sum_y * sum_xx - sum_xy * sum_x,
        F.lit(len(day_offsets) * sum_xx - sum_x * sum_x),
    )
    return (
        history.filter(F.lit(len(day_offsets) >= 2))
        .groupBy(*cols(group_cols))
        .agg(
            F.greatest(intercept, F.lit(1.0)).alias("expected_rows"),
            F.count_if(day_offset == 0).alias("actual_rows"),
        )
        .withColumn("ratio", F.col("actual_rows") / F.col("expected_rows"))
    )


def _build_calendar(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    rows = list(zip(dates, range(len(dates)), [*dates[1:], None]))
    return F.broadcast(
        create_literal_df(spark, rows, f"{DATE} DATE, __position INT, __next_date DATE")
    )
