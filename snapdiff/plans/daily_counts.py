"""Incremental daily updates of a key count table from a delivery log.

Each day of the log is versioned by a checksum of its rows, stored as ``log_edition``. Each version's lines are parsed
and stored once, and the count table records which version of each day it includes. A day that was incomplete, or that
receives late-arriving lines, simply gets a new version, and the counts are adjusted by the delta.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import cols, make_struct
from snapdiff.functions.keys import checksum
from snapdiff.operators.counting import key_counts
from snapdiff.operators.deliveries import deduplicate_deliveries, is_loaded, parse_lines
from snapdiff.operators.skew import prefilter_by_keys
from snapdiff.plans.running_tables import CounterTable
from snapdiff.sources.scratch import cached
from snapdiff.sources.workspace import Table

_DAY, _EDITION = "log_day", "log_edition"


def update_daily_counts(
    table: Table,
    parsed: Table,
    original: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    through: date | None = None,
) -> DataFrame:
    """Maintain ``[*keys, added, n]`` in ``table``: the counts of ``original`` plus one for each valid first delivery.

    The log is scanned to compute checksums, but only new and changed days, up to ``through``, are shuffled and parsed
    into ``parsed``. Days removed from the log stay counted. Each day is committed together with its version, so the job
    can safely be interrupted at any point.
    """
    counts = CounterTable(table, keys)
    if not table.exists:
        counts.add(
            key_counts(original, keys).select(
                *cols(keys), F.lit(0).cast("long").alias("added"), "n"
            ),
            {},
        )

    lines = lines.withColumn(_DAY, F.col("received_at").cast("date"))
    eligible_lines = lines if through is None else lines.filter(F.col(_DAY) <= through)
    versions = sorted(
        eligible_lines.groupBy(_DAY)
        .agg(checksum(["line_id", "received_at", "raw_line"]))
        .collect()
    )
    committed = dict(table.progress)
    pending = {
        day: version for day, version in versions if committed.get(str(day)) != version
    }

    if pending:
        _parse_daily_deliveries(
            parsed,
            lines,
            keys,
            {
                day: version
                for day, version in pending.items()
                if str(version) not in parsed.parts
            },
        )
        target_versions = committed | {
            str(day): version for day, version in pending.items()
        }
        with cached(
            _compute_daily_deltas(
                parsed, keys, committed.values(), target_versions.values()
            )
        ) as deltas:
            for day, version in pending.items():
                day_deltas = deltas.filter(F.col(_DAY) == day).select(
                    *cols(keys), F.col("n").alias("added"), "n"
                )
                counts.add(day_deltas, {str(day): version})
    parsed.drop_partitions(set(parsed.parts) - set(map(str, table.progress.values())))
    table.free_unused()
    return counts.read().filter("n > 0")


def _parse_daily_deliveries(
    parsed: Table, lines: DataFrame, keys: Sequence[str], versions: dict[date, int]
) -> None:
    """Parse and store each line's first delivery within each day in ``versions``, dropping the raw text."""
    if versions:
        first_deliveries = parse_lines(
            deduplicate_deliveries(
                lines.filter(F.col(_DAY).isin(list(versions))), _DAY
            ),
            keys,
        )
        version = F.create_map(
            *(F.lit(value) for entry in versions.items() for value in entry)
        )[F.col(_DAY)]
        df = first_deliveries.select(
            "line_id",
            _DAY,
            "outcome",
            *cols(keys),
            version.cast("long").alias(_EDITION)
        )
        parsed.replace_partitions(df, _EDITION, versions.values())


def _compute_daily_deltas(
    parsed: Table, keys: Sequence[str], before: Collection[int], after: Collection[int]
) -> DataFrame:
    """Return each day's count deltas as ``[day, *keys, n]`` when the ``after`` versions replace the ``before`` ones.

    A new version can contain an earlier delivery of a line already counted on another day; that count is retracted.
    """
    in_before = F.col("__was")
    in_after = F.col("__will")
    day = F.col(_DAY)
    flags = {
        "__was": F.col(_EDITION).isin(list(before)),
        "__will": F.col(_EDITION).isin(list(after)),
    }
    stored = parsed.read().withColumns(flags)
    changed = stored.filter(in_before != in_after)
    min_id, max_id = changed.agg(F.min("line_id"), F.max("line_id")).first()
    unchanged = prefilter_by_keys(
        stored.filter(in_before & in_after & F.col("line_id").between(min_id, max_id)),
        changed,
        ["line_id"],
    )

    # A line has at most two rows per day, which bounds the size of the collected list.
    delivery = make_struct(
        day=day,
        was=in_before,
        will=in_after,
        key=F.when(is_loaded(), F.struct(*cols(keys))),
    )
    deliveries = F.sort_array(F.collect_list(delivery))
    changed_days = F.collect_set(F.when(in_before != in_after, day))
    per_line = (
        changed.union(unchanged)
        .groupBy("line_id")
        .agg(deliveries.alias("deliveries"), changed_days.alias("days"))
    )

    def build_delta(applied_through: Column, sign: int) -> Column:
        active = F.filter(
            "deliveries",
            lambda row: F.when(row.day <= applied_through, row.will).otherwise(row.was),
        )
        return make_struct(key=F.get(active, 0)["key"], sign=F.lit(sign))

    line_days = per_line.select("deliveries", F.explode("days").alias(_DAY))
    deltas = line_days.select(
        _DAY,
        F.inline(F.array(build_delta(F.date_sub(day, 1), -1), build_delta(day, 1))),
    )
    net_deltas = (
        deltas.filter(F.col("key").isNotNull())
        .groupBy(_DAY, "key")
        .agg(F.sum("sign").alias("n"))
    )
    return (
        net_deltas.filter("n != 0")
        .select(_DAY, "key.*", "n")
        .sortWithinPartitions(_DAY)
    )
