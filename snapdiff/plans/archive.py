"""Maintenance of a daily snapshot archive: retention of old snapshots and repair after retried loads."""

from collections.abc import Sequence
from datetime import date, timedelta
from logging import getLogger

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, cols, total
from snapdiff.operators.checks import count_bad_ids
from snapdiff.operators.counting import key_counts
from snapdiff.operators.history import DATE, snapshot_dates
from snapdiff.operators.numbering import with_rank
from snapdiff.operators.skew import lookup_join, prefilter_by_keys
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.scratch import ScratchSpace
from snapdiff.sources.workspace import Table

LOADED_AT = "loaded_at"

_log = getLogger(__name__)


def archive_snapshots(
    archive: Table, history: DataFrame, input_signature: str | None = None
) -> None:
    """Write each snapshot in ``history`` to its own date partition of ``archive``, overwriting any existing one."""
    archive.replace_partitions(
        history, DATE, snapshot_dates(history), {"inputs": input_signature}
    )


def apply_retention(
    archive: Table, counts: Table, keys: Sequence[str], days: int
) -> None:
    """Roll up snapshots at least ``days`` days older than the latest into ``[snapshot_date, *keys, n]`` in ``counts``.

    Counts are written by date before any rows are dropped, so a restart neither loses nor duplicates them. Files
    written by another process are removed from the table but not deleted; a warning lists them.
    """
    if days < 1:
        raise ValueError("keep one day or more")
    dates = [date.fromisoformat(partition) for partition in archive.parts]
    expired = [day for day in dates if day + timedelta(days) <= max(dates)]
    rollup = key_counts(archive.read().filter(F.col(DATE).isin(expired)), [DATE, *keys])
    counts.create_if_absent(rollup.schema)
    if expired:
        counts.replace_partitions(rollup, DATE, expired)
    counts.free_unused()
    archive.drop_partitions(expired)
    if orphans := archive.unused_folders():
        _log.warning(
            "these folders of earlier runs are no longer read, and may be deleted: %s",
            ", ".join(orphans),
        )


def compute_retention_stats(archive: Table, counts: Table) -> DataFrame:
    """Return ``[snapshot_date, expired, stored_rows, counted_keys, counted_rows]``, scanning all archive files."""
    stored = (
        archive.spark.read.schema(archive.read().schema)
        .parquet(str(archive.folder))
        .select(DATE)
    )
    combined = stored.unionByName(
        counts.read().select(DATE, "n"), allowMissingColumns=True
    )
    return combined.groupBy(DATE).agg(
        (F.count("n") > 0).alias("expired"),
        F.count_if(F.col("n").isNull()).alias("stored_rows"),
        F.count("n").alias("counted_keys"),
        total("n").alias("counted_rows"),
    )


def repair(
    repaired: Table,
    quarantine: Table,
    history: DataFrame,
    keys: Sequence[str],
    id_col: str = "id",
) -> None:
    """Deduplicate ``history`` and reassign its null or conflicting ids.

    Overwrites ``repaired`` with ``[snapshot_date, id_col, source_id, *keys, loaded_at, n_loads]``. Rows with the same
    date, id and key are duplicate loads of one row: the earliest is kept, and the rest overwrite ``quarantine``. Rows
    without an id are legitimate copies and are all kept. Ordered by ``loaded_at``, key and id, the first row with a
    given id keeps it, and all others get new ids above that date's maximum.
    """
    source_id = col(id_col).cast("long").alias("source_id")
    df = history.select(DATE, source_id, *cols(keys), LOADED_AT)
    dedup_keys = [DATE, "source_id", *keys]
    has_id = F.col("source_id").isNotNull()
    grouped = df.filter(has_id).groupBy(*cols(dedup_keys))
    first_loads = grouped.agg(
        F.min(LOADED_AT).alias(LOADED_AT), F.count("*").alias("n_loads")
    )

    with ScratchSpace() as scratch:
        deduped = scratch.store(
            first_loads.union(df.filter(~has_id).withColumn("n_loads", F.lit(1)))
        )
        result = _assign_valid_ids(deduped, keys, scratch).withColumnRenamed(
            "__id", id_col
        )
        result = result.select(
            DATE, col(id_col), "source_id", *cols(keys), LOADED_AT, "n_loads"
        )
        if n_invalid := count_bad_ids(result, id_col, [DATE]):
            raise RuntimeError(
                f"{n_invalid} rows would still have a null or repeated {id_col}; nothing is published"
            )

        reloaded = deduped.filter("n_loads > 1").drop("n_loads")
        retained = prefilter_by_keys(
            deduped.filter(has_id).drop("n_loads"), reloaded, dedup_keys
        )
        duplicates = prefilter_by_keys(
            df.filter(has_id), reloaded, dedup_keys
        ).exceptAll(retained)
        quarantine.replace(duplicates.withColumnRenamed("source_id", id_col))
        repaired.replace(result)


def _assign_valid_ids(
    df: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``__id``, a non-null id that is unique per snapshot date. Only the rows that need a new id are sorted."""
    order_by = [LOADED_AT, *keys, "source_id"]
    id_keys = [DATE, "source_id"]
    sort_fields = [
        field for column in cols(order_by) for field in (column.isNull(), column)
    ]
    sort_key = F.struct(
        *(field.alias(f"part{index}") for index, field in enumerate(sort_fields))
    )
    grouped = df.dropna(subset="source_id").groupBy(*id_keys)
    id_counts = grouped.agg(F.min(sort_key).alias("__first"), F.count("*").alias("n"))
    conflicts, n_conflicts = scratch.store_with_count(
        id_counts.filter("n > 1").drop("n")
    )
    joined = lookup_join(df, conflicts, id_keys, "left", n_conflicts)
    keeps_id = F.col("source_id").isNotNull() & (
        F.col("__first").isNull() | (sort_key == F.col("__first"))
    )

    max_ids = df.groupBy(DATE).agg(F.coalesce(F.max("source_id"), F.lit(0))).collect()
    max_ids = F.broadcast(
        create_literal_df(df.sparkSession, max_ids, f"{DATE} DATE, __highest BIGINT")
    )
    ranked = with_rank(
        joined.filter(~keeps_id).drop("__first"),
        order_by,
        "__rank",
        scratch,
        within=[DATE],
    )
    renumbered = ranked.join(max_ids, DATE).withColumn(
        "__id", F.col("__highest") + F.col("__rank")
    )
    unchanged = joined.filter(keeps_id).withColumn("__id", F.col("source_id"))
    return unchanged.select(*cols(df.columns), "__id").union(
        renumbered.select(*cols(df.columns), "__id")
    )
