"""Low-cost jobs based on sketches, samples and fingerprints, to run before a full exact diff."""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.concurrency import map_concurrently
from snapdiff.operators import sketches
from snapdiff.operators.breakdowns import surplus_quantiles
from snapdiff.operators.counting import NEW, OLD, union_with_label, tally
from snapdiff.operators.ranges import (
    RangePartitioning,
    compare_fingerprints,
    differences_by_fingerprint,
    compute_fingerprints,
)
from snapdiff.plans.screening import find_definitely_new_keys, write_bloom_filter
from snapdiff.queries.shared import per_side_sql, tally_sql
from snapdiff.sources.dataset import KEYS, read_pair, read_table
from snapdiff.sources.signatures import compute_input_signature
from snapdiff.sources.workspace import Workspace

FINGERPRINT_RANGES = RangePartitioning("id1", width=256)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of old, new, combined, added and removed distinct keys in a single scan."""
    return sketches.estimate_overlap(*read_pair(spark, data_dir), KEYS)


def approx_history_similarity(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Store a small sketch of each archived snapshot and use the sketches to estimate pairwise key overlap."""
    sketch_table = Workspace(spark, workspace).table("snapshot_sketches")
    sketch_table.replace(
        sketches.build_snapshot_sketches(
            read_table(spark, data_dir, "snapshot_history"), KEYS
        )
    )
    return sketches.estimate_snapshot_similarities(sketch_table.read())


def screen_new_keys(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the old snapshot and use it to find the keys that are definitely new."""
    old_df, new_df = read_pair(spark, data_dir)
    filter_table = Workspace(spark, workspace).table("key_filter")
    write_bloom_filter(filter_table, old_df, KEYS)
    return find_definitely_new_keys(filter_table, new_df, KEYS)


APPROX_HEAVY_KEYS_SQL = per_side_sql(lambda table: f"""
        SELECT id1, id2, count(*) AS n, (SELECT count(*) FROM {table}) AS side_rows
        FROM {table} GROUP BY id1, id2 HAVING 500 * n >= (SELECT count(*) FROM {table})
    """)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (keys with at least 0.2% of a snapshot's rows) without counting every key."""
    heavy_hitters = map_concurrently(
        spark,
        lambda df: sketches.find_heavy_hitters(df, KEYS, share=0.002),
        read_pair(spark, data_dir),
    )
    return union_with_label(dict(zip((OLD, NEW), heavy_hitters)), "side")


APPROX_SURPLUS_QUANTILES_SQL = f"""
    SELECT per_mille, surplus, n_keys
    FROM (
        SELECT *, unnest([500, 900, 990, 999]) AS per_mille
        FROM (
            SELECT nc - oc AS surplus, row_number() OVER (ORDER BY nc - oc) AS position, count(*) OVER () AS n_keys
            FROM {tally_sql()} WHERE nc > oc
        )
    )
    WHERE position = ceil(per_mille * n_keys / 1000)
"""


def approx_surplus_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of surplus rows per key, for setting alert thresholds."""
    return surplus_quantiles(
        tally(*read_pair(spark, data_dir), KEYS), per_mille=[500, 900, 990, 999]
    )


def sample_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row counts for a deterministic 10% sample of keys, sampled consistently across both snapshots."""
    return sketches.compare_sampled_key_counts(
        *read_pair(spark, data_dir), KEYS, fraction=0.1
    )


def range_fingerprints(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Store each snapshot's fingerprints per id1 range (256 values each) and compare them to find changed ranges.

    Stored fingerprints are reused if the snapshot has not changed since they were written.
    """
    ws = Workspace(spark, workspace)
    snapshots = dict(zip((OLD, NEW), read_pair(spark, data_dir)))

    def get_or_compute_fingerprints(side: str) -> DataFrame:
        table = ws.table(f"{side}_fingerprints")
        input_signature = compute_input_signature(snapshots[side])
        if table.progress.get("inputs") != input_signature:
            table.replace(
                compute_fingerprints(snapshots[side], KEYS, FINGERPRINT_RANGES),
                {"inputs": input_signature},
            )
        return table.read()

    return compare_fingerprints(
        *map_concurrently(spark, get_or_compute_fingerprints, snapshots)
    )


DIFF_CHANGED_RANGES_SQL = f"SELECT * FROM {tally_sql()} WHERE oc <> nc"


def diff_changed_ranges(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute the exact two-way diff, counting keys only in the ranges whose fingerprints differ."""
    comparison_df = range_fingerprints(spark, data_dir, workspace)
    return differences_by_fingerprint(
        *read_pair(spark, data_dir), KEYS, FINGERPRINT_RANGES, comparison_df
    )
