"""Jobs that load, publish and maintain persisted tables.

Jobs that skip completed steps identify their snapshots with ``compute_input_signature`` and restart if one has changed.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.concurrency import map_concurrently
from snapdiff.functions.columns import total
from snapdiff.operators.counting import NEW, OLD, key_counts, union_with_label
from snapdiff.operators.questions import diff_all
from snapdiff.plans.counted_tables import (
    merge_snapshot,
    write_bucketed_counts,
    write_key_counts,
)
from snapdiff.plans.loading import append_with_identity, register_keys
from snapdiff.plans.publishing import (
    publish_if_complete,
    initialize_table,
    synchronize,
    upsert,
)
from snapdiff.plans.reconciliation import reconcile
from snapdiff.queries.breakdowns import UNMATCHED_ROWS_SQL
from snapdiff.queries.comparisons import all_diff_types_sql
from snapdiff.queries.shared import per_pair_sql, sides_sql, tally_sql
from snapdiff.session import get_shuffle_partitions
from snapdiff.sources.dataset import (
    INTEGER_PAIRS,
    KEYS,
    PAIRS,
    RECORD_KEYS,
    read_pair,
    read_pair_with_inferred_schema,
)
from snapdiff.sources.signatures import compute_input_signature
from snapdiff.sources.workspace import Workspace

_SNAPSHOTS_SQL = sides_sql(*PAIRS["drift"])

LOAD_WITH_IDENTITY_SQL = f"""
    SELECT row_number() OVER (ORDER BY side = 'new', s.id) AS id, if(side = 'old', 1, 2) AS load_no,
           s.id AS source_id, id1, id2
    FROM {_SNAPSHOTS_SQL} s
"""


def load_with_identity(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Create a table and append both snapshots, assigning gapless sequential ids across the two loads."""
    table = Workspace(spark, workspace).table("loads")
    table.create("id BIGINT, load_no INT, source_id BIGINT, id1 INT, id2 INT")
    for load_no, snapshot_df in enumerate(read_pair(spark, data_dir), 1):
        batch_df = snapshot_df.withColumnRenamed("id", "source_id").withColumn(
            "load_no", F.lit(load_no)
        )
        append_with_identity(table, batch_df, order_by="source_id")
    return table.read()


MATERIALIZE_COUNTS_SQL = (
    f"SELECT side, id1, id2, count(*) AS n FROM {_SNAPSHOTS_SQL} GROUP BY ALL"
)


def materialize_counts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Materialize both snapshots' key counts as the tables ``old`` and ``new``."""
    return union_with_label(
        write_key_counts(
            Workspace(spark, workspace), *read_pair(spark, data_dir), KEYS
        ),
        "side",
    )


DIFF_BUCKETED_COUNTS_SQL = all_diff_types_sql(tally_sql())


def diff_bucketed_counts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write both snapshots' counts as bucketed catalog tables and compute all three diff types without a shuffle."""
    ws = Workspace(spark, workspace)

    def write_counts(snapshot_df: DataFrame) -> DataFrame:
        name = f"snapdiff_counts_{uuid4().hex}"
        counts_df = write_bucketed_counts(
            name, ws.path(name), snapshot_df, KEYS, get_shuffle_partitions(spark)
        )
        # Drop only the temporary catalog entry: the data files remain, and the DataFrame retains the bucket spec.
        spark.sql(f"DROP TABLE {name}")
        return counts_df

    return diff_all(
        *map_concurrently(spark, write_counts, read_pair(spark, data_dir)),
        KEYS,
        weight="n",
    )


REPLACE_SNAPSHOT_SQL = per_pair_sql(lambda old_table, new_table: f"""
        SELECT coalesce(sum(oc - nc) FILTER (oc > nc), 0)::BIGINT AS lost_rows,
               lost_rows = 0 AND coalesce(sum(nc - oc), 0) > 0 AS replaced,
               coalesce(if(replaced, sum(nc), sum(oc)), 0)::BIGINT AS live_rows,
               if(replaced, count(*) FILTER (nc > 0), count(*) FILTER (oc > 0)) AS live_keys
        FROM {tally_sql(old_table, new_table)}
    """)


def replace_snapshot(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Overwrite each pair's live table with its replacement snapshot, only if rows were added and none were lost."""
    ws = Workspace(spark, workspace)

    def publish_pair(pair: str) -> DataFrame:
        old_df, new_df = read_pair(spark, data_dir, pair)
        live_table = ws.table(f"{pair}/live")
        lost_keys_table = ws.table(f"{pair}/lost_keys")
        signature = compute_input_signature(old_df, new_df)
        initialize_table(live_table, old_df, signature)
        decision = publish_if_complete(
            live_table, lost_keys_table, new_df, KEYS, name=signature
        )
        return key_counts(live_table.read(), KEYS).agg(
            F.lit(decision.lost_rows).cast("long").alias("lost_rows"),
            F.lit(decision.replaced).alias("replaced"),
            total("n").alias("live_rows"),
            F.count("*").alias("live_keys"),
        )

    return union_with_label(
        dict(zip(INTEGER_PAIRS, map_concurrently(spark, publish_pair, INTEGER_PAIRS))),
        "pair",
    )


REGISTER_NEW_KEYS_SQL = f"""
    SELECT row_number() OVER (ORDER BY side = 'new', id) AS key_id, id1, id2, side
    FROM (FROM {_SNAPSHOTS_SQL} QUALIFY row_number() OVER (PARTITION BY id1, id2 ORDER BY side = 'new', id) = 1)
"""


def register_new_keys(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain a registry of all keys seen so far, assigning sequential surrogate ids to new keys."""
    registry_table = Workspace(spark, workspace).table("key_register")
    for side, snapshot_df in zip((OLD, NEW), read_pair(spark, data_dir)):
        register_keys(registry_table, snapshot_df, KEYS, side)
    return registry_table.read()


SYNC_SNAPSHOT_SQL = f"""
    WITH leftovers AS ({UNMATCHED_ROWS_SQL})
    SELECT id, id1, id2 FROM original_data WHERE id NOT IN (SELECT id FROM leftovers WHERE side = 'old')
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM original_data) + row_number() OVER (ORDER BY id), id1, id2
    FROM leftovers WHERE side = 'new'
"""


def sync_snapshot(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync the stored original to the replacement with minimal deletes and inserts, preserving retained rows' ids."""
    old_df, new_df = read_pair(spark, data_dir)
    ws = Workspace(spark, workspace)
    target_table = ws.table("target")
    signature = compute_input_signature(old_df, new_df)
    initialize_table(target_table, old_df, signature)
    synchronize(target_table, ws.table("change_set"), new_df, name=signature)
    return target_table.read()


MERGE_COUNTS_SQL = f"""
    SELECT id1, id2, nc AS n, nullif(oc, 0) AS previous_n,
           CASE oc WHEN 0 THEN 'inserted' WHEN nc THEN 'kept' ELSE 'updated' END AS last_action
    FROM {tally_sql()} WHERE nc > 0
"""


def merge_counts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Merge the replacement snapshot into the original's stored key counts, logging every insert, update and delete."""
    ws = Workspace(spark, workspace)
    snapshots = read_pair(spark, data_dir)
    counts_table = ws.table("counts")
    log_table = ws.table("merge_log")
    signature = compute_input_signature(*snapshots)
    step_names = [f"{role} {signature}" for role in ("original", "replacement")]
    if step_names[0] not in counts_table.progress:
        log_table.drop()
        counts_table.drop()
    for step_name, snapshot_df in zip(step_names, snapshots):
        merge_snapshot(counts_table, log_table, snapshot_df, KEYS, step_name)
    return counts_table.read()


UPSERT_RECORDS_SQL = f"""
    SELECT key1, key2, side, id AS source_id, title, amount, updated_at
    FROM {sides_sql(*PAIRS["records"])}
    QUALIFY row_number() OVER (PARTITION BY key1, key2 ORDER BY updated_at DESC NULLS LAST, side = 'old', id DESC) = 1
"""


def upsert_records(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert replacement records into the stored original, keeping the latest version of each key by ``updated_at``."""
    old_df, new_df = read_pair(spark, data_dir, "records")
    target_table = Workspace(spark, workspace).table("records")
    if not target_table.exists:
        upsert(target_table, old_df, RECORD_KEYS, version="updated_at", side=OLD)
    upsert(target_table, new_df, RECORD_KEYS, version="updated_at", side=NEW)
    return target_table.read().select(
        *RECORD_KEYS, "side", "source_id", "title", "amount", "updated_at"
    )


RECONCILIATION_REPORT_SQL = per_pair_sql(lambda old_table, new_table: f"""
        SELECT coalesce(sum(oc), 0)::BIGINT AS old_rows, coalesce(sum(nc), 0)::BIGINT AS new_rows,
               count(*) FILTER (oc = 0) AS keys_added, count(*) FILTER (nc = 0) AS keys_removed,
               count(*) FILTER (0 < oc AND oc < nc) AS keys_grown, count(*) FILTER (0 < nc AND nc < oc) AS keys_shrunk,
               count(*) FILTER (oc = nc) AS keys_same,
               coalesce(sum(nc - oc) FILTER (nc > oc), 0)::BIGINT AS surplus_rows,
               coalesce(sum(oc - nc) FILTER (oc > nc), 0)::BIGINT AS lost_rows
        FROM {tally_sql(old_table, new_table)}
    """)


def reconciliation_report(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Validate each snapshot pair, write its diff results and return one summary row per pair. Runs are resumable."""
    snapshots = map_concurrently(
        spark,
        lambda pair: read_pair_with_inferred_schema(spark, data_dir, pair),
        INTEGER_PAIRS,
    )
    return reconcile(
        Workspace(spark, workspace), dict(zip(INTEGER_PAIRS, snapshots)), KEYS
    )
