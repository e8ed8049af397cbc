"""Persisted key counts that let later comparisons avoid rescanning the snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.concurrency import map_concurrently
from snapdiff.functions.columns import cols
from snapdiff.operators.counting import NEW, OLD, key_counts, tally
from snapdiff.sources.scratch import cached
from snapdiff.sources.workspace import Table, Workspace


def write_side_counts(
    workspace: Workspace, side: str, snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite the ``old`` or ``new`` table with a snapshot's key counts and return them via ``read_side_counts``.

    Stored columns are prefixed with the side's initial, as in ``oid1, oid2, oc``, so the tables join without aliases.
    """
    counts = key_counts(snapshot, keys, "__copies")
    count_col = "c_" if "c" in map(str.lower, keys) else "c"
    workspace.table(side).replace(
        counts.toDF(*(side[0] + name for name in [*keys, count_col]))
    )
    return read_side_counts(workspace, side)


def read_side_counts(workspace: Workspace, side: str) -> DataFrame:
    """Read a side's stored counts as ``[*keys, n]``, ready for ``diff(..., weight="n")``."""
    stored = workspace.table(side).read()
    return stored.toDF(*(name[1:] for name in stored.columns[:-1]), "n")


def write_key_counts(
    workspace: Workspace, old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Write the key counts of both snapshots and return them by side."""
    snapshots = {OLD: old, NEW: new}

    def write_side(side: str) -> DataFrame:
        return write_side_counts(workspace, side, snapshots[side], keys)

    return dict(
        zip(snapshots, map_concurrently(workspace.spark, write_side, snapshots))
    )


def write_bucketed_counts(
    name: str, path: str, snapshot: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Write ``[*keys, n]`` as the new catalog table ``name`` in the new directory ``path``, bucketed by key.

    Two such tables with the same bucket count can be compared without a shuffle. A snapshot used in several
    comparisons, such as a daily one, is then shuffled only once, on write.
    """
    counts = key_counts(snapshot, keys).repartition(n_buckets, *cols(keys))
    counts.write.bucketBy(n_buckets, *keys).saveAsTable(
        name, format="parquet", path=path
    )
    return snapshot.sparkSession.table(name)


def merge_snapshot(
    counts: Table, log: Table, snapshot: DataFrame, keys: Sequence[str], name: str
) -> None:
    """Merge the snapshot identified by ``name`` into ``counts`` (``[*keys, n, previous_n, last_action]``).

    The first snapshot initializes the table. Each later one also appends its inserted, updated and deleted keys to
    ``log`` before ``counts`` changes. Both tables record the name, so the merge is idempotent, even if interrupted.
    """
    if name in counts.progress:
        return
    if not counts.exists:
        initial_counts = key_counts(snapshot, keys, "nc").withColumn(
            "oc", F.lit(0).cast("long")
        )
        counts.replace(_add_merge_actions(initial_counts, keys), {name: True})
        return

    incoming = snapshot.select(*cols(keys), F.lit(1).alias("n"))
    with cached(tally(counts.read(), incoming, keys, weight="n")) as tally_df:
        if name not in log.progress:
            log.append(
                _add_merge_actions(tally_df.filter("oc != nc"), keys).withColumn(
                    "merge", F.lit(name)
                ),
                {name: True},
            )
        counts.replace(
            _add_merge_actions(tally_df.filter("nc > 0"), keys), {name: True}
        )


def _add_merge_actions(tally_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    oc, nc = F.col("oc"), F.col("nc")
    action = (
        F.when(oc == 0, "inserted")
        .when(nc == 0, "deleted")
        .when(oc == nc, "kept")
        .otherwise("updated")
    )
    previous_count = F.when(oc > 0, oc)
    return tally_df.select(
        *cols(keys),
        nc.alias("n"),
        previous_count.alias("previous_n"),
        action.alias("last_action")
    )
