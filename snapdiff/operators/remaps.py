"""Handle key values that were remapped between two snapshots.

A remap log has three columns, in this order: an increasing sequence number, the old value and the new value. Entries
in which either value is null are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, cols, total
from snapdiff.operators.counting import key_counts, tally
from snapdiff.operators.graphs import resolve_chains, connected_components
from snapdiff.operators.questions import differences
from snapdiff.operators.skew import (
    can_broadcast,
    profile_skew,
    null_safe_join,
    salted_join,
)
from snapdiff.validation import check_keys


def resolve_final_values(remap_log: DataFrame) -> DataFrame:
    """Resolve each remapped value to its final value, following the latest log entry at each hop.

    Return ``[old_value, final_value, hops, loops]``. ``loops`` flags the values that are in a cycle or lead into one;
    these have no final value.
    """
    edges_df = (
        _valid_remap_entries(remap_log)
        .groupBy(F.col("before").alias("node"))
        .agg(F.max_by("after", "sequence").alias("target"))
    )
    return resolve_chains(edges_df).select(
        F.col("node").alias("old_value"),
        F.col("target").alias("final_value"),
        F.col("hops").cast("int").alias("hops"),
        F.col("target").isNull().alias("loops"),
    )


def differences_after_remaps(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    remap_col: str,
    remap_log: DataFrame,
) -> DataFrame:
    """Compute ``differences`` after mapping the key column ``remap_col`` of ``old`` to its final values.

    Row counts are summed for keys that merge.
    """
    check_keys(old, new, keys)
    mapping_df = (
        resolve_final_values(remap_log)
        .filter("hops > 0")
        .select("old_value", "final_value")
        .toDF(remap_col, "__final")
    )
    old, new = (df.select(*cols(keys), F.lit(1).alias("__copies")) for df in (old, new))
    if can_broadcast(mapping_df.count()):
        joined_df = null_safe_join(old, F.broadcast(mapping_df), [remap_col], "left")
    else:
        counts_df = key_counts(old, keys, "__copies")
        joined_df = salted_join(
            counts_df, mapping_df, [remap_col], "left", profile_skew(old, [remap_col])
        )
    return differences(
        joined_df.withColumn(remap_col, F.coalesce("__final", col(remap_col))),
        new,
        keys,
        "__copies",
    )


def totals_by_remap_component(
    old: DataFrame, new: DataFrame, remap_col: str, remap_log: DataFrame
) -> DataFrame:
    """Return ``[family, n_values, old_rows, new_rows]`` for each connected component of the remap log.

    ``family`` is the component's lowest value. Remapping only moves rows within a component, so its totals show real
    gains and losses regardless of which entries were applied.
    """
    components_df = connected_components(
        _valid_remap_entries(remap_log).select("before", "after")
    )
    counts_df = tally(old, new, [remap_col]).toDF("node", "oc", "nc")
    return (
        components_df.join(counts_df, "node", "left")
        .groupBy(F.col("component").alias("family"))
        .agg(
            F.count("*").alias("n_values"),
            total("oc").alias("old_rows"),
            total("nc").alias("new_rows"),
        )
    )


def _valid_remap_entries(remap_log: DataFrame) -> DataFrame:
    return remap_log.toDF("sequence", "before", "after").filter(
        F.col("before").isNotNull() & F.col("after").isNotNull()
    )
