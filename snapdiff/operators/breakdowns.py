"""Aggregations over a tally that show the location and size of the differences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, cols, coerce_to_same_type, make_struct
from snapdiff.operators.counting import is_changed, lost_rows, surplus_rows
from snapdiff.sources.literals import create_literal_df


def roll_up_changes(tally_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate surplus and lost rows per value of each key column, with a grand total under ``grouped_by = 'all'``.

    Both are computed per key before summing, so one key's surplus cannot cancel out another key's loss.
    """
    groupings = [*zip(keys, coerce_to_same_type(tally_df, keys)), ("all", F.lit(None))]
    metrics = {
        "old_rows": F.col("oc"),
        "new_rows": F.col("nc"),
        "changed_keys": is_changed().cast("long"),
        "surplus_rows": surplus_rows(),
        "lost_rows": lost_rows(),
    }
    exploded_df = tally_df.select(
        F.inline(
            F.array(
                *(
                    make_struct(grouped_by=F.lit(name), group_value=value)
                    for name, value in groupings
                )
            )
        ),
        *(value.alias(name) for name, value in metrics.items()),
    )
    # A row of zeros keeps the grand total in the result when both snapshots are empty.
    zeros_df = create_literal_df(
        tally_df.sparkSession, [("all", None, *[0] * len(metrics))], exploded_df.schema
    )
    return (
        exploded_df.union(zeros_df)
        .groupBy("grouped_by", "group_value")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def top_surplus(
    tally_df: DataFrame, keys: Sequence[str], within: str, places: int
) -> DataFrame:
    """Return the top keys by surplus for each value of ``within``, as ``[within, place, *other keys, oc, nc, surplus]``.

    Ties are broken by ascending key, nulls last. Spark applies the limit in every task before the shuffle, so even for
    a value shared by many keys, each task shuffles only ``places`` rows.
    """
    other_keys = cols(key for key in keys if key != within)
    rank_window = Window.partitionBy(col(within)).orderBy(
        F.desc("surplus"), *(key.asc_nulls_last() for key in other_keys)
    )
    return (
        tally_df.withColumn("surplus", surplus_rows())
        .filter(F.col("surplus") > 0)
        .select(
            col(within),
            F.row_number().over(rank_window).alias("place"),
            *other_keys,
            "oc",
            "nc",
            "surplus",
        )
        .filter(F.col("place") <= places)
    )


def count_matrix(tally_df: DataFrame) -> DataFrame:
    """Count keys per count pair, as ``[oc, nc, n_keys]``. A duplicate load shows as many keys with ``nc = 2 * oc``."""
    return tally_df.groupBy("oc", "nc").agg(F.count("*").alias("n_keys"))


def surplus_quantiles(tally_df: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    """Return surplus quantiles over the ``n_keys`` keys that gained rows, as ``[per_mille, surplus, n_keys]``.

    The distinct surplus values sum to at most the new snapshot's N rows, so their histogram has fewer than sqrt(2 * N)
    rows. This makes it both exact and cheaper than a quantile sketch.
    """
    surplus_df = tally_df.select(surplus_rows().alias("surplus")).filter(
        F.col("surplus") > 0
    )
    histogram_df = surplus_df.groupBy("surplus").agg(F.count("*").alias("here"))
    surplus_window = Window.orderBy("surplus")
    cumulative_df = histogram_df.withColumns(
        {
            "through": F.sum("here").over(surplus_window),
            "n_keys": F.sum("here").over(
                surplus_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    rank = F.greatest(F.expr("(per_mille * n_keys + 999) DIV 1000"), F.lit(1))
    return (
        cumulative_df.withColumn("per_mille", F.explode(F.lit(list(per_mille))))
        .filter(rank.between(F.col("through") - F.col("here") + 1, F.col("through")))
        .select("per_mille", "surplus", "n_keys")
    )
