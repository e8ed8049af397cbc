"""Discovery of candidate keys for comparing snapshots."""

from collections.abc import Callable, Sequence
from itertools import combinations
from math import inf
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snapdiff.functions.columns import col, cols
from snapdiff.operators.counting import side_count_aggregates, tally
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.scratch import cached

MAX_COLUMNS = 16
SETS_PER_PASS = 32
# Columns whose combined cardinality is at most this add little selectivity to any column set.
LOW_CARDINALITY_THRESHOLD = 256

ColumnSet = tuple[str, ...]
DistinctCounts = tuple[int, int]

_UNBOUNDED = (inf, inf)


def find_minimal_keys(
    old: DataFrame, new: DataFrame, columns: Sequence[str], percent: int = 90
) -> DataFrame:
    """Find minimal approximate keys, returning ``[column_set, n_columns, old_distinct, new_distinct]``.

    A column set qualifies if, in both snapshots, its distinct count is at least ``percent`` percent of the distinct
    count of all ``columns``. The search runs bottom-up from single columns. It prunes supersets of qualifying sets,
    subsets of rejected sets, and sets for which the product of their parts' cardinalities is too low to qualify.
    String columns are counted by their integer hashes. Two counts per evaluated set are collected to the driver.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"name at most {MAX_COLUMNS} candidate columns; the number of sets doubles with each"
        )

    with cached(tally(old, new, columns)) as tally_df:
        total_counts = tally_df.agg(
            F.count_if(F.col("oc") > 0), F.count_if(F.col("nc") > 0)
        ).collect()[0]

        def qualifies(counts: DistinctCounts) -> bool:
            return all(
                100 * n_distinct >= percent * n_total
                for n_distinct, n_total in zip(counts, total_counts)
            )

        minimal_keys = _search_column_sets(
            *_hash_text_columns(tally_df, columns), columns, qualifies
        )

    rows = [
        (",".join(column_set), len(column_set), *counts)
        for column_set, counts in minimal_keys.items()
    ]
    schema = (
        "column_set STRING, n_columns INT, old_distinct BIGINT, new_distinct BIGINT"
    )
    return create_literal_df(old.sparkSession, rows, schema)


def _search_column_sets(
    tally_df: DataFrame,
    exact_counts: dict[ColumnSet, DistinctCounts],
    columns: Sequence[str],
    qualifies: Callable[[DistinctCounts], bool],
) -> dict[ColumnSet, DistinctCounts]:
    def count_in_batches(column_sets: Sequence[ColumnSet]) -> None:
        column_sets = [
            column_set for column_set in column_sets if column_set not in exact_counts
        ]
        for start in range(0, len(column_sets), SETS_PER_PASS):
            exact_counts.update(
                _count_distinct(tally_df, column_sets[start : start + SETS_PER_PASS])
            )

    count_in_batches([(name,) for name in columns])
    minimal_keys = {
        column_set: counts
        for column_set, counts in exact_counts.items()
        if qualifies(counts)
    }
    # Exact distinct counts, or upper bounds, for the column sets that do not qualify.
    rejected = {
        column_set: counts
        for column_set, counts in exact_counts.items()
        if column_set not in minimal_keys
    }

    supersets = [
        column_set
        for column_set, bound in _low_cardinality_supersets(rejected, columns).items()
        if qualifies(bound)
    ]
    count_in_batches(supersets)
    for column_set in (
        superset for superset in supersets if not qualifies(exact_counts[superset])
    ):
        for size in range(2, len(column_set) + 1):
            rejected.update(
                dict.fromkeys(combinations(column_set, size), exact_counts[column_set])
            )

    for size in range(2, len(columns) + 1):
        upper_bounds = {
            column_set: tuple(
                map(
                    min,
                    _upper_bound(column_set, rejected),
                    rejected.get(column_set, _UNBOUNDED),
                )
            )
            for column_set in combinations(columns, size)
            if all(subset in rejected for subset in combinations(column_set, size - 1))
        }
        count_in_batches(
            [
                column_set
                for column_set, bound in upper_bounds.items()
                if qualifies(bound)
            ]
        )
        for column_set, bound in upper_bounds.items():
            counts = exact_counts.get(column_set, bound)
            (minimal_keys if qualifies(counts) else rejected)[column_set] = counts
    return minimal_keys


def _hash_text_columns(
    tally_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[ColumnSet, DistinctCounts]]:
    """Replace each collision-free string column with its hash, and also return those columns' distinct counts.

    Collisions are detected with a second, independent hash.
    """
    string_cols = [
        name
        for name in columns
        if isinstance(tally_df.schema[name].dataType, StringType)
    ]
    if not string_cols:
        return tally_df, {}
    exploded = tally_df.select(
        "oc", "nc", F.posexplode(F.array(*cols(string_cols))).alias("position", "text")
    )
    secondary_hash = F.xxhash64(F.lit("witness"), "text")
    has_collision = (F.min(secondary_hash) != F.max(secondary_hash)).alias("shared")
    per_hash = exploded.groupBy("position", F.xxhash64("text")).agg(
        *side_count_aggregates(), has_collision
    )
    stats = per_hash.groupBy("position").agg(
        F.max("shared"), F.count_if(F.col("oc") > 0), F.count_if(F.col("nc") > 0)
    )
    exact_counts = {
        (string_cols[i],): (n_old, n_new)
        for i, collides, n_old, n_new in stats.collect()
        if not collides
    }
    return (
        tally_df.withColumns({name: F.xxhash64(col(name)) for (name,) in exact_counts}),
        exact_counts,
    )


def _low_cardinality_supersets(
    column_counts: dict[ColumnSet, DistinctCounts], columns: Sequence[str]
) -> dict[ColumnSet, DistinctCounts]:
    """Combine the low-cardinality columns with each other column, returning an upper bound for each resulting set.

    If such a set does not qualify, all of its subsets can be pruned.
    """
    low_cardinality_cols, bound = set(), (1, 1)
    for (name,), counts in sorted(column_counts.items(), key=lambda item: item[::-1]):
        if (
            max(next_bound := tuple(map(mul, bound, counts)))
            <= LOW_CARDINALITY_THRESHOLD
        ):
            low_cardinality_cols, bound = low_cardinality_cols | {name}, next_bound
    return {
        tuple(
            other for other in columns if other == name or other in low_cardinality_cols
        ): tuple(map(mul, bound, counts))
        for (name,), counts in column_counts.items()
        if name not in low_cardinality_cols and len(low_cardinality_cols) > 1
    }


def _upper_bound(
    column_set: ColumnSet, rejected: dict[ColumnSet, DistinctCounts]
) -> DistinctCounts:
    splits = [
        (
            rejected[(name,)],
            rejected[tuple(other for other in column_set if other != name)],
        )
        for name in column_set
    ]
    return tuple(
        min(col_counts[side] * rest_counts[side] for col_counts, rest_counts in splits)
        for side in range(2)
    )


def _count_distinct(
    tally_df: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, DistinctCounts]:
    group_cols = [
        name
        for name in tally_df.columns
        if any(name in column_set for column_set in column_sets)
    ]
    counts_df = (
        tally_df.groupingSets(
            [cols(column_set) for column_set in column_sets], *cols(group_cols)
        )
        .agg(
            F.array(*(F.grouping(col(name)) for name in group_cols)).alias("left_out"),
            F.max("oc"),
            F.max("nc"),
        )
        .groupBy("left_out")
        .agg(F.count_if(F.col("max(oc)") > 0), F.count_if(F.col("max(nc)") > 0))
    )
    counts = dict.fromkeys(column_sets, (0, 0))
    for grouping_flags, n_old, n_new in counts_df.collect():
        counts[
            tuple(
                name
                for name, excluded in zip(group_cols, grouping_flags)
                if not excluded
            )
        ] = (n_old, n_new)
    return counts
