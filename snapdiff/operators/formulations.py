"""Spark equivalents of common hand-written SQL comparison queries.

Use them to reproduce an existing report row for row during a migration. Each returns the same rows as its SQL,
including the flaws; ``methods`` documents those flaws and ``diff`` avoids them. Every formulation first aggregates the
snapshots by key, so its joins see one row per key and cannot be skewed by duplicates.

All return ``[*keys]`` for the ``keys`` question and ``[*keys, nc]`` for the others. ``nulls`` is ``strict`` for plain
``=``, or ``blank`` for ``=`` after coalescing null to 0 or the empty string.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import all_of, any_of, col, cols, quote_identifier
from snapdiff.functions.keys import is_all_null_key
from snapdiff.functions.missing import blank_as_null, blank_value
from snapdiff.operators.counting import key_counts
from snapdiff.operators.methods import method_answers
from snapdiff.operators.questions import QUESTIONS, answer_columns
from snapdiff.validation import check_keys, check_option

JOIN_NULL_RULES = ("strict", "blank")
SET_QUESTIONS = ("keys", "counts")


class CountedPair:
    """Per-key row counts of both snapshots, ready to join: ``new`` is ``[*keys, nc]``, ``old`` is ``[*old_keys, oc]``."""

    def __init__(self, old: DataFrame, new: DataFrame, keys: Sequence[str]):
        check_keys(old, new, keys, reserved=("oc", "nc"))
        self.keys = list(keys)
        self.old_keys = [f"__old{position}" for position in range(len(keys))]
        self.old = key_counts(old, keys, "oc").toDF(*self.old_keys, "oc")
        self.new = key_counts(new, keys, "nc")

    def matching(
        self,
        nulls: str,
        same_count: bool = False,
        resolve_new_col: Callable[[str], Column] = col,
    ) -> Column:
        """Build the join condition. ``resolve_new_col`` maps a column name to that column on the new side."""
        check_option("null rule", nulls, JOIN_NULL_RULES)
        conditions = [F.col("oc") == resolve_new_col("nc")] if same_count else []
        for key, old_key in zip(self.keys, self.old_keys):
            old_col = F.col(old_key)
            new_col = resolve_new_col(key)
            if nulls == "blank":
                fill_value = blank_value(self.new.schema[key])
                old_col = F.coalesce(old_col, fill_value)
                new_col = F.coalesce(new_col, fill_value)
            conditions.append(old_col == new_col)
        return all_of(conditions)

    def join(
        self, how: str, nulls: str = "strict", same_count: bool = False
    ) -> DataFrame:
        return self.new.join(self.old, self.matching(nulls, same_count), how)

    def lateral_join(
        self, nulls: str = "strict", same_count: bool = False
    ) -> DataFrame:
        """Left join using a correlated subquery, which Catalyst rewrites as an equi-join."""
        # Without the alias, a key name would resolve to the old side's column from before it was renamed.
        correlated_condition = self.matching(
            nulls,
            same_count,
            lambda name: F.col(f"__new.{quote_identifier(name)}").outer(),
        )
        return self.new.alias("__new").lateralJoin(
            self.old.filter(correlated_condition), how="left"
        )

    def looks_unmatched(self) -> Column:
        """Return the usual ``IS NULL`` check for unmatched outer join rows. It is also true for a matched all-null key."""
        return is_all_null_key(self.old_keys)


def by_outer_join(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    question: str,
    nulls: str = "strict",
) -> DataFrame:
    """Compare using a left join followed by a null check on the old side."""
    check_option("question", question, QUESTIONS)
    pair = CountedPair(old, new, keys)
    return _answer_from_outer_join(
        pair, pair.join("left", nulls, question == "counts"), question, nulls
    )


def by_lateral_join(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    question: str,
    nulls: str = "strict",
) -> DataFrame:
    """Compare using an outer lateral subquery and a null check on the old side. Equivalent to ``by_outer_join``."""
    check_option("question", question, QUESTIONS)
    pair = CountedPair(old, new, keys)
    return _answer_from_outer_join(
        pair, pair.lateral_join(nulls, question == "counts"), question, nulls
    )


def by_not_exists(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    question: str,
    nulls: str = "strict",
) -> DataFrame:
    """Compare using ``NOT EXISTS``, implemented as a left anti join."""
    check_option("question", question, SET_QUESTIONS)
    unmatched_df = CountedPair(old, new, keys).join(
        "left_anti", nulls, question == "counts"
    )
    return unmatched_df.select(*answer_columns(keys, question, F.col("nc")))


def by_not_in(
    old: DataFrame, new: DataFrame, keys: Sequence[str], question: str
) -> DataFrame:
    """Compare using one ``NOT IN`` per column: ANDed for ``keys``; ORed, including the count column, for ``counts``."""
    check_option("question", question, SET_QUESTIONS)
    return method_answers(old, new, keys, question, ["per_column"]).drop("method")


def by_except(
    old: DataFrame, new: DataFrame, keys: Sequence[str], question: str
) -> DataFrame:
    """Compare using ``EXCEPT``, the only formulation that is correct for all inputs."""
    check_option("question", question, SET_QUESTIONS)
    pair = CountedPair(old, new, keys)
    if question == "keys":
        return pair.new.drop("nc").subtract(pair.old.drop("oc"))
    return pair.new.subtract(pair.old)


def surplus_by_union(
    old: DataFrame, new: DataFrame, keys: Sequence[str], nulls: str = "strict"
) -> DataFrame:
    """Union the unmatched keys, with their full count, and the keys whose count grew, with their surplus.

    ``nulls`` applies to the first branch only. The second joins with ``=``, so it misses growth in keys containing null.
    """
    pair = CountedPair(old, new, keys)
    oc, nc = F.col("oc"), F.col("nc")
    unmatched_df = (
        pair.join("left", nulls)
        .filter(pair.looks_unmatched() & ~oc.eqNullSafe(nc))
        .select(*cols(keys), nc)
    )
    grown_df = (
        pair.join("inner").filter(oc < nc).select(*cols(keys), (nc - oc).alias("nc"))
    )
    # No need to deduplicate: each branch has a key at most once, and a surplus is always below the full count.
    return unmatched_df.union(grown_df)


def _answer_from_outer_join(
    pair: CountedPair, joined_df: DataFrame, question: str, nulls: str
) -> DataFrame:
    oc, nc = F.col("oc"), F.col("nc")
    is_reported = pair.looks_unmatched()
    reported_count = nc
    if question == "surplus":
        is_reported = (oc < nc) | (is_reported & ~oc.eqNullSafe(nc))
        reported_count = nc - F.when(oc < nc, oc).otherwise(0)
    elif nulls == "blank":
        is_reported &= any_of(
            blank_as_null(pair.new.schema[key]).isNotNull() for key in pair.keys
        )
    return joined_df.filter(is_reported).select(
        *answer_columns(pair.keys, question, reported_count)
    )
