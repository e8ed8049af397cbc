"""Reproduce the results of common hand-written SQL comparisons and measure their errors against the correct result.

Each question can be written many ways in SQL (see ``formulations``), but they all reduce to six methods:

``safe``
    Null-safe equality, as in ``EXCEPT``. This is the correct result and the default behaviour of ``diff``.
``strict``
    A join on ``=``. A key containing a null never matches, so it is reported even if nothing changed.
``per_column``
    One ``NOT IN`` per column. It misses new combinations of existing values, and a null in the old snapshot stops
    that column's predicate from ever being true.
``blank``
    A join that coalesces null to 0 or the empty string. The counts still group nulls and blanks separately, so a key
    can have several *partners*: the old snapshot's keys that equal it after coalescing.
``guarded``
    ``blank`` written as an outer join. Its filter for the all-null key drops every key made up of nulls and blanks.
``split``
    The surplus as a union of unmatched keys, found by ``blank``, and keys whose count increased, found by ``strict``.

These defects are reproduced intentionally so that they can be measured. All methods are derived from a single tally,
so each snapshot is scanned once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import all_of, any_of, cols, make_struct, total
from snapdiff.functions.keys import has_null_key, is_all_null_key
from snapdiff.functions.missing import blank_as_null
from snapdiff.operators.counting import is_changed, tally
from snapdiff.operators.questions import QUESTIONS, answer, answer_columns
from snapdiff.operators.values import flag_unknown_values
from snapdiff.sources.scratch import ScratchSpace
from snapdiff.validation import check_keys, check_option

METHODS = {
    "keys": ("safe", "strict", "per_column", "blank", "guarded"),
    "counts": ("safe", "strict", "per_column", "blank", "guarded"),
    "surplus": ("safe", "strict", "blank", "split"),
}
_PARTNER_BASED_METHODS = {"blank", "guarded", "split"}


def method_answers(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    question: str,
    methods: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return each method's result rows as ``[method, *keys]``, plus ``nc`` unless ``question`` is ``keys``."""
    results_df = _with_method_results(old, new, keys, question, methods, weight)
    per_method = F.array(
        *(
            make_struct(method=F.lit(method), __numbers=_method_result_column(method))
            for method in methods
        )
    )
    return (
        results_df.select(*cols(keys), F.inline(per_method))
        .select("method", *cols(keys), F.explode("__numbers").alias("nc"))
        .select("method", *answer_columns(keys, question, F.col("nc")))
    )


def compare_methods(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    question: str,
    weight: str | None = None,
) -> DataFrame:
    """Compare each method with the correct result as multisets, returning ``[method, n_rows, n_missing, n_extra]``."""
    check_option("question", question, QUESTIONS)
    methods = METHODS[question]
    expected = F.get(_method_result_column("safe"), 0)
    totals_df = _with_method_results(old, new, keys, question, methods, weight).agg(
        *(
            total(F.size(_method_result_column(method))).alias(f"{method}_rows")
            for method in methods
        ),
        *(
            F.count_if(F.array_contains(_method_result_column(method), expected)).alias(
                f"{method}_right"
            )
            for method in methods
        ),
    )
    metrics = [
        make_struct(
            method=F.lit(method),
            n_rows=F.col(f"{method}_rows"),
            n_missing=F.col("safe_rows") - F.col(f"{method}_right"),
            n_extra=F.col(f"{method}_rows") - F.col(f"{method}_right"),
        )
        for method in methods
    ]
    return totals_df.select(F.inline(F.array(*metrics)))


def _method_result_column(method: str) -> Column:
    return F.col(f"__by_{method}")


def _with_method_results(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    question: str,
    methods: Sequence[str],
    weight: str | None,
) -> DataFrame:
    """Return the new snapshot's keys with an array per method, holding the count in each row it returns for the key."""
    check_option("question", question, QUESTIONS)
    for method in methods:
        check_option("method", method, METHODS[question])
    check_keys(old, new, keys, reserved=("method",))

    tally_df = tally(old, new, keys, weight)
    is_candidate = is_changed() | has_null_key(keys)
    if "per_column" in methods:
        tally_df, stats = _materialize_with_stats(tally_df, keys)
    df = tally_df
    if _PARTNER_BASED_METHODS.intersection(methods):
        df, is_candidate = _with_partner_counts(tally_df, keys), is_candidate | (
            F.size("__partners") > 1
        )
    df = df.filter((F.col("nc") > 0) & is_candidate)
    if "per_column" in methods:
        df = _with_not_in_flag(df, tally_df, stats, keys, question)
    result_cols = [
        _compute_method_result(df, keys, question, method).alias(f"__by_{method}")
        for method in methods
    ]
    return df.select(*cols(keys), *result_cols)


def _with_partner_counts(tally_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the counts of each key's partners, plus a separate column for the count of the all-null partner.

    Only keys containing a null or blank can have partners other than themselves, so only those are reshuffled. Each
    window partition holds the null/blank variants of one key, so it has at most ``2 ** len(keys)`` rows.
    """
    normalized_key = [blank_as_null(tally_df.schema[key]) for key in keys]
    # Referencing a count prevents predicate pushdown below the shuffle, so both branches can reuse the exchange.
    has_null_or_blank = F.when(
        F.col("oc") + F.col("nc") >= 0,
        any_of(value.isNull() for value in normalized_key),
    )
    key_window = Window.partitionBy(*normalized_key)
    old_count = F.when(F.col("oc") > 0, F.col("oc"))

    populated_df = tally_df.filter(~has_null_or_blank).withColumns(
        {
            "__partners": _singleton_array_if(F.col("oc") > 0, F.col("oc")),
            "__null_partner": F.lit(None).cast("long"),
        }
    )
    null_or_blank_df = tally_df.filter(has_null_or_blank).withColumns(
        {
            "__partners": F.collect_list(old_count).over(key_window),
            "__null_partner": F.max(F.when(is_all_null_key(keys), old_count)).over(
                key_window
            ),
        }
    )
    return populated_df.unionByName(null_or_blank_df)


def _materialize_with_stats(
    tally_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Materialize the tally and return it with each side's key count and the old side's null count per key column."""
    in_old = F.col("oc") > 0
    null_counts = {
        f"nulls{i}": F.count_if(in_old & value.isNull())
        for i, value in enumerate(cols(keys))
    }
    key_totals = {
        "old_keys": F.count_if(in_old),
        "new_keys": F.count_if(F.col("nc") > 0),
    }
    return ScratchSpace().store_with_figures(tally_df, **key_totals, **null_counts)


def _with_not_in_flag(
    df: DataFrame, tally_df: DataFrame, stats: dict, keys: Sequence[str], question: str
) -> DataFrame:
    """Add ``__not_in``, which indicates whether the key passes the ``NOT IN`` predicates.

    Spark's native ``NOT IN`` broadcasts its subquery regardless of size. To avoid that, the null semantics are resolved
    first, and only the columns with no nulls in the old snapshot are looked up, using regular joins.
    """
    if not stats["old_keys"]:
        return df.withColumn("__not_in", F.lit(True))
    non_null_cols = [key for i, key in enumerate(keys) if not stats[f"nulls{i}"]]
    if question == "keys" and len(non_null_cols) < len(keys):
        return df.withColumn("__not_in", F.lit(False))

    old = tally_df.filter("oc > 0")
    new = tally_df.filter("nc > 0")
    df, unknown_flags = flag_unknown_values(
        df, old, new, non_null_cols, stats["new_keys"]
    )
    predicates = [
        value.isNotNull() & is_unknown
        for value, is_unknown in zip(cols(non_null_cols), unknown_flags)
    ]
    if question == "keys":
        return df.withColumn("__not_in", all_of(predicates))

    # The distinct counts of an N-row table sum to at most N, so there are fewer than sqrt(2 * N) to broadcast.
    side_counts = [
        make_struct(nc=F.col(count_col), __unseen_count=F.lit(count_col == "nc"))
        for count_col in ("oc", "nc")
    ]
    counts_df = (
        tally_df.select(F.inline(F.array(*side_counts)))
        .groupBy("nc")
        .agg(F.every("__unseen_count").alias("__unseen"))
    )
    return df.join(F.broadcast(counts_df), "nc").withColumn(
        "__not_in", any_of([*predicates, F.col("__unseen")])
    )


def _compute_method_result(
    df: DataFrame, keys: Sequence[str], question: str, method: str
) -> Column:
    oc, nc = F.col("oc"), F.col("nc")
    if method in ("safe", "strict"):
        matched_count = (
            oc if method == "safe" else F.when(has_null_key(keys), 0).otherwise(oc)
        )
        is_reported, reported_count = answer(question, matched_count, nc)
        return _singleton_array_if(is_reported, F.coalesce(reported_count, nc))
    if method == "per_column":
        return _singleton_array_if(F.col("__not_in"), nc)

    partner_counts = F.col("__partners")
    null_partner_count = F.col("__null_partner")
    is_unmatched = F.size(partner_counts) == 0
    # After an outer join, a match on the all-null partner looks like no match, so it can yield the full count.
    if method == "split":
        has_increased = ~has_null_key(keys) & (oc > 0) & (oc < nc)
        return F.concat(
            _singleton_array_if(is_unmatched | (null_partner_count != nc), nc),
            _singleton_array_if(has_increased, nc - oc),
        )
    if question == "surplus":
        increases = F.transform(
            F.filter(partner_counts, lambda count: count < nc), lambda count: nc - count
        )
        return F.concat(
            _singleton_array_if(is_unmatched | (null_partner_count > nc), nc), increases
        )

    is_reported = (
        is_unmatched if question == "keys" else ~F.array_contains(partner_counts, nc)
    )
    if method == "guarded":
        is_reported &= any_of(blank_as_null(df.schema[key]).isNotNull() for key in keys)
    return _singleton_array_if(is_reported, nc)


def _singleton_array_if(condition: Column, value: Column) -> Column:
    return F.when(condition, F.array(value)).otherwise(F.array().cast("ARRAY<BIGINT>"))
