"""What does the replacement have that the original lacks? The request has three different right answers.

``keys``
    the keys that the original does not have at all;
``counts``
    the keys that are new or whose number of rows changed in either direction, with their full new count;
``surplus``
    the keys that gained copies, with the number gained.

Each can be asked under three rules for nulls in a key.

``safe``
    null equals null and nothing else;
``strict``
    null is unknown, so a key that holds one never matches;
``blank``
    null equals the blank of its column, and the merged key is reported with null.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from snapdiff.functions.columns import col, cols, make_struct
from snapdiff.functions.keys import normalize_text, has_null_key
from snapdiff.functions.missing import blank_as_null, missing_as_null
from snapdiff.operators.counting import KeyAliases, is_changed, tally
from snapdiff.validation import check_columns, check_keys, check_option

QUESTIONS = ("keys", "counts", "surplus")
NULL_RULES = ("safe", "strict", "blank")


def diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    question: str,
    nulls: str = "safe",
    *,
    blanks: Mapping[str, Any] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Diff two snapshots in one mode. Return ``[*keys]`` for the ``keys`` mode, otherwise ``[*keys, nc]``.

    ``blanks`` sets the values that the ``blank`` rule uses for key columns that are neither numeric nor string.
    ``weight`` names the count column of pre-aggregated inputs.
    """
    check_option("question", question, QUESTIONS)
    check_keys(old, new, keys, reserved=() if question == "keys" else ("nc",))
    counts_df, aliases = _tally_with_null_rule(nulls, old, new, keys, blanks, weight)
    is_reported, reported_count = answer(question, F.col("oc"), F.col("nc"))
    return aliases.reveal(
        counts_df.filter(is_reported).select(
            *answer_columns(aliases.names, question, reported_count)
        )
    )


def diff_all(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    nulls: str = "safe",
    *,
    blanks: Mapping[str, Any] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Run all three diff modes in one pass. Return ``[question, *keys, n]``, where ``n`` is null for ``keys``."""
    check_keys(old, new, keys, reserved=("question", "n"))
    counts_df, aliases = _tally_with_null_rule(nulls, old, new, keys, blanks, weight)
    return aliases.reveal(answer_all(counts_df, aliases.names))


def differences(
    old: DataFrame, new: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the two-way diff: ``[*keys, oc, nc]`` for every key in either snapshot whose row counts differ."""
    return tally(old, new, keys, weight).filter(is_changed())


def answer(
    question: str, old_count: Column, new_count: Column
) -> tuple[Column, Column]:
    """Return the filter condition and the reported count expression for the diff mode ``question``."""
    if question == "keys":
        return (old_count == 0) & (new_count > 0), F.lit(None).cast("long")
    if question == "counts":
        return (new_count > 0) & (new_count != old_count), new_count
    return new_count > old_count, new_count - old_count


def answer_columns(
    keys: Sequence[str], question: str, reported_count: Column
) -> list[Column]:
    return (
        cols(keys) if question == "keys" else [*cols(keys), reported_count.alias("nc")]
    )


def answer_all(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``[question, *keys, n]``, with one row per key in ``counts_df`` and diff mode that reports it."""
    result_structs = []
    for question in QUESTIONS:
        is_reported, reported_count = answer(question, F.col("oc"), F.col("nc"))
        result_structs.append(
            make_struct(question=F.when(is_reported, question), n=reported_count)
        )
    return (
        counts_df.filter(is_changed())
        .select(*cols(keys), F.inline(F.array(*result_structs)))
        .filter(F.col("question").isNotNull())
        .select("question", *cols(keys), "n")
    )


def with_blanks_as_null(
    df: DataFrame, columns: Sequence[str], blanks: Mapping[str, Any] | None = None
) -> DataFrame:
    """Replace each column's blank value with null: 0, the empty string, or the value given in ``blanks``."""
    return _transform_columns(
        df, columns, lambda field: blank_as_null(field, (blanks or {}).get(field.name))
    )


def with_missing_as_null(
    df: DataFrame, columns: Sequence[str], defaults: Mapping[str, Any]
) -> DataFrame:
    """Replace missing-value placeholders with null: 0, strings of only spaces, and the column's default."""
    return _transform_columns(
        df, columns, lambda field: missing_as_null(field, defaults.get(field.name))
    )


def with_text_normalized(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize the string columns in ``columns`` so that comparisons ignore case and trailing spaces."""

    def normalize_field(field: StructField) -> Column:
        return (
            normalize_text(col(field.name))
            if isinstance(field.dataType, StringType)
            else col(field.name)
        )

    return _transform_columns(df, columns, normalize_field)


def _transform_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[StructField], Column]
) -> DataFrame:
    check_columns(df, columns)
    return df.withColumns({name: transform(df.schema[name]) for name in columns})


def _tally_with_null_rule(
    nulls: str,
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    blanks: Mapping[str, Any] | None,
    weight: str | None,
) -> tuple[DataFrame, KeyAliases]:
    check_option("null rule", nulls, NULL_RULES)
    if nulls == "blank":
        # Convert blanks to null before counting so that one key can never match several.
        old = with_blanks_as_null(old, keys, blanks)
        new = with_blanks_as_null(new, keys, blanks)
    aliases = KeyAliases(keys)
    counts_df = tally(aliases.hide(old), aliases.hide(new), aliases.names, weight)
    if nulls == "strict":
        counts_df = counts_df.withColumn(
            "oc", F.when(has_null_key(aliases.names), 0).otherwise(F.col("oc"))
        )
    return counts_df, aliases
