"""Normalization and fuzzy comparison of two values from the same column."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from snapdiff.functions.keys import lower_case
from snapdiff.functions.missing import missing_as_null

SAME = "same"
BOTH_MISSING = "both_missing"
CLOSE = "close"
DIFFERENT = "different"

CLOSE_NUMBER_TOLERANCE = 0.1
# All Unicode whitespace characters.
WHITESPACE = "".join(
    filter(str.isspace, map(chr, [*range(0x1C), *range(0x20, 0x3001)]))
)
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def nearly_equal(left: Column, right: Column, tolerance: float) -> Column:
    """Return true if the values are equal, both null, or finite and within a relative ``tolerance``. Never null.

    The tolerance is relative to the larger magnitude.
    """
    max_magnitude = F.greatest(F.abs(left), F.abs(right))
    # Spark orders NaN above infinity, so a single comparison excludes both.
    within_tolerance = (max_magnitude < float("inf")) & (
        F.abs(left - right) <= tolerance * max_magnitude
    )
    return left.eqNullSafe(right) | F.coalesce(within_tolerance, F.lit(False))


def trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def canonical(field: StructField, default: Any = None) -> Column:
    """Normalize what varies between systems: case, surrounding whitespace, float precision, missing-value markers."""
    value = missing_as_null(field, default)
    if isinstance(field.dataType, StringType):
        return F.nullif(lower_case(trim_whitespace(value)), F.lit(""))
    if isinstance(field.dataType, DoubleType):
        return value.cast("float")
    return value


def comparison_level(before: Column, after: Column, data_type: DataType) -> Column:
    """Classify two canonical values as ``SAME``, ``BOTH_MISSING``, ``CLOSE`` or ``DIFFERENT``.

    Returns null if exactly one value is missing. ``CLOSE`` indicates a plausible edit: strings that share at least half
    their distinct words, numbers within 10%, or a date or timestamp that increased.
    """
    is_close = F.lit(False)
    if isinstance(data_type, StringType):
        old_words, new_words = (
            F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
            for text in (before, after)
        )
        is_close = 2 * F.size(F.array_intersect(old_words, new_words)) >= F.greatest(
            F.size(old_words), F.size(new_words), F.lit(1)
        )
    elif isinstance(data_type, NumericType):
        is_close = nearly_equal(
            before.cast("double"), after.cast("double"), CLOSE_NUMBER_TOLERANCE
        )
    elif isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        is_close = after > before
    return (
        F.when(before == after, SAME)
        .when(before.eqNullSafe(after), BOTH_MISSING)
        .when(before != after, F.when(is_close, CLOSE).otherwise(DIFFERENT))
    )
