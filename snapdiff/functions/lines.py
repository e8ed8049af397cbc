"""Parse raw text lines of comma-separated 32-bit integers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions.columns import all_of

LOADED = "loaded"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Line format: field delimiter, null token and integer syntax.
SEPARATOR = ","
NULL_TOKEN = "NULL"
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def split_line(line: Column) -> Column:
    return F.split(line, SEPARATOR)


def get_field_text(fields: Column, position: int) -> Column:
    """Return the trimmed field at zero-based ``position``, or null if the line has too few fields."""
    return F.trim(F.get(fields, position))


def parse_int_field(text: Column) -> Column:
    """Parse a field as an integer, returning 0 if it is empty and null if it is invalid.

    The regex is checked first because a cast alone would also accept a plus sign, tabs and newlines.
    """
    return F.when(text == "", 0).when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def classify_line(fields: Column, values: Sequence[Column]) -> Column:
    """Classify a split line as ``LOADED``, ``BAD_SHAPE`` or ``BAD_VALUE``, given each expected field's parsed value."""
    is_valid = all_of(
        value.isNotNull() | (get_field_text(fields, i) == NULL_TOKEN)
        for i, value in enumerate(values)
    )
    return (
        F.when(~F.size(fields).eqNullSafe(len(values)), BAD_SHAPE)
        .when(is_valid, LOADED)
        .otherwise(BAD_VALUE)
    )
