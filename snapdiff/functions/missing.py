"""Detect and convert missing-value representations: null, a type-specific blank, or a column default."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from snapdiff.functions.columns import col


def blank_value(field: StructField, sentinel: Any = None) -> Column:
    """Return the column's placeholder for null: ``sentinel`` if given, else 0 for numbers and ``""`` for strings."""
    if sentinel is not None:
        return F.lit(sentinel).cast(field.dataType)
    if isinstance(field.dataType, NumericType):
        return F.lit(0).cast(field.dataType)
    if isinstance(field.dataType, StringType):
        return F.lit("")
    raise ValueError(
        f"column {field.name!r} of type {field.dataType.simpleString()} has no natural blank; name one"
    )


def null_as_blank(field: StructField, sentinel: Any = None) -> Column:
    return F.coalesce(col(field.name), blank_value(field, sentinel))


def blank_as_null(field: StructField, sentinel: Any = None) -> Column:
    return F.when(col(field.name) != blank_value(field, sentinel), col(field.name))


def looks_blank(field: StructField) -> Column:
    """Return true for numeric 0 and for strings that are empty or contain only spaces. Never null."""
    if isinstance(field.dataType, NumericType):
        return col(field.name).eqNullSafe(0)
    if isinstance(field.dataType, StringType):
        return F.trim(col(field.name)).eqNullSafe("")
    return F.lit(False)


def is_default(field: StructField, default: Any) -> Column:
    """Return true where the column equals ``default``, or always false if ``default`` is None. Never null."""
    if default is None:
        return F.lit(False)
    return col(field.name).eqNullSafe(F.lit(default).cast(field.dataType))


def is_missing(field: StructField, default: Any = None) -> Column:
    return col(field.name).isNull() | looks_blank(field) | is_default(field, default)


def missing_as_null(field: StructField, default: Any = None) -> Column:
    return F.when(~is_missing(field, default), col(field.name))
