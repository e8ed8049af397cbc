"""Helpers for building expressions over caller-supplied column names."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or backticks."""
    return F.col(quote_identifier(name))


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 instead of null when there is nothing to sum."""
    value = col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def coerce_to_same_type(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the named columns with a common type: unchanged if their types match, otherwise cast to string."""
    if len({df.schema[name].dataType.simpleString() for name in names}) == 1:
        return cols(names)
    return [column.cast("string") for column in cols(names)]


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (modulo 64) set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def make_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
