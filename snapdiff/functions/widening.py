"""Lossless type widening for pairs of numeric, datetime or string values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FLOAT_TYPES = (FloatType(), DoubleType())
_DATETIME_TYPES = (DateType(), TimestampNTZType(), TimestampType())
_MAX_DECIMAL_PRECISION = 38
# A float is treated as an exact decimal if it has at most this many fractional bits and its integer part fits 64 bits.
_FLOAT_DECIMAL_SCALE = 18


def common_type(left: DataType, right: DataType) -> DataType | None:
    """Return the narrowest type that holds all values of both, or None unless both are numeric, datetime or string.

    Numeric types with no lossless common numeric type, such as decimal and double, fall back to string.
    """
    dtypes = (left, right)
    if all(isinstance(dtype, StringType) for dtype in dtypes):
        return StringType()
    if all(dtype in _DATETIME_TYPES for dtype in dtypes):
        return max(dtypes, key=_DATETIME_TYPES.index)
    if not all(isinstance(dtype, NumericType) for dtype in dtypes):
        return None
    if left == right:
        return left
    if all(dtype in _INTEGER_DIGITS for dtype in dtypes):
        return max(dtypes, key=_INTEGER_DIGITS.get)
    if any(dtype in _FLOAT_TYPES for dtype in dtypes):
        fits_double = all(
            dtype in _FLOAT_TYPES
            or _INTEGER_DIGITS.get(dtype, _MAX_DECIMAL_PRECISION) <= 10
            for dtype in dtypes
        )
        return DoubleType() if fits_double else StringType()
    scale = max(getattr(dtype, "scale", 0) for dtype in dtypes)
    precision = scale + max(
        _INTEGER_DIGITS.get(dtype) or dtype.precision - dtype.scale for dtype in dtypes
    )
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_PRECISION
        else StringType()
    )


def widen_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` from ``source_type`` to a ``target_type`` returned by ``common_type``."""
    if isinstance(source_type, NumericType) and isinstance(target_type, StringType):
        return (
            _format_float(value.cast("double"))
            if source_type in _FLOAT_TYPES
            else _format_exact_number(value)
        )
    return value.cast(target_type)


def _format_exact_number(number: Column) -> Column:
    return F.regexp_replace(
        number.try_cast("string"), r"\.0*$|(\.[0-9]*[1-9])0*$", "$1"
    )


def _format_float(number: Column) -> Column:
    """Format ``number`` as an exact decimal string if possible, otherwise as a rounded one prefixed with ``~``."""
    scaled_fraction = number % 1 * 2**_FLOAT_DECIMAL_SCALE
    integer_part = number.try_cast("long").cast("decimal(19, 0)")
    fractional_part = scaled_fraction.try_cast("decimal(6, 0)") * F.lit(
        Decimal(2) ** -_FLOAT_DECIMAL_SCALE
    )
    exact = F.when(
        scaled_fraction % 1 == 0,
        integer_part
        + fractional_part.cast(DecimalType(_FLOAT_DECIMAL_SCALE, _FLOAT_DECIMAL_SCALE)),
    )
    return F.coalesce(
        _format_exact_number(exact), F.concat(F.lit("~"), number.cast("string"))
    )
