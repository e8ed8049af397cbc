"""Argument and schema validation. All checks raise ``ValueError`` before any data is read."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructType,
    VariantType,
)


def check_option(name: str, value: object, allowed: Collection) -> None:
    if value not in allowed:
        raise ValueError(
            f"unknown {name} {value!r}; choose from {', '.join(map(str, allowed))}"
        )


def check_columns(
    df: DataFrame, names: Sequence[str], table_label: str = "the table"
) -> None:
    """Check that ``names`` is a non-empty list of distinct columns of ``df``."""
    if isinstance(names, str) or not names:
        raise ValueError("give a list of one or more column names")
    if len(set(names)) != len(names):
        raise ValueError(f"a column is named twice in {list(names)}")
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{table_label} lacks the columns {missing}")


def check_integer(df: DataFrame, name: str) -> None:
    check_columns(df, [name])
    if not isinstance(df.schema[name].dataType, IntegralType):
        raise ValueError(
            f"column {name!r} must be an integer, not {df.schema[name].dataType.simpleString()}"
        )


def check_keys(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    reserved: Collection[str] = (),
) -> None:
    """Check that both snapshots have ``keys`` with matching, comparable types and no reserved output column names."""
    check_columns(old_df, keys, "the original")
    check_columns(new_df, keys, "the replacement")
    for key in keys:
        old_type = old_df.schema[key].dataType
        new_type = new_df.schema[key].dataType
        if old_type.simpleString() != new_type.simpleString():
            raise ValueError(
                f"column {key!r} is {old_type.simpleString()} in the original "
                f"but {new_type.simpleString()} in the replacement"
            )
        if not _is_comparable(old_type):
            raise ValueError(
                f"column {key!r} of type {old_type.simpleString()} cannot be compared"
            )
        if key.lower() in reserved:
            raise ValueError(
                f"column {key!r} has the name of a result column; rename it"
            )


def check_same_schema(first: StructType, second: StructType) -> None:
    """Check that both schemas have the same column names and types, ignoring column order."""
    left, right = (
        {f"{field.name} {field.dataType.simpleString()}" for field in schema}
        for schema in (first, second)
    )
    if left != right:
        raise ValueError(
            f"the schemas differ: {sorted(left - right)} against {sorted(right - left)}"
        )


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
