"""Compare snapshots across schema changes: added, dropped, renamed or widened columns.

Columns and struct fields are matched by name, never by position. Each pair is compared in a type that represents both
sides' values losslessly, so a schema change alone neither creates nor hides a difference: a float can differ from the
double that prints the same, and a date equals the timestamp at its midnight. A null struct equals a struct whose fields
are all null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from snapdiff.functions.columns import col, cols
from snapdiff.functions.widening import common_type, widen_value
from snapdiff.sources.literals import create_literal_df
from snapdiff.validation import check_columns

SCHEMA_CHANGES_SCHEMA = "column_name STRING, change STRING, old_name STRING, old_type STRING, new_type STRING"
# Maximum number of column pairs to compare in one scan.
PAIRS_PER_PASS = 200

ColumnConverter = Callable[[Column], Column]


class SchemaAlignment(NamedTuple):
    """Both snapshots projected to their comparable columns, under the new names, and a report of schema changes."""

    old: DataFrame
    new: DataFrame
    # ``change`` is one of ``added``, ``dropped``, ``renamed``, ``widened``, ``retyped`` or ``not_comparable``.
    report: DataFrame


def align_schemas(
    old: DataFrame, new: DataFrame, renames: Mapping[str, str] | None = None
) -> SchemaAlignment:
    """Align both snapshots to a common schema.

    ``renames`` maps old names to new ones, with dotted paths such as ``box.width`` for struct fields. Raises
    ``ValueError`` if a rename refers to a missing column or gives two columns the same name.
    """
    matcher = _SchemaMatcher(renames or {})
    mappings = matcher.of_fields(old.schema, new.schema, "", "")
    if unknown_columns := sorted(matcher.renames.keys() - matcher.applied):
        raise ValueError(f"the original lacks the renamed columns {unknown_columns}")
    return SchemaAlignment(
        old.select(*(mapping.from_old(col) for mapping in mappings)),
        new.select(*(mapping.from_new(col) for mapping in mappings)),
        create_literal_df(
            old.sparkSession, matcher.changes, SCHEMA_CHANGES_SCHEMA
        ).coalesce(1),
    )


def find_renamed_columns(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Detect renames by comparing each dropped column with each added column of a compatible type.

    Return ``[old_column, new_column, n_compared, n_equal, renamed]``. A pair is compared on the keys that have exactly
    one row in each snapshot, wherever either value is non-null. It is flagged as ``renamed`` if it matches on more than
    half of those keys, and more often than any other pair that includes either column.
    """
    check_columns(old, keys, "the original")
    check_columns(new, keys, "the replacement")
    dropped = [field for field in old.schema if field.name not in new.columns]
    added = [field for field in new.schema if field.name not in old.columns]
    pairs = [
        (old_field, new_field)
        for old_field, new_field in product(dropped, added)
        if common_type(old_field.dataType, new_field.dataType)
    ]

    match_counts = {}
    for start in range(0, len(pairs), PAIRS_PER_PASS):
        match_counts |= _count_column_matches(
            old, new, keys, pairs[start : start + PAIRS_PER_PASS]
        )

    def is_renamed(names: tuple[str, str], n_compared: int, n_equal: int) -> bool:
        competing_counts = (
            counts[1]
            for other, counts in match_counts.items()
            if (other[0] == names[0]) != (other[1] == names[1])
        )
        return 2 * n_equal > n_compared and all(
            n_equal > count for count in competing_counts
        )

    rows = [
        (*names, *counts, is_renamed(names, *counts))
        for names, counts in match_counts.items()
    ]
    schema = "old_column STRING, new_column STRING, n_compared BIGINT, n_equal BIGINT, renamed BOOLEAN"
    return create_literal_df(old.sparkSession, rows, schema)


def _count_column_matches(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    pairs: Sequence[tuple[StructField, StructField]],
) -> dict[tuple[str, str], tuple[int, int]]:
    """Return ``(n_compared, n_equal)`` key counts for each column pair, computed without a join."""
    key_mappings = _SchemaMatcher({}).of_fields(
        *(df.select(*cols(keys)).schema for df in (old, new)), "", ""
    )
    if len(key_mappings) < len(keys):
        raise ValueError(
            f"the key columns {list(keys)} are of unlike kinds in the two snapshots"
        )
    old_key = F.struct(*(mapping.from_old(col) for mapping in key_mappings))
    new_key = F.struct(*(mapping.from_new(col) for mapping in key_mappings))
    old_values, new_values = (
        F.struct(*cols(dict.fromkeys(field.name for field in side)))
        for side in zip(*pairs)
    )

    combined_df = old.select(old_key.alias("key"), old_values.alias("old")).unionByName(
        new.select(new_key.alias("key"), new_values.alias("new")),
        allowMissingColumns=True,
    )
    is_one_to_one = ((F.count("old") == 1) & (F.count("new") == 1)).alias("sole")
    matched_df = (
        combined_df.groupBy("key")
        .agg(
            is_one_to_one, *(F.first(side, True).alias(side) for side in ("old", "new"))
        )
        .filter("sole")
    )

    def count_matches(old_field: StructField, new_field: StructField) -> Column:
        target_type = common_type(old_field.dataType, new_field.dataType)
        old_value = widen_value(
            F.col("old")[old_field.name], old_field.dataType, target_type
        )
        new_value = widen_value(
            F.col("new")[new_field.name], new_field.dataType, target_type
        )
        return F.array(
            F.count(F.coalesce(old_value, new_value)),
            F.count_if(old_value == new_value),
        )

    counts_row = matched_df.agg(*(count_matches(*pair) for pair in pairs)).first()
    return {
        (old_field.name, new_field.name): tuple(counts)
        for (old_field, new_field), counts in zip(pairs, counts_row)
    }


class _ColumnMapping(NamedTuple):
    name: str
    old_name: str
    convert_old: ColumnConverter
    convert_new: ColumnConverter

    def from_old(self, get_field: Callable[[str], Column]) -> Column:
        return self.convert_old(get_field(self.old_name)).alias(self.name)

    def from_new(self, get_field: Callable[[str], Column]) -> Column:
        return self.convert_new(get_field(self.name)).alias(self.name)


class _SchemaMatcher:
    """Recursively matches the fields of two schemas and records their differences in ``changes``."""

    def __init__(self, renames: Mapping[str, str]):
        self.renames = renames
        self.applied: set[str] = set()
        self.changes: list[tuple] = []

    def of_fields(
        self, old: StructType, new: StructType, old_prefix: str, new_prefix: str
    ) -> list[_ColumnMapping]:
        old_fields_by_new_name = {}
        for field in old:
            path, name = old_prefix + field.name, field.name
            if path in self.renames:
                name = self.renames[path].removeprefix(new_prefix)
                self.applied.add(path)
                if name not in new.names:
                    raise ValueError(
                        f"the replacement lacks the column {new_prefix + name!r} that {path!r} became"
                    )
            if name in old_fields_by_new_name:
                raise ValueError(
                    f"the renames give two columns the name {new_prefix + name!r}"
                )
            old_fields_by_new_name[name] = field
            if name not in new.names:
                self.changes.append(
                    (path, "dropped", path, field.dataType.simpleString(), None)
                )

        mappings = []
        for field in new:
            path = new_prefix + field.name
            old_field = old_fields_by_new_name.get(field.name)
            if old_field is None:
                self.changes.append(
                    (path, "added", None, None, field.dataType.simpleString())
                )
                continue
            if old_field.name != field.name:
                self._note(
                    "renamed",
                    old_field.dataType,
                    field.dataType,
                    old_prefix + old_field.name,
                    path,
                )
            if converters := self._of_types(
                old_field.dataType, field.dataType, old_prefix + old_field.name, path
            ):
                mappings.append(_ColumnMapping(field.name, old_field.name, *converters))
        return mappings

    def _of_types(
        self, old: DataType, new: DataType, old_path: str, new_path: str
    ) -> tuple[ColumnConverter, ...]:
        """Return the converters from each side to the common type, or an empty tuple if there is no common type."""
        if isinstance(old, StructType) and isinstance(new, StructType):
            if mappings := self.of_fields(old, new, f"{old_path}.", f"{new_path}."):
                return (
                    lambda struct: F.struct(
                        *(mapping.from_old(struct.getField) for mapping in mappings)
                    ),
                    lambda struct: F.struct(
                        *(mapping.from_new(struct.getField) for mapping in mappings)
                    ),
                )
        elif isinstance(old, ArrayType) and isinstance(new, ArrayType):
            return tuple(
                map(
                    _make_array_converter,
                    self._of_types(
                        old.elementType, new.elementType, old_path, new_path
                    ),
                )
            )
        elif isinstance(old, MapType) and isinstance(new, MapType):
            return tuple(
                map(
                    _make_map_converter,
                    self._of_types(
                        _map_entry_type(old), _map_entry_type(new), old_path, new_path
                    ),
                )
            )
        elif old == new and not isinstance(old, VariantType):
            return (lambda value: value,) * 2
        elif target_type := common_type(old, new):
            self._note(
                "widened" if target_type == new else "retyped",
                old,
                new,
                old_path,
                new_path,
            )
            return (lambda value: widen_value(value, old, target_type)), (
                lambda value: widen_value(value, new, target_type)
            )
        self._note("not_comparable", old, new, old_path, new_path)
        return ()

    def _note(
        self, change: str, old: DataType, new: DataType, old_path: str, new_path: str
    ) -> None:
        self.changes.append(
            (new_path, change, old_path, old.simpleString(), new.simpleString())
        )


def _make_array_converter(convert: ColumnConverter) -> ColumnConverter:
    return lambda values: F.transform(values, convert)


def _make_map_converter(convert: ColumnConverter) -> ColumnConverter:
    """Maps cannot be compared, but their sorted entries can."""
    return lambda map_col: F.sort_array(F.transform(F.map_entries(map_col), convert))


def _map_entry_type(map_type: MapType) -> StructType:
    return StructType().add("key", map_type.keyType).add("value", map_type.valueType)
