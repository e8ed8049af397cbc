"""Strict casts of text and JSON values to their declared types, raising an error on invalid or lossy conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,4})?"
_NON_FINITE_PATTERN = "NaN|-?Infinity"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6}0*)?"
_JSON_NUMBER_TYPES = "BIGINT|DECIMAL|DOUBLE"

# Each entry is (data type, regex for its text format, variant types that Spark infers for its JSON values).
_TYPE_FORMATS = (
    (StringType, None, "STRING"),
    (BooleanType, "(?i)true|false", "BOOLEAN"),
    (IntegralType, "-?[0-9]+", _JSON_NUMBER_TYPES),
    (DecimalType, _NUMBER_PATTERN, _JSON_NUMBER_TYPES),
    (FractionalType, f"{_NUMBER_PATTERN}|{_NON_FINITE_PATTERN}", _JSON_NUMBER_TYPES),
    (DateType, _DATE_PATTERN, "STRING"),
    (TimestampNTZType, _TIMESTAMP_PATTERN, "STRING"),
    (TimestampType, _TIMESTAMP_PATTERN + "(Z|[-+][0-9]{2}(:[0-9]{2}){0,2})?", "STRING"),
)


def parse_text(text: Column, field: StructField) -> Column:
    """Parse ``text`` as the data type of ``field``, preserving nulls."""
    pattern, _ = _get_type_format(field)
    if pattern is None:
        return text
    value = text.try_cast(field.dataType)
    is_valid = _is_full_match(text, pattern) & value.isNotNull()
    if isinstance(field.dataType, DecimalType):
        decimal_places = F.length(F.regexp_extract(text, r"\.([0-9]*[1-9])", 1))
        exponent = F.coalesce(
            F.regexp_extract(text, "[eE](.*)", 1).try_cast("int"), F.lit(0)
        )
        is_valid &= decimal_places - exponent <= field.dataType.scale
    elif isinstance(field.dataType, FractionalType):
        is_valid &= (F.abs(value) < float("inf")) | _is_full_match(
            text, _NON_FINITE_PATTERN
        )
    return F.when(text.isNull() | is_valid, value).otherwise(
        _raise_conversion_error(text, field.name)
    )


def parse_json_value(value: Column, field: StructField) -> Column:
    """Convert the variant ``value`` to the data type of ``field``. Missing values and JSON nulls become null."""
    data_type = field.dataType
    variant_type = F.schema_of_variant(value)
    text = value.cast("string")
    if isinstance(data_type, StructType):
        members = parse_json_object(value, data_type, field.name, nullable=True)
        fields = [
            parse_json_value(members[subfield.name], subfield).alias(subfield.name)
            for subfield in data_type
        ]
        return F.when(members.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        element_field = StructField(field.name, data_type.elementType)
        is_valid = variant_type.startswith("ARRAY")
        converted = F.transform(
            value.cast("ARRAY<VARIANT>"),
            lambda item: parse_json_value(item, element_field),
        )
    else:
        is_valid = variant_type.rlike(f"^({_get_type_format(field)[1]})")
        converted = parse_text(text, field)
        if isinstance(data_type, FractionalType):
            is_valid |= _is_full_match(text, _NON_FINITE_PATTERN)
    return F.when(_is_null(value) | is_valid, converted).otherwise(
        _raise_conversion_error(F.to_json(value), field.name)
    )


def parse_json_object(
    value: Column, schema: StructType, name: str, nullable: bool
) -> Column:
    """Convert the variant ``value`` to a map, raising an error if it is not an object or has keys not in ``schema``."""
    members = value.try_cast("MAP<STRING, VARIANT>")
    unknown_keys = F.array_except(F.map_keys(members), F.lit(schema.names))
    schema_error = F.raise_error(
        F.concat(
            F.lit("fields outside the declared schema: "),
            F.array_join(unknown_keys, ", "),
        )
    )
    return (
        F.when(
            members.isNull() & ~(_is_null(value) & nullable),
            _raise_conversion_error(F.to_json(value), name),
        )
        .when(F.size(unknown_keys) > 0, schema_error)
        .otherwise(members)
    )


def _get_type_format(field: StructField) -> tuple[str | None, str]:
    for type_class, pattern, json_types in _TYPE_FORMATS:
        if isinstance(field.dataType, type_class):
            return pattern, json_types
    raise ValueError(
        f"column {field.name!r} of type {field.dataType.simpleString()} cannot be read from text"
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _is_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _raise_conversion_error(text: Column, name: str) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"a value does not fit {name}: "), F.left(text, F.lit(100)))
    )
