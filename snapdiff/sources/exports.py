"""Lossless export and import of snapshots as CSV or JSON Lines files.

Both readers take a declared schema and fail on any record that does not conform, because a silently coerced value
would show up as a false difference in a comparison. Spark's built-in readers round numbers, drop separators and ignore
text after a date, so they are used only to split records into fields. ``functions.conversion`` handles type conversion.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snapdiff.functions.columns import col
from snapdiff.functions.conversion import (
    parse_json_value,
    parse_text,
    parse_json_object,
)
from snapdiff.sources.literals import as_schema
from snapdiff.validation import check_option

FORMATS = ("csv", "json")

# Spark's default timestamp formats truncate to milliseconds.
_TIMESTAMP_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Quotes are escaped by doubling, backslashes and whitespace are preserved, and null is an unquoted empty field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to the directory ``path``, which must not already exist."""
    check_option("file format", file_format, FORMATS)
    if file_format == "csv" and len(df.columns) == 1:
        raise ValueError(
            "in a CSV file of one column a null is an empty line, which readers skip; use JSON lines"
        )
    format_options = _CSV_OPTIONS if file_format == "csv" else {}
    df.write.format(file_format).options(
        **format_options, **_TIMESTAMP_WRITE_OPTIONS, lineSep="\n"
    ).save(path)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    check_option("file format", file_format, FORMATS)
    reader = _read_csv if file_format == "csv" else _read_json_lines
    return reader(spark, path, as_schema(schema))


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Multiline CSV is not splittable (one task per file), so large exports need many files."""
    # Spark reads any value equal to nullValue as null, even if quoted. A random sentinel keeps "" as an empty string.
    null_sentinel = uuid4().hex
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.read.schema(string_schema).options(
        **_CSV_OPTIONS, nullValue=null_sentinel
    )
    raw_df = reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        path
    )
    return raw_df.select(
        *(parse_text(col(field.name), field).alias(field.name) for field in schema)
    )


def _read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    line = F.col("value")
    # Wrap each line in an array, because the parser would otherwise silently ignore anything after the first value.
    values = F.parse_json(F.concat(F.lit("["), line, F.lit(",null]"))).cast(
        "ARRAY<VARIANT>"
    )
    lines_df = (
        spark.read.text(path).filter(F.trim(line) != "").select(values.alias("values"))
    )
    record = F.when(F.size("values") == 2, F.col("values")[0]).otherwise(
        F.raise_error("a line does not fit one record")
    )
    records_df = lines_df.select(
        parse_json_object(record, schema, "a line", nullable=False).alias("members")
    )
    return records_df.select(
        *(
            parse_json_value(F.col("members")[field.name], field).alias(field.name)
            for field in schema
        )
    )
