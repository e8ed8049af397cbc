"""Schemas and readers for the built-in queries' dataset: a directory with one ``NAME.parquet`` per table below."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapdiff.sources.parquet import stream_parquet

KEY_SCHEMA = "id1 INT, id2 INT"
SNAPSHOT_SCHEMA = f"id BIGINT, {KEY_SCHEMA}"
RECORD_SCHEMA = (
    "id BIGINT, key1 STRING, key2 STRING, title STRING, category STRING, amount DECIMAL(14, 2), weight DOUBLE, "
    "is_active BOOLEAN, valid_from DATE, updated_at TIMESTAMP_NTZ, note STRING"
)

SCHEMAS = {
    "original_clean": SNAPSHOT_SCHEMA,
    "replacement_clean": SNAPSHOT_SCHEMA,
    "original_nulls": SNAPSHOT_SCHEMA,
    "replacement_nulls": SNAPSHOT_SCHEMA,
    "original_data": SNAPSHOT_SCHEMA,
    "replacement_data": SNAPSHOT_SCHEMA,
    "original_records": RECORD_SCHEMA,
    "replacement_records": RECORD_SCHEMA,
    "snapshot_history": "id BIGINT, snapshot_date DATE, loaded_at TIMESTAMP_NTZ, id1 INT, id2 INT",
    "load_lines": "line_id BIGINT, batch_id BIGINT, sent_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, raw_line STRING",
    "key_remaps": "remap_id BIGINT, old_id1 INT, new_id1 INT",
    "match_reviews": "review_id BIGINT, original_id BIGINT, replacement_id BIGINT, is_same BOOLEAN",
    "original_items": (
        "id BIGINT, item_no BIGINT, depot STRING, label STRING, quantity INT, price DECIMAL(9, 2), weight FLOAT, "
        "listed_on DATE, grade INT, bins ARRAY<INT>, box STRUCT<width: INT, height: INT, material: STRING>, "
        "shelf STRING, min_stock INT"
    ),
    "replacement_items": (
        "id BIGINT, item_no BIGINT, depot STRING, title STRING, quantity BIGINT, unit_price DECIMAL(14, 4), "
        "weight DOUBLE, listed_at TIMESTAMP_NTZ, grade STRING, bins ARRAY<BIGINT>, "
        "box STRUCT<height: BIGINT, depth: BIGINT, width: BIGINT>, maker STRING, list_price DECIMAL(14, 4)"
    ),
}

# Maps each snapshot pair to its (original, replacement) table names.
PAIRS = {
    "clean": ("original_clean", "replacement_clean"),
    "nulls": ("original_nulls", "replacement_nulls"),
    "drift": ("original_data", "replacement_data"),
    "records": ("original_records", "replacement_records"),
    "items": ("original_items", "replacement_items"),
}
INTEGER_PAIRS = ("clean", "nulls", "drift")

# Business keys of the integer snapshots, the record tables and the item tables, respectively.
KEYS = ("id1", "id2")
RECORD_KEYS = ("key1", "key2")
ITEM_KEYS = ("item_no", "depot")

# Sentinel values that the source systems write in place of missing data.
COLUMN_DEFAULTS = {
    "id1": -1,
    "id2": -1,
    "key1": "N/A",
    "key2": "N/A",
    "title": "N/A",
    "category": "N/A",
    "valid_from": date(1900, 1, 1),
    "note": "N/A",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def pair_paths(data_dir: str, pair: str = "drift") -> tuple[str, str]:
    old_table, new_table = PAIRS[pair]
    return table_path(data_dir, old_table), table_path(data_dir, new_table)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_pair(
    spark: SparkSession, data_dir: str, pair: str = "drift"
) -> tuple[DataFrame, DataFrame]:
    """Read a pair's original and replacement snapshots with their declared schemas."""
    old_table, new_table = PAIRS[pair]
    return read_table(spark, data_dir, old_table), read_table(
        spark, data_dir, new_table
    )


def read_pair_with_inferred_schema(
    spark: SparkSession, data_dir: str, pair: str
) -> tuple[DataFrame, DataFrame]:
    """Read a pair with schemas inferred from its files, for jobs that validate those schemas."""
    old_path, new_path = pair_paths(data_dir, pair)
    return spark.read.parquet(old_path), spark.read.parquet(new_path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
