"""Helpers for building test inputs, comparing results and simulating job failures."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from snapdiff.sources.dataset import KEY_SCHEMA, SCHEMAS, SNAPSHOT_SCHEMA, table_path
from snapdiff.sources.filesystem import SharedPath
from snapdiff.sources.literals import create_literal_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset, rounding floats to nine significant digits and treating NaNs as equal."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.9g}")
        return value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def make_keys_df(spark: SparkSession, keys: Iterable) -> DataFrame:
    return create_literal_df(spark, list(keys), KEY_SCHEMA)


def make_snapshot_df(
    spark: SparkSession, keys: Iterable, first_id: int = 1
) -> DataFrame:
    return create_literal_df(
        spark,
        [(row_id, *key) for row_id, key in enumerate(keys, first_id)],
        SNAPSHOT_SCHEMA,
    )


def run_duckdb_query(
    data_dir, sql: str, extra_tables: Iterable[str] = ()
) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` against a dataset in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in [*SCHEMAS, *extra_tables]:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir, sql: str, extra_tables: Iterable[str] = ()
) -> list[tuple]:
    """Assert that ``df`` matches the DuckDB result of ``sql`` and return the collected rows for further checks."""
    expected_columns, expected_rows = run_duckdb_query(data_dir, sql, extra_tables)
    assert df.columns == expected_columns
    actual_rows = df.collect()
    actual = to_multiset(actual_rows)
    expected = to_multiset(expected_rows)
    assert not expected - actual, "rows are missing"
    assert not actual - expected, "there are extra rows"
    return actual_rows


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopping_after(commits: int) -> Iterator[None]:
    """Allow ``commits`` table commits to succeed. Later commits raise ``Stopped`` after their files are written."""
    original_publish = SharedPath.publish_text
    call_counter = count()

    def publish_or_raise(path: SharedPath, text: str) -> None:
        if next(call_counter) >= commits:
            raise Stopped("stopped before a commit")
        original_publish(path, text)

    with patch.object(SharedPath, "publish_text", publish_or_raise):
        yield
