"""Jobs that run each hand-written formulation of the three diff types on the snapshot pair it is designed for.

Formulations that match with plain ``=`` or ``NOT IN`` assume there are no missing values, so they read the clean pair.
"""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.formulations import (
    by_except,
    by_lateral_join,
    by_not_exists,
    by_not_in,
    by_outer_join,
    surplus_by_union,
)
from snapdiff.queries.scenarios import method_rows_sql
from snapdiff.sources.dataset import KEYS, PAIRS, read_pair

KEYS_LEFT_JOIN_SQL = method_rows_sql("keys", "strict", *PAIRS["clean"])


def keys_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys using a left join."""
    return by_outer_join(*read_pair(spark, data_dir, "clean"), KEYS, "keys")


KEYS_NOT_EXISTS_SQL = method_rows_sql("keys", "strict", *PAIRS["clean"])


def keys_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys using ``NOT EXISTS``."""
    return by_not_exists(*read_pair(spark, data_dir, "clean"), KEYS, "keys")


KEYS_NOT_IN_SQL = method_rows_sql("keys", "per_column", *PAIRS["clean"])


def keys_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys using one ``NOT IN`` per column."""
    return by_not_in(*read_pair(spark, data_dir, "clean"), KEYS, "keys")


KEYS_EXCEPT_SQL = method_rows_sql("keys", "safe", *PAIRS["drift"])


def keys_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys using ``EXCEPT``."""
    return by_except(*read_pair(spark, data_dir, "drift"), KEYS, "keys")


KEYS_LATERAL_SQL = method_rows_sql("keys", "strict", *PAIRS["clean"])


def keys_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys using a lateral subquery."""
    return by_lateral_join(*read_pair(spark, data_dir, "clean"), KEYS, "keys")


KEYS_BLANK_LEFT_JOIN_SQL = method_rows_sql("keys", "guarded", *PAIRS["drift"])


def keys_blank_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys using a left join, treating null as 0."""
    return by_outer_join(
        *read_pair(spark, data_dir, "drift"), KEYS, "keys", nulls="blank"
    )


KEYS_BLANK_NOT_EXISTS_SQL = method_rows_sql("keys", "blank", *PAIRS["drift"])


def keys_blank_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys using ``NOT EXISTS``, treating null as 0."""
    return by_not_exists(
        *read_pair(spark, data_dir, "drift"), KEYS, "keys", nulls="blank"
    )


KEYS_BLANK_LATERAL_SQL = method_rows_sql("keys", "guarded", *PAIRS["drift"])


def keys_blank_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys using a lateral subquery, treating null as 0."""
    return by_lateral_join(
        *read_pair(spark, data_dir, "drift"), KEYS, "keys", nulls="blank"
    )


COUNTS_LEFT_JOIN_SQL = method_rows_sql("counts", "strict", *PAIRS["clean"])


def counts_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys and changed counts using a left join."""
    return by_outer_join(*read_pair(spark, data_dir, "clean"), KEYS, "counts")


COUNTS_NOT_EXISTS_SQL = method_rows_sql("counts", "strict", *PAIRS["clean"])


def counts_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys and changed counts using ``NOT EXISTS``."""
    return by_not_exists(*read_pair(spark, data_dir, "clean"), KEYS, "counts")


COUNTS_NOT_IN_SQL = method_rows_sql("counts", "per_column", *PAIRS["clean"])


def counts_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys and changed counts using one ``NOT IN`` per column."""
    return by_not_in(*read_pair(spark, data_dir, "clean"), KEYS, "counts")


COUNTS_EXCEPT_SQL = method_rows_sql("counts", "safe", *PAIRS["drift"])


def counts_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys and changed counts using ``EXCEPT``."""
    return by_except(*read_pair(spark, data_dir, "drift"), KEYS, "counts")


COUNTS_LATERAL_SQL = method_rows_sql("counts", "strict", *PAIRS["clean"])


def counts_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys and changed counts using a lateral subquery."""
    return by_lateral_join(*read_pair(spark, data_dir, "clean"), KEYS, "counts")


COUNTS_BLANK_LEFT_JOIN_SQL = method_rows_sql("counts", "guarded", *PAIRS["drift"])


def counts_blank_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys and changed counts using a left join, treating null as 0."""
    return by_outer_join(
        *read_pair(spark, data_dir, "drift"), KEYS, "counts", nulls="blank"
    )


COUNTS_BLANK_NOT_EXISTS_SQL = method_rows_sql("counts", "blank", *PAIRS["drift"])


def counts_blank_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys and changed counts using ``NOT EXISTS``, treating null as 0."""
    return by_not_exists(
        *read_pair(spark, data_dir, "drift"), KEYS, "counts", nulls="blank"
    )


COUNTS_BLANK_LATERAL_SQL = method_rows_sql("counts", "guarded", *PAIRS["drift"])


def counts_blank_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new keys and changed counts using a lateral subquery, treating null as 0."""
    return by_lateral_join(
        *read_pair(spark, data_dir, "drift"), KEYS, "counts", nulls="blank"
    )


SURPLUS_LEFT_JOIN_SQL = method_rows_sql("surplus", "strict", *PAIRS["clean"])


def surplus_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surplus rows per key using a left join."""
    return by_outer_join(*read_pair(spark, data_dir, "clean"), KEYS, "surplus")


SURPLUS_UNION_SQL = method_rows_sql("surplus", "strict", *PAIRS["clean"])


def surplus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surplus rows per key using a union of unmatched keys and keys whose count increased."""
    return surplus_by_union(*read_pair(spark, data_dir, "clean"), KEYS)


SURPLUS_LATERAL_SQL = method_rows_sql("surplus", "strict", *PAIRS["clean"])


def surplus_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surplus rows per key using a lateral subquery."""
    return by_lateral_join(*read_pair(spark, data_dir, "clean"), KEYS, "surplus")


SURPLUS_BLANK_LEFT_JOIN_SQL = method_rows_sql("surplus", "blank", *PAIRS["nulls"])


def surplus_blank_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surplus rows per key using a left join, treating null as 0."""
    return by_outer_join(
        *read_pair(spark, data_dir, "nulls"), KEYS, "surplus", nulls="blank"
    )


SURPLUS_BLANK_UNION_SQL = method_rows_sql("surplus", "split", *PAIRS["nulls"])


def surplus_blank_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surplus rows per key using a union of unmatched keys and keys whose count increased, treating null as 0."""
    return surplus_by_union(*read_pair(spark, data_dir, "nulls"), KEYS, nulls="blank")


SURPLUS_BLANK_LATERAL_SQL = method_rows_sql("surplus", "blank", *PAIRS["nulls"])


def surplus_blank_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surplus rows per key using a lateral subquery, treating null as 0."""
    return by_lateral_join(
        *read_pair(spark, data_dir, "nulls"), KEYS, "surplus", nulls="blank"
    )
