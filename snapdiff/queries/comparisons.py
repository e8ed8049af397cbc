"""Jobs for the three diff types (keys, counts, surplus) and the two-way diff, on integer, string and mixed-type keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.counting import change_type, tally
from snapdiff.operators.questions import (
    diff,
    diff_all,
    differences,
    with_missing_as_null,
    with_text_normalized,
)
from snapdiff.queries.shared import tally_sql
from snapdiff.sources.dataset import (
    COLUMN_DEFAULTS,
    KEYS,
    PAIRS,
    RECORD_KEYS,
    read_pair,
)

DIFF_KEYS_SQL = f"SELECT id1, id2 FROM {tally_sql()} WHERE oc = 0"


def diff_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys that the replacement has and the original lacks."""
    return diff(*read_pair(spark, data_dir), KEYS, "keys")


DIFF_COUNTS_SQL = f"SELECT id1, id2, nc FROM {tally_sql()} WHERE nc NOT IN (0, oc)"


def diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new snapshot's keys that were added or whose row count changed, with their new row count."""
    return diff(*read_pair(spark, data_dir), KEYS, "counts")


DIFF_SURPLUS_SQL = """
    SELECT id1, id2, count(*) AS nc
    FROM (SELECT id1, id2 FROM replacement_data EXCEPT ALL SELECT id1, id2 FROM original_data)
    GROUP BY ALL
"""


def diff_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the surplus rows per key, i.e. how many more rows the new snapshot has than the old one."""
    return diff(*read_pair(spark, data_dir), KEYS, "surplus")


def all_diff_types_sql(counts: str) -> str:
    return f"""
        WITH counts AS (FROM {counts})
        SELECT 'keys' AS question, id1, id2, NULL::BIGINT AS n FROM counts WHERE oc = 0 AND nc > 0
        UNION ALL SELECT 'counts', id1, id2, nc FROM counts WHERE nc NOT IN (0, oc)
        UNION ALL SELECT 'surplus', id1, id2, nc - oc FROM counts WHERE nc > oc
    """


DIFF_STRICT_NULLS_SQL = all_diff_types_sql(
    f"(SELECT id1, id2, if(id1 IS NULL OR id2 IS NULL, 0, oc) AS oc, nc FROM {tally_sql()})"
)


def diff_strict_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three diff types with SQL null semantics, so a key containing a null never matches."""
    return diff_all(*read_pair(spark, data_dir), KEYS, nulls="strict")


DIFF_BLANK_NULLS_SQL = all_diff_types_sql(
    tally_sql(keys="nullif(id1, 0) AS id1, nullif(id2, 0) AS id2")
)


def diff_blank_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three diff types, treating null and 0 as equal."""
    return diff_all(*read_pair(spark, data_dir), KEYS, nulls="blank")


KEY_TALLY_SQL = f"""
    SELECT *, CASE WHEN oc = 0 THEN 'added' WHEN nc = 0 THEN 'removed'
                   WHEN nc = oc THEN 'same' WHEN nc > oc THEN 'grown' ELSE 'shrunk' END AS outcome
    FROM {tally_sql()}
"""


def key_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key in either snapshot with its old and new row counts and its change type."""
    return tally(*read_pair(spark, data_dir), KEYS).withColumn("outcome", change_type())


def _record_differences_sql(keys: str) -> str:
    return f"SELECT * FROM {tally_sql(*PAIRS['records'], keys)} WHERE oc <> nc"


DIFF_TEXT_KEYS_SQL = _record_differences_sql("key1, key2")


def diff_text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string keys whose row counts differ in either direction, using exact matching."""
    return differences(*read_pair(spark, data_dir, "records"), RECORD_KEYS)


DIFF_TEXT_FOLDED_SQL = _record_differences_sql(
    "lower(rtrim(key1, ' ')) AS key1, lower(rtrim(key2, ' ')) AS key2"
)


def diff_text_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string keys whose row counts differ, ignoring case and trailing spaces."""
    old_df, new_df = (
        with_text_normalized(df, RECORD_KEYS)
        for df in read_pair(spark, data_dir, "records")
    )
    return differences(old_df, new_df, RECORD_KEYS)


DIFF_MISSING_ALIKE_SQL = _record_differences_sql("""
    if(regexp_full_match(key1, ' *|N/A'), NULL, key1) AS key1,
    if(regexp_full_match(key2, ' *|N/A'), NULL, key2) AS key2,
    nullif(valid_from, DATE '1900-01-01') AS valid_from
""")


def diff_missing_alike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose row counts differ after normalizing blank and default values to null."""
    keys = [*RECORD_KEYS, "valid_from"]
    old_df, new_df = (
        with_missing_as_null(df, keys, COLUMN_DEFAULTS)
        for df in read_pair(spark, data_dir, "records")
    )
    return differences(old_df, new_df, keys)


_TYPED_KEY_SQL = """
    nullif(category, '') AS category, nullif(amount, 0) AS amount, nullif(weight, 0) AS weight,
    nullif(is_active, false) AS is_active, nullif(valid_from, DATE '1900-01-01') AS valid_from
"""
DIFF_TYPED_KEYS_SQL = f"""
    SELECT * EXCLUDE (oc, nc), nc - oc AS nc FROM {tally_sql(*PAIRS["records"], _TYPED_KEY_SQL)} t WHERE t.nc > t.oc
"""


def diff_typed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surplus rows on a composite key of five data types, treating each type's blank value as null."""
    keys = ["category", "amount", "weight", "is_active", "valid_from"]
    blank_values = {"is_active": False, "valid_from": date(1900, 1, 1)}
    return diff(
        *read_pair(spark, data_dir, "records"),
        keys,
        "surplus",
        nulls="blank",
        blanks=blank_values,
    )
