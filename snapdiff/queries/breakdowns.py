"""Jobs that break down snapshot differences by column value, by magnitude and by row."""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.breakdowns import count_matrix, roll_up_changes, top_surplus
from snapdiff.operators.counting import tally
from snapdiff.operators.ranges import RangePartitioning, detect_load_incidents
from snapdiff.operators.rows import (
    find_unmatched_rows,
    build_row_crosswalk,
    rows_with_new_keys,
)
from snapdiff.operators.values import classify_new_keys, find_new_values
from snapdiff.queries.shared import (
    per_pair,
    per_pair_sql,
    same_key_sql,
    sides_sql,
    tally_sql,
    union_sql,
)
from snapdiff.sources.dataset import KEYS, PAIRS, read_pair
from snapdiff.sources.workspace import Workspace

UNSEEN_VALUES_SQL = per_pair_sql(lambda old_table, new_table: union_sql(f"""
            SELECT '{column}' AS column_name, v AS column_value, nc AS n_rows,
                   coalesce(v NOT IN (SELECT {column} FROM {old_table}), false) AS certain
            FROM {tally_sql(old_table, new_table, f"{column} AS v")} WHERE oc = 0
        """ for column in KEYS))


def unseen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values found only in the new snapshot, per pair and key column, flagging those that nulls make uncertain."""
    return per_pair(
        spark, data_dir, lambda old_df, new_df: find_new_values(old_df, new_df, KEYS)
    )


EXPLAIN_NEW_KEYS_SQL = f"""
    SELECT id1, id2, nc,
           CASE WHEN knows1 AND knows2 THEN 'new_combination' WHEN knows1 THEN 'id2_new'
                WHEN knows2 THEN 'id1_new' ELSE 'both_new' END AS reason
    FROM (
        SELECT *, EXISTS (FROM original_data o WHERE o.id1 IS NOT DISTINCT FROM k.id1) AS knows1,
                  EXISTS (FROM original_data o WHERE o.id2 IS NOT DISTINCT FROM k.id2) AS knows2
        FROM {tally_sql()} k WHERE oc = 0
    )
"""


def explain_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each new key is new: an unknown value in one column or both, or a new combination of known values."""
    return classify_new_keys(*read_pair(spark, data_dir), KEYS)


DIFF_ROLLUP_SQL = f"""
    SELECT CASE grouping(id1, id2) WHEN 1 THEN 'id1' WHEN 2 THEN 'id2' ELSE 'all' END AS grouped_by,
           coalesce(id1, id2) AS group_value,
           coalesce(sum(oc), 0)::BIGINT AS old_rows, coalesce(sum(nc), 0)::BIGINT AS new_rows,
           count(*) FILTER (oc <> nc) AS changed_keys,
           coalesce(sum(nc - oc) FILTER (nc > oc), 0)::BIGINT AS surplus_rows,
           coalesce(sum(oc - nc) FILTER (oc > nc), 0)::BIGINT AS lost_rows
    FROM {tally_sql()} GROUP BY GROUPING SETS ((id1), (id2), ())
"""


def diff_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate added and removed rows by id1, by id2 and overall, summing each separately so they do not cancel out."""
    return roll_up_changes(tally(*read_pair(spark, data_dir), KEYS), KEYS)


TOP_SURPLUS_KEYS_SQL = f"""
    SELECT id2, row_number() OVER (PARTITION BY id2 ORDER BY nc - oc DESC, id1 NULLS LAST)::INT AS place,
           id1, oc, nc, nc - oc AS surplus
    FROM {tally_sql()} WHERE nc > oc QUALIFY place <= 5
"""


def top_surplus_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keys by surplus row count for each id2."""
    return top_surplus(
        tally(*read_pair(spark, data_dir), KEYS), KEYS, within="id2", places=5
    )


COPY_COUNT_MATRIX_SQL = (
    f"SELECT oc, nc, count(*) AS n_keys FROM {tally_sql()} GROUP BY ALL"
)


def copy_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys with each combination of old and new row counts, which reveals duplicate loads."""
    return count_matrix(tally(*read_pair(spark, data_dir), KEYS))


RANGE_INCIDENTS_SQL = f"""
    SELECT id1 >> 6 AS range_no, CASE nc WHEN 0 THEN 'lost' WHEN 2 * oc THEN 'loaded_twice' END AS incident,
           (sum(count(*)) OVER (PARTITION BY id1 >> 6))::BIGINT AS old_keys, count(*) AS keys_affected
    FROM {tally_sql()} WHERE oc > 0 GROUP BY 1, 2
    QUALIFY incident IS NOT NULL AND keys_affected >= 5 AND 5 * keys_affected >= 4 * old_keys
"""


def range_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the id1 ranges (64 values each) that were loaded twice or not at all and need to be reloaded."""
    return detect_load_incidents(
        *read_pair(spark, data_dir), KEYS, RangePartitioning("id1", width=64)
    )


NEW_KEY_ROWS_SQL = f"SELECT r.* FROM replacement_data r ANTI JOIN original_data o ON {same_key_sql('r', 'o')}"


def new_key_rows(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Extract the replacement's rows whose key the original lacks, replacing an earlier extract."""
    extract = Workspace(spark, workspace).extract("new_key_rows")
    return extract.replace(rows_with_new_keys(*read_pair(spark, data_dir), KEYS))


_COPIES_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY side, id1, id2 ORDER BY id) AS copy_no FROM {sides_sql(*PAIRS["drift"])}
)"""
UNMATCHED_ROWS_SQL = f"""
    SELECT side, id, id1, id2, copy_no FROM {_COPIES_SQL} QUALIFY count(*) OVER (PARTITION BY id1, id2, copy_no) = 1
"""


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of either snapshot that remain unmatched after pairing each key's rows one-to-one."""
    return find_unmatched_rows(*read_pair(spark, data_dir), KEYS)


PAIR_COPIES_SQL = f"""
    WITH copies AS {_COPIES_SQL}
    SELECT a.id AS old_id, b.id AS new_id, a.id1, a.id2, a.copy_no
    FROM copies a JOIN copies b ON {same_key_sql("a", "b")} AND a.copy_no = b.copy_no
    WHERE a.side = 'old' AND b.side = 'new'
"""


def pair_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from old row IDs to new row IDs, pairing rows with duplicate keys in ID order."""
    return build_row_crosswalk(*read_pair(spark, data_dir), KEYS)
