"""Queries that compare record contents between snapshots."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.similarity import WHITESPACE
from snapdiff.operators import records
from snapdiff.operators.key_discovery import find_minimal_keys
from snapdiff.operators.respelling import diagnose_lost_keys
from snapdiff.operators.values import compute_distribution_shift
from snapdiff.queries.shared import same_key_sql, sides_sql, tally_sql, union_sql
from snapdiff.sources.dataset import COLUMN_DEFAULTS, PAIRS, RECORD_KEYS, read_pair
from snapdiff.sources.workspace import Workspace

CONTENT = ("title", "category", "amount", "weight", "is_active", "valid_from", "note")
CONTENT_AND_VERSION = (
    "title",
    "category",
    "amount",
    "weight",
    "is_active",
    "valid_from",
    "updated_at",
    "note",
)
KEY_CANDIDATES = (
    "key1",
    "key2",
    "title",
    "category",
    "amount",
    "is_active",
    "valid_from",
)

# Relative tolerance that allows for precision loss when a weight is round-tripped through a 32-bit float.
WEIGHT_TOLERANCE = 0.000001

_RECORDS_SQL = sides_sql(*PAIRS["records"])
_SAME_KEY_SQL = same_key_sql("a", "b", RECORD_KEYS)

CHANGED_RECORDS_SQL = f"""
    WITH latest AS (
        FROM {_RECORDS_SQL}
        QUALIFY row_number() OVER (PARTITION BY side, key1, key2 ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
    )
    SELECT a.key1, a.key2, a.id AS old_id, b.id AS new_id,
           concat_ws(',', {", ".join(f"if(a.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)" for c in CONTENT)})
               AS changed_columns
    FROM latest a JOIN latest b ON {_SAME_KEY_SQL}
    WHERE a.side = 'old' AND b.side = 'new' AND changed_columns <> ''
"""


def changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys present in both snapshots whose latest record changed, with the names of the changed columns."""
    return records.find_content_changes(
        *read_pair(spark, data_dir, "records"),
        RECORD_KEYS,
        CONTENT,
        version="updated_at",
    )


def _mismatch_sql(column: str) -> str:
    equality_sql = "x IS NOT DISTINCT FROM y"
    if column == "weight":
        equality_sql += " OR (isfinite(x) AND isfinite(y) AND abs(x - y) <= 0.000001 * greatest(abs(x), abs(y)))"
    return f"""
        SELECT '{column}' AS column_name, count(*) FILTER (kind = 'equal') AS n_equal,
               count(*) FILTER (kind = 'nulled') AS n_nulled, count(*) FILTER (kind = 'filled') AS n_filled,
               count(*) FILTER (kind = 'changed') AS n_changed, avg((kind <> 'equal')::INT) AS mismatch_rate
        FROM (
            SELECT a.{column} AS x, b.{column} AS y,
                   CASE WHEN {equality_sql} THEN 'equal' WHEN y IS NULL THEN 'nulled' WHEN x IS NULL THEN 'filled'
                        ELSE 'changed' END AS kind
            FROM sole a JOIN sole b ON {_SAME_KEY_SQL} WHERE a.side = 'old' AND b.side = 'new'
        )
    """


COLUMN_MISMATCH_RATES_SQL = f"""
    WITH sole AS (FROM {_RECORDS_SQL} QUALIFY count(*) OVER (PARTITION BY side, key1, key2) = 1)
    {union_sql(map(_mismatch_sql, CONTENT_AND_VERSION))}
"""


def column_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column mismatch rates for matched records, with counts of nulled, filled and changed values."""
    old_df, new_df = read_pair(spark, data_dir, "records")
    return records.mismatch_rates(
        old_df, new_df, RECORD_KEYS, CONTENT_AND_VERSION, {"weight": WEIGHT_TOLERANCE}
    )


CONTROL_TOTALS_SQL = f"""
    SELECT category, count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
           coalesce(sum(amount) FILTER (side = 'old'), 0)::DECIMAL(28, 2) AS old_amount,
           coalesce(sum(amount) FILTER (side = 'new'), 0)::DECIMAL(28, 2) AS new_amount,
           (new_amount - old_amount)::DECIMAL(28, 2) AS amount_change,
           old_rows = new_rows AND old_amount = new_amount AS balanced
    FROM {_RECORDS_SQL} GROUP BY category
"""


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and exact amount totals per category for both snapshots, and flag whether they match."""
    return records.totals_by_group(
        *read_pair(spark, data_dir, "records"), ["category"], "amount"
    )


LOSS_BY_SEGMENT_SQL = f"""
    WITH marked AS (
        SELECT key2, category, is_active::VARCHAR AS is_active, year(valid_from)::VARCHAR AS valid_from,
               NOT EXISTS (FROM replacement_records b WHERE {_SAME_KEY_SQL}) AS lost
        FROM original_records a
    )
    SELECT column_name, segment, count(*) AS n_rows, count(*) FILTER (lost) AS n_lost,
           n_lost / n_rows / (SELECT nullif(avg(lost::INT), 0) FROM marked) AS lift
    FROM marked UNPIVOT INCLUDE NULLS (segment FOR column_name IN (key2, category, is_active, valid_from))
    GROUP BY column_name, segment
"""


def loss_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lost record counts and lift by site (``key2``), category, active status and ``valid_from`` year."""
    segments = {name: F.col(name) for name in ("key2", "category", "is_active")} | {
        "valid_from": F.year("valid_from")
    }
    return records.segment_losses(
        *read_pair(spark, data_dir, "records"), RECORD_KEYS, segments
    )


EXPLAIN_LOST_KEYS_SQL = f"""
    WITH spelled AS (
        SELECT *, trim(key1, '{WHITESPACE}') AS t1, trim(key2, '{WHITESPACE}') AS t2,
               lower(t1) AS l1, lower(t2) AS l2, nfc_normalize(l1) AS u1, nfc_normalize(l2) AS u2,
               if(key1 <> 'N/A', u1, '') AS m1, if(key2 <> 'N/A', u2, '') AS m2
        FROM {tally_sql(*PAIRS["records"], "key1, key2")}
    ),
    gained AS (FROM spelled WHERE oc = 0)
    SELECT key1, key2, oc,
           CASE WHEN EXISTS (FROM gained b WHERE {same_key_sql("a", "b", ["t1", "t2"])}) THEN 'outer_spaces'
                WHEN EXISTS (FROM gained b WHERE {same_key_sql("a", "b", ["l1", "l2"])}) THEN 'case'
                WHEN EXISTS (FROM gained b WHERE {same_key_sql("a", "b", ["u1", "u2"])}) THEN 'unicode_form'
                WHEN EXISTS (FROM gained b WHERE a.m1 = b.m1 AND a.m2 = b.m2) THEN 'missing_mark'
                WHEN EXISTS (FROM gained b WHERE a.m1 = b.m2 AND a.m2 = b.m1) THEN 'swapped_columns'
                ELSE 'gone' END AS cause
    FROM spelled a WHERE nc = 0
"""


def explain_lost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lost string keys by cause: whitespace, case, Unicode form, null sentinel, column swap or removal."""
    return diagnose_lost_keys(
        *read_pair(spark, data_dir, "records"), RECORD_KEYS, COLUMN_DEFAULTS
    )


COLUMN_DRIFT_SQL = union_sql(f"""
        SELECT '{column}' AS column_name,
               count(*) FILTER (oc > 0) AS old_values, count(*) FILTER (nc > 0) AS new_values,
               count(*) FILTER (oc * nc > 0) AS shared_values, sum(abs(p - q)) / 2 AS distance
        FROM (
            SELECT *, oc / nullif(sum(oc) OVER (), 0) AS p, nc / nullif(sum(nc) OVER (), 0) AS q
            FROM {tally_sql(*PAIRS["records"], column)}
        )
        HAVING count(*) > 0
    """ for column in (*RECORD_KEYS, *CONTENT))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift as total variation distance. No join key is needed, so this works after rekeying."""
    return compute_distribution_shift(
        *read_pair(spark, data_dir, "records"), [*RECORD_KEYS, *CONTENT]
    )


UNION_DISTINCT_RECORDS_SQL = f"""
    SELECT side, id AS source_id, key1, key2,
           count(*) FILTER (side = 'old') OVER copies AS oc, count(*) FILTER (side = 'new') OVER copies AS nc
    FROM {_RECORDS_SQL}
    WINDOW copies AS (PARTITION BY key1, key2, {", ".join(CONTENT_AND_VERSION)})
    QUALIFY row_number() OVER (copies ORDER BY side = 'new', id) = 1
"""


def union_distinct_records(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the deduplicated union of both snapshots and return the source of each record."""
    table = Workspace(spark, workspace).table("distinct_records")
    table.replace(records.distinct_records(*read_pair(spark, data_dir, "records")))
    return table.read().select("side", "source_id", *RECORD_KEYS, "oc", "nc")


_DISTINCT_COUNTS_SQL = union_sql(
    f"""
        SELECT {list(columns)} AS names, count(*) FILTER (side = 'old') AS old_distinct,
               count(*) FILTER (side = 'new') AS new_distinct
        FROM (SELECT DISTINCT side, {", ".join(columns)} FROM records)
    """
    for size in range(1, len(KEY_CANDIDATES) + 1)
    for columns in combinations(KEY_CANDIDATES, size)
)
DISCOVER_KEYS_SQL = f"""
    WITH records AS {_RECORDS_SQL}, counts AS ({_DISTINCT_COUNTS_SQL}),
    qualifying AS (
        FROM counts
        QUALIFY 10 * old_distinct >= 9 * max(old_distinct) OVER ()
            AND 10 * new_distinct >= 9 * max(new_distinct) OVER ()
    )
    SELECT array_to_string(names, ',') AS column_set, len(names)::INT AS n_columns, old_distinct, new_distinct
    FROM qualifying q
    WHERE NOT EXISTS (FROM qualifying s WHERE len(s.names) < len(q.names) AND list_has_all(q.names, s.names))
"""


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that are approximate candidate keys in both snapshots."""
    return find_minimal_keys(
        *read_pair(spark, data_dir, "records"), KEY_CANDIDATES, percent=90
    )
