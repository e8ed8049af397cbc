"""Individual steps of a manual snapshot comparison, exposed as separate queries for debugging unexpected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.keys import is_all_null_key
from snapdiff.functions.missing import null_as_blank
from snapdiff.operators import counting
from snapdiff.operators.formulations import CountedPair
from snapdiff.operators.numbering import with_sequence
from snapdiff.operators.skew import null_safe_join
from snapdiff.operators.values import filter_not_in
from snapdiff.plans.loading import append_with_identity
from snapdiff.queries.shared import sides_sql, tally_sql
from snapdiff.sources.dataset import KEYS, PAIRS, SNAPSHOT_SCHEMA, read_pair, read_table
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.workspace import Workspace


def _read_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replacement_data")


def _read_counted_pair(
    spark: SparkSession, data_dir: str, pair: str = "drift"
) -> CountedPair:
    return CountedPair(*read_pair(spark, data_dir, pair), KEYS)


def _rename_joined_columns(joined_df: DataFrame) -> DataFrame:
    return joined_df.toDF("id1", "id2", "nc", "old_id1", "old_id2", "oc")


TABLE_SCAN_SQL = "SELECT id, id1, id2 FROM replacement_data"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the replacement snapshot the same way every job does."""
    return _read_replacement(spark, data_dir)


TABLE_CREATE_SQL = "SELECT id, id1, id2 FROM original_data"


def table_create(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Create a table with the declared snapshot schema and load the original snapshot into it."""
    table = Workspace(spark, workspace).table("snapshot")
    table.create(SNAPSHOT_SCHEMA)
    table.append(read_table(spark, data_dir, "original_data"))
    return table.read()


TABLE_APPEND_SQL = """
    SELECT id, id1, id2, id AS source_id FROM original_data
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM original_data) + row_number() OVER (ORDER BY id), id1, id2, id
    FROM replacement_data
"""


def table_append(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Append the replacement snapshot to a copy of the original, assigning ids after the original's maximum id."""
    old_df, new_df = read_pair(spark, data_dir)
    table = Workspace(spark, workspace).table("snapshot")
    table.replace(old_df.withColumn("source_id", F.col("id")))
    append_with_identity(
        table, new_df.withColumnRenamed("id", "source_id"), order_by="source_id"
    )
    return table.read()


TABLE_REPLACE_SQL = TABLE_SCAN_SQL


def table_replace(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the original snapshot, then overwrite it with the replacement without validation."""
    table = Workspace(spark, workspace).table("snapshot")
    for snapshot_df in read_pair(spark, data_dir):
        table.replace(snapshot_df)
    return table.read()


# Sentinel values that represent a missing integer key, with their labels.
MISSING_MARKS = ((None, "null"), (0, "blank"), (-1, "default"))
VALUES_SOURCE_SQL = """
    WITH marks(marked, mark) AS (VALUES (NULL, 'null'), (0, 'blank'), (-1, 'default'))
    SELECT a.mark AS id1_mark, b.mark AS id2_mark, count(*) AS n_rows
    FROM replacement_data
    LEFT JOIN marks a ON id1 IS NOT DISTINCT FROM a.marked LEFT JOIN marks b ON id2 IS NOT DISTINCT FROM b.marked
    GROUP BY ALL
"""


def values_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replacement rows by each key column's missing-value sentinel, if any, using an inline lookup table."""
    sentinels_df = F.broadcast(
        create_literal_df(spark, MISSING_MARKS, "value INT, mark STRING")
    )
    df = _read_replacement(spark, data_dir)
    for key in KEYS:
        df = null_safe_join(df, sentinels_df.toDF(key, f"{key}_mark"), [key], "left")
    return counting.key_counts(df, [f"{key}_mark" for key in KEYS], "n_rows")


IDENTITY_KEY_SQL = (
    "SELECT *, row_number() OVER (ORDER BY id) AS compact_id FROM replacement_data"
)


def identity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a gapless ``compact_id`` sequence to the replacement snapshot, ordered by ``id``."""
    return with_sequence(
        _read_replacement(spark, data_dir), order_by="id", name="compact_id"
    )


PROJECT_RENAME_SQL = "SELECT 'new' AS side, id AS source_id, id1 AS entity, id2 AS code FROM replacement_data"


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replacement snapshot with descriptive column names and a ``side`` label."""
    df = _read_replacement(spark, data_dir).withColumnsRenamed(
        {"id": "source_id", "id1": "entity", "id2": "code"}
    )
    return df.select(F.lit(counting.NEW).alias("side"), "*")


FILTER_IS_NULL_SQL = "SELECT * FROM replacement_data WHERE coalesce(id1, id2) IS NULL"


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replacement rows whose key columns are all null."""
    return _read_replacement(spark, data_dir).filter(is_all_null_key(KEYS))


FILTER_COMPARE_SQL = f"SELECT * FROM {tally_sql()} WHERE oc BETWEEN 1 AND nc - 1"


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys present in the original snapshot whose row count increased."""
    return counting.tally(*read_pair(spark, data_dir), KEYS).filter(
        (F.col("oc") != 0) & (F.col("oc") < F.col("nc"))
    )


NULL_TO_BLANK_SQL = (
    "SELECT id, coalesce(id1, 0) AS id1, coalesce(id2, 0) AS id2 FROM replacement_data"
)


def null_to_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replacement snapshot with null keys coalesced to 0, as some comparison methods treat them."""
    df = _read_replacement(spark, data_dir)
    return df.withColumns({key: null_as_blank(df.schema[key]) for key in KEYS})


KEY_COUNTS_SQL = "SELECT id1, id2, count(*) AS n FROM replacement_data GROUP BY ALL"


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per key in the replacement snapshot."""
    return counting.key_counts(_read_replacement(spark, data_dir), KEYS)


DISTINCT_ROWS_SQL = "SELECT DISTINCT id1, id2 FROM replacement_data"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys in the replacement snapshot."""
    return _read_replacement(spark, data_dir).select(*KEYS).distinct()


SET_EXCEPT_SQL = f"SELECT id1, id2 FROM {tally_sql()} WHERE nc = 0"


def set_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removed keys. Deduplicating first prevents hot keys from skewing the anti join used by ``subtract``."""
    old_keys_df, new_keys_df = (
        df.select(*KEYS).distinct() for df in read_pair(spark, data_dir)
    )
    return old_keys_df.subtract(new_keys_df)


SET_UNION_SQL = f"SELECT DISTINCT id1, id2 FROM {sides_sql(*PAIRS['drift'])}"


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys across both snapshots."""
    old_df, new_df = read_pair(spark, data_dir)
    return old_df.union(new_df).select(*KEYS).distinct()


COUNT_DELTA_SQL = f"SELECT id1, id2, nc - oc AS delta FROM {tally_sql()}"


def count_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed row count delta for each key."""
    return counting.tally(*read_pair(spark, data_dir), KEYS).select(
        *KEYS, (F.col("nc") - F.col("oc")).alias("delta")
    )


JOIN_LEFT_SQL = f"""
    SELECT id1, id2, nc, if(found, id1, NULL) AS old_id1, if(found, id2, NULL) AS old_id2, if(found, oc, NULL) AS oc
    FROM (SELECT *, oc > 0 AND id1 IS NOT NULL AND id2 IS NOT NULL AS found FROM {tally_sql()} WHERE nc > 0)
"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join replacement key counts to original key counts using ``=``, which is not null-safe."""
    return _rename_joined_columns(_read_counted_pair(spark, data_dir).join("left"))


JOIN_LATERAL_SQL = JOIN_LEFT_SQL


def join_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``join_left`` using a correlated subquery."""
    return _rename_joined_columns(_read_counted_pair(spark, data_dir).lateral_join())


JOIN_BLANK_KEYS_SQL = f"""
    WITH counts AS (SELECT *, [coalesce(id1, 0), coalesce(id2, 0)] AS merged FROM {tally_sql()})
    SELECT k.id1, k.id2, k.nc, p.id1 AS old_id1, p.id2 AS old_id2, p.oc
    FROM (FROM counts WHERE nc > 0) k LEFT JOIN (FROM counts WHERE oc > 0) p USING (merged)
"""


def join_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each replacement key to all matching original keys, treating nulls in the join key as 0."""
    return _rename_joined_columns(
        _read_counted_pair(spark, data_dir).join("left", nulls="blank")
    )


JOIN_INNER_RESIDUAL_SQL = (
    f"SELECT id1, id2, oc, nc FROM ({JOIN_LEFT_SQL}) WHERE oc < nc"
)


def join_inner_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys whose row count increased, using an inner join on ``=`` that excludes keys containing nulls."""
    return (
        _read_counted_pair(spark, data_dir)
        .join("inner")
        .filter(F.col("oc") < F.col("nc"))
        .select(*KEYS, "oc", "nc")
    )


JOIN_ANTI_SQL = f"SELECT id1, id2, nc FROM ({JOIN_LEFT_SQL}) WHERE oc IS NULL"


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched replacement keys and their counts, using an anti join on ``=`` (not null-safe)."""
    return _read_counted_pair(spark, data_dir).join("left_anti")


JOIN_LEFT_UNMATCHED_SQL = JOIN_ANTI_SQL


def join_left_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``join_anti`` using a left join and a null filter."""
    pair = _read_counted_pair(spark, data_dir)
    return pair.join("left").filter(pair.looks_unmatched()).select(*KEYS, "nc")


JOIN_NOT_IN_SQL = (
    "SELECT * FROM replacement_clean WHERE id1 <> ALL (SELECT id1 FROM original_clean)"
)


def join_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the clean replacement snapshot whose id1 is ``NOT IN`` the clean original."""
    old_df, new_df = read_pair(spark, data_dir, "clean")
    return filter_not_in(new_df, old_df, "id1")


FILTER_BOOLEAN_SQL = (
    f"SELECT * FROM ({JOIN_LEFT_SQL}) WHERE (oc IS NULL AND nc > 1) OR nc >= 2 * oc"
)


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ``join_left`` to suspected duplicate loads: unmatched duplicate keys, or counts that at least doubled."""
    old_count, new_count = F.col("oc"), F.col("nc")
    return join_left(spark, data_dir).filter(
        (old_count.isNull() & (new_count > 1)) | (new_count >= 2 * old_count)
    )


CASE_WHEN_SQL = f"""
    SELECT id1, id2, coalesce(['shrunk', 'same', 'grown'][2 + sign(nc - oc)], 'unmatched') AS movement
    FROM ({JOIN_LEFT_SQL})
"""


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ``join_left`` key by count change. Unmatched keys compare as null and fall to ``otherwise``."""
    oc, nc = F.col("oc"), F.col("nc")
    change_type = (
        F.when(oc < nc, "grown")
        .when(oc > nc, "shrunk")
        .when(oc == nc, "same")
        .otherwise("unmatched")
    )
    return join_left(spark, data_dir).select(*KEYS, change_type.alias("movement"))
