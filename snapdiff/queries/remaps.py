"""Jobs that use the ``key_remaps`` log of id1 values remapped between snapshots."""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.remaps import (
    differences_after_remaps,
    totals_by_remap_component,
    resolve_final_values,
)
from snapdiff.queries.shared import tally_sql
from snapdiff.sources.dataset import KEYS, read_pair, read_table

_ENTRIES_SQL = "(FROM key_remaps WHERE old_id1 IS NOT NULL AND new_id1 IS NOT NULL)"

RESOLVE_REMAPS_SQL = f"""
    WITH RECURSIVE holding AS (SELECT old_id1, arg_max(new_id1, remap_id) AS new_id1 FROM {_ENTRIES_SQL} GROUP BY ALL),
    moves AS (FROM holding WHERE old_id1 <> new_id1),
    walks AS (
        SELECT old_id1, old_id1 AS reached, [old_id1] AS visited FROM holding
        UNION ALL
        SELECT w.old_id1, m.new_id1, list_append(visited, m.new_id1)
        FROM walks w JOIN moves m ON m.old_id1 = w.reached WHERE NOT list_contains(visited, m.new_id1)
    )
    SELECT old_id1, reached AS final_id1, (len(visited) - 1)::INT AS hops, reached IS NULL AS loops
    FROM holding LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT old_id1 FROM moves)) USING (old_id1)
"""


def resolve_remaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each remapped id1 to its final value and flag chains that end in a cycle."""
    return resolve_final_values(read_table(spark, data_dir, "key_remaps")).toDF(
        "old_id1", "final_id1", "hops", "loops"
    )


DIFF_AFTER_REMAPS_SQL = f"""
    WITH renumbered AS (
        SELECT id, coalesce(final_id1, id1) AS id1, id2
        FROM original_data LEFT JOIN ({RESOLVE_REMAPS_SQL}) ON id1 = old_id1
    )
    SELECT * FROM {tally_sql("renumbered")} WHERE oc <> nc
"""


def diff_after_remaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the snapshots after remapping the original, so remapped records are not reported as removed and added."""
    return differences_after_remaps(
        *read_pair(spark, data_dir),
        KEYS,
        "id1",
        read_table(spark, data_dir, "key_remaps"),
    )


REMAP_FAMILIES_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT old_id1 AS a, new_id1 AS b FROM {_ENTRIES_SQL} UNION SELECT new_id1, old_id1 FROM {_ENTRIES_SQL}
    ),
    reach AS (
        SELECT DISTINCT a AS origin, a AS id1 FROM links
        UNION
        SELECT origin, b FROM reach JOIN links ON a = id1 WHERE b > origin
    )
    SELECT family_id1, count(*) AS n_values,
           coalesce(sum(oc), 0)::BIGINT AS old_rows, coalesce(sum(nc), 0)::BIGINT AS new_rows
    FROM (SELECT id1, min(origin) AS family_id1 FROM reach GROUP BY ALL) LEFT JOIN {tally_sql(keys="id1")} USING (id1)
    GROUP BY ALL
"""


def remap_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group id1 values into connected components of the full remap history, with old and new row counts for each."""
    totals_df = totals_by_remap_component(
        *read_pair(spark, data_dir), "id1", read_table(spark, data_dir, "key_remaps")
    )
    return totals_df.withColumnRenamed("family", "family_id1")
