"""Comparisons of the item snapshots, whose schemas differ."""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.schemas import find_renamed_columns
from snapdiff.plans.evolution import write_evolved_schema_diff
from snapdiff.queries.shared import same_key_sql, union_sql
from snapdiff.sources.dataset import ITEM_KEYS, read_pair
from snapdiff.sources.workspace import Workspace

ITEM_RENAMES = {"label": "title", "price": "unit_price", "listed_on": "listed_at"}

DIFF_EVOLVED_SCHEMA_SQL = """
    SELECT if(oc > 0, 'old', 'new') AS side, source_id, item_no, depot, title, quantity, unit_price, listed_at, oc, nc
    FROM (
        SELECT item_no, depot, title, quantity, unit_price, listed_at, weight, bins, width, height,
               count(*) FILTER (is_old) AS oc, count(*) FILTER (NOT is_old) AS nc,
               coalesce(min(id) FILTER (is_old), min(id)) AS source_id
        FROM (
            SELECT false AS is_old, id, item_no, depot, title, quantity, unit_price, listed_at, weight, bins,
                   box.width, box.height
            FROM replacement_items
            UNION ALL
            SELECT true, id, item_no, depot, label, quantity, price, listed_on::TIMESTAMP, weight::DOUBLE, bins,
                   box.width, box.height
            FROM original_items
        )
        GROUP BY ALL
    )
    WHERE oc <> nc
"""


def diff_evolved_schema(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the items that differ after column renames and type widening, along with a schema change report."""
    diff_df = write_evolved_schema_diff(
        Workspace(spark, workspace), *read_pair(spark, data_dir, "items"), ITEM_RENAMES
    )
    return diff_df.select(
        "side",
        "source_id",
        *ITEM_KEYS,
        "title",
        "quantity",
        "unit_price",
        "listed_at",
        "oc",
        "nc",
    )


_COLUMN_PAIRS_SQL = union_sql(
    f"""
        SELECT '{old_column}' AS old_column, '{new_column}' AS new_column,
               count(*) FILTER ({old_column} IS NOT NULL OR {new_column} IS NOT NULL) AS n_compared,
               count(*) FILTER ({old_column} = {new_column}) AS n_equal
        FROM sole
    """
    for dropped_columns, added_columns in [
        (["label", "shelf"], ["title", "maker"]),
        (["price", "min_stock"], ["unit_price", "list_price"]),
        (["listed_on"], ["listed_at"]),
    ]
    for old_column in dropped_columns
    for new_column in added_columns
)
DETECT_RENAMED_COLUMNS_SQL = f"""
    WITH sole AS (
        FROM (FROM original_items QUALIFY count(*) OVER (PARTITION BY item_no, depot) = 1) a
        JOIN (FROM replacement_items QUALIFY count(*) OVER (PARTITION BY item_no, depot) = 1) b
            ON {same_key_sql("a", "b", ITEM_KEYS)}
    ),
    pairs AS ({_COLUMN_PAIRS_SQL})
    SELECT *, 2 * n_equal > n_compared AND NOT EXISTS (
        FROM pairs r WHERE (r.old_column = p.old_column) <> (r.new_column = p.new_column) AND r.n_equal >= p.n_equal
    ) AS renamed
    FROM pairs p
"""


def detect_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column renames by comparing the values of apparently dropped and added columns."""
    return find_renamed_columns(*read_pair(spark, data_dir, "items"), ITEM_KEYS)
