"""Jobs that ingest and audit the raw text lines delivered as new rows for the main table."""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.deliveries import audit_batches
from snapdiff.plans.daily_counts import update_daily_counts
from snapdiff.plans.loading import load_lines
from snapdiff.sources.dataset import KEYS, read_table
from snapdiff.sources.workspace import Workspace

_FIRST_DELIVERIES_SQL = "(FROM load_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1)"


def parsed_lines_sql(lines_table: str) -> str:
    """Build a subquery that parses the raw lines in ``lines_table``, adding ``outcome``, ``id1`` and ``id2``."""

    def is_valid_sql(field: str) -> str:
        is_integer_sql = f"regexp_full_match({field}, '-?[0-9]+') AND try_cast({field} AS INT) IS NOT NULL"
        return f"({field} IN ('', 'NULL') OR ({is_integer_sql}))"

    def parsed_value_sql(field: str) -> str:
        return f"CASE WHEN outcome = 'loaded' THEN if({field} = '', 0, try_cast({field} AS INT)) END"

    return f"""(
        SELECT *, CASE WHEN raw_line IS NULL OR len(string_split(raw_line, ',')) <> 2 THEN 'bad_shape'
                       WHEN {is_valid_sql("a")} AND {is_valid_sql("b")} THEN 'loaded' ELSE 'bad_value' END AS outcome,
               {parsed_value_sql("a")} AS id1, {parsed_value_sql("b")} AS id2
        FROM (
            SELECT *, trim(split_part(raw_line, ',', 1), ' ') AS a, trim(split_part(raw_line, ',', 2), ' ') AS b
            FROM {lines_table}
        )
    )"""


LOAD_TEXT_LINES_SQL = f"SELECT line_id, batch_id, outcome, id1, id2 FROM {parsed_lines_sql(_FIRST_DELIVERIES_SQL)}"


def load_text_lines(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load the raw lines into a typed table, deduplicating redeliveries and quarantining malformed lines."""
    ws = Workspace(spark, workspace)
    lines_df = read_table(spark, data_dir, "load_lines")
    return load_lines(ws.table("loaded"), ws.table("quarantine"), lines_df, KEYS)


INCREMENTAL_COUNTS_SQL = f"""
    SELECT id1, id2, count(line_id) AS added, count(*) AS n
    FROM (
        SELECT id1, id2, line_id FROM ({LOAD_TEXT_LINES_SQL}) WHERE outcome = 'loaded'
        UNION ALL SELECT id1, id2, NULL FROM original_data
    )
    GROUP BY ALL
"""


def incremental_counts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Incrementally add each day's lines to the stored key counts, without recounting the original table."""
    original_df, lines_df = (
        read_table(spark, data_dir, name) for name in ("original_data", "load_lines")
    )
    ws = Workspace(spark, workspace)
    return update_daily_counts(
        ws.table("running_counts"),
        ws.table("parsed_lines"),
        original_df,
        lines_df,
        KEYS,
    )


DELIVERY_AUDIT_SQL = f"""
    SELECT l.batch_id, count(*) AS n_rows, count(DISTINCT line_id) FILTER (l.batch_id = f.batch_id) AS n_first,
           n_rows - n_first AS n_repeats, count(*) FILTER (l.raw_line IS DISTINCT FROM f.raw_line) AS n_conflicts
    FROM load_lines l JOIN {_FIRST_DELIVERIES_SQL} f USING (line_id) GROUP BY l.batch_id
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate and conflicting lines in each batch."""
    return audit_batches(read_table(spark, data_dir, "load_lines"))
