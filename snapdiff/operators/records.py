"""Compare record contents between snapshots, beyond which keys exist."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from snapdiff.functions.columns import col, cols, make_struct, total
from snapdiff.functions.similarity import nearly_equal
from snapdiff.operators.counting import NEW, OLD, union_snapshots, side_count_aggregates
from snapdiff.operators.skew import profile_skew, salted_join
from snapdiff.sources.scratch import materialize
from snapdiff.validation import check_keys, check_same_schema

# Extra digits of precision for decimal sums, enough for 10 ** 14 rows.
TOTAL_DIGITS = 14


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window so that each task shuffles only one row per key.
    """
    values = F.struct(*cols(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*cols(keys)).agg(
        F.max_by(values, F.struct(*cols(order_by))).alias("__row")
    )
    return latest_df.select(*cols(keys), "__row.*")


def find_content_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    version: str,
    id_col: str = "id",
) -> DataFrame:
    """Return ``[*keys, old_id, new_id, changed_columns]`` for shared keys whose latest rows differ in ``columns``.

    A key's latest row is the one with the highest ``version``, with ties broken by the highest ``id_col``.
    """
    required_columns = list(dict.fromkeys([*keys, *columns, version, id_col]))
    check_keys(old, new, required_columns, reserved=("oc", "nc"))
    row = F.struct(*cols([id_col, *columns]))
    sort_key = F.struct(*cols([version, id_col]))
    latest_df = (
        union_snapshots(old, new, required_columns)
        .groupBy(*cols(keys))
        .agg(
            F.max_by(row, _value_if_on_side("oc", sort_key)).alias("__old"),
            F.max_by(row, _value_if_on_side("nc", sort_key)).alias("__new"),
        )
    )
    old_row, new_row = F.col("__old"), F.col("__new")
    changed_columns = F.concat_ws(
        ",",
        *(F.when(~old_row[name].eqNullSafe(new_row[name]), name) for name in columns),
    )
    return (
        latest_df.filter(old_row.isNotNull() & new_row.isNotNull())
        .select(
            *cols(keys),
            old_row[id_col].alias("old_id"),
            new_row[id_col].alias("new_id"),
            changed_columns.alias("changed_columns"),
        )
        .filter(F.col("changed_columns") != "")
    )


def mismatch_rates(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tolerances: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute per-column mismatch statistics over the keys that have exactly one row in each snapshot.

    Return ``[column_name, n_equal, n_nulled, n_filled, n_changed, mismatch_rate]``. ``tolerances`` maps numeric columns
    to the maximum relative difference at which two values still count as equal.
    """
    check_keys(old, new, [*keys, *columns], reserved=("oc", "nc"))
    row = F.struct(*cols(columns))
    matched_df = (
        union_snapshots(old, new, [*keys, *columns])
        .groupBy(*cols(keys))
        .agg(
            *side_count_aggregates(),
            F.any_value(_value_if_on_side("oc", row), True).alias("__old"),
            F.any_value(_value_if_on_side("nc", row), True).alias("__new"),
        )
        .filter((F.col("oc") == 1) & (F.col("nc") == 1))
    )

    def build_column_stats(name: str) -> Column:
        old_value = F.col("__old")[name]
        new_value = F.col("__new")[name]
        tolerance = (tolerances or {}).get(name)
        is_equal = (
            old_value.eqNullSafe(new_value)
            if tolerance is None
            else nearly_equal(old_value, new_value, tolerance)
        )
        return make_struct(
            column_name=F.lit(name),
            n_equal=F.count_if(is_equal),
            n_nulled=F.count_if(old_value.isNotNull() & new_value.isNull()),
            n_filled=F.count_if(old_value.isNull() & new_value.isNotNull()),
            n_changed=F.count_if(
                old_value.isNotNull() & new_value.isNotNull() & ~is_equal
            ),
            mismatch_rate=F.try_divide(F.count_if(~is_equal), F.count("*")),
        )

    return matched_df.agg(
        F.array(*map(build_column_stats, columns)).alias("figures")
    ).select(F.inline("figures"))


def totals_by_group(
    old: DataFrame, new: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Reconcile row counts and amounts per group. Decimal sums are exact.

    Return ``[*group_cols, old_rows, new_rows, old_amount, new_amount, amount_change, balanced]``.
    """
    check_keys(old, new, [*group_cols, amount_col], reserved=("oc", "nc"))
    amount = col(amount_col)
    data_type = old.schema[amount_col].dataType
    if isinstance(data_type, DecimalType):
        # Spark's sum already adds ten digits of precision.
        amount = amount.cast(
            DecimalType(
                min(data_type.precision + TOTAL_DIGITS - 10, 38), data_type.scale
            )
        )
    totals_df = (
        union_snapshots(old, new, [*group_cols, amount_col])
        .groupBy(*cols(group_cols))
        .agg(
            F.sum("oc").alias("old_rows"),
            F.sum("nc").alias("new_rows"),
            total(_value_if_on_side("oc", amount)).alias("old_amount"),
            total(_value_if_on_side("nc", amount)).alias("new_amount"),
        )
    )
    amount_change = (F.col("new_amount") - F.col("old_amount")).cast(
        totals_df.schema["old_amount"].dataType
    )
    is_balanced = (F.col("old_rows") == F.col("new_rows")) & (amount_change == 0)
    return totals_df.withColumns(
        {"amount_change": amount_change, "balanced": is_balanced}
    )


def segment_losses(
    old: DataFrame, new: DataFrame, keys: Sequence[str], segments: Mapping[str, Column]
) -> DataFrame:
    """Count, per segment, the rows of ``old`` whose key is missing from ``new``.

    Return ``[column_name, segment, n_rows, n_lost, lift]``. ``segments`` maps names to the expressions to segment the
    rows by. ``lift`` is a segment's loss rate divided by the loss rate of the whole table.
    """
    check_keys(old, new, keys)
    segment_cols = {
        f"__segment{i}": expr.cast("string") for i, expr in enumerate(segments.values())
    }
    counts_df = (
        old.withColumns(segment_cols)
        .groupBy(*cols(keys), *segment_cols)
        .agg(F.count("*").alias("__rows"))
    )
    new_keys_df = new.select(*cols(keys)).distinct().withColumn("__kept", F.lit(True))
    segment_structs = [
        make_struct(column_name=F.lit(name), segment=F.col(alias))
        for name, alias in zip(segments, segment_cols)
    ]
    losses_df = materialize(
        salted_join(counts_df, new_keys_df, keys, "left", profile_skew(old, keys))
        .select(F.inline(F.array(*segment_structs)), "__rows", "__kept")
        .groupBy("column_name", "segment")
        .agg(
            F.sum("__rows").alias("n_rows"),
            total("__rows", where=F.col("__kept").isNull()).alias("n_lost"),
        )
    )
    overall_loss_rate = losses_df.agg(
        F.try_divide(F.sum("n_lost"), F.sum("n_rows"))
    ).scalar()
    return losses_df.withColumn(
        "lift", F.try_divide(F.col("n_lost") / F.col("n_rows"), overall_loss_rate)
    )


def distinct_records(old: DataFrame, new: DataFrame, id_col: str = "id") -> DataFrame:
    """Deduplicate records across both snapshots, ignoring ``id_col``. Return ``[side, source_id, *columns, oc, nc]``.

    ``side`` and ``source_id`` identify the record's lowest-id row in ``old``, or in ``new`` if ``old`` has none.
    """
    check_same_schema(old.schema, new.schema)
    check_keys(old, new, old.columns, reserved=("oc", "nc", "side", "source_id"))
    content_cols = cols(name for name in old.columns if name != id_col)
    first_id = F.coalesce(
        F.min(_value_if_on_side("oc", col(id_col))), F.min(col(id_col))
    )
    return (
        union_snapshots(old, new, old.columns)
        .groupBy(*content_cols)
        .agg(*side_count_aggregates(), first_id.alias("source_id"))
        .select(
            F.when(F.col("oc") > 0, OLD).otherwise(NEW).alias("side"),
            "source_id",
            *content_cols,
            "oc",
            "nc",
        )
    )


def _value_if_on_side(count_col: str, value: Column) -> Column:
    return F.when(F.col(count_col) > 0, value)
