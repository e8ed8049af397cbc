"""Record linkage jobs that train on the labeled pairs in ``match_reviews``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.matching import RecordLayout
from snapdiff.plans.relinking import find_rekeyed, train_and_score
from snapdiff.sources.dataset import COLUMN_DEFAULTS, RECORD_KEYS, read_pair, read_table
from snapdiff.sources.workspace import Workspace

RECORD_LAYOUT = RecordLayout(
    (
        "key1",
        "key2",
        "title",
        "category",
        "amount",
        "weight",
        "is_active",
        "valid_from",
        "updated_at",
        "note",
    ),
    COLUMN_DEFAULTS,
)


def score_record_matches(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Train and save a model that predicts if two rows are versions of one record, then score all candidate pairs.

    Reviews whose ``original_id`` is divisible by 5 are flagged ``held_out`` and reserved for model evaluation.
    """
    old_df, new_df = read_pair(spark, data_dir, "records")
    reviews_df = read_table(spark, data_dir, "match_reviews").withColumn(
        "held_out", F.col("original_id") % 5 == 0
    )
    model_table = Workspace(spark, workspace).table("match_model")
    scored_df = train_and_score(
        model_table,
        old_df,
        new_df,
        reviews_df,
        RECORD_LAYOUT,
        training=~F.col("held_out"),
    )
    return scored_df.select("review_id", "held_out", "score")


def link_rekeyed_records(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Find rekeyed records by matching apparently removed records one-to-one with apparently added records."""
    old_df, new_df = read_pair(spark, data_dir, "records")
    model_table = Workspace(spark, workspace).table("link_model")
    return find_rekeyed(
        model_table,
        old_df,
        new_df,
        read_table(spark, data_dir, "match_reviews"),
        RECORD_KEYS,
        RECORD_LAYOUT,
    )
