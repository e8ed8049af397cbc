"""Sketches, samples and Bloom filters, for when an exact diff is too expensive or only one snapshot is available."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import cols, bit_mask
from snapdiff.functions.keys import key_hash
from snapdiff.operators.counting import union_snapshots, key_counts, tally
from snapdiff.operators.history import DATE, snapshot_dates
from snapdiff.operators.skew import null_safe_join
from snapdiff.validation import check_columns, check_keys

# A theta sketch keeps about 2 ** precision hashes of 8 bytes; its relative standard error is 2 ** (-precision / 2).
OVERLAP_PRECISION = 16
SIMILARITY_PRECISION = 14
TASKS_PER_MERGE = 512

# Setting 6 bits of one 64-bit word per key, with 4 keys per word, gives a false positive rate of about 0.4%.
BLOOM_KEYS_PER_WORD = 4
BLOOM_BITS_PER_KEY = 6
MAX_BROADCAST_WORDS = 2_000_000

# Expected occurrences of a heavy hitter in the sample. The probability of seeing fewer than half is below 1e-10.
HEAVY_KEY_SAMPLES = 200


def build_key_sketches(
    df: DataFrame, keys: Sequence[str], group_cols: Sequence[str], precision: int
) -> DataFrame:
    """Return ``[*group_cols, n_rows, sketch]``, with a bounded-size theta sketch of each group's keys.

    The per-task sketches are merged in two stages so that no single task has to merge them all.
    """
    check_columns(df, [*group_cols, *keys])
    merge_group = F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    return (
        df.select(
            *cols(group_cols),
            key_hash(keys).alias("__hash"),
            merge_group.alias("__merge_group"),
        )
        .groupBy(*cols(group_cols), "__merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("__hash", precision).alias("sketch"),
        )
        .groupBy(*cols(group_cols))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.theta_union_agg("sketch", precision).alias("sketch"),
        )
    )


def estimate_overlap(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    precision: int = OVERLAP_PRECISION,
) -> DataFrame:
    """Estimate ``[old_keys, new_keys, all_keys, added_keys, removed_keys]`` as one row, without shuffling any keys."""
    check_keys(old, new, keys, reserved=("oc", "nc"))
    sketches_df = build_key_sketches(
        union_snapshots(old, new, keys), keys, ["oc"], precision
    ).agg(
        F.theta_union_agg(F.when(F.col("oc") > 0, F.col("sketch")), precision).alias(
            "old"
        ),
        F.theta_union_agg(F.when(F.col("oc") == 0, F.col("sketch")), precision).alias(
            "new"
        ),
    )
    key_sets = {
        "old_keys": F.col("old"),
        "new_keys": F.col("new"),
        "all_keys": F.theta_union("old", "new", precision),
        "added_keys": F.theta_difference("new", "old"),
        "removed_keys": F.theta_difference("old", "new"),
    }
    return sketches_df.select(
        *(
            F.theta_sketch_estimate(sketch).alias(name)
            for name, sketch in key_sets.items()
        )
    )


def build_snapshot_sketches(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``[snapshot_date, n_rows, sketch]``, the input to ``estimate_snapshot_similarities``."""
    return build_key_sketches(history, keys, [DATE], SIMILARITY_PRECISION)


def estimate_snapshot_similarities(sketches_df: DataFrame) -> DataFrame:
    """Estimate the Jaccard index of every pair of snapshots.

    Return ``[old_date, new_date, old_rows, new_rows, similarity]``. Only the stored sketches are read, so the cost
    scales with the number of dates rather than the number of rows.
    """
    dates = F.lit(snapshot_dates(sketches_df)).cast("ARRAY<DATE>")
    selected_df = sketches_df.select(DATE, "n_rows", "sketch")
    old_df = selected_df.toDF("old_date", "old_rows", "old")
    new_df = selected_df.toDF("new_date", "new_rows", "new")
    n_shared = F.theta_sketch_estimate(F.theta_intersection("old", "new"))
    diff_sizes = [
        F.theta_sketch_estimate(F.theta_difference(*pair))
        for pair in (("old", "new"), ("new", "old"))
    ]
    return (
        old_df.withColumn(
            "new_date", F.explode(F.filter(dates, lambda day: day > F.col("old_date")))
        )
        .join(new_df, "new_date")
        .select(
            "old_date",
            "new_date",
            "old_rows",
            "new_rows",
            (n_shared / sum(diff_sizes, n_shared)).alias("similarity"),
        )
    )


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Return ``[*keys, n, side_rows]`` for the keys that hold at least ``share`` of the table's ``side_rows`` rows.

    A fixed-size sample selects at most about ``2 / share`` candidate keys, and only those are counted exactly.
    """
    check_columns(df, keys)
    if not 1e-5 <= share <= 1:
        raise ValueError(
            "share must lie between 0.00001 and 1; count all keys to find lighter ones"
        )
    n_rows = df.count()
    fraction = min(1.0, HEAVY_KEY_SAMPLES / (share * max(n_rows, 1)))
    sample_counts_df = key_counts(df.sample(fraction, seed=0), keys)
    candidates_df = sample_counts_df.filter(
        F.col("n") >= share * n_rows * fraction / 2
    ).drop("n")
    counts_df = key_counts(
        null_safe_join(df, F.broadcast(candidates_df), keys, "left_semi"), keys
    )
    return counts_df.filter(F.col("n") / max(n_rows, 1) >= share).withColumn(
        "side_rows", F.lit(n_rows).cast("long")
    )


def compare_sampled_key_counts(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    fraction: float,
    seed: str = "audit",
) -> DataFrame:
    """Return exact old and new row counts for a ``fraction`` of the keys.

    Keys are sampled by hash, so the sample is the same in both snapshots and across runs.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    is_sampled = F.shiftrightunsigned(key_hash(keys, seed), 11) < fraction * 2**53
    return tally(old, new, keys).filter(is_sampled)


def estimate_bloom_filter_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the number of 64-bit words needed for a Bloom filter of these keys."""
    return (
        df.agg(F.approx_count_distinct(key_hash(keys))).collect()[0][0]
        // BLOOM_KEYS_PER_WORD
        + 1
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str], n_words: int) -> DataFrame:
    """Build a Bloom filter of the keys as a ``[word_no, bits]`` DataFrame, so it need not fit on one machine."""
    check_columns(df, keys)
    return df.groupBy(_bloom_word_index(keys, n_words).alias("word_no")).agg(
        F.bit_or(_bloom_bit_mask(keys)).alias("bits")
    )


def find_keys_not_in_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_df: DataFrame, n_words: int
) -> DataFrame:
    """Return ``[*keys, nc]`` for the keys of ``df`` that are definitely not in the Bloom filter ``bloom_df``."""
    words_df = bloom_df.select(
        F.col("word_no").alias("__word_no"), F.col("bits").alias("__bits")
    )

    def anti_join(probe_df: DataFrame, filter_df: DataFrame) -> DataFrame:
        unset_bits = _bloom_bit_mask(keys).bitwiseAND(F.bitwise_not("__bits"))
        return probe_df.join(
            filter_df,
            (_bloom_word_index(keys, n_words) == F.col("__word_no"))
            & (unset_bits == 0),
            "left_anti",
        )

    if n_words <= MAX_BROADCAST_WORDS:
        return key_counts(anti_join(df, F.broadcast(words_df)), keys, "nc")
    # A filter too large to broadcast needs a shuffle join. Aggregate first so that hot keys do not skew it.
    return anti_join(key_counts(df, keys, "nc"), words_df)


def _bloom_word_index(keys: Sequence[str], n_words: int) -> Column:
    return F.pmod(key_hash(keys, "word"), F.lit(n_words))


def _bloom_bit_mask(keys: Sequence[str]) -> Column:
    hash_value = key_hash(keys, "bits")
    bits = [
        bit_mask(F.shiftright(hash_value, 6 * i)) for i in range(BLOOM_BITS_PER_KEY)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
