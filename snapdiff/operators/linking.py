"""Greedy one-to-one record linkage that never enumerates candidate pairs.

With an agreement-only model, a pair's score depends on its agreement *pattern*: the set of columns on which the two
records agree, encoded as a bitmask. Records with the same values in a pattern's columns form a *block*.

Blocking on the minimal patterns that reach the score threshold identifies the records that have any candidate. Those
blocks are then split on the columns where only some of their pairs agree, so that every pair shares a block for its
exact pattern. In each iteration, a record is assigned to its highest-scoring block that has records from both sides,
and the two sides of each block are paired in id order. The result is equivalent to sorting all pairs by score and
accepting each pair whose records are still unmatched, but the cost is linear in the number of records, even if a third
of them are identical.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import col
from snapdiff.functions.similarity import BOTH_MISSING, SAME
from snapdiff.operators.counting import (
    union_snapshots,
    side_count_aggregates,
    union_all,
)
from snapdiff.operators.matching import AGREEMENT_LEVELS, MatchModel, RecordLayout
from snapdiff.operators.rows import build_row_crosswalk
from snapdiff.operators.skew import broadcast_if_small, long_array_literal, lookup_join
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.scratch import ScratchSpace, cached

MAX_COLUMNS = 10

_RECORD_COLUMNS = ["id", "oc", "nc"]
_BLOCK_COLUMNS = ["log_odds", "pattern", "block"]


def link_records(
    old: DataFrame,
    new: DataFrame,
    layout: RecordLayout,
    model: MatchModel,
    min_score: float = 0.5,
) -> DataFrame:
    """Link records one-to-one, returning ``[old_id, new_id, score, ambiguous]``.

    ``model`` must come from ``fit_agreement_model``. A pair is eligible if its matching non-missing values alone reach
    ``min_score``, so eligibility depends only on the two records and the model. Values missing from both records only
    add to the ``score`` of an eligible pair. A link is ``ambiguous`` if a third record also agrees on every column
    that the linked records agree on.
    """
    if len(layout.columns) > MAX_COLUMNS:
        raise ValueError(
            f"link on at most {MAX_COLUMNS} columns; the number of patterns doubles with each"
        )
    if any(
        level not in AGREEMENT_LEVELS or weight < 0
        for (_, level), weight in model.weights.items()
    ):
        raise ValueError("linking needs a model from fit_agreement_model")
    if not 0 < min_score < 1:
        raise ValueError("min_score must lie between 0 and 1")

    with ScratchSpace() as scratch:
        records = scratch.store(
            union_snapshots(
                _hash_records(old, layout),
                _hash_records(new, layout),
                ["id", "present", "hashes"],
            )
        )
        patterns = _find_candidate_patterns(
            records,
            find_minimal_patterns(layout, model, min_score),
            len(layout.columns),
            scratch,
        )
        candidates = patterns.select(
            *_RECORD_COLUMNS,
            _log_odds(layout, model),
            "pattern",
            _blocking_key(len(layout.columns)),
        )
        links = _link_greedily(candidates.distinct(), scratch)
    return links.select(
        "old_id",
        "new_id",
        (1 / (1 + F.exp(-F.col("log_odds")))).alias("score"),
        "ambiguous",
    )


def find_minimal_patterns(
    layout: RecordLayout, model: MatchModel, min_score: float
) -> list[int]:
    """Return the agreement patterns that reach ``min_score`` but would not if any one column were removed."""
    weights = {
        1 << i: model.weights.get((name, SAME), 0.0)
        for i, name in enumerate(layout.columns)
    }
    min_weight = math.log(min_score / (1 - min_score)) - model.intercept
    qualifying = {
        pattern
        for pattern in range(1, 2 ** len(weights))
        if sum(weight for bit, weight in weights.items() if pattern & bit) >= min_weight
    }
    return sorted(
        qualifying
        - {
            pattern | bit
            for pattern in qualifying
            for bit in weights
            if not pattern & bit
        }
    )


def _hash_records(df: DataFrame, layout: RecordLayout) -> DataFrame:
    values = [layout.canonical(df, name) for name in layout.columns]
    non_null_mask = _flags_to_bitmask([value.isNotNull() for value in values]).alias(
        "present"
    )
    hashes = F.array(*map(F.xxhash64, values)).alias("hashes")
    return df.select(
        col(layout.identity).cast("long").alias("id"), non_null_mask, hashes
    )


def _flags_to_bitmask(flags: Sequence[Column]) -> Column:
    return sum(flag.cast("int") * (1 << i) for i, flag in enumerate(flags))


def _blocking_key(n_columns: int) -> Column:
    masked_hashes = ", ".join(
        f"if(bit_get(pattern, {i}) = 1, hashes[{i}], NULL)" for i in range(n_columns)
    )
    return F.expr(f"xxhash64(pattern, {masked_hashes})").alias("block")


def _log_odds(layout: RecordLayout, model: MatchModel) -> Column:
    terms = []
    for i, name in enumerate(layout.columns):
        same_weight, missing_weight = (
            model.weights.get((name, level), 0.0) for level in (SAME, BOTH_MISSING)
        )
        terms.append(
            f"bit_get(pattern, {i}) * if(bit_get(present, {i}) = 1, {same_weight!r}D, {missing_weight!r}D)"
        )
    return (model.intercept + F.expr(" + ".join(terms))).alias("log_odds")


def _find_candidate_patterns(
    records: DataFrame,
    minimal_patterns: Sequence[int],
    n_columns: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the records that have a candidate match, with a row for each possible agreement ``pattern``."""
    applicable = F.filter(
        long_array_literal(minimal_patterns),
        lambda pattern: pattern.bitwiseAND(F.col("present")) == pattern,
    )
    record_blocks = records.withColumn("pattern", F.explode(applicable)).select(
        *_RECORD_COLUMNS, _blocking_key(n_columns)
    )
    block_stats = record_blocks.groupBy("block").agg(
        *side_count_aggregates(),
        F.bit_xor(F.xxhash64(*_RECORD_COLUMNS)).alias("members"),
    )
    # Closely matching records share many blocks, so deduplicate blocks that have the same members.
    deduplicated = (
        block_stats.filter("oc > 0 AND nc > 0")
        .groupBy("members", "oc", "nc")
        .agg(F.min("block").alias("block"))
    )
    blocks, n_blocks = scratch.store_with_count(deduplicated.select("block"))
    members = scratch.store(
        lookup_join(record_blocks, blocks, ["block"], "left_semi", n_blocks).join(
            records, _RECORD_COLUMNS
        )
    )

    always_agree, may_agree = [], []
    for i in range(n_columns):
        old_hash, new_hash = (
            f"if({side} > 0, hashes[{i}], NULL)" for side in ("oc", "nc")
        )
        always_agree.append(
            F.expr(
                f"min({old_hash}) = max({new_hash}) AND max({old_hash}) = min({new_hash})"
            )
        )
        may_agree.append(
            F.expr(
                f"min({old_hash}) <= max({new_hash}) AND max({old_hash}) >= min({new_hash})"
            )
        )
    masks = _flags_to_bitmask(always_agree).alias("always"), _flags_to_bitmask(
        may_agree
    ).alias("possibly")
    block_masks = members.groupBy("block").agg(*masks)
    patterns_sql = f"""
        aggregate(
            filter(sequence(0, {n_columns - 1}), at -> bit_get(possibly - always, at) = 1),
            array(always),
            (patterns, at) -> concat(patterns, transform(patterns, pattern -> pattern + shiftleft(1, at)))
        )
    """
    return lookup_join(members, block_masks, ["block"], "inner", n_blocks).withColumn(
        "pattern", F.explode(F.expr(patterns_sql))
    )


def _link_greedily(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Link the highest-scoring candidates first, returning ``[old_id, new_id, log_odds, ambiguous]``.

    Each iteration exhausts at least the highest-scoring block. Two iterations are usually enough.
    """
    schema = "old_id BIGINT, new_id BIGINT, log_odds DOUBLE, ambiguous BOOLEAN"
    link_dfs = [create_literal_df(candidates.sparkSession, [], schema)]
    stored_df, n_candidates = scratch.store_with_count(
        candidates.withColumn("ambiguous", F.lit(False))
    )
    candidates = stored_df
    while True:
        block_sizes = (
            candidates.groupBy(*_BLOCK_COLUMNS)
            .agg(*side_count_aggregates())
            .filter("oc > 0 AND nc > 0")
        )
        matchable = lookup_join(
            candidates,
            block_sizes.selectExpr(*_BLOCK_COLUMNS, "oc + nc > 2 AS crowded"),
            _BLOCK_COLUMNS,
            "inner",
            n_candidates,
        )
        stale_df = stored_df
        stored_df, n_candidates = scratch.store_with_count(
            matchable.selectExpr(
                *_RECORD_COLUMNS, *_BLOCK_COLUMNS, "ambiguous OR crowded AS ambiguous"
            )
        )
        scratch.release(stale_df)
        if not n_candidates:
            return union_all(link_dfs)

        best_blocks = stored_df.groupBy(*_RECORD_COLUMNS).agg(
            F.max(F.struct(*_BLOCK_COLUMNS, "ambiguous")).alias("best")
        )
        with cached(best_blocks.select(*_RECORD_COLUMNS, "best.*")) as best_blocks:
            pairs = build_row_crosswalk(
                best_blocks.filter("oc > 0"),
                best_blocks.filter("nc > 0"),
                [*_BLOCK_COLUMNS, "ambiguous"],
            )
            links, n_links = scratch.store_with_count(pairs.select(link_dfs[0].columns))
        link_dfs.append(scratch.keep(links))

        linked_ids = union_snapshots(
            *(links.withColumnRenamed(id_col, "id") for id_col in ("old_id", "new_id")),
            ["id"],
        )
        candidates = stored_df.join(
            broadcast_if_small(linked_ids, 2 * n_links), _RECORD_COLUMNS, "left_anti"
        )
