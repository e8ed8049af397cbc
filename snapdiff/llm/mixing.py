"""Resample a corpus to target source weights by upsampling and downsampling documents, using only Spark built-ins.

Tokens are delimited by ASCII whitespace, and null text has zero tokens. A null source is treated as a regular source.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import total
from snapdiff.llm.batches import unique_column_name, with_struct_fields
from snapdiff.operators.skew import can_broadcast, long_array_literal
from snapdiff.sources.scratch import ScratchSpace

# Either a mapping from source to weight, where unlisted sources get weight 0, or a sequence of weights assigned
# round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Target number of documents per salt bucket, used when there are too many sources to broadcast.
ROWS_PER_SALT = 20_000


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add per-document ``size`` and ``n_copies`` and per-source ``source_size``, ``target`` and ``rate`` to ``docs``.

    The token budget, ``scale`` times the corpus size, is split across sources by weight. Each target is capped at
    ``max_rate`` times the source's size, and the excess is redistributed. A document gets ``floor(rate)`` copies, plus
    one more with probability equal to the fractional part. The draw is a hash of ``seed``, ``doc_id`` and the text, so
    it is deterministic across reruns and identical for duplicate rows. A source with no tokens has rate 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, scale, max_rate) < 0:
        raise ValueError(
            "give one weight or more; weights, scale and max_rate must not be negative"
        )
    size = token_count(F.col("text").cast("string"))
    sources = docs.groupBy("source").agg(
        F.sum(size).alias("source_size"), F.count("*").alias("n_rows")
    )

    with ScratchSpace() as scratch:
        # Materialize before sorting: the sort samples its input, which would aggregate the corpus twice.
        sorted_sources = scratch.store(sources).orderBy(
            F.col("source").asc_nulls_last()
        )
        sources, n_sources = scratch.store_with_count(
            sorted_sources.withColumn("place", F.monotonically_increasing_id())
        )
        scratch.keep(sources)
    sources = sources.withColumns(
        {
            "weight": _source_weight(sources, weights),
            "cap": F.col("source_size") * float(max_rate),
        }
    )
    target = F.least("cap", F.col("weight") * _solve_tokens_per_weight(sources, scale))
    rate = F.when(F.col("source_size") == 0, 0.0).otherwise(
        F.least(target / F.col("source_size"), F.lit(max_rate))
    )
    docs_with_rates = _join_source_stats(
        docs,
        sources,
        F.struct("source_size", target.alias("target"), rate.alias("rate")),
        n_sources,
    )

    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53
    )
    n_copies = F.floor("rate") + (uniform_draw < F.col("rate") % 1).cast("long")
    return docs_with_rates.withColumns({"size": size, "n_copies": n_copies})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Emit ``n_copies`` of each row, as computed by ``plan_mixture``, with a zero-based ``copy`` index column."""
    row_col = unique_column_name(docs, "__row")
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias(row_col))
    plan = plan_mixture(wrapped, weights, scale, max_rate, seed)
    copies = plan.select(
        row_col, F.posexplode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
    )
    return copies.select(
        F.col(row_col).withField("copy", F.col("pos")).alias(row_col)
    ).select(f"{row_col}.*")


def _source_weight(sources: DataFrame, weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return F.coalesce(*weight_cases, F.lit(0.0))
    # ``place`` encodes a partition ID and a position within it. Per-partition row counts convert it to a global rank.
    partition_id = F.shiftright("place", 33).cast("int")
    position = F.col("place") % 2**33
    partition_counts = dict(sources.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))),
        initial=0,
    )
    rank = F.get(long_array_literal(list(offsets)), partition_id) + position
    return F.get(
        F.lit([float(weight) for weight in weights]), (rank % len(weights)).cast("int")
    )


def _solve_tokens_per_weight(sources: DataFrame, scale: float) -> float:
    """Find the tokens per unit weight at which the targets sum to the budget, redistributing capped sources' excess."""
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * tokens_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            scale * total("source_size") - total("cap", is_capped),
            total("weight", ~is_capped),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= tokens_per_weight
        ):
            return tokens_per_weight
        tokens_per_weight = remaining_budget / uncapped_weight


def _join_source_stats(
    docs: DataFrame, sources: DataFrame, figures: Column, n_sources: int
) -> DataFrame:
    """Join ``docs`` to ``sources`` and add the fields of the per-source ``figures`` struct as columns."""
    source_col = unique_column_name(docs, "__source")
    salts_col = unique_column_name(docs, "__salts")
    same_source = F.col("source").eqNullSafe(F.col(source_col)["source"])
    if can_broadcast(n_sources):
        lookup = sources.select(
            F.struct("source", figures.alias("figures")).alias(source_col)
        )
        return with_struct_fields(
            docs.join(F.broadcast(lookup), same_source), F.col(source_col)["figures"]
        ).drop(source_col)

    # Salted join. Only sources with more than ``ROWS_PER_SALT`` documents need their salt count broadcast.
    sources = sources.withColumn("salts", F.ceil(F.col("n_rows") / ROWS_PER_SALT))
    large_sources = sources.filter("salts > 1").select(
        F.struct("source", "salts").alias(salts_col)
    )
    large_sources = (
        F.broadcast(large_sources)
        if can_broadcast(large_sources.count())
        else large_sources
    )
    docs = docs.join(
        large_sources, F.col("source").eqNullSafe(F.col(salts_col)["source"]), "left"
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce(F.col(salts_col)["salts"], F.lit(1)))
    salted_sources = sources.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1))
    )
    lookup = salted_sources.select(
        F.struct("source", "salt", figures.alias("figures")).alias(source_col)
    )
    joined = docs.join(lookup, same_source & (salt == F.col(source_col)["salt"]))
    return with_struct_fields(joined, F.col(source_col)["figures"]).drop(
        source_col, salts_col
    )
