"""Text scoring with a probabilistic suffix tree, a language model with variable-length contexts.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The root is a unigram model
with add-one smoothing. Every other node is a context whose parent is the same context without its first token. Nodes
use absolute discounting: each token count is reduced by one, and the freed mass follows the parent's distribution::

    P(token | node) = max(count - 1, 0) / total + escape * P(token | parent)

The tree is built level by level, as in Ron, Singer and Tishby, "The Power of Amnesia", 1996. A context is a candidate
if it reaches a fixed minimum count, and is retained if its distribution diverges from its parent's. Each token is
scored using the longest retained context that precedes it.

The nodes, vocabulary and per-node distributions grow with the corpus, so they remain distributed tables. Scoring
broadcasts their frequent keys, along with size-capped Bloom filters that drop most absent keys before the shuffle.
Token sequences are identified by 64-bit hashes.

A token's hashes take several times the space of its text, and in a larger corpus more tokens follow a known context.
Counting and scoring therefore run in a bounded number of passes, each of which cleans up its shuffle files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import total
from snapdiff.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_run_ids,
    make_structured_array,
)
from snapdiff.llm.batches import ShuffleCleanupScratch, corpus_bytes, slice_by_bytes
from snapdiff.llm.exchange import (
    bucket_count,
    by_key,
    pack_records,
    round_trip,
    sum_by_key,
)
from snapdiff.llm.learning import load_parameters, save_parameters
from snapdiff.llm.words import TokenizedTexts
from snapdiff.operators.counting import union_all
from snapdiff.operators.skew import can_broadcast, lookup_join
from snapdiff.sources.literals import create_literal_df

# Broadcast transitions with at least this fraction of the training tokens: at most a million per tree level, plus as
# many escapes. These hot keys would otherwise skew the buckets. The rest are looked up in the distributed table.
FREQUENT_SHARE = 1e-6
# Maximum Bloom filter size in 8-byte words. A saturated filter lets more keys into the shuffle but never alters results.
MAX_FILTER_WORDS = 2**21
# Minimum amount of text that justifies a separate pass.
MIN_PASS_BYTES = 16 * 2**20

_END = GOLDEN_GAMMA
_COUNT = np.dtype([("key", np.uint64), ("node", np.uint64), ("count", np.int64)])
_NODES = "node BIGINT, parent BIGINT, depth INT, total BIGINT, escape DOUBLE, divergence DOUBLE, retained BOOLEAN"
_BUCKET_BYTES = 8 * 2**20
_BUCKET_TRANSITIONS = 2**20
_MAX_REPEATS = 8
# Number of passes used to count a level in the worst case, where every token follows one of its contexts.
_COUNTING_PASSES = 2


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree. A *transition* is a (node, token) pair with its own count."""

    # ``[node, parent, depth, total, escape, divergence, retained]``: the root (node 0) and every candidate context.
    nodes: DataFrame
    # ``[key, count, gain]``. The gain is the factor by which the count scales the backoff probability. Each retained
    # context has an extra row, keyed by its ``node``, whose gain is its escape probability.
    transitions: DataFrame
    # Number of training tokens.
    n_tokens: int
    # Probability that the root assigns to an out-of-vocabulary token.
    unseen: float

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(
            spark, f"{path}/root", n_tokens=[self.n_tokens], unseen=[self.unseen]
        )
        self.nodes.write.parquet(f"{path}/nodes")
        self.transitions.write.parquet(f"{path}/transitions")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuffixTree:
        root = load_parameters(spark, f"{path}/root")
        nodes = spark.read.parquet(f"{path}/nodes")
        transitions = spark.read.parquet(f"{path}/transitions")
        return cls(nodes, transitions, root["n_tokens"].item(), root["unseen"].item())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``[doc_id, n_tokens, n_known, base_score, score]`` for every row, even if its ID is null or duplicated.

        ``score`` is the text's log10 probability, ``base_score`` is its unigram (root only) log10 probability, and
        ``n_known`` counts the tokens seen in training. A null or empty text is scored as a single end-of-text token.
        ``docs`` is read once per pass.
        """
        spark = docs.sparkSession
        n_bytes = corpus_bytes(docs)
        is_frequent = F.col("count") >= FREQUENT_SHARE * self.n_tokens
        frequent_gains = np.log10(
            _index_gains(
                self.transitions.where(is_frequent).select("key", "gain").toArrow()
            )
        )
        rare_df, contexts = self.transitions.where(~is_frequent).select(
            "key", "gain"
        ), self.nodes.where("retained")
        n_rare, (n_contexts, depth) = (
            rare_df.count(),
            contexts.agg(F.count("*"), F.max("depth")).first(),
        )
        filters = _BloomFilter(contexts.select("node"), n_contexts), _BloomFilter(
            rare_df.select("key"), n_rare
        )
        tables = spark.sparkContext.broadcast((frequent_gains, *filters))
        n_buckets = max(
            bucket_count(spark, n_bytes, _BUCKET_BYTES), n_rare // _BUCKET_TRANSITIONS
        )
        scorer = _ScoreAccumulator(
            tables, depth, self.unseen, docs.schema["doc_id"].dataType.simpleString()
        )
        rows, rare_df = docs.select(
            "doc_id", F.col("text").cast("string")
        ), pack_records(rare_df, scorer.entry, n_buckets)
        # Each token has one key at the root and two per depth, so no pass has more keys than the corpus has tokens.
        n_passes = _pass_count(2 * depth + 1, n_bytes)
        if n_passes == 1:
            return round_trip(rows, scorer, n_buckets, rare_df, sum_by="slot")
        with ShuffleCleanupScratch() as scratch:
            rare_df = scratch.store(rare_df)
            splits = (
                rows.where(F.pmod(F.xxhash64("doc_id", "text"), n_passes) == i)
                for i in range(n_passes)
            )
            scored = [
                scratch.store(
                    round_trip(split, scorer, n_buckets, rare_df, sum_by="slot")
                )
                for split in splits
            ]
            return union_all(map(scratch.keep, scored))


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 20,
    min_divergence: float = 0.01,
) -> SuffixTree:
    """Train a suffix tree on every token in ``docs``, without deduplicating texts.

    Every context of up to ``max_depth`` tokens that occurs at least ``min_count`` times is evaluated, regardless of
    corpus size. It is retained, along with its ancestors, if its Kullback-Leibler divergence from its parent is at
    least ``min_divergence`` nats. The divergence is a leave-one-out estimate, so a context cannot qualify by
    overfitting to rare tokens. If ``docs`` is empty, the model assigns probability 1 to every text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    n_bytes = corpus_bytes(docs)
    n_buckets = bucket_count(spark, n_bytes, _BUCKET_BYTES)

    with ShuffleCleanupScratch() as scratch:
        counts = _count_transitions(texts, 0, None, n_buckets)
        counts, metrics = scratch.store_with_figures(
            counts, tokens=total("count"), types=F.count("*")
        )
        n_tokens = metrics["tokens"]
        oov_prob = 1 / (n_tokens + metrics["types"] + 1)
        weight = F.col("count") + 1
        levels = [
            counts.withColumns(
                {"probability": weight * oov_prob, "gain": weight.cast("double")}
            )
        ]
        candidates = []

        is_candidate = F.col("count") >= max(min_count, 2)
        for depth in range(1, max_depth + 1):
            nodes = _transitions_to_nodes(levels[-1].where(is_candidate), depth)
            nodes, metrics = scratch.store_with_figures(
                nodes, nodes=F.count("*"), tokens=total("total")
            )
            if not metrics["nodes"]:
                break
            context_filter = spark.sparkContext.broadcast(
                _BloomFilter(nodes.select("node"), metrics["nodes"])
            )
            selectivity = min(
                metrics["tokens"] / n_tokens + context_filter.value.error_rate(), 1
            )
            n_passes = _pass_count(math.ceil(_COUNTING_PASSES * selectivity), n_bytes)
            pass_counts = [
                scratch.store(
                    _count_transitions(
                        texts, depth, context_filter, n_buckets, pass_idx, n_passes
                    )
                )
                for pass_idx in range(n_passes)
            ]
            counts = union_all(pass_counts)
            nodes = _with_mean(nodes, counts, F.col("count") - 1).withColumn(
                "escape", 1 - F.col("mean")
            )
            nodes = scratch.store(nodes.drop("mean"))
            level = _join_parent_stats(counts, levels[-1], nodes)
            level = scratch.store(
                level.withColumn(
                    "parent_key", F.when(is_candidate, F.col("parent_key"))
                )
            )
            levels.append(_with_smoothed_probabilities(level))
            scratch.release(*pass_counts)
            # Cast to decimal so that the sum does not depend on row order.
            nodes = _with_mean(
                nodes,
                levels[-1].where("evidence != 0"),
                F.col("evidence").cast("decimal(28, 6)"),
            )
            candidates.append(
                nodes.withColumn("divergence", F.log("escape") + F.col("mean")).drop(
                    "mean"
                )
            )

        root = create_literal_df(
            spark, [(0, 0, 0, n_tokens, oov_prob, None, True)], _NODES
        )
        marked = [
            nodes.select(*root.columns)
            for nodes in _mark_retained_nodes(candidates, min_divergence, scratch)
        ]
        transitions = [levels[0].select("key", "count", "gain")]
        for level, nodes in zip(levels[1:], marked):
            retained = nodes.where("retained")
            transitions.append(
                _join_with_salting(level, retained.select("node"), "node").select(
                    "key", "count", "gain"
                )
            )
            transitions.append(
                retained.select("node", "total", "escape").toDF("key", "count", "gain")
            )
        nodes, transitions = scratch.store(union_all([root, *marked])), scratch.store(
            union_all(transitions)
        )
        return SuffixTree(
            scratch.keep(nodes), scratch.keep(transitions), n_tokens, oov_prob
        )


def _pass_count(max_passes: int, n_bytes: int) -> int:
    return max(1, min(max_passes, n_bytes // MIN_PASS_BYTES))


class _BloomFilter:
    """A blocked Bloom filter over a column of hashes. All bits for a key are stored in a single 64-bit word."""

    _KEYS_PER_WORD = 4
    _BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18

    def __init__(self, keys: DataFrame, n_keys: int):
        n_words = min(
            2 ** (n_keys // self._KEYS_PER_WORD).bit_length(), MAX_FILTER_WORDS
        )
        word_idx = (
            F.shiftright("key", self._WORD_SHIFT).bitwiseAND(n_words - 1).cast("int")
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in self._BIT_SHIFTS
        )
        # Keys within a task rarely share a word, so repartition first to skip map-side aggregation.
        grouped = (
            keys.toDF("key")
            .withColumn("word", word_idx)
            .repartition("word")
            .groupBy("word")
        )
        with ShuffleCleanupScratch() as scratch:
            nonzero_words = scratch.store(
                grouped.agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
            ).toArrow()
        self._words = np.zeros(n_words, np.int64)
        self._words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()

    def admits(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        words = self._words[(keys >> self._WORD_SHIFT) & (len(self._words) - 1)]
        found = 1
        for shift in self._BIT_SHIFTS:
            found &= words >> ((keys >> shift) & 63)
        return found.astype(bool)

    def error_rate(self) -> float:
        """Estimate the false positive rate."""
        return self.admits(mix64(np.arange(4096))).mean()


def _iter_contexts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each token's text index, preceding context and transition key, for each depth starting from 0.

    A context's ID is ``mix64`` of its sequence key. A sequence key is the context ID of all but the last token, XORed
    with that token's hash. No node contains the end-of-text token, so nodes never span text boundaries.
    """
    words = TokenizedTexts(texts, lower=True)
    tokens = words.with_ends(words.hashes, _END)
    text_idx = lengths_to_run_ids(words.counts + 1)
    nodes = np.zeros_like(tokens)
    while True:
        keys = nodes ^ tokens
        yield text_idx, nodes, keys
        nodes = mix64(np.roll(keys, 1))


def _count_transitions(
    texts: DataFrame,
    depth: int,
    context_filter: Broadcast | None,
    n_buckets: int,
    pass_idx: int = 0,
    n_passes: int = 1,
) -> DataFrame:
    """Return ``[key, node, count]`` for the root, or for all contexts at ``depth`` that pass ``context_filter``.

    Keys are hash-partitioned across ``n_passes``. Only the keys assigned to ``pass_idx`` are counted, over all texts.
    """

    def extract_transitions(texts: pa.Array) -> np.ndarray:
        _, nodes, keys = next(islice(_iter_contexts(texts), depth, None))
        if n_passes > 1:
            in_pass = np.flatnonzero(
                (keys >> np.uint64(32)).astype(np.uint32) % n_passes == pass_idx
            )
            nodes, keys = nodes[in_pass], keys[in_pass]
        selected = context_filter.value.admits(nodes) if depth else slice(None)
        return make_structured_array(
            _COUNT, key=keys[selected], node=nodes[selected], count=1
        )

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum_by_key(
            np.concatenate(
                [
                    extract_transitions(batch["text"][rows])
                    for rows in slice_by_bytes(batch["text"])
                ]
            ),
            "count",
        )

    def merge_counts(partial_counts: np.ndarray) -> dict:
        counts = sum_by_key(partial_counts, "count")
        if depth:
            # Drop singletons, since discounting reduces their count to zero.
            counts = counts.compress(counts["count"] > 1)
        return {name: counts[name].astype(np.int64) for name in _COUNT.names}

    return by_key(
        texts,
        count_batch,
        _COUNT,
        merge_counts,
        "key BIGINT, node BIGINT, count BIGINT",
        n_buckets,
    )


def _transitions_to_nodes(candidates: DataFrame, depth: int) -> DataFrame:
    """Convert transitions that do not end a text into ``[node, parent, total, depth]`` rows for the next level."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, parent = (
                mix64(keys.to_numpy()).view(np.int64) for keys in batch.columns[:2]
            )
            yield pa.record_batch(
                {"node": node, "parent": parent, "total": batch["count"]}
            )

    is_not_end = F.col("key").bitwiseXOR(F.col("node")) != int(_END.view(np.int64))
    sequences = candidates.where(is_not_end).select(
        "key", "parent_key" if depth > 1 else F.lit(0), "count"
    )
    return sequences.mapInArrow(
        convert_batches, "node BIGINT, parent BIGINT, total BIGINT"
    ).withColumn("depth", F.lit(depth))


def _with_mean(nodes: DataFrame, level: DataFrame, value: Column) -> DataFrame:
    """Add a ``mean`` column to ``nodes``: the sum of ``value`` over a node's transitions divided by its ``total``."""
    sums = level.groupBy("node").agg(F.sum(value).cast("double").alias("mean"))
    return nodes.join(sums, "node", "left").withColumn(
        "mean", F.coalesce("mean", F.lit(0.0)) / F.col("total")
    )


def _join_with_salting(
    transitions: DataFrame, lookup: DataFrame, key: str
) -> DataFrame:
    """Inner join on ``key``, broadcasting ``lookup`` if possible and salting otherwise.

    The join key can be skewed: one node may precede every token, and one token may follow every node.
    """
    n_rows = lookup.count()
    if can_broadcast(n_rows):
        # Keys are never null, and a plain join key gives a much smaller broadcast table than a null-safe one.
        return transitions.join(F.broadcast(lookup), key)
    return lookup_join(transitions, lookup, [key], "inner", n_rows)


def _join_parent_stats(
    counts: DataFrame, parent_level: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Join ``counts`` to ``nodes`` and ``parent_level``, adding each node's ``total`` and ``escape`` and parent stats.

    ``parent_key`` is the key of the same token in the parent context, and ``inherited`` is its probability there.
    """
    joined = _join_with_salting(counts, nodes, "node").withColumn(
        "parent_key", F.expr("key ^ node ^ parent")
    )
    parents = parent_level.where("count > 1").selectExpr(
        "key AS parent_key", "probability AS inherited"
    )
    return _join_with_salting(joined, parents, "parent_key").select(
        *counts.columns, "parent_key", "total", "escape", "inherited"
    )


def _with_smoothed_probabilities(level: DataFrame) -> DataFrame:
    """Compute each transition's ``probability``, ``gain`` and ``evidence`` (its contribution to the divergence).

    These columns are not materialized: unlike their inputs, they have high cardinality and compress poorly.
    """
    count = F.col("count")
    backoff_count = F.col("total") * F.col("escape") * F.col("inherited")
    return level.select(
        "key",
        "node",
        "count",
        "parent_key",
        ((count - 1 + backoff_count) / F.col("total")).alias("probability"),
        (1 + (count - 1) / backoff_count).alias("gain"),
        (count * F.log1p((count - 2) / backoff_count)).cast("float").alias("evidence"),
    )


def _mark_retained_nodes(
    candidates: list[DataFrame], min_divergence: float, scratch: ShuffleCleanupScratch
) -> list[DataFrame]:
    """Add a ``retained`` flag to each level's nodes, true if the node or any descendant reaches ``min_divergence``."""
    marked: list[DataFrame] = []
    for nodes in reversed(candidates):
        retained = F.col("divergence") >= min_divergence
        if marked:
            parents = (
                marked[-1]
                .where("retained")
                .select(F.col("parent").alias("node"), F.lit(True).alias("needed"))
            )
            nodes = nodes.join(parents.distinct(), "node", "left")
            retained = retained | F.col("needed").isNotNull()
        marked.append(
            scratch.store(nodes.withColumn("retained", retained).drop("needed"))
        )
    return marked[::-1]


def _index_gains(transitions: pa.Table | np.ndarray) -> pd.Series:
    gains = pd.Series(
        np.asarray(transitions["gain"]),
        np.ascontiguousarray(transitions["key"]).view(np.uint64),
    )
    # In a very large model, transitions from different levels may have colliding hashes.
    return gains if gains.index.is_unique else gains.groupby(level=0).min()


@dataclass(frozen=True)
class _ScoreAccumulator:
    """Sums the log10 escape and gain of each token over all nodes from the root to its longest context.

    Each text has two accumulator slots: even for the root and odd for all other nodes. A key that was rare in training
    may still be a hot key in the scored texts, so one that repeats often in a batch is looked up only once, through a
    shared *proxy* slot.
    """

    tables: Broadcast
    depth: int
    unseen: float
    id_type: str

    question = np.dtype([("key", np.uint64), ("slot", np.uint32)])
    reply = np.dtype(
        [("slot", np.uint32), ("n_found", np.uint32), ("log_gain", np.float64)]
    )
    entry = np.dtype([("key", np.int64), ("gain", np.float64)])

    @property
    def ddl(self) -> str:
        return f"doc_id {self.id_type}, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"

    def ask(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        parts = [
            self._look_up(batch[rows], rows.start)
            for rows in slice_by_bytes(batch["text"])
        ]
        state = {
            name: np.concatenate([part.pop(name) for part in parts])
            for name in list(parts[0])
        }
        requests, proxies = self._by_proxy(
            state.pop("keys"), state.pop("slots"), len(batch)
        )
        return (
            pa.record_batch({"doc_id": batch["doc_id"], **state, "proxies": proxies}),
            requests,
        )

    def _look_up(self, docs: pa.RecordBatch, first: int) -> dict[str, np.ndarray]:
        """Return partial scores from the broadcast tables, plus the unresolved ``keys`` and their ``slots``.

        ``docs`` is a slice of a batch, starting at row ``first``.
        """
        frequent_gains, context_filter, rare_filter = self.tables.value
        sums, requests = np.zeros((2, len(docs))), []
        for depth, (text_idx, nodes, keys) in enumerate(
            islice(_iter_contexts(docs["text"]), self.depth + 1)
        ):
            if depth == 0:
                active = np.arange(len(keys))
            else:
                active = active.compress(context_filter.admits(nodes[active]))
                text_idx = np.tile(text_idx[active], 2)
                keys = np.concatenate([nodes[active], keys[active]])
            positions = frequent_gains.index.get_indexer(keys)
            slot_offset = min(depth, 1)
            hits = np.flatnonzero(positions >= 0)
            misses = np.flatnonzero(positions < 0)
            sums[slot_offset] += np.bincount(
                text_idx[hits], frequent_gains.to_numpy()[positions[hits]], len(docs)
            )
            misses = misses.compress(rare_filter.admits(keys[misses]))
            requests.append(
                (
                    keys[misses],
                    (2 * (first + text_idx[misses]) + slot_offset).astype(np.uint32),
                )
            )
            if depth == 0:
                state = {
                    "n_tokens": np.bincount(text_idx),
                    "n_known": np.bincount(text_idx[hits], minlength=len(docs)),
                }
                sums[0] += state["n_tokens"] * math.log10(self.unseen)
        keys, slots = map(np.concatenate, zip(*requests))
        return {
            **state,
            "root": sums[0],
            "deeper": sums[1],
            "keys": keys,
            "slots": slots,
        }

    def _by_proxy(
        self, keys: np.ndarray, slots: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Deduplicate hot keys. Return the lookup requests, sorted by slot, and each text's ``(slot, proxy)`` pairs."""
        order = np.argsort(slots, kind="stable")
        keys, slots = keys[order], slots[order]
        codes, unique_keys = pd.factorize(keys)
        is_hot = np.bincount(codes) > _MAX_REPEATS
        proxies = (2 * n_texts + np.cumsum(is_hot) - 1).astype(np.uint32)
        is_proxied = is_hot[codes]
        pairs = pa.record_batch(
            {"slot": slots[is_proxied], "proxy": proxies[codes[is_proxied]]}
        )
        offsets = pa.array(
            lengths_to_offsets(np.bincount(slots[is_proxied] // 2, minlength=n_texts)),
            pa.int32(),
        )
        keys = np.append(keys[~is_proxied], unique_keys[is_hot])
        slots = np.append(slots[~is_proxied], proxies[is_hot])
        return make_structured_array(
            self.question, key=keys, slot=slots
        ), pa.ListArray.from_arrays(offsets, pairs.to_struct_array())

    def answer(
        self, requests: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        gains = np.log10(_index_gains(transitions))
        positions = gains.index.get_indexer(requests["key"])
        hits = np.flatnonzero(positions >= 0)
        log_gains = gains.to_numpy()[positions[hits]]
        return hits, make_structured_array(
            self.reply, slot=requests["slot"][hits], n_found=1, log_gain=log_gains
        )

    def conclude(self, state: pa.RecordBatch, replies: np.ndarray) -> dict:
        slots, proxies = (
            field.to_numpy() for field in state["proxies"].flatten().flatten()
        )

        def sum_by_slot(values: np.ndarray) -> np.ndarray:
            sums = np.bincount(
                replies["slot"], values, proxies.max(initial=2 * len(state)) + 1
            )
            return sums[: 2 * len(state)] + np.bincount(
                slots, sums[proxies], 2 * len(state)
            )

        gains = sum_by_slot(replies["log_gain"])
        base_score = state["root"].to_numpy() + gains[0::2]
        return {
            "doc_id": state["doc_id"],
            "n_tokens": state["n_tokens"],
            "n_known": state["n_known"].to_numpy()
            + sum_by_slot(replies["n_found"])[0::2].astype(np.int64),
            "base_score": base_score,
            "score": base_score + state["deeper"].to_numpy() + gains[1::2],
        }
