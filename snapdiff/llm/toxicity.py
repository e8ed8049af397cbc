"""Toxicity classifier using multiple-instance learning: trains on document labels and learns to score sentences.

A sentence is toxic with probability ``sigmoid(bias + sum of its term weights)``. A document is toxic if any of its
sentences is, modelled as the noisy-OR ``1 - prod(1 - p)``, so a toxic sentence is not diluted in a long document.

Sentences are split on ``.``, ``!``, ``?`` and newlines. Words are lower-cased runs of letters and digits. A term is a
word or a word stem, which lets inflected forms share weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import total
from snapdiff.llm.arrays import (
    lengths_to_offsets,
    distinct,
    mix64,
    lengths_to_run_ids,
    make_structured_array,
    run_start_mask,
    run_sums,
    sigmoid,
)
from snapdiff.llm.batches import (
    ShuffleCleanupScratch,
    with_batch_columns,
    estimate_row_bytes,
)
from snapdiff.llm.exchange import bucket_count, by_key, sum_by_key
from snapdiff.llm.learning import (
    minimise_with_adam,
    sample_labelled_examples,
    load_parameters,
    save_parameters,
)
from snapdiff.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

SENTENCE_TERMINATORS = b".!?\n"
STEM_BYTES = (4, 5, 6, 7)

# A term is a candidate if at least this fraction of the documents containing it are toxic, after class balancing.
_MIN_PURITY = 0.8
_TERM_COUNTS_DTYPE = np.dtype(
    [("key", np.uint64), ("toxic", np.int32), ("clean", np.int32)]
)
_BUCKET_BYTES = 16 * 2**20
_STEPS = 250
_RATE = 0.2
_PENALTY = 0.004
_DROPOUT = 0.4
_LOWEST_BIAS = -12.0


class Sentences:
    """Sentence segmentation of a batch of texts. Every sentence contains at least one word."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
        next_word_indices = np.searchsorted(
            self.words.starts, np.flatnonzero(self.words.marks(SENTENCE_TERMINATORS))
        )
        # Sentence ``i`` spans the words from ``word_bounds[i]`` to ``word_bounds[i + 1]`` (exclusive).
        self.word_bounds = next_word_indices[run_start_mask(next_word_indices)]
        self.bounds = np.searchsorted(self.word_bounds, self.words.bounds)

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-word term hashes and a validity mask, first for whole words and then for each stem length."""
        yield self.words.hashes, np.ones(len(self.words), bool)
        for width in STEM_BYTES:
            yield self.words.stem_hashes(width), self.words.lengths >= width

    def mentions(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct, sorted (sentence index, term index) pairs for occurrences of ``vocabulary`` terms."""
        pairs = []
        for hashes, has_term in self.terms():
            term_ids = vocabulary.get_indexer(hashes[has_term])
            sentence_ids = (
                np.searchsorted(
                    self.word_bounds, np.flatnonzero(has_term)[term_ids >= 0], "right"
                )
                - 1
            )
            pairs.append(sentence_ids * len(vocabulary) + term_ids[term_ids >= 0])
        return np.divmod(distinct(np.concatenate(pairs)), max(len(vocabulary), 1))

    def spans(
        self, sentence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sentence's text index and the code point offsets of its first word's start and last word's end."""
        words = self.words
        first = self.word_bounds[sentence_ids]
        last = self.word_bounds[sentence_ids + 1] - 1
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.raw, np.uint8) >> 6 == 0b10
        )
        text_ids = np.searchsorted(words.bounds, first, "right") - 1
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                words.text_bounds[text_ids],
                words.starts[first],
                words.starts[last] + words.lengths[last],
            )
        )
        return text_ids, start - text_start, end - text_start


@dataclass(frozen=True)
class ToxicityModel:
    # Term weights indexed by term hash. They are non-negative, so adding benign words cannot lower a score.
    weights: pd.Series
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        terms = self.weights.index.to_numpy().view(np.int64)
        save_parameters(
            spark, path, terms=terms, weights=self.weights, bias=[self.bias]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        params = load_parameters(spark, path)
        return cls(
            pd.Series(params["weights"], params["terms"].view(np.uint64)),
            params["bias"].item(),
        )

    def score(self, docs: DataFrame, min_sentence_score: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that the text is toxic, and ``toxic_sentences`` to ``docs``.

        ``toxic_sentences`` lists the sentences scoring at least ``min_sentence_score``, each with its ``start`` and
        exclusive ``end`` in code points and its own ``score``. Null texts and texts without words score 0.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        ddl = "score DOUBLE, toxic_sentences ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
        return with_batch_columns(
            docs,
            lambda texts: broadcast_model.value.judge(texts, min_sentence_score),
            ddl,
        )

    def judge(self, texts: pa.Array, min_sentence_score: float) -> dict:
        sentences = Sentences(texts)
        sentence_ids, term_ids = sentences.mentions(self.weights.index)
        logits = self.bias + np.bincount(
            sentence_ids, self.weights.to_numpy()[term_ids], sentences.bounds[-1]
        )
        hazards = np.logaddexp(0.0, logits)
        scores = -np.expm1(-hazards)

        toxic_sentence_ids = np.flatnonzero(scores >= min_sentence_score)
        text_ids, start, end = sentences.spans(toxic_sentence_ids)
        offsets = pa.array(
            lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))), pa.int32()
        )
        spans = pa.record_batch(
            {"start": start, "end": end, "score": scores[toxic_sentence_ids]}
        ).to_struct_array()
        return {
            "score": 1 - np.exp(-run_sums(hazards, sentences.bounds)),
            "toxic_sentences": pa.ListArray.from_arrays(offsets, spans),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 20_000,
    max_mentions: int = 4_000_000,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents from ``sample_labelled_examples``. A label above 0 means toxic.

    Spark first counts every term by class and selects the ``max_terms`` most associated with toxic documents. Weights
    are then fitted on the mentions of those terms only. If there are more than ``max_mentions``, fewer examples are
    used. Without toxic examples, every text scores close to 0.
    """
    with ShuffleCleanupScratch() as scratch:
        examples = scratch.store(
            sample_labelled_examples(docs, labels, max_examples).withColumn(
                "toxic", F.col("label") > 0
            )
        )
        evidence = _select_candidate_terms(examples, max_terms)
        bags = scratch.store(_build_bags(examples, evidence.index))
        bag_sizes = (
            bags.select("draw", F.size("terms"))
            .orderBy("draw")
            .limit(max_examples)
            .toArrow()
        )
        n_bags = np.searchsorted(
            np.cumsum(bag_sizes[1].to_numpy()), max_mentions, "right"
        )
        is_sampled = (
            F.col("draw") <= bag_sizes[0][n_bags - 1].as_py()
            if n_bags
            else F.lit(False)
        )
        weights, bias = fit_noisy_or(
            bags.where(is_sampled).toArrow().sort_by("draw"), evidence.to_numpy()
        )
    return ToxicityModel(pd.Series(weights, evidence.index)[weights > 0], bias)


def fit_noisy_or(bags: pa.Table, evidence: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by maximum likelihood, with a stronger L1 penalty on terms with low ``evidence``.

    Each bag has ``toxic``, ``n_sentences``, the ``terms`` it mentions, and ``opens``, which flags the first mention in
    each sentence. Dropout is applied to the terms at each step; otherwise a toxic term that mostly co-occurs with
    others would get no weight. Dropout makes toxic bags look unexplained, so the bias is then refitted without it.
    """
    is_toxic, term_ids, starts_sentence = (
        column.to_numpy()
        for column in (
            bags["toxic"],
            pc.list_flatten(bags["terms"]),
            pc.list_flatten(bags["opens"]),
        )
    )
    sentence_ids = np.cumsum(starts_sentence, dtype=np.int64) - 1
    bag_ids = lengths_to_run_ids(pc.list_value_length(bags["terms"]).to_numpy())[
        starts_sentence.astype(bool)
    ]
    n_without_terms = bags["n_sentences"].to_numpy() - np.bincount(
        bag_ids, minlength=len(bags)
    )

    # Scale with the number of bags, since more bags mean more terms that correlate with toxicity by chance.
    penalty = _PENALTY * len(bags) / np.maximum(evidence, 1.0) ** 2
    rng = np.random.default_rng(0)

    def compute_gradients(weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        logits = bias + np.bincount(sentence_ids, weights[term_ids])
        # A bag is non-toxic with probability ``exp(-hazard)``.
        hazard = np.bincount(
            bag_ids, np.logaddexp(0.0, logits), len(bags)
        ) + n_without_terms * np.logaddexp(0.0, bias)
        hazard_grad = np.where(is_toxic, -1 / np.expm1(np.clip(hazard, 1e-9, 50)), 1.0)
        logit_grad = hazard_grad[bag_ids] * sigmoid(logits)
        bias_grad = logit_grad.sum() + hazard_grad @ n_without_terms * sigmoid(bias)
        return np.bincount(term_ids, logit_grad[sentence_ids], len(weights)), bias_grad

    def compute_dropout_gradients(params: np.ndarray) -> np.ndarray:
        keep_mask = rng.random(len(evidence)) >= _DROPOUT
        weight_grad, bias_grad = compute_gradients(params[:-1] * keep_mask, params[-1])
        return np.append(weight_grad * keep_mask + penalty, bias_grad)

    initial_params = np.append(np.minimum(2 * np.log1p(evidence), 8.0), -7.0)
    fitted = minimise_with_adam(
        compute_dropout_gradients,
        initial_params,
        _STEPS,
        _RATE,
        np.append(np.zeros(len(evidence)), _LOWEST_BIAS),
    )
    bias = minimise_with_adam(
        lambda bias: compute_gradients(fitted[:-1], bias)[1],
        fitted[-1],
        _STEPS // 4,
        _RATE,
        _LOWEST_BIAS,
    )
    return fitted[:-1], float(bias if is_toxic.any() else _LOWEST_BIAS)


def _build_bags(examples: DataFrame, terms: pd.Index) -> DataFrame:
    """Encode each distinct example as a bag for ``fit_noisy_or``, with a pseudo-random sort key in ``draw``."""
    broadcast_vocabulary = examples.sparkSession.sparkContext.broadcast(terms)

    def encode_bags(texts: pa.Array) -> dict:
        sentences = Sentences(texts)
        sentence_ids, term_ids = sentences.mentions(broadcast_vocabulary.value)
        offsets = pa.array(np.searchsorted(sentence_ids, sentences.bounds), pa.int32())
        return {
            "n_sentences": np.diff(sentences.bounds),
            "terms": pa.ListArray.from_arrays(offsets, term_ids.astype(np.int32)),
            "opens": pa.ListArray.from_arrays(offsets, run_start_mask(sentence_ids)),
        }

    bags_df = with_batch_columns(
        examples,
        encode_bags,
        "n_sentences BIGINT, terms ARRAY<INT>, opens ARRAY<BOOLEAN>",
    )
    return (
        bags_df.withColumn("draw", F.xxhash64("doc_id", "text"))
        .drop("text")
        .dropDuplicates(["draw"])
    )


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> pd.Series:
    """Return the terms most associated with toxic documents, scored by log-likelihood ratio against no association."""
    total_bytes, toxic_bytes = examples.agg(
        total(estimate_row_bytes()), total(estimate_row_bytes(), F.col("toxic"))
    ).first()
    base_rate = (toxic_bytes + 1) / (total_bytes + 2)

    def count_terms(batch: pa.RecordBatch) -> np.ndarray:
        sentences = Sentences(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        salts = mix64(sentences.words.owners)
        partial_counts = []
        for hashes, has_term in sentences.terms():
            first_in_text = (
                ~pd.Series((hashes + salts)[has_term]).duplicated().to_numpy()
            )
            word_indices = np.flatnonzero(has_term)[first_in_text]
            in_toxic_doc = is_toxic[sentences.words.owners[word_indices]]
            partial_counts.append(
                sum_by_key(
                    make_structured_array(
                        _TERM_COUNTS_DTYPE,
                        key=hashes[word_indices],
                        toxic=in_toxic_doc,
                        clean=~in_toxic_doc,
                    ),
                    "toxic",
                    "clean",
                )
            )
        return np.concatenate(partial_counts)

    def score_terms(partial_counts: np.ndarray) -> dict:
        counts = sum_by_key(partial_counts, "toxic", "clean")
        meets_min_purity = (
            counts["toxic"] / base_rate * (1 - _MIN_PURITY)
            >= counts["clean"] / (1 - base_rate) * _MIN_PURITY
        )
        counts = counts.compress(meets_min_purity & (counts["toxic"] > 1))
        n_toxic = counts["toxic"]
        n_clean = counts["clean"]
        toxic_rate = n_toxic / (n_toxic + n_clean)
        evidence = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
            np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate)
        )
        return {"key": counts["key"].astype(np.int64), "evidence": evidence}

    n_buckets = bucket_count(examples.sparkSession, total_bytes, _BUCKET_BYTES)
    texts_df = examples.select("text", "toxic")
    terms_df = by_key(
        texts_df,
        count_terms,
        _TERM_COUNTS_DTYPE,
        score_terms,
        "key BIGINT, evidence DOUBLE",
        n_buckets,
    )
    top_terms = terms_df.orderBy(F.desc("evidence"), "key").limit(max_terms).toArrow()
    return pd.Series(
        top_terms["evidence"].to_numpy(), top_terms["key"].to_numpy().view(np.uint64)
    )
