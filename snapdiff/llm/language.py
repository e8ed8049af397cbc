"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    run_lengths,
    run_sums,
)
from snapdiff.llm.batches import with_batch_columns, split_batches, ship_package
from snapdiff.llm.learning import load_parameters, save_parameters

UNDETERMINED = "und"
# Maximum number of entries in the broadcast log-probability matrix (256 MB).
MAX_CELLS = 2**26

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes all n-grams of 1 to ``longest`` characters to ``bits`` bits. Texts are lowercased and left-padded with spaces."""

    longest: int = 3
    bits: int = 17

    def hashed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hashes (one row per n, one column per end character) and each text's character count."""
        lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
        lengths = np.fromiter(map(len, lowercased), np.int64, len(lowercased))
        code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
        text_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]

        ngram_hashes = np.empty((self.longest, len(code_points)), np.uint32)
        hash_state = np.uint32(1)
        for row in ngram_hashes:
            hash_state = (
                hash_state ^ (hash_state >> np.uint32(15)) ^ code_points
            ) * _HASH_MULTIPLIER
            np.right_shift(hash_state, np.uint32(32 - self.bits), out=row)
            code_points = np.roll(code_points, 1)
            code_points[text_starts] = ord(" ")
        return ngram_hashes, lengths

    def sparse_counts(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text-by-n-gram count matrix in CSR format: row offsets, column indices and counts."""
        ngram_hashes, lengths = self.hashed(texts)
        row_starts = np.arange(len(texts) + 1) << self.bits
        row_starts = row_starts.astype(
            np.uint32 if row_starts[-1] < 2**32 else np.uint64
        )
        flat_indices = np.sort(
            ngram_hashes + np.repeat(row_starts[:-1], lengths), axis=None
        )
        is_run_start = run_start_mask(flat_indices)
        flat_indices = flat_indices[is_run_start]
        return (
            np.searchsorted(flat_indices, row_starts),
            (flat_indices % 2**self.bits).astype(np.int64),
            run_lengths(is_run_start),
        )


@dataclass(frozen=True)
class LanguageModel:
    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    # One row per language and one column per hashed n-gram.
    log_probabilities: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        languages = pa.array(self.languages, pa.string())
        flat_log_probabilities = self.log_probabilities.ravel()
        save_parameters(
            spark,
            path,
            grams=astuple(self.grams),
            languages=languages,
            priors=self.log_priors,
            cells=flat_log_probabilities,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        params = load_parameters(spark, path)
        hasher = CharNgramHasher(*params["grams"].tolist())
        return cls(
            hasher,
            params["languages"].tolist(),
            params["priors"],
            params["cells"].reshape(-1, 2**hasher.bits),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with the predicted language, ``lang_pred``, and its posterior probability, ``score``.

        Ties are broken alphabetically. Texts that are null or contain no letters get ``und`` and a score of 0, as do
        all texts if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_batch_columns(
            docs,
            lambda texts: broadcast_model.value.classify(texts),
            "lang_pred STRING, score DOUBLE",
        )

    def classify(self, texts: pa.Array) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        row_offsets, column_indices, counts = self.grams.sparse_counts(texts)
        log_likelihoods = [
            run_sums(row[column_indices] * counts, row_offsets)
            for row in self.log_probabilities
        ]
        log_joint = np.stack(log_likelihoods, axis=1) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, posterior, 0.0),
        }


def train_language_model(
    docs: DataFrame, hasher: CharNgramHasher = CharNgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text`` per ``lang``. Rows with a null in either are dropped.

    Counts are pre-aggregated within each task, so the shuffle has one row per task, language and n-gram. N-grams that
    were not seen in any language do not affect predictions.
    """
    ship_package(docs.sparkSession)
    labelled_df = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    n_features = 2**hasher.bits
    max_languages = MAX_CELLS >> hasher.bits
    doc_counts = Counter(
        dict(labelled_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; hash the n-grams to fewer bits"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(n_features, np.int64))
        for batch in split_batches(batches):
            for lang in batch["lang"].unique():
                ngram_hashes, _ = hasher.hashed(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                np.add.at(counts_by_lang[lang.as_py()], ngram_hashes.ravel(), 1)
        for lang, lang_counts in counts_by_lang.items():
            seen_ngrams = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(seen_ngrams)),
                    "gram": seen_ngrams,
                    "n": lang_counts[seen_ngrams],
                }
            )

    ngram_counts = (
        labelled_df.mapInArrow(count_ngrams, "lang STRING, gram BIGINT, n BIGINT")
        .groupBy("lang", "gram")
        .sum("n")
        .toArrow()
    )
    languages = sorted(doc_counts)
    counts = np.zeros((len(languages), n_features))
    lang_indices = pc.index_in(
        ngram_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, ngram_counts["gram"].to_numpy()] = ngram_counts[
        "sum(n)"
    ].to_numpy()

    is_seen = counts.any(axis=0)
    smoothed_counts = counts[:, is_seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_seen] = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    log_priors = np.log([doc_counts[lang] / doc_counts.total() for lang in languages])
    return LanguageModel(hasher, languages, log_priors, log_probabilities)
