"""Shared training utilities: fold assignment, bounded sampling, an optimiser, and model persistence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return all rows if they fit, else about ``max_rows`` (never more), sampled deterministically by hashing ``key_cols``."""
    n_rows = df.count()
    key_hash = F.xxhash64(*key_cols)
    return (
        df
        if n_rows <= max_rows
        else df.filter(F.pmod(key_hash, F.lit(n_rows)) < max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``[doc_id, text, label]`` for up to ``max_examples`` ids hash-sampled from ``labels`` (``[doc_id, label]``).

    Null ids and null labels are ignored, and conflicting labels resolve to the highest value. The limit allows the
    labels to be broadcast, which avoids shuffling the text.
    """
    valid_labels_df = labels.select("doc_id", F.col("label").cast("int")).dropna()
    sampled_labels_df = bounded_sample(
        valid_labels_df.groupBy("doc_id").agg(F.max("label").alias("label")),
        max_examples,
        "doc_id",
    )
    return docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise using Adam with linear learning rate decay, clipping every parameter at ``lower_bound``."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        )
        params = np.maximum(
            params - learning_rate * (1 - (step - 1) / n_steps) * direction, lower_bound
        )
    return params


def save_parameters(spark: SparkSession, path: str, **arrays) -> None:
    """Write a model's 1-D arrays to a new Parquet directory at ``path``, as one row with an array column for each."""
    arrow_arrays = {name: pa.array(values) for name, values in arrays.items()}
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrow_arrays.items()
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    table = spark.read.parquet(path).toArrow()
    return {
        name: table[name][0].values.to_numpy(zero_copy_only=False)
        for name in table.column_names
    }
