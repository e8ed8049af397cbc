"""Supervised record matching: learn from labelled pairs whether an old row and a new row are the same record.

Each pair is described by a comparison level per column, and those levels are the features of a logistic regression.
Pairs reference their rows by ``original_id`` and ``replacement_id``. Labelled pairs also have ``is_same``, which is
null while the label is pending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, cols
from snapdiff.functions.similarity import (
    BOTH_MISSING,
    CLOSE,
    DIFFERENT,
    SAME,
    canonical,
    comparison_level,
)
from snapdiff.operators.counting import key_counts
from snapdiff.operators.skew import profile_skew, salted_join
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.scratch import cached
from snapdiff.validation import check_keys

AGREEMENT_LEVELS = (SAME, BOTH_MISSING)

# L2 regularization strength, expressed as a number of labelled pairs, so its effect fades as labels accumulate.
PRIOR_STRENGTH = 1.0


@dataclass(frozen=True)
class RecordLayout:
    """A record's comparison columns, the source's placeholders for missing values, and the row id column."""

    columns: Sequence[str]
    defaults: Mapping[str, Any] = field(default_factory=dict)
    identity: str = "id"

    def canonical(self, df: DataFrame, name: str, prefix: str = "") -> Column:
        """Return the canonical value of column ``name``, which appears in ``df`` as ``prefix + name``."""
        return canonical(df.schema[prefix + name], self.defaults.get(name))


@dataclass(frozen=True)
class MatchModel:
    """Logistic model whose match log odds are ``intercept`` plus the weight of each observed (column, level)."""

    intercept: float
    weights: Mapping[tuple[str, str], float]

    def score(self) -> Column:
        """Return the match probability for a row of ``compare_pairs`` output."""
        terms = (
            F.when(F.col("likeness")[column] == level, weight).otherwise(0.0)
            for (column, level), weight in sorted(self.weights.items())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a human-readable DataFrame. The intercept row has a null ``column_name``."""
        rows = [
            (None, None, self.intercept),
            *((*feature, weight) for feature, weight in self.weights.items()),
        ]
        return create_literal_df(
            spark, rows, "column_name STRING, likeness STRING, weight DOUBLE"
        ).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> MatchModel:
        weights = {(column, level): weight for column, level, weight in df.collect()}
        return cls(weights.pop((None, None)), weights)


def compare_pairs(
    pairs: DataFrame, old: DataFrame, new: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Add a ``likeness`` struct of per-column comparison levels to ``pairs``.

    This struct is the model's only input. Pairs that reference a missing row are dropped.
    """
    check_keys(old, new, [layout.identity, *layout.columns])
    joined = pairs
    for id_col, prefix, snapshot in (
        ("original_id", "__old_", old),
        ("replacement_id", "__new_", new),
    ):
        prefixed_cols = [col(name).alias(prefix + name) for name in layout.columns]
        records = snapshot.select(col(layout.identity).alias(id_col), *prefixed_cols)
        joined = salted_join(
            joined, records, [id_col], "inner", profile_skew(pairs, [id_col])
        )
        # Canonicalize after the join so that only rows referenced by a pair are processed.
        joined = joined.withColumns(
            {
                prefix + name: layout.canonical(records, name, prefix)
                for name in layout.columns
            }
        )
    levels = [
        comparison_level(
            col(f"__old_{name}"), col(f"__new_{name}"), old.schema[name].dataType
        ).alias(name)
        for name in layout.columns
    ]
    return joined.select(*cols(pairs.columns), F.struct(*levels).alias("likeness"))


def fit_match_model(labelled_pairs: DataFrame) -> MatchModel:
    """Fit a weight for every column and comparison level, given labelled ``compare_pairs`` output."""
    columns = labelled_pairs.schema["likeness"].dataType.names
    return _fit_model(
        labelled_pairs,
        [
            (column, level)
            for column in columns
            for level in (*AGREEMENT_LEVELS, CLOSE, DIFFERENT)
        ],
    )


def fit_agreement_model(labelled_pairs: DataFrame) -> MatchModel:
    """Fit two weights per column: one for equal values and one for values missing on both sides.

    Negative weights are treated as noise and clipped to zero.
    """
    columns = labelled_pairs.schema["likeness"].dataType.names
    model = _fit_model(
        labelled_pairs,
        [(column, level) for column in columns for level in AGREEMENT_LEVELS],
    )
    return MatchModel(
        model.intercept,
        {feature: max(weight, 0.0) for feature, weight in model.weights.items()},
    )


def _fit_model(
    labelled_pairs: DataFrame, features: Sequence[tuple[str, str]]
) -> MatchModel:
    """Fit a logistic regression, aggregating identical examples into weighted rows to bound the training set size."""
    labelled_df = labelled_pairs.select("likeness", "is_same").filter(
        F.col("is_same").isNotNull()
    )
    columns = labelled_df.schema["likeness"].dataType.names
    # Add a synthetic match and non-match so the fit is defined even with no labels or only one class.
    synthetic_rows = [
        (dict.fromkeys(columns, SAME), True),
        (dict.fromkeys(columns, DIFFERENT), False),
    ]
    counts_df = key_counts(
        labelled_df.union(
            create_literal_df(
                labelled_pairs.sparkSession, synthetic_rows, labelled_df.schema
            )
        ),
        labelled_df.columns,
    )

    indicators = [
        F.when(F.col("likeness")[column] == level, 1.0).otherwise(0.0)
        for column, level in features
    ]
    # Sort so that the floating-point sums do not depend on input order.
    training_df = counts_df.sortWithinPartitions(*labelled_df.columns)
    training_df = training_df.select(
        array_to_vector(F.array(*indicators)), F.col("is_same").cast("double"), "n"
    )
    with cached(training_df.toDF("features", "label", "n")) as training_df:
        reg_param = PRIOR_STRENGTH / training_df.agg(F.sum("n")).collect()[0][0]
        model = LogisticRegression(
            weightCol="n", regParam=reg_param, standardization=False, tol=1e-4
        ).fit(training_df)
    return MatchModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
