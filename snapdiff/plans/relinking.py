"""Record linkage jobs trained on labeled pairs: scoring candidate pairs and finding records whose key changed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from snapdiff.concurrency import map_concurrently
from snapdiff.functions.columns import cols
from snapdiff.operators.linking import link_records
from snapdiff.operators.matching import (
    MatchModel,
    RecordLayout,
    compare_pairs,
    fit_agreement_model,
    fit_match_model,
)
from snapdiff.operators.rows import rows_with_new_keys
from snapdiff.sources.scratch import materialize
from snapdiff.sources.workspace import Table


def train_and_score(
    model: Table,
    old: DataFrame,
    new: DataFrame,
    labeled_pairs: DataFrame,
    layout: RecordLayout,
    training: Column,
) -> DataFrame:
    """Fit and store a model on the ``labeled_pairs`` where ``training`` is true, then add a ``score`` to every pair."""
    features = materialize(compare_pairs(labeled_pairs, old, new, layout))
    fitted_model = fit_match_model(features.filter(training))
    model.replace(fitted_model.to_frame(model.spark))
    return _add_match_score(features, fitted_model)


def score_pairs(
    model: Table, old: DataFrame, new: DataFrame, pairs: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Return the ``pairs`` that reference two existing rows, with the stored model's ``score`` from 0 to 1."""
    return _add_match_score(
        compare_pairs(pairs, old, new, layout), MatchModel.from_frame(model.read())
    )


def find_rekeyed(
    model: Table,
    old: DataFrame,
    new: DataFrame,
    labeled_pairs: DataFrame,
    keys: Sequence[str],
    layout: RecordLayout,
) -> DataFrame:
    """Link rows whose key the replacement lacks to rows whose key the original lacks, one to one.

    The model learns from the verdicts on just such rows, since others say little about the odds among them, and is
    stored for inspection. The result is that of ``link_records``, then the keys as ``old_*`` and ``new_*``.
    """

    def find_unmatched(snapshots: tuple[DataFrame, DataFrame]) -> DataFrame:
        df = rows_with_new_keys(*snapshots, keys)
        return materialize(
            df.select(*cols(dict.fromkeys([layout.identity, *keys, *layout.columns])))
        )

    old_only, new_only = map_concurrently(
        model.spark, find_unmatched, [(new, old), (old, new)]
    )
    fitted_model = fit_agreement_model(
        compare_pairs(labeled_pairs, old_only, new_only, layout)
    )
    model.replace(fitted_model.to_frame(model.spark))

    links = link_records(old_only, new_only, layout, fitted_model)
    for side, df in (("old", old_only), ("new", new_only)):
        prefixed = df.select(*cols([layout.identity, *keys])).toDF(
            *(f"{side}_{name}" for name in ["id", *keys])
        )
        links = links.join(prefixed, f"{side}_id").select(
            *cols(links.columns), *cols(prefixed.columns[1:])
        )
    return links


def _add_match_score(features: DataFrame, model: MatchModel) -> DataFrame:
    return features.withColumn("score", model.score()).drop("likeness")
