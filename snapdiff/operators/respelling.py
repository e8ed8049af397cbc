"""Distinguish string keys that were removed from those that are only formatted differently in the new snapshot."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snapdiff.functions.columns import cols, make_struct
from snapdiff.functions.keys import lower_case
from snapdiff.functions.missing import missing_as_null
from snapdiff.functions.similarity import trim_whitespace
from snapdiff.operators.counting import tally

# Ordered from the strictest match to the loosest; each level includes the normalizations before it.
CAUSES = ("outer_spaces", "case", "unicode_form", "missing_mark", "swapped_columns")
GONE = "gone"


def diagnose_lost_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str], defaults: Mapping[str, Any]
) -> DataFrame:
    """``[*keys, oc, cause]`` for each key that the replacement lacks.

    The cause is the first of ``CAUSES`` that makes the key equal to one that the original lacks, or else ``GONE``.
    Unicode forms are told by the root collation, for which composed and decomposed letters are equal and invisible
    characters do not count.
    """
    counts_df = tally(old, new, keys)
    if not all(isinstance(counts_df.schema[key].dataType, StringType) for key in keys):
        raise ValueError("only text keys can be respelled")
    nullified = [
        missing_as_null(counts_df.schema[key], defaults.get(key)) for key in keys
    ]
    filled = _collated_array(
        [
            F.coalesce(lower_case(trim_whitespace(value)), F.lit(""))
            for value in nullified
        ]
    )
    trimmed = [trim_whitespace(value) for value in cols(keys)]
    lowercased = [lower_case(value) for value in trimmed]
    variants = F.array(
        make_struct(exact=F.array(*trimmed), collated=_collated_array([F.lit("")])),
        make_struct(exact=F.array(*lowercased), collated=_collated_array([F.lit("")])),
        *(
            make_struct(exact=F.array(F.lit("")), collated=key)
            for key in (_collated_array(lowercased), filled, F.sort_array(filled))
        ),
    )
    exploded_variants = F.posexplode(variants).alias("__cause", "__spelling")

    removed_df = counts_df.filter("oc > 0 AND nc = 0").select(
        *cols(keys), "oc", exploded_variants
    )
    added_df = (
        counts_df.filter("oc = 0 AND nc > 0")
        .select(exploded_variants)
        .distinct()
        .withColumn("__found", F.col("__cause"))
    )
    cause = F.coalesce(F.get(F.lit(list(CAUSES)), F.min("__found")), F.lit(GONE))
    return (
        removed_df.join(added_df, ["__cause", "__spelling"], "left")
        .groupBy(*cols(keys), "oc")
        .agg(cause.alias("cause"))
    )


def _collated_array(values: Sequence[Column]) -> Column:
    return F.array(*(F.collate(value, "UNICODE") for value in values))
