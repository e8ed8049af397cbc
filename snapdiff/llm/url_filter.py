"""URL allowlist and blocklist filtering, backed by a memory-mapped sorted index of rule digests.

A rule is a row with a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or any subdomain whose path
starts with the rule's path. Each URL is expanded into the few candidate rules that could match it. Their 64-bit xxhash
digests are looked up by binary search, and every hit is verified against the stored rule to guard against collisions.

The index is stored in files that Spark copies to each executor once. They are memory-mapped rather than loaded, so all
tasks on a machine share one copy and only the memory pages that a lookup touches are read.
"""

from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import make_struct, total
from snapdiff.llm.arrays import lengths_to_run_ids, concat_ranges, run_start_mask
from snapdiff.llm.batches import (
    with_batch_columns,
    ship_package,
    unique_column_name,
    with_struct_fields,
)
from snapdiff.operators.skew import long_array_literal, profile_skew, salted_join
from snapdiff.sources.scratch import ScratchSpace, new_scratch_path
from snapdiff.validation import check_option

VERDICTS = ALLOW, BLOCK = "allow", "block"

# The index is sharded into files of about FILE_BYTES. Above MAX_INDEX_BYTES, rules are joined instead of distributed.
FILE_BYTES = 32 * 2**20
MAX_INDEX_BYTES = 2 * 2**30

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, lower-casing A-Z. Empty if absent."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), _UPPER, _LOWER
    )


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from ``host``, since they do not change which machine it refers to."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", "")


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def digest_of(rule: Column) -> Column:
    return F.xxhash64(rule)


class DigestIndexShard:
    """One index file, with the columns ``digest``, ``rule`` and ``blocks``, sorted by digest."""

    def __init__(self, path: str):
        self.rows = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)

    @staticmethod
    def encode(rules: pa.Table) -> bytes:
        sorted_rules = (
            rules.select(["digest", "rule", "blocks"])
            .sort_by("digest")
            .combine_chunks()
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, sorted_rules.schema) as writer:
            writer.write_table(sorted_rules)
        return sink.getvalue().to_pybytes()

    def find(
        self, digests: np.ndarray, rules: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``rules`` found in this shard, and their ``blocks`` flags."""
        stored_digests = self.rows["digest"].to_numpy()
        starts = np.searchsorted(stored_digests, digests, "left")
        n_hits = np.searchsorted(stored_digests, digests, "right") - starts
        query_indices = lengths_to_run_ids(n_hits)
        hits = self.rows.take(concat_ranges(starts, n_hits))
        is_match = pc.equal(hits["rule"], rules.take(query_indices)).to_numpy(
            zero_copy_only=False
        )
        return (
            query_indices[is_match],
            hits["blocks"].to_numpy(zero_copy_only=False)[is_match],
        )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the matching ``rule`` and the ``verdict`` to ``pages``.

    The longest matching rule wins and is reported as its host plus path; ties go to the longer host. If none matches,
    ``rule`` is null and matching falls back to the host from ``normalize_host``, with any match reported in
    ``bare_rule``. If neither matches, as for a null URL, the verdict is ``default``.

    If a rule is listed with both verdicts, ``block`` takes precedence. A null path is treated as empty and matches all
    paths. Rules with no host or a null verdict are ignored; verdicts other than ``allow`` or ``block`` raise an error.
    """
    check_option("verdict", default, VERDICTS)
    url = F.col("url").cast("string")
    row_col = unique_column_name(pages, "__row")
    parts = pages.select(
        F.struct("*").alias(row_col),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )

    with ScratchSpace() as scratch:
        rules_df, metrics = scratch.store_with_figures(
            _deduplicate_rules(rules),
            size=total(F.octet_length("rule") + 13),
            depths=F.collect_set(F.size(F.split("host", r"\."))),
            lengths=F.collect_set(F.length("path")),
            unknown=F.max("unknown"),
        )
        if metrics["unknown"] is not None:
            check_option("verdict", metrics["unknown"], VERDICTS)
        depths_and_lengths = sorted(metrics["depths"]), sorted(metrics["lengths"])
        host_variants = F.array_distinct(F.array("host", normalize_host(F.col("host"))))
        candidates = F.flatten(
            F.transform(
                host_variants, lambda host: _candidate_rules(host, *depths_and_lengths)
            )
        )
        if metrics["size"] <= MAX_INDEX_BYTES:
            matched_df = _match_by_index(
                parts,
                candidates,
                _write_index(rules_df, metrics["size"] // FILE_BYTES + 1, scratch),
            )
        else:
            matched_df = _match_by_join(parts, candidates, scratch.keep(rules_df))

    verdict = (
        F.when(F.col("blocks"), BLOCK).when(~F.col("blocks"), ALLOW).otherwise(default)
    )
    rule, dot = F.col("rule"), F.lit(".")
    matches_raw_host = F.concat(dot, "host").endswith(
        F.concat(dot, F.substring_index(rule, "/", 1))
    )
    decision_cols = (
        F.when(matches_raw_host, rule).alias("rule"),
        verdict.alias("verdict"),
        F.when(~matches_raw_host, rule).alias("bare_rule"),
    )
    result_col = unique_column_name(pages, "__judged")
    matched_df = matched_df.select(
        f"{row_col}.*", F.struct("host", "path", *decision_cols).alias(result_col)
    )
    return with_struct_fields(matched_df, F.col(result_col)).drop(result_col)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = F.translate("host", _UPPER, _LOWER)
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    # Invalid rules cannot match any URL, and dropping them makes the host/path boundary in ``rule`` unambiguous.
    is_valid = (
        host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
        & verdict.isNotNull()
    )
    unknown_verdict = F.max(F.when(~verdict.isin(*VERDICTS), verdict)).alias("unknown")
    grouped = rules.filter(is_valid).groupBy(host.alias("host"), path.alias("path"))
    deduplicated_df = grouped.agg(
        F.bool_or(verdict == BLOCK).alias("blocks"), unknown_verdict
    )
    return deduplicated_df.withColumn("rule", F.concat("host", "path"))


def _candidate_rules(
    full_host: Column, depths: Sequence[int], lengths: Sequence[int]
) -> Column:
    """Build a URL's candidate rules for the given host depths and path lengths, most specific first."""
    host_suffixes = F.transform(
        long_array_literal(depths),
        lambda depth: F.call_function("substring_index", full_host, F.lit("."), -depth),
    )
    path_prefixes = F.transform(
        long_array_literal(lengths), lambda length: F.left("path", length)
    )

    def make_candidate(host: Column, path: Column) -> Column:
        return make_struct(
            length=F.length(host) + F.length(path),
            host_length=F.length(host),
            rule=F.concat(host, path),
        )

    candidates = F.transform(
        F.array_distinct(host_suffixes),
        lambda host: F.transform(
            F.array_distinct(path_prefixes), lambda path: make_candidate(host, path)
        ),
    )
    return F.sort_array(F.flatten(candidates), asc=False)["rule"]


def _write_index(
    rules: DataFrame, n_shards: int, scratch: ScratchSpace
) -> list[str | None]:
    """Partition the rules by digest into sorted shard files. Return the file names, with ``None`` for empty shards."""
    spark = rules.sparkSession
    ship_package(spark)

    def encode_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"file": shard["file"][:1], "content": [DigestIndexShard.encode(shard)]}
        )

    digests_df = rules.select(
        digest_of(F.col("rule")).alias("digest"), "rule", "blocks"
    )
    grouped = digests_df.withColumn("file", F.pmod("digest", F.lit(n_shards))).groupBy(
        "file"
    )
    shards_df = scratch.store(
        grouped.applyInArrow(encode_shard, "file BIGINT, content BINARY")
    )
    index_dir = new_scratch_path(spark)
    file_names = [None] * n_shards
    for shard_id in range(n_shards):
        for row in shards_df.filter(F.col("file") == shard_id).collect():
            file_names[shard_id] = f"url-rules-{uuid4().hex}.arrow"
            (index_dir / file_names[shard_id]).write_bytes(row.content)
            spark.sparkContext.addFile(str(index_dir / file_names[shard_id]))
    return file_names


def _match_by_index(
    parts: DataFrame, candidates: Column, shard_files: Sequence[str | None]
) -> DataFrame:
    def find_best_match(urls: pa.Array, candidate_lists: pa.Array) -> dict:
        flat_candidates = candidate_lists.flatten()
        rules = flat_candidates.field("rule")
        digests = flat_candidates.field("digest").to_numpy()
        is_match = np.zeros(len(flat_candidates), bool)
        blocks = np.zeros(len(flat_candidates), bool)
        for shard_id, file_name in enumerate(shard_files):
            if file_name is not None:
                shard_indices = np.flatnonzero(digests % len(shard_files) == shard_id)
                found, verdicts = DigestIndexShard(SparkFiles.get(file_name)).find(
                    digests[shard_indices], rules.take(shard_indices)
                )
                is_match[shard_indices[found]], blocks[shard_indices[found]] = (
                    True,
                    verdicts,
                )

        hits = np.flatnonzero(is_match)
        url_ids = lengths_to_run_ids(candidate_lists.value_lengths().to_numpy())[hits]
        best_hits = np.full(len(urls), -1)
        is_first_hit = run_start_mask(url_ids)
        best_hits[url_ids[is_first_hit]] = hits[is_first_hit]
        take_indices = pa.array(best_hits, mask=best_hits < 0)
        return {
            "rule": rules.take(take_indices),
            "blocks": pa.array(blocks).take(take_indices),
        }

    hashed_candidates = F.transform(
        candidates, lambda rule: make_struct(rule=rule, digest=digest_of(rule))
    )
    # Spark cannot plan a Python UDF over nested lambdas. Exploding a one-element array keeps them in separate operators.
    parts = parts.withColumn("candidates", F.explode(F.array(hashed_candidates)))
    return with_batch_columns(
        parts,
        find_best_match,
        "rule STRING, blocks BOOLEAN",
        F.concat("host", "path"),
        F.col("candidates"),
    )


def _match_by_join(parts: DataFrame, candidates: Column, rules: DataFrame) -> DataFrame:
    """Match like ``_match_by_index``, using salted joins because one rule or URL may account for a third of the rows."""
    join_keys = ["host", "path"]
    candidates_df = (
        parts.select(*join_keys)
        .distinct()
        .select(*join_keys, F.posexplode(candidates).alias("rank", "rule"))
    )
    matches_df = salted_join(
        candidates_df,
        rules.select("rule", "blocks"),
        ["rule"],
        "inner",
        profile_skew(candidates_df, ["rule"]),
    )
    best_match_df = matches_df.groupBy(*join_keys).agg(
        *(F.min_by(name, "rank").alias(name) for name in ("rule", "blocks"))
    )
    return salted_join(
        parts, best_match_df, join_keys, "left", profile_skew(parts, join_keys)
    )
