"""Exact Jaccard similarity self-join on word shingles, based on the pigeonhole principle.

1. Texts that share too few shingles with the rest of the corpus to have any match are filtered out, and exact
   duplicates are reduced to one representative.
2. The remaining texts are indexed by their segment subsets and one-deletion neighbourhoods, and each text chooses which
   posting lists to probe based on their lengths (``signatures``, ``candidates``).
3. Texts with similar probes form a *cell*, together with all texts in the posting lists they probe. A text is shuffled
   once per cell rather than once per candidate pair, and large cells are split into tiles of bounded size.
4. Each tile is verified exactly (``overlaps``).

There is no cap on posting list length, cell size or matches per text. Texts are tokenized on ASCII whitespace, with A-Z
lowercased.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from snapdiff.functions.columns import cols, total
from snapdiff.llm.batches import ShuffleCleanupScratch, corpus_bytes, estimate_row_bytes
from snapdiff.llm.candidates import SignatureIndexLookup, ShinglePrefilter
from snapdiff.llm.exchange import bucket_count, round_trip
from snapdiff.llm.overlaps import find_component_roots, verify_pairs
from snapdiff.llm.signatures import SimilarityConfig
from snapdiff.operators.graphs import connected_components
from snapdiff.operators.skew import broadcast_if_small, lookup_join
from snapdiff.session import get_shuffle_partitions
from snapdiff.validation import check_integer

# A tile holds two blocks of up to BLOCK_BYTES. Each text counts as at least MIN_TEXT_BYTES to bound texts per block.
BLOCK_BYTES = 2 * 2**20
MIN_TEXT_BYTES = 3 * 2**10
# Graphs with up to this many edges (16 bytes each) are resolved in a single task; larger ones need iterative joins.
CONNECTIONS_PER_TASK = 2_000_000

# Bytes of input text per shuffle bucket.
_SCREENING_BUCKET_BYTES = 16 * 2**20
_INDEX_BUCKET_BYTES = 2 * 2**20
# Signatures use far more memory than their source text.
_INDEX_BATCH_BYTES = 2**20


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``[doc_id, n_shingles, component_id]`` for each row.

    ``n_shingles`` is the size of the shingle set, and ``component_id`` is the lowest id in the connected component.
    A text shorter than one shingle counts as a single shingle. A text that is null or has no words has no shingles and
    matches nothing. Rows that share an id are in the same component regardless of text, and a null id gets a null
    component.

    Not all pairs that are already connected are verified, so the cost of a large component is roughly linear in its
    size. Only a text that narrowly misses joining such a component is compared with all of its members.
    """
    with ShuffleCleanupScratch() as scratch:
        similarity_join = _SimilarityJoin(docs, similarity, scratch)
        components_df, n_members = similarity_join.classes()
        shingle_counts_df = scratch.keep(similarity_join.screened).select(
            "doc_id", "n_shingles"
        )
        joined_df = lookup_join(
            shingle_counts_df,
            scratch.keep(components_df),
            ["doc_id"],
            "left",
            n_members,
        )
        return joined_df.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row for the lowest ``doc_id`` in each component, even if that id is repeated.

    Texts without words and rows with a null id match nothing, so they are kept.
    """
    with ShuffleCleanupScratch() as scratch:
        similarity_join = _SimilarityJoin(docs, similarity, scratch)
        components_df, n_members = similarity_join.classes()
        duplicate_ids_df = (
            scratch.keep(components_df)
            .filter("doc_id != component_id")
            .select("doc_id")
        )
        canonical_df = docs.join(
            broadcast_if_small(duplicate_ids_df, n_members), "doc_id", "left_anti"
        ).select(*cols(docs.columns))
        repeated_ids_df = (
            similarity_join.screened.groupBy("doc_id")
            .count()
            .filter("count > 1")
            .select("doc_id")
            .dropna()
        )
        repeated_ids_df, n_repeated = scratch.store_with_count(repeated_ids_df)
        if not n_repeated:
            return canonical_df
        repeated_ids_df = broadcast_if_small(scratch.keep(repeated_ids_df), n_repeated)

    row_struct = F.struct(*cols(docs.columns))
    deduplicated = canonical_df.join(repeated_ids_df, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = deduplicated.agg(
        F.min_by(row_struct, F.xxhash64(F.to_json(row_struct))).alias("row")
    ).select("row.*")
    return deduplicated.unionByName(
        canonical_df.join(repeated_ids_df, "doc_id", "left_anti")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the exact duplicates of each text.

    The pairs are ``[doc_id, other_id, n_common, n_union]`` with ``doc_id < other_id``, where each text is represented
    by its lowest id. The exact duplicates are ``[doc_id, original_id]`` for every additional id. The number of pairs is
    quadratic in the size of a near-duplicate group; ``near_duplicate_classes`` avoids that cost.
    """
    with ShuffleCleanupScratch() as scratch:
        similarity_join = _SimilarityJoin(docs, similarity, scratch)
        exact_duplicates_df = similarity_join.copies.distinct().toDF(
            "doc_id", "original_id"
        )
        return scratch.keep(scratch.store(similarity_join.links())), scratch.keep(
            scratch.store(exact_duplicates_df)
        )


class _SimilarityJoin:
    """Materializes the candidate cells for a corpus and verifies them to produce either pairs or components."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        scratch: ShuffleCleanupScratch,
    ):
        check_integer(docs, "doc_id")
        self.similarity = similarity
        self.scratch = scratch
        text = F.col("text").cast("string")
        rows = docs.select(
            F.col("doc_id").cast("long"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            text,
        )
        self._screen(rows)
        self._form_cells(self._index(rows))

    def _screen(self, rows: DataFrame) -> None:
        """Set ``screened`` and ``copies`` (``[doc_id, node]``), which maps exact duplicates to their lowest id."""
        n_buckets = bucket_count(
            rows.sparkSession, corpus_bytes(rows), _SCREENING_BUCKET_BYTES
        )
        is_candidate = F.col("open") & F.col("doc_id").isNotNull()
        screened_df = round_trip(
            rows, ShinglePrefilter(self.similarity, n_buckets), n_buckets
        )
        self.screened = self.scratch.store(
            screened_df.withColumn("digest", F.when(is_candidate, F.col("digest")))
        )
        candidates_df = self.screened.filter(is_candidate).select("doc_id", "digest")
        nodes_df = candidates_df.groupBy("digest").agg(F.min("doc_id").alias("node"))
        self.nodes, self.n_nodes = self.scratch.store_with_count(nodes_df)
        doc_nodes_df = lookup_join(
            candidates_df, self.nodes, ["digest"], "inner", self.n_nodes
        )
        self.copies = doc_nodes_df.filter("doc_id != node").select("doc_id", "node")

    def _index(self, rows: DataFrame) -> DataFrame:
        """Set ``texts`` (``[node, text, weight]``) and return their index postings and probes."""
        node_keys_df = broadcast_if_small(
            self.nodes.withColumnRenamed("node", "doc_id"), self.n_nodes
        )
        texts_df = rows.join(
            node_keys_df, ["doc_id", "digest"], "left_semi"
        ).dropDuplicates(["doc_id", "digest"])
        texts_df = texts_df.select(
            F.col("doc_id").alias("node"), "text", estimate_row_bytes().alias("weight")
        )
        self.texts, metrics = self.scratch.store_with_figures(
            texts_df, size=total("weight")
        )
        n_buckets = bucket_count(
            rows.sparkSession, metrics["size"], _INDEX_BUCKET_BYTES
        )
        index_lookup = SignatureIndexLookup(self.similarity)
        return round_trip(
            self.texts.select("node", "text"),
            index_lookup,
            n_buckets,
            batch_bytes=_INDEX_BATCH_BYTES,
        )

    def _form_cells(self, postings_df: DataFrame) -> None:
        """Set ``cells`` (``[home, node, probes, weight, n_blocks]``). ``probes`` is true in a node's own home cell."""
        is_probe = F.col("home").isNotNull()
        postings_df, n_probes = self.scratch.store_with_count(
            postings_df, where=is_probe
        )
        probed_lists_df = postings_df.filter(is_probe).select("list", "home").distinct()
        candidates_df = lookup_join(
            postings_df.filter(~is_probe).select("list", "node"),
            probed_lists_df,
            ["list"],
            "inner",
            n_probes,
        )
        members_df = (
            candidates_df.select("home", "node", F.lit(False).alias("probes"))
            .union(postings_df.filter(is_probe).select("home", "node", F.lit(True)))
            .groupBy("home", "node")
            .agg(F.max("probes").alias("probes"))
        )
        weights_df = self.texts.groupBy("node").agg(
            F.sum(F.greatest("weight", F.lit(MIN_TEXT_BYTES))).alias("weight")
        )
        members_df = self.scratch.store(
            members_df.join(broadcast_if_small(weights_df, self.n_nodes), "node")
        )
        self.scratch.release(postings_df)

        cell_weight = F.sum("weight")
        block_counts_df = members_df.groupBy("home").agg(
            F.when(cell_weight > BLOCK_BYTES, self._blocks(cell_weight)).alias(
                "n_blocks"
            )
        )
        large_cells_df, self.n_large = self.scratch.store_with_count(
            block_counts_df.filter("n_blocks > 1")
        )
        self.cells = lookup_join(
            members_df, large_cells_df, ["home"], "left", self.n_large
        ).fillna({"n_blocks": 1})

    def links(self) -> DataFrame:
        """Return all verified similar pairs, deduplicated."""
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            left_idx, right_idx, n_common, n_union = verify_pairs(
                tile["text"].combine_chunks(), similarity
            )
            pair_ids = np.sort(
                tile["node"].to_numpy()[np.stack([left_idx, right_idx])], axis=0
            )
            return pa.table(
                {
                    "doc_id": pair_ids[0],
                    "other_id": pair_ids[1],
                    "n_common": n_common,
                    "n_union": n_union,
                }
            )

        small_cells_df = self.cells.filter("n_blocks = 1")
        large_cells_df = self.cells.filter("n_blocks > 1")
        assignments_df = _assign_random_blocks(small_cells_df).union(
            self._crossed_blocks(large_cells_df.withColumn("core", F.lit(False)))
        )
        ddl = "doc_id BIGINT, other_id BIGINT, n_common BIGINT, n_union BIGINT"
        return (
            self._tiles(assignments_df)
            .applyInArrow(verify_tile, ddl)
            .filter("doc_id < other_id")
            .distinct()
        )

    def classes(self) -> tuple[DataFrame, int]:
        """Return the stored ``[doc_id, component_id]`` table of matched ids and its row count.

        The first pass verifies the small cells and random blocks of the large ones, which connects most of any dense
        cluster. The second pass verifies the remaining pairs in the large cells, skipping those within each cell's
        largest component.
        """
        components_df, n_members = self._resolve(
            self._connections(_assign_random_blocks(self.cells)).union(self.copies)
        )
        if not self.n_large:
            return components_df, n_members

        large_cells_df = self.cells.filter("n_blocks > 1")
        large_cells_df = lookup_join(
            large_cells_df,
            components_df.toDF("node", "class"),
            ["node"],
            "left",
            n_members,
        )
        component_sizes_df = (
            large_cells_df.filter(F.col("class").isNotNull())
            .groupBy("home", "class")
            .agg(F.sum("weight").alias("size"))
        )
        largest_components_df = component_sizes_df.groupBy("home").agg(
            F.max(F.struct("size", "class"))["class"].alias("largest")
        )
        large_cells_df = lookup_join(
            large_cells_df, largest_components_df, ["home"], "left", self.n_large
        )
        large_cells_df = self.scratch.store(
            large_cells_df.withColumn(
                "core", F.expr("coalesce(class = largest, false)")
            )
        )
        return self._resolve(
            self._connections(self._crossed_blocks(large_cells_df)).union(components_df)
        )

    def _crossed_blocks(self, members_df: DataFrame) -> DataFrame:
        """Assign tiles so that each probing member shares one with every other member, unless both are ``core``.

        Probing members are split into blocks that form the rows of a grid, and all members into blocks that form its
        columns. Core blocks have negative indices.
        """
        is_core, is_probe = F.col("core"), F.col("probes")
        grid_sizes_df = members_df.groupBy("home").agg(
            self._blocks(total("weight", is_probe & ~is_core)).alias("rows"),
            self._blocks(total("weight", is_probe & is_core)).alias("core_rows"),
            self._blocks(total("weight", ~is_core)).alias("columns"),
            self._blocks(total("weight", is_core)).alias("core_columns"),
        )
        members_df = lookup_join(
            members_df, grid_sizes_df, ["home"], "inner", self.n_large
        )

        def assign_block(axis: str) -> Column:
            node_hash = F.xxhash64("node")
            return F.when(
                is_core, -1 - F.pmod(node_hash, F.col(f"core_{axis}"))
            ).otherwise(F.pmod(node_hash, F.col(axis)))

        def explode_blocks(axis: str) -> Column:
            first_block = F.when(is_core, 0).otherwise(-F.col(f"core_{axis}"))
            return F.explode(
                F.array_remove(F.sequence(first_block, F.col(axis)), F.col(axis))
            )

        row_assignments_df = members_df.filter(is_probe).select(
            "home",
            assign_block("rows").alias("row"),
            explode_blocks("columns").alias("column"),
            "node",
        )
        return row_assignments_df.union(
            members_df.select(
                "home", explode_blocks("rows"), assign_block("columns"), "node"
            )
        ).distinct()

    def _blocks(self, weight: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed to hold ``weight`` bytes of a cell.

        The block size shrinks, down to a minimum, until there is a tile for every shuffle partition.
        """
        target_block_bytes = F.sum("weight") / math.sqrt(
            get_shuffle_partitions(self.texts.sparkSession)
        )
        return F.ceil(
            weight
            / F.least(
                F.greatest(target_block_bytes, F.lit(BLOCK_BYTES / 8)),
                F.lit(BLOCK_BYTES),
            )
        )

    def _tiles(self, assignments_df: DataFrame) -> GroupedData:
        """Join the tile assignments (``[home, row, column, node]``) to their texts and group by tile."""
        return assignments_df.join(self.texts.select("node", "text"), "node").groupBy(
            "home", "row", "column"
        )

    def _connections(self, assignments_df: DataFrame) -> DataFrame:
        """Return ``[node, root]`` edges for each tile's connected components, using fewer rows than the tile has."""
        similarity = self.similarity

        def find_tile_components(tile: pa.Table) -> pa.Table:
            left_idx, right_idx, *_ = verify_pairs(
                tile["text"].combine_chunks(), similarity
            )
            node_ids = tile["node"].to_numpy()
            nodes, roots = find_component_roots(node_ids[left_idx], node_ids[right_idx])
            return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

        return self._tiles(assignments_df).applyInArrow(
            find_tile_components, "node BIGINT, root BIGINT"
        )

    def _resolve(self, edges_df: DataFrame) -> tuple[DataFrame, int]:
        edges_df, n_edges = self.scratch.store_with_count(edges_df)
        if n_edges > CONNECTIONS_PER_TASK:
            components_df = connected_components(edges_df)
        else:
            components_df = edges_df.coalesce(1).mapInArrow(
                _resolve_components_locally, "node BIGINT, root BIGINT"
            )
        return self.scratch.store_with_count(
            components_df.toDF("doc_id", "component_id")
        )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = find_component_roots(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _assign_random_blocks(cells: DataFrame) -> DataFrame:
    """Assign each small cell to one tile, and hash each large cell into blocks twice so that the blocks overlap."""
    hash_rounds = F.explode(
        F.sequence(F.lit(1).cast("long"), F.least("n_blocks", F.lit(2)))
    )
    block = F.pmod(F.xxhash64("node", "row"), F.col("n_blocks"))
    return cells.withColumn("row", hash_rounds).select(
        "home", "row", block.alias("column"), "node"
    )
