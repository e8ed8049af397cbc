"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and searches it for every suffix of every
benchmark item. Words are compared directly rather than by hash, and the corpus is never shuffled. The benchmark is
broadcast in blocks of bounded size, each of which requires one pass over the corpus.

A benchmark has the columns ``item_id`` and ``text``. Positions are zero-based word offsets; see ``suffix_array`` for
the tokenization rules.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.arrays import lengths_to_offsets, distinct, concat_ranges
from snapdiff.llm.batches import (
    with_batch_columns,
    arrow_schema,
    to_record_batch,
    split_batches,
    corpus_bytes,
    ship_package,
    unique_column_name,
)
from snapdiff.llm.suffix_array import SuffixSearch, SuffixArray, WordSequence
from snapdiff.operators.counting import union_all
from snapdiff.sources.scratch import ScratchSpace

WINDOW = 13
MIN_PERCENT = 5

SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 16 * 2**20

# Number of words covered by ``passages``, counting overlaps only once.
_N_HIT = """
    aggregate(
        array_sort(passages),
        named_struct('n', 0L, 'reach', 0L),
        (seen, next) -> named_struct(
            'n', seen.n + greatest(next.end - greatest(next.start, seen.reach), 0),
            'reach', greatest(next.end, seen.reach)
        )
    ).n
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return ``docs`` with columns describing each document's overlap with the benchmark.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A document word is matched
    if it falls within an occurrence of a window. The added columns are:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``passages``: each span of words matched by one item, as ``start``, ``end`` (exclusive) and ``item_id``;
    - ``longest_match``: the length in words of the longest exact match that contains a window, or 0;
    - ``item_ids``: the sorted distinct ids in ``passages``;
    - ``contaminated``: whether at least one word, and at least ``min_percent`` percent of all words, is matched.

    Items and documents that are null or have no words match nothing. An item with a null id still matches words but is
    omitted from ``item_ids``, and items that share an id appear there only once.
    """
    if window < 1:
        raise ValueError("a window needs one word or more")
    passage_type = f"STRUCT<start: BIGINT, end: BIGINT, item_id: {_get_column_type(benchmark, 'item_id')}>"
    ddl = f"n_words BIGINT, passages ARRAY<{passage_type}>, longest_match BIGINT"

    def search_block(df: DataFrame, block: Broadcast) -> DataFrame:
        return with_batch_columns(
            df,
            lambda texts: _find_contaminated_passages(texts, *block.value, window),
            ddl,
            limit=SHARD_BYTES,
        )

    blocks = _blocks(benchmark)
    matches_df = search_block(docs, next(blocks))
    previous_col = unique_column_name(docs, "__earlier")
    scratch = ScratchSpace()
    stale_dfs = []
    for block in blocks:
        stored_df = scratch.store(
            matches_df.withColumn(previous_col, F.struct("passages", "longest_match"))
        )
        scratch.release(*stale_dfs)
        stale_dfs = [stored_df]
        merged_cols = {
            "passages": F.concat(f"{previous_col}.passages", "passages"),
            "longest_match": F.greatest(
                f"{previous_col}.longest_match", "longest_match"
            ),
        }
        matches_df = (
            search_block(stored_df, block).withColumns(merged_cols).drop(previous_col)
        )

    item_ids = F.array_sort(F.array_distinct(F.array_compact("passages.item_id")))
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return matches_df.withColumns(
        {"n_hit": F.expr(_N_HIT), "item_ids": item_ids}
    ).withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Filter out the rows of ``docs`` flagged by ``find_contamination``, leaving the other rows unchanged."""
    row_col = unique_column_name(docs, "__row")
    flagged_df = find_contamination(
        docs.select("text", F.struct("*").alias(row_col)),
        benchmark,
        window,
        min_percent,
    )
    return flagged_df.filter(~F.col("contaminated")).select(f"{row_col}.*")


def longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the longest exact match of every item suffix as ``[item_id, item_start, length, doc_id, start]``.

    A suffix is omitted if its first word appears in no document. If several locations tie, only one is returned.
    """
    ship_package(docs.sparkSession)
    ddl = (
        f"item_id {_get_column_type(benchmark, 'item_id')}, item_start BIGINT, length BIGINT, "
        f"doc_id {_get_column_type(docs, 'doc_id')}, start BIGINT"
    )
    schema = arrow_schema(ddl)

    def search_block(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                to_record_batch(schema, columns)
                for columns in _iter_longer_matches(
                    split_batches(batches, SHARD_BYTES), *block.value
                )
            )

        return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
            search_partition, ddl
        )

    best_match = F.max(F.struct("length", "doc_id", "start")).alias("best")
    matches_df = union_all(map(search_block, _blocks(benchmark)))
    return (
        matches_df.groupBy("item_id", "item_start")
        .agg(best_match)
        .select("item_id", "item_start", "best.*")
    )


def _get_column_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Broadcast the distinct items as ``(words, item_ids)`` in one or more blocks of about ``BLOCK_BYTES``."""
    items = benchmark.select("item_id", F.col("text").cast("string")).distinct()
    n_blocks = corpus_bytes(items) // BLOCK_BYTES + 1
    for block_index in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
        ).toArrow()
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        payload = (
            WordSequence(block["text"].combine_chunks()),
            block["item_id"].combine_chunks(),
        )
        yield benchmark.sparkSession.sparkContext.broadcast(payload)


def _find_contaminated_passages(
    texts: pa.Array, items: WordSequence, item_ids: pa.Array, window: int
) -> dict:
    shard = SuffixArray(texts)
    shard_size = len(shard.order)
    window_sizes = np.minimum(items.word_counts, window)
    max_lengths = np.repeat(window_sizes, items.word_counts + 1)
    matches = SuffixSearch(shard, items).longest(max_lengths)
    suffixes, _, low, high = matches.only(
        matches.lengths == max_lengths[matches.suffixes]
    )
    item_idx = items.locate(suffixes)[0]
    # Identical windows of an item share a suffix array range, so deduplicate them to scan it only once.
    unique_idx = np.unique(item_idx * shard_size + low, return_index=True)[1]
    n_occurrences = (high - low)[unique_idx]
    # Window occurrences, encoded as ``item_idx * shard_size + position``.
    starts = distinct(
        np.repeat(item_idx[unique_idx], n_occurrences) * shard_size
        + shard.order[concat_ranges(low[unique_idx], n_occurrences)]
    )

    ends = starts + window_sizes[starts // shard_size]
    is_passage_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_passage_start]
    ends = ends[np.roll(is_passage_start, -1)]
    position_order = np.argsort(starts % shard_size, kind="stable")
    item_idx, position = np.divmod(starts[position_order], shard_size)
    doc_idx, start = shard.locate(position)

    # A match shorter than ``window`` only counts if it covers an entire item.
    longest_match = _longest_match_lengths(
        texts, distinct(doc_idx), items.texts.take(distinct(item_idx))
    )
    longest_match[longest_match < window] = 0
    np.maximum.at(longest_match, doc_idx, window_sizes[item_idx])

    fields = {
        "start": start,
        "end": start + (ends - starts)[position_order],
        "item_id": item_ids.take(item_idx),
    }
    offsets = pa.array(
        lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts))), pa.int32()
    )
    return {
        "n_words": shard.word_counts,
        "passages": pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        ),
        "longest_match": longest_match,
    }


def _longest_match_lengths(
    texts: pa.Array, doc_idx: np.ndarray, item_texts: pa.Array
) -> np.ndarray:
    """Return each text's longest match in words with any of ``item_texts``, or 0 for texts not in ``doc_idx``."""
    match_lengths = np.zeros(len(texts), np.int64)
    if len(doc_idx):
        query = WordSequence(texts.take(doc_idx))
        matches = SuffixSearch(SuffixArray(item_texts), query).longest()
        np.maximum.at(
            match_lengths, doc_idx[query.locate(matches.suffixes)[0]], matches.lengths
        )
    return match_lengths


def _iter_longer_matches(
    shards: Iterator[pa.RecordBatch], items: WordSequence, item_ids: pa.Array
) -> Iterator[dict]:
    """For each shard, yield the suffixes that have a longer match in it than in any previous shard."""
    best_lengths = np.zeros(len(items.symbols), np.int64)
    for batch in shards:
        shard = SuffixArray(batch["text"])
        matches = SuffixSearch(shard, items).longest()
        suffixes, lengths, low, _ = matches.only(
            matches.lengths > best_lengths[matches.suffixes]
        )
        best_lengths[suffixes] = lengths
        (item_idx, item_start), (doc_idx, start) = items.locate(suffixes), shard.locate(
            shard.order[low]
        )
        yield {
            "item_id": item_ids.take(item_idx),
            "item_start": item_start,
            "length": lengths,
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
        }
