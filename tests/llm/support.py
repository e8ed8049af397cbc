"""Small test corpora. All words, addresses, numbers and toxic terms are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.sources.literals import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "be", "du")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "...",
    "one",
    "One  TWO",
    "one two",
    "a\x00b a\x00 a a\x00b",
    "Ä ä İ ẞ \U0001f600   x y \u0085z",
    "line\r\nline\r\nline\n\n \nline",
    "x" * 70_000,
    "ab " * 40_000,
]


def words(count: int, seed, syllables: tuple[str, ...] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed, syllables: tuple[str, ...] = SYLLABLES) -> str:
    """Generate ``count`` random words, grouped into sentences of up to eight words."""
    tokens = words(count, seed, syllables)
    return " ".join(
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, count, 8)
    )


def apply_random_edits(text: str, n_edits: int, seed) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = words(rng.randint(0, 1), rng.random())
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_literal_df(spark, list(rows), "doc_id BIGINT, text STRING")


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build documents from ``EDGE_CASE_TEXTS`` and generated text, with nulls in every column and every row duplicated."""
    texts = [*EDGE_CASE_TEXTS, generate_text(60, 1), f"{generate_text(60, 1)} a@b.c"]
    rows = [
        (n, text, [None, "xx", "yy"][n % 3], [None, "web"][n % 2], None)
        for n, text in enumerate(texts)
    ]
    return create_literal_df(
        spark,
        [*rows, (None, generate_text(60, 2), "xx", "web", 0), (None,) * 5] * 2,
        DOCUMENT_SCHEMA,
    )


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "Score n_words n_hit passages item_ids contaminated spans kept size source_size target rate weight n_copies "
        "copy pos col digest node component_id lang_pred label toxic host path rule blocks verdict row "
        "__row __result __source a.b"
    )
    return docs.withColumns(dict.fromkeys(column_names.split(), F.lit("mine")))


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by the first column of ``df``, nulls last: scalars for one column, otherwise tuples."""
    rows = sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
    return [
        (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[column] for column in columns)
        )
        for row in rows
    ]


def read_sorted_rows(data_dir: Path, table_name: str) -> list[dict]:
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
