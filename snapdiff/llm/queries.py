"""Corpus operators exposed as queries that take ``(spark, data_dir)`` and return a result for every input row.

The dataset is a directory of Parquet tables, each named ``NAME.parquet``:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``;
- ``labels``: ``doc_id``, ``quality``, ``toxic``, for a subset of the documents;
- ``benchmark``: ``item_id``, ``text``;
- ``pages``: ``page_id``, ``url``, ``html``.

One fold of the documents is excluded from model training and flagged in the ``held_out`` column for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.batches import MAX_SLICE_BYTES
from snapdiff.llm.decontamination import find_contamination
from snapdiff.llm.jaccard_join import near_duplicate_classes
from snapdiff.llm.language import train_language_model
from snapdiff.llm.learning import in_fold, sample_labelled_examples
from snapdiff.llm.mixing import plan_mixture
from snapdiff.llm.personal_data import CARD, EMAIL, IP, PHONE, find_personal_data
from snapdiff.llm.quality_classifier import MAX_EXAMPLES, train_quality_model
from snapdiff.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules
from snapdiff.llm.suffix_tree import train_suffix_tree
from snapdiff.llm.toxicity import train_toxicity_model
from snapdiff.llm.url_filter import ALLOW, BLOCK, classify_urls
from snapdiff.sources.dataset import table_path
from snapdiff.sources.filesystem import SharedPath
from snapdiff.sources.literals import create_literal_df

# Typical size of a Parquet row group, the smallest unit of a file that a task can read.
ROW_GROUP_BYTES = 128 * 2**20

# Training mixture config: target 1.5x the corpus token count and sample each document at most twice.
MIXTURE = {"weights": (3, 1, 2), "scale": 1.5, "max_rate": 2.0}

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file that would otherwise be processed by one task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = SharedPath(spark, table_path(data_dir, "documents"))
    if (
        path.is_file()
        and 2 * MAX_SLICE_BYTES <= (size := path.size()) <= ROW_GROUP_BYTES
    ):
        return docs.repartition(
            min(size // MAX_SLICE_BYTES, spark.sparkContext.defaultParallelism),
            "doc_id",
        )
    return docs


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic sentence spans as ``start:end``."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity_model(
        docs, labels.select("doc_id", F.col("toxic").alias("label"))
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(F.col("toxic_sentences"), "start", "end").alias(
            "toxic_sentences"
        ),
    )


_FOLDED_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT DISTINCT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
    item_windows AS (
        SELECT item_id, hash(words) AS item, width, unnest(range(len(words) - width + 1)) AS item_start,
               unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
        FROM items WHERE width > 0
    ),
    doc_windows AS (
        SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
               unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
        FROM docs JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
    ),
    hits AS (
        SELECT *, start - row_number() OVER aligned AS streak FROM doc_windows JOIN item_windows USING (run)
        WINDOW aligned AS (PARTITION BY doc_id, item_id, item, start - item_start ORDER BY start)
    ),
    matches AS (
        SELECT doc_id, item_id, range(min(start), max(start + width)) AS covered
        FROM hits GROUP BY doc_id, item_id, item, start - item_start, streak
    )
    SELECT doc_id, len(words) AS n_words, len(list_distinct(flatten(list(covered)))) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(max(len(covered)), 0) AS longest_match
    FROM docs LEFT JOIN matches USING (doc_id) GROUP BY doc_id, n_words
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item IDs."""
    overlap_df = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model and under a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    tree = train_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(tree.n_tokens).cast("long").alias("train_tokens")
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data as ``kind:start:end``, with counts and a digest of the four commonest kinds."""
    kinds = [recognizer.kind for recognizer in (EMAIL, IP, CARD, PHONE)]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*span_kinds))

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_format_spans(filter_spans(*kinds), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results_df = apply_rules(read_documents(spark, data_dir), report=metric_cols)
    base_failed = TOO_SHORT.rejects(results_df) | REPETITIVE.rejects(results_df)
    return results_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the training mixture, with its source's size and target."""
    plan = plan_mixture(read_documents(spark, data_dir), **MIXTURE)
    sampled_words = (F.col("size") * F.col("n_copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "n_copies"
    )


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
    WITH RECURSIVE docs AS MATERIALIZED (
        SELECT doc_id, regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ),
    sets AS (
        SELECT doc_id, list(DISTINCT shingle) FILTER (start <= greatest(n_words - 4, 1)) AS shingles
        FROM (
            SELECT *, string_agg(word, ' ') OVER five_words AS shingle
            FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
                  FROM docs)
            WINDOW five_words AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        )
        GROUP BY doc_id
    ),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other_id FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = target
    )
    SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, min(target) AS component_id
    FROM reached LEFT JOIN sets USING (doc_id) GROUP BY ALL
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of exact and near duplicates, identified by its lowest ID."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using only its text."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = train_language_model(docs.filter(~held_out))
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, from a model trained with positive labels only."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    positives = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    examples = sample_labelled_examples(
        docs, positives.select("doc_id", F.col("quality").alias("label")), MAX_EXAMPLES
    )
    model = train_quality_model(examples, docs.filter(~held_out))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


URL_VERDICTS_SQL = f"""
    WITH parts AS (
        SELECT page_id, regexp_extract({_FOLDED_TEXT_SQL}, '://([^/?#]*)', 1) AS host,
               regexp_extract(coalesce(text, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM (SELECT page_id, url AS text FROM pages)
    ),
    spellings AS (
        SELECT *, unnest([host, regexp_replace(split_part(host, '@', -1), '[.]?(:[0-9]*)?$', '')]) AS spelling
        FROM parts
    )
    SELECT page_id, host, path, CASE WHEN spelling = host THEN suffix || prefix END AS rule,
           coalesce(verdict, 'allow') AS verdict, CASE WHEN spelling != host THEN suffix || prefix END AS bare_rule
    FROM spellings LEFT JOIN (VALUES {", ".join(map(repr, URL_RULES))}) rules(suffix, prefix, verdict)
        ON ends_with('.' || spelling, '.' || suffix) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY length(rule) DESC, length(bare_rule) DESC, length(suffix) DESC
    ) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's verdict and the matching rule for each page."""
    rules = create_literal_df(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


QUERIES = (
    toxicity_scores,
    benchmark_contamination,
    language_model_scores,
    personal_data_spans,
    quality_rule_verdicts,
    source_mixture,
    near_duplicate_components,
    language_predictions,
    quality_scores,
    url_verdicts,
)


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
