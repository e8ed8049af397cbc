"""End-to-end tests for the built-in queries: exact queries against brute force, trained models by holdout accuracy."""

from collections import Counter
from hashlib import sha256
from statistics import fmean
from zlib import crc32

import duckdb
import pytest

from snapdiff.llm import queries
from snapdiff.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.support import collect_sorted, read_sorted_rows
from tests.support import to_multiset


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def docs(data_dir):
    return read_sorted_rows(data_dir, "documents")


@pytest.fixture(scope="module")
def texts(docs):
    return [doc["text"] for doc in docs]


def assign_fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


def compute_holdout_recalls(
    result, data_dir, label_col: str, n_folds: int, holdout_fold: int
) -> list[float]:
    """Return the recall for class 0 and class 1 on the held-out documents."""
    rows = {row.doc_id: row for row in result.collect()}
    assert all(
        row.held_out == (assign_fold(doc_id, n_folds) == holdout_fold)
        and 0 <= row.score <= 1
        for doc_id, row in rows.items()
    )
    labels = [
        row
        for row in read_sorted_rows(data_dir, "labels")
        if rows[row["doc_id"]].held_out
    ]
    return [
        fmean(
            rows[row["doc_id"]].predicted == value
            for row in labels
            if row[label_col] == value
        )
        for value in (0, 1)
    ]


def test_toxicity_classifier_holdout_recall(spark, data_root):
    data_dir = data_root / "sf0.1"

    clean_recall, toxic_recall = compute_holdout_recalls(
        queries.toxicity_scores(spark, str(data_dir)), data_dir, "toxic", 5, 0
    )

    assert clean_recall >= 0.99
    assert toxic_recall >= 0.9


def test_quality_classifier_holdout_recall_without_negative_examples(spark, data_dir):
    low_quality_recall, high_quality_recall = compute_holdout_recalls(
        queries.quality_scores(spark, str(data_dir)), data_dir, "quality", 4, 2
    )

    assert low_quality_recall >= 0.9
    assert high_quality_recall >= 0.95


def test_language_classifier_holdout_accuracy(spark, data_dir, docs):
    rows = collect_sorted(
        queries.language_predictions(spark, str(data_dir)), "held_out", "lang_pred"
    )

    assert [held_out for held_out, _ in rows] == [
        assign_fold(doc["doc_id"], 4) == 2 for doc in docs
    ]
    assert (
        fmean(
            lang == doc["lang"] for (held_out, lang), doc in zip(rows, docs) if held_out
        )
        >= 0.95
    )


def test_contamination_matches_brute_force(spark, data_dir, texts):
    items = [
        (item["item_id"], item["text"])
        for item in read_sorted_rows(data_dir, "benchmark")
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            digest(sorted(map(str, ids))),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for n_words, n_hit, ids in brute_force.compute_contamination(texts, items)
    ]

    result = queries.benchmark_contamination(spark, str(data_dir))

    assert (
        collect_sorted(
            result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(row[-1] for row in expected)


def test_suffix_tree_outperforms_unigram_baseline_on_holdout(
    spark, data_dir, docs, texts
):
    tree = brute_force.SuffixTree(
        [doc["text"] for doc in docs if assign_fold(doc["doc_id"], 7) != 2]
    )

    result = queries.language_model_scores(spark, str(data_dir))
    rows = collect_sorted(
        result, "n_tokens", "n_known", "base_score", "score", "train_tokens", "held_out"
    )

    assert [row[:5] for row in rows] == [
        pytest.approx((*tree.scores(text), tree.totals[()])) for text in texts
    ]
    assert (
        sum(
            score - base_score
            for _, _, base_score, score, _, held_out in rows
            if held_out
        )
        > 0
    )


def test_pii_spans_match_reference_regexes(spark, data_dir, texts):
    result = queries.personal_data_spans(spark, str(data_dir))
    rows = collect_sorted(
        result, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )

    for (*counts, base_sha256, actual_spans), text in zip(rows, texts, strict=True):
        spans = brute_force.find_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert base_sha256 == digest(serialized_spans)
        assert actual_spans.startswith(",".join(serialized_spans))


def test_quality_rules_match_reference_metrics_and_labels(spark, data_dir, texts):
    result = queries.quality_rule_verdicts(spark, str(data_dir))
    rows = {row.doc_id: row for row in result.collect()}

    assert [row[1:6] for _, row in sorted(rows.items())] == [
        brute_force.compute_quality_metrics(text) for text in texts
    ]
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows.values()
    )
    for label in read_sorted_rows(data_dir, "labels"):
        row = rows[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_mixture_is_within_tolerance_of_targets(spark, data_root):
    docs = read_sorted_rows(data_root / "sf0.1", "documents")
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(brute_force.tokenize(doc["text"]))
    targets = brute_force.compute_mixing_targets(sizes, **queries.MIXTURE)

    rows = collect_sorted(
        queries.source_mixture(spark, str(data_root / "sf0.1")),
        "size",
        "source_size",
        "target",
        "taken",
    )

    for (size, source_size, target, sampled_words), doc in zip(rows, docs, strict=True):
        assert (source_size, target) == (
            sizes[doc["source"]],
            pytest.approx(targets[doc["source"]]),
        )
        assert sampled_words in (0, size, 2 * size)
        sampled_sizes[doc["source"]] += sampled_words
    assert sampled_sizes == pytest.approx(targets, rel=0.15)


def test_near_duplicates_match_brute_force(spark, data_dir, docs, texts):
    component_ids = [
        docs[position]["doc_id"] for position in brute_force.classes(texts)
    ]

    rows = collect_sorted(
        queries.near_duplicate_components(spark, str(data_dir)),
        "n_shingles",
        "component_id",
    )

    assert rows == [
        (len(brute_force.shingles(text)), doc_id)
        for text, doc_id in zip(texts, component_ids)
    ]


def test_url_verdicts_match_brute_force(spark, data_dir):
    expected = [
        brute_force.evaluate_url_rules(page["url"], queries.URL_RULES)
        for page in read_sorted_rows(data_dir, "pages")
    ]

    assert (
        collect_sorted(
            queries.url_verdicts(spark, str(data_dir)),
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_components", "url_verdicts"]
)
def test_cli_output_matches_reference_sql(spark, data_root, tmp_path, name):
    data_dir = data_root / "sf0.001"
    output_path = str(tmp_path / "result")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        columns = expected.columns
        rows = expected.fetchall()

    main([name, "--data", str(data_dir), "--output", output_path])

    output_df = spark.read.parquet(output_path)
    assert (output_df.columns, to_multiset(output_df)) == (columns, to_multiset(rows))
