"""Test match scores against held-out labels, and record links against brute-force scoring of all pairs."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from snapdiff.functions.similarity import BOTH_MISSING, CLOSE, SAME
from snapdiff.operators import skew
from snapdiff.operators.linking import link_records
from snapdiff.operators.matching import MatchModel, RecordLayout
from snapdiff.plans.relinking import score_pairs
from snapdiff.queries.matching import RECORD_LAYOUT, score_record_matches
from snapdiff.sources.dataset import read_pair, read_table
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.workspace import Workspace
from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.support import to_multiset, run_duckdb_query

REVIEWS_SQL = """
    SELECT review_id, original_id, replacement_id, is_same FROM match_reviews
    WHERE original_id IN (SELECT id FROM original_records) AND replacement_id IN (SELECT id FROM replacement_records)
"""


def test_held_out_auc_exceeds_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    reviews = run_duckdb_query(data_dir, REVIEWS_SQL)[1]

    rows = score_record_matches(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (review_id, old_id % 5 == 0) for review_id, old_id, _, _ in reviews
    )
    scores = {row.review_id: row.score for row in rows}
    held_out = [
        (scores[review_id], label)
        for review_id, old_id, _, label in reviews
        if old_id % 5 == 0
    ]
    positive_scores, negative_scores = (
        [score for score, label in held_out if label is is_match]
        for is_match in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos, neg in product(positive_scores, negative_scores)
    )
    assert u_statistic / (len(positive_scores) * len(negative_scores)) > 0.95


def test_scores_depend_only_on_record_contents_and_training_labels(spark, tmp_path):
    tables = generate_edge_case_tables()
    workspace_dir = str(tmp_path / "workspace")
    data_dir = write_dataset(tmp_path / "given", tables)
    scores = score_record_matches(spark, data_dir, workspace_dir).collect()
    assert all(0 <= row.score <= 1 for row in scores)

    flipped_reviews = [
        (
            review_id,
            old_id,
            new_id,
            not label if old_id is not None and old_id % 5 == 0 else label,
        )
        for review_id, old_id, new_id, label in tables["match_reviews"]
    ]
    flipped_data_dir = write_dataset(
        tmp_path / "flipped", {**tables, "match_reviews": flipped_reviews[::-1]}
    )
    assert sorted(score_record_matches(spark, flipped_data_dir).collect()) == sorted(
        scores
    )

    old_df, new_df = (
        df.withColumn("id", F.col("id") + 1)
        for df in read_pair(spark, data_dir, "records")
    )
    reviews = run_duckdb_query(data_dir, REVIEWS_SQL)[1]
    renumbered_pairs = [
        (review_id, old_id + 1, new_id + 1) for review_id, old_id, new_id, _ in reviews
    ]
    pairs_df = create_literal_df(
        spark,
        renumbered_pairs,
        "review_id BIGINT, original_id BIGINT, replacement_id BIGINT",
    )
    rescored_df = score_pairs(
        Workspace(spark, workspace_dir).table("match_model"),
        old_df,
        new_df,
        pairs_df,
        RECORD_LAYOUT,
    )
    assert to_multiset(rescored_df.select("review_id", "score")) == to_multiset(
        (row.review_id, row.score) for row in scores
    )


@pytest.mark.parametrize("verdict", [None, True])
def test_scoring_handles_missing_or_single_class_labels(spark, tmp_path, verdict):
    tables = generate_edge_case_tables()
    tables["match_reviews"] = [(*row[:3], verdict) for row in tables["match_reviews"]]

    scores = [
        row.score
        for row in score_record_matches(
            spark, write_dataset(tmp_path, tables)
        ).collect()
    ]
    assert scores
    assert all(0 < score < 1 for score in scores)


WEIGHTS = {SAME: (2.5, 1.75, 1.5, 0.0), BOTH_MISSING: (2.0, 2.0, 0.0, 0.5)}
MODEL = MatchModel(
    -3.0,
    {
        (name, level): WEIGHTS[level][i]
        for level in WEIGHTS
        for i, name in enumerate("abcd")
    },
)


def collect_links(spark, old_rows, new_rows, model=MODEL):
    schema = "id BIGINT, a INT, b INT, c INT, d INT"
    dfs = [
        create_literal_df(
            spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
        )
        for rows in (old_rows, new_rows)
    ]
    return link_records(*dfs, RecordLayout(list("abcd")), model).collect()


def test_links_form_a_stable_matching(spark):
    rng = random.Random(5)
    old_rows, new_rows = (
        [tuple(rng.choice([None, 1, 2, 3, 4, 5]) for _ in "abcd") for _ in range(n)]
        for n in (70, 60)
    )

    def score_pair(old_id, new_id, levels=(SAME, BOTH_MISSING)):
        field_pairs = zip("abcd", old_rows[old_id], new_rows[new_id])
        features = [
            (name, SAME if old_value else BOTH_MISSING)
            for name, old_value, new_value in field_pairs
            if old_value == new_value
        ]
        return 1 / (
            1
            + math.exp(
                -MODEL.intercept
                - sum(
                    MODEL.weights[feature]
                    for feature in features
                    if feature[1] in levels
                )
            )
        )

    links = collect_links(spark, old_rows, new_rows)
    old_scores, new_scores = (
        {row[side]: row.score for row in links} for side in (0, 1)
    )
    assert len(links) == len(old_scores) == len(new_scores) > 20
    assert all(
        score_pair(*row[:2], [SAME]) >= 0.5
        and row.score == pytest.approx(score_pair(*row[:2]))
        for row in links
    )
    for old_id, new_id in product(range(len(old_rows)), range(len(new_rows))):
        if score_pair(old_id, new_id, [SAME]) >= 0.5:
            assert (
                score_pair(old_id, new_id)
                < max(old_scores.get(old_id, 0), new_scores.get(new_id, 0)) + 1e-9
            )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_large_duplicate_group_is_linked_in_id_order(spark, monkeypatch, may_broadcast):
    if not may_broadcast:
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    links = collect_links(spark, [(1, 1, 1, None)] * 6000, [(1, 1, 1, None)] * 5000)

    assert sorted(row[:2] for row in links) == [
        (row_id, row_id) for row_id in range(5000)
    ]


def test_unrelated_records_do_not_affect_links(spark):
    old_rows, new_rows = (
        [(1 + n % 2, 1 + n % 3, start + n, None) for n in range(20)]
        for start in (100, 200)
    )
    unrelated_old_rows, unrelated_new_rows = (
        [(start + n,) * 4 for n in range(2000)] for start in (10_000, 20_000)
    )

    links = collect_links(spark, old_rows, new_rows)
    assert len(links) == 20
    assert sorted(
        collect_links(
            spark, old_rows + unrelated_old_rows, new_rows + unrelated_new_rows
        )
    ) == sorted(links)


def test_shared_nulls_alone_do_not_create_links(spark):
    assert (
        collect_links(
            spark,
            [(None, None, 1, 1), (None, 0, 7, None)],
            [(None, None, 2, 2), (0, None, 7, None)],
        )
        == []
    )


def test_link_is_ambiguous_when_candidates_tie(spark):
    old_rows = [(1, 1, 1, 1), (2, 2, 2, 2)]
    new_rows = [(1, 1, 5, 5), (1, 1, 6, 6), (2, 2, 7, 7), (2, 2, 2, 8)]

    assert {
        (*row[:2], row.ambiguous) for row in collect_links(spark, old_rows, new_rows)
    } == {(0, 0, True), (1, 3, False)}


def test_linking_rejects_model_with_non_agreement_weights(spark):
    with pytest.raises(ValueError, match="fit_agreement_model"):
        collect_links(spark, [], [], MatchModel(0.0, {("a", CLOSE): 1.0}))
