"""Tests for PII detection and masking against reference regexes. All addresses, numbers and secrets are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from snapdiff.llm.personal_data import (
    CARD,
    EMAIL,
    IP,
    PHONE,
    Recognizer,
    find_personal_data,
    mask_pii,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, collect_sorted
from tests.support import physical_plan

PII_FRAGMENTS = [
    *(
        "a@b.c",
        "_x@",
        "@",
        "d-e.f",
        ".",
        "..",
        "-",
        " ",
        "  ",
        "+",
        "(",
        ")",
        "\n",
        "\U0001f600",
        "é",
        "order ",
    ),
    *("1", "0255", "256", "10.0.0.1", "+1 (555) 010-9999"),
    *("4111111111111111", "4111 1111-1111 1111", "4111111111111112"),
]


def test_common_pii_types_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(PII_FRAGMENTS, k=rng.choice([3, 12, 900])))
        for _ in range(300)
    ] + EDGE_CASE_TEXTS

    actual = collect_sorted(
        find_personal_data(make_documents_df(spark, texts), [EMAIL, IP, CARD, PHONE]),
        "spans",
    )

    assert [[span[:3] for span in spans] for spans in actual] == [
        brute_force.find_pii_spans(text) for text in texts
    ]


MASKING_CASES = {
    "Pay to GB82 WEST 1234 5698 7654 32 today": "Pay to <IBAN> today",
    "Pay to DE89370400440532013000.": "Pay to <IBAN>.",
    "Pay to GB83 WEST 1234 5698 7654 32 today": None,
    "Pay to BE68 5390 0754 7034 BIC ABCDBEBB": "Pay to <IBAN> BIC ABCDBEBB",
    "Pay to AT611904300234573201 100 EUR": "Pay to <IBAN> 100 EUR",
    "ES91 2100 0418 4502 0005 1332 BE68 5390 0754 7034": "<IBAN> <IBAN>",
    "Card 4111 1111 1111 1111 12/25": "Card <EMBEDDED_CARD> 12/25",
    "Visa 12/2025 4111111111111111 123": "Visa 12/2025 <EMBEDDED_CARD> 123",
    "Card 4111-1111-1111-1111 5555-5555-5555-4444": "Card <EMBEDDED_CARD> <EMBEDDED_CARD>",
    "Card 4111 1111 1111 1112 12/25": None,
    "Readings 4111 1111 1111 1111 12": None,
    "Amex 3782 822463 10005": "Amex <SHORT_CARD>",
    "Lot 3782 822463 10005": None,
    "SSN: 078-05-1120": "SSN: <SSN>",
    "SSN: 666-05-1120 or part 078-05-11201": None,
    "Call (212) 555-0100.": "Call <LOCAL_PHONE>.",
    "Call 212-555-0100 or 212-555-0101.": "Call <LOCAL_PHONE> or <LOCAL_PHONE>.",
    "Amex until 12/25: 3782 822463 10005": "Amex until 12/25: <SHORT_CARD>",
    "Call +1 (212) 555-0100.": "Call <PHONE>.",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "<SECRET>"',
    "commit 0123456789abcdef0123456789abcdef": None,
    "\U0001f600 a@b.c\U0001f600 10.0.0.1": "\U0001f600 <EMAIL>\U0001f600 <IP>",
    "root@10.0.0.1 4111111111111111@example.com!": "<EMAIL> <EMAIL>!",
}


def test_masking_depends_on_checksums_and_context(spark):
    masked = collect_sorted(
        mask_pii(make_documents_df(spark, [*MASKING_CASES, *EDGE_CASE_TEXTS])), "text"
    )

    assert (
        masked
        == [after or before for before, after in MASKING_CASES.items()]
        + EDGE_CASE_TEXTS
    )


def test_context_words_adjust_score(spark):
    texts = [
        "server 1.2.3.4",
        "1.2.3.4",
        "1.2.3.4 (Version)",
        "server" + " " * 50 + "1.2.3.4",
        "observers 1.2.3.4",
    ]

    scores = [
        spans[0].score
        for spans in collect_sorted(
            find_personal_data(make_documents_df(spark, texts)), "spans"
        )
    ]

    assert scores == pytest.approx([1.0, 0.75, 0.55, 0.75, 0.75])


def test_custom_recognizer_matches_text_without_digits(spark):
    name_recognizer = Recognizer(
        "name", r"Dr\. [A-Z][a-z]++", lambda match: F.lit(True), score=0.6
    )

    masked_df = mask_pii(
        make_documents_df(spark, ["Ask Dr. Nobody", "Ask a@b.c"]),
        [EMAIL, name_recognizer],
    )

    assert collect_sorted(masked_df, "text") == ["Ask <NAME>", "Ask <EMAIL>"]


def test_handles_long_character_runs_and_many_spans(spark):
    unchanged = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
    ]
    texts = [*unchanged, "a@b" + ".c" * 100_000, "é a@b.cc " * 20_000]

    masked = collect_sorted(mask_pii(make_documents_df(spark, texts)), "text")

    assert masked == [*unchanged, "<EMAIL>", "é <EMAIL> " * 20_000]


def test_plan_has_no_python_udfs_or_shuffle(spark, data_root):
    plan = physical_plan(
        mask_pii(spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")))
    )

    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]
