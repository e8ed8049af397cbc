"""Tests that the digest index matches brute-force rule evaluation, regardless of storage layout or hash collisions."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from snapdiff.llm import url_filter
from snapdiff.llm.url_filter import classify_urls
from snapdiff.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.support import collect_sorted

# All hostnames are fictitious.
RULES = [
    ("test", "/", "allow"),
    ("a.test", "/en/", "block"),
    ("www.a.test", "/", "allow"),
    ("a.test", "/en/x", "block"),
    ("b.invalid", "", "block"),
    ("b.invalid", "", "allow"),
    ("É.test", "/é", "block"),
]
HOSTS = [
    "",
    "test",
    "a.test",
    "xa.test",
    "WWW.A.Test",
    "m.www.a.test",
    "a.test:80",
    "a.test.",
    "b.invalid",
    "É.test",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/xy?q=/",
    "?/en/",
    "#x",
    "/é\n",
    "/r?u=http://a.test/en/",
]
URLS = [None, "", "a.test/en/", "://", "x://" + "a." * 20_000 + "test" + "/en" * 20_000]
URLS += [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)] * 2


def make_pages_and_rules_dfs(spark, urls, rules):
    pages_df = create_literal_df(
        spark, list(enumerate(urls)), "page_id BIGINT, url STRING"
    )
    return pages_df, create_literal_df(
        spark, rules, "host STRING, path STRING, verdict STRING"
    )


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"FILE_BYTES": 30},
        {"MAX_INDEX_BYTES": 0},
        {"digest_of": lambda rule: F.length(rule).cast("long") % 2},
    ],
    ids=["one file", "several files", "joined", "colliding digests"],
)
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, changes):
    for name, value in changes.items():
        monkeypatch.setattr(url_filter, name, value)

    classified_df = classify_urls(
        *make_pages_and_rules_dfs(spark, URLS, RULES), default="block"
    )

    expected = [brute_force.evaluate_url_rules(url, RULES, "block") for url in URLS]
    assert collect_sorted(classified_df, "host", "path", "rule", "verdict") == expected


@pytest.mark.parametrize(
    "max_index_bytes", [url_filter.MAX_INDEX_BYTES, 0], ids=["mapped", "joined"]
)
def test_port_userinfo_or_trailing_dot_does_not_bypass_rules(
    spark, monkeypatch, max_index_bytes
):
    monkeypatch.setattr(url_filter, "MAX_INDEX_BYTES", max_index_bytes)
    expected = {
        "http://b.invalid/": ("b.invalid", None, "block"),
        "http://b.invalid:8080/": (None, "b.invalid", "block"),
        "http://www.B.invalid./": (None, "b.invalid", "block"),
        "http://me:x@b.invalid.:80/": (None, "b.invalid", "block"),
        "http://b.invalid:81/": ("b.invalid:81/", None, "allow"),
        "http://b.invalid@c.invalid/": (None, None, "allow"),
    }

    classified_df = classify_urls(
        *make_pages_and_rules_dfs(
            spark, expected, [*RULES, ("b.invalid:81", "/", "allow")]
        )
    )

    assert collect_sorted(classified_df, "rule", "bare_rule", "verdict") == list(
        expected.values()
    )


def test_handles_null_rule_fields_and_no_valid_rules(spark):
    urls = ["http://a.test", "http://b.test/"]
    ignored_rules = [(None, "/", "block"), ("b.test", "/", None)]

    assert (
        collect_sorted(
            classify_urls(*make_pages_and_rules_dfs(spark, urls, ignored_rules)),
            "rule",
            "verdict",
        )
        == [(None, "allow")] * 2
    )
    assert collect_sorted(
        classify_urls(
            *make_pages_and_rules_dfs(spark, urls, [("A.test", None, "block")])
        ),
        "rule",
    ) == ["a.test", None]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="unknown verdict 'deny'"):
        classify_urls(*make_pages_and_rules_dfs(spark, [], [("test", "/", "deny")]))
