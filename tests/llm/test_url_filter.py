"""Test URL filtering against handwritten cases and reference SQL. All URLs are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import count

import pytest

from lanewise.functions import relational
from lanewise.functions.literals import create_small_df
from lanewise.llm.queries import URL_RULES, url_verdicts
from lanewise.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import with_conflicting_columns

LONG_PATH = "/de/" + "x/" * 50_000
CASES = [
    (
        "https://A.Example.ORG/es/1?x=/#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?a=/es/", "example.org", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    (
        "http://Ü.example.com/fr/x://y/de/",
        "Ü.example.com",
        "/fr/x://y/de/",
        "com/fr/",
        "allow",
    ),
    (f"://com{LONG_PATH}", "com", LONG_PATH, "com/de/", "block"),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_small_df(
            spark, [(url, 1, 2) for url in urls], "url string, host int, rule int"
        )
    )
    result_df = apply_url_rules(
        pages_df, create_small_df(spark, rules, RULE_SCHEMA), **options
    )
    assert set(result_df.columns) == {*pages_df.columns, "path", "verdict"}
    return rows(result_df, "url", "host", "path", "rule", "verdict")


@pytest.mark.parametrize("broadcast_bytes", [relational.MAX_BROADCAST_BYTES, 0])
def test_returns_expected_verdicts_and_preserves_duplicate_urls(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert Counter(
        run_url_filter(spark, [case[0] for case in CASES * 2], URL_RULES)
    ) == Counter(CASES * 2)


def test_ties_resolve_to_block_and_invalid_rules_are_ignored(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/xy", "block"),
        ("B.test", None, "allow"),
    ]
    rules += [
        (None, "/", "allow"),
        ("c.test", "/", None),
        ("c.test", "/", "maybe"),
        *rules,
    ]
    actual = run_url_filter(
        spark, ["x://a.test/xy", "x://b.test", "x://c.test/"], rules, default="block"
    )
    assert [row[3:] for row in sorted(actual)] == [
        ("test/xy", "block"),
        ("b.test", "allow"),
        (None, "block"),
    ]


def test_hash_prefix_collision_does_not_match(spark):
    hosts_by_hash = {}
    for n in count():
        host = f"h{n}.test"
        colliding_host = hosts_by_hash.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    actual = run_url_filter(
        spark,
        [f"x://{host}/", f"x://{colliding_host}/"],
        [(colliding_host, "/", "block")],
    )
    assert {row[1]: row[4] for row in actual} == {
        host: "allow",
        colliding_host: "block",
    }


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, ["x://a/b"], []) == [
        ("x://a/b", "a", "/b", None, "allow")
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(url_verdicts(spark, sample_dir), "url_verdicts", sample_dir)
