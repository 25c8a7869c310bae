"""Tests for URL rules, canonicalization and blocklist filtering on synthetic URLs."""

import pytest
from pyspark.sql import functions as F

from starloom.llm.bloom import BlockedBloomFilter
from starloom.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, evaluate_urls
from tests.comparison import create_df, sort_rows, collect_sorted
from tests.llm.corpora import (
    assert_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.net", "/en/"),
]


def create_urls_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" * 50_000 + "x"
    expected = [
        (
            "https://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("https://notexample.net/en/1", "notexample.net", "/en/1", "net/", BLOCK),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://example.net?to=http://b.net/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://Ä.example/a\nb", "Ä.example", "/a\nb", None, ALLOW),
        (f"x://long.example{long_path}", "long.example", long_path, None, ALLOW),
        *[
            (
                "http://www.bad.example/page/#top",
                "www.bad.example",
                "/page/",
                None,
                BLOCK,
            )
        ]
        * 2,
        ("http://bad.example/other", "bad.example", "/other", None, ALLOW),
        ("bad.example/page", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    blocklist = [
        "https://BAD.example/page",
        "ftp://bad.example/page?utm_id=x",
        expected[0][0],
        "bad.example/page",
        None,
    ]
    pages_df = with_conflicting_columns(
        create_urls_df(spark, [row[0] for row in expected])
    )
    evaluated_df = evaluate_urls(
        pages_df, with_conflicting_columns(create_urls_df(spark, blocklist)), RULES
    )
    assert collect_sorted(
        evaluated_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)
    assert_columns_preserved(
        evaluated_df, ["host", "path", "rule", "verdict", "listed"]
    )


def test_canonical_urls(spark):
    expected = {
        "HTTPS://me@WWW.Site.example.:443/A/index.html?b=2&utm_id=1&a=1&#x": "site.example/A?a=1&b=2",
        "http://site.example:8080//": "site.example:8080",
        "http://m.site.example?gclid": "m.site.example",
        "file:///etc": None,
    }
    assert (
        dict(
            create_urls_df(spark, expected)
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("max_blocks", [1, 1000], ids=["full filter", "sharp filter"])
def test_bloom_filter_false_positives_are_not_blocked(spark, max_blocks):
    pages_df = spark.range(6000).withColumn(
        "url", F.format_string("https://site.example/%d", F.least("id", F.lit(3999)))
    )
    evaluated_df = evaluate_urls(
        pages_df, pages_df.where("id % 3 = 0"), max_blocks=max_blocks
    )
    blocked_ids = [
        page_id
        for (page_id,) in collect_sorted(
            evaluated_df.where(F.col("verdict") == BLOCK).select("id")
        )
    ]
    assert (
        blocked_ids == [*range(0, 3999, 3), *range(3999, 6000)]
        and evaluated_df.count() == 6000
    )
    assert not any(
        operator in get_physical_plan(evaluated_df)
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(30_000)
    marked_df = BlockedBloomFilter.of(keys_df.where("id < 10000"), "id").mark(
        keys_df, "id", "passes"
    )
    matched_keys = [
        key for (key,) in collect_sorted(marked_df.where("passes").select("id"))
    ]
    assert matched_keys[:10_000] == list(range(10_000)) and len(matched_keys) < 10_060


def test_empty_tables(spark):
    assert collect_sorted(
        evaluate_urls(
            create_urls_df(spark, ["a://b/"]), create_urls_df(spark, [])
        ).select("verdict")
    ) == [(ALLOW,)]
    assert evaluate_urls(
        create_urls_df(spark, []), create_urls_df(spark, ["a://b/"]), RULES
    ).isEmpty()
