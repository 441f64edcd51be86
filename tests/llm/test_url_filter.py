import re

import pytest
from pyspark.sql import functions as F

from flowwarden.llm.url_filter import classify_urls, with_canonical_url
from flowwarden.operators import joins
from tests.llm.support import get_physical_plan, make_df

PAGE_SCHEMA = "page_id long, url string"


def make_url_df(spark, *urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_canonicalises_urls(spark):
    # The credentials are dummy values.
    expected = {
        "HTTPS://me:pw@WWW.Bad.Example.:443/a/./b/../%63//?utm_source=x&z=1&a=2#top": "bad.example/a/c?a=2&z=1",
        " bad.example ": "bad.example/",
        "//bad.example:8080/A+b?gclid=1": "bad.example:8080/A+b",
        "http://bad.example/../100%?next=http://x": "bad.example/100%?next=http://x",
        None: None,
    }
    assert dict(with_canonical_url(make_url_df(spark, *expected)).collect()) == expected


def test_longest_matching_rule_applies_and_overrides_block_list(spark):
    rules = {
        "net/": "block",
        "example.net/en/": "allow",
        "a.org/": "allow",
        "org/fr": "block",
    }
    long_part = "x" * 1_000_000
    cases = [
        (
            "http://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
            True,
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block", False),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block", False),
        ("http://example.net?x=/", "example.net", "", None, "allow", False),
        ("http://a.org/fr", "a.org", "/fr", "org/fr", "block", False),
        ("x://É.magnet/a://b\n", "É.magnet", "/a://b\n", None, "allow", False),
        (
            "https://www.bad.example/page/",
            "www.bad.example",
            "/page/",
            None,
            "block",
            True,
        ),
        (
            f"http://{long_part}/{long_part}",
            long_part,
            f"/{long_part}",
            None,
            "block",
            True,
        ),
        (
            f"http://{long_part}/{long_part}y",
            long_part,
            f"/{long_part}y",
            None,
            "allow",
            False,
        ),
        ("http://deep" + "/a" * 500_000, "deep", "/a" * 500_000, None, "allow", False),
        ("example.net/", "", "", None, "allow", False),
        ("", "", "", None, "allow", False),
        (None, "", "", None, "allow", False),
    ]
    conflicting_columns = {
        name: F.lit(1) for name in ("host", "rule", "listed", "id", "canonical_url")
    }
    pages = make_df(
        spark, [(page_id, case[0]) for page_id, case in enumerate(cases)], PAGE_SCHEMA
    ).withColumns(conflicting_columns)
    block_list = make_url_df(
        spark,
        "bad.example/page",
        "bad.example/page",
        "a.example.net/en/1?q",
        f"{long_part}/{long_part}",
        "",
        None,
    )
    classified = classify_urls(pages, block_list, rules).drop("canonical_url")
    assert [tuple(row[1:]) for row in sorted(classified.collect())] == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_exact_join_removes_false_positives_and_preserves_skewed_url_rows(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 100)
    pages = spark.range(9000).selectExpr(
        "id AS page_id", "concat('http://a.example/', least(id, 6000)) AS url"
    )
    classified = classify_urls(
        pages, pages.where("page_id % 3 = 0"), max_blocks=max_blocks
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(classified)
    )
    assert "ShuffledHashJoin" in get_physical_plan(classified)
    verdicts = sorted(classified.select("page_id", "verdict").collect())
    assert verdicts == [
        (page_id, "allow" if min(page_id, 6000) % 3 else "block")
        for page_id in range(9000)
    ]


def test_handles_duplicates_and_empty_inputs_and_rejects_invalid_rules(spark):
    pages = make_df(
        spark, [(1, "http://a/"), (1, "http://a/"), (None, "http://a/")], PAGE_SCHEMA
    )
    assert [
        row.verdict for row in classify_urls(pages, make_url_df(spark, "a")).collect()
    ] == ["block"] * 3
    assert [
        row.verdict for row in classify_urls(pages, make_url_df(spark)).collect()
    ] == ["allow"] * 3
    assert (
        classify_urls(
            make_df(spark, [], PAGE_SCHEMA), make_url_df(spark, "a")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(pages, make_url_df(spark), {"net": "block"})
