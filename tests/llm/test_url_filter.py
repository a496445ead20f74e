import pytest
from pyspark.sql.functions import col, lit

from paddock.llm import url_filter
from paddock.llm.url_filter import UrlRule, canonical_url, filter_urls
from paddock.session import create_small_df
from tests.plans import get_executed_plan


def create_urls_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def generate_urls_df(spark, step):
    return spark.range(0, 20_000, step).selectExpr(
        "id", "concat('http://site', id % 50, '.example/', id) AS url"
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@WWW.Example.org.:443//A//b/?z=1&utm_source=x&a=2#top": "example.org/A/b?a=2&z=1",
        "http://example.org:8080/?ref=x": "example.org:8080",
        "http://example.org?to=http://other.example": "example.org?to=http://other.example",
        "example.org/a": None,
        "file:///a": None,
        None: None,
    }
    assert (
        dict(
            create_urls_df(spark, expected)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [
        UrlRule("allow", "com"),
        UrlRule("block", "example.com", "/en/"),
        UrlRule("allow", "www.example.com", "/en/"),
    ]
    rules += [UrlRule("allow", "tie.org"), UrlRule("block", "tie.org")]
    long_path = "/x" * 50_000
    expected = {
        "http://A.Example.COM/en/1?q#f": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://x.www.example.com/en/": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://listed.com/a": ("listed.com", "/a", "com/", "allow"),
        "http://listed.com?/": ("listed.com", "", None, "allow"),
        "https://www.listed.org/a/#b": ("www.listed.org", "/a/", None, "block"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "a#b://É.com:1/\n": ("É.com:1", "/\n", None, "allow"),
        f"http://long.org{long_path}": ("long.org", long_path, None, "allow"),
        "listed.org/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = create_urls_df(
        spark,
        ["http://listed.com/a", "http://listed.org/a", "http://listed.org/a", None, ""],
    )
    result_df = filter_urls(create_urls_df(spark, [*expected] * 2), blocklist_df, rules)
    rows = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert (
        len(rows) == 2 * len(expected) and {row[0]: row[1:] for row in rows} == expected
    )


@pytest.mark.parametrize(
    "bits_per_url, broadcast, false_hits",
    [(16, True, range(100)), (2, False, range(5000, 15_000))],
)
def test_exact_join_removes_bloom_filter_false_positives(
    spark, monkeypatch, settings, bits_per_url, broadcast, false_hits
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BLOCKS", 1000 if broadcast else 0)
    result_df = filter_urls(
        generate_urls_df(spark, 1),
        generate_urls_df(spark, 4),
        bits_per_url=bits_per_url,
    )
    assert (
        "Broadcast" in get_executed_plan(result_df)
    ) == broadcast and "ShuffledHashJoin" in get_executed_plan(result_df)
    result_pdf = result_df.toPandas()
    assert (
        len(result_pdf) == 20_000
        and ((result_pdf.verdict == "block") == (result_pdf.id % 4 == 0)).all()
    )
    assert (result_pdf.possible_hit & ~result_pdf.listed).sum() in false_hits


def test_handles_empty_inputs_and_column_name_conflicts(spark):
    urls_df = create_urls_df(spark, ["http://a.example/"])
    conflicting_df = urls_df.withColumns(
        {name: lit("mine") for name in ("verdict", "block", "url_hash", "_work0_hash")}
    )
    row = filter_urls(conflicting_df, create_urls_df(spark, [])).first()
    assert (row.verdict, row.block, row.url_hash, row["_work0_hash"]) == (
        "allow",
        "mine",
        "mine",
        "mine",
    )
    assert filter_urls(create_urls_df(spark, []), conflicting_df).isEmpty()
