"""URL verdicts against a comparison with every rule, and against SQL on made-up pages."""

import random

import duckdb
import pytest

from finlens.llm import url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block"),
         ("a.net", "/", "block"), ("a.net", "/", "allow"), ("b.org", "", "block"), ("org", "/en/de/", "allow"), ("", "/x/", "block"),
         ("example.com", "/en/very/deep/page.html", "allow"), (None, "/", "block"), ("org", None, "block")]


@pytest.fixture(scope="module")
def urls():
    """Made-up URLs, with odd ones first."""
    draw = random.Random(4)
    odd = [None, "", "no scheme.com/en/", "://", "http://", "http:///x/y", "http://COM/", "http://com", "https://example.com./en/", "ftp://u:p@www.Example.com:80/en/",
           "http://b.org", "http://b.org?q=/en/", "http://xb.org/", "http://x.com#a://b.net/en/", "http://É.example.com/en/\nline", "http://a..net//e",
           "http://example.com/en/very/deep/page.html?x", "http://" + "a." * 3000 + "net/" + "en/" * 3000]
    hosts, paths = ["com", "example.com", "www.example.com", "m.www.example.com", "a.net", "net", "b.org", "c.b.org"], ["", "/", "/en", "/en/", "/en/de/1", "/english", "/x/", "/es/4"]
    return odd + [f"http://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?a=/', '#top'])}" for _ in range(400)]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = "".join(c.lower() if c < "\x80" else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if h is not None and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_equal_a_comparison_with_every_rule(spark, urls):
    pages = spark.createDataFrame([(k % 300, u, "old") for k, u in enumerate(urls)], "page_id long, url string, verdict string").repartition(3)
    rules = url_rules.rule_table(spark, RULES)
    rows = url_rules.judge_urls(pages, rules).collect()
    assert sorted((r.page_id, r.url or "", r.host, r.path, r.rule or "", r.verdict) for r in rows) == sorted(
        (k % 300, u or "", h, p, rule or "", v) for k, u in enumerate(urls) for h, p, rule, v in [expected(u)])
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_job_equals_its_sql(spark, urls, scratch):
    pages = spark.createDataFrame([(k % 300, u, "<p>") for k, u in enumerate(urls)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    duckdb.sql(f"CREATE OR REPLACE VIEW pages AS SELECT * FROM '{scratch}/pages.parquet/*.parquet'")
    rows = url_rules.url_verdicts_job(spark, scratch).select("page_id", "host", "path", "rule", "verdict").fillna("", ["rule"]).collect()
    assert sorted(tuple(r) for r in rows) == sorted((*r[:3], r[3] or "", r[4]) for r in duckdb.sql(url_rules.URL_VERDICTS_SQL).fetchall())
