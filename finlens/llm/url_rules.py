"""Judge URLs by rules on hosts and paths.

A rule names a host, with all its subdomains, and the beginning of a path.  Each
URL is expanded into every host suffix with every folder above its path, the only
rules that can fit it.  Expressions and rules meet on the first bytes of their
digests, so that long rule lists stay small in a shuffle or a broadcast; the full
digest and the rest of the path confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.sources.tables import Tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that rules and expressions are joined on.
SHORT = 8
#: host, path and verdict of the rules that the job applies.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

#: The same by comparing every URL with every rule.
URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
cut AS (SELECT page_id, url, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (SELECT page_id, row_number() OVER () AS place,
    translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM cut)
SELECT p.page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
    coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.place, p.page_id, p.host, p.path
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _folders(path: Column) -> Column:
    return F.size(F.split(path, "/", -1)) - 1


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rows of ``pages`` with host, path, rule and verdict.

    ``rules`` has host (lower case), path and verdict (``allow`` or ``block``).  The
    longest rule that fits wins, then the one with the longer host, then ``block``;
    a URL that none fits gets the default and a NULL rule.  Rules with a NULL part
    fit nothing.  Columns of these four names in ``pages`` are replaced; repeated
    rows are all judged.
    """
    rules = rules.select(F.col("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict")).dropna()
    # No expression beyond the deepest rule can match, so long URLs stay cheap.
    deepest = rules.agg(F.max(_labels(F.col("r_host"))), F.max(_folders(F.col("r_path")))).first()
    labels, folders = (n or 0 for n in deepest)
    folder = F.regexp_extract("r_path", "(?s)^.*/", 0)
    listed = rules.withColumn("digest", F.sha2(F.concat("r_host", folder), 256)).withColumn("short", F.substring("digest", 1, SHORT))

    host, path = host_and_path(F.col("url"))
    split = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    names, parts = F.split("host", r"\.", -1), F.split("path", "/", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(labels, 1)))),
                           lambda k: F.array_join(F.slice(names, -k, k), "."))
    prefixes = F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(folders))),
                           lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.when(k > 0, "/").otherwise("")))
    pairs = F.flatten(F.transform(suffixes, lambda s: F.transform("prefixes", lambda p: F.concat(s, p))))
    expressions = (split.select("host", "path").distinct().withColumn("prefixes", prefixes)
                   .select("host", "path", F.explode(pairs).alias("expression"))
                   .select("host", "path", F.sha2("expression", 256).alias("digest")))
    matched = (expressions.withColumn("short", F.substring("digest", 1, SHORT)).join(listed, ["short"])
               .filter((expressions.digest == listed.digest) & F.startswith("path", F.col("r_path"))))
    rule = F.concat("r_host", "r_path")
    chosen = matched.groupBy("host", "path").agg(F.max(F.struct(
        F.length(rule).alias("length"), F.length("r_host").alias("host_length"), (F.col("r_verdict") == "block").alias("blocks"),
        rule.alias("rule"), F.col("r_verdict").alias("verdict"))).alias("best"))
    return (split.join(chosen, ["host", "path"], "left")
            .select(*(c for c in split.columns), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def url_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return judge_urls(Tables(spark, sf_dir).pages.select("page_id", "url"), rule_table(spark)).drop("url")
