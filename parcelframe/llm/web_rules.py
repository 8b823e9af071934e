"""Allow and block rules for addresses of web pages, on DataFrame operations alone.

A rule names a host, with all its subdomains, and the beginning of a path.  Under each
level of its host (``com``, ``com.example`` ...) an address is a point in the order of
paths and a rule an interval, and the intervals of one level nest.  A sorted sweep over
both carries the innermost open rule to every address: where a rule begins it becomes
the top of the stack, where it ends the rule around it is the top again.  Popular hosts
are swept in several parts, each with the rules of the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted

PARTS = 32  # into which the addresses of one host level are dealt

#: Host, path and verdict of the rules for crawled pages.
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def reversed_labels(host: Column) -> Column:
    """``www.example.com`` as com.example.www, so that a domain precedes its subdomains."""
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def turning_points(rules: DataFrame) -> DataFrame:
    """level, key, top: from ``key`` on, in the order of paths, ``top`` is the innermost rule.

    Of rules for the same host and path, block wins.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        reversed_labels(F.col("host")).alias("level"), "path",
        F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("top"))
    shorter = rules.where("path != ''").select(
        "level", "path", F.explode(F.sequence(F.lit(0), F.length("path") - 1)).alias("n"))
    around = shorter.select("level", "path", "n", F.expr("left(path, n)").alias("outer_path")).join(
        rules.select("level", F.col("path").alias("outer_path"), F.col("top").alias("outer")), ["level", "outer_path"])
    around = around.groupBy("level", "path").agg(F.max_by("outer", "n").alias("outer"))
    key = F.col("path").cast("binary")
    nothing = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    begin = rules.select("level", key.alias("key"), "top")
    end = rules.join(around, ["level", "path"], "left").select(
        "level", F.concat(key, F.unhex(F.lit("FF"))).alias("key"),  # no text holds this byte
        F.coalesce("outer", nothing).alias("top"))
    return begin.union(end)


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule, with its verdict, for each distinct (host, path) that has one."""
    points = turning_points(rules)
    labels = F.split(reversed_labels(F.col("host")), r"\.", -1)
    asked = addresses.select("host", "path").distinct()
    asked = asked.select("host", "path", labels.alias("labels")).select(
        "host", "path", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("labels")), lambda n: F.array_join(F.slice("labels", 1, n), "."))).alias("level"))
    asked = asked.join(points.select("level").distinct(), "level", "left_semi")
    asked = asked.select("level", F.pmod(F.xxhash64("host", "path"), F.lit(PARTS)).cast("int").alias("part"),
                         F.col("path").cast("binary").alias("key"), F.lit(1).alias("asks"), "host", "path")
    points = points.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).withColumn("asks", F.lit(0))
    sweep = Window.partitionBy("level", "part").orderBy("key", "asks").rowsBetween(Window.unboundedPreceding, 0)
    swept = asked.unionByName(points, allowMissingColumns=True).withColumn("top", F.last("top", True).over(sweep))
    return swept.where("asks = 1 and top.rule is not null").groupBy("host", "path").agg(
        F.max_by("top", F.struct(F.length("top.rule"), F.length("level"))).alias("top")).select("host", "path", "top.*")


def judge_addresses(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url",
                    otherwise: str = "allow") -> DataFrame:
    """``document`` (the columns ``keep``) and ``found`` for every row: host, path, rule, verdict.

    An address that no rule fits has no rule and the verdict ``otherwise``.  A null or
    malformed address has an empty host and path.  Repeated rows are judged alike.
    """
    host, path = host_and_path(quoted(url))
    rows = pages.select(F.struct(*[quoted(c) for c in keep]).alias("document"), host.alias("host"), path.alias("path"))
    return rows.join(match_rules(rows, rules), ["host", "path"], "left").select("document", F.struct(
        "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")).alias("found"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block the address of every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    found = judge_addresses(spark.read.parquet(f"{source_dir}/pages.parquet"), rules, ["page_id"])
    return found.select("document.page_id", "found.*")
