"""Allow and block rules for URLs, matched by hashes of host suffixes and path prefixes.

A URL fits a rule if its host is the rule's or a subdomain of it, and its path
starts with the rule's.  Each URL is expanded into the expressions that a rule
could consist of; these meet the rules in an equi-join on the first bytes of
their digests, and full digests confirm a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: (host, path, verdict)
RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
#: Hexadecimal digits of a digest that the join compares first.
PREFIX = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The end of the host and the start of the path for each shape: a number of labels, and of slashes."""
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    known = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("slashes")) for n, m in shapes])
    fitting = F.filter(known, lambda s: (s["labels"] <= F.size(labels)) & (s["slashes"] < F.size(steps)))

    def expression(shape: Column) -> Column:
        suffix = F.slice(labels, F.size(labels) - shape["labels"] + 1, shape["labels"])
        return F.concat(F.array_join(suffix, "."), F.array_join(F.slice(steps, F.lit(1), shape["slashes"]), "/"), F.lit("/"))

    return F.transform(fitting, expression)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns host, path and verdict; a rule's path begins and
    ends with a slash, or the job fails.  Of the rules that fit, the longest
    one wins, and of equal rules a block.  URLs that no rule fits, null URLs
    and those without ``://`` get a null rule and the verdict ``default``.
    """
    whole = F.col("path").rlike("(?s)^/(.*/)?$")
    text = F.when(whole, F.concat("host", "path")).otherwise(F.raise_error(F.lit("a rule's path must begin and end with a slash")))
    known = rules.select(text.alias("_rule"), F.col("verdict").alias("_verdict"))
    known = known.withColumn("_digest", F.sha2("_rule", 256)).withColumn("_prefix", F.substring("_digest", 1, PREFIX))
    # Only expressions with as many labels and slashes as some rule has can fit.
    shape = [F.size(F.split("host", r"\.")).alias("labels"), (F.size(F.split("path", "/")) - 1).alias("slashes")]
    shapes = [tuple(r) for r in rules.dropna(subset=["host", "path"]).select(*shape).distinct().collect()]
    kept = pages.drop("host", "path", "rule", "verdict")
    rows = kept.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(*[F.col(f"`{c}`") for c in kept.columns], url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")).alias("_page"),
    )
    expressions = _expressions(F.col("_page.host"), F.col("_page.path"), shapes) if shapes else F.array().cast("array<string>")
    tried = rows.select("*", F.explode_outer(expressions).alias("_expression"))
    tried = tried.select("_row", "_page", F.sha2("_expression", 256).alias("_own"))
    met = tried.join(known, (F.substring("_own", 1, PREFIX) == F.col("_prefix")) & (F.col("_own") == F.col("_digest")), "left")
    found = F.when(F.col("_rule").isNotNull(), F.struct(F.length("_rule").alias("size"), (F.col("_verdict") == BLOCK).alias("block"), "_rule", "_verdict"))
    best = met.groupBy("_row").agg(F.first("_page").alias("_page"), F.max(found).alias("_best"))
    return best.select(
        "_page.*", F.col("_best._rule").alias("rule"), F.coalesce("_best._verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and the verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
