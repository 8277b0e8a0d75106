"""URL filtering by curated host rules and by association rules mined from labelled URLs.

Curated rules decide the URLs they fit.  For the others, FP-growth over the
host labels and path segments of the labelled URLs, or a search that copes with
long ones, finds token combinations that go with blocked pages; combinations below the confidence or support limit
are pruned.  Each mined rule is filed under its rarest token, so a URL is
compared only with the rules filed under one of its own tokens.

A NULL URL or one without ``://`` has an empty host and path, fits no rule and
is allowed.  With nothing labelled, nothing is mined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.session import fresh_dir, read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLOCKED = "=blocked"
#: Tokens of one URL up to which all their combinations are listed.
MOST_TOKENS = 10


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


HOST_RULES = (
    HostRule("allow", "com", "/"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[HostRule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else NULL."""
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r)))
        for r in sorted(rules, key=lambda r: -len(str(r)))], F.lit(None).cast("string"))


def _tokens(host: Column, path: Column) -> Column:
    """Host labels as ``.label`` and path segments as ``/segment``."""
    return F.array_distinct(F.concat(
        F.transform(F.array_remove(F.split(host, r"\."), ""), lambda t: F.concat(F.lit("."), t)),
        F.transform(F.array_remove(F.split(path, "/"), ""), lambda t: F.concat(F.lit("/"), t))))


def telling_combinations(baskets: DataFrame, least: int, min_confidence: float) -> DataFrame:
    """``antecedent`` and ``confidence`` of the combinations that tell more than their parts.

    A combination that fits the same URLs as a part of it, or that has a part
    which only blocked URLs have, decides nothing that the part does not, and
    neither does any longer one.  So the nested paths of long URLs, where a
    segment implies those before it, have few combinations.  They are grown
    token by token, from pairs that differ in the last one; URLs with the same
    tokens count as one.
    """
    alike = (baskets.groupBy(F.array_sort("tokens").alias("tokens")).agg(F.count("*").alias("n"), F.count_if("blocked").alias("hits"))
             .withColumn("basket", F.monotonically_increasing_id()).checkpoint())
    held = alike.select("basket", F.array().cast("array<string>").alias("head"), F.explode("tokens").alias("last"), "n", "hits")
    items, rules, parts = F.concat("head", F.array("last")), [], None
    while True:
        sets = held.groupBy("head", "last").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).filter(F.col("hits") >= least)
        if parts is not None:
            sets = (sets.select("*", F.explode(F.transform(items, lambda t: F.array_remove(items, t))).alias("part"))
                    .join(parts, "part").filter("part_n > n").groupBy("head", "last", "n", "hits").count()
                    .filter(F.col("count") == F.size("head") + 1).drop("count"))
        sets = sets.checkpoint()
        rules.append(sets.select(items.alias("antecedent"), (F.col("hits") / F.col("n")).alias("confidence")))
        growing = sets.filter("hits < n")
        if growing.isEmpty():
            return reduce(DataFrame.unionByName, rules).filter(F.col("confidence") >= min_confidence)
        parts = growing.select(items.alias("part"), F.col("n").alias("part_n"))
        held = held.join(growing.select("head", "last"), ["head", "last"]).checkpoint()
        other = held.select("basket", "head", F.col("last").alias("next"))
        held = (held.join(other, ["basket", "head"]).filter("last < next")
                .select("basket", items.alias("head"), F.col("next").alias("last"), "n", "hits"))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.8,
               most_tokens: int = MOST_TOKENS) -> DataFrame:
    """Token combinations (``antecedent``) that go with blocked URLs, from ``tokens`` and ``blocked`` columns.

    A token that too few blocked URLs have is in no rule and is left out.
    FP-growth lists all combinations of the others, whose number doubles with
    each token of a URL.  Where a URL has more than ``most_tokens``, only those
    are listed that tell more than their parts; they judge every URL alike.
    """
    numbered = labelled.select(F.monotonically_increasing_id().alias("url"), "blocked", F.array_distinct("tokens").alias("tokens"))
    urls = numbered.select("url", "blocked", F.explode("tokens").alias("token"))
    least = max(1, math.ceil(min_support * labelled.count()))
    telling = (urls.groupBy("token").agg(F.count("*").alias("n"), F.count_if("blocked").alias("hits"))
               .filter(F.col("hits") >= least).checkpoint())
    # Each is in a share of ``min_support`` of the URLs at least, so they number at most the mean tokens of a URL by that share.
    baskets = (urls.join(F.broadcast(telling.select("token")), "token").groupBy("url", "blocked")
               .agg(F.collect_list("token").alias("tokens")).checkpoint())
    n, longest = baskets.agg(F.count("*"), F.max(F.size("tokens"))).first()
    if (longest or 0) > most_tokens:
        found = telling_combinations(baskets, least, min_confidence)
    else:
        items = F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(_BLOCKED)))).otherwise(F.col("tokens"))
        # Support counts URLs of the whole table, also those without any such token.
        model = FPGrowth(minSupport=min(1.0, least / max(1, n)), minConfidence=min_confidence).fit(baskets.select(items.alias("items")))
        found = model.associationRules.filter(F.array_contains("consequent", _BLOCKED))
    # File each rule under its rarest token.
    return (found.select("antecedent", "confidence", F.explode("antecedent").alias("token")).join(telling, "token")
            .groupBy("antecedent").agg(F.min_by("token", F.struct("n", "token")).alias("token"),
                                       F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, rules: tuple[HostRule, ...] = HOST_RULES) -> DataFrame:
    """``page_id``, host, path, the curated rule that fits, the verdict and the confidence of a mined block."""
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    judged = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
              .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules, str))
              .withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict)))
    tokens = _tokens(F.col("host"), F.col("path")).alias("tokens")
    folder = fresh_dir(spark, "url-rules")
    # URLs without a rule count as not blocked, so that a combination has to stand out against them too.
    (mine_rules(judged.select(tokens, F.coalesce(F.col("ruled") == "block", F.lit(False)).alias("blocked")))
     .groupBy("token").agg(F.collect_list(F.struct("antecedent", "confidence")).alias("filed"))
     .write.mode("overwrite").parquet(folder))
    index = spark.read.parquet(folder)
    open_urls = judged.filter("rule IS NULL AND host <> ''").select("host", "path").distinct().select("host", "path", tokens)
    fitting = F.filter("filed", lambda r: F.size(F.array_except(r["antecedent"], F.col("tokens"))) == 0)
    mined = (open_urls.select("*", F.explode("tokens").alias("token")).join(index, "token")
             .select("host", "path", F.array_max(F.transform(fitting, lambda r: r["confidence"])).alias("confidence"))
             .groupBy("host", "path").agg(F.max("confidence").alias("confidence")))
    return judged.join(mined, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("confidence")).alias("confidence"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page URL, by curated rules first and mined token combinations otherwise."""
    return judge_urls(read_table(spark, data_dir, "pages"))
