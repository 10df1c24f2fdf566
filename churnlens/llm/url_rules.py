"""URL allow and block rules, fetched by their rarest token."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

TOKEN = r"[A-Za-z0-9]+"
RULES = "rule string, pattern string, verdict string, length int, token string"


class Rule(NamedTuple):
    """``pattern`` runs on host and path, as in ``shop.example.com/en/1``; a longer ``rule`` wins.

    ``literals`` are words that every match holds as whole tokens, in lower case.
    """

    rule: str
    pattern: str
    verdict: str
    literals: tuple[str, ...]


def host_rule(rule: str, verdict: str) -> Rule:
    """A rule such as ``example.net/en/``: the host with its subdomains, and paths that start so."""
    host, slash, path = rule.partition("/")
    # The last path token may go on in the URL, unless the rule ends it.
    closed = re.findall(r"[A-Za-z0-9]+(?![A-Za-z0-9]|$)", slash + path)
    literals = re.findall(TOKEN, host) + closed
    return Rule(rule, rf"^(?:[^/]*\.)?{re.escape(host)}(?=/|$){re.escape(slash + path)}", verdict,
                tuple(x.lower() for x in literals))


# Words that name hosts of spam, gambling, adult content, pill sellers and advertising.
JUNK_HOST_WORDS = ("ads", "adserver", "adult", "bets", "betting", "casino", "pills", "poker", "porn",
                   "spam", "tracker", "viagra", "xxx")

DEFAULT_RULES = tuple(Rule(word, rf"^[^/]*\b{word}\b", "block", (word,)) for word in JUNK_HOST_WORDS)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    import string
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, host_rules: dict[str, str],
               other_rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest host rule that fits decides, then the longest other rule; ``rule`` is null and
    the verdict ``allow`` where none fits. Each rule is filed under the literal token that
    fewest URLs hold; a URL's tokens fetch the rules filed under them, and only those patterns
    run. URLs that repeat are judged once. Null URLs, and those without ``://``, have an empty
    host and path and are allowed. Repeated rows are kept; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    tokens = (split.where("host != ''").select("host", "path").distinct()
              .select("host", "path", F.explode(F.array_distinct(F.regexp_extract_all(
                  F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))).alias("token")))
    rules = _filed(pages.sparkSession, tokens, [
        *((host_rule(r, v), 1) for r, v in host_rules.items()), *((r, 0) for r in other_rules)])
    best = (tokens.join(rules, "token").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
            .groupBy("host", "path").agg(F.max_by(
                F.struct("rule", "verdict"), F.struct("priority", F.length("rule"), "rule")).alias("best")))
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def _filed(spark: SparkSession, tokens: DataFrame, rules: list[tuple[Rule, int]]) -> DataFrame:
    """The rules with the token that fewest URLs hold (``token``)."""
    table = spark.createDataFrame(
        [(*rule[:3], list(rule.literals), priority) for rule, priority in rules],
        "rule string, pattern string, verdict string, literals array<string>, priority int")
    literals = table.select("*", F.explode("literals").alias("token"))
    counts = tokens.join(literals.select("token").distinct(), "token").groupBy("token").count()
    return (literals.join(counts, "token", "left")
            .groupBy("rule", "pattern", "verdict", "priority")
            .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
