"""Allow and block verdicts for urls from host-and-path rules and pattern rules.

Every rule is a regular expression with literal tokens that any url it fits must
hold. Token frequencies over all urls tell which of a rule's tokens is rarest; the
rule is indexed by that one. A url's own tokens fetch its candidate rules, and only
those run their expressions, so the cost of a url doesn't grow with the rule list.

A host-and-path rule (``example.org/es/``) fits its host and all subdomains if the
url's path starts with the rule's; the longest that fits decides. Where none fits,
a pattern rule that fits blocks the url, and any other url is allowed.

Defined results: a null url or one without ``://`` has an empty host and path, fits
no rule and is blocked; repeated rows each get a verdict; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.tables import table_path

HOST_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Words of the host or path that mark unwanted sites: (tokens, expression). Every match
#: must hold all tokens whole, so each way to write an expression has a rule of its own.
PATTERN_RULES = [
    (("casino",), r"\bcasino\b"),
    (("free", "bets"), r"\bfree-bets\b"),
    (("sports", "betting"), r"\bsports-betting\b"),
    (("sportsbetting",), r"\bsportsbetting\b"),
    (("cheap", "pills"), r"\bcheap-pills\b"),
    (("buy", "viagra"), r"\bbuy-viagra\b"),
    (("buyviagra",), r"\bbuyviagra\b"),
    (("adult",), r"(?:^|\.)adult\b"),
    (("porn",), r"\bporn\b"),
    (("xxx",), r"\bxxx\b"),
    (("spam", "farm"), r"\bspam-farm\b"),
    (("ads",), r"\bads-track"),
    (("link", "farm"), r"\blink-farm\b"),
    (("payday", "loan"), r"\bpayday-loan\b"),
    (("payday", "loans"), r"\bpayday-loans\b"),
]


@dataclass(frozen=True)
class Rule:
    """``name`` is the host-and-path text, or null for a pattern rule."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def host_rule(name: str, verdict: str) -> Rule:
    host, slash, path = name.partition("/")
    # A token cut off by the end of the rule may go on in the url, so it is no literal.
    whole = re.sub(r"[0-9a-z]+$", "", (slash + path).lower())
    return Rule(name, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}",
                tuple(_tokens(f"{host} {whole}")))


def all_rules(host_rules: dict[str, str] | None = None, pattern_rules: list | None = None) -> list[Rule]:
    patterns = PATTERN_RULES if pattern_rules is None else pattern_rules
    return [host_rule(*r) for r in (host_rules or HOST_RULES).items()] + [
        Rule(None, "block", ".*" + p, t) for t, p in patterns]


def _tokens(text: str) -> list[str]:
    return re.findall("[0-9a-z]+", text)


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """(row, host, path) of each page; only A to Z are lower-cased in the host."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    parts = pages.select(F.struct("*").alias("row"), rest.alias("rest"))
    host = F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return parts.select("row", host.alias("host"),
                        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))


def rule_index(parts: DataFrame, rules: list[Rule]) -> dict[str, list[Rule]]:
    """Rules by their rarest token. Only the rules' tokens are counted, so what comes
    to the driver is as small as the rule list whatever the number of urls."""
    wanted = sorted({t for r in rules for t in r.tokens})
    found = F.array_distinct(F.split(F.lower(F.concat_ws("/", "host", "path")), "[^0-9a-z]+"))
    counts = {r["token"]: r["n"] for r in parts.select(F.explode(found).alias("token"))
              .where(F.col("token").isin(wanted)).groupBy("token").agg(F.count("*").alias("n")).collect()}
    index: dict[str, list[Rule]] = {}
    for r in rules:
        index.setdefault(min(r.tokens, key=lambda t: (counts.get(t, 0), t)), []).append(r)
    return index


def judge_urls(pages: DataFrame, url: str = "url", rules: list[Rule] | None = None) -> DataFrame:
    """(row, host, path, rule, verdict) of each page."""
    parts = with_parts(pages, url)
    index = rule_index(parts, rules or all_rules())

    @F.pandas_udf("struct<rule string, verdict string>")
    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        compiled = {t: [(r, re.compile(r.pattern, re.DOTALL)) for r in rs] for t, rs in index.items()}

        def verdict(host: str, path: str) -> tuple[str | None, str]:
            if not host:
                return None, "block"
            place = host + path
            fits = [r for t in set(_tokens(place.lower())) for r, p in compiled.get(t, ()) if p.match(place)]
            best = max((r for r in fits if r.name), key=lambda r: len(r.name), default=None)
            return (best.name, best.verdict) if best else (None, "block" if fits else "allow")

        for hosts, paths in batches:
            yield pd.DataFrame([verdict(h, p) for h, p in zip(hosts, paths)], columns=["rule", "verdict"])

    return parts.withColumn("found", decide("host", "path")).select(
        "row", "host", "path", "found.rule", "found.verdict")


def run_url_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(spark.read.parquet(table_path(base_dir, "pages"))).select(
        F.col("row.page_id").alias("page_id"), "host", "path", "rule", "verdict")
