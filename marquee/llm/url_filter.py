"""Judge URLs by site rules, then by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these is enough to reject a URL.
STRICT_TERMS = (
    "camgirl", "camgirls", "casino", "casinos", "cialis", "hentai", "milf", "nsfw", "porn", "porno", "viagra", "warez", "xxx",
)
#: These count only together, by weight: words of unwanted sites that others use too, and harmless words that such sites add.
SOFT_TERMS = {
    2: ("adserver", "adult", "affiliate", "bet", "bets", "betting", "dating", "escort", "escorts", "gamble", "hardcore", "jackpot",
        "keygen", "lottery", "malware", "nude", "payday", "phishing", "pills", "poker", "popup", "replica", "sex", "slots", "spam"),
    1: ("ad", "ads", "banner", "bonus", "cheap", "click", "coupon", "crack", "deals", "diet", "discount", "farm", "free", "hot", "loan",
        "loans", "pharmacy", "pill", "prize", "singles", "track", "tracker", "tracking", "win", "winner"),
}
SOFT_LIMIT = 3


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


@cache
def _vocabulary() -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for weight, words in ((0, STRICT_TERMS), *SOFT_TERMS.items()):
        for word in words:
            terms.add_word(word, (word, weight))
    terms.make_automaton()
    return terms


def term_hits(url: str | None) -> tuple[int, int, int]:
    """Distinct strict and soft terms that stand alone in a URL, with no letter or digit on either side, and the weight of the soft ones."""
    url = (url or "").lower()
    strict, soft = set(), {}
    for end, (word, weight) in _vocabulary().iter(url):
        before, after = url[end - len(word):end - len(word) + 1] if end >= len(word) else "", url[end + 1:end + 2]
        if not before.isalnum() and not after.isalnum():
            if weight:
                soft[word] = weight
            else:
                strict.add(word)
    return len(strict), len(soft), sum(soft.values())


def _hits(urls: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([term_hits(url) for url in urls], columns=["strict", "soft", "weight"])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty if the URL is null or has no ``://``; A-Z in the host are lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, strict_terms, soft_terms`` for every row of ``pages(page_id, url)``.

    A rule fits its host and all subdomains if the path starts with the rule's.
    The longest fitting rule decides (the first listed of equal ones). Other URLs
    are blocked for one strict term, or for distinct soft ones that together weigh
    ``SOFT_LIMIT``, which no single one does. A null URL fits no rule, has no terms and
    is allowed. Repeated rows are each judged.
    """
    host, path = host_and_path(F.col("url"))
    hits = F.pandas_udf(_hits, "strict int, soft int, weight int")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), hits("url").alias("hits"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: -len(r.host + r.path))[::-1]:
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    unwanted = (F.col("hits.strict") > 0) | (F.col("hits.weight") >= SOFT_LIMIT)
    return rows.select("page_id", "host", "path", rule.alias("rule"),
                       F.coalesce(verdict, F.when(unwanted, "block").otherwise("allow")).alias("verdict"),
                       F.col("hits.strict").alias("strict_terms"), F.col("hits.soft").alias("soft_terms"))


def page_url_verdicts(spark, tables: str) -> DataFrame:
    """Which page URLs a crawl corpus may keep."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
