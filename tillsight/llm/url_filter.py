"""Judge web addresses by host and path rules, and by a weighted vocabulary over all of the address where no rule fits.

An Aho-Corasick automaton finds all vocabulary terms of an address in one pass. A term counts only
where no letter or digit touches it, so that ``bets`` isn't found in ``alphabets``. One strict term
rejects an address; soft terms reject it once enough distinct ones are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that name an unwanted kind of site by themselves.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "malware", "phishing", "porn", "spam", "viagra", "warez", "xxx")
#: Terms that are common on such sites, and elsewhere too.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "coupon", "crack", "dating", "deal", "farm", "free", "jackpot",
    "loan", "lottery", "nude", "pills", "poker", "promo", "replica", "sexy", "slots", "torrent", "track", "win",
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """allow or block: a host with all its subdomains, where the path starts with the rule's."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Host and path of the longest rule that fits, as one string, and its verdict; null without one."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in longest_first]
    name = F.coalesce(F.lit(None).cast("string"), *[F.when(x, r.host + r.path) for x, r in zip(fits, longest_first)])
    verdict = F.coalesce(F.lit(None).cast("string"), *[F.when(x, r.verdict) for x, r in zip(fits, longest_first)])
    return name, verdict


def vocabulary_verdict(strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2):
    """A column function from lower-case text to ``block`` or ``allow``."""
    weights = dict.fromkeys(soft, 1) | dict.fromkeys(strict, soft_limit)

    @F.pandas_udf("string")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def weigh(text: str) -> str:
            found = set()
            for last, term in automaton.iter(text):
                first = last - len(term)
                if not (first >= 0 and text[first].isalnum()) and not text[last + 1 : last + 2].isalnum():
                    found.add(term)
            return "block" if sum(weights[x] for x in found) >= soft_limit else "allow"

        for texts in parts:
            yield texts.map(weigh)

    return judge


def judge_urls(pages: DataFrame, rules: list[Rule], **vocabulary) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict (allow or block).

    pages: page_id, url; other columns are ignored. The longest fitting rule decides; elsewhere the
    vocabulary does, over the whole url in lower case. A null or empty url, or one
    without ``://``, has an empty host and path and fits no rule; a null or empty one is allowed.
    Repeated rows are judged one by one.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), F.lower(F.coalesce("url", F.lit(""))).alias("_url"))
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("_words", vocabulary_verdict(**vocabulary)(F.col("_url")))
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, F.col("_words")).alias("verdict"))
