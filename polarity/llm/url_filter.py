"""URL filtering with pattern rules found through their rarest literal token.

A rule is a pattern over host and path.  Each rule is filed under the one of its literal
tokens that the URLs at hand hold least often.  The tokens of a URL fetch the rules filed
under them, and only those run their regular expression.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_GAP = "[^0-9A-Za-z]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEX_TYPE = "array<array<struct<token string, regex string, rank int, text string, verdict string>>>"
#: The index travels with every task, so its number of rules is bounded.
MOST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """``text`` is a host and the start of a path, as in ``example.org/es/``.

    It fits the host and its subdomains.  ``*`` stands for any characters; a text that
    starts with it fits any host.  ``^word^`` fits hosts that hold the whole word.  Rules
    that ``decides`` come before the others, then the longest text wins, then the first in
    the alphabet.
    """

    text: str
    verdict: str
    decides: bool = True

    @property
    def regex(self) -> str:
        if self.text.startswith("^"):
            word = self.text.strip("^")
            return rf"^(?:[^/]*[^0-9A-Za-z/])?\Q{word}\E(?![0-9A-Za-z])"
        quoted = ".*".join(rf"\Q{part}\E" if part else "" for part in self.text.split("*"))
        return f"(?s)^{quoted}" if self.text.startswith("*") else rf"(?s)^(?:[^/]*\.)?{quoted}"

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that are whole tokens of every URL the rule fits."""
        return re.findall(r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?=[^0-9A-Za-z*])", self.text)


#: Unwanted pages on any host: pages without an article, and spam sites.  These apply where no
#: host rule does.
PAGE_PATTERNS = tuple(UrlRule(f"*/{name}/", "block", decides=False) for name in (
    "account", "ads", "calendar", "cart", "checkout", "login", "register", "search", "signin",
    "signup", "wp-admin")) + tuple(UrlRule(f"^{word}^", "block", decides=False) for word in (
    # Host words of advertising, gambling, adult, drug and spam sites.
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "malware",
    "phishing", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for URLs without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, TOKEN_GAP))


def _index(addresses: DataFrame, rules: tuple[UrlRule, ...]) -> tuple[str, int]:
    """Rules by the hash of their rarest token, as JSON, and the number of slots."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} fit the index")
    wanted = sorted({token for rule in rules for token in rule.tokens})
    counts = dict(addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
                  .where(F.col("token").isin(wanted)).groupBy("token").count().collect())
    slots: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    # Sorting is stable: among texts of one length the first in the alphabet ranks highest.
    ranked = sorted(sorted(rules, key=lambda r: r.text, reverse=True), key=lambda r: len(r.text))
    for rank, rule in enumerate(ranked):
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        slots[zlib.crc32(token.encode()) % len(slots)].append(
            {"token": token, "regex": rule.regex, "rank": rank if rule.decides else rank - len(rules),
             "text": rule.text, "verdict": rule.verdict})
    return json.dumps(slots), len(slots)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...],
               patterns: tuple[UrlRule, ...] = PAGE_PATTERNS) -> DataFrame:
    """One row per page with ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    Reads ``page_id`` and ``url``.  ``rule`` is the winning rule of ``rules``; where none
    fits it is null, and ``pattern`` names the one of ``patterns`` that decided, if any.
    URLs that nothing fits, null ones among them, are allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"),
                         F.concat(host, path).alias("address"))
    slots, n_slots = _index(parts.select("address"), (*rules, *patterns))
    index = F.from_json(F.lit(slots), INDEX_TYPE)

    def filed(token: Column) -> Column:
        slot = F.get(index, F.pmod(F.crc32(token.cast("binary")), F.lit(n_slots)).cast("int"))
        return F.filter(slot, lambda rule: rule["token"] == token)

    # The empty token files the rules that have no literal token of their own.
    fetched = F.flatten(F.transform(F.array_union(_tokens(F.col("address")), F.array(F.lit(""))),
                                    filed))
    fitting = F.filter(fetched, lambda rule: F.rlike(F.col("address"), rule["regex"]))
    best = F.array_max(F.transform(fitting, lambda rule: F.struct(rule["rank"], rule["text"],
                                                                  rule["verdict"])))
    return (parts.withColumn("best", best)
            .select("page_id", "host", "path",
                    F.expr("IF(best.rank >= 0, best.text, null)").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
                    F.expr("IF(best.rank < 0, best.text, null)").alias("pattern")))
