"""URL filtering by host rules and by pattern rules behind a token index.

Host rules decide first. The rest of the URLs are held against regular
expressions, but only against those whose index token occurs in the URL:
each pattern rule is filed under the rarest of its literal tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PatternRule:
    """Blocks URLs that ``pattern`` matches. Every match holds each of ``tokens`` as a whole token."""

    pattern: str
    tokens: tuple[str, ...]


HOST_RULES = [
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
]

# Hosts of spam and adult pages, and pages that hold no text of their own:
# logins, searches, carts, printouts, feeds and downloads.
PATTERN_RULES = [
    PatternRule(r"://[^/?#]*\bcasino\b", ("casino",)),
    PatternRule(r"://[^/?#]*\bpoker\b", ("poker",)),
    PatternRule(r"://[^/?#]*\bcheap-(?:pills|meds|loans)\b", ("cheap",)),
    PatternRule(r"://[^/?#]*\bpills\b", ("pills",)),
    PatternRule(r"://[^/?#]*\bviagra\b", ("viagra",)),
    PatternRule(r"://[^/?#]*\bporn\b", ("porn",)),
    PatternRule(r"://[^/?#]*\bxxx\b", ("xxx",)),
    PatternRule(r"/wp-login\.php\b", ("wp", "login", "php")),
    PatternRule(r"/search/?\?[^#]*\bq=", ("search", "q")),
    PatternRule(r"/cart/(?:add|checkout)\b", ("cart",)),
    PatternRule(r"[?&]print=(?:1|true|yes)\b", ("print",)),
    PatternRule(r"[?&]format=(?:rss|atom|xml|json)\b", ("format",)),
    PatternRule(r"[?&]replytocom=[0-9]+", ("replytocom",)),
    PatternRule(r"\.exe(?:$|[?#])", ("exe",)),
    PatternRule(r"\.zip(?:$|[?#])", ("zip",)),
]


def index_rules(urls: DataFrame, rules: list[PatternRule]) -> dict[str, list[re.Pattern]]:
    """Compiled rules by the token that the fewest ``url`` values of the whole table contain.

    The table only gives counts of the rules' own tokens. Ties go to the first token.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))
    counts = dict(urls.select(F.explode(F.array_intersect(tokens, F.array(*map(F.lit, wanted)))).alias("token"))
                  .groupBy("token").count().collect()) if wanted else {}
    index: dict[str, list[re.Pattern]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda t: counts.get(t, 0))
        index.setdefault(rarest, []).append(re.compile(rule.pattern))
    return index


def blocked_by_pattern(url: str | None, index: dict[str, list[re.Pattern]]) -> bool:
    """True if any candidate rule, fetched by the URL's tokens, matches."""
    lowered = (url or "").lower()
    return any(p.search(lowered) for t in set(TOKEN.findall(lowered)) if t in index for p in index[t])


def judge_urls(pages: DataFrame, host_rules: list[HostRule] | None = None,
               pattern_rules: list[PatternRule] | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row per row of ``pages``.

    The longest host rule that fits decides, between equally long ones the
    one with the longer host. Without one, a matching pattern blocks and
    everything else is allowed. A URL that is NULL or has no ``://`` has an
    empty host and path, so no host rule fits.
    """
    host_rules = HOST_RULES if host_rules is None else host_rules
    index = index_rules(pages, PATTERN_RULES if pattern_rules is None else pattern_rules)

    @F.pandas_udf("boolean")
    def pattern_blocks(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in urls:
            yield pd.Series([blocked_by_pattern(u, index) for u in batch], dtype=bool)

    parts = pages.select(
        "page_id", "url",
        F.coalesce(F.translate(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER),
                   F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(host_rules, key=lambda r: (len(r.name), len(r.host))):
        fits = (((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return parts.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(pattern_blocks("url"), "block").otherwise("allow")).alias("verdict"))
