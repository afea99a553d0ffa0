"""URL filters: pattern rules found through their rarest literal token.

Testing thousands of regular expressions against every URL is slow. Each rule is instead
filed under one literal token that any URL it fits must contain, the one that is rarest among
the URLs. The tokens of a URL fetch the few rules that could fit, and only those are run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.operators.joins import sized_broadcast
from tallyframe.session import table

_TOKEN = re.compile(r"[A-Za-z0-9]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``text`` is a host and the start of a path, as in ``example.com/en/``; ``*`` fits any characters.

    A rule fits its host, every subdomain, and the paths that start with its path.
    """

    text: str
    verdict: str

    @property
    def pattern(self) -> str:
        body = ".*".join(re.escape(part) for part in self.text.split("*"))
        return r"(?s:(?:[^/]*\.)?" + body + ")"

    @property
    def tokens(self) -> set[str]:
        """Literal tokens that stand whole in every URL the rule fits."""
        whole = set()
        for found in _TOKEN.finditer(self.text):
            before, after = self.text[: found.start()][-1:], self.text[found.end() :][:1]
            if before != "*" and after not in ("", "*"):
                whole.add(found.group())
        return whole


# Sites that are decided by name; of the rules that fit, the longest decides.
SITE_RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)

# Kinds of unwanted sites; they decide where no site rule fits.
PATTERN_RULES = tuple(
    UrlRule(text, "block") for text in ("spam-*.", "*-spam.", "link-farm*.", "cheap-pills.", "casino.*", "free-casino*.", "*/wp-login.")
)


# Rules that are sent to every task at most, about 100 MB with their compiled patterns.
MAX_RULES = 100_000


def rules_from(rows: DataFrame) -> tuple[UrlRule, ...]:
    """The rules in a table's columns ``text`` and ``verdict`` (allow or block), each once.

    Rows with a null or an empty text are passed over. Another verdict, two verdicts for one
    text, and more than ``MAX_RULES`` rules are errors.
    """
    found = rows.where("text <> ''").select("text", "verdict").distinct().orderBy("text").limit(MAX_RULES + 1).collect()
    if len(found) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} URL rules")
    unclear = [r["text"] for r in found if r["verdict"] not in ("allow", "block")]
    unclear += [a["text"] for a, b in zip(found, found[1:]) if a["text"] == b["text"]]
    if unclear:
        raise ValueError(f"URL rules without a clear verdict: {unclear[:5]}")
    return tuple(UrlRule(r["text"], r["verdict"]) for r in found)


class RuleIndex:
    """Rules by one literal token each; rules without a whole token are tried on every URL."""

    def __init__(self, rules: Sequence[UrlRule], frequency: dict[str, int]) -> None:
        self.by_token: dict[str, list[tuple[UrlRule, re.Pattern]]] = defaultdict(list)
        self.always: list[tuple[UrlRule, re.Pattern]] = []
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t), default=None)
            (self.always if rarest is None else self.by_token[rarest]).append((rule, re.compile(rule.pattern)))

    def longest(self, address: str) -> UrlRule | None:
        """The longest rule that fits ``host + path``; the first in text order among equals."""
        found = list(self.always)
        for token in set(_TOKEN.findall(address)):
            found += self.by_token.get(token, ())
        fitting = [rule for rule, pattern in found if pattern.match(address)]
        return min(fitting, key=lambda rule: (-len(rule.text), rule.text), default=None)


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_frequency(addresses: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many addresses each of the given tokens stands."""
    if not tokens:
        return {}
    wanted = addresses.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    held = addresses.select(F.explode(F.array_distinct(F.regexp_extract_all("address", F.lit("([A-Za-z0-9]+)"), F.lit(1)))).alias("token"))
    return {r["token"]: r["n"] for r in held.join(sized_broadcast(wanted), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n")).collect()}


def filter_urls(
    pages: DataFrame, site_rules: Sequence[UrlRule] = SITE_RULES, pattern_rules: Sequence[UrlRule] = PATTERN_RULES
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to pages with a ``url``.

    ``rule`` is the longest site rule that fits and gives the verdict. Where none fits, the
    longest pattern rule does, named in ``pattern``; a URL that fits nothing, a null one and one
    without ``://`` are allowed. Rules are configuration and travel to every task. Other
    columns are kept, except those named like the new ones.
    """
    made = ("host", "path", "rule", "pattern", "verdict")
    named = pages.drop(*[c for c in made if c in pages.columns]).withColumns({"host": url_host("url"), "path": url_path("url")})
    tokens = set().union(*(rule.tokens for rule in (*site_rules, *pattern_rules)))
    frequency = token_frequency(named.select(F.concat("host", "path").alias("address")), tokens)
    names = named.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites, patterns = RuleIndex(site_rules, frequency), RuleIndex(pattern_rules, frequency)
        for batch in batches:
            rules, kinds, verdicts = [], [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                site = sites.longest(host + path)
                kind = None if site else patterns.longest(host + path)
                rules.append(site and site.text)
                kinds.append(kind and kind.text)
                verdicts.append((site or kind or UrlRule("", "allow")).verdict)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(v, pa.string()) for v in (rules, kinds, verdicts)]], names=[*names, "rule", "pattern", "verdict"]
            )

    schema = StructType([*named.schema.fields, *[StructField(name, StringType()) for name in ("rule", "pattern", "verdict")]])
    return named.mapInArrow(judge, schema)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    judged = filter_urls(table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")
