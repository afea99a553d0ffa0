"""URL rules from a table: thousands of them against trying every rule on every address."""

from __future__ import annotations

import random

import pytest

from tallyframe.llm import urlfilter


def _fits(rule: str, host: str, path: str) -> bool:
    """Whether a rule without ``*`` fits, by its definition and without patterns."""
    named, _, start = rule.partition("/")
    return (host == named or host.endswith("." + named)) and path.startswith("/" + start)


def test_thousands_of_rules_equal_trying_each(spark):
    draw = random.Random(5)
    names, parts = [f"site{k}" for k in range(400)], ["en", "shop", "news", "a-b"]

    def host() -> str:
        return ".".join([*draw.choice([[], ["www"], ["m", "old"]]), draw.choice(names), draw.choice(["com", "org"])])

    texts = sorted({f"{host()}/{draw.choice(['', *[p + '/' for p in parts], 'ne'])}" for _ in range(4000)})
    assert len(texts) > 2000
    table = spark.createDataFrame([(t, draw.choice(["allow", "block"])) for t in texts] + [(None, "allow"), ("", "block")], "text string, verdict string")
    rules = urlfilter.rules_from(table.union(table))
    assert [r.text for r in rules] == texts
    urls = [f"http://{host()}/{'/'.join(draw.choices(parts, k=draw.randrange(3)))}/x?q" for _ in range(300)] + [None, "", "site1.com/", "http://site1.com"]
    got = urlfilter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, ()).collect()
    assert len(got) == len(urls) and any(r["verdict"] == "block" for r in got)
    for row in got:
        fitting = [r for r in rules if _fits(r.text, row["host"], row["path"])]
        best = min(fitting, key=lambda r: (-len(r.text), r.text), default=None)
        assert (row["rule"], row["verdict"]) == ((best.text, best.verdict) if best else (None, "allow"))


@pytest.mark.parametrize("rows", [[("com/", "allow"), ("com/", "block")], [("com/", "maybe")], [("com/", None)]])
def test_unclear_rules_are_errors(spark, rows):
    with pytest.raises(ValueError, match="com/"):
        urlfilter.rules_from(spark.createDataFrame(rows, "text string, verdict string"))
