"""Text cleaning on generated strings, checked against a plain-Python statement of the rules."""

from __future__ import annotations

import random
import re

from tallyframe.functions import clean_text, collapse_whitespace, hashtags, keep_letters, strip_urls, text_length

WS = " \t\n\x0b\x0c\r"
# Pieces the generator draws from: made-up links, mentions, the six white-space characters,
# a no-break space, accents, full-width letters, emoji and punctuation.
PIECES = [
    "http://a.b/c", "https://x.y?z=1", "HTTP://UP.CASE", "http://", "https:/", "@user", "#tag_1", "#", "##x",
    "can't", "café", "ＡＢＣ", "\U0001F600", " ", "&amp;", "12", "word", "Word", " ", "\t", "\n", "\x0b", "\x0c", "\r",
]


def _py_strip(s):
    return re.sub(r"https?://[^ \t\n\x0b\x0c\r]+", "", s)


def _py_letters(s):
    return re.sub(r"[^A-Za-z \t\n\x0b\x0c\r]", "", s)


def _py_collapse(s):
    return re.sub(r"[ \t\n\x0b\x0c\r]+", " ", s)


def _samples(n=400, seed=3):
    rng = random.Random(seed)
    out = [None, "", "   ", "\U0001F600\U0001F600"]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 12))))
    return out


def test_cleaning_matches_the_rules(spark):
    texts = _samples()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i", strip_urls("t").alias("u"), keep_letters("t").alias("l"), collapse_whitespace("t").alias("w"),
        clean_text("t").alias("c"), text_length("t").alias("n"), hashtags("t").alias("h"),
    ).collect()
    for r in rows:
        t = texts[r.i]
        if t is None:
            assert (r.u, r.l, r.w, r.c, r.n) == (None, None, None, None, None)
            continue
        assert r.u == _py_strip(t)
        assert r.l == _py_letters(t)
        assert r.w == _py_collapse(t)
        assert r.c == _py_collapse(_py_letters(_py_strip(t)))
        assert r.n == len(t)
        assert r.h == [m.lower() for m in re.findall(r"#([A-Za-z0-9_]+)", t)]
        assert len(r.c) <= len(t)
