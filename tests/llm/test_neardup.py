"""Near duplicates among texts of very different length, against full comparison; words are made up."""

from __future__ import annotations

import numpy as np

from tallyframe.llm import neardup


def test_long_texts_that_share_passages_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    base = ["".join(draw.choice(list("abcdefgh"), 6)) for _ in range(6000)]
    texts = []
    for size in (700, 1200, 1500, 2600, 6000):  # on several levels of thinning
        texts.append(base[:size])
        for changed in (10, 40, 120):
            words = base[:size]
            for at in draw.choice(size, size * changed // 4000, replace=False):
                words[at] = "changed"
            texts.append(words)
    sets = [{tuple(t[k : k + 4]) for k in range(len(t) - 3)} for t in texts]
    lead = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(len(sets)):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lead[a] = lead[b] = min(lead[a], lead[b])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in neardup.near_duplicates(docs, words=4).collect()}
    assert found == {k: (lead[k], len(s)) for k, s in enumerate(sets)}
    assert len(set(lead)) > 2
