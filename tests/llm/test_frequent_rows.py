"""One row or text that fills much of a table; texts are made up."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np

from tallyframe.llm import sharding, toxicity


def test_repeated_rows_spread_over_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "COPY_RUN", 100)
    rows = [(7, "é" * 500)] * 901 + [(None, None)] * 5 + [(k, f"text {k}") for k in range(100, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    placed = sharding.shard_documents(docs, str(tmp_path / "map"), shards=4).collect()
    wanted = Counter((name, len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for name, text in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in placed) == wanted
    loads = Counter()
    for row in placed:
        loads[row["shard"]] += row["size"]
    assert len(loads) == 4 and max(loads.values()) - min(loads.values()) <= 5 * 1016
    for shard in loads:
        places = sorted(r["position"] for r in placed if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_a_rebalanced_map_is_a_new_version(spark, tmp_path):
    folder, sizes = str(tmp_path / "map"), {slot: 100 for slot in range(60)}
    before = sharding.assign_slots(sizes, 3)
    sharding.save_slot_map(spark, folder, 0, before)
    after = sharding.edit_slot_map(spark, folder, 0, sizes, 4)
    stored = [{r["slot"]: r["shard"] for r in sharding.load_slot_map(spark, folder, version).collect()} for version in (0, 1)]
    assert stored == [before, after]
    assert Counter(after.values()) == {0: 15, 1: 15, 2: 15, 3: 15}
    assert all(after[slot] in (before[slot], 3) for slot in sizes)


def test_copies_of_a_labelled_text_are_learned_once(spark):
    draw = np.random.default_rng(6)
    texts = [(" ".join(draw.choice(["calm", "kind", "fair", "warm", *(["vile"] * (k % 2))], 30)), k % 2) for k in range(80)]
    schema = "text string, toxic int"
    once, often = (toxicity.fit_toxicity(spark.createDataFrame(rows, schema)) for rows in (texts, texts + texts[1:2] * 3000))
    assert len(once.features) and once.features.tolist() == often.features.tolist()
    assert np.allclose(once.weights, often.weights) and np.isclose(once.bias, often.bias)
