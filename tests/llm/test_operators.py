"""Corpus operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import languages, mixing, neardup, neighbours, packing, quality, sharding, substrings, toxicity, urlfilter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, count: int, names: str = "abcdefgh") -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list(names), 4)) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, blank and very long ones, copies, near copies and a shared passage."""
    passage = _words(99, 60)
    texts = [_words(k, 30 + 5 * k) for k in range(30)]
    texts += [texts[3], texts[4] + " end", f"{_words(50, 20)} {passage} {_words(51, 20)}", f"é {passage}\n{_words(52, 9)}"]
    texts += [None, "", " \n\t", "one", "É über 12 don't <|x|> 日本", "x" * 5000, "same line\nsame line\n" * 20, _words(60, 9000)]
    rows = [(k, text, ("xx", "yy", None)[k % 3], ("a", "b", None)[k % 3], None) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _texts(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def _repeats(texts: dict[int, str], width: int) -> dict[int, tuple[int, bytes]]:
    seen, out = set(), {}
    for name in sorted(texts):
        data = texts[name].encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - width + 1):
            part = data[k : k + width]
            if part in seen:
                gone[k : k + width] = True
            seen.add(part)
        out[name] = (int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_removed_repeats_equal_brute_force(spark, docs, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = substrings.remove_repeats(docs, whole_characters=False).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wanted = _repeats(_texts(docs), substrings.WINDOW)
    assert len(got) == docs.count()
    for row in got:
        assert (sum(s["length"] for s in row["spans"]), bytes(row["kept"])) == wanted[row["doc_id"]], row["doc_id"]


@pytest.mark.parametrize("parts", [1, 2])
@pytest.mark.parametrize("name", [5, None])
def test_rows_that_repeat_a_document_keep_its_text(spark, name, parts):
    passage = _words(1, 30)
    first, second = f"{_words(2, 30)} {passage} {_words(3, 30)}", f"{_words(4, 30)} {passage} {_words(5, 30)}"
    rows = spark.sparkContext.parallelize([(name, first), (9, second)] * 2, parts)
    got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=False).collect()
    wanted = _repeats({0: first, 9: second}, substrings.WINDOW)
    assert len(got) == 4
    for row in got:
        assert (sum(s["length"] for s in row["spans"]), bytes(row["kept"])) == wanted[9 if row["doc_id"] == 9 else 0]


def test_runs_of_a_frequent_anchor_spread_over_many_groups(spark, monkeypatch):
    line = _words(1, 23)
    texts = {k: f"{_words(100 + k, 30)} {line} {_words(500 + k, 30)}" for k in range(200)}
    induce = substrings._induce

    def watched(batches):
        sizes = Counter()

        def seen():
            for batch in batches:
                sizes.update(batch.column("key").to_pylist())
                yield batch

        yield from induce(seen())
        assert max(sizes.values(), default=0) <= 20

    monkeypatch.setattr(substrings, "HELD_RUNS", 20, raising=False)
    monkeypatch.setattr(substrings, "_induce", watched)
    rows = [(k, text) for k, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], rows[7]], "doc_id long, text string").repartition(3)
    wanted = _repeats(texts, substrings.WINDOW)
    got = substrings.remove_repeats(docs, whole_characters=False).collect()
    assert len(got) == 202
    for row in got:
        assert (sum(s["length"] for s in row["spans"]), bytes(row["kept"])) == wanted[row["doc_id"]]


def _similar(texts: dict[int, str], size: int) -> dict[int, int]:
    sets = {}
    for name, text in texts.items():
        words = WORD.findall(text.lower())
        sets[name] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {name: name for name in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_duplicates_equal_brute_force(docs):
    wanted = _similar(_texts(docs), 5)
    assert {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(docs).collect()} == wanted


def test_a_large_group_of_near_copies_is_one_component(spark):
    base = _words(7, 200).split()
    rows = [(k, " ".join(base[:k] + ["edit"] + base[k + 1 :])) for k in range(150)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0}


def test_packed_ids_equal_the_tokenizer(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces: dict[int, dict[int, bytes]] = {}
    rows = packing.pack_documents(docs.dropDuplicates(), file).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for row in rows:
        assert row["length"] & (row["length"] - 1) == 0 and row["length"] <= packing.MAX_LENGTH
        pieces.setdefault(row["doc_id"], {})[row["start"]] = bytes(row["token_ids"])
    for name, text in _texts(docs).items():
        ids = np.frombuffer(b"".join(part for _, part in sorted(pieces[name].items())), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_text_statistics_equal_brute_force(docs):
    texts = _texts(docs)
    for row in quality.judge_quality(docs).collect():
        text = texts[row["doc_id"]]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if counts[window] > 1 for j in range(5)}
        wanted = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in quality.STATISTICS) == wanted
        assert not (row["kept"] and row["base_failed"])


def test_copies_of_one_text_do_not_narrow_the_band(spark):
    texts = [_words(k, 800, "abcdefgh"[: 4 + k % 5]) for k in range(40)]
    rows = [(k, text, "xx") for k, text in enumerate(texts + texts[:1] * 120)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id < 40")
    assert judged.where("kept").count() == 40


def test_mix_reaches_its_targets(docs):
    plan = mixing.plan_mix(docs)
    sources = plan.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("copies") * F.col("size") * F.col("rows")).alias("taken"), F.max("size").alias("most")
    ).collect()
    assert sum(r["target"] for r in sources) == pytest.approx(1.5 * sum(r["size"] for r in sources))
    assert all(abs(r["taken"] - r["target"]) <= 2 * r["most"] and r["target"] <= 2 * r["size"] for r in sources)
    assert plan.where("copies > 2 or copies < 0").count() == 0
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.text_words())).first()[0] == sum(r["taken"] for r in sources)


def test_shards_are_even_and_gapless(spark, docs, tmp_path):
    rows = sharding.shard_documents(docs, str(tmp_path / "map"), shards=4).collect()
    places: dict[int, list[int]] = {}
    for row in rows:
        places.setdefault(row["shard"], []).append(row["position"])
    assert len(rows) == docs.count() and all(sorted(p) == list(range(len(p))) for p in places.values())


def test_a_new_shard_only_takes_slots_over():
    sizes = {slot: 100 + slot % 7 for slot in range(400)}
    before = sharding.assign_slots(sizes, 4)
    after = sharding.rebalance_slots(before, sizes, 5)
    assert all(after[slot] in (before[slot], 4) for slot in sizes)
    loads = Counter()
    for slot, shard in after.items():
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) <= max(sizes.values())


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/2#y", "http://example.com?q", "http://b.net/es/", "ftp://spam-farm.x.org/1", "none", None]
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urlfilter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert got == {
        urls[0]: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        urls[1]: ("a.example.com", "/en/2", "example.com/en/", "block"),
        urls[2]: ("example.com", "", None, "allow"),
        urls[3]: ("b.net", "/es/", "net/es/", "block"),
        urls[4]: ("spam-farm.x.org", "/1", None, "block"),
        "none": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }


def test_neighbours_reach_their_recall(spark, mid_dir):
    found = neighbours.embedding_neighbours(spark, mid_dir).toPandas()
    table = spark.read.parquet(f"{mid_dir}/embeddings.parquet").toPandas()
    vectors, ids = np.array(table["embedding"].tolist(), float), table["vec_id"].to_numpy()
    hits = 0
    for query, rows in found.groupby("query_id"):
        score = (vectors * vectors[ids == query][0]).sum(axis=1)
        score[ids == query] = -np.inf
        hits += len(set(rows["vec_id"]) & set(ids[np.lexsort((ids, -score))[:20]]))
    assert hits >= 0.9 * len(found) > 0


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (None, [1.0, 1.0]), (1, [0.5, 0.5])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5)]


def test_held_out_languages_and_toxicity(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    judged = languages.document_languages(spark, mid_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert judged.where("lang = lang_pred").count() >= 0.97 * judged.count()
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = toxicity.document_toxicity(spark, mid_dir).where("held_out").join(labels, "doc_id").toPandas()
    ranks = scored["score"].rank()
    toxic = scored["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area >= 0.85 and scored.loc[~toxic, "predicted"].mean() <= 0.02


def test_copies_do_not_crowd_out_a_language(spark):
    texts = [(_words(k, 40, "aaaabcd"), "xx") for k in range(30)] + [(_words(k, 40, "abcdddd"), "yy") for k in range(30)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    trees = languages.fit_language_trees(spark.createDataFrame(texts + texts[:1] * 6000, "text string, lang string"), texts_per_language=30)
    assert languages.identify_languages(docs, trees).where("lang = lang_pred").count() == 60


def test_empty_tables(spark, empty, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        languages.identify_languages(empty, languages.fit_language_trees(empty)),
        packing.pack_documents(empty, file),
        mixing.mix_sources(empty),
        substrings.remove_repeats(empty),
        urlfilter.filter_urls(empty.withColumnRenamed("text", "url")),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty.withColumn("toxic", F.lit(1)))),
        sharding.shard_documents(empty, str(tmp_path / "map")),
        quality.judge_quality(empty),
        neardup.near_duplicates(empty),
    ):
        assert result.count() == 0


def test_clashing_columns_and_unlabelled_texts(docs):
    extra = docs.withColumns({name: F.lit("mine") for name in ("score", "lang_pred", "kept", "spans")})
    judged = languages.identify_languages(extra, languages.fit_language_trees(extra))
    assert judged.where("text is not null").count() if "text" in judged.columns else judged.count() == docs.count()
    assert toxicity.score_toxicity(extra, toxicity.fit_toxicity(extra.withColumn("toxic", F.lit(None).cast("int")))).where("score < 0.01").count() == docs.count()
    assert substrings.remove_repeats(extra).count() == mixing.plan_mix(extra).agg(F.sum("rows")).first()[0] == docs.count()
