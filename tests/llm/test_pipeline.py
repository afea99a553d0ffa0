"""The stages from raw documents to sequences, each alone and all together, on made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import corpus, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans int, score string, n_bytes long"


def _words(seed: int, count: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(count))


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "en", f"s{k % 2}", None, "mine", k, "own", 7) for k, r in enumerate(rows)], SCHEMA).repartition(3)


def _found(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def _extras(df):
    return {(r["kept"], r["score"], r["n_bytes"]) for r in df.collect()}


def test_one_document_of_each_group_stays(spark):
    x, y, z = _words(1, 60), _words(2, 60), _words(3, 60)
    rows = [(1, x), (5, x), (5, y), (6, y + " end"), (7, z), (7, z), (None, z + " end"), (None, _words(4, 30)), (None, _words(4, 30)), (8, None), (9, ""), (9, "")]
    docs = _frame(spark, rows)
    left = corpus.drop_near_duplicates(spark, docs, "")
    found = _found(left)
    assert left.columns == docs.columns and _extras(left) == {("mine", "own", 7)}
    assert sum(found[r] for r in {(1, x), (5, x)}) == 1
    assert sum(found[r] for r in {(5, y), (6, y + " end")}) == 1
    assert sum(found[r] for r in {(7, z), (None, z + " end")}) == 1
    assert found[None, _words(4, 30)] == found[8, None] == found[9, ""] == 1
    assert sum(found.values()) == 6


def test_repeated_passages_go_and_other_columns_stay(spark):
    passage = _words(9, 30)
    rows = [(1, f"{_words(5, 40)} {passage}"), (2, f"{_words(6, 40)} {passage}"), (3, None), (3, "short"), (None, _words(7, 50))]
    docs = _frame(spark, rows)
    cleaned = corpus.drop_repeated_passages(spark, docs, "")
    assert cleaned.columns == docs.columns and _extras(cleaned) == {("mine", "own", 7)}
    found = _found(cleaned)
    assert [found[r] for r in (rows[0], rows[2], rows[3], rows[4])] == [1, 1, 1, 1]
    second = next(r for r in cleaned.collect() if r["doc_id"] == 2)
    assert second["text"].strip() == _words(6, 40) and second["n_chars"] == len(second["text"])
    assert corpus.drop_repeated_passages(spark, docs.drop("n_chars"), "").count() == 5


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up tables: every fifth text is toxic, which one made-up word tells; every tenth is a copy."""
    rows = []
    for k in range(300):
        text = _words(100 + k, 40)
        rows.append((k, text + " vilevile" * 6 if k % 5 == 0 else text))
    rows += [(1000 + k, rows[k][1]) for k in range(1, 300, 10)]
    _frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k % 5 == 0)) for k in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_toxic_documents_go(spark, tables, monkeypatch):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = corpus.drop_toxic(spark, docs, tables)
    assert left.columns == docs.columns and _extras(left) == {("mine", "own", 7)}
    toxic = left.where(F.col("text").contains("vilevile")).count()
    assert toxic <= 6 and left.count() - toxic == docs.where(~F.col("text").contains("vilevile")).count()
    assert toxicity.TOXIC_SCORE == 0.7


def test_whole_pipeline(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() > 0
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near duplicates", "repeated passages", "mixing", "packing"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs.limit(0), tables)
        assert docs.count() == 0
