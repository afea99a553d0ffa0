"""What the corpus stages leave behind in Python processes that Spark keeps for later tasks."""

from __future__ import annotations

import gc
import os

import pyarrow as pa

from tallyframe.llm.packing import WordTokenizer, pack_documents


def _tokenizers(batches):
    for batch in batches:
        gc.collect()
        held = sum(isinstance(x, WordTokenizer) for x in gc.get_objects())
        yield pa.record_batch([pa.array([held] * batch.num_rows, pa.int32())], names=["held"])


def test_tokenizers_go_when_packing_is_over(spark):
    # Texts made up for the test.
    docs = spark.range(64).selectExpr("id as doc_id", "concat('text number ', id) as text").repartition(16)
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert packed.count() >= 64
    later = spark.range(0, 64, 1, 16).mapInArrow(_tokenizers, "held int")
    assert later.agg({"held": "max"}).first()[0] == 0
