"""From raw documents to packed training sequences.

``run`` applies the stages to the documents of a folder of tables. Each stage's result is
written as Parquet in the shared folder and read again, so a lost executor never costs more
than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import corpus
from tallyframe.session import scratch, table

STAGES = [
    ("toxicity", corpus.drop_toxic),
    ("near duplicates", corpus.drop_near_duplicates),
    ("repeated passages", corpus.drop_repeated_passages),
    ("mixing", corpus.mix_to_weights),
    ("packing", corpus.pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents that the earlier stages keep."""
    docs = table(spark, tables_dir, "documents")
    folder = scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
