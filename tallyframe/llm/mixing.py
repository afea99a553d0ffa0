"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected equally often. The expected copies are summed up
document by document, starting from one random offset, and a document is emitted once for
every whole number that its own share crosses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import sized_broadcast
from tallyframe.operators.running import running_sums
from tallyframe.operators.slicing import global_rank
from tallyframe.session import cut_lineage, table

# Weights of the sources in code-point order, repeating; a null source comes last.
SOURCE_WEIGHTS = (3, 1, 2)

# Words of the mix for every word of the input, and the most often that a source is repeated.
MIX_RATIO = 1.5
MAX_EPOCHS = 2


def text_words(column: str = "text"):
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, ratio: float = MIX_RATIO, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    The sources share ``ratio`` times the sum of all sizes by weight. A target stops at
    ``max_epochs`` times its source's size, and what is left over is shared among the others
    by weight again, until no target is above its limit.
    """
    numbered = global_rank(sizes, [F.col("source").asc_nulls_last()], "__place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("__place") - 1) % len(weights) + 1).cast("int"))
    weighed = cut_lineage(numbered.select("source", "source_size", weight.alias("weight"), (max_epochs * F.col("source_size")).alias("limit")))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, settled = 0.0, -1
    while True:
        full = F.col("limit") <= share * F.col("weight")
        row = weighed.agg(
            F.count(F.when(full, 1)).alias("full"), F.sum(F.when(full, F.col("limit"))).alias("held"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        if row["full"] == settled or not row["open"]:
            break
        settled, share = row["full"], (ratio * total - (row["held"] or 0.0)) / row["open"]
    return weighed.select("source", "source_size", F.least(F.col("limit").cast("double"), F.lit(share) * F.col("weight")).alias("target"))


def _plan_items(docs: DataFrame, seed: int, **shares) -> DataFrame:
    """How often the mix takes all ``rows`` documents of an id, source and text together, as ``taken``."""
    items = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), text_words().alias("size"))
    items = cut_lineage(items.groupBy("doc_id", "source", "text_hash", "size").agg(F.count(F.lit(1)).alias("rows")))
    sizes = items.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(sizes, **shares).withColumnRenamed("source", "__source")
    drawn = items.withColumns({"draw": F.xxhash64("doc_id", F.lit(seed)), "upto": F.col("rows")})
    summed = running_sums(drawn, ["source"], ["size", "draw", "doc_id", "text_hash"], ["upto"])
    mixed = summed.join(sized_broadcast(targets), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    taken = F.floor(expected * F.col("upto") + offset) - F.floor(expected * (F.col("upto") - F.col("rows")) + offset)
    return mixed.select("doc_id", "source", "text_hash", "rows", "size", "source_size", "target", taken.alias("taken"))


def plan_mix(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """How often the mix takes each document, without touching the texts again.

    One row for the documents that are equal in ``doc_id``, ``source`` and text and are taken
    equally often; where the copies of equal documents don't come out even, there are two.
    ``text_hash`` stands for the text, ``rows`` counts the documents, ``size`` is the text's words
    and ``copies`` how often each is taken. Documents are ordered by size within their source, so
    that taken words stay close to the target.
    """
    items = _plan_items(docs, seed, **shares)
    least, more = F.floor(F.col("taken") / F.col("rows")), F.col("taken") % F.col("rows")
    dealt = F.array(F.struct((F.col("rows") - more).alias("rows"), least.alias("copies")), F.struct(more.alias("rows"), (least + 1).alias("copies")))
    named = ["doc_id", "source", "text_hash", "size", "source_size", "target"]
    return items.select(*named, F.inline(dealt)).where("rows > 0")


def mix_sources(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with all its columns.

    ``docs`` has ``doc_id``, ``source`` and ``text``, any of them null. An empty table gives an
    empty mix; texts without words cost nothing and are taken like the others of their source.
    The copies of rows that are equal in id, source and text are dealt out among those rows.
    """
    item = F.xxhash64("doc_id", F.col("doc_id").isNull(), "source", F.col("source").isNull())
    plan = _plan_items(docs, seed, **shares).where("taken > 0")
    plan = plan.select(item.alias("__item"), F.col("text_hash").alias("__hash"), F.col("taken").alias("__taken"), F.col("rows").alias("__rows"))
    keyed = docs.withColumns({"__own_item": item, "__own_hash": F.xxhash64("text")})
    # The rows are numbered where the join has brought them together anyway.
    taken = keyed.join(plan, (F.col("__own_item") == F.col("__item")) & (F.col("__own_hash") == F.col("__hash")))
    numbered = taken.withColumn("__row", F.row_number().over(Window.partitionBy("__own_item", "__own_hash").orderBy("__own_hash")))
    copies = F.floor(F.col("__taken") / F.col("__rows")) + (F.col("__row") <= F.col("__taken") % F.col("__rows")).cast("int")
    return numbered.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, and the size and target of its source."""
    plan = plan_mix(table(spark, tables_dir, "documents"))
    each = plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return each.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
