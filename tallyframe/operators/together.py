"""Items that the same people chose, compared with chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import sized_broadcast
from tallyframe.session import cut_lineage

# Items of one person up to which all their pairs are written out.
PAIRED_ITEMS = 1_000


def _pairs(sets: DataFrame, members: str, first: str, second: str) -> DataFrame:
    """Every two ``members`` of a row's sorted array, with the row's other columns."""
    placed = sets.select("*", F.posexplode(members).alias("__at", first))
    return placed.withColumn(second, F.explode(F.slice(members, F.col("__at") + 2, F.size(members)))).drop("__at", members)


def chosen_together(choices: DataFrame, item: str, person: str, paired: int = PAIRED_ITEMS) -> DataFrame:
    """Pairs of items that at least two people share: ``item_a``, ``item_b``, ``shared`` and ``lift``.

    ``lift`` is ``shared`` times the number of people, divided by the product of both items'
    numbers of people. Repeated choices count once; rows without an item or a person are left out.

    People with up to ``paired`` items write out their pairs. The pairs of a busier person would
    grow with the square of their items, and most of them nobody else shares. Busy people are
    therefore kept as a list with each item: they are added to pairs that others wrote out, and
    pairs that only busy people share come from the items that two of them have in common. All
    pairs written for busy people are thus part of the result.
    """
    links = choices.select(F.col(item).alias("item"), F.col(person).alias("person"))
    links = cut_lineage(links.dropna().distinct())
    people = links.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    total = people.count()
    busy = cut_lineage(people.where(F.col("n") > paired).select("person", F.lit(True).alias("busy")))
    marked = links.join(sized_broadcast(busy), "person", "left")
    owners = F.sort_array(F.collect_list(F.when(F.col("busy"), F.col("person")))).alias("busy")
    items = cut_lineage(marked.groupBy("item").agg(F.count(F.lit(1)).alias("n"), owners))
    sets = marked.where("busy is null").groupBy("person").agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = _pairs(sets, "items", "item_a", "item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("shared"))
    if busy.isEmpty():
        found = found.where("shared >= 2")
    else:
        common = cut_lineage(_pairs(items.where(F.size("busy") > 1).select("item", "busy"), "busy", "one", "other"))
        both = common.withColumnRenamed("item", "item_a").join(common.withColumnRenamed("item", "item_b"), ["one", "other"]).where("item_a < item_b")
        found = found.unionByName(both.select("item_a", "item_b", F.lit(0).cast("long").alias("shared")))
        found = found.groupBy("item_a", "item_b").agg(F.sum("shared").alias("shared"))
    for side in ("a", "b"):
        found = found.join(items.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}"), F.col("busy").alias(f"busy_{side}")), f"item_{side}")
    shared = (F.col("shared") + F.size(F.array_intersect("busy_a", "busy_b"))).alias("shared")
    counted = found.select("item_a", "item_b", shared, "n_a", "n_b").where("shared >= 2")
    lift = F.col("shared") * F.lit(total) / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select("item_a", "item_b", "shared", lift.alias("lift"))
