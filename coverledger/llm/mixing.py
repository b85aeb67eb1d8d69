"""Mixing sources to target weights over a tree such as domain, language, source.

A budget of tokens runs down the tree: each node shares its own among its children by their
weights, but no child gets more than its documents can give. What one can't use goes to its
siblings first; only when all of them are full does the shortage show at the parent, whose
siblings then take it. A leaf with budget for whole epochs uses all its documents that often, and
the rest of its budget takes the front of one more epoch in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverledger.llm.tables import stored


def share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Add ``share`` to child nodes that have capacity, weight and their parent's budget.

    Children whose capacity is the smallest for their weight fill up first. Each is full if the
    budget left gives it at least its capacity; the others split the rest by weight.
    """
    filling = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = nodes.withColumn("level", level).withColumn("open", F.col("capacity") > F.col("level") * F.col("weight"))
    # All open children get what the first of them finds left.
    first_open = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return leveled.withColumn("share", F.least("capacity", F.coalesce(first_open * F.col("weight"), "capacity"))).drop("level", "open")


def budgets(leaves: DataFrame, levels: list[str], weights: list[dict[str, float]], budget: float) -> DataFrame:
    """Share ``budget`` over the tree; ``leaves`` has the levels (not null) and capacity."""
    tree = None
    for depth, (level, given) in enumerate(zip(levels, weights)):
        weight = F.lit(1.0)
        for name, value in given.items():
            weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
        above = levels[:depth]
        nodes = leaves.groupBy(*levels[: depth + 1]).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        nodes = nodes.withColumn("node", F.col(level))
        nodes = nodes.join(tree, above) if above else nodes.withColumn("budget", F.lit(float(budget)))
        tree = share_out(nodes, above).select(*levels[: depth + 1], F.col("share").alias("budget"))
    return tree


def prefix_ends(rows: DataFrame, leaf: list[str]) -> DataFrame:
    """For each leaf the ``place`` of the last document that its budget ``rest`` reaches.

    Tokens are summed over slices of the order first; only the slice where the budget ends is
    looked at document by document.
    """
    upto = Window.partitionBy(*leaf).orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = (
        rows.groupBy(*leaf, "rest", "slice").agg(F.sum("size").alias("total"))
        .withColumn("before", F.sum("total").over(upto) - F.col("total"))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("total") >= F.col("rest")))
        .groupBy(*leaf).agg(F.min("slice").alias("slice"), F.min("before").alias("before"))
    )
    inside = Window.partitionBy(*leaf).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.join(slices, [*leaf, "slice"])
        .withColumn("ahead", F.col("before") + F.sum("size").over(inside) - F.col("size"))
        .where("ahead < rest").groupBy(*leaf).agg(F.max("place").alias("last"))
    )


def mix(
    docs: DataFrame, levels: list[Column], weights: list[dict[str, float]], size: Column, budget_share: float = 1.0, epochs: int = 1,
    seed: int = 0, id_col: str = "doc_id",
) -> DataFrame:
    """The chosen documents: all columns of ``docs`` and ``_uses`` (1 to ``epochs``).

    ``levels`` name each document's place in the tree, from the top. ``weights`` has a map from
    name to positive weight for each level; names that it lacks weigh 1. A null name counts as an
    empty one. ``size`` is what a document costs, such as its tokens, and the budget is
    ``budget_share`` of the sizes of all documents. The last document taken may exceed its leaf's
    budget. Documents of size 0 or null come along with their neighbours in the random order; a
    leaf of such documents alone gives none. Rows with the same id are taken or left together. An
    empty table gives an empty result. Only a column ``_uses`` of ``docs`` is replaced; other
    names can't clash.
    """
    leaf = [f"level{i}" for i in range(len(levels))]
    docs = docs.drop("_uses")
    placed = [F.coalesce(level.cast("string"), F.lit("")).alias(name) for level, name in zip(levels, leaf)]
    placed.append(F.xxhash64(F.lit(seed), F.col(id_col)).alias("place"))
    rows = docs.select(*placed, F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = stored(rows.withColumn("slice", F.shiftright("place", 52)), "document-sizes")
    sizes = rows.groupBy(*leaf).agg(F.sum("size").alias("total")).withColumn("capacity", F.col("total") * float(epochs))
    total = rows.agg(F.sum("size")).first()[0] or 0
    shares = budgets(sizes, leaf, weights, total * budget_share).join(sizes, leaf).where("total > 0")
    whole = F.floor(F.col("budget") / F.col("total") + 1e-9)
    shares = stored(shares.select(*leaf, whole.alias("whole"), (F.col("budget") - whole * F.col("total")).alias("rest")), "leaf-budgets")
    ends = prefix_ends(rows.join(shares.where("rest > 0.001"), leaf), leaf)
    chosen = stored(shares.join(ends, leaf, "left").select(*leaf, "whole", "last"), "leaf-prefixes")
    uses = F.col("whole") + F.coalesce((F.col("place") <= F.col("last")).cast("long"), F.lit(0))
    return (
        docs.select(F.struct("*").alias("doc"), *placed).join(chosen, leaf).withColumn("uses", uses)
        .where("uses > 0").select("doc.*", F.col("uses").alias("_uses"))
    )
