"""Connected components of links, and comparison of all pairs inside groups in bounded tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.llm.tables import stored

TILE = 500


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest node.

    Alternates two steps that tie neighbours to the smallest one around, which takes about as many
    rounds as the logarithm of the longest chain. Each round is stored, so that lost executors
    repeat one round at most.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Ties each larger neighbour of a node to the node's smallest neighbour.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        links = (
            both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        # Ties a node and its smaller neighbours to the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = links.join(least, "a")
        links = stored(
            near.select("a", F.col("least").alias("b")).union(near.where("b > least").select("b", "least")).distinct(), "links"
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric link matrix reaches."""
    root = np.arange(len(linked))
    while True:
        near = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root)))
        near = near[near]
        if (near == root).all():
            return root
        root = near


def links_in_groups(members: DataFrame, compare: Callable[[pd.Series], np.ndarray], tile: int = TILE) -> DataFrame:
    """Compare all pairs inside each group: (node, links, root).

    ``members`` has group, node (distinct in it), weight and payload; it is read twice. ``compare`` takes
    the payloads of some nodes and returns which pairs are linked, as a square matrix. ``links``
    is a part of a node's linked weight, to be summed over its rows; node and root are linked
    directly or by others. A group larger than ``tile`` is cut into tiles, and each pair of tiles is compared in
    a task of its own; small groups share tasks.
    """

    def inside(parts: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in parts.groupby(["group", "first", "second"], sort=False):
            part = part.sort_values("node")
            linked = compare(part["payload"])
            np.fill_diagonal(linked, False)
            if part["first"].iloc[0] != part["second"].iloc[0]:
                side = part["own"].to_numpy()
                linked &= side[:, None] != side[None, :]
            node = part["node"].to_numpy()
            out.append(pd.DataFrame({"node": node, "links": linked @ part["weight"].to_numpy(), "root": node[_roots(linked)]}))
        return pd.concat(out)

    sizes = stored(members.groupBy("group").agg(F.count(F.lit(1)).alias("rows")).withColumn("tiles", F.ceil(F.col("rows") / tile)), "group-sizes")
    own = F.pmod(F.xxhash64("node"), "tiles")
    tasks = max(1, (sizes.agg(F.sum("rows")).first()[0] or 0) // tile)
    tiled = (
        members.join(sizes.drop("rows"), "group").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
        .withColumn("task", F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(
            F.xxhash64("group", "first", "second")))
        .select("task", "group", "first", "second", "own", "node", "weight", "payload")
    )
    return tiled.groupBy("task").applyInPandas(inside, "node long, links long, root long")


def classify(rows: DataFrame, nodes: DataFrame, linked: DataFrame, classes: DataFrame) -> DataFrame:
    """Give each row (doc_id, node) its class and its number of links.

    ``nodes`` has the number of rows of each node, ``linked`` the links of nodes to others, and
    ``classes`` the component of each linked node.
    """
    several = (
        nodes.join(linked, "node", "left").join(classes, "node", "left").where("weight > 1 or component is not null")
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component"))
    )
    several = stored(several.join(rows.groupBy("node").agg(F.min("doc_id").alias("least")), "node"), "classes")
    smallest = several.groupBy("component").agg(F.min("least").alias("class_id"))
    class_id = F.coalesce("class_id", "doc_id")
    return rows.join(several.join(smallest, "component").select("node", "n_links", "class_id"), "node", "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("doc_id").eqNullSafe(class_id).alias("kept"),
    )
