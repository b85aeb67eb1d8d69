"""Near-duplicate embeddings by a forest of random projection trees.

Each tree splits the vectors again and again at the median of a random projection. A fixed share of
them, those closest to a split, goes to both sides, so near pairs are seldom parted, and other trees
split elsewhere. Leaves get the vectors in half precision; pairs that could be near by it tie their
vectors together. Inside such a component every pair is then compared in double precision, which
counts each link once and finds links that no leaf held.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.llm.groups import classify, components, links_in_groups
from coverledger.llm.tables import show_package_to_workers, stored

COSINE = 0.9
TREES, LEAF_ROWS, SPILL = 10, 400, 0.4
SAMPLE_ROWS = 20_000
#: How much rounding both unit vectors to half precision (by at most 2^-11 each) changes their cosine at most.
ROUNDING = 0.001


def grow_trees(sample: np.ndarray, depth: int, trees: int, spill: float, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each tree the directions of its splits and their limits (right from, left to), in heap order.

    A split parts its share of the sample at the median, so all leaves expect equal shares. What
    lies between its limits goes to both sides. That share shrinks with the depth, so that a tree
    holds each vector 1 + ``spill`` times on average, however many levels it has.
    """
    rng, forest = np.random.default_rng(seed), []
    both = (1 + spill) ** (1 / max(1, depth)) - 1
    for _ in range(trees):
        directions = rng.normal(size=(2**depth - 1, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        limits, held = np.zeros((2**depth - 1, 2)), {0: np.arange(len(sample))}
        for split in range(2**depth - 1):
            here = held.pop(split)
            values = sample[here] @ directions[split]
            if len(here):
                limits[split] = np.quantile(values, [0.5 - both / 2, 0.5 + both / 2])
            held[2 * split + 1], held[2 * split + 2] = here[values <= limits[split, 1]], here[values > limits[split, 0]]
        forest.append((directions, limits))
    return forest


def leaves(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) pairs: a vector between the limits of a split goes down both sides."""
    directions, limits = tree
    row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    while len(node) and node[0] < len(limits):
        value = np.einsum("ij,ij->i", vectors[row], directions[node])
        left, right = value <= limits[node, 1], value > limits[node, 0]
        row = np.concatenate([row[left], row[right]])
        node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
    return row, node


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; none may be zero."""
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _linked(cosine: float):
    def compare(vectors: pd.Series) -> np.ndarray:
        matrix = unit(np.stack(vectors.to_list()))
        return matrix @ matrix.T >= cosine

    return compare


def _maybe_linked(cosine: float):
    def compare(halves: pd.Series) -> np.ndarray:
        matrix = np.frombuffer(b"".join(halves), np.float16).reshape(len(halves), -1).astype(np.float32)
        return matrix @ matrix.T >= cosine - 1.1 * ROUNDING

    return compare


def near_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
    trees: int = TREES, leaf_rows: int = LEAF_ROWS, spill: float = SPILL, sample_rows: int = SAMPLE_ROWS, seed: int = 0,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine`` (double precision);
    component_id is the smallest id that links reach, and ``kept`` marks that vector. Vectors that
    are null, empty, zero, hold null or non-finite components, or differ in length from most
    others link with nothing. Equal vectors count as one node with a weight. A null id is passed
    over as component_id unless there is no other. An empty table gives an empty result. Other
    columns are ignored.

    Splits are fitted on ``sample_rows`` vectors; every vector then goes through all trees. With
    8 sampled vectors or more to a leaf, leaves hold about ``leaf_rows`` up to a million vectors,
    and more from there on unless the sample grows too. Large leaves are compared in tiles.
    """
    show_package_to_workers(rows.sparkSession)
    kind = "float" if dict(rows.dtypes)[vector_col] == "array<float>" else "double"
    vectors = rows.select(F.col(id_col).alias("doc_id"), F.col(vector_col).cast(f"array<{kind}>").alias("vector"))
    common = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    width = common["width"] if common else 1
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform("vector", lambda x: x.cast("double") / largest)
    named = vectors.withColumn("node", F.when((F.size("vector") == width) & sound, F.xxhash64(scaled)))
    known = stored(named.select("doc_id", "node"), "vector-nodes")
    nodes = stored(
        named.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("weight"), F.min("vector").alias("payload")), "distinct-vectors"
    )
    count = nodes.count()
    sample = nodes.orderBy(F.xxhash64("node")).limit(sample_rows).select("payload").toArrow().column(0).combine_chunks()
    sample = unit(sample.flatten().to_numpy().reshape(-1, width)) if count else np.empty((0, width))
    depth = max(0, math.ceil(math.log2(max(1, min(count / leaf_rows, len(sample) / 8)))))
    grown = grow_trees(sample, depth, trees if depth else 1, spill, seed)

    def sort_into_leaves(batches):
        for batch in batches:
            matrix = unit(batch.column("payload").flatten().to_numpy().reshape(batch.num_rows, -1))
            halves = pa.array([row.tobytes() for row in matrix.astype(np.float16)], pa.binary())
            for number, tree in enumerate(grown):
                row, leaf = leaves(matrix, tree)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((number << 32) + leaf), batch.column("node").take(row), batch.column("weight").take(row), halves.take(row)],
                    ["group", "node", "weight", "payload"],
                )

    in_leaves = nodes.mapInArrow(sort_into_leaves, "group long, node long, weight long, payload binary")
    maybe = links_in_groups(in_leaves, _maybe_linked(cosine)).where("links > 0")
    near = components(maybe.select(F.col("node").alias("a"), F.col("root").alias("b")))
    members = stored(near.withColumnRenamed("component", "group").join(nodes, "node"), "component-vectors")
    exact = stored(links_in_groups(members, _linked(cosine)).where("links > 0"), "vector-links")
    classes = stored(components(exact.select(F.col("node").alias("a"), F.col("root").alias("b"))), "vector-components")
    linked = exact.groupBy("node").agg(F.sum("links").alias("links"))
    return classify(known, nodes.select("node", "weight"), linked, classes).select(
        F.col("doc_id").alias("vec_id"), "n_links", F.col("class_id").alias("component_id"), "kept"
    )
