"""A Merkle manifest: one root digest for a dataset, and a short proof for each document.

The documents of a source, in id order, are the leaves of a tree in which every 16 neighbours
share a parent; the tops of these trees are in turn the leaves of one tree over all sources. Who
holds the root can check any single document with its proof, without the rest of the dataset.

The digits of a document's place in its source say where it hangs. Rows are grouped by ever fewer
digits, nesting children into their parent, up to blocks of 4096 leaves. Block digests form the
next, 4096 times smaller layer, which is built the same way. On the way back the proof of a block
meets its nested leaves in a grouping of two rows, and exploding the children hands it down, so no
join by document is needed and no task holds more than one block of a tree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverledger.llm.tables import stored

FAN_OUT, LEVELS = 16, 3
BLOCK = FAN_OUT**LEVELS
PROOF = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of strings in a row, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, null as a dash."""
    values = [F.col(c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings of its proof, level by level."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add _rank, the place from 0 in the row's _tree by ``order``, and _size, the rows of that tree.

    Rows are sorted over all tasks; only one count for each tree and task meets in one place.
    """
    placed = stored(
        nodes.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")),
        "manifest-order",
    )
    tree = Window.partitionBy("_tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_tree", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first")).select(
        "_tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("_size"),
    )
    return placed.join(parts, ["_tree", "_part"]).withColumn("_rank", F.col("_at") + F.col("_shift"))


def nest(nodes: DataFrame) -> DataFrame:
    """One row per block of a tree: its digest and, nested, the nodes below with their _item."""
    digits = [F.expr(f"shiftright(_rank, {4 * d}) & {FAN_OUT - 1}").alias(f"_digit{d}") for d in range(LEVELS)]
    block = F.floor(F.col("_rank") / BLOCK).alias("_block")
    rows = nodes.select("_tree", "_size", block, *digits, "_hash", F.col("_item").alias("_below"))
    # All groupings below keep this distribution, so rows move once.
    rows = rows.repartition("_tree", "_block")
    for level in range(LEVELS):
        child = F.struct(F.col(f"_digit{level}").alias("place"), F.col("_hash").alias("hash"), F.col("_below").alias("below"))
        higher = [f"_digit{d}" for d in range(level + 1, LEVELS)]
        rows = rows.groupBy("_tree", "_size", "_block", *higher).agg(F.sort_array(F.collect_list(child)).alias("_below"))
        hashes = F.transform("_below", lambda c: c["hash"])
        # A tree ends at the level where one node is left.
        node = F.when(F.col("_size") > FAN_OUT**level, F.sha2(F.concat_ws("", hashes), 256)).otherwise(hashes[0])
        rows = rows.withColumn("_hash", node)
    return rows


def hand_down(blocks: DataFrame) -> DataFrame:
    """Explode blocks into their nodes, adding each level's siblings to the _proof of the block."""
    rows = blocks.withColumnRenamed("_block", "_rank")
    for level in reversed(range(LEVELS)):
        rows = rows.withColumn("_hashes", F.transform("_below", lambda c: c["hash"]))

        def with_siblings(child, i):
            left, right = F.slice("_hashes", F.lit(1), i), F.slice("_hashes", i + 2, F.lit(FAN_OUT))
            return F.struct(child.alias("child"), F.concat_ws("", left).alias("left"), F.concat_ws("", right).alias("right"))

        rows = rows.select("_tree", "_size", "_rank", "_proof", "_tops", F.explode(F.transform("_below", with_siblings)).alias("_n"))
        step = F.array(F.struct("_n.left", "_n.right"))
        rows = rows.select(
            "_tree", "_size", (F.col("_rank") * FAN_OUT + F.col("_n.child.place")).alias("_rank"),
            F.when(F.col("_size") > FAN_OUT**level, F.concat(step, "_proof")).otherwise(F.col("_proof")).alias("_proof"),
            "_tops", F.col("_n.child.below").alias("_below"),
        )
    return rows.withColumnRenamed("_below", "_item")


def prove(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Proofs of all nodes (_tree, _rank, _size, _hash, _item) of some trees.

    ``above`` takes the trees' tops (_tree, _hash) and gives, for each _tree, the _proof of its top
    and _tops, the digests met on the way. Returns _tree, _rank, _item, _proof and _tops.
    """
    largest = nodes.agg(F.max("_size")).first()[0] or 0
    blocks = stored(nest(nodes), "manifest-blocks")
    if largest > BLOCK:
        upper = blocks.select(
            "_tree", F.col("_block").alias("_rank"), F.ceil(F.col("_size") / BLOCK).alias("_size"), "_hash", F.lit(0).alias("_item")
        )
        known = prove(upper, above).select("_tree", F.col("_rank").alias("_block"), "_proof", "_tops")
    else:
        known = above(blocks.select("_tree", "_hash")).withColumn("_block", F.lit(0).cast("long"))
    # Each block has one row with its nodes and one with its proof.
    both = blocks.select("_tree", "_block", "_size", "_below").unionByName(known, allowMissingColumns=True)
    held = [F.first(c, ignorenulls=True).alias(c) for c in ("_size", "_below", "_proof", "_tops")]
    return hand_down(both.groupBy("_tree", "_block").agg(*held))


def _root(tops: DataFrame) -> DataFrame:
    return tops.select("_tree", F.array().cast(PROOF).alias("_proof"), F.array("_hash").alias("_tops"))


def _over_all_trees(tops: DataFrame) -> DataFrame:
    """Put one tree over the tops of all trees, in the order of their names."""
    nodes = ranked(tops.select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), "_hash"), ["_name"])
    proofs = prove(nodes.withColumn("_item", F.struct("_name", "_hash")), _root)
    return proofs.select(F.col("_item._name").alias("_tree"), "_proof", F.concat(F.array("_item._hash"), "_tops").alias("_tops"))


def build_manifest(
    docs: DataFrame, columns: list[str], received: dict[str, str] | None = None, id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """One row per document: doc_id, leaf, subroot (its source's digest), root and proof.

    ``columns`` are what a leaf covers. ``received`` maps some of them to columns that hold the
    values as another copy of the dataset has them; folded_root is then the root that this copy
    leads to, and verified says whether it is the true one.

    A null source is a source of its own, before all others. Rows that repeat an id stand side by
    side, null ids first; rows equal in all ``columns`` have equal leaves, so their order makes no
    difference to the root. Null and empty values give different leaves. An empty table gives an
    empty result. Other columns are ignored.
    """
    copy = row_digest(*[(received or {}).get(c, c) for c in columns])
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    leaves = docs.select(source.alias("_tree"), F.col(id_col).alias("_id"), row_digest(*columns).alias("_hash"), copy.alias("_copy"))
    nodes = ranked(leaves, ["_id", "_hash"]).withColumn("_item", F.struct("_id", "_hash", "_copy"))
    proofs = prove(nodes, _over_all_trees)
    out = proofs.select(
        F.col("_item._id").alias("doc_id"), F.col("_item._hash").alias("leaf"), F.col("_tops")[0].alias("subroot"),
        F.col("_tops")[1].alias("root"), F.col("_proof").alias("proof"), folded(F.col("_item._copy"), F.col("_proof")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root")) if received else out.drop("folded_root")
