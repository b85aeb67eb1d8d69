"""Hard negatives: rows of another label that score close to, but below, an anchor's true matches.

Vectors are packed into an R-tree by sorting and tiling: the table is cut into ranges of label,
first coordinate and id, and each range is halved along one coordinate after the other until its
pages are small. A page's bounding box gives an interval for the inner product of any anchor with
the rows inside, coordinate by coordinate. Each anchor visits pages in the order of the best score
they could hold; it skips boxes outside its score window and ends where no box left can reach its
last place. Anchors stream past the ranges, so a task holds one range and one batch of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverledger.llm.tables import show_package_to_workers, stored

BLOCK_ROWS = (2_048, 65_536)
PAGE_ROWS = 256
ANCHORS_AT_ONCE = 256
HITS = "anchor_row long, positive_row long, row long, id long, score long"


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors of an Arrow list column as rows; missing components at their ends are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out, held = np.zeros((len(sizes), width)), place < width
    out[row[held], place[held]] = vectors.flatten().to_numpy(zero_copy_only=False)[held]
    return out


def tiles(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Row numbers of pages of at most ``rows`` points, halved along the widest-spread coordinates."""
    found = [np.arange(len(points))]
    halvings = (-(-len(points) // rows) - 1).bit_length()
    for axis in np.resize(np.argsort(-points.var(axis=0)), halvings if points.shape[1] else 0):
        found = [half for tile in found for half in np.array_split(tile[np.argsort(points[tile, axis], kind="stable")], 2)]
    return found


def best(query: np.ndarray, score: np.ndarray, number: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties by number and row."""
    order = np.lexsort((row, number, -score, query))
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < k]


class PageTree:
    """One range of vectors, packed into pages with their bounding boxes."""

    def __init__(self, rows: pa.Table, page_rows: int = PAGE_ROWS):
        points, labels = matrix(rows["vector"].combine_chunks()), rows["label"].to_numpy()
        pages = [same[tile] for label in np.unique(labels) for same in [np.flatnonzero(labels == label)] for tile in tiles(points[same], page_rows)]
        order = np.concatenate(pages)
        self.points, self.ids, self.rows = points[order], rows["id"].to_numpy()[order], rows["row"].to_numpy()[order]
        self.ends = np.cumsum([len(p) for p in pages])
        self.starts = self.ends - [len(p) for p in pages]
        self.labels = labels[order][self.starts]
        self.low, self.high = np.minimum.reduceat(self.points, self.starts), np.maximum.reduceat(self.points, self.starts)

    def search(self, vectors, own, labels, anchor, least, most, k: int, same: bool) -> tuple[np.ndarray, ...]:
        """The ``k`` best rows of this range for each query: (query, row, id, score).

        Query i takes vector ``anchor[i]`` and scores from ``least[i]`` to ``most[i]``, among rows
        of its vector's label (``same``) or of all others, without the anchor itself.
        """
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        highest = (up @ self.high.T + down @ self.low.T)[anchor]
        lowest = (up @ self.low.T + down @ self.high.T)[anchor]
        fits = ((labels[:, None] == self.labels) == same)[anchor]
        fits &= (lowest <= most[:, None]) & (highest >= least[:, None])
        reach = np.where(fits, np.minimum(highest, most[:, None]), -np.inf)
        queue = np.argsort(-reach, axis=1, kind="stable")
        last, found = least.astype(float), [np.empty(0, np.int64)] * 3 + [np.empty(0)]
        live = np.arange(len(anchor))
        # All queues advance together, so that anchors at the same page share one product.
        for turn in range(queue.shape[1]):
            page = queue[live, turn]
            going = (reach[live, page] > -np.inf) & (reach[live, page] >= last[live])
            live, page = live[going], page[going]
            if not len(live):
                break
            hits = []
            for p in np.unique(page):
                here, rows = live[page == p], slice(self.starts[p], self.ends[p])
                used, which = np.unique(anchor[here], return_inverse=True)
                score = (vectors[used] @ self.points[rows].T)[which]
                wanted = (score >= last[here, None]) & (score <= most[here, None]) & (self.rows[rows] != own[anchor[here], None])
                if score.shape[1] > k:
                    wanted &= score >= np.partition(np.where(wanted, score, -np.inf), -k, axis=1)[:, -k, None]
                q, r = np.nonzero(wanted)
                hits.append((here[q], self.rows[rows][r], self.ids[rows][r], score[q, r]))
            found = [np.concatenate(parts) for parts in zip(found, *hits)]
            keep = best(found[0], found[3], found[2], found[1], k)
            found = [part[keep] for part in found]
            query, first, count = np.unique(found[0], return_index=True, return_counts=True)
            full = count == k
            last[query[full]] = found[3][first[full] + k - 1]
        return tuple(found)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches where their block or kind changes."""
    for batch in batches:
        block, kind = batch.column("block").to_numpy(), batch.column("kind").to_numpy()
        cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(kind) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(block)]):
            if b > a:
                yield (int(block[a]), int(kind[a])), batch.slice(a, b - a)


def search_blocks(points: DataFrame, anchors: DataFrame, blocks: int, k: int, window: tuple[int, int] | None) -> DataFrame:
    """The ``k`` best rows of each block for each anchor that is sent there, as HITS.

    Without a ``window`` these are rows of the anchor's label. With one they are rows of other
    labels, for each of its ``positives`` with a score within these percentages of the positive's.
    """

    def search(batches):
        held, tree, current = [], None, None
        for (block, kind), part in _runs(batches):
            if block != current:
                held, tree, current = [], None, block
            if kind == 0:
                held.append(part)
                continue
            if not held:
                continue
            tree = tree or PageTree(pa.Table.from_batches(held))
            for at in range(0, len(part), ANCHORS_AT_ONCE):
                some = part.slice(at, ANCHORS_AT_ONCE)
                vectors = matrix(some.column("vector"), tree.points.shape[1])
                own, labels = some.column("row").to_numpy(), some.column("label").to_numpy()
                if window:
                    lists = some.column("positives")
                    anchor, flat = np.repeat(np.arange(len(some)), np.diff(lists.offsets.to_numpy())), lists.flatten()
                    positive, score = flat.field("row").to_numpy(), flat.field("score").to_numpy()
                    least, most = -((-window[0] * score) // 100), window[1] * score // 100
                else:
                    anchor = np.arange(len(some))
                    positive, least, most = own, np.full(len(some), -np.inf), np.full(len(some), np.inf)
                query, row, number, score = tree.search(vectors, own, labels, anchor, least, most, k, same=window is None)
                yield pa.RecordBatch.from_pydict({
                    "anchor_row": own[anchor[query]], "positive_row": positive[query], "row": row,
                    "id": number, "score": score.astype(np.int64),
                })

    show_package_to_workers(points.sparkSession)
    rows = points.withColumn("kind", F.lit(0)).unionByName(anchors.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    return rows.repartition(blocks, "block").sortWithinPartitions("block", "kind").mapInArrow(search, HITS)


def _top(hits: DataFrame, k: int, *query: str) -> DataFrame:
    order = Window.partitionBy(*query).orderBy(F.desc("score"), "id", "row")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The best negatives for each anchor and each of its best positives.

    Components are scaled and rounded down to whole numbers; a score is the inner product of two
    such vectors, exact below 2**53. Positives are the anchor's highest-scoring other rows of its
    label, negatives the highest-scoring rows of other labels whose score lies within ``window``
    per cent of the positive's. Ties go to the smaller id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null id, label, vector or component, or a component that isn't finite, take no
    part. Shorter vectors count as ending in zeros. Rows that repeat an id are rows of their own.
    Anchors without positives, and positives without negatives, have no rows. Other columns are
    ignored.
    """
    spark, value = vectors.sparkSession, F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & value.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    least, most = BLOCK_ROWS
    rows = usable.count()
    blocks = max(1, -(-rows // min(most, max(least, rows // spark.sparkContext.defaultParallelism))))
    ranges = usable.repartitionByRange(blocks, "label", F.try_element_at("vector", F.lit(1)), "id")
    points = stored(ranges.withColumns({"block": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "vector-blocks")
    blocks = 1 + (points.agg(F.max("block")).first()[0] or 0)
    anchors, points = points.where("anchor").drop("anchor", "block"), points.drop("anchor")

    places = points.select("label", "block").distinct()
    found = _top(search_blocks(points, anchors.join(places, "label"), blocks, positives, None), positives, "anchor_row")
    matches = stored(found.select("anchor_row", F.col("row").alias("positive_row"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    lists = matches.groupBy(F.col("anchor_row").alias("row")).agg(
        F.collect_list(F.struct(F.col("positive_row").alias("row"), F.col("positive_score").alias("score"))).alias("positives")
    )
    everywhere = anchors.join(lists, "row").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    hits = _top(search_blocks(points, everywhere, blocks, negatives, window), negatives, "anchor_row", "positive_row")
    names = anchors.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id"))
    return hits.join(matches, ["anchor_row", "positive_row"]).join(names, "anchor_row").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
