"""Near-duplicate join of documents by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands, and documents that agree on a band are candidates. The
number of bands follows from the rows of a band and the recall wanted at the threshold. Documents
with the same n-grams count as one throughout. Candidates that hang together form groups, and
inside a group every pair is compared on the full n-gram sets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.llm.filters import code_filter, passes
from coverledger.llm.groups import classify, components, links_in_groups
from coverledger.llm.tables import stored, text_rows
from coverledger.llm.words import mix, shingles, text_slices, word_hashes

WIDTH, THRESHOLD = 5, 0.8
BAND_ROWS, RECALL = 6, 0.9999


def band_count(threshold: float = THRESHOLD, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Bands needed so that a pair at the threshold shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def ngram_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes in ascending order, where they begin, and a hash of each set."""
    words, _, firsts = word_hashes(data, offsets)
    grams, bounds = shingles(words, firsts, width)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((grams, doc))
    grams = grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    grams, bounds = grams[new], np.concatenate([[0], np.cumsum(new)])[bounds]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    return grams, bounds, (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def band_hashes(grams: np.ndarray, begins: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A row of band hashes for each non-empty set; ``begins`` is where each set starts."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32)
    short, out = (grams >> np.uint64(32)).astype(np.uint32), np.empty((len(begins), bands), np.int64)
    for band in range(bands):
        total = np.full(len(begins), band + 1, np.uint64)
        for row in range(rows):
            k = 2 * (band * rows + row)
            least = np.minimum.reduceat((short ^ seeds[k]) * (seeds[k + 1] | np.uint32(1)), begins)
            total = mix(total + least)
        out[:, band] = total.view(np.int64)
    return out


def _linked(threshold: float):
    def compare(sets: pd.Series) -> np.ndarray:
        """Which pairs of sets have a Jaccard similarity of at least the threshold."""
        sizes = np.array([len(s) for s in sets])
        codes, place, counts = np.unique(np.concatenate(list(sets)), return_inverse=True, return_counts=True)
        shared = counts > 1
        column = (np.cumsum(shared) - 1)[place]
        doc, held = np.repeat(np.arange(len(sizes)), sizes), shared[place]
        doc, column, both = doc[held], column[held], np.zeros((len(sizes), len(sizes)), np.float32)
        for begin in range(0, int(shared.sum()), 8192):
            part = (column >= begin) & (column < begin + 8192)
            block = np.zeros((len(sizes), min(8192, int(shared.sum()) - begin)), np.float32)
            block[doc[part], column[part] - begin] = 1
            both += block @ block.T
        return both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-6

    return compare


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    width: int = WIDTH, threshold: float = THRESHOLD, rows: int = BAND_ROWS, recall: float = RECALL,
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, kept.

    ``n_links`` counts the other documents with a similarity of at least ``threshold``; class_id
    is the smallest id among all documents reached by links, and ``kept`` marks that document.
    Words are separated by white space and A-Z counts as a-z. A text shorter than ``width`` words
    has one n-gram, of all its words. Texts without words (null, empty, white space) link with
    nothing and are kept. Repeated rows count as copies; of rows with the same id and text all
    are marked alike. A null id is passed over as class_id unless there is no other. An empty
    table gives an empty result. Other columns are ignored.
    """
    bands = band_count(threshold, rows, recall)
    source = text_rows(docs, id_col, text_col)
    kind = dict(source.dtypes)["doc_id"]

    def sign(batches):
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                grams, bounds, keys = ngram_sets(data, offsets, width)
                full = np.diff(bounds) > 0
                hashes = band_hashes(grams, bounds[:-1][full], bands, rows) if full.any() else np.empty((0, bands), np.int64)
                ends = np.concatenate([[0], np.cumsum(full * bands)]).astype("int32")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), pa.array(keys, mask=~full),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.ravel()))],
                    ["doc_id", "node", "bands"],
                )

    signed = stored(source.mapInArrow(sign, f"doc_id {kind}, node long, bands array<long>"), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("weight"), F.first("bands").alias("bands"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    groups = stored(
        components(banded.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))
        .join(nodes.select("node", "weight"), "node"),
        "candidate-groups",
    )
    wanted = code_filter(groups.select("node"))

    def sets(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                grams, bounds, keys = ngram_sets(data, offsets, width)
                rows = np.flatnonzero((np.diff(bounds) > 0) & passes(wanted, keys.view(np.uint64)))
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array(keys[rows]),
                    "payload": pa.array([grams[bounds[r] : bounds[r + 1]].view(np.int64) for r in rows], pa.list_(pa.int64())),
                })

    payloads = source.mapInArrow(sets, "node long, payload array<long>").dropDuplicates(["node"])
    members = stored(
        groups.join(payloads, "node").select(F.col("component").alias("group"), "node", "weight", "payload"), "ngram-sets"
    )
    pairs = stored(links_in_groups(members, _linked(threshold)), "near-pairs")
    linked = pairs.groupBy("node").agg(F.sum("links").alias("links")).where("links > 0")
    classes = components(pairs.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return classify(signed.select("doc_id", "node"), nodes.select("node", "weight"), linked, classes)
