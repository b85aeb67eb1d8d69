"""Passages that documents share, found by chaining matches of word k-mers.

Minimisers pick some k-mers of each text, at least one of every few in a row. A seed is such a k-mer
with the next but one: it spans some 20 words, so it tells a passage of frequent lines from another
place where one of the lines occurs. Each seed is matched with its first occurrence in the corpus,
so a passage in many documents gives one match for each and not one for each pair. Matches between
two documents are chained in text order with a cost for gaps; a Fenwick tree over places in the
other text gives each match its best predecessor. The words along a chain are then aligned, which
measures how alike the passages are and where they end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.llm.filters import code_filter, passes
from coverledger.llm.tables import stored, text_rows
from coverledger.llm.words import mix, shingles, text_slices, word_hashes

KMER, WINDOW = 8, 12
MIN_WORDS, SIMILARITY = 50, 0.8
GAP_COST, MAX_GAP = 0.1, 40
TASK_MATCHES = 50_000
# Words kept on either side of a chain for the alignment.
MARGIN = 64
# Words to skip in either text where an alignment goes on after a difference.
SKIPS = [(1, 1), (1, 0), (0, 1), (2, 2), (2, 0), (0, 2), (2, 1), (1, 2)]


def minimisers(grams: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Indices of k-mers that are the smallest of some ``window`` in a row inside their text."""
    starts = len(grams) - window + 1
    if starts < 1:
        return np.empty(0, np.int64)
    least = grams[:starts].copy()
    for i in range(1, window):
        np.minimum(least, grams[i : starts + i], out=least)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    inside = np.arange(starts) + window <= ends[:starts]
    picked = np.zeros(len(grams), bool)
    for i in range(window):
        picked[i : starts + i] |= inside & (grams[i : starts + i] == least)
    return np.flatnonzero(picked)


def numbered(grams: np.ndarray, doc: np.ndarray, at: np.ndarray, kmer: int = KMER) -> np.ndarray:
    """Each k-mer's number, from 0, in a run of equal k-mers that overlap or touch.

    With it, a run of one repeated word matches another such run step by step, while a second copy
    of a passage further on in a text matches like the first.
    """
    order = np.lexsort((at, grams, doc))
    again = np.zeros(len(grams), bool)
    again[1:] = (np.diff(doc[order]) == 0) & (grams[order][1:] == grams[order][:-1]) & (np.diff(at[order]) <= kmer)
    place = np.arange(len(grams))
    nth = np.empty(len(grams), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(again, 0, place))
    return nth


def chains(at: list[int], ref: list[int], kmer: int = KMER, gap_cost: float = GAP_COST, max_gap: int = MAX_GAP) -> list[list[int]]:
    """Group matches (word ``at`` of one text, ``ref`` of the other) into chains that rise in both.

    ``at`` ascends. Each match adds ``kmer`` and pays for the words since the match before it.
    Chains are cut where either text skips more than ``max_gap`` words.
    """
    rank = {r: i for i, r in enumerate(sorted(set(ref)), 1)}
    # tree[i] holds the best (score without later gap costs, match) of a range of places that ends with the i-th.
    tree = [(0.0, -1)] * (len(rank) + 1)
    previous, ready, waiting = [-1] * len(at), [], 0
    for i, (a, r) in enumerate(zip(at, ref)):
        while waiting < i and at[waiting] < a:
            entry, place = (ready[waiting], waiting), rank[ref[waiting]]
            while place < len(tree):
                if entry > tree[place]:
                    tree[place] = entry
                place += place & -place
            waiting += 1
        best, place = (gap_cost * (a + r), -1), rank[r] - 1
        while place:
            if tree[place] > best:
                best = tree[place]
            place &= place - 1
        previous[i] = best[1]
        ready.append(best[0] + kmer)
    found, used = [], [False] * len(at)
    for i in sorted(range(len(at)), key=lambda i: gap_cost * (at[i] + ref[i]) - ready[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            before = previous[i]
            if before >= 0 and max(at[i] - at[before], ref[i] - ref[before]) > max_gap:
                found.append(chain[::-1])
                chain = []
            i = before
        if chain:
            found.append(chain[::-1])
    return found


def extend(words: np.ndarray, other: np.ndarray, sync: int = KMER) -> tuple[int, int, int]:
    """How far two texts are alike from their starts: words of each, and equal words.

    One or two changed, added or missing words are passed if ``sync`` equal ones follow.
    """
    i = j = equal = 0
    while True:
        n = min(len(words) - i, len(other) - j)
        differ = np.flatnonzero(words[i : i + n] != other[j : j + n])
        same = int(differ[0]) if len(differ) else n
        i, j, equal = i + same, j + same, equal + same
        for a, b in SKIPS:
            ahead = words[i + a : i + a + sync]
            if len(ahead) == sync and np.array_equal(ahead, other[j + b : j + b + sync]):
                i, j = i + a, j + b
                break
        else:
            return i, j, equal


def align(words: np.ndarray, other: np.ndarray, at: np.ndarray, ref: np.ndarray, kmer: int = KMER) -> tuple[int, int, int, int, int]:
    """(start, end, other start, other end, equal words) of the passages along a chain of k-mer matches."""
    back, other_back, equal = extend(words[: at[0]][::-1], other[: ref[0]][::-1])
    i, j = int(at[0]) + kmer, int(ref[0]) + kmer
    equal += kmer
    for a, r in zip((at[1:] + kmer).tolist(), (ref[1:] + kmer).tolist()):
        # Words up to the end of the next match: along the diagonal, then what an indel shifted.
        n = min(a - i, r - j)
        if n > 0:
            ahead = words[i : i + n] == other[j : j + n]
            behind = words[a - n : a] == other[r - n : r]
            same = int(ahead.sum())
            if a - i != r - j:
                kept = np.concatenate([[0], np.cumsum(ahead)]) + np.concatenate([np.cumsum(behind[::-1])[::-1], [0]])
                same = int(kept.max())
            equal += same
        i, j = max(i, a), max(j, r)
    ahead, other_ahead, same = extend(words[i:], other[j:])
    return int(at[0]) - back, i + ahead, int(ref[0]) - other_back, j + other_ahead, equal + same


def alike_parts(
    words: np.ndarray, other: np.ndarray, at: np.ndarray, ref: np.ndarray, kmer: int, min_words: int, similarity: float,
) -> list[tuple[int, int, int, int, float]]:
    """(start, end, other start, other end, similarity) of the passages along a chain.

    A chain whose passages are not alike enough is split at its widest gap, as either side may be.
    """
    found, parts = [], [(at, ref)]
    while parts:
        at, ref = parts.pop()
        *place, equal = align(words, other, at, ref, kmer)
        longest = max(place[1] - place[0], place[3] - place[2])
        if equal >= similarity * longest:
            if place[1] - place[0] >= min_words:
                found.append((*place, equal / longest))
        elif len(at) > 1:
            cut = int(np.argmax(np.maximum(np.diff(at), np.diff(ref)))) + 1
            parts += [(at[:cut], ref[:cut]), (at[cut:], ref[cut:])]
    return found


def shared_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_words: int = MIN_WORDS, similarity: float = SIMILARITY, kmer: int = KMER, window: int = WINDOW,
) -> DataFrame:
    """One row per repeated passage: doc_id, start, end, source_id, source_start, source_end, similarity.

    The document ``doc_id`` repeats words ``start`` to ``end`` (exclusive, from 0) from the
    passage of ``source_id``. Passages have ``min_words`` words or more, and a share of
    ``similarity`` of the longer one's words is equal. Words are separated by white space and A-Z
    counts as a-z. Documents with a null id can't be named and are left out; rows that repeat an
    id count as one document, which doesn't repeat itself. Null and empty texts, texts under
    ``min_words`` and empty tables give no rows. Other columns are ignored.

    Every 50 equal words in a row hold a seed. A passage can still be missed if each of its seeds
    occurred earlier in another, shorter context.
    """
    source = text_rows(docs, id_col, text_col).where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))

    def pick(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, end, data, offsets in text_slices(batch.column("text")):
                codes, _, first_words = word_hashes(data, offsets)
                grams, bounds = shingles(codes, first_words, kmer)
                picked = minimisers(grams, bounds, window)
                doc = np.searchsorted(bounds, picked, "right") - 1
                at = picked - bounds[doc]
                gram = mix(grams[picked] + numbered(grams[picked], doc, at, kmer))
                pair = np.flatnonzero(doc[2:] == doc[:-2])
                seed = mix(gram[pair] * np.uint64(3) + gram[pair + 2])
                place = at[pair] << 16 | at[pair + 2] - at[pair]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(ids[begin:end][doc[pair]]), pa.array(place)], ["seed", "doc_id", "place"]
                )

    # Seeds are picked twice, which costs less than to store them all.
    seeds = source.mapInArrow(pick, "seed long, doc_id long, place long")
    shared = stored(
        seeds.groupBy("seed").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("most")).where("source_id < most").drop("most"), "shared-seeds"
    )
    repeated = stored(seeds.join(shared, "seed"), "repeated-seeds")
    firsts = stored(repeated.where("doc_id = source_id").groupBy("seed").agg(F.min("place").alias("ref")), "first-seeds")
    matches = stored(repeated.where("doc_id != source_id").join(firsts, "seed").select("doc_id", "source_id", "place", "ref"), "matches")
    tasks = max(1, matches.count() // TASK_MATCHES)

    def chain(part: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for (doc, other), group in part.groupby(["doc_id", "source_id"], sort=False):
            starts = group[["place", "ref"]].to_numpy()
            at, ref = np.unique(np.concatenate([starts >> 16, (starts >> 16) + (starts & 0xFFFF)]), axis=0).T
            for c in chains(at.tolist(), ref.tolist(), kmer):
                rows.append((doc, other, at[c], ref[c]))
        return pd.DataFrame(rows, columns=["doc_id", "source_id", "at", "ref"])

    chained = stored(
        matches.groupBy(F.pmod(F.xxhash64("doc_id", "source_id"), F.lit(tasks)))
        .applyInPandas(chain, "doc_id long, source_id long, at array<int>, ref array<int>"), "chains"
    )
    involved = stored(chained.select("doc_id").union(chained.select("source_id")).distinct(), "involved")
    wanted = code_filter(involved.select(F.shiftleft("doc_id", 42).alias("code")))

    def read(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, end, data, offsets in text_slices(batch.column("text")):
                codes, _, firsts = word_hashes(data, offsets)
                codes = (codes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                rows = np.flatnonzero(passes(wanted, ids[begin:end].astype(np.uint64) << np.uint64(42)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[begin:end][rows]),
                    "words": pa.array([codes[firsts[r] : firsts[r + 1]] for r in rows], pa.list_(pa.int32())),
                })

    words = stored(
        source.mapInArrow(read, "doc_id long, words array<int>").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "words"
    )

    def around(places: str) -> list[Column]:
        """The words around a chain, and the number of the first of them."""
        first = F.greatest(F.element_at(places, 1) - MARGIN, F.lit(0))
        return [F.slice("words", first + 1, F.element_at(places, -1) + kmer + MARGIN - first), first]

    def measure(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                at, ref = np.array(row["at"]) - row["skip"], np.array(row["ref"]) - row["other_skip"]
                own, other = np.array(row["own"], np.int32), np.array(row["other"], np.int32)
                for start, end, other_start, other_end, alike in alike_parts(own, other, at, ref, kmer, min_words, similarity):
                    rows.append((row["doc_id"], start + row["skip"], end + row["skip"], row["source_id"],
                                 other_start + row["other_skip"], other_end + row["other_skip"], alike))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, [pa.int64()] * 6 + [pa.float64()])],
                ["doc_id", "start", "end", "source_id", "source_start", "source_end", "similarity"],
            )

    own, skip = around("at")
    other, other_skip = around("ref")
    found = chained.join(words, "doc_id").select("doc_id", "source_id", "at", "ref", own.alias("own"), skip.alias("skip"))
    found = found.join(words.withColumnRenamed("doc_id", "source_id"), "source_id").select(
        "doc_id", "source_id", "at", "ref", "own", "skip", other.alias("other"), other_skip.alias("other_skip")
    )
    fields = "doc_id long, start long, end long, source_id long, source_start long, source_end long, similarity double"
    return found.mapInArrow(measure, fields).distinct()
