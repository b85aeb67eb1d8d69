"""Packing documents into as few fixed-length token sequences as possible by bin completion.

Documents are dealt into blocks of bounded size, and each block is packed by itself, so the
packing wastes at most about one sequence per block more than a global one. In a block, a
best-fit packing is the first incumbent. Where it isn't provably minimal, a branch-and-bound
search builds sequences around the longest piece left: it tries the fillings that no other
filling dominates, those with the least waste first, and gives a branch up once its waste rules
out a better packing than the incumbent.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.llm.tables import deal, stored, text_rows
from coverledger.llm.tokens import encoder
from coverledger.llm.words import text_slices

CAPACITY = 2048
BLOCK_PIECES = 100_000
# Sequences whose untried fillings the search keeps at hand; each may take up to a megabyte.
AT_HAND = 32
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those longer than ``capacity``.

    One row per piece: doc_id, piece, start, length, ids_crc32. All pieces of a document but the
    first are full.
    """

    def cut(batches):
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text"), 4 << 20):
                ids, firsts = encoder(tokenizer_path).encode(data, offsets)
                raw = memoryview(np.insert(ids, firsts[1:], end_id).astype("<u4")).cast("B")
                bounds = firsts + np.arange(len(firsts))
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (sizes - (pieces - 1) * capacity)[doc]
                start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
                length = np.where(piece == 0, first, capacity)
                at = bounds[:-1][doc] + start
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(begin, end - begin).take(pa.array(doc)),
                    "piece": pa.array(piece.astype("int32")), "start": pa.array(start),
                    "length": pa.array(length), "ids_crc32": pa.array(sums, pa.int64()),
                })

    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(cut, PIECES)


def _at_least(mask: int, size: int) -> int:
    """The smallest set bit of ``mask`` at or above ``size``, or -1."""
    mask >>= size
    return size + (mask & -mask).bit_length() - 1 if mask else -1


def _at_most(mask: int, size: int) -> int:
    """The largest set bit of ``mask`` at or below ``size``, or -1."""
    return (mask & ((1 << (size + 1)) - 1)).bit_length() - 1


def best_fit(counts: dict[int, int], capacity: int) -> list[list[int]]:
    """Pack the longest piece first, each into the fullest sequence that still holds it."""
    open_bins: dict[int, list[list[int]]] = {}
    mask, bins = 0, []
    for size in sorted(counts, reverse=True):
        for _ in range(counts[size]):
            room = _at_least(mask, size)
            if room < 0:
                filled, room = [], capacity
                bins.append(filled)
            else:
                filled = open_bins[room].pop()
                if not open_bins[room]:
                    mask ^= 1 << room
            filled.append(size)
            room -= size
            if room:
                open_bins.setdefault(room, []).append(filled)
                mask |= 1 << room
    return bins


def greedy_filling(mask: int, counts: dict[int, int], room: int) -> tuple[int, ...]:
    """Pieces that fill ``room`` exactly, each the longest that fits after a chosen first one; () if none do."""
    first = _at_most(mask, room)
    while first > 0:
        filling, rest, size = [first], room - first, first
        while rest and (size := _at_most(mask, min(size, rest))) > 0:
            if filling.count(size) < counts[size]:
                filling.append(size)
                rest -= size
            else:
                size -= 1
        if not rest:
            return tuple(filling)
        first = _at_most(mask, first - 1)
    return ()


def all_fillings(counts: dict[int, int], room: int) -> Iterator[tuple[int, ...]]:
    """Every choice of pieces that fits into ``room``, the fullest first, each once."""
    sizes = sorted(size for size, n in counts.items() if n and size <= room)
    # sums[i] has a bit for each total that the i shortest lengths can make.
    sums, within = [1], (1 << (room + 1)) - 1
    for size in sizes:
        made, left, step = sums[-1], min(counts[size], room // size), 1
        while left:
            step = min(step, left)
            made |= made << size * step & within
            left, step = left - step, 2 * step
        sums.append(made)

    def choices(upto: int, total: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        while total and upto and sums[upto] >> total & 1:
            upto -= 1
            size = sizes[upto]
            for n in range(min(counts[size], total // size), 0, -1):
                if sums[upto] >> (total - n * size) & 1:
                    for rest in choices(upto, total - n * size):
                        yield (size,) * n + rest

    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            yield from choices(len(sizes), total)


def dominated(filling: tuple[int, ...], mask: int, counts: dict[int, int], room: int) -> bool:
    """Whether a piece left over fits in as well, or in place of one or two pieces that are no longer together."""
    waste = room - sum(filling)
    for size in set(filling):
        if filling.count(size) == counts[size]:
            mask &= ~(1 << size)
    swaps = [(1, waste), *((size + 1, size + waste) for size in set(filling))]
    swaps += [(a + b, a + b + waste) for a, b in set(combinations(filling, 2))]
    return any(0 < _at_least(mask, low) <= high for low, high in swaps)


def fillings(mask: int, left: dict[int, int], room: int) -> Iterator[tuple[int, ...] | None]:
    """Ways to fill ``room`` that no other one dominates, the fullest first; None for each dominated one.

    ``left`` has the pieces of each length and ``mask`` their lengths. An exact greedy filling
    comes first, as nearly every step ends with it; only a search that returns looks at the rest.
    ``left`` may change between two steps if it is as before at each one.
    """
    quick = greedy_filling(mask, left, room)
    if quick:
        yield quick
    counts = {size: left[size] for size in left if mask >> size & 1}
    for filling in all_fillings(counts, room):
        if filling != quick or not quick:
            yield None if dominated(filling, mask, counts, room) else filling


def bin_completion(counts: dict[int, int], capacity: int, effort: int = 3) -> list[list[int]]:
    """The fewest sequences found for ``counts`` pieces of each length.

    The search ends when the packing meets the lower bound, when no branch is left (then no
    packing has fewer), or after 1000 steps and ``effort`` more for each sequence. Any packing it
    keeps holds all pieces. Only the last ``AT_HAND`` sequences keep their untried fillings; those
    of earlier ones are made again if the search returns to them.
    """
    best = best_fit(counts, capacity)
    total = sum(size * n for size, n in counts.items())
    least = max(-(-total // capacity), sum(n for size, n in counts.items() if 2 * size > capacity))
    left = Counter(counts)
    mask = sum(1 << size for size, n in counts.items() if n)
    bins: list[tuple[int, ...]] = []
    # For each sequence begun: its longest piece, how many fillings were taken, and the others if at hand.
    untried: list[tuple[int, int, Iterator[tuple[int, ...] | None] | None]] = []
    waste, steps, deeper = 0, 1000 + effort * len(best), True

    def move(pieces: tuple[int, ...], n: int) -> None:
        nonlocal mask
        for size in pieces:
            left[size] += n
            mask = mask | 1 << size if left[size] else mask & ~(1 << size)

    while steps and len(best) > least:
        if deeper and mask:
            longest = mask.bit_length() - 1
            move((longest,), -1)
            untried.append((longest, 0, fillings(mask, left, capacity - longest)))
            if len(untried) > AT_HAND:
                untried[-AT_HAND - 1] = (*untried[-AT_HAND - 1][:2], None)
        elif deeper:
            best = list(bins)
        if len(untried) == len(bins):
            # Back to the sequence before, to fill it in another way.
            if not bins:
                break
            waste -= capacity - sum(bins[-1])
            move(bins.pop()[1:], 1)
        steps -= 1
        longest, taken, options = untried[-1]
        if options is None:
            options = fillings(mask, left, capacity - longest)
            for _ in range(taken):
                next(options)
        filling, taken = next(options, ()), taken + 1
        while filling is None and steps:
            steps, filling, taken = steps - 1, next(options, ()), taken + 1
        if filling is None:
            break
        untried[-1] = (longest, taken, options)
        spare = capacity - longest - sum(filling)
        exhausted = not filling and options.gi_frame is None
        deeper = not exhausted and waste + spare <= (len(best) - 1) * capacity - total
        if deeper:
            bins.append((longest, *filling))
            move(filling, -1)
            waste += spare
        else:
            untried.pop()
            move((longest,), 1)
    return [list(b) for b in best]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add sequence_id and offset to a stored table with a ``length`` for each piece.

    Each length must lie between 1 and ``capacity``. Blocks hold about ``block_pieces`` rows
    dealt out evenly, so repeated documents or ids crowd no block.
    """

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("length", ignore_index=True)
        lengths, firsts, counts = np.unique(block["length"], return_index=True, return_counts=True)
        bins = bin_completion(dict(zip(lengths.tolist(), counts.tolist())), capacity)
        following = dict(zip(lengths.tolist(), firsts.tolist()))
        sequence, offset = np.empty(len(block), np.int64), np.empty(len(block), np.int64)
        for number, sizes in enumerate(bins):
            at = 0
            for size in sizes:
                row = following[size]
                following[size] = row + 1
                sequence[row], offset[row] = number, at
                at += size
        return block.assign(sequence_id=(int(block["block"].iloc[0]) << 32) + sequence, offset=offset).drop(columns="block")

    blocks = -(-pieces.count() // block_pieces)
    schema = ", ".join([f"`{name}` {kind}" for name, kind in pieces.dtypes] + ["sequence_id long, offset long"])
    return pieces.withColumn("block", deal(max(1, blocks))).groupBy("block").applyInPandas(pack, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Pieces of a sequence lie without gaps from offset 0. Null and empty texts are pieces of the
    end id alone. Repeated rows and ids are packed as often as they occur; null ids are kept. An
    empty table gives an empty result. Other columns are ignored.
    """
    return pack_pieces(stored(cut_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces"), capacity)
