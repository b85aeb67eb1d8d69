"""Token counts of whole texts without encoding most of them.

Most pieces of a text, such as " the", are strings of the vocabulary, and most of those encode
alone as exactly one token. Which ones do is proved once, before any text is read, by encoding
every string of the vocabulary. A piece among them then counts as one token after a look-up, and
only the other pieces go through the merges, each once per worker.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverledger.llm.tables import text_rows
from coverledger.llm.tokens import PieceTable, piece_starts
from coverledger.llm.words import BYTE_VALUES, SLICE_BYTES, hash_segments, text_slices

COUNTS = "doc_id long, n_bytes long, n_tokens long"


def load_byte_level(path: str) -> Tokenizer:
    """A tokenizer whose pieces can be counted apart from each other; ValueError for other kinds."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    bound = any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"])
    if spec["normalizer"] or not plain or bound:
        raise ValueError(f"{path} is no byte-level tokenizer that takes texts as they are")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def hash_strings(strings: list[str]) -> np.ndarray:
    """Hashes of non-empty strings, equal to those of the same pieces of a text."""
    raw = [s.encode() for s in strings]
    starts = np.cumsum([0, *map(len, raw)])[:-1]
    return hash_segments(np.frombuffer(b"".join(raw), np.uint8), BYTE_VALUES, starts)


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that encode alone as one token, added tokens included."""
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    return [s for s in set(strings) if s and len(tokenizer.encode(s, add_special_tokens=False)) == 1]


class TokenCounter:
    """Counts tokens of byte slices; forgets merged pieces when ``2 ** (table_bits - 1)`` are known."""

    def __init__(self, path: str, proven: np.ndarray, table_bits: int = 21):
        self.tokenizer = load_byte_level(path)
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.proven = proven
        self.table_bits = max(table_bits, len(proven).bit_length() + 2)
        self._clear()

    def _clear(self) -> None:
        self.table = PieceTable(self.table_bits)
        self.table.add(self.proven, 0)
        self.sizes = array("I", [1]) * len(self.proven)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start. An added token inside a text is a piece, whatever stands around it."""
        starts = piece_starts(data, offsets)
        bounds = [m.span() for m in self.added.finditer(data.tobytes())] if self.added else []
        # A match across two texts is none.
        bounds = [(a, b) for a, b in bounds if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b, "left")]
        if not bounds:
            return starts
        cut = np.zeros(len(data) + 1, bool)
        cut[starts] = True
        for a, b in bounds:
            cut[a : b + 1] = False
            cut[[a, b]] = True
        return np.flatnonzero(cut[:-1])

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        starts = self._starts(data, offsets)
        keys = hash_segments(data, BYTE_VALUES, starts)
        entry = self.table.find(keys)
        rest = np.flatnonzero(entry < 0)
        if len(rest):
            if len(self.sizes) + len(rest) > self.table.mask // 2:
                self.table_bits = max(self.table_bits, (len(keys) + len(self.proven)).bit_length() + 2)
                self._clear()
                entry = self.table.find(keys)
                rest = np.flatnonzero(entry < 0)
            fresh, first = np.unique(keys[rest], return_index=True)
            first = rest[first]
            self.table.add(fresh, len(self.sizes))
            raw, ends = data.tobytes(), np.append(starts, len(data))
            for a, b in zip(starts[first].tolist(), ends[first + 1].tolist()):
                self.sizes.append(len(self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False)))
            entry[rest] = self.table.find(keys[rest])
        made = np.concatenate([[0], np.cumsum(np.frombuffer(self.sizes, np.uint32)[entry], dtype=np.int64)])
        return np.diff(made[np.searchsorted(starts, offsets)])


def long_text_blocks(data: np.ndarray, size: int = SLICE_BYTES) -> list[int]:
    """Ends of blocks of about ``size`` bytes, each at white space after an ASCII character.

    The blocks of a text have as many tokens as the text. One without such places stays whole.
    """
    ends, at = [], size
    while at < len(data):
        window = data[at - 1 : at + size]
        found = np.flatnonzero((window[:-1] > 32) & (window[:-1] < 127) & (window[1:] == 32))
        if len(found):
            ends.append(at + int(found[0]))
            at = ends[-1]
        at += size
    return [*ends, len(data)]


_counters: dict[str, TokenCounter] = {}


def text_sizes(texts: pa.Array, tokenizer_path: str, proven: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, list[int] | np.ndarray]]:
    """Yield (first row, end row, bytes of each text, tokens of each text), slice by slice."""
    if tokenizer_path not in _counters:
        _counters.clear()
        _counters[tokenizer_path] = TokenCounter(tokenizer_path, proven)
    counter = _counters[tokenizer_path]
    for begin, end, data, offsets in text_slices(texts):
        if end - begin == 1:
            ends = long_text_blocks(data)
            sizes = [sum(int(counter.count(data[a:b], np.array([0, b - a]))[0]) for a, b in zip([0, *ends], ends))]
        else:
            sizes = counter.count(data, offsets)
        yield begin, end, np.diff(offsets), sizes


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of a text column, as in ``count_tokens``."""
    proven = np.unique(hash_strings(whole_tokens(load_byte_level(tokenizer_path))))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0, np.int64), *(part[3] for part in text_sizes(texts, tokenizer_path, proven))]), pa.int64())

    return count(text)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    Counts equal those of the tokenizers library without added begin and end tokens; the string of
    an added token inside a text counts as that token. ``tokenizer_path`` names a byte-level
    tokenizer file that workers can read too. Null and empty texts have no tokens. Repeated rows
    and null ids are kept; other columns are ignored. Long texts are counted in blocks.
    """
    proven = np.unique(hash_strings(whole_tokens(load_byte_level(tokenizer_path))))

    def count(batches):
        for batch in batches:
            for begin, end, n_bytes, n_tokens in text_sizes(batch.column("text"), tokenizer_path, proven):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(begin, end - begin),
                    "n_bytes": pa.array(n_bytes), "n_tokens": pa.array(n_tokens, pa.int64()),
                })

    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(count, COUNTS).withColumn("over_limit", F.col("n_tokens") > limit)
