"""Token ids of whole texts, exactly as the tokenizers library gives them, at corpus speed.

A corpus repeats its words, so each distinct piece of text is encoded once per worker and then
looked up. Texts are cut only where no pre-tokenizer in use can join the two sides: before ASCII
white space that follows other text, and between an ASCII letter and ASCII punctuation. The few
texts that hold the string of an added token, such as an end marker, go through the library itself.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from coverledger.llm.words import BYTE_VALUES, WHITE, hash_segments

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of text start."""
    white = WHITE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = (white[1:] & ~white[:-1]) | (_MARK[data[1:]] & _LETTER[data[:-1]])
    # Two- and three-byte characters after which no cut is made: some of them are white space.
    cut[2:] &= ~(white[2:] & (data[:-2] == 0xC2))
    cut[3:] &= ~(white[3:] & (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & (data[2:-1] >= 0x80))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class PieceTable:
    """Piece hash to entry number, looked up for whole arrays at once (open addressing)."""

    def __init__(self, bits: int):
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.entries = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key, -1 where it is unknown."""
        slots = (keys >> self.shift).astype(np.int64)
        held = self.keys[slots]
        out = np.where(held == keys, self.entries[slots], -1)
        left = np.flatnonzero((held != keys) & (held != 0))
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            held = self.keys[slots[left]]
            hit = held == keys[left]
            out[left[hit]] = self.entries[slots[left[hit]]]
            left = left[~hit & (held != 0)]
        return out

    def add(self, keys: np.ndarray, first_entry: int) -> None:
        """Number distinct new keys from ``first_entry`` on."""
        slots, left = (keys >> self.shift).astype(np.int64), np.arange(len(keys))
        while len(left):
            free = self.keys[slots[left]] == 0
            self.keys[slots[left[free]]] = keys[left[free]]
            won = free & (self.keys[slots[left]] == keys[left])
            self.entries[slots[left[won]]] = left[won] + first_entry
            left = left[~won]
            slots[left] = (slots[left] + 1) & self.mask


class BatchEncoder:
    """Encodes slices of texts; forgets its pieces when ``2 ** (cache_bits - 1)`` are known."""

    def __init__(self, path: str, cache_bits: int = 21):
        tokenizer = Tokenizer.from_file(path)
        self.normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenise = tokenizer.model.tokenize
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        added = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        # What the pre-tokenizer makes of the space before a plain word.
        self.space = self.split(self.normalise(" x"))[0][0][:-1]
        self.cache_bits = cache_bits
        self._clear()

    def _clear(self) -> None:
        self.table = PieceTable(self.cache_bits)
        self.ids, self.starts = array("I"), array("q", [0])

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in their order.

        A plain lower-case word is one part as it is. Other ASCII words after a space go through
        the pre-tokenizer together: a comma after an ASCII letter and before white space is always
        a part of its own, so it can stand between them. Normalising may end other words in a
        combining mark, which a comma would join, so they go one by one.
        """
        worded = [t for t in pieces if self._worded(t) and not self._plain(t)]
        parts = iter(self.split(self.normalise(",".join([*worded, ""]))))
        for text in pieces:
            if self._plain(text):
                self.ids.extend([t.id for t in self.tokenise(self.space + text[1:])])
            else:
                together = self._worded(text)
                for part, _ in parts if together else self.split(self.normalise(text)):
                    if together and part == ",":
                        break
                    self.ids.extend([t.id for t in self.tokenise(part)])
            self.starts.append(len(self.ids))

    @staticmethod
    def _worded(text: str) -> bool:
        return text[0] == " " and text.isascii() and text[-1].isalpha() and "," not in text

    @staticmethod
    def _plain(text: str) -> bool:
        return text[0] == " " and text.isascii() and text[1:].isalpha() and text.islower()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (little-endian unsigned 32-bit) and where each text's begin."""
        ids, begins = self._encode_pieces(data, offsets)
        found = [place for m in self.added.finditer(data.tobytes()) for place in (m.start(), m.end() - 1)] if self.added else []
        if not found:
            return ids, begins
        parts, sizes, done = [], np.diff(begins), 0
        for i in np.unique(np.searchsorted(offsets, found, "right") - 1).tolist():
            text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
            own = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            parts += [ids[begins[done] : begins[i]], own]
            sizes[i], done = len(own), i + 1
        return np.concatenate([*parts, ids[begins[done] :]]), np.concatenate([[0], np.cumsum(sizes)])

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, "<u4"), np.zeros(len(offsets), np.int64)
        cuts = piece_starts(data, offsets)
        keys = hash_segments(data, BYTE_VALUES, cuts)
        entry = self.table.find(keys)
        new = np.flatnonzero(entry < 0)
        if len(new):
            if len(self.starts) + len(new) > self.table.mask // 2:
                self.cache_bits = max(self.cache_bits, len(keys).bit_length() + 2)
                self._clear()
                new = np.arange(len(keys))
            fresh, first = np.unique(keys[new], return_index=True)
            raw, ends = data.tobytes(), np.append(cuts, len(data))
            first = new[first]
            self.table.add(fresh, len(self.starts) - 1)
            self._learn([raw[a:b].decode() for a, b in zip(cuts[first].tolist(), ends[first + 1].tolist())])
            entry[new] = self.table.find(keys[new])
        starts = np.frombuffer(self.starts, np.int64)
        begins, lengths = starts[entry], starts[entry + 1] - starts[entry]
        made = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.frombuffer(self.ids, "<u4")[np.arange(made[-1]) + np.repeat(begins - made[:-1], lengths)]
        return ids, made[np.searchsorted(cuts, offsets)]


_encoders: dict[str, BatchEncoder] = {}


def encoder(path: str) -> BatchEncoder:
    """This worker's encoder for a tokenizer file; later tasks of the worker reuse what it knows."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = BatchEncoder(path)
    return _encoders[path]
