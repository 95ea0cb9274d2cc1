"""Token ids of many texts at once, from a public tokenizer file.

A byte-level BPE tokenizer first cuts a text into pieces (a word with its
leading space, a number, a run of marks or of white space) and then encodes
each piece on its own. The same pieces come again and again, so ``TokenEncoder``
finds the pieces of a whole slice with numpy, lets the ``tokenizers`` library
encode each distinct piece once, and puts the ids together. The ids are those
of ``Tokenizer.encode`` on the whole text. Files of another kind, texts with
characters that Unicode versions class differently, and texts with the string of
an added token, which is cut out before the pieces, are encoded whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from forumpulse.llm.word_arrays import _INVERSES, _POWERS, TextSlice, mix

SLICE_BYTES = 1 << 19
# Distinct pieces that a worker keeps; beyond them it starts afresh, which costs time only.
KEPT_PIECES = 1_500_000
_SLOTS = 1 << 22

_OTHER, _LETTER, _NUMBER, _BLANK, _END = range(5)
_AFTER_LAST = 0x110000
# Byte-level BPE files spell each byte as one letter: printable Latin-1 as itself, the rest from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = np.arange(256, dtype=np.uint16)
_BYTE_LETTERS[[b for b in range(256) if b not in _PRINTABLE]] = 0x100 + np.arange(256 - len(_PRINTABLE))
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def _character_classes() -> tuple[np.ndarray, np.ndarray]:
    """(class of each code point, whether another Unicode version may class it differently)."""
    def kind(database, c: str) -> int:
        return {"L": _LETTER, "N": _NUMBER}.get(database.category(c)[0], _OTHER)

    kinds = np.full(_AFTER_LAST + 1, _OTHER, dtype=np.uint8)
    unsure = np.zeros(_AFTER_LAST + 1, dtype=bool)
    for i in range(_AFTER_LAST):
        c = chr(i)
        now = kind(unicodedata, c)
        if now != _OTHER:
            kinds[i] = now
            unsure[i] = kind(unicodedata.ucd_3_2_0, c) != now
        elif unicodedata.category(c) == "Cn":
            unsure[i] = True
    kinds[_WHITE] = _BLANK
    kinds[_AFTER_LAST] = _END
    return kinds, unsure


def _piece_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin; ``codes`` has an end mark after each document."""
    starts = np.ones(len(codes), dtype=bool)
    starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _END)
    # The last blank before a word is a piece of its own, or part of the word's if it is a space.
    last = np.flatnonzero((kinds[:-1] == _BLANK) & (kinds[1:] < _BLANK))
    starts[last] = True
    starts[last[codes[last] == 0x20] + 1] = False
    # 's 't 'm 'd 're 've 'll are pieces where no space stands before them.
    mark = np.flatnonzero((codes[:-2] == 0x27) & starts[:-2])
    one, two = codes[mark + 1], codes[mark + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    starts[mark[short | long] + 1] = False
    starts[mark[short] + 2] = True
    starts[mark[long] + 3] = True
    return np.flatnonzero(starts)


class TokenEncoder:
    """Encodes slices of documents with one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        cut = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space") and cut.get("use_regex", True)
            and parts.get("normalizer") is None and parts["model"]["type"] == "BPE" and not parts["model"].get("dropout")
        )
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(_SLOTS, np.uint64)  # hash table of the known pieces, with open addressing
        self._piece = np.zeros(_SLOTS, np.int32)   # the number of the piece in each slot
        self._begin = np.zeros(1, np.int64)        # where each piece's ids begin in _ids
        self._ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode new distinct pieces and enter them in the table."""
        cut = self.tokenizer.model.tokenize
        data = [x.encode() for x in texts]
        letters = _BYTE_LETTERS[np.frombuffer(b"".join(data), np.uint8)].tobytes().decode("utf-16-le")
        ends = np.cumsum([len(x) for x in data]).tolist()
        ids = [[t.id for t in cut(letters[a:b])] for a, b in zip([0, *ends], ends)]
        number = len(self._begin) - 1 + np.arange(len(texts), dtype=np.int32)
        self._begin = np.concatenate([self._begin, self._begin[-1] + np.cumsum([len(x) for x in ids])])
        self._ids = np.concatenate([self._ids, np.asarray([i for x in ids for i in x], dtype=np.int32)])
        slot = hashes % np.uint64(_SLOTS)
        while len(hashes):
            free = self._slots[slot] == 0
            self._slots[slot[free]] = hashes[free]
            settled = self._slots[slot] == hashes
            self._piece[slot[settled]] = number[settled]
            hashes, number, slot = hashes[~settled], number[~settled], (slot[~settled] + np.uint64(1)) % np.uint64(_SLOTS)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, -1 for unknown ones."""
        slot = hashes % np.uint64(_SLOTS)
        there = self._slots[slot]
        found = np.where(there == hashes, self._piece[slot], -1)
        open_ = np.flatnonzero((there != hashes) & (there != 0))
        while len(open_):
            slot[open_] = (slot[open_] + np.uint64(1)) % np.uint64(_SLOTS)
            there = self._slots[slot[open_]]
            hit = there == hashes[open_]
            found[open_[hit]] = self._piece[slot[open_[hit]]]
            open_ = open_[~hit & (there != 0)]
        return found

    def encode(self, text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all documents of the slice, where each document's ids begin plus the total)."""
        whole = text.data.tobytes().decode("utf-8", errors="replace")
        ends = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])[text.offsets]
        kinds, unsure = _character_classes()
        codes = np.frombuffer(whole.encode("utf-32-le", errors="replace"), np.uint32)
        if not self.by_piece or len(codes) != ends[-1] or unsure[codes].any() or any(t in whole for t in self.added):
            return self._encode_whole(text)
        codes = np.insert(codes, ends[1:], _AFTER_LAST)
        marks = ends[1:] + np.arange(len(text))
        begin = _piece_starts(np.append(codes, [_AFTER_LAST] * 2), kinds[np.append(codes, [_AFTER_LAST] * 2)])
        begin, end = begin[:-2], begin[1:-1]
        real = codes[begin] != _AFTER_LAST
        begin, end = begin[real], end[real]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _POWERS.first(len(codes)), out=sums[1:])
        hashes = mix((sums[end] - sums[begin]) * _INVERSES.first(len(codes))[begin])
        hashes |= np.uint64(1)  # 0 marks a free slot
        piece = self._find(hashes)
        if (piece < 0).any():
            where = np.flatnonzero(piece < 0)
            new, first = np.unique(hashes[where], return_index=True)
            if len(self._begin) + len(new) > KEPT_PIECES:
                self._forget()
                where = np.arange(len(hashes))
                new, first = np.unique(hashes, return_index=True)
            where = where[first]
            self._learn(new, [codes[b:e].tobytes().decode("utf-32-le") for b, e in zip(begin[where], end[where])])
            piece = self._find(hashes)
        source, lengths = self._begin[piece], self._begin[piece + 1] - self._begin[piece]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.arange(total[-1]) + np.repeat(source - total[:-1], lengths)]
        return ids, total[np.concatenate([[0], np.searchsorted(begin, marks)])]

    def _encode_whole(self, text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        data = text.data.tobytes()
        texts = [data[a:b].decode("utf-8", errors="replace") for a, b in zip(text.offsets, text.offsets[1:])]
        ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        ids = [np.asarray(x, dtype=np.int32) for x in ids]
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.cumsum([0, *map(len, ids)])


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder for all tasks of a worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(path)
