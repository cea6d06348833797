"""Token ids of many texts through a tokenizer file.

A text splits safely before a single white-space character between two other
characters, and between an ASCII letter and punctuation other than an
apostrophe: no token spans those places.  Distinct pieces are encoded once and
their ids copied to every occurrence.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from viewhouse.llm.textblocks import Texts, ragged_positions

MEMO_PIECES = 1_500_000  # pieces remembered between blocks; more only costs encoding again

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = _VISIBLE & ~_LETTER
_PUNCTUATION[[*range(48, 58), ord("'")]] = False
# Lead bytes of characters that are never white space in Unicode.
_LEAD2 = np.zeros(256, bool)
_LEAD2[0xC3:0xE0] = True
_LEAD3 = np.zeros(256, bool)
_LEAD3[[0xE0, *range(0xE4, 0xF0)]] = True

_encoders: dict[str, TextEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> TextEncoder:
    """The process's encoder for a file; tasks of one worker share what it remembers."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def _cuts(data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Mask of the places where pieces begin: row starts and places no token spans."""
    cuts = breaks[:-1].copy()
    space = np.flatnonzero(_SPACE[data])
    space = space[(space > 0) & (space < len(data) - 1)]
    before, after = data[space - 1], data[space + 1]
    solid_before = (_VISIBLE[before] | (before >= 0x80) & _LEAD2[data[space - 2]]
                    | (before >= 0x80) & (space > 2) & _LEAD3[data[space - 3]] & (data[space - 2] >= 0x80))
    solid_after = _VISIBLE[after] | _LEAD2[after] | _LEAD3[after] | (after >= 0xF0)
    inside = ~breaks[space] & ~breaks[space + 1]
    cuts[space[solid_before & solid_after & inside]] = True
    cuts[1:] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    return cuts


class TextEncoder:
    """Encodes blocks of texts; strings of special tokens get their ids, as the tokenizers library has it."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of known pieces, ascending
        self.starts = np.zeros(0, np.int64)  # of their ids in the pool
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces, given in the order of their hashes."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        while self.used + len(flat) > len(self.pool):
            self.pool = np.append(self.pool, np.zeros_like(self.pool))
        self.pool[self.used : self.used + len(flat)] = flat
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(flat)

    def _join_special(self, cuts: np.ndarray, texts: Texts) -> None:
        """Leave texts that hold a special token's string in one piece."""
        data = texts.data.tobytes()
        for token in self.special:
            at = data.find(token)
            while at >= 0:
                row = int(np.searchsorted(texts.offsets, at, "right"))
                cuts[texts.offsets[row - 1] + 1 : texts.offsets[row]] = False
                at = data.find(token, int(texts.offsets[row]))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and the offsets of each row's ids."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cuts = _cuts(texts.data, texts.row_starts())
        self._join_special(cuts, texts)
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(texts.data))
        hashes = texts.span_hashes(starts, ends)
        order = np.argsort(hashes)
        ordered = hashes[order]
        changes = np.append(True, ordered[1:] != ordered[:-1])
        distinct, first = ordered[changes], order[changes]
        if len(self.hashes) + len(distinct) > MEMO_PIECES:
            self._forget()
        known = np.zeros(len(distinct), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)] == distinct
        if not known.all():
            data, at = texts.data.tobytes(), first[~known]
            self._learn(distinct[~known],
                        [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        piece = np.empty(len(hashes), np.int64)
        piece[order] = np.searchsorted(self.hashes, distinct)[np.cumsum(changes) - 1]
        lengths = self.lengths[piece]
        ids = self.pool[ragged_positions(self.starts[piece], lengths)]
        total = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(lengths, out=total[1:])
        return ids, total[np.searchsorted(starts, texts.offsets)]


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same rows, each followed by ``end_id``."""
    rows = np.arange(len(offsets))
    out = np.full(len(ids) + len(offsets) - 1, end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[offsets[1:] + rows[:-1]] = False
    out[keep] = ids
    return out, offsets + rows
