"""Token counts under a unigram vocabulary, computed over a trie of words.

A word's best split into vocabulary pieces is the usual forward pass: the best
score of every prefix from those of shorter prefixes.  Words share prefixes, so
the distinct words of a block become a trie, and each of its nodes is scored
once.  The pass runs level by level, over all nodes of a depth together.  Very
long words share little; each gets a forward pass of its own.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from viewhouse.llm.textblocks import Texts, map_texts

_BASE = np.uint64(0x100000001B3)
PER_TOKEN = 1 << 12  # scores are kept in such fractions; one less per token breaks ties for fewer tokens
LONG_WORD = 256  # bytes from which a word is counted by itself
STRETCH = 1 << 16  # bytes of a long word whose pieces are looked up together
UNKNOWN_PENALTY = 10  # below the lowest piece, as the library has it


class UnigramVocabulary:
    """Pieces and scores of a sentencepiece file, ready for lookups by hash.

    ``▁`` at the front of a piece marks the start of a word and is a space here.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
                pieces[model.id_to_piece(i).replace("▁", " ").encode()] = model.get_score(i)
        self.longest = max(map(len, pieces))
        self.unknown = math.floor(min(pieces.values())) - UNKNOWN_PENALTY
        codes = np.zeros(len(pieces), np.uint64)
        for k, piece in enumerate(pieces):
            code = 0
            for byte in piece:
                code = (code * int(_BASE) + byte + 1) % 2**64
            codes[k] = code
        order = np.argsort(codes)
        self.codes = codes[order]
        self.scores = np.rint(np.array(list(pieces.values()))[order] * PER_TOKEN).astype(np.int64) - 1
        self.known = np.zeros(0, np.uint64)  # hashes of words counted before, ascending
        self.known_counts = np.zeros(0, np.int64)

    def _scores_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return self.scores[at], self.codes[at] == codes

    def count_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens in the best split of each word ``data[start : start + length]``, after a space.

        A character that no piece covers counts one token per byte.
        """
        powers = [np.uint64(pow(int(_BASE), k, 2**64)) for k in range(self.longest + 1)]
        counts = np.zeros(len(starts), np.int64)
        for at in np.flatnonzero(lengths > LONG_WORD):
            counts[at] = self.count_long_word(np.append(np.uint8(32), data[starts[at] : starts[at] + lengths[at]]))
        words = np.flatnonzero(lengths <= LONG_WORD)
        node = np.zeros(len(words), np.int64)
        lowest = np.int64(-(2**62))
        space = np.array([33], np.uint64)  # the code of the space before every word
        score, fits = self._scores_of(space)
        first = np.where(fits, score, self.unknown * PER_TOKEN - 1)
        # per depth, newest last: hash, parent, best score and its tokens, and whether a character ends there
        levels = [(np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)),
                  (space, np.zeros(1, np.int64), first, np.ones(1, np.int64))]
        depth = 0
        while True:
            done = lengths[words] == depth
            counts[words[done]] = levels[-1][3][node[done]]
            words, node = words[~done], node[~done]
            if not len(words):
                return counts
            byte = data[starts[words] + depth]
            keys, node = np.unique(node * 256 + byte, return_inverse=True)
            parent, last = keys >> 8, (keys & 255).astype(np.uint64)
            code = levels[-1][0][parent] * _BASE + last + np.uint64(1)
            best, tokens = np.full(len(keys), lowest), np.zeros(len(keys), np.int64)
            above, open_char = parent, np.ones(len(keys), bool)
            tail = last
            for k in range(1, min(self.longest, len(levels)) + 1):
                codes, _, scores, sums = levels[-k]
                score, fits = self._scores_of(code - codes[above] * powers[k])
                before = scores[above]
                # the last character, byte by byte, if it begins k bytes back
                begins = open_char & ((tail & np.uint64(0xC0)) != np.uint64(0x80))
                open_char &= ~begins
                missing = begins & ~fits
                score = np.where(missing, self.unknown * PER_TOKEN - k, score)
                total = np.where((fits | missing) & (before > lowest), before + score, lowest)
                better = total > best
                best = np.where(better, total, best)
                tokens = np.where(better, sums[above] + np.where(missing, k, 1), tokens)
                if k < len(levels):
                    tail = (codes[above] - levels[-k - 1][0][levels[-k][1][above]] * _BASE) - np.uint64(1)
                    above = levels[-k][1][above]
            levels.append((code, parent, best, tokens))
            del levels[: -self.longest - 1]
            depth += 1

    def _pieces_from(self, data: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What can begin at ``data[begin:end]``: start, length, score and tokens, in order of starts."""
        places = np.arange(begin, end)
        lead = data[begin:end]
        width = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
        bare = (lead & 0xC0) != 0x80  # characters that no piece covers by itself
        code, found = np.zeros(len(places), np.uint64), []
        for length in range(1, min(self.longest, len(data) - begin) + 1):
            places = places[: len(data) - length + 1 - begin]
            code = code[: len(places)] * _BASE + data[places + length - 1] + np.uint64(1)
            score, fits = self._scores_of(code)
            bare[: len(places)] &= ~(fits & (width[: len(places)] == length))
            found.append((places[fits], np.full(int(fits.sum()), length), score[fits], np.ones(int(fits.sum()), np.int64)))
        width = width[bare]
        found.append((begin + np.flatnonzero(bare), width, self.unknown * PER_TOKEN - width, width))
        start, length, score, tokens = map(np.concatenate, zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order], length[order], score[order], tokens[order]

    def count_long_word(self, data: np.ndarray) -> int:
        """Tokens in the best split of one word, given with the space before it."""
        size = max(self.longest, 4) + 1
        best: list[tuple[int, int] | None] = [None] * size  # score and tokens up to the next places, in a ring
        best[0], now = (0, 0), 0
        for begin in range(0, len(data), STRETCH):
            pieces = self._pieces_from(data, begin, min(begin + STRETCH, len(data)))
            for start, length, score, tokens in zip(*(column.tolist() for column in pieces)):
                while now < start:
                    best[now % size] = None
                    now += 1
                before = best[start % size]
                if before is None:
                    continue
                to = (start + length) % size
                if best[to] is None or before[0] + score >= best[to][0]:
                    best[to] = (before[0] + score, before[1] + tokens)
        return best[len(data) % size][1]

    def counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        words = texts.words()
        hashes = words.hashes()
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        found = np.zeros(len(distinct), bool)
        if len(self.known):
            found = self.known[np.minimum(at, len(self.known) - 1)] == distinct
        if len(self.known) > 4_000_000:  # a bound on memory; forgotten words are counted again
            self.known, self.known_counts = self.known[:0], self.known_counts[:0]
            at, found = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool)
        new = first[~found]
        fresh = self.count_words(texts.data, words.starts[new], words.ends[new] - words.starts[new])
        self.known = np.insert(self.known, at[~found], distinct[~found])
        self.known_counts = np.insert(self.known_counts, at[~found], fresh)
        each = self.known_counts[np.searchsorted(self.known, distinct)][which]
        return words.counts().astype(np.int64), words.sums(each)


@lru_cache(2)
def vocabulary(path: str) -> UnigramVocabulary:
    """The process's vocabulary for a file; tasks of one worker share the words counted."""
    return UnigramVocabulary(path)


def token_counts(docs: DataFrame, keep: list[str], path: str, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to the ``keep`` columns of every row.

    Words are runs of characters other than ASCII white space; a null or empty
    text has none.  Tokens are those of the best-scoring split of each word,
    fewer tokens first among equals.
    """

    def count(texts: Texts) -> dict[str, object]:
        n_words, n_tokens = vocabulary(path).counts(texts)
        return {"n_words": n_words, "n_tokens": n_tokens}

    return map_texts(docs, text, keep, "n_words long, n_tokens long", count)
