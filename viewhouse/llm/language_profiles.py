"""Language identification with hyperdimensional profiles.

Every letter of every script has a random vector of signs, made from its code
point.  A run of three letters is the product of their vectors, each rotated by
its position; a text is the sum of its runs, and a language the sum of its texts.
The language is the one whose profile has the largest cosine with the text.
Since a text's vector is linear in its counts of runs, its product with a profile
is summed from those of its runs, and each run is multiplied once for many texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.llm.textblocks import Texts, map_texts, mixed, text_blocks

DIMENSIONS = 4096
WORDS = DIMENSIONS // 64  # signs are kept as bits: a product of signs is their exclusive or
GAP = 0  # any stretch without letters
LETTER_BITS = 21  # of a code point
RUNS_AT_ONCE = 1024
PROFILE_TASKS = 32  # tasks that sum profiles; each returns a vector per language
REMEMBERED = 1 << 23  # products that a task keeps for later texts


@lru_cache(1)
def _letter_table() -> np.ndarray:
    """Lower-case form of every letter code point, 0 for anything else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x34000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters (0: other characters) of a block, and the rows' offsets."""
    chars = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=chars[1:])
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    return _letter_table()[codes], chars[texts.offsets]


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and codes of all runs of three neighbouring symbols, and which rows have a letter."""
    symbols, offsets = _letters(texts)
    n = len(offsets) - 1
    rows = np.repeat(np.arange(n), np.diff(offsets))
    has_letter = np.bincount(rows, weights=symbols != GAP, minlength=n) > 0
    keep = symbols != GAP
    keep[1:] |= (symbols[:-1] != GAP)
    symbols, rows = symbols[keep].astype(np.int64), rows[keep]
    if len(symbols) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), has_letter
    codes = (symbols[:-2] << 2 * LETTER_BITS) | (symbols[1:-1] << LETTER_BITS) | symbols[2:]
    inside = rows[:-2] == rows[2:]
    return rows[:-2][inside], codes[inside], has_letter


def _run_signs(codes: np.ndarray) -> np.ndarray:
    """The vectors of some runs, one in each row."""
    bits = np.zeros((len(codes), WORDS), np.uint64)
    for place in range(3):
        letters, which = np.unique((codes >> place * LETTER_BITS) & ((1 << LETTER_BITS) - 1), return_inverse=True)
        cells = letters.astype(np.uint64)[:, None] * np.uint64(WORDS) + np.arange(1, WORDS + 1, dtype=np.uint64)
        vectors = mixed(mixed(cells * np.uint64(0x9E3779B97F4A7C15)))
        bits ^= np.roll(vectors, place, axis=1)[which]
    return 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages and the vector of each, of length 1."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    def products(self, codes: np.ndarray) -> np.ndarray:
        """Each run's product with every profile."""
        parts = [_run_signs(codes[at : at + RUNS_AT_ONCE]) @ self.vectors.T for at in range(0, len(codes), RUNS_AT_ONCE)]
        return np.concatenate([np.zeros((0, len(self.languages)), np.float32), *parts])


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageProfiles:
    """Learn profiles from all rows that have a text and a language.

    Counts of runs are summed by key and then turned into vectors by the tasks, so
    what reaches the driver is one vector per language, whatever the alphabets.
    """
    known = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language")).dropna()

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1)
            for first, end, texts in text_blocks(batch.column(0)):
                rows, codes, _ = _runs(texts)
                here = names.slice(first, end - first).dictionary_encode()
                which = here.indices.to_numpy()[rows]
                for k, name in enumerate(here.dictionary.to_pylist()):
                    some, times = np.unique(codes[which == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(times)], ["language", "run", "n"])

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            codes, times = batch.column(1).to_numpy(), batch.column(2).to_numpy().astype(float)
            here = batch.column(0).dictionary_encode()
            which = here.indices.to_numpy()
            for k, name in enumerate(here.dictionary.to_pylist()):
                total = totals.setdefault(name, np.zeros(DIMENSIONS))
                own = np.flatnonzero(which == k)
                for at in range(0, len(own), RUNS_AT_ONCE):
                    part = own[at : at + RUNS_AT_ONCE]
                    total += times[part] @ _run_signs(codes[part]).astype(float)  # whole numbers: exact in any order
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
            ["language", "vector"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x) for x in rows["vector"]], axis=0)
        return pd.DataFrame({"language": rows["language"][:1], "vector": [total.tobytes()]})

    runs = known.mapInArrow(count_runs, "language string, run long, n long").groupBy("language", "run").agg(F.sum("n").alias("n"))
    parts = runs.coalesce(PROFILE_TASKS).mapInArrow(add_vectors, "language string, vector binary")
    found = sorted(parts.groupBy("language").applyInPandas(add_up, "language string, vector binary").collect())
    vectors = np.array([np.frombuffer(r["vector"]) for r in found]).reshape(-1, DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles(tuple(r["language"] for r in found), (vectors / np.where(norms > 0, norms, 1)).astype(np.float32))


def identify(docs: DataFrame, profiles: LanguageProfiles, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's profile (0 if negative).

    ``und`` with score 0 where the text is null or has no letter, or nothing was learned.
    A text's own length uses that different runs have nearly orthogonal vectors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)  # a vector per language
    known: list[np.ndarray] = []  # runs met so far, ascending, and their products

    def products_of(runs: np.ndarray) -> np.ndarray:
        if not known:
            known[:] = runs, shared.value.products(runs)
            return known[1]
        new = runs[~np.isin(runs, known[0], assume_unique=True)]
        if len(new):
            codes, products = np.append(known[0], new), np.concatenate([known[1], shared.value.products(new)])
            order = np.argsort(codes)
            known[:] = codes[order], products[order]
        found = known[1][np.searchsorted(known[0], runs)]
        if known[1].size > REMEMBERED:
            known.clear()
        return found

    def predict(texts: Texts) -> dict[str, object]:
        own, n = shared.value, len(texts)
        rows, codes, has_letter = _runs(texts)
        if not own.languages:
            return {"lang_pred": pa.array(["und"] * n), "score": np.zeros(n)}
        runs, which = np.unique(codes, return_inverse=True)
        products = products_of(runs)
        keys = np.sort(rows * max(len(runs), 1) + which)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        times = np.diff(np.append(first, len(keys)))
        rows, which = np.divmod(keys[first], max(len(runs), 1))
        length = np.sqrt(np.bincount(rows, weights=times.astype(float) ** 2, minlength=n) * DIMENSIONS)
        fit = np.stack([np.bincount(rows, weights=products[which, k] * times, minlength=n)
                        for k in range(len(own.languages))], axis=1)
        best = np.where(has_letter, fit.argmax(axis=1), -1)
        cosine = np.where(length > 0, fit.max(axis=1) / np.where(length > 0, length, 1), 0)
        names = pa.array(["und", *own.languages]).take(pa.array(best + 1))
        return {"lang_pred": names, "score": np.where(has_letter, np.clip(cosine, 0, 1), 0.0)}

    return map_texts(docs, text, keep, "lang_pred string, score double", predict)
