"""A quality classifier learned without labels.

Several heuristic labellers vote on every document, each good, bad or nothing.
Expectation-maximisation estimates how reliable each is from how they agree, and
gives every pattern of votes a probability of being good.  Those probabilities
train a linear scorer over hashed word shapes, which then judges all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.llm.rule_ledger import MEASURES, same_as_before
from viewhouse.llm.rule_ledger import measure as measure_rules
from viewhouse.llm.textblocks import MEASURED_BYTES, Texts, Words, map_texts, mixed, text_blocks

FEATURES = 1 << 14
TRAINING_ROWS = 16_000  # most documents the scorer is fitted on, drawn by a hash of their text
GROUPS = 8  # parts of that sample, fitted apart and averaged

# name: (votes bad, votes good), SQL over the measurements; neither: no vote
LABELLERS = {
    "symbols": ("n_symbols > 0.15 * n_words", "n_symbols < 0.02 * n_words"),
    "capitals": ("n_capitals > 0.4 * n_letters", "n_capitals < 0.15 * n_letters"),
    "repeated_windows": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    "odd_endings": ("n_odd_ends > 0.3 * n_words", "n_odd_ends < 0.05 * n_words"),
    "same_neighbours": ("n_same_neighbours > 0.2 * n_words", "n_same_neighbours < 0.05 * n_words"),
    "few_letters": ("n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
}

_PLAIN_END = np.zeros(256, bool)
_PLAIN_END[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0x80, 256), *b".,;:?)'\""]] = True
_KIND = np.full(256, 3, np.uint64)  # symbol
_KIND[[*range(97, 123), *range(0x80, 256)]] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[list(b".,;:?")] = 4
_KIND[list(b"!")] = 5


def _measure(texts: Texts) -> dict[str, object]:
    words = texts.words()
    return measure_rules(texts) | {
        "n_odd_ends": words.sums(~_PLAIN_END[texts.data[words.ends - 1]]),
    }


def votes(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``votes``: one character per labeller, ``+`` good, ``-`` bad, ``0`` no vote."""
    measured = map_texts(docs, text, keep, ", ".join(f"{n} long" for n in [*MEASURES, "n_odd_ends"]), _measure)
    each = [F.when(F.expr(bad), "-").when(F.expr(good), "+").otherwise("0") for bad, good in LABELLERS.values()]
    return measured.select(*keep, F.when(F.col("n_words") > 0, F.concat(*each)).otherwise("-" * len(each)).alias("votes"))


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and each labeller's chance to vote bad on bad and on good ones."""

    good: float
    bad_on_bad: np.ndarray
    bad_on_good: np.ndarray
    posteriors: dict[str, float]


def fit_labellers(counts: dict[str, int], rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over counts of vote patterns.

    Labellers are taken to err independently, and to be right more often than
    not on good documents, which weak prior counts express.
    """
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    bad = np.array([[c == "-" for c in p] for p in patterns], float).reshape(len(patterns), len(LABELLERS))
    voted = np.array([[c != "0" for c in p] for p in patterns], float).reshape(len(patterns), len(LABELLERS))
    good = np.where(bad.any(axis=1), 0.1, 0.95) if len(patterns) else np.zeros(0)
    share, on_bad, on_good = 0.5, np.full(len(LABELLERS), 0.5), np.full(len(LABELLERS), 0.01)
    for _ in range(rounds if len(patterns) else 0):
        share = (good @ n + 1) / (n.sum() + 2)
        w_bad, w_good = (1 - good) * n, good * n
        on_bad = (w_bad @ bad + 1) / (w_bad @ voted + 2)
        on_good = np.minimum((w_good @ bad + 0.1) / (w_good @ voted + 10), 0.5)
        log_bad = np.log(1 - share) + bad @ np.log(on_bad) + (voted - bad) @ np.log(1 - on_bad)
        log_good = np.log(share) + bad @ np.log(on_good) + (voted - bad) @ np.log(1 - on_good)
        good = 1 / (1 + np.exp(np.clip(log_bad - log_good, -500, 500)))
    return LabelModel(float(share), on_bad, on_good, dict(zip(patterns, good.tolist())))


def _features(texts: Texts) -> tuple[Words, list[np.ndarray]]:
    """Per word, hashed features: its shape with the last one's, its ending, and whether it repeats the last."""
    words = texts.words()
    hashes, data = words.hashes(), texts.data
    size = words.ends - words.starts
    second = data[np.minimum(words.starts + 1, words.ends - 1)]
    same = same_as_before(words, hashes).astype(np.uint64)
    shape = _KIND[data[words.starts]]
    for part in (_KIND[second], _KIND[data[words.ends - 1]], _KIND[data[np.maximum(words.ends - 2, words.starts)]],
                 np.minimum(size, 15).astype(np.uint64) >> np.uint64(2), same):
        shape = shape * np.uint64(8) + part
    before = np.append(np.uint64(0), shape[:-1])[: len(shape)]
    ending = texts.span_hashes(np.maximum(words.ends - 3, words.starts), words.ends)
    mask = np.uint64(FEATURES - 1)
    return words, [(mixed(shape * np.uint64(0x1000003) + before) & mask).astype(np.int64),
                   (mixed(shape + np.uint64(1)) & mask).astype(np.int64), (ending & mask).astype(np.int64),
                   (mixed(same + np.uint64(77)) & mask).astype(np.int64)]


def _fit_scorer(rows: np.ndarray, features: np.ndarray, values: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression on sparse rows by adaptive gradient steps; the last weight is the bias."""
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    for _ in range(150):
        margin = np.bincount(rows, weights=weights[features] * values, minlength=len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - target
        gradient = np.append(np.bincount(features, weights=error[rows] * values, minlength=FEATURES), error.sum()) / len(target)
        gradient[:-1] += 1e-6 * weights[:-1]
        squares += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squares)
    return weights


def train_scorer(labelled: DataFrame) -> np.ndarray:
    """Weights fitted on ``text`` and ``good``, a probability, in parallel parts that are averaged."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, features, values, targets, n = [], [], [], [], 0
        for batch in batches:
            target = batch.column(1).to_numpy()
            for first, end, texts in text_blocks(batch.column(0), MEASURED_BYTES):
                words, found = _features(texts)
                row = np.tile(words.rows(), len(found))
                keys, times = np.unique(row * FEATURES + np.concatenate(found), return_counts=True)
                rows.append(keys // FEATURES + n)
                features.append(keys % FEATURES)
                values.append(times / np.maximum(words.counts(), 1)[keys // FEATURES])
                targets.append(target[first:end])
                n += end - first
        if n:
            weights = _fit_scorer(*map(np.concatenate, (rows, features, values, targets)))
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([n])], ["weights", "n"])

    parts = labelled.select("text", "good").repartition(GROUPS, F.xxhash64("text")).mapInArrow(
        fit, "weights binary, n long").collect()
    if not parts:
        return np.zeros(FEATURES + 1)
    return np.average([np.frombuffer(p["weights"]) for p in parts], axis=0, weights=[p["n"] for p in parts])


def classify(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality (0 to 1), and ``kept`` (score at least 0.5).

    The labellers vote on every document.  The scorer is fitted on at most about
    ``TRAINING_ROWS`` of them and judges every whole text.  A text that is null or
    has no words scores 0.
    """
    voted = votes(docs.select(F.col(text).alias("text")).withColumn("pick", F.xxhash64("text")), ["pick"])
    counts = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}  # at most 3 ** labellers
    model = fit_labellers(counts)
    weights = np.zeros(FEATURES + 1)
    if counts:
        below = min(TRAINING_ROWS * 2**64 // sum(counts.values()), 2**64 - 1) - 2**63  # of all hashes, however few
        chosen = F.xxhash64(text) <= F.lit(below)
        sample = docs.where(chosen & F.col(text).isNotNull()).select(F.col(text).alias("text")).distinct()
        good = F.create_map(*[F.lit(x) for item in model.posteriors.items() for x in item])
        sample = votes(sample.withColumn("body", F.col("text")), ["body"])
        weights = train_scorer(sample.select(F.col("body").alias("text"), good[F.col("votes")].alias("good")))

    def score(texts: Texts) -> dict[str, object]:
        words, found = _features(texts)
        n = words.counts()
        total = words.sums(sum(weights[f] for f in found))
        chance = 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + weights[-1], -50, 50)))
        return {"score": np.where(n > 0, chance, 0.0)}

    return map_texts(docs, text, keep, "score double", score).withColumn("kept", F.col("score") >= 0.5)
