"""Quality rules kept as a ledger: measure once, decide by bit masks.

Every rule is evaluated once per document.  The ledger row holds the
measurements and one failure bit per rule, so a policy is only a mask: new
policy versions, and what each rule contributes to one, need no text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewhouse.llm.textblocks import Texts, Words, map_texts

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 256)]] = True  # one per letter, two-byte letters included

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_letters", "n_capitals", "n_same_neighbours"]


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails``, SQL over the measurements, is true."""

    bit: int
    name: str
    fails: str


# Bits are never reused: a ledger written by an earlier version stays readable.
RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 15 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "capitals", "100 * n_capitals > 40 * n_letters"),
    Rule(5, "word_length", "word_chars > 25 * n_words or word_chars < 2 * n_words"),
    Rule(6, "same_neighbours", "100 * n_same_neighbours > 25 * n_words"),
)

# Policy versions: which rules reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "capitals"),
    "v2": ("few_words", "repeated_windows", "symbols", "repeated_lines", "capitals", "word_length",
           "same_neighbours"),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The failure bits of the named rules."""
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return sum(bits[name] for name in rules)


def _covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words beginning at ``starts``."""
    begun = np.zeros(n + 1, np.int32)
    np.cumsum(np.bincount(starts, minlength=n), out=begun[1:])
    word = np.arange(n)
    return begun[word + 1] > begun[np.maximum(word + 1 - size, 0)]


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over (row, hash) pairs in order: those found twice or more, and those found before."""
    keys = hashes ^ (rows.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    any_copy = again.copy()
    any_copy[order[:-1][same]] = True
    return any_copy, again


def same_as_before(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Mask of the words that equal the word before them in their text."""
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][words.counts() > 0]] = False
    return same


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measurements of each text; see ``ledger`` for their meaning."""
    words = texts.words()
    hashes = words.hashes()
    rows = words.rows()
    begins, windows = words.windows(8, hashes)
    any_copy, _ = _repeated(rows[begins], windows)
    repeat = _covered(begins[any_copy], 8, len(words))
    starts, ends = texts.lines()
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_rows = np.searchsorted(texts.offsets, starts, "right") - 1
    _, seen = _repeated(line_rows, texts.span_hashes(starts, ends))
    n = len(texts)
    first_bytes = (texts.data & 0xC0) != 0x80  # one per code point
    chars = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(first_bytes, out=chars[1:])
    return {
        "n_words": words.counts().astype(np.int64),
        "word_chars": words.sums(chars[words.ends] - chars[words.starts]),
        "n_symbols": texts.sums(_SYMBOL[texts.data]),
        "n_lines": np.bincount(line_rows, minlength=n).astype(np.int64),
        "n_dup_lines": np.bincount(line_rows[seen], minlength=n).astype(np.int64),
        "n_repeat_words": words.sums(repeat),
        "n_letters": texts.sums(_LETTER[texts.data]),
        "n_capitals": texts.sums(_UPPER[texts.data]),
        "n_same_neighbours": words.sums(same_as_before(words, hashes)),
    }


def ledger(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """One row per document: ``keep`` columns, measurements and ``failures``, a bit per rule.

    Words are runs of characters other than ASCII white space; ``n_symbols``
    counts ``#*$%&|<>``; ``n_dup_lines`` counts lines with a word that equal an
    earlier line; ``n_repeat_words`` counts words inside 8-word windows that
    occur twice or more in the text.  A null or empty text measures zero
    everywhere and so fails ``few_words``.
    """
    measured = map_texts(docs, text, keep, ", ".join(f"{m} long" for m in MEASURES), measure)
    failures = F.lit(0).cast("long")
    for rule in RULES:
        failures = failures.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(0).cast("long"))
    return measured.withColumn("failures", failures)


def passes(policy: str, failures: str = "failures") -> Column:
    """True where the policy keeps the document."""
    return F.col(failures).bitwiseAND(F.lit(mask_of(POLICIES[policy])).cast("long")) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule adds to a policy: documents it rejects, and those only it rejects.

    Returns rule, n_failed, n_only (kept if the rule were dropped).  The ledger
    is first counted by failure pattern, of which there are few, so the rules
    are compared on those counts.
    """
    mask = F.lit(mask_of(POLICIES[policy])).cast("long")
    patterns = entries.groupBy(F.col("failures").bitwiseAND(mask).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
                      for r in RULES if r.name in POLICIES[policy]])
    each = patterns.select("failed", "n", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"))
