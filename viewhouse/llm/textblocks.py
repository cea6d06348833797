"""Array views of many texts at once: words, lines, shingles and their hashes.

Python tasks see the texts of an Arrow batch as one byte buffer with row
offsets.  The helpers here find words and hash spans over the whole buffer with
array operations, so no Python code runs per word.  Blocks are a few megabytes
(or one text, if longer), which bounds the memory of a task by its longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BLOCK_BYTES = 2_000_000
MEASURED_BYTES = 500_000  # a block that is only measured gains nothing from being larger
BLOCK_ROWS = 1 << 16

ROW = "__row"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n``, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK_BYTES:  # a very long text's table goes with its block
            _powers[base] = table
    return table[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the spans ``starts[i] : starts[i] + lengths[i]``, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class Texts:
    """Some texts as one buffer: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_starts(self) -> np.ndarray:
        """Mask of the bytes at which a row begins."""
        mask = np.zeros(len(self.data) + 1, bool)
        mask[self.offsets] = True
        return mask

    def words(self) -> Words:
        """Runs of bytes other than ASCII white space, never across rows."""
        solid = ~_SPACE[self.data]
        breaks = self.row_starts()
        edge = np.ones(len(solid) + 1, bool)
        edge[1:-1] = ~solid[:-1]
        starts = np.flatnonzero(solid & (edge | breaks)[:-1])
        edge[:-1][1:] = ~solid[1:]
        ends = np.flatnonzero(solid & np.append((edge | breaks)[1:-1], True)[: len(solid)]) + 1
        return Words(self, starts, ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines (split at newlines) of every non-empty row."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        breaks = np.flatnonzero(self.data == 10)
        rows = np.unique(self.offsets[:-1][np.diff(self.offsets) > 0])
        starts = np.union1d(rows, breaks + 1)
        is_row_end = np.isin(starts, rows, assume_unique=True)
        # a newline that ends its row begins an empty last line: it holds no word
        starts = starts[(starts < len(self.data)) | is_row_end]
        ends = np.append(starts[1:], len(self.data))
        ends = np.where((ends > starts) & (self.data[ends - 1] == 10), ends - 1, ends)
        return starts, ends

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes wherever they lie."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * _power_table(_BASE, n), out=self._sums[1:])
        inverse = _power_table(pow(_BASE, -1, 2**64), n + 1)
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def sums(self, mask: np.ndarray) -> np.ndarray:
        """Per row, how many bytes ``mask`` marks."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return np.diff(total[self.offsets])


class Words:
    """Word spans of a block, in order of rows and positions."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts, self.starts, self.ends = texts, starts, ends
        self.first = np.searchsorted(starts, texts.offsets)  # first word of each row

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Number of words of each row."""
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row each word lies in."""
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def hashes(self) -> np.ndarray:
        return self.texts.span_hashes(self.starts, self.ends)

    def windows(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside a row."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.first[1:], self.counts())  # end of the word's row
        begins = np.flatnonzero(np.arange(n) + size <= last[:n])
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + hashes[i : i + n]
        return begins, mixed(total[begins])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per row, the sum of one value per word."""
        total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.first])


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES,
                lower: bool = False) -> Iterator[tuple[int, int, Texts]]:
    """Split a string column into blocks: first row, end row and their texts (null: empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        end = min(max(end, first + 1), first + BLOCK_ROWS, len(column))
        yield first, end, Texts(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first], lower)
        first = end


def map_texts(docs: DataFrame, text: str, keep: list[str], schema: str,
              measure: Callable[[Texts], dict[str, object]], lower: bool = False) -> DataFrame:
    """Add measured columns to ``keep`` columns of ``docs``, one block of texts at a time.

    ``schema`` lists the new columns; ``measure`` returns one array of values per
    new column.  If it also returns ``ROW``, the values belong to those rows of the
    block, so a text may give none or many.  Other columns never reach Python.
    """
    kept_text = text in keep and isinstance(docs.schema[text].dataType, StringType)  # then it is sent once
    named = docs.select(*[F.col(c) for c in keep], *([] if kept_text else [F.col(text).cast("string").alias("__text")]))
    at = keep.index(text) if kept_text else len(keep)
    out = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep] + [schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_blocks(batch.column(at), MEASURED_BYTES, lower):
                found = measure(texts)
                kept = [batch.column(i).slice(first, end - first) for i in range(len(keep))]
                if ROW in found:
                    rows = pa.array(found.pop(ROW))
                    kept = [column.take(rows) for column in kept]
                yield pa.RecordBatch.from_arrays(
                    kept + [v if isinstance(v, pa.Array) else pa.array(v) for v in found.values()],
                    keep + list(found))

    return named.mapInArrow(run, out)
