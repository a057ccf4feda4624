"""Vectorised word handling for Arrow batches of texts.

Words are the runs of bytes other than the six ASCII white-space characters
(tab, newline, vertical tab, form feed, carriage return, space); A-Z can be
folded to lower case.  A word is represented by a 64-bit hash, so that the
work over a batch is array arithmetic instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes handled at once; a longer text is cut at white space while its words are hashed.
PIECE = 1 << 20
#: Rows whose results a task holds at once.
ROWS = 512
BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``.

    Spark's batches can hold thousands of long texts.  What is made from them is
    passed on in small parts, so that a task's memory doesn't follow their size.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_runs(column: pa.Array, size: int = PIECE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``size`` bytes: first row, end row, bytes, offsets of the rows."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        def powers(base: int) -> np.ndarray:
            factors = np.full(size + 1, base, dtype=np.uint64)
            factors[0] = 1
            return np.cumprod(factors)

        _POWERS[size] = powers(BASE), powers(pow(BASE, -1, 1 << 64))
    return _POWERS[size]


def _piece_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word; a word never crosses one of ``offsets``."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.empty_like(word), np.empty_like(word)
    before[0], before[1:] = False, word[:-1]
    after[-1], after[:-1] = False, word[1:]
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    power, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a run of texts: hashes, starts, ends, and the index of each text's first word (one more at the end)."""
    found, at = [], 0
    while at < len(data):
        end = len(data)
        if end - at > 2 * PIECE:
            spaces = np.flatnonzero(SPACE[data[at + PIECE:]][:PIECE])
            if not len(spaces):
                spaces = np.flatnonzero(SPACE[data[at + PIECE:]])
            end = at + PIECE + int(spaces[0]) if len(spaces) else end
        piece = data[at:end]
        inside = offsets[(offsets >= at) & (offsets <= end)] - at
        h, s, e = _piece_words(LOWER[piece] if lower else piece, inside)
        found.append((h, s + at, e + at))
        at = end
    if not found:
        found = [_piece_words(data, offsets)]
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words (len(hashes) - width + 1 of them)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(BASE) + hashes[k:k + n]
    return mix(out)


def signed(x: np.ndarray) -> np.ndarray:
    """Hashes as the signed longs that Spark stores."""
    return x.view(np.int64)


def identified(docs: DataFrame) -> DataFrame:
    """doc_id and text of every document, each id once.

    Rows without an id are left out, repeated rows count once, and of several
    texts under one id the greatest counts.  Texts are only moved between tasks
    if an id does occur again, which the ids alone tell.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    if rows.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return rows
    return rows.groupBy("doc_id").agg(F.max("text").alias("text"))
