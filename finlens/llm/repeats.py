"""Remove long passages that occur more than once anywhere in a collection.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere
goes.  Sorting all suffixes would tell which strings repeat; here suffixes are
sampled and their classes refined instead:

1. Each start of such a string is tied to an anchor, the position with the
   smallest hash among the next ``SPAN`` positions.  Equal strings have their
   anchors at the same place, so starts with one anchor form a run.
2. Anchors are grouped by the text that follows them.  Only there can strings
   repeat.  If the whole run of starts has the same surrounding text at two
   anchors, all of its strings repeat.
3. Where surroundings differ, the strings of the run are compared one by one.

Grouping is by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.llm.texts import BASE, PIECE, _powers, identified, mix, signed, text_runs
from finlens.session import new_work_path, shared_dir
from finlens.sources.tables import Tables

LENGTH = 400
#: Starts among which an anchor is chosen.
SPAN = 192
#: Bytes hashed at each position to choose anchors.
GRAM = 8


class RangeHashes:
    """Hashes of any ranges of a byte string, from one pass over it."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def pieces(data: np.ndarray, offsets: np.ndarray, length: int):
    """A run of texts, or a very long text in parts that overlap by ``length`` - 1 bytes: first byte, bytes, offsets."""
    if len(data) <= 4 * PIECE:
        yield 0, data, offsets
        return
    for at in range(0, max(1, len(data) - length + 1), PIECE):
        part = data[at:at + PIECE + length - 1]
        yield at, part, np.array([0, len(part)])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, span: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with a common anchor: text number, first start, last start, hash after the anchor, hash of the run."""
    size = np.diff(offsets)
    if len(data) < length or size.max(initial=0) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    ranges = RangeHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    # The place sits in the low bits, so a minimum names it; the last of equal grams wins.
    low = np.uint64((1 << 24) - 1)
    best = (ranges(at, at + GRAM) & ~low) | (low - at.astype(np.uint64))
    width = 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    text = np.repeat(np.arange(len(size)), size)
    starts = np.flatnonzero(np.arange(len(data)) + length <= np.repeat(offsets[1:], size))
    anchor = (low - (best[starts] & low)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[starts[1:]] != text[starts[:-1]])))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    anchor = anchor[new]
    after = ranges(anchor, anchor + length - span + 1)
    whole = ranges(first, last + length) ^ mix((anchor - first).astype(np.uint64) + np.uint64(BASE))
    return text[first], first, last, after, whole


def anchor_runs(docs: DataFrame, length: int = LENGTH, span: int = SPAN) -> DataFrame:
    """doc_id, first, last, after, whole: the runs of ``anchors`` for every text."""
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, _, data, offsets in text_runs(batch.column("text")):
                for shift, part, inside in pieces(data, offsets, length):
                    text, first, last, after, whole = anchors(part, inside, length, span)
                    begin = inside[text] - shift
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row + text]), pa.array(first - begin, pa.int64()), pa.array(last - begin, pa.int64()),
                         pa.array(after.view(np.int64)), pa.array(whole.view(np.int64))], names=["doc_id", "first", "last", "after", "whole"])

    return docs.mapInArrow(run, "doc_id long, first long, last long, after long, whole long")


def single_strings(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, start and the hash ``string`` of each string that starts in the ranges ``open`` of a text."""
    def run(batches):
        for batch in batches:
            for name, text, ranges in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("open").to_pylist()):
                if not ranges:
                    continue
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                for r in ranges:
                    part = data[r["first"]:r["last"] + length]
                    at = np.arange(r["last"] - r["first"] + 1)
                    found = RangeHashes(part)(at, at + length)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), name)), pa.array(at + r["first"]), pa.array(signed(found))],
                                                     names=["doc_id", "start", "string"])

    return texts.mapInArrow(run, "doc_id long, start long, string long")


def without_ranges(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside ``ranges`` (start, end), and the number of separate stretches removed."""
    out, at, spans, reached = [], 0, 0, -1
    for start, end in sorted(ranges):
        if start > reached:
            out.append(data[at:start])
            spans += 1
        reached = max(reached, end)
        at = max(at, end)
    return b"".join([*out, data[at:]]), spans


def remove_repeats(docs: DataFrame, length: int = LENGTH, span: int = SPAN) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` (the remaining bytes) of every text with a repeated string.

    Texts are UTF-8 bytes; a cut may fall inside a character.  doc_id must be
    unique.  Texts that don't appear in the result keep all their bytes.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    group, variant = Window.partitionBy("after"), Window.partitionBy("after", "whole")
    runs = (anchor_runs(docs, length, span)
            .withColumn("same", F.count(F.lit(1)).over(variant)).withColumn("near", F.count(F.lit(1)).over(group)).filter("near > 1")
            .withColumn("at", F.row_number().over(variant.orderBy("doc_id", "first"))))
    # A run repeats as a whole, or has to be looked into; of equal runs, one stands for all when others are compared with it.
    marked = (runs.select("doc_id", F.struct("first", "last").alias("r"), (F.col("same") > 1).alias("repeats"),
                          ((F.col("near") > F.col("same")) & (F.col("at") == 1)).alias("opened"))
              .filter("repeats OR opened").groupBy("doc_id")
              .agg(F.collect_list(F.when(F.col("repeats"), F.col("r"))).alias("closed"), F.collect_list(F.when(F.col("opened"), F.col("r"))).alias("open")))
    path = new_work_path(spark, "repeated_texts")
    docs.join(marked, "doc_id").write.parquet(path)
    texts = spark.read.parquet(path)
    found = (single_strings(texts.select("doc_id", "text", "open"), length)
             .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("string"))).filter("n > 1")
             .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))

    def cut(batches):
        for batch in batches:
            rows = []
            for text, closed, starts in zip(batch.column("text"), batch.column("closed").to_pylist(), batch.column("starts").to_pylist()):
                data = (text.as_py() or "").encode()
                kept, spans = without_ranges(data, [(r["first"], r["last"] + length) for r in closed] + [(s, s + length) for s in starts or []])
                rows.append((len(data), len(data) - len(kept), spans, kept))
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.drop("open").join(found, "doc_id", "left").select("doc_id", "text", "closed", "starts")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").filter("n_removed > 0"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every text; a NULL text is empty.

    Rows without an id are left out, and repeated rows are one document.
    """
    docs = identified(docs)
    cut = remove_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha256"))
    return (whole.join(cut, "doc_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
                    F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256")))


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repeat_digests(Tables(spark, sf_dir).documents)
