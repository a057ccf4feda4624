"""Score texts by logistic context mixing over a word-count model.

A word is coded in two steps.  Eight binary decisions name its class, which
comes from its first and last letters; then the word is drawn from its class
by how often it followed the word before it, smoothed by its own count.
Several predictors, each a table of counts behind a hashed context of earlier
classes, guess every decision.  Their guesses are added up in the logistic
domain with weights that the place in the decision tree selects, and each text
keeps adjusting the weights to itself as it is read.  The result is a proper
probability of the text, and so its bits per byte.

Word counts, word contexts, class contexts and the starting weights are all
learnt from every training text.  The tables of the classes have a fixed size.
Words and word contexts grow with the texts, and a corpus has nearly as many
contexts as words.  So texts are dealt into packs, and a pack sends each of its
words and contexts once, as sorted hashes, to the task that adds up that range
of hashes.  The totals come back in the same order, without the hashes.
``token_rows``, ``pair_counts`` and ``context_gains`` give the same numbers as
plain tables, to look into a model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.llm.languages import fold
from finlens.llm.texts import LOWER, identified, mix, signed, text_runs, words
from finlens.session import shared_dir
from finlens.sources.tables import Tables

BITS = 8
CLASSES = 1 << BITS
#: The nodes of the decision tree on the way to each class.  Node 1 is the root, and node 2m + bit follows node m.
NODES = (np.arange(CLASSES)[:, None] + CLASSES) >> (BITS - np.arange(BITS))
#: For each class and decision, -1 if the bit is a one and 1 if not.
SIGNS = (1 - 2 * ((np.arange(CLASSES)[:, None] >> (BITS - 1 - np.arange(BITS))) & 1)).astype(np.float32)
#: Slots of each context table; every slot holds a count for each class.
SLOTS = (1, 256, 256, 256, 4096)
CELLS = sum(SLOTS) * CLASSES
#: Cells that travel together while the tables of all tasks are added up.
BLOCK = 1 << 14
#: Words of a text between two adjustments of its weights, once it has had as many; before, they follow its 1st, 2nd, 4th, 8th ... word.
STRIDE = 128
#: Adjustments after fewer words than this are made smaller in proportion.
STEADY = 16
#: How many sightings of a context the single-word counts are worth.
PRIOR = 2.0
#: The key of the end of a text, which is also its class.
END = 0
#: Bytes of text in a pack.
PACK = 8 << 20
#: The low bits of a context's hash tell the word; the others are those of its group.
WORD_BITS = np.uint64(24)


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, class and text number of every token of a run: each text's words and then one end.

    The low eight bits of a key are the word's class.
    """
    hashes, starts, ends, first = words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    low = LOWER[data].astype(np.uint64) if len(data) else np.zeros(1, np.uint64)
    begin = low[starts] * np.uint64(256) + low[np.minimum(starts + 1, ends - 1)]
    final = low[ends - 1] * np.uint64(256) + low[np.maximum(ends - 2, starts)]
    kind = (mix(begin + np.uint64(7)) & np.uint64(15)) * np.uint64(16) + (mix(final + np.uint64(9)) & np.uint64(15))
    keys = (hashes & ~np.uint64(CLASSES - 1)) | kind
    at = first[1:]
    return np.insert(keys, at, np.uint64(END)), np.insert(kind.astype(np.int64), at, END), np.insert(text, at, np.arange(len(offsets) - 1))


def context_cells(kind: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each context and token, the first cell of the slot that its earlier classes select."""
    def back(k: int) -> np.ndarray:
        out = np.zeros(len(kind), dtype=np.int64)
        out[k:] = np.where(text[k:] == text[:-k], kind[:-k], 0) if len(kind) > k else 0
        return out

    one, two, three = back(1), back(2), back(3)
    both = (mix((one * CLASSES + two).astype(np.uint64)) & np.uint64(SLOTS[4] - 1)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(SLOTS)[:-1]])
    return (np.stack([np.zeros(len(kind), dtype=np.int64), one, two, three, both]) + starts[:, None]) * CLASSES


def word_contexts(keys: np.ndarray, kind: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, a hash of the word before it with the token's class (its group), and one of the word before it with the token.

    Both begin with the same 40 bits, so about one new group in a thousand meets another's count once a billion groups are known.
    """
    before = np.full(len(keys), END + 1, dtype=np.uint64)  # what stands before a text's first word
    before[1:] = np.where(text[1:] == text[:-1], keys[:-1], before[1:])
    group = mix(mix(before + np.uint64(11)) + kind.astype(np.uint64)) >> WORD_BITS << WORD_BITS
    return group, group | (mix(keys + np.uint64(13)) >> (np.uint64(64) - WORD_BITS))


def token_rows(docs: DataFrame) -> DataFrame:
    """doc_id, word, context and n: how often each word (and the end), and each of its two contexts, occurs in each text."""
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, _, data, offsets in text_runs(batch.column("text")):
                words, kind, number = word_tokens(data, offsets)
                for context, keys in enumerate((words, *word_contexts(words, kind, number))):
                    order = np.lexsort((keys, number))
                    keys, text = keys[order], number[order]
                    new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row + text[new]]), pa.array(signed(keys[new])), pa.array(np.full(len(new), context > 0)),
                         pa.array(np.diff(np.append(new, len(keys))))], names=["doc_id", "word", "context", "n"])

    return docs.mapInArrow(run, "doc_id long, word long, context boolean, n long")


def word_counts(docs: DataFrame) -> DataFrame:
    """word and c: how often each word occurs in all texts together."""
    def run(batches):
        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column("text"), 1 << 22):
                keys, n = np.unique(word_tokens(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("c"))


def pair_counts(docs: DataFrame) -> DataFrame:
    """pair, group, word and c: how often each word follows each other word, in all texts together.

    ``group`` stands for the word before and the class of the word.
    """
    def run(batches):
        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column("text"), 1 << 22):
                keys, kind, text = word_tokens(data, offsets)
                group, pair = word_contexts(keys, kind, text)
                pair, at, n = np.unique(pair, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(signed(x)) for x in (pair, group[at], keys[at])), pa.array(n)],
                                                 names=["pair", "group", "word", "n"])

    return (docs.select("text").mapInArrow(run, "pair long, group long, word long, n long")
            .groupBy("pair").agg(F.first("group").alias("group"), F.first("word").alias("word"), F.sum("n").alias("c")))


def context_gains(pairs: DataFrame, counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """word (a context's hash) and gain: what each context adds to the log10 probability of drawing a word from its class.

    With q the probability by single-word counts, a word seen c times after
    the one before it, whose class was seen g times there, has the probability
    (c + PRIOR q) / (g + PRIOR).  That is q times a factor of the pair and a
    factor of the group, and a context that was never seen has the factor 1.
    """
    words = counts.withColumn("kind", F.col("word").bitwiseAND(CLASSES - 1)).join(F.broadcast(sizes), "kind")
    words = words.select("word", ((F.col("c") + 1) / (F.col("size") + 1)).alias("q"))
    return (pairs.join(words, "word").select(F.col("pair").alias("word"), F.log10(1 + F.col("c") / (PRIOR * F.col("q"))).alias("gain"))
            .unionAll(pairs.groupBy("group").agg((-F.log10(1 + F.sum("c") / PRIOR)).alias("gain"))))


def context_gain(pair: np.ndarray, group: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The gains of ``context_gains`` for tokens whose pair and group were seen so often."""
    return np.log10(1 + pair / (PRIOR * q)) - np.log10(1 + group / PRIOR)


def context_counts(docs: DataFrame) -> np.ndarray:
    """The context tables over all texts: every task counts its own, and their blocks are added by number."""
    def run(batches):
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column("text")):
                _, kind, text = word_tokens(data, offsets)
                for cells in context_cells(kind, text):
                    total += np.bincount(cells + kind, minlength=CELLS)
        blocks = np.pad(total, (0, -CELLS % BLOCK)).reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[b].tobytes() for b in used], pa.binary())], names=["block", "counts"])

    def add(blocks):
        total, number = np.zeros(BLOCK, dtype=np.int64), None
        for batch in blocks:
            for number, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                total += np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([total.tobytes()], pa.binary())], names=["block", "counts"])

    schema = "block long, counts binary"
    out = np.zeros(-(-CELLS // BLOCK) * BLOCK, dtype=np.int64)
    for row in docs.select("text").mapInArrow(run, schema).groupBy("block").applyInArrow(lambda t: pa.Table.from_batches(add(t.to_batches())), schema).collect():
        out[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], dtype=np.int64)
    return out[:CELLS]


def guesses(counts: np.ndarray) -> np.ndarray:
    """For every cell, the log-odds of a one at each decision that leads to its class, smoothed towards even odds."""
    level = counts.reshape(-1, CLASSES).astype(np.float64)
    tree = np.zeros_like(level, dtype=np.float32)
    for depth in range(BITS - 1, -1, -1):
        pair = level.reshape(len(level), -1, 2)
        tree[:, 1 << depth:2 << depth] = np.log((pair[:, :, 1] + 0.4) / (pair[:, :, 0] + 0.4))
        level = pair.sum(axis=2)
    return tree[:, NODES].reshape(-1, BITS)


def decisions(kind: np.ndarray, cells: np.ndarray, tree: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every context's guess at each decision that names a token's class, and its weight there: (tokens, contexts, bits)."""
    return np.take(tree, (cells + kind).T, axis=0), np.take(weights[NODES].transpose(0, 2, 1), kind, axis=0)


def errors(kind: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By how much each bit exceeds its probability under the log-odds, and the odds against the bit."""
    signs = np.take(SIGNS, kind, axis=0)
    against = np.exp(signs * odds, dtype=np.float64)
    return -signs * (1 - 1 / (1 + against)).astype(np.float32), against


def class_scores(kind: np.ndarray, text: np.ndarray, tree: np.ndarray, weights: np.ndarray, rate: float = 0.5) -> np.ndarray:
    """Log10 probability of each text's classes.

    A text's own factors multiply the weights.  They start at 1 and follow the
    errors of the words read so far, from the first word on.
    """
    n = int(text[-1]) + 1 if len(text) else 0
    out, own = np.zeros(n), np.ones((n, len(SLOTS)), dtype=np.float32)
    first = np.searchsorted(text, np.arange(n))
    cells, place = context_cells(kind, text), np.arange(len(text)) - first[text]
    turn = np.where(place < STRIDE, np.frexp(place)[1], place // STRIDE + STRIDE.bit_length() - 1)
    order = np.argsort(turn, kind="stable")
    cuts = np.searchsorted(turn[order], np.arange(turn.max(initial=0) + 2))
    for a, b in zip(cuts[:-1], cuts[1:]):
        near, steps = [], []
        for at in np.array_split(order[a:b], max(1, (b - a) >> 12)):
            part, weight = decisions(kind[at], cells[:, at], tree, weights)
            part *= weight
            error, against = errors(kind[at], np.einsum("tcb,tc->tb", part, own[text[at]]))
            out -= np.bincount(text[at], weights=np.log10(1 + against).sum(axis=1), minlength=n)
            steps.append(np.einsum("tcb,tb->tc", part, error))
        step, at = np.concatenate(steps), order[a:b]
        near, begin = np.unique(text[at], return_index=True)
        count = np.diff(np.append(begin, len(at)))
        own[near] += rate * np.add.reduceat(step, begin, axis=0) / (np.maximum(count, STEADY)[:, None] * BITS)
    return out


def fit_weights(docs: DataFrame, tree, rate: float = 0.02) -> np.ndarray:
    """Starting weights for each node and context, learnt online from all texts; ``tree`` is a broadcast table of guesses.

    Every task learns from its own texts, and the weights of all tasks are
    averaged in proportion to their tokens.
    """
    shape = CLASSES, len(SLOTS)

    def run(batches):
        weights, tokens = np.full(shape, 0.3), 0
        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column("text"), 1 << 14):
                _, kind, text = word_tokens(data, offsets)
                cells, order = context_cells(kind, text), np.argsort(kind.astype(np.uint8), kind="stable")
                kind = kind[order]
                guess, weight = decisions(kind, cells[:, order], tree.value, weights.astype(np.float32))
                error, _ = errors(kind, np.einsum("tcb,tcb->tb", guess, weight))
                # The steps of a class are added up first, then those of the classes that pass a node.
                begin = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
                step = np.add.reduceat(guess * error[:, None, :], begin, axis=0)
                flat, count = NODES[kind[begin]].ravel(), np.diff(np.append(begin, len(kind)))
                seen = np.maximum(np.bincount(flat, weights=np.repeat(count, BITS), minlength=CLASSES), 20)
                for c in range(len(SLOTS)):
                    weights[:, c] += rate * np.bincount(flat, weights=step[:, c].ravel(), minlength=CLASSES) / seen
                tokens += len(kind)
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(weights.size)), pa.array(weights.ravel() * tokens), pa.array(np.full(weights.size, tokens))],
                                             names=["place", "weight", "tokens"])

    out = np.full(shape, 0.3, dtype=np.float32)
    rows = docs.select("text").mapInArrow(run, "place long, weight double, tokens long").groupBy("place")
    for row in rows.agg((F.sum("weight") / F.sum("tokens")).alias("weight")).collect():
        out.flat[row["place"]] = row["weight"]
    return out


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 as compressed bytes: first the lowest byte of each, then the next, so that small ones take little room."""
    data = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


def pack_tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, context hash, class and text number of every token of a pack."""
    found = []
    for row, _, data, offsets in text_runs(texts.column("text").combine_chunks()):
        keys, kind, text = word_tokens(data, offsets)
        found.append((keys, word_contexts(keys, kind, text)[1], kind, text + row))
    return tuple(np.concatenate(x) for x in zip(*found))


def hash_counts(texts: DataFrame, bits: int) -> DataFrame:
    """pack, context, range, hashes and n: how often each word and each context occurs in the texts of a pack to learn from.

    Words and contexts that only other texts hold are listed with 0.  A range
    holds the hashes with the same first ``bits`` bits; of sorted hashes, the
    differences are packed.
    """
    def run(texts: pa.Table) -> pa.Table:
        *both, _, text = pack_tokens(texts)
        learn, rows = texts.column("learn").to_numpy()[text], []
        for context, hashes in enumerate(both):
            found, at = np.unique(hashes, return_inverse=True)
            n = np.bincount(at, weights=learn, minlength=len(found))
            cuts = np.searchsorted(found >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            rows += [(context > 0, k, packed(np.diff(found[cuts[k]:cuts[k + 1]], prepend=np.uint64(0))), packed(n[cuts[k]:cuts[k + 1]]))
                     for k in np.flatnonzero(np.diff(cuts)).tolist()]
        context, place, hashes, n = zip(*rows)
        return pa.table({"pack": pa.array([texts.column("pack")[0].as_py()] * len(rows), pa.int64()), "context": context, "range": place,
                         "hashes": pa.array(hashes, pa.binary()), "n": pa.array(n, pa.binary())})

    return texts.groupBy("pack").applyInArrow(run, "pack long, context boolean, range long, hashes binary, n binary")


def hash_totals(counts: DataFrame) -> DataFrame:
    """pack, context, range, c and g: the counts of all packs together, in the order of each pack's hashes.

    ``c`` counts the word or context, and ``g`` a context's whole group.
    """
    def run(parts: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpacked(x), dtype=np.uint64) for x in parts.column("hashes").to_pylist()]
        hashes, n = np.concatenate(lists), np.concatenate([unpacked(x) for x in parts.column("n").to_pylist()])
        order = np.argsort(hashes, kind="stable")
        hashes, n = hashes[order], n[order]

        def total(keys: np.ndarray) -> list[bytes]:
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            out = np.empty_like(n)
            out[order] = np.repeat(np.add.reduceat(n, new), np.diff(np.append(new, len(keys))))
            return [packed(x) for x in np.split(out, np.cumsum([len(x) for x in lists])[:-1])]

        c = total(hashes)
        g = total(hashes >> WORD_BITS) if parts.column("context")[0].as_py() else [None] * len(c)
        return parts.select(["pack", "context", "range"]).append_column("c", pa.array(c, pa.binary())).append_column("g", pa.array(g, pa.binary()))

    return counts.groupBy("context", "range").applyInArrow(run, "pack long, context boolean, range long, c binary, g binary")


def score_texts(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``training``.

    ``training`` is a table, or a condition on doc_id that picks the texts to
    learn from among ``docs``; then each text is counted and scored together.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (log10 probability by smoothed counts
    alone), score (by the whole model) and bits_per_byte.  A NULL text is
    empty: it has an end only.  Rows without an id are left out, and repeated
    rows are one text, among those to learn from too.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = identified(docs)
    if isinstance(training, Column):
        texts = docs.withColumn("learn", training.cast("double")).withColumn("scored", F.lit(True))
        training = docs.filter(training)
    else:
        training = identified(training)
        texts = (docs.withColumn("learn", F.lit(0.0)).withColumn("scored", F.lit(True))
                 .unionByName(training.withColumn("learn", F.lit(1.0)).withColumn("scored", F.lit(False))))
    kinds = (word_counts(training).groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("kind"))
             .agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).collect())
    tokens, vocabulary = sum(r["c"] for r in kinds), sum(r["v"] for r in kinds)
    floor = np.log10(tokens + vocabulary + 1)
    sizes = np.zeros(CLASSES)
    for r in kinds:
        sizes[r["kind"]] = r["c"] + r["v"]
    share = np.log10(sizes + 1) - floor
    tree = spark.sparkContext.broadcast(guesses(context_counts(training)))
    weights = spark.sparkContext.broadcast(fit_weights(training, tree))

    def run(texts: pa.Table, totals: pa.Table) -> pa.Table:
        words, contexts, kind, text = pack_tokens(texts)
        totals = totals.sort_by("range")

        def counts(hashes: np.ndarray, context: bool, *names: str) -> list[np.ndarray]:
            own, at = totals.filter(pc.equal(totals.column("context"), context)), np.unique(hashes, return_inverse=True)[1]
            return [np.concatenate([unpacked(x) for x in own.column(name).to_pylist()])[at].astype(np.float64) for name in names]

        (c,), (pair, group) = counts(words, False, "c"), counts(contexts, True, "c", "g")
        base = np.bincount(text, weights=np.log10(c + 1) - floor)
        gain = np.bincount(text, weights=context_gain(pair, group, (c + 1) / (sizes[kind] + 1)) - share[kind])
        score = base + gain + class_scores(kind, text, tree.value, weights.value)
        n_bytes = pc.fill_null(pc.binary_length(texts.column("text")), 0).to_numpy()
        out = pa.table({"doc_id": texts.column("doc_id"), "n_tokens": np.bincount(text), "n_known": np.bincount(text, weights=c > 0).astype(np.int64),
                        "base_score": base, "score": score, "bits_per_byte": -score / np.log10(2) / np.maximum(n_bytes, 1)})
        return out.filter(texts.column("scored"))

    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first()["size"]
    texts = texts.withColumn("pack", F.pmod(F.xxhash64("doc_id"), F.lit(size // PACK + 1)))
    totals = hash_totals(hash_counts(texts, max(1, (size // PACK).bit_length())))
    return (texts.groupBy("pack").cogroup(totals.groupBy("pack"))
            .applyInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double, bits_per_byte double")
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte"))


def text_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learnt from the six of seven folds that are not held out."""
    held_out = fold("doc_id", 7) == 2
    return (score_texts(Tables(spark, sf_dir).documents, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"))
