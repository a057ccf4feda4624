"""Set-similarity join on word shingles: documents that share at least 80 % of their shingles.

The universe of shingle hashes is cut into segments, more of them for larger
sets.  Two similar sets differ in so few shingles that some segments of both
hold the same subset, so equal subsets bring candidates together.  Small sets
fill few segments; they also index each subset without one of its members,
which finds segments that differ by one.  Subsets are chosen by cost: large
ones are rare, so a document indexes its largest subsets, a few more than the
pigeonhole argument asks for, and then ignores those that turn out to be the
most frequent over all documents.  Candidates are compared on their whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.llm.texts import few_rows, mix, signed, text_runs, windows, words
from finlens.operators.components import connected_components
from finlens.session import new_work_path, shared_dir
from finlens.sources.tables import Tables

WORDS = 5
#: Bytes of text hashed at once.
PIECE = 1 << 18
#: Two sets are similar if 100 * common >= PERCENT * union.
PERCENT = 80
#: Sets below this size also index subsets without one member.
SMALL = 128
#: The columns that hold the marks of a set.
MARKS = [f"m{i}" for i in range(8)]
#: How many of a set's keys before each key are known while pairs are formed.
EARLIER = 12
#: The first keys of each set, which find most links between near copies.
FIRST = 3


def shingle_sets(column: pa.Array):
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``WORDS`` words has one shingle, all its words; one
    without words has none.
    """
    for _, _, data, offsets in text_runs(column, PIECE):
        hashes, _, _, first = words(data, offsets)
        runs = windows(hashes, WORDS)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= WORDS:
                yield np.unique(runs[start:end - WORDS + 1])
            else:
                yield windows(hashes[start:end], end - start) + np.uint64(end - start) if end > start else np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """One hash for a whole set; documents with equal sets are handled once."""
    return int(signed(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], dtype=np.uint64)))[0])


def bands(size: int) -> list[tuple[int, int]]:
    """The size bands in which a set meets similar ones, as (number, largest size).

    Band k holds the sizes from 2^k to 2^(k+1) - 1.  Two sets meet in the band
    of the smaller, so a set also enters the band below if a similar set can
    lie there.
    """
    own = size.bit_length() - 1
    return [(k, 2 ** (k + 1) - 1) for k in range(own, -1, -1) if 100 * (2 ** (k + 1) - 1) >= PERCENT * size]


def subset_keys(shingles: np.ndarray, band: int, largest: int) -> tuple[np.ndarray, int]:
    """The keys that a set indexes in a band, and how many of them it may ignore.

    ``differ`` bounds the shingles that only one of two similar sets holds.
    At most ``lost`` keys can then be missing from the other set, so among any
    lost + 1 keys chosen by an order common to all sets, one is shared.  Sets
    take their largest subsets first and index ``extra`` more than that, the
    same number throughout a band: then extra + 1 keys are shared, and one
    remains after each set has ignored its ``extra`` most frequent keys.
    """
    size = len(shingles)
    partner = largest if size > largest else 100 * size // PERCENT
    differ = (100 - PERCENT) * (size + partner) // (100 + PERCENT)
    segments = 64 if largest < SMALL else int(largest * 0.27 + 1.5 * largest ** 0.5)
    segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    place = mix(segment[first] + np.uint64((band + 1) << 40))
    members = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.add.reduceat(members, first)
    keys, lost = sums ^ place, differ
    count = np.diff(np.append(first, size))
    held, extra = count, int(largest ** 0.5 / 2)
    if largest < SMALL:
        without = (np.repeat(sums, count) - members) ^ np.repeat(place, count)
        several = np.repeat(count, count) >= 2
        keys, held = np.concatenate([keys, without[several]]), np.concatenate([count, np.repeat(count - 1, count)[several]])
        changes = np.sort(np.concatenate([count, np.ones(int((count >= 2).sum()), dtype=count.dtype)]))[::-1]
        lost, extra = int(changes[:differ].sum()), 2 * extra
    keys = keys[np.lexsort((keys, -held))[:lost + 1 + extra]]
    return mix(keys), max(0, len(keys) - lost - 1)


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id of every row."""
    def run(batches):
        for batch in few_rows(batches):
            found = [(len(s), set_id(s)) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([i for _, i in found], pa.int64())], names=["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def indexed_keys(docs: DataFrame) -> DataFrame:
    """key, set_id and part of every distinct set; ``part`` packs its size, the band and the number of keys it may ignore.

    A task lists a set once, however many of its documents have it.
    """
    def run(batches):
        seen = set()
        for batch in few_rows(batches):
            keys, owners, parts, size = [], [], [], 0
            for shingles in shingle_sets(batch.column("text")):
                name = set_id(shingles)
                if not len(shingles) or name in seen:
                    continue
                seen.add(name)
                for band, largest in bands(len(shingles)):
                    found, spare = subset_keys(shingles, band, largest)
                    keys.append(found)
                    owners.append(np.full(len(found), name))
                    parts.append(np.full(len(found), (len(shingles) << 24) + (band << 16) + spare))
                    size += len(found)
                if size > 200_000:
                    yield table(keys, owners, parts)
                    keys, owners, parts, size = [], [], [], 0
            if keys:
                yield table(keys, owners, parts)

    def table(keys, owners, parts):
        return pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate(keys))), pa.array(np.concatenate(owners)), pa.array(np.concatenate(parts))],
                                          names=["key", "set_id", "part"])

    return docs.select("text").mapInArrow(run, "key long, set_id long, part long")


def candidate_groups(keys: DataFrame) -> DataFrame:
    """key, set_id, size and earlier where two sets or more share a key that each of them has to look at.

    Rare keys come first in a set's order, so it ignores its most frequent ones.
    Similar sets share many keys.  Keys with the same sets bring the same pairs
    together, so only the last of them is kept; it is the same one for each of
    the sets.  ``earlier`` lists the keys that come just before this one among the
    set's own, in the order of the keys.
    """
    holders = Window.partitionBy("key")
    # Copies of one text list its set several times, which makes no pair.
    shared = (keys.withColumn("low", F.min("set_id").over(holders)).withColumn("high", F.max("set_id").over(holders))
              .filter("low <> high").select("key", "set_id", "part").distinct()
              .withColumn("n", F.count(F.lit(1)).over(holders)).withColumn("who", F.bit_xor(F.xxhash64("set_id")).over(holders)))
    order = Window.partitionBy("set_id", "part").orderBy(F.desc("n"), "key")
    groups = stored(shared.withColumn("at", F.row_number().over(order))
                    .filter(F.col("at") > F.col("part").bitwiseAND((1 << 16) - 1))
                    .groupBy("set_id", "part", "n", "who").agg(F.max("key").alias("key"))
                    .select("key", "set_id", F.shiftright("part", 24).alias("size")), "keyed_sets")
    same = ["members", "x", "y"]  # their number and two hashes of 64 bits
    kept = (groups.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("x"),
                                      F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y"))
            .filter("members > 1").groupBy(*same).agg(F.min("key").alias("key")))
    before = Window.partitionBy("set_id").orderBy("key").rowsBetween(-EARLIER, -1)
    return groups.join(kept.select("key"), "key", "left_semi").withColumn("earlier", F.collect_list("key").over(before))


def marks(shingles: np.ndarray) -> np.ndarray:
    """512 bits, each the parity of the shingles that fall on it; two sets differ in at least as many shingles as bits."""
    odd = np.bincount((mix(shingles) >> np.uint64(55)).astype(np.int64), minlength=64 * len(MARKS)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def outline(shingles: np.ndarray) -> np.ndarray:
    """Like ``marks``, with two to four bits for each shingle, so that it also tells large sets apart.

    Its length is a power of two.  The halves of an outline, combined by XOR,
    are the outline of half the length.
    """
    bits = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_id, marks, size, outline and shingles of the documents that ``wanted`` names (doc_id, one for each set)."""
    def run(batches):
        for batch in few_rows(batches):
            found = list(shingle_sets(batch.column("text")))
            outlines = [outline(s) for s in found]
            bits = np.array([marks(s) for s in found], dtype=np.int64).reshape(-1, len(MARKS))
            yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in found], pa.int64()), *(pa.array(c) for c in bits.T),
                                              pa.array([len(s) for s in found], pa.int64()), lists(outlines), lists([signed(s) for s in found])],
                                             names=["set_id", *MARKS, "size", "outline", "shingles"])

    def lists(arrays):
        flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(flat))

    columns = ", ".join(f"{m} long" for m in MARKS)
    return docs.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(run, f"set_id long, {columns}, size long, outline array<long>, shingles array<long>")


def with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with the named columns of set a as the struct x, and those of set b as y."""
    left = sets.select(F.col("set_id").alias("a"), F.struct(*columns).alias("x")).join(pairs.select("a"), "a", "left_semi")
    right = sets.select(F.col("set_id").alias("b"), F.struct(*columns).alias("y")).join(pairs.select("b"), "b", "left_semi")
    return pairs.join(left, "a").join(right, "b")


def differing_bits() -> Column:
    """In how many bits the outlines of x and y differ; the longer one is halved first."""
    def xor(a, b):
        return a.bitwiseXOR(b)

    def cut(own, other):
        half = F.size(other)
        return F.when(F.size(own) > half, F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), xor)).otherwise(own)

    x, y = F.col("x.outline"), F.col("y.outline")
    return F.aggregate(F.zip_with(cut(x, y), cut(y, x), lambda a, b: F.bit_count(xor(a, b))), F.lit(0), lambda total, n: total + n)


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, la, b, lb) whose sets a and b are similar.

    Outlines are a small part of the size of the shingles and rule out nearly
    all other pairs, so shingles are only moved for the rest.
    """
    close = (100 + PERCENT) * differing_bits() <= (100 - PERCENT) * (F.col("x.size") + F.col("y.size"))
    likely = stored(with_both(pairs, sets, "size", "outline").filter(close).select(pairs.columns), "likely")
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return (with_both(likely, sets, "size", "shingles")
            .filter(100 * common >= PERCENT * (F.col("x.size") + F.col("y.size") - common)).select("a", "la", "b", "lb"))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to the shared folder and read again."""
    path = new_work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def unsettled(members: DataFrame) -> DataFrame:
    """The members of groups that hold several labels, with their places ``at`` in the group.

    The rarest labels of a group come first.  Once those few are compared with
    all others, a group of near copies and some strangers is settled.
    """
    group = Window.partitionBy("key")
    return (members.withColumn("all", F.count(F.lit(1)).over(group))
            .withColumn("alike", F.count(F.lit(1)).over(Window.partitionBy("key", "label"))).filter(F.col("alike") < F.col("all"))
            .withColumn("at", F.row_number().over(group.orderBy("alike", "label", "set_id"))).drop("all", "alike"))


def relabelled(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` with each label replaced where ``moves`` (node, component) has it."""
    return (rows.join(moves.withColumnRenamed("node", "label"), "label", "left")
            .withColumn("label", F.coalesce("component", "label")).drop("component").select(rows.columns))


def different_pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """a, b and their labels la and lb: each pivot with the members of its groups that no links tie to it.

    Sizes and marks rule out most pairs of sets that differ too much before
    their shingles are read.  Two sets can share hundreds of keys.  Where both
    know of a shared key before this one, they are left to that group; the
    first key that they share always brings them together.  Of two pivots, the
    earlier one is compared with the later.
    """
    chosen = pivots.select("key", F.col("set_id").alias("b"), F.col("label").alias("lb"), F.col("size").alias("other"), F.col("at").alias("p_at"),
                           F.col("earlier").alias("p_earlier"), *(F.col(m).alias(f"p_{m}") for m in MARKS))
    bits = sum(F.bit_count(F.col(m).bitwiseXOR(F.col(f"p_{m}"))) for m in MARKS)
    near = ((100 * F.least("size", "other") >= PERCENT * F.greatest("size", "other"))
            & ((100 + PERCENT) * bits <= (100 - PERCENT) * (F.col("size") + F.col("other"))))
    one, two = F.struct("set_id", "label"), F.struct(F.col("b").alias("set_id"), F.col("lb").alias("label"))
    return (members.join(chosen, "key").filter((F.col("at") > F.col("p_at")) & (F.col("label") != F.col("lb")) & near & ~F.arrays_overlap("earlier", "p_earlier"))
            .select(F.least(one, two).alias("x"), F.greatest(one, two).alias("y")).distinct()
            .select(F.col("x.set_id").alias("a"), F.col("x.label").alias("la"), F.col("y.set_id").alias("b"), F.col("y.label").alias("lb")))


def similarity_classes(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """set_id and label of every compared set; sets that links tie together share a label.

    Comparing all members of a group would take the square of its size.  Each
    round compares a few members, 16 times as many as in the round before,
    with those that no chain of links ties to them yet, and then drops them
    from the group.  The rounds end when no group has members with different
    labels.  Each round's links only join the labels found before it.

    Before that, the groups of each set's first keys alone tie most near copies
    together, and the many other groups that only hold such copies are settled.
    """
    labels = stored(sets.select("set_id", F.col("set_id").alias("label")), "labels")
    rest = stored(groups.join(sets.select("set_id", *MARKS), "set_id").withColumn("label", F.col("set_id")), "groups")
    members, pivots, tested = stored(unsettled(rest.filter(F.size("earlier") < FIRST)), "groups"), 1, None
    while not members.isEmpty():
        pairs = different_pairs(members, members.filter(F.col("at") <= pivots))
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")  # stored, few pairs go to the sets instead of the sets to them
        links = stored(similar_pairs(pairs, sets), "links")
        if tested is not None:
            rest = members.filter(F.col("at") > pivots).drop("at")
        pivots *= 16
        tested = pairs.select("a", "b") if tested is None else tested.unionByName(pairs.select("a", "b"))
        if not links.isEmpty():
            moves = stored(connected_components(links.select(F.col("la").alias("a"), F.col("lb").alias("b"))), "moves")
            labels, rest = stored(relabelled(labels, moves), "labels"), relabelled(rest, moves)
        members = stored(unsettled(rest), "groups")
    return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach, for every row.

    Documents with equal sets are linked.  A document without words (or with a
    NULL text) has no shingles and no links.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = document_sets(docs).checkpoint()
    groups = stored(candidate_groups(indexed_keys(docs)), "groups")
    wanted = (known.join(groups.select("set_id").distinct(), "set_id", "left_semi")
              .groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    # Stored, the list has a known size: texts are moved between tasks only if it is too long to send around.
    listed = new_work_path(spark, "compared")
    wanted.write.parquet(listed)
    sets = stored(sets_of(docs, spark.read.parquet(listed)), "shingle_sets")
    if not sets.groupBy("set_id").count().filter("count > 1").isEmpty():  # rows that repeat a doc_id
        sets = stored(sets.dropDuplicates(["set_id"]), "shingle_sets")
    classes = similarity_classes(groups, sets).withColumnRenamed("label", "component")
    tied = (known.join(classes, "set_id", "left")
            .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))))
    lowest = tied.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return (tied.join(lowest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without all but the smallest doc_id of each group of near duplicates.

    Of rows that repeat an id, one stays.  A row with a NULL id can't be named as a
    duplicate and stays.
    """
    found = stored(near_duplicates(docs).filter("doc_id IS NOT NULL").groupBy("doc_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("component_id"))
                   .filter("n > 1 OR doc_id <> component_id"), "duplicates")
    columns = [f"`{c}`" for c in docs.columns]
    kept = docs.join(found.filter("doc_id <> component_id"), "doc_id", "left_anti").select(*columns)
    again = found.filter("doc_id = component_id")
    if again.isEmpty():
        return kept
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(again, "doc_id", "left_anti").unionByName(once).select(*columns)


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_duplicates(Tables(spark, sf_dir).documents)
