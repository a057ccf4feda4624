"""Interleave sources so that every stretch of the output follows target weights.

Documents of a source are dealt into blocks of similar size.  Block k of a
source with weight w (its share of the output) may start when the clock
reaches k / w and must be placed by (k + 1) / w; earliest deadline first then
keeps every source within one block of its share at all times.  With whole
weights that sum to Q the schedule repeats after Q blocks, so it is worked out
for one period only.  A source that runs out leaves its places to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.sources.tables import Tables

#: Whole weights sum to about this many blocks, the length of a period, or to more if a small weight needs it.
PERIOD = 1000
#: The longest period; shares below one block in it are raised to one block.
LONGEST = 20_000
#: Characters in a block.
BLOCK_CHARS = 1_000_000
ADDED = ("mix_block", "mix_place", "mix_release", "mix_deadline")


def source_weights(docs: DataFrame, targets: dict[str, float] | None = None, period: int = PERIOD) -> DataFrame:
    """One row for each source: source, chars, and its whole weight ``parts``.

    Without ``targets`` a source's weight follows the square root of its
    volume, which lifts small sources.  The period grows until the smallest
    weight has a whole part, up to ``LONGEST``.  A source that ``targets`` doesn't
    name gets one part.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.char_length(F.coalesce("text", F.lit("")))).alias("chars"))
    if targets:
        names = F.create_map(*(x for name, w in targets.items() for x in (F.lit(name), F.lit(float(w)))))
        weight = F.coalesce(F.when(F.col("source").isNotNull(), F.try_element_at(names, F.col("source"))), F.lit(0.0))
    else:
        weight = F.sqrt(F.col("chars").cast("double"))
    weighed = sizes.withColumn("weight", weight)
    over = weighed.agg(F.struct(F.sum("weight").alias("total"), F.min(F.when(F.col("weight") > 0, F.col("weight"))).alias("least"))).scalar()
    share = F.coalesce(F.try_divide(F.col("weight"), over["total"]), F.lit(0.0))
    needed = F.coalesce(F.ceil(over["total"] / over["least"]), F.lit(0))
    length = F.greatest(F.lit(period), F.least(needed, F.lit(LONGEST)))
    return weighed.select("source", "chars", F.greatest(F.round(length * share), F.lit(1)).cast("int").alias("parts"))


def _placed(parts: Column) -> Column:
    """The source index (from 0) of every place in one period, by earliest deadline among released blocks."""
    total = F.aggregate(parts, F.lit(0), lambda a, b: a + b)

    def step(state: Column, clock: Column) -> Column:
        # Deadline of each source's next block; a block that isn't released yet, or beyond the period, can't be chosen.
        due = F.zip_with(parts, state["given"], lambda p, g: F.when(
            (g < p) & (F.floor(g * total / p) <= clock), F.ceil((g + 1) * total / p)))
        first = F.array_min(F.filter(F.transform(due, lambda d, i: F.struct(d.alias("due"), i.alias("at"))), lambda x: x["due"].isNotNull()))
        return F.struct(F.transform(state["given"], lambda g, i: F.when(i == first["at"], g + 1).otherwise(g)).alias("given"),
                        F.concat(state["order"], F.array(first["at"])).alias("order"))

    start = F.struct(F.transform(parts, lambda p: F.lit(0)).alias("given"), F.array().cast("array<int>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0), total - 1), start, step, lambda state: state["order"])


def period_schedule(weights: DataFrame) -> DataFrame:
    """source, parts, period, turn (0 .. parts - 1) and place (0 .. period - 1) of every block of one period.

    The weights of all sources form one row here, so there can be as many
    sources as fit the period, not as many as there are documents.
    """
    row = weights.agg(F.sort_array(F.collect_list(F.struct("source", "parts"))).alias("sources"))
    row = row.filter(F.size("sources") > 0).withColumn("order", _placed(F.col("sources.parts")))
    turns = row.select("sources", F.size("order").alias("period"), F.posexplode("order").alias("place", "at"))
    return (turns.groupBy("at").agg(F.first(F.col("sources")[F.col("at")]).alias("s"), F.first("period").alias("period"),
                                    F.sort_array(F.collect_list("place")).alias("places"))
            .select("s.source", "s.parts", "period", "places"))


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None,
                block_chars: int = BLOCK_CHARS, period: int = PERIOD) -> DataFrame:
    """Every row with its block and the block's place in the mixed order.

    Adds three columns: ``mix_block`` (the block within its source),
    ``mix_place`` (the block's place on the schedule's clock; rows of a block
    share it) and ``mix_release`` and ``mix_deadline``, the window in which the
    place lies.  No row is dropped or repeated.  A NULL source is a source of
    its own; a NULL text has length zero.  A hash deals the rows of a source
    into its blocks, so no source is gathered in one task; repeated rows share a
    block, and so do all rows of a source with a NULL id.  Input columns with the
    names of the added ones are replaced.
    """
    weights = source_weights(docs, targets, period)
    plan = period_schedule(weights).join(weights.select(F.col("source").alias("_s"), "chars"), F.col("source").eqNullSafe(F.col("_s")))
    plan = plan.select(F.struct("source", "parts", "period", "places", F.greatest(F.ceil(F.col("chars") / block_chars), F.lit(1)).alias("blocks")).alias("_p"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ADDED)).alias("_d"))
    # One row for each source, and all of them fit into one row above: small enough for every task.
    rows = rows.join(F.broadcast(plan), F.col("_d.source").eqNullSafe(F.col("_p.source")))
    block = F.pmod(F.xxhash64("_d.doc_id"), F.col("_p.blocks"))
    rows = rows.withColumn("_b", block.cast("long"))
    parts, length = F.col("_p.parts"), F.col("_p.period")
    place = F.floor(F.col("_b") / parts) * length + F.col("_p.places")[(F.col("_b") % parts).cast("int")]
    return rows.select("_d.*", F.col("_b").alias("mix_block"), place.cast("long").alias("mix_place"),
                       F.floor(F.col("_b") * length / parts).cast("long").alias("mix_release"),
                       F.ceil((F.col("_b") + 1) * length / parts).cast("long").alias("mix_deadline"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows sorted by place, and by a hash within a block, without the added columns."""
    return mixed.orderBy("mix_place", F.xxhash64("doc_id"), "doc_id").drop(*ADDED)


def source_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, source, block, place, release and deadline of every document."""
    mixed = mix_sources(Tables(spark, sf_dir).documents.select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", F.col("mix_block").alias("block"), F.col("mix_place").alias("place"),
                        F.col("mix_release").alias("release"), F.col("mix_deadline").alias("deadline"))
