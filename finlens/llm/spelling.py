"""Group spelling variants: rare words that are one edit away from a much more frequent one.

Near words are found by asymmetric chunks.  The shorter word of a pair is cut
into two disjoint chunks, its first and its last half.  One inserted, deleted or
replaced character leaves one of them whole in the other word, moved by one
place at most.  So a chunk has to equal a gram of the other word that starts
within one place of it; pairs that agree on such a gram are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.session import new_work_path
from finlens.sinks import overwrite

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "[A-Za-zÀ-ÿ]+"
#: Words shorter or rarer than this are left alone.
MIN_LENGTH, MIN_COUNT = 6, 5
#: A form occurs at least this many times as often as its variant.
RATIO = 5


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts.

    Words are runs of Latin letters, A-Z folded to lower case.  NULL and empty
    texts have none; a repeated document counts as often as it occurs.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"({RUN})"))
    long_runs = F.filter(runs, lambda run: F.char_length(run) >= min_length)
    return (docs.select(F.explode(long_runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


def _ends(word: Column, length: Column, size: Column) -> Column:
    """The first and the last half of ``size`` characters of a word, numbered by side.

    For a word's own length these are its two chunks.  For the length of a shorter
    word they are the grams that its chunks can equal: an edit behind the first
    chunk leaves it in place, and one before the last chunk moves it by the
    difference in length.  Grams elsewhere can't belong to a near word, so of all
    positional grams only these are joined.
    """
    half = (size / 2).cast("int")
    return F.inline(F.array(F.struct(F.lit(0).alias("side"), F.substring(word, F.lit(1), half).alias("gram")),
                            F.struct(F.lit(1).alias("side"), F.substring(word, length - half + 1, half).alias("gram"))))


def near_pairs(words: DataFrame) -> DataFrame:
    """a, a_n, b, b_n: each pair of distinct words that one edit turns into each other, once.

    ``b`` is the longer word, or the later one of two with the same length.
    """
    sized = words.filter(F.col("word").isNotNull()).select("word", "n", F.char_length("word").alias("length"))
    left = sized.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("length").alias("size"),
                        _ends(F.col("word"), F.col("length"), F.col("length")))
    right = (sized.select("*", F.explode(F.array(F.col("length"), F.col("length") - 1)).alias("size"))
             .select(F.col("word").alias("b"), F.col("n").alias("b_n"), "size", F.col("length").alias("b_length"),
                     _ends(F.col("word"), F.col("length"), F.col("size"))))
    half = (F.col("size") / 2).cast("int")
    # A pair that shares both chunks is taken by the first.
    once = (F.col("side") == 0) | (F.substring("a", F.lit(1), half) != F.substring("b", F.lit(1), half))
    ordered = (F.col("b_length") > F.col("size")) | (F.col("a") < F.col("b"))
    return (left.join(right, ["size", "side", "gram"]).filter(ordered & once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last form that its forms lead to.

    Each round doubles the distance covered.  A form is several times as frequent
    as its variant, so chains are no longer than the logarithm of the counts.
    """
    spark, going = forms.sparkSession, True
    reached = overwrite(forms.select("word", F.col("form").alias("root")), new_work_path(spark, "word_roots"))
    while going:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = overwrite(reached.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            new_work_path(spark, "word_roots"))
        going = not reached.filter("moved").isEmpty()
    return reached.select("word", "root")


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word's near words, its form and the root of its group.

    Reads word and n, one row per word.  Returns word, n, n_near (near words),
    form (its most frequent near word, the first in code-point order among equals,
    if it occurs ``ratio`` times as often; else NULL), form_n and root (where the
    forms lead; the word itself without one).  NULL words are left out.
    """
    spark = words.sparkSession
    words = overwrite(words.select("word", "n"), new_work_path(spark, "words"))
    pairs = near_pairs(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = overwrite(words.filter(F.col("word").isNotNull()).join(best, "word", "left")
                      .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
                              F.when(is_form, -F.col("best.order")).alias("form_n")), new_work_path(spark, "word_forms"))
    return (found.join(_roots(found.filter(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def group_spellings(docs: DataFrame) -> DataFrame:
    """The words of all texts with their spelling variants; see ``count_words`` and ``group_variants``."""
    return group_variants(count_words(docs))
