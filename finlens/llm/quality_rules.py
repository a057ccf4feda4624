"""Quality rules with thresholds that adapt to each language and source.

Fixed cut-offs fit one language and punish another.  Here every rule is a
ratio measured on a text, quantile sketches of the ratios are built for each
pair of language and source over all documents, and a text is rejected if it
lies far outside the middle half of its own group.  Everything is built from
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.session import new_work_path, shared_dir
from finlens.sources.tables import Tables

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: The measured ratios, each with the least width that the middle half of a group counts for.  Without it, a
#: group whose texts are all alike would reject any difference.
RATIOS = {"word_length": 0.5, "symbol_share": 0.002, "upper_share": 0.01, "exclaim_share": 0.002,
          "repeat_share": 0.06, "line_share": 0.05}
#: How many times the width of the middle half a ratio may lie above it.
SPREAD = 6.0


def _dropped(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return (F.char_length(text) - F.char_length(F.translate(text, chars, ""))).cast("long")


def _pairs(array: Column, size: Column, join) -> Column:
    """``join`` of each element of an array with the next one."""
    n = F.greatest(size - 1, F.lit(0))
    return F.zip_with(F.slice(array, 1, n), F.slice(array, 2, n), join)


def with_measures(docs: DataFrame) -> DataFrame:
    """The rows with one more column, ``measures``: the counts of each text.

    n_words; word_chars, the characters in words; n_symbols, of ``#*$%&|<>``;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words,
    words inside a run of three words that occurs twice or more in the text;
    n_upper and n_exclaim, capitals A-Z and exclamation marks.  A NULL text has
    zeros.  Columns of the input keep their values, whatever their names.
    """
    text = F.coalesce(F.col("_t.text"), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_t"))
    rows = rows.withColumn("_w", F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), ""))
    n = F.greatest(F.size("_w") - 2, F.lit(0))
    runs = F.zip_with(F.zip_with(F.slice("_w", 1, n), F.slice("_w", 2, n), lambda a, b: F.xxhash64(a, b)),
                      F.slice("_w", 3, n), lambda a, b: F.xxhash64(a, b))
    rows = rows.select("_t", F.size("_w").cast("long").alias("_n"), runs.alias("_r"))
    # Runs that occur again: sorted with their places, equal runs are neighbours.
    again = F.size(F.array_distinct("_r")) < F.size("_r")
    placed = F.zip_with(F.col("_r"), F.sequence(F.lit(1), F.size("_r")), lambda run, at: F.struct(run.alias("run"), at.alias("at")))
    rows = rows.select("_t", "_n", F.when(again, F.sort_array(placed)).alias("_s"))
    equal = _pairs(F.col("_s"), F.size("_s"), lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))
    rows = rows.select("_t", "_n", F.when(F.col("_s").isNotNull(), F.sort_array(F.array_distinct(F.flatten(equal)))).alias("_p"))
    covered = 3 + F.aggregate(_pairs(F.col("_p"), F.size("_p"), lambda a, b: F.least(F.lit(3), b - a)), F.lit(0), lambda x, y: x + y)
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    rows = rows.select("_t", "_n", F.when(F.col("_p").isNotNull(), covered).otherwise(0).cast("long").alias("_c"), lines.alias("_l"))
    return rows.select("_t.*", F.struct(
        F.col("_n").alias("n_words"), F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        _dropped(text, SYMBOLS).alias("n_symbols"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"), F.size("_l").cast("long").alias("n_lines"),
        F.col("_c").alias("n_repeat_words"), _dropped(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"),
        _dropped(text, "!").alias("n_exclaim")).alias("measures"))


def _ratios(measures: str) -> dict[str, Column]:
    m = lambda name: F.col(f"{measures}.{name}").cast("double")
    words, chars = F.greatest(m("n_words"), F.lit(1.0)), F.greatest(m("word_chars"), F.lit(1.0))
    return {"word_length": m("word_chars") / words, "symbol_share": m("n_symbols") / chars, "upper_share": m("n_upper") / chars,
            "exclaim_share": m("n_exclaim") / chars, "repeat_share": m("n_repeat_words") / words,
            "line_share": m("n_dup_lines") / F.greatest(m("n_lines"), F.lit(1.0))}


def group_limits(measured: DataFrame) -> DataFrame:
    """lang, source and ``limits``: the highest accepted value of each ratio in that group.

    The quartiles come from mergeable quantile sketches, so a group with a
    third of all rows is summed up where its rows lie.  Texts that fail the
    fixed rules don't shape the limits.
    """
    sketches = [F.percentile_approx(ratio, [0.25, 0.75], 1000).alias(name) for name, ratio in _ratios("measures").items()]
    found = measured.filter(~base_failed("measures")).groupBy("lang", "source").agg(*sketches)
    limits = [(F.col(name)[1] + SPREAD * F.greatest(F.col(name)[1] - F.col(name)[0], F.lit(width))).alias(name) for name, width in RATIOS.items()]
    return found.select("lang", "source", F.struct(*limits).alias("limits"))


def base_failed(measures: str) -> Column:
    """Too short (under 50 words), or over half of the words lie in repeated runs."""
    words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """The measured rows with ``kept``: neither failed by the fixed rules nor beyond a limit of their group.

    A NULL language or source is a group of its own.
    """
    right = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits"))
    joined = measured.join(right, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    beyond = F.lit(False)
    for name, ratio in _ratios("measures").items():
        beyond = beyond | F.coalesce(ratio > F.col(f"_limits.{name}"), F.lit(False))
    return joined.withColumn("kept", ~base_failed("measures") & ~beyond).drop("_lang", "_source", "_limits")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, the counts of ``with_measures``, base_failed and kept for every row.

    The counts are taken once and checkpointed; the limits and the verdicts
    both read that narrow table.
    """
    shared_dir(docs.sparkSession)
    measured = with_measures(docs.select("doc_id", "lang", "source", "text")).drop("text").checkpoint()
    return (judge(measured, group_limits(measured))
            .select("doc_id", "measures.*", base_failed("measures").alias("base_failed"), "kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns.

    Rows are stored with their measures and judged where they lie, each by its
    own text, so NULL or repeated ids don't matter.  The limits are stored as
    well.  Their size is then known, and they go to the texts instead of the
    texts being moved between tasks.
    """
    spark = docs.sparkSession
    rows, limits = new_work_path(spark, "measured"), new_work_path(spark, "limits")
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    with_measures(docs.select(whole, "lang", "source", "text")).drop("text").write.parquet(rows)
    measured = spark.read.parquet(rows)
    group_limits(measured).write.parquet(limits)
    return judge(measured, spark.read.parquet(limits)).filter("kept").select("_row.*")


def quality_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality_verdicts(Tables(spark, sf_dir).documents)
