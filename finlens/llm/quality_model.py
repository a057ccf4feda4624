"""Quality scores learnt from preferences between documents.

A pair of a good and a bad document says that the first is preferred.  Under
the Bradley-Terry model the log-odds of a preference are the difference of two
scores; with scores linear in a document's features, that is a logistic loss
on feature differences.  The scores are then shifted so that the cut falls on
the quantile below which the share of bad labels lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.llm.languages import fold
from finlens.llm.texts import text_runs, windows, words
from finlens.sources.tables import Tables

FEATURES = ("length", "word_length", "upper", "exclaim", "symbols", "digits", "lines", "distinct", "distinct_pairs",
            "short_words", "capitals", "stops", "non_ascii", "repeats", "long_words", "length_spread")
#: Quantile bins for each feature.
BINS = 10
#: A document is called good from this score on.
CUT = 0.3


def _table(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


UPPER, EXCLAIM, SYMBOLS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("!?"), _table("#*$%&|<>{}[]=_~^\\/@")
DIGITS, STOPS, LINE = _table("0123456789"), _table(".,;:"), _table("\n")


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a run; an empty text has zeros."""
    n = len(offsets) - 1
    hashes, starts, ends, first = words(data, offsets)
    size, count = np.diff(offsets), np.diff(first)
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)

    def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return total[at[1:]] - total[at[:-1]]

    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        return np.bincount(owner[new], minlength=n)

    length = (ends - starts).astype(np.float64)
    owner = np.repeat(np.arange(n), count)
    pairs, same = windows(hashes, 2), owner[1:] == owner[:-1]
    mean = sums(length, first) * per_word
    return np.column_stack([
        np.log1p(count), mean, *(sums(t[data], offsets) * per_byte for t in (UPPER, EXCLAIM, SYMBOLS, DIGITS, LINE)),
        distinct(hashes, owner) * per_word, distinct(pairs[same], owner[1:][same]) * per_word,
        sums(length <= 3, first) * per_word, sums(UPPER[data[starts]] if len(starts) else length, first) * per_word,
        sums(STOPS[data], offsets) * per_word, sums(data >= 128, offsets) * per_byte,
        np.bincount(owner[1:][same & (hashes[1:] == hashes[:-1])], minlength=n) * per_word,
        sums(length >= 12, first) * per_word,
        np.sqrt(np.maximum(sums(length * length, first) * per_word - mean * mean, 0))])


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id and the feature vector of every text; NULL counts as empty."""
    def run(batches):
        for batch in batches:
            found = [text_features(data, offsets) for _, _, data, offsets in text_runs(batch.column("text"))]
            rows = np.concatenate(found) if found else np.zeros((0, len(FEATURES)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<double>")


def binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each feature as its own set of 0/1 columns, one for each quantile bin."""
    return np.concatenate([(np.searchsorted(e, c, side="left")[:, None] == np.arange(BINS)) for e, c in zip(edges, x.T)], axis=1).astype(np.float64)


def fit_preferences(x: np.ndarray, good: np.ndarray, pairs: int = 40_000, penalty: float = 1.0, seed: int = 7) -> dict:
    """Fit the pairwise model on feature rows and 0/1 labels by Newton steps.

    ``pairs`` bounds the preference pairs, drawn at random with a fixed seed.
    With labels of one kind only, every score equals that kind's share.
    """
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(x) else np.zeros((len(FEATURES), BINS - 1))
    weights = np.zeros(len(FEATURES) * BINS)
    win, lose = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
    if not len(win) or not len(lose):
        return {"edges": edges, "weights": weights, "cut": 0.0 if len(win) or not len(x) else 1.0}
    draw = np.random.default_rng(seed)
    z = binned(x, edges)
    d = z[draw.choice(win, pairs)] - z[draw.choice(lose, pairs)]
    for _ in range(25):
        p = 1 / (1 + np.exp(np.clip(d @ weights, -30, 30)))
        step = np.linalg.solve((d * (p * (1 - p))[:, None]).T @ d + penalty * np.eye(len(weights)), d.T @ p - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return {"edges": edges, "weights": weights, "cut": float(np.quantile(z @ weights, len(lose) / len(good)))}


def quality_scores(x: np.ndarray, model: dict) -> np.ndarray:
    """Scores from 0 to 1; the model's quantile cut lies at ``CUT``."""
    margin = binned(x, model["edges"]) @ model["weights"] - model["cut"] + np.log(CUT / (1 - CUT))
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_quality(features: DataFrame, labels: DataFrame, sample: int = 20_000) -> dict:
    """Learn from about ``sample`` labelled documents, or from all if there are no more.

    A hash of doc_id chooses the labels before they meet the features, so only
    the sample's features travel.  Labels without an id or a quality are left out.
    """
    known = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(known.count(), 1))) < sample)
    rows = features.join(chosen, "doc_id").select("doc_id", "features", "quality").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    x = np.array([r["features"] for r in rows], dtype=np.float64).reshape(len(rows), len(FEATURES))
    return fit_preferences(x, np.array([r["quality"] for r in rows], dtype=np.int64))


def score_quality(features: DataFrame, model: dict) -> DataFrame:
    """doc_id, score and predicted (1 from ``CUT`` on) of every row of features."""
    def run(batches):
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(FEATURES))
            score = quality_scores(x, model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= CUT).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return features.mapInArrow(run, "doc_id long, score double, predicted int")


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones of the four folds that are not held out."""
    tables = Tables(spark, sf_dir)
    features = document_features(tables.documents).checkpoint()
    model = fit_quality(features.filter(fold("doc_id", 5) != 0), tables.labels)
    return (score_quality(features, model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted"))
