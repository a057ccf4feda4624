"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed runs of one to three characters.  The
weights are learnt with the follow-the-regularised-leader update, whose
elastic-net penalty leaves most of them zero, and a temperature fitted on
texts kept out of training turns the margins into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.sources.tables import Tables

#: Hashed n-grams.
BUCKETS = 1 << 13
#: Characters whose n-grams are counted at once.
PIECE = 1 << 19
UNDETERMINED = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed run of one to three characters occurs in the lower-cased text."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[max(0, start - 2):start + PIECE].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        for width in (1, 2, 3):
            grams = codes[2 - width + 1:] if start else codes
            n = len(grams) - width + 1
            if n <= 0:
                continue
            h = np.full(n, width, dtype=np.uint32)
            for k in range(width):
                h = (h ^ grams[k:k + n]) * np.uint32(0x01000193) + np.uint32(0x9E3779B1)
            total += np.bincount((h ^ (h >> np.uint32(15))) & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return total


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each hashed n-gram occurs, and the number of texts, over all rows.

    Each task adds up its own texts, so what reaches the driver has a fixed
    number of rows and doesn't depend on the number of texts.
    """
    def run(batches):
        seen, n = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                seen += gram_counts(text.as_py() or "") > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(np.append(seen, n))], names=["gram", "n"])

    rows = (docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in rows:
        out[row["gram"]] = row["n"]
    return out[:-1], int(out[-1])


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of dampened counts times inverse document frequency; a row without n-grams stays zero."""
    x = np.log1p(counts) * idf
    norm = np.linalg.norm(x, axis=-1, keepdims=True)
    return x / np.where(norm > 0, norm, 1)


def softmax(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.01, epochs: int = 4) -> np.ndarray:
    """Weights (n-grams by classes) after passing over the rows in order, ``epochs`` times.

    A row is the n-grams that it holds and their values; only these are
    touched in its step.
    """
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for (at, values), label in zip(rows, y):
            v = values[:, None]
            w = weights(z[at], n[at])
            p = softmax((v * w).sum(axis=0))
            p[label] -= 1
            g = v * p
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - sigma * w
            n[at] += g * g
    return weights(z, n)


def fit_temperature(margins: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the margins under which the held-back labels are most likely."""
    if not len(y):
        return 1.0
    tries = np.geomspace(0.05, 20, 60)
    loss = [-np.log(np.maximum(softmax(margins / t)[np.arange(len(y)), y], 1e-12)).mean() for t in tries]
    return float(tries[int(np.argmin(loss))])


def fit_languages(docs: DataFrame, sample: int = 750) -> dict | None:
    """Learn from ``text`` and ``lang``.

    Document frequencies cover all rows with both.  The weights are fitted on
    about ``sample`` rows of each language, chosen by a hash of doc_id, or on
    all rows of a language that has no more, so every language is learnt
    however rare it is.  Every fifth row of a language sets the temperature
    instead.  Returns None without any usable row.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    seen, total = document_frequencies(known)
    if not total:
        return None
    idf = np.log((1 + total) / (1 + seen)) + 1

    def run(batches):
        for batch in batches:
            grams = [gram_counts(t.as_py()) for t in batch.column("text")]
            at = [np.flatnonzero(g) for g in grams]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([a.astype("<u2").tobytes() for a in at], pa.binary()),
                 pa.array([g[a].astype("<f4").tobytes() for g, a in zip(grams, at)], pa.binary())], names=["lang", "grams", "counts"])

    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    chosen = known.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("doc_id"), "size") < sample)
    rows = chosen.select("lang", "text").mapInArrow(run, "lang string, grams binary, counts binary").collect()
    names = sorted({row["lang"] for row in rows})
    x, y, kept, given = [], np.array([names.index(row["lang"]) for row in rows]), [], [0] * len(names)
    for row, label in zip(rows, y):
        at = np.frombuffer(row["grams"], dtype="<u2")
        x.append((at, tf_idf(np.frombuffer(row["counts"], dtype="<f4"), idf[at]).astype(np.float32)))
        given[label] += 1
        kept.append(given[label] % 5 != 0)
    kept = np.array(kept)
    w = fit_ftrl([r for r, k in zip(x, kept) if k], y[kept], len(names))
    margins = np.array([values @ w[at] for (at, values), k in zip(x, kept) if not k])
    return {"names": names, "idf": idf, "weights": w, "temperature": fit_temperature(margins, y[~kept])}


def predict_languages(docs: DataFrame, model: dict | None) -> DataFrame:
    """doc_id, lang_pred and score (the probability of lang_pred) of every text.

    A text that is NULL or holds no letter gets ``und`` with score 0, and so
    does every text if there is no model.
    """
    def run(batches):
        for batch in batches:
            names, scores = [], []
            for start in range(0, len(batch), 64):
                texts = [t or "" for t in batch.column("text")[start:start + 64].to_pylist()]
                if model is None:
                    names += [UNDETERMINED] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                p = softmax(tf_idf(np.stack([gram_counts(t) for t in texts]), model["idf"]) @ model["weights"] / model["temperature"])
                for text, row in zip(texts, p):
                    found = has_letter(text)
                    names.append(model["names"][int(row.argmax())] if found else UNDETERMINED)
                    scores.append(float(row.max()) if found else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def fold(column: str, folds: int):
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents, learnt from the three of four folds that are not held out."""
    docs = Tables(spark, sf_dir).documents
    model = fit_languages(docs.filter(fold("doc_id", 4) != 2))
    return (predict_languages(docs, model)
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"))
