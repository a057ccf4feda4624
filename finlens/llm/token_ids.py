"""Byte-level BPE: texts to token ids with offsets, and ids back to bytes.

A byte-level vocabulary writes each byte as one printable character, so a
token is a string over 256 characters.  Encoding runs the ``tokenizers``
library over Arrow batches; decoding looks each id up in a table of byte
strings made by reversing that byte-to-character mapping.  A character may
be split over several tokens: bytes are joined first and decoded as UTF-8
afterwards, so it comes back whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.sources.tables import Tables

#: How a text is split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts handed to the tokenizer at once, in characters; encodings are much larger than their texts.
SLICE_CHARS = 1 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 as is, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte string of each id, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    table = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        table[int(rank)] = base64.b64decode(token)
    return table


def build_tokenizer(table: list[bytes]):
    """A byte-level BPE tokenizer with the ranks of ``table`` as its ids and merge order.

    The merge that makes a token joins the two parts which the earlier merges
    leave of its bytes, so the merge list follows from the ranks alone.
    """
    from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

    chars = byte_characters()
    rank = {token: i for i, token in enumerate(table) if token}
    name = {token: "".join(map(chars.__getitem__, token)) for token in rank}

    def last_merge(token: bytes) -> tuple[bytes, bytes]:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: rank.get(parts[i] + parts[i + 1], len(table)))
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    merges = [tuple(name[p] for p in last_merge(t)) for t in table if len(t) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: i for t, i in rank.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def encode_slices(tokenizer, texts: list[str], offsets: bool = False) -> Iterator:
    """Encodings of the texts in order, made for about ``SLICE_CHARS`` characters at a time."""
    encode = tokenizer.encode_batch if offsets else tokenizer.encode_batch_fast
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS or i == len(texts) - 1:
            yield from encode(texts[start:i + 1], add_special_tokens=False)
            start, size = i + 1, 0


class WordEncoder:
    """Encodes texts word by word and remembers the ids of the words it met.

    The split pattern always cuts before a space that a visible character
    follows, so the parts between such spaces can be encoded apart.  A text
    with other runs of white space is encoded whole.  ``size`` bounds the
    words remembered; later new words are encoded each time.
    """

    def __init__(self, table: list[bytes], size: int = 500_000):
        self.tokenizer, self.size = build_tokenizer(table), size
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encode_slices(self.tokenizer, texts)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for start in range(0, len(texts), 64):
            parts = [text.split(" ") for text in texts[start:start + 64]]
            plain = [not any(not p or p[0].isspace() for p in set(words[1:])) for words in parts]
            known = self.known
            new = list({p for words, ok in zip(parts, plain) if ok for p in words[1:] if p not in known})
            fresh = dict(zip(new, self._ids([" " + p for p in new])))
            if len(known) + len(fresh) <= self.size:
                known.update(fresh)
                fresh = {}
            first = self._ids([words[0] if ok else text for text, words, ok in zip(texts[start:start + 64], parts, plain)])
            for head, words, ok in zip(first, parts, plain):
                if not ok:
                    out.append(head)
                elif fresh:
                    out.append(head + b"".join([known.get(p) or fresh[p] for p in words[1:]]))
                else:
                    out.append(head + b"".join(map(known.__getitem__, words[1:])))
        return out


_ENCODERS: dict[int, WordEncoder] = {}


def word_encoder(table: list[bytes]) -> WordEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    key = hash(tuple(table))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(table)
    return _ENCODERS[key]


def decode_ids(ids, table: list[bytes]) -> bytes:
    """The bytes that the ids stand for; decode them as UTF-8 only after joining."""
    return b"".join(map(table.__getitem__, ids))


def _single_threaded() -> None:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text with the character range of each token.

    Returns doc_id, ids, starts, ends (ends exclusive, in characters).  A NULL
    or empty text has empty lists.  Tokens that share one split character all
    carry that character's range.
    """
    table = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        _single_threaded()
        tokenizer = build_tokenizer(table.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = list(encode_slices(tokenizer, texts, offsets=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([e.ids for e in found], pa.list_(pa.int32())),
                 pa.array([[a for a, _ in e.offsets] for e in found], pa.list_(pa.int32())),
                 pa.array([[b for _, b in e.offsets] for e in found], pa.list_(pa.int32()))],
                names=["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Texts of token id lists: doc_id and text; NULL ids give an empty text, broken UTF-8 a replacement sign."""
    table = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        for batch in batches:
            texts = [decode_ids(ids or [], table.value).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encode_ids(docs: DataFrame, ranks_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, n_tokens and ids of every text, without offsets, and the columns named in ``keep``; a NULL or empty text has no ids."""
    table = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        _single_threaded()
        encoder = word_encoder(table.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                found = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                count = np.array([len(ids) // 4 for ids in found])
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, count)), pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(count, pa.int64()), ids, *(rows.column(c) for c in keep)],
                                                 names=["doc_id", "n_tokens", "ids", *keep])

    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(run, "doc_id long, n_tokens long, ids array<int>" + kept)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode its ids again; return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256.  Both directions run in one pass, so ids
    never leave the task.  A NULL text counts as empty.
    """
    table = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        _single_threaded()
        encoder = word_encoder(table.value)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for start in range(0, len(batch), 256):
                for ids in encoder.encode([t or "" for t in batch.column("text")[start:start + 256].to_pylist()]):
                    counts.append(len(ids) // 4)
                    of_ids.append(hashlib.sha256(ids).hexdigest())
                    of_bytes.append(hashlib.sha256(decode_ids(np.frombuffer(ids, dtype="<u4").tolist(), table.value)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_job(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, by the ranks in the folder ``TOKENIZER_DIR`` unless a path is given."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip_digests(Tables(spark, sf_dir).documents, path)
