"""Find secrets in texts: fixed patterns plus assignments to sensitive names.

Three fixed kinds are always reported:

``assign``  a password-like name, ``:`` or ``=``, and a value of six characters or more
``access``  an access key id: ``AKIA`` and capitals or digits, twenty characters or more
``hex``     a run of 24 or more lower-case hexadecimal digits

A fourth kind, ``literal``, comes from reading the text as source code or
configuration: every assignment becomes a pair of a name and a literal, names
assigned from other names take their literals, and a literal is reported if a
sensitive name holds it and it looks like a credential.

Every row gives a row: repeated rows and NULL ids are answered like any other,
a NULL text counts as empty, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.llm.texts import few_rows
from finlens.sources.tables import Tables

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")
#: The words that begin an ``assign`` match; a text without any of them is not searched.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Parts of names that hold credentials, with how strongly they say so.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 3, "apikey": 3, "api_key": 3,
             "private_key": 3, "access_key": 3, "client_secret": 3, "credential": 2, "auth": 1, "signature": 1, "key": 1}
#: A private key between its two marks, which may span lines.
PEM = r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]*+-----"
PEM_START = re.compile(r"\s*-----BEGIN [A-Z0-9 ]*PRIVATE KEY")
#: The start of an assignment: a name, perhaps the end of its quotes, and one of the signs = == : := =>.
#: No part has a greatest length.  A match begins only where a run of name characters does and never gives
#: characters back, so the search takes time in proportion to the text.
HEAD = re.compile(r"""(?<![\w.-])([\w.-]++)["']?[ \t]*+(?::=|=>|={1,3}+|:)[ \t]*+""")
#: What may stand after it: a private key, a quoted string with its escapes, or (last) a bare word.
VALUE = re.compile(rf"""[|>]?[+-]?\s*+["'`]*+\\?\s*+({PEM})|\"""((?:[^"\\]|\\.|"(?!""))*+)\"""|"((?:[^"\\\n]|\\.)++)\""""
                   r"""|'((?:[^'\\\n]|\\.)++)'|`((?:[^`\\]|\\.)++)`|([\w./+=-]++)""", re.DOTALL)
WORD = VALUE.groups
#: A plus sign between two strings.
JOIN = re.compile(r"""\s*+\+\s*+(?=["'`])""")
#: After a bare word: it is itself assigned to, as in ``a = b = "..."`` and ``name: type = "..."``.
ASSIGNED = re.compile(r"[ \t]++(?::=|=(?![=>]))")
#: Parts of names whose values may be phrases with spaces.
PHRASES = re.compile(r"pass|pwd|secret", re.IGNORECASE)


def name_score(name: str) -> int:
    """How strongly a name says that it holds a credential, 0 to 3."""
    low = re.sub(r"[^a-z0-9]|^[0-9]+", "_", re.sub(r"([a-z])([A-Z])", r"\1_\2", name).lower())
    return max((weight for part, weight in SENSITIVE.items() if re.search(rf"(?:^|_){part}s?[0-9]*(?:_|\Z)", low)), default=0)


def literal_score(value: str) -> float:
    """How much a literal looks like a credential, 0 to 3: a private key, or mixed classes and varied characters."""
    if PEM_START.match(value):
        return 3.0
    if len(value) < 8 or value.startswith(("${", "{{", "<", "%")):
        return 0.0
    counts = Counter(value)
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    classes = sum(bool(re.search(p, value)) for p in (r"[a-z]", r"[A-Z]", r"\d", r"[^\w]"))
    return min(3.0, (bits >= 2.5) + (bits >= 3.2) + (classes >= 2) * bool(re.search(r"\d", value)))


class Held(NamedTuple):
    """What a name is given: the text, where its pieces lie, and whether it is a bare word that may be another name."""

    text: str
    pieces: tuple[tuple[int, int], ...]
    word: bool


def read_value(text: str, at: int) -> tuple[Held, int] | None:
    """The value that begins at ``at`` and where it ends; strings joined by ``+`` are one value in several pieces."""
    match = VALUE.match(text, at)
    if not match:
        return None
    if match.lastindex == WORD:
        return Held(match[WORD], (match.span(WORD),), True), match.end()
    found = [match]
    while (join := JOIN.match(text, found[-1].end())) and (more := VALUE.match(text, join.end())):
        found.append(more)
    return Held("".join(m[m.lastindex] for m in found), tuple(m.span(m.lastindex) for m in found), False), found[-1].end()


def assignments(text: str) -> list[tuple[str, Held]]:
    """Every name with what it holds, in the order of the text.

    A bare word that is a name stands for what that name held last, or, if it
    gets its value only later, for what it holds next.  Any other bare word stands
    for itself, as in configuration files.
    """
    heads, held, nested = [], [], []
    head = HEAD.search(text)
    while head:
        end = head.end()
        if value := read_value(text, end):
            again = value[0].word and ASSIGNED.match(text, value[1])
            heads.append(head)
            held.append(value[0])
            nested.append(bool(again))
            end = end if again else value[1]  # the word is the next name
        head = HEAD.search(text, end)
    names = [head[1].lstrip("-.0123456789") for head in heads]
    later: dict[str, Held] = {}
    ahead: list[Held | None] = [None] * len(held)
    for i in range(len(held) - 1, -1, -1):
        if nested[i] and i + 1 < len(held) and heads[i + 1].start() < held[i].pieces[0][1]:
            held[i], ahead[i] = held[i + 1], ahead[i + 1]
        elif held[i].word:
            ahead[i] = later.get(held[i].text)
        later[names[i]] = ahead[i] or held[i]
    now: dict[str, Held] = {}
    found = []
    for name, value, next_one in zip(names, held, ahead):
        now[name] = (now.get(value.text) if value.word else None) or next_one or value
        found.append((name, now[name]))
    return found


def literal_spans(text: str) -> Iterator[tuple[int, int]]:
    """Ranges of literals that a sensitive name holds, directly or through other names.

    The less a name says, the more its literal has to look like a credential.
    Only passwords and secrets may hold spaces.
    """
    if "=" not in text and ":" not in text:
        return
    for name, value in assignments(text):
        weight = name_score(name)
        if not weight or literal_score(value.text) < min(3, 5 - weight):
            continue
        if PEM_START.match(value.text) or not re.search(r"\s", value.text) or (weight == 3 and PHRASES.search(name)):
            yield from value.pieces


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """All spans of a text as (start, kind, end), by start and then by kind; a literal inside a fixed span is left out."""
    low = text.lower()
    found = []
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans, covered = [], 0
    # Fixed spans come first among those with one start, so whatever encloses a literal has been seen.
    for start, kind, end in sorted(found + [(a, 3, b) for a, b in set(literal_spans(text))]):
        if kind < 3:
            covered = max(covered, end)
        elif end <= covered:
            continue
        spans.append((start, KINDS[kind], end))
    return spans


def join_spans(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Counts, spans and a digest of the fixed kinds for every text.

    Returns doc_id, n_assign, n_access, n_hex, n_literal, base_sha256 (of the
    spans of the three fixed kinds) and spans (``kind:start:end``, comma-joined,
    in code points, end exclusive).  A NULL text counts as empty.
    """
    def run(batches):
        for batch in few_rows(batches):
            rows = []
            for text in batch.column("text"):
                spans = find_spans(text.as_py() or "")
                fixed = [s for s in spans if s[1] != "literal"]
                counts = Counter(kind for _, kind, _ in spans)
                rows.append([*(counts[k] for k in KINDS), hashlib.sha256(join_spans(fixed).encode()).hexdigest(), join_spans(spans)])
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                names=["doc_id", "n_assign", "n_access", "n_hex", "n_literal", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, n_literal long, base_sha256 string, spans string")


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every found span replaced by ``mark``; spans that touch or overlap become one mark."""
    out, at = [], 0
    for start, _, end in find_spans(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with secrets in ``text`` replaced; NULL texts stay NULL."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in few_rows(batches):
            texts = [None if t is None else redact(t, mark) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def secret_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan_secrets(Tables(spark, sf_dir).documents)
