"""Repair the structure of conversations at the least cost.

A well-formed conversation is empty, or holds pairs of a user's and an
assistant's message, after at most one system message.  Messages are kept,
given another role or deleted, and empty messages are inserted.  Which edits to
make is a parsing problem with weights: each message is a terminal that derives
from a nonterminal by one edit, and spans of messages combine pairwise, from
short to long, as in the CYK algorithm.

A nonterminal ``pq`` stands for all message sequences that take a conversation
from state p to state q, and the binary rules are ``pq -> pr rq``.  Every split
of a span yields the same best derivation under such rules, so each span is
split once, in the middle: the work grows in proportion to the messages instead
of their cube.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What may follow in each state, and the state after it: a conversation starts in "0" and may end in "0" or "a".
FOLLOWS = {"0": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = ("0", "a")
LEGAL_PAIRS = ("su", "ua", "au")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Paid for each truncated message that stays.
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
BLANKS = "\t\n\x0b\x0c\r "
#: Messages parsed together; what follows joins the spans before it.
BLOCK = 1024

#: The best derivation of a span for each pair of states: cost and edits.
Cells = dict[tuple[str, str], tuple[int, str]]


def _better(cells: Cells, states: tuple[str, str], found: tuple[int, str]) -> None:
    if states not in cells or found < cells[states]:
        cells[states] = found


def join_spans(left: Cells, right: Cells) -> Cells:
    """Best derivations of two adjacent spans; equal costs go to the edits that sort first.

    Edits of one span with equal cost never begin with each other, because only
    insertions could follow and those cost something.  So the best of the whole
    is made of the best of its parts.
    """
    cells: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for (start, q), (more, rest) in right.items():
            if r == start:
                _better(cells, (p, q), (cost + more, edits + rest))
    return cells


def _insertions() -> Cells:
    """The empty span: insertions alone, closed under repetition."""
    cells: Cells = {(p, p): (0, "") for p in FOLLOWS}
    step = cells | {(p, q): (COSTS[INSERT], INSERT) for p, after in FOLLOWS.items() for role, q in after.items() if role in ROLES}
    while (longer := join_spans(cells, step)) != cells:
        cells = longer
    return cells


INSERTIONS = _insertions()


def parse(span: str) -> Cells:
    """Best derivations of a span of messages.

    A message is the initial of its role, or ``x`` for an unknown role, in upper
    case if it is truncated; ``-`` is a message that has to go.
    """
    if len(span) <= 16:
        return _parse_short(span)
    half = len(span) // 2
    return join_spans(parse(span[:half]), parse(span[half:]))


@lru_cache(maxsize=20_000)
def _parse_short(span: str) -> Cells:
    if len(span) > 1:
        half = len(span) // 2
        return join_spans(_parse_short(span[:half]), _parse_short(span[half:]))
    cells: Cells = {(p, p): (COSTS[DELETE], DELETE) for p in FOLLOWS}
    if span != "-":
        extra = TRUNCATED_COST if span.isupper() else 0
        for p, after in FOLLOWS.items():
            for role, q in after.items():
                if role == span.lower():
                    _better(cells, (p, q), (COSTS[KEEP] + extra, KEEP))
                if role in ROLES:
                    _better(cells, (p, q), (COSTS[REROLE] + extra, REROLE))
    return join_spans(join_spans(INSERTIONS, cells), INSERTIONS)


def mark_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault of all messages, in order within each conversation.

    Order is by turn, NULL first, then by role and text.  The first fault that
    fits counts: ``blank`` (no text but white space), ``duplicate`` (role and
    text of an earlier message) or ``truncated`` (doesn't end in ``.``, ``!`` or
    ``?``).  A conversation's rows share a partition and are sorted on disk, not
    gathered in memory.
    """
    bare = F.rtrim("text", F.lit(BLANKS))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(F.coalesce(bare, F.lit("")) == "", "blank").when(F.col("occurrence") > 1, "duplicate")
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").repartition("conv_id")
            .withColumn("occurrence", F.row_number().over(same))
            .sortWithinPartitions("conv_id", "turn", "role", "text", "occurrence")
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


def _letter(role: str | None, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "-"
    initial = role[0] if role and role[0] in "sua" else "x"
    return initial.upper() if fault == "truncated" else initial


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def repairs(messages: Iterator[tuple]) -> Iterator[tuple[str, int, tuple | None, str | None]]:
    """Edit, its cost, the message (None for an insertion) and its new role, for one conversation.

    Blocks of messages join the span of all before them.  Edits that are part of
    every best derivation so far are settled and leave memory at once.
    """
    messages = iter(messages)
    best: Cells = {("0", "0"): (0, "")}
    waiting: list[tuple] = []
    state, more = "0", True
    while more:
        block = [row for _, row in zip(range(BLOCK), messages)]
        more = len(block) == BLOCK
        waiting += block
        if block:
            best = join_spans(best, parse("".join(_letter(row[2], row[4]) for row in block)))
        if not more:
            best = {states: found for states, found in best.items() if states[1] in ENDS}
            best = dict([min(best.items(), key=lambda item: item[1])])
        settled = os.path.commonprefix([edits for _, edits in best.values()])
        at = 0
        for edit in settled:
            row = None if edit == INSERT else waiting[at]
            at += row is not None
            role = None
            if edit != DELETE:
                initial = row[2][0] if edit == KEEP else next(r for r in FOLLOWS[state] if r in ROLES)
                state, role = FOLLOWS[state][initial], row[2] if edit == KEEP else ROLES[initial]
            kept_truncated = edit in (KEEP, REROLE) and row[4] == "truncated"
            yield edit, COSTS[edit] + TRUNCATED_COST * kept_truncated, row, role
        waiting = waiting[at:]
        best = {states: (cost, edits[len(settled):]) for states, (cost, edits) in best.items()}


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, in order.

    Reads conv_id, turn, role and text.  Returns conv_id, step (from 1), edit
    (``K`` keep, ``R`` new role, ``D`` delete, ``I`` insert), turn, role and text
    after the repair, and fault.  A deleted message keeps its text and has no
    role; the others, by step, are the repaired conversation.  A NULL or unknown
    role can't be kept, a NULL text is blank, and rows with a NULL conv_id form
    one conversation.  Repeated rows are duplicates of each other.
    """
    def run(batches):
        rows = []
        for conversation, messages in _conversations(batches):
            for step, (edit, _, row, role) in enumerate(repairs(messages), 1):
                rows.append((conversation, step, edit, row and row[1], role, row[3] if row else "", row and row[4]))
                if len(rows) >= 4096:
                    yield _batch(rows, schema)
                    rows = []
        yield _batch(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
    return mark_faults(turns).mapInArrow(run, "conv_id long, step long, edit string, turn long, role string, text string, fault string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair with a digest of the repaired messages.

    Returns conv_id, gaps (turns missing between the first and the last), blank,
    duplicate, truncated (messages by first fault), illegal (neighbours whose
    roles can't follow each other), cost, audit (the initials of all edits) and
    repaired_sha256 (of ``role:text`` lines).  Odd rows are handled as in
    ``repair_turns``; an empty table gives no rows.
    """
    def run(batches):
        rows = []
        for conversation, messages in _conversations(batches):
            faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
            audit, digest = [], hashlib.sha256()
            total = distinct = illegal = 0
            first = last = before = None
            kept = False
            for edit, cost, row, role in repairs(messages):
                audit.append(edit)
                total += cost
                if row is not None:
                    _, turn, old_role, _, fault = row
                    faults[fault] += 1
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                    initial = (old_role or " ")[0]
                    illegal += before is not None and before + initial not in LEGAL_PAIRS
                    before = initial
                if role is not None:
                    digest.update(f"{chr(10) if kept else ''}{role}:{row[3] if row else ''}".encode())
                    kept = True
            gaps = last - first + 1 - distinct if distinct else 0
            rows.append((conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, total,
                         "".join(audit), digest.hexdigest()))
            if len(rows) >= 4096:
                yield _batch(rows, schema)
                rows = []
        yield _batch(rows, schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in counts), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])
    return mark_faults(turns).mapInArrow(
        run, f"conv_id long, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string")
