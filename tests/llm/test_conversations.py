"""Conversation repair against a search over all edits, on small made-up conversations with odd rows among them."""

import hashlib
import random
import re
from heapq import heappop, heappush
from itertools import groupby

import pytest

from finlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def cheapest(rows):
    """Cost and edits of the cheapest repair by a search from the first message on, cheapest edits first."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        key = at, roles[-1:]
        if key in seen:
            continue
        seen.add(key)
        ends = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        for role in "ua":
            if role in ends:
                heappush(queue, (cost + 2, edits + "I", at, roles + role))
        if at < len(rows):
            initial, fault = rows[at]
            heappush(queue, (cost + 3, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if initial in ends and initial:
                    heappush(queue, (cost + extra, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    if role in ends:
                        heappush(queue, (cost + 2 + extra, edits + "R", at + 1, roles + role))


def faults(rows):
    seen, out = set(), []
    for _, _, role, text in rows:
        bare = (text or "").strip("\t\n\x0b\x0c\r ")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def order(row):
    return tuple((v is not None, v) for v in row)


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations: random roles and faults, NULLs in every column, repeated rows, and two that take more than one block."""
    draw = random.Random(5)
    texts = ["Fine.", "Well?", "cut off", "", " \t\n", None, "one more!", "ends. \x0b", "café ß.", "no-break\xa0"]
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]
    out = [(c, draw.choice([*range(6), None]), draw.choice(roles), draw.choice(texts) if draw.random() < .5 else f"Text {draw.random()}.")
           for c in range(150) for _ in range(draw.randint(1, 9))]
    out += [(None, k, "user", f"{k}.") for k in range(3)]
    out += [(900, k, ["user", "assistant"][k % 2], f"Long {k}." * 20) for k in range(1500) if k != 700]
    out += [(901, k, None, f"Nobody {k}.") for k in range(1100)]
    return out + out[:40]


def test_repairs_equal_a_search_over_all_edits(spark, rows):
    turns = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).repartition(5)
    got = {r.conv_id: r for r in conversations.repair_reports(turns).collect()}
    edits = {}
    for r in conversations.repair_turns(turns).collect():
        edits.setdefault(r.conv_id, []).append(r)
    assert len(got) == len(edits) == 153
    for conv, group in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        group = list(group)
        found = faults(group)
        r, steps = got[conv], sorted(edits[conv], key=lambda e: e.step)
        initials = [(role or " ")[0] for _, _, role, _ in group]
        assert (r.cost, r.audit) == cheapest(list(zip([i if i in "sua" else "" for i in initials], found))), conv
        assert (r.blank, r.duplicate, r.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        turns_seen = {t for _, t, _, _ in group if t is not None}
        assert r.gaps == (max(turns_seen) - min(turns_seen) + 1 - len(turns_seen) if turns_seen else 0)
        assert "".join(e.edit for e in steps) == r.audit
        kept = [(e.role, e.text) for e in steps if e.role is not None]
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept))
        assert hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest() == r.repaired_sha256
        assert [e.text for e in steps if e.edit != "I"] == [text for *_, text in group]


def test_every_split_of_a_span_gives_the_same_derivations():
    draw = random.Random(8)
    for _ in range(60):
        span = "".join(draw.choice("suaSUAx-") for _ in range(draw.randint(2, 9)))
        whole = conversations.parse(span)
        assert all(conversations.join_spans(conversations.parse(span[:k]), conversations.parse(span[k:])) == whole for k in range(1, len(span)))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_reports(turns).count() == conversations.repair_turns(turns).count() == 0
