"""Spelling variants against a comparison of all pairs, on made-up words with odd ones among them."""

import random
from collections import Counter

import pytest

from finlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def groups(counts):
    """word -> (form, root, n, n_near, form_n) by comparing all pairs."""
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def words():
    """Made-up words of few letters, so that many are near, with chains of forms, ties, and words of one letter repeated."""
    draw = random.Random(3)
    out = {"".join(draw.choice("abé") for _ in range(draw.randint(6, 8))): draw.choice([5, 6, 30, 31, 200, 1500]) for _ in range(500)}
    chain = ["winterly", "winterlyx", "winterlyxy", "winterlyxyz", "winterlyxyzq", "winterlyxyzqv"]
    out |= {w: 5 * 6 ** (len(chain) - k) for k, w in enumerate(chain)}
    return out | {"a" * n: 7 * n ** 3 for n in range(6, 12)} | {"": 9, "b": 9, "c": 50, "bc": 400, "ß" * 300: 5, "ß" * 301: 25}


def test_groups_equal_a_comparison_of_all_pairs(spark, words):
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()] + [(None, 8, "x")], "word string, n long, form string").repartition(4)
    rows = spelling.group_variants(table).collect()
    expected = groups(words)
    assert len(rows) == len(expected)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    # Words of one letter have empty chunks, which meet too.
    assert got == expected
    assert got["winterlyxyzqv"][1] == "winterly"


def test_words_of_texts(spark):
    texts = ["Müller's GARTEN, garten; gartenÄ x-garten_1", None, "", "Garten " * 5000, "garten", "garten", "kurz " * 9, "Wintér " * 4]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {"garten": 5005}
    assert Counter(r.form for r in spelling.group_spellings(docs).collect()) == {None: 1}
    assert spelling.group_spellings(docs.limit(0)).count() == 0
