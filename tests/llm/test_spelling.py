"""Spelling variants against a comparison of all pairs of words, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from sessionscope.llm import spelling
from sessionscope.llm.spelling import group_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def variants_by_all_pairs(texts: dict[int, str | None]) -> dict[str, tuple]:
    counts: Counter = Counter()
    for key, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = crc32(f"{key}:{run}".encode())
            cut = code % len(run)
            counts[run if code % 97 else run[:cut] + run[cut + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found, forms = {}, {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        if others and -others[0][0] >= 2 * n:
            forms[word] = others[0][1]
        found[word] = (n, len(others), forms.get(word), counts.get(forms.get(word)))
    for word in found:
        root = word
        while root in forms:
            root = forms[root]
        found[word] += (root,)
    return found


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    """Words of few letters and of both alphabets' ranges, so that many are near and regions hold several halves."""
    monkeypatch.setattr(spelling, "REGION", 40)
    monkeypatch.setattr(spelling, "BLOCK", 7)
    monkeypatch.setattr(spelling, "HELD", 50)
    rng = random.Random(3)
    words = ["".join(rng.choices("abéÿ", (6, 5, 2, 1), k=rng.choice((4, 5, 5, 6, 7, 9)))) for _ in range(500)]
    texts: dict[int, str | None] = {i: " ".join(rng.choices(words, range(1, 501), k=300)) for i in range(60)}
    texts |= {100: None, 101: "", 102: "Ünder×Score_UPPER Upper upper uPPer Łabcde", 103: "x" * 5000 + " " + "y" * 4999}
    texts |= {104: ("x" * 5000 + " " + "x" * 4999 + "-") * 4}
    docs = spark.createDataFrame([(k, t, "w") for k, t in texts.items()], "doc_id long, text string, word string")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in group_variants(docs).collect()}
    assert found == variants_by_all_pairs(texts)
    assert any(form and root != form for _, _, form, _, root in found.values())
    assert group_variants(docs.where("false")).count() == 0
