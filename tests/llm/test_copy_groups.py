"""Groups of near copies against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sessionscope.llm import compressed_minhash
from sessionscope.llm.compressed_minhash import estimated, group_copies, registers


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def edited(text: list[str], changes: int, seed: int) -> str:
    out = list(text)
    for at in random.Random(seed).sample(range(len(out)), changes):
        out[at] = f"new{seed}x{at}"
    return " ".join(out)


def groups_by_all_pairs(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts.items():
        own = [w.lower() for w in (text or "").split()]
        sets[key] = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set())
    root = {key: key for key in texts}

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {key: (len(sets[key]), top(key)) for key in texts}


def check(spark, texts: dict[int, str | None], **settings) -> dict[int, tuple[int, int]]:
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, sketch int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_copies(docs, **settings).collect()}
    assert found == groups_by_all_pairs(texts, settings.get("words", 5), settings.get("percent", 80))
    return found


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    """A large group of near copies around the threshold, split into slices, beside small and odd texts."""
    monkeypatch.setattr(compressed_minhash, "SLICE", 20)
    base = words(1, 200)
    texts: dict[int, str | None] = {i: edited(base, i % 9, i) for i in range(1, 120)}
    texts |= {200 + i: edited(words(i, 60), i % 3, i) for i in range(30)} | {300 + i: " ".join(words(i, 60)) for i in range(30)}
    texts |= {400: None, 401: "", 402: " \t\n", 403: "One", 404: "one", 405: "a b c d e", 406: "a b c d e f", 407: " ".join(words(9, 30000))}
    texts |= {408: texts[407] + " more", 409: "a a a a a a a a", 410: "a a a a a"}
    found = check(spark, texts, words=4)
    assert len({root for _, root in found.values()}) < len(texts)


def test_rounds_go_on_until_no_pair_is_left(spark, monkeypatch):
    """Chains of documents that each link only with the next, at another setting."""
    base = words(5, 300)
    texts = {i: " ".join(base[3 * i:3 * i + 150]) for i in range(45)}
    check(spark, texts, words=3, percent=90)


def test_empty_table_and_rows_that_share_an_id(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "g h i"), (2, "g h i"), (None, "g h i")], "doc_id long, text string")
    assert group_copies(docs.where("false")).count() == 0
    assert sorted(r.doc_id for r in group_copies(docs).collect()) == [1, 2]


@pytest.mark.parametrize("size", [3, 40, 2000])
def test_estimates_are_close_to_the_similarity(size):
    rng, equal = np.random.default_rng(size), []
    for _ in range(60):
        codes = rng.integers(0, 2**63, 4 * size // 3 or 1, dtype=np.uint64)
        a, b = codes[:size], codes[len(codes) - size:]
        equal.append((registers(a) == registers(b)).mean())
    truth = (2 * size - len(codes)) / len(codes)
    sizes = np.full(60, size)
    assert abs(estimated(np.array(equal), sizes, sizes).mean() - truth) < 0.03
