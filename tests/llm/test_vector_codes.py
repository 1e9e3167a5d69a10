"""Vector codes against a plain search of the nearest entries, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from sessionscope.llm import vector_codes
from sessionscope.llm.vector_codes import Trie, code_vectors


def coded_plainly(rows: list[tuple], parts: int, entries: int) -> dict[int, tuple]:
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    depth = len(kept[0][1]) // parts
    cut = {i: [v[p * depth:(p + 1) * depth] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def nearest(p: int, part: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(books[p]))

    for _ in range(2):
        held = [[[] for _ in book] for book in books]
        for own in cut.values():
            for p, part in enumerate(own):
                held[p][nearest(p, part)[1]].append(part)
        books = [[[sum(x) // len(x) for x in zip(*members)] if members else entry for members, entry in zip(held[p], book)]
                 for p, book in enumerate(books)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {i: [nearest(p, part) for p, part in enumerate(own)] for i, own in cut.items()}
    errors = {i: sum(e for e, _ in found[i]) for i in found}
    labels = {i: label for i, _, label in kept}
    return {i: ("".join(f"{at:02x}" for _, at in found[i]), errors[i],
                sum(errors[j] for j in errors if labels[j] == labels[i]), digest) for i in found}


def test_codes_equal_those_of_a_plain_search(spark, monkeypatch):
    """Few distinct components, so that parts repeat and share prefixes; missing and infinite ones; one hot label."""
    monkeypatch.setattr(vector_codes, "FRAME", 5)
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in rng.integers(-4, 5, 12) / 100], None if i % 7 == 0 else int(i % 3 == 0)) for i in rng.permutation(300)]
    rows += [(1000 + i, [0.5] * 12, 1) for i in range(40)]
    rows += [(-1, None, 1), (-2, [None] + [0.1] * 11, 1), (-3, [math.nan] * 12, 1), (-4, [math.inf] + [0.0] * 11, 1), (-5, [], None)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    found = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in code_vectors(vectors, parts=4, entries=10).collect()}
    narrow = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert found == coded_plainly(narrow, 4, 10)
    assert code_vectors(vectors.where("false")).count() == 0


def test_vectors_that_cannot_be_cut_alike_are_left_out(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0], 1), (3, [1.0, 2.0, 3.0, 4.0], 1), (4, [1e300, -1e300], None)],
                                    "vec_id long, embedding array<double>, label int")
    assert {r.vec_id for r in code_vectors(vectors, parts=2, entries=1).collect()} == {1, 4}


def test_trie_shares_prefixes_and_counts_repeats():
    rows = np.array([[1, 2, 3], [1, 2, 4], [0, 0, 0], [1, 2, 3]])
    trie = Trie(rows)
    assert [len(nodes) for nodes in trie.nodes] == [2, 2, 3] and trie.counts.tolist() == [1, 2, 1]
    assert (trie.rows[trie.leaf_of] == rows).all()
