"""Nearest issues by vector and by wording against plain comparisons of all pairs. Texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from sessionscope.operators.nearest import nearest, nearest_by_wording, vector_similarities


def cosine(a: dict, b: dict) -> float:
    size = math.sqrt(sum(x * x for x in a.values())) * math.sqrt(sum(x * x for x in b.values()))
    return sum(x * b.get(term, 0) for term, x in a.items()) / size if size else 0.0


def best(own: dict, corpus: list[tuple[int, dict]]) -> tuple[float, int]:
    found = [(cosine(own, other), number) for number, other in corpus]
    top = max(found)[0]
    return top, min(number for value, number in found if value >= top - 1e-9)


def test_vectors_in_blocks_equal_all_pairs(spark):
    rng = random.Random(2)
    vectors = [[rng.choice((-1.0, 0.0, 0.5, 2.0)) for _ in range(4)] for _ in range(90)] + [[0.0] * 4]
    queries = spark.createDataFrame(list(enumerate(vectors[:40])) + [(99, [0.0] * 4)], "id int, embedding array<double>")
    corpus = spark.createDataFrame(list(enumerate(vectors[40:])), "number long, embedding array<double>")
    found = {r.id: (r.max_similarity, r.nearest_issue) for r in nearest(queries, ["id"], corpus, vector_similarities, block=13).collect()}
    plain = [(i, dict(enumerate(v))) for i, v in enumerate(vectors[40:])]
    for i, vector in [*enumerate(vectors[:40]), (99, [0.0] * 4)]:
        similarity, number = best(dict(enumerate(vector)), plain)
        assert math.isclose(found[i][0], similarity, abs_tol=1e-9) and found[i][1] == number
    assert nearest(queries, ["id"], corpus.limit(0), vector_similarities).count() == 0


def test_wording_equals_all_pairs(spark):
    rng = random.Random(5)
    words = ["Cache", "stale", "ошибка", "retry", "x1", "lock", "deploy", "the", "the", "the", "é"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(60)]
    candidates = [("a", i, text) for i, text in enumerate(texts[:25] + ["", " -- ", "unheard", "STALE, cache!", "cache stale"])]
    issues = [(i % 30, text) for i, text in enumerate(texts[25:] + ["", "stale cache"])]
    found = {r.at: r for r in nearest_by_wording(spark.createDataFrame(candidates, "run string, at int, text string"), ["run", "at"],
                                                 spark.createDataFrame(issues, "number long, text string")).collect()}
    counts = [Counter(re.findall(r"[^\W_]+", text.lower())) for text in [c[2] for c in candidates] + [i[1] for i in issues]]
    held = Counter(term for own in counts for term in own)
    weights = [{t: n * (math.log((1 + len(counts)) / (1 + held[t])) + 1) for t, n in own.items()} for own in counts]
    corpus = [(number, w) for (number, _), w in zip(issues, weights[len(candidates):])]
    assert len(found) == len(candidates)
    for (_, at, _), own in zip(candidates, weights):
        similarity, number = best(own, corpus)
        assert math.isclose(found[at].max_similarity, similarity, abs_tol=1e-9)
        assert found[at].nearest_issue == (number if similarity else None)
    assert found[28].max_similarity == found[29].max_similarity
    none = nearest_by_wording(spark.createDataFrame(candidates, "run string, at int, text string"), ["run", "at"],
                              spark.createDataFrame([], "number long, text string"))
    assert {(r.max_similarity, r.nearest_issue) for r in none.collect()} == {(0.0, None)}
