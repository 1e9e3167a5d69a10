"""Queries whose result is an estimate or a clustering, checked against brute force by
the laws they promise: approximate counts and quantiles against exact ones, k-means
against exhaustive numpy starts, TF-IDF vectors by their geometry."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from oracle_compare import duckdb_rows

from sessionscope.oracles import oracle_sql
from sessionscope.operators import sessions as ops
from sessionscope.plans import answers, reports
from sessionscope.plans.common import transcript_events


def lake(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_daily_sessions_within_error(spark, data_dir):
    folder = lake(data_dir)
    got = {(r.org, r.day): (r.sessions, r.devs) for r in reports.approx_daily_sessions(spark, folder).collect()}
    exact_sql = oracle_sql("transcript_events") + """
        SELECT org, CAST(ts AS DATE) AS day, count(DISTINCT session_id) AS sessions, count(DISTINCT dev) AS devs
        FROM ev WHERE ts IS NOT NULL GROUP BY ALL"""
    exact = {(o, d): (s, v) for o, d, s, v in duckdb_rows(folder, exact_sql, ["org", "day", "sessions", "devs"])}
    assert set(got) == set(exact)

    def close(estimate, truth):
        return abs(estimate - truth) <= 2 if truth < 40 else abs(estimate - truth) <= 0.05 * truth

    for key, (sessions_exact, devs_exact) in exact.items():
        assert close(got[key][0], sessions_exact), key
        assert close(got[key][1], devs_exact), key


def test_approx_session_length_quantiles_within_rank_error(spark, data_dir):
    folder = lake(data_dir)
    got = {r.org: r for r in reports.approx_session_length_quantiles(spark, folder).collect()}
    lengths = ops.session_profile(transcript_events(spark, folder)).select("org", "events").toPandas()
    assert set(got) == set(lengths["org"])
    for org, group in lengths.groupby("org"):
        ordered = np.sort(group["events"].to_numpy())
        n = len(ordered)
        assert got[org].sessions == n
        for q, value in ((0.5, got[org].p50), (0.9, got[org].p90), (0.99, got[org].p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(ordered == value)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n, (org, q, value)


def best_kmeans_cost(points: np.ndarray, k: int, seeds=range(10), rounds: int = 300) -> float:
    """Lowest within-group squared distance over seeded k-means++ starts with Lloyd rounds."""
    best = math.inf
    for seed in seeds:
        rng = np.random.default_rng(seed)
        centres = [points[rng.integers(len(points))]]
        for _ in range(1, k):
            d = np.min(((points[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
            p = d / d.sum() if d.sum() > 0 else np.full(len(points), 1 / len(points))
            centres.append(points[rng.choice(len(points), p=p)])
        c = np.array(centres)
        for _ in range(rounds):
            labels = ((points[:, None] - c[None]) ** 2).sum(-1).argmin(1)
            moved = np.array([points[labels == j].mean(0) if (labels == j).any() else c[j] for j in range(k)])
            if np.allclose(moved, c):
                break
            c = moved
        labels = ((points[:, None] - c[None]) ** 2).sum(-1).argmin(1)
        cost = sum(((points[labels == j] - points[labels == j].mean(0)) ** 2).sum()
                   for j in range(k) if (labels == j).any())
        best = min(best, cost)
    return best


def test_kmeans_laws(spark, data_dir):
    folder = lake(data_dir)
    vectors = pd.read_parquet(os.path.join(folder, "summary_vectors.parquet"))
    vectors = vectors.drop_duplicates("session_id").set_index("session_id")
    got = answers.kmeans_assign(spark, folder).toPandas().set_index("session_id")
    k = int(answers.cluster_count_rule(spark, folder).first()["k"])
    assert set(got.index) == set(vectors.index)
    points = np.stack([np.asarray(v, dtype=float) for v in vectors.loc[got.index, "embedding"]])
    labels = got["cluster"].to_numpy()
    assert set(labels) <= set(range(k))
    centres = {j: points[labels == j].mean(0) for j in set(labels)}
    own = np.array([((p - centres[j]) ** 2).sum() for p, j in zip(points, labels)])
    assert np.allclose(own, got["distance"].to_numpy(), atol=1e-6)
    nearest = np.array([min(((p - c) ** 2).sum() for c in centres.values()) for p in points])
    assert np.all(own <= nearest + 1e-6)
    assert own.sum() <= 1.05 * best_kmeans_cost(points, k)


def test_summary_clustering_groups(spark, data_dir):
    groups = answers.summary_clustering_run(spark, lake(data_dir)).collect()
    members = [s for g in groups for s in g.session_ids]
    assert len(members) == len(set(members))
    for g in groups:
        assert g.frequency == len(g.session_ids) >= 3
        assert list(g.session_ids) == sorted(g.session_ids)


def test_tfidf_vector_geometry(spark, data_dir):
    folder = lake(data_dir)
    vectors = {(r.session_id, r.attempt): np.asarray(r.vector)
               for r in answers.tfidf_fallback_embeddings(spark, folder).collect()}
    texts = {(r.session_id, r.attempt): r.text for r in answers.embedding_text(spark, folder).collect()}
    assert set(vectors) == set(texts)
    assert len({len(v) for v in vectors.values()}) == 1
    for v in vectors.values():
        norm = np.linalg.norm(v)
        assert norm == 0 or abs(norm - 1) < 1e-6
    terms = {key: set(t for t in pd.Series([text.lower()]).str.split(r"[^\w]+|_", regex=True)[0] if t)
             for key, text in texts.items()}
    keys = sorted(vectors)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if texts[a] == texts[b]:
                assert np.allclose(vectors[a], vectors[b])
            elif not terms[a] & terms[b]:
                assert abs(float(vectors[a] @ vectors[b])) < 1e-9
