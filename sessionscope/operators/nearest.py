"""Finds the nearest row of a corpus for every query row, by vectors or by wording.

Both sides are cut into blocks. Each pair of a query block and a corpus block is one group of a
cogrouped map, which compares all its rows at once in numpy and passes on one best match per query, so
neither a task nor the shuffle holds pairs of rows. Vectors are compared by a matrix product, texts by
their term weights through an inverted index of the block.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscope.session import materialise

#: Rows of a block on either side.
BLOCK = 4096
#: Similarities that differ by less count as equal; the smaller number is then nearest.
TIE = 1e-9


def list_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of unit length; a zero vector stays zero."""
    flat = column.combine_chunks()
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    norms = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def vector_similarities(queries: pa.Table, corpus: pa.Table) -> np.ndarray:
    """Cosine of every query vector with every corpus vector."""
    return list_matrix(queries["embedding"]) @ list_matrix(corpus["embedding"]).T


def term_similarities(queries: pa.Table, corpus: pa.Table) -> np.ndarray:
    """Cosine of every query text with every corpus text, by the postings of the query's terms."""
    lists = corpus["terms"].combine_chunks()
    terms, weights = (corpus[name].combine_chunks().flatten().to_numpy() for name in ("terms", "weights"))
    holder = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    order = np.argsort(terms, kind="stable")
    terms, weights, holder = terms[order], weights[order], holder[order]
    found = np.zeros((len(queries), len(lists)))
    for i, (own, own_weights) in enumerate(zip(queries["terms"].to_pylist(), queries["weights"].to_pylist())):
        low, high = np.searchsorted(terms, own, "left"), np.searchsorted(terms, own, "right")
        for start, end, weight in zip(low, high, own_weights):
            found[i, holder[start:end]] += weight * weights[start:end]
    return found


def nearest(queries: DataFrame, key: list[str], corpus: DataFrame, similarities: Callable[[pa.Table, pa.Table], np.ndarray],
            block: int = BLOCK) -> DataFrame:
    """(key, max_similarity, nearest_issue) for every query row; no rows if the corpus is empty.

    ``corpus`` has a ``number`` per row. Among equally similar rows the smallest number counts.
    """
    slices, blocks = (ceil(side.count() / block) for side in (queries, corpus))
    if not slices or not blocks:
        return queries.select(*key, F.lit(0.0).alias("max_similarity"), F.lit(0).cast("long").alias("nearest_issue")).limit(0)

    def placed(side: DataFrame, by: list[str], own: str, count: int, other: str, others: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64(*by), F.lit(count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def compare(group: pa.Table, members: pa.Table) -> pa.Table:
        out = group.select(key)
        if not len(group) or not len(members):
            return out.slice(0, 0).append_column("similarity", pa.array([], pa.float64())).append_column("number", pa.array([], pa.int64()))
        members = members.sort_by("number")
        values = similarities(group, members)
        first = (values >= values.max(axis=1, keepdims=True) - TIE).argmax(axis=1)
        return out.append_column("similarity", pa.array(values.max(axis=1))).append_column("number", members["number"].take(pa.array(first)))

    kinds = dict(queries.dtypes)
    schema = ", ".join([*(f"{name} {kinds[name]}" for name in key), "similarity double, number long"])
    best = placed(queries, key, "slice", slices, "block", blocks).groupBy("slice", "block").cogroup(
        placed(corpus, ["number"], "block", blocks, "slice", slices).groupBy("slice", "block")).applyInArrow(compare, schema)
    top = best.groupBy(*key).agg(F.max("similarity").alias("max_similarity"), F.collect_list(F.struct("similarity", "number")).alias("of"))
    level = F.filter("of", lambda x: x["similarity"] >= F.col("max_similarity") - TIE)
    return top.select(*key, "max_similarity", F.array_min(F.transform(level, lambda x: x["number"])).alias("nearest_issue"))


def terms_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.transform(F.filter(F.split(text, "[^\\p{L}\\p{N}]+"), lambda t: t != ""), lambda t: F.lower(t))


def term_weights(texts: DataFrame, key: list[str]) -> DataFrame:
    """Sparse unit vectors of texts: (key, terms, weights), terms as 64-bit hashes.

    ``texts`` has a ``text`` per row; rows need distinct keys. A term weighs its count times
    ln((1 + texts) / (1 + texts that hold it)) + 1. Texts without terms give no row.
    """
    texts = materialise(texts)
    counts = texts.select(*key, F.explode(terms_of(F.col("text"))).alias("term")).groupBy(*key, F.xxhash64("term").alias("term")).agg(
        F.count("*").alias("count"))
    held = counts.groupBy("term").agg(F.count("*").alias("texts"))
    weight = F.col("count") * (F.log((1 + F.lit(texts.count())) / (1 + F.col("texts"))) + 1)
    rows = counts.join(held, "term").groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("term", weight.alias("w")))).alias("of"),
                                                       F.sqrt(F.sum(weight * weight)).alias("norm"))
    return rows.select(*key, F.col("of.term").alias("terms"), F.transform("of", lambda x: x["w"] / F.col("norm")).alias("weights"))


def nearest_by_wording(candidates: DataFrame, key: list[str], issues: DataFrame) -> DataFrame:
    """Every candidate with its most similar issue by wording: (key, max_similarity, nearest_issue).

    Both sides have a ``text``, issues also a ``number``, which rows may share. Terms are weighed over
    both. Without a common term the similarity is 0 and there is no nearest issue.
    """
    none = [F.lit(None).cast(kind).alias(name) for name, kind in candidates.dtypes if name in key]
    both = materialise(candidates.select(*key, F.lit(None).cast("long").alias("number"), "text").union(
        issues.select(*none, "number", "text")).withColumn("row", F.monotonically_increasing_id()))
    weights = materialise(term_weights(both.select("row", "text"), ["row"]).join(both.drop("text"), "row"))
    found = nearest(weights.where("number is null").select(*key, "terms", "weights"), key,
                    weights.where("number is not null").select("number", "terms", "weights"), term_similarities)
    return candidates.select(*key).join(found, key, "left").select(
        *key, F.coalesce("max_similarity", F.lit(0.0)).alias("max_similarity"),
        F.when(F.col("max_similarity") > 0, F.col("nearest_issue")).alias("nearest_issue"))
