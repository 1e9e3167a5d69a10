"""Compresses vectors to short codes by a codebook per part of a vector.

Components become integers, a vector is cut into equal parts, and each part is replaced by the
index of its nearest codebook entry. A task sorts the distinct parts of a batch into a trie and
walks it depth first: the distances of a prefix to all entries are added up once and shared by every
part below it. Only codebooks, whose size doesn't depend on the number of vectors, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscope.llm.texts import written

#: Nodes whose distance vectors are held at once at each depth of the trie.
FRAME = 4096
#: Larger components count as this one, so that sums of squares fit 64 bits.
LARGEST = 2**27


class Trie:
    """The distinct rows of an integer matrix in lexicographic order, with the nodes of every depth."""

    def __init__(self, parts: np.ndarray) -> None:
        order = np.lexsort(parts.T[::-1])
        rows = parts[order]
        differs = rows[1:] != rows[:-1]
        #: Whether a row starts a new node at a depth: it differs from the row before there or higher up.
        starts = np.vstack([np.ones((1, parts.shape[1]), bool), np.logical_or.accumulate(differs, axis=1)])
        leaf = starts[:, -1]
        self.rows, self.counts = rows[leaf], np.diff(np.append(np.flatnonzero(leaf), len(rows)))
        self.leaf_of = np.empty(len(rows), np.int64)
        self.leaf_of[order] = np.cumsum(leaf) - 1
        self.nodes = [np.flatnonzero(starts[leaf, depth]) for depth in range(parts.shape[1])]

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per distinct row its nearest entry (the lower index at equal distance) and the squared distance."""
        index, error = np.empty((2, len(self.rows)), np.int64)
        last = len(self.nodes) - 1
        waiting = [(0, 0, len(self.nodes[0]), np.zeros((1, len(entries)), np.int64), np.zeros(1, np.int64))]
        while waiting:
            depth, low, high, above, parents = waiting.pop()
            if high - low > FRAME:
                waiting.append((depth, low + FRAME, high, above, parents))
                high = low + FRAME
            at = self.nodes[depth][low:high]
            parent = np.searchsorted(parents, at, "right") - 1
            sums = above[parent] + (self.rows[at, depth][:, None] - entries[:, depth]) ** 2
            if depth == last:
                index[at] = best = sums.argmin(axis=1)
                error[at] = sums[np.arange(len(at)), best]
            else:
                end = self.nodes[depth][high] if high < len(self.nodes[depth]) else len(self.rows)
                below = np.searchsorted(self.nodes[depth + 1], [at[0], end])
                waiting.append((depth + 1, below[0], below[1], sums, at))
        return index, error


def whole_numbers(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Vectors of equal length as integers: (part, vector, position within the part)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    whole = np.clip(values, -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def codable(vectors: DataFrame, parts: int) -> DataFrame:
    """(vec_id, embedding, label) of the vectors without missing or infinite components that can be cut evenly."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    size = F.size("embedding")
    return vectors.select("vec_id", "embedding", "label").where(finite & (size > 0) & (size % parts == 0))


def code_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Codes of vectors: (vec_id, label, code, error, label_error, codebooks_sha256).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Each codebook
    starts with the vectors of the smallest ids; each round assigns all parts and moves every used
    entry to the floor of its parts' mean. ``code`` has two hex digits a part, ``error`` is the squared
    distance to the coded vector and ``label_error`` its sum over the label, missing labels together.

    Vectors that are missing, empty, not divisible into ``parts``, or hold a missing, infinite or NaN
    component are left out, as are those of another length than the vector of the smallest id.
    Repeated rows are coded each. An empty table gives no rows.
    """
    vectors = codable(vectors, parts)
    first = vectors.orderBy("vec_id", "embedding").select("embedding").limit(1).toArrow()["embedding"]
    width = len(first[0]) if len(first) else parts
    vectors = vectors.where(F.size("embedding") == width)
    seeds = vectors.orderBy("vec_id", "embedding").select("embedding").limit(entries).toArrow()["embedding"]
    books = whole_numbers(seeds, scale, parts) if len(seeds) else np.zeros((parts, 1, width // parts), np.int64)
    depth = width // parts
    sums = [f"sum_{i}" for i in range(depth)]

    for _ in range(rounds):
        def assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], depth + 1), np.int64)
            for batch in batches:
                for part, rows in enumerate(whole_numbers(batch["embedding"], scale, parts)):
                    if len(rows):
                        trie = Trie(rows)
                        index, _ = trie.nearest(books[part])
                        weighted = np.column_stack([trie.rows, np.ones(len(index), np.int64)]) * trie.counts[:, None]
                        np.add.at(total[part], index, weighted)
            flat = total.reshape(-1, depth + 1)
            used = np.flatnonzero(flat[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, flat[used].T)], ["slot", *sums, "n"])

        schema = ", ".join(f"{name} long" for name in ["slot", *sums, "n"])
        moved = vectors.select("embedding").mapInArrow(assigned, schema).groupBy("slot").agg(
            *(F.sum(name).alias(name) for name in [*sums, "n"])).toPandas()
        books = books.copy()
        books.reshape(-1, depth)[moved["slot"]] = moved[sums].to_numpy() // moved[["n"]].to_numpy()

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, parts), np.int64), np.zeros(batch.num_rows, np.int64)
            for part, rows in enumerate(whole_numbers(batch["embedding"], scale, parts)):
                if len(rows):
                    trie = Trie(rows)
                    index, error = trie.nearest(books[part])
                    codes[:, part] = index[trie.leaf_of]
                    errors += error[trie.leaf_of]
            text = [bytes(row).hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(text, pa.string()), pa.array(errors)],
                                             ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    codes = written(vectors.mapInArrow(coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"),
                    "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
