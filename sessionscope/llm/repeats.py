"""Finds the windows of documents that an earlier document holds too, without a row per window.

A window's anchor is the smallest hash of the short runs of symbols inside it, so equal windows
have equal anchors, and neighbouring windows mostly share theirs. Anchors that one document alone
holds rule out nearly all windows; only the rest are compared. Both comparisons aggregate by hash
before they shuffle and answer the first holder alone, whose share of the answers is no more than
its own windows: a passage that a third of all documents hold never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscope.llm.texts import BYTE_CODES, Powers, prefix_sums, utf8_rows, window_hashes, word_hashes, written


@dataclass(frozen=True)
class Windows:
    """Windows of ``width`` symbols, words or bytes, and anchors of ``gram`` symbols."""

    width: int
    gram: int
    words: bool

    def hashes(self, data: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
        """The hash and the anchor of every window of a text."""
        codes = word_hashes(data, powers)[0] if self.words else BYTE_CODES[data]
        if len(codes) < self.width:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        sums = prefix_sums(codes, powers)
        return (window_hashes(sums, self.width, powers),
                sliding_least(window_hashes(sums, self.gram, powers), self.width - self.gram + 1))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return values if span == width else np.minimum(values[:span - width], values[width - span:])


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def per_document(rows_of: Callable[..., tuple[np.ndarray, ...]], columns: list[str], names: list[str]):
    """An Arrow function that gives each document the rows that ``rows_of(text, *columns)`` makes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [rows_of(data, *(None if not (x := batch[c][i]).is_valid else x.values.to_numpy() for c in columns))
                    for i, data in enumerate(utf8_rows(batch["text"]))]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(m[0]) for m in made])
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(np.concatenate(x)) for x in zip(*made))], names)
    return rows


def lone_anchors(docs: DataFrame, windows: Windows, among: Callable[..., np.ndarray] | None = None,
                 columns: tuple[str, ...] = ()) -> DataFrame:
    """Per document the places of the anchors that no other document holds: (doc_id, lone).

    ``among(text, *columns)`` may mark the windows that count; the anchors of others are passed over.
    """
    powers = Powers()

    def anchors(data: np.ndarray, *given: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        held = windows.hashes(data, powers)[1]
        places = np.flatnonzero(among(data, *given)) if among else np.arange(len(held))
        starts = places[runs(held[places])]
        found, at = np.unique(held[starts], return_index=True)
        return found.view(np.int64), starts[at].astype(np.int32)

    rows = docs.mapInArrow(per_document(anchors, list(columns), ["doc_id", "anchor", "at"]), "doc_id long, anchor long, at int")
    alone = rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("at").alias("at"))
    return alone.where("n = 1").groupBy("doc_id").agg(F.collect_list("at").alias("lone"))


def shared(hashes: np.ndarray, anchors: np.ndarray, lone: np.ndarray | None) -> np.ndarray:
    """Which windows have an anchor that another document holds as well."""
    if lone is None or not len(hashes):
        return np.ones(len(hashes), bool)
    starts = runs(anchors)
    return np.repeat(~np.isin(anchors[starts], anchors[lone]), np.diff(np.append(starts, len(anchors))))


def with_first_windows(docs: DataFrame, windows: Windows,
                       local: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Documents with ``lone`` and ``first``: of the shared windows, the hashes of those it is the first to hold.

    ``docs`` has unique ids and a text. A window of a document is held by an earlier one if its
    anchor isn't lone and its hash isn't in ``first``. ``local`` may find the shared windows'
    (doc_id, window) in another way.
    """
    powers = Powers()

    def open_windows(data: np.ndarray, lone: np.ndarray | None) -> tuple[np.ndarray]:
        hashes, anchors = windows.hashes(data, powers)
        return (np.unique(hashes[shared(hashes, anchors, lone)]).view(np.int64),)

    placed = docs.join(written(lone_anchors(docs, windows), "lone-anchors"), "doc_id", "left")
    rows = local(placed) if local else placed.mapInArrow(
        per_document(open_windows, ["lone"], ["doc_id", "window"]), "doc_id long, window long")
    first = rows.groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    return placed.join(first.groupBy("doc_id").agg(F.collect_list("window").alias("first")), "doc_id", "left")


def held_earlier(hashes: np.ndarray, anchors: np.ndarray, lone: np.ndarray | None, first: np.ndarray | None) -> np.ndarray:
    """Which windows of a document an earlier document holds."""
    held = shared(hashes, anchors, lone)
    if first is not None and len(first):
        held[held] = ~np.isin(hashes[held], first.view(np.uint64))
    return held
