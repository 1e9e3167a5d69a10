"""Removes byte strings that earlier documents hold, found with suffix arrays of shards of text.

Most text is settled without sorting. A stretch is a run of neighbouring windows with one anchor
(see ``repeats``). Stretches whose anchor one document alone holds are new; a stretch that an
earlier document holds as a whole is a copy; the only variant of its anchor is new where it stands
first. What remains are the edges of copies and short common phrases. Longer anchors rule out the
windows around those phrases; the others go into shards of bounded size, whose
suffixes are put in order by induced sorting. Neighbours in that order with a common prefix of a
whole window are one string, and each string leaves a shard once, with its first holder. Strings of
different shards meet in an aggregation, which spills to disk where a shard's worth isn't enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscope.llm.repeats import Windows, lone_anchors, per_document, runs, shared
from sessionscope.llm.texts import Powers, mixed, texts_of, utf8_rows, written

RESULT = "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start:int,length:int>>"


def values(batch: pa.RecordBatch, row: int, *columns: str) -> list[np.ndarray | None]:
    """The arrays that a row holds in some columns; a missing one is None."""
    return [None if not (x := batch[c][row]).is_valid else x.values.to_numpy() for c in columns]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``depth`` symbols.

    ``text`` holds symbols from 1 to 511 and ends in its only 0.
    Suffixes that begin a rise after a fall are sorted; all others follow from the order of
    their successors, falling ones from the smallest symbol up and rising ones back down.
    """
    n = len(text)
    change = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    next_change = change[np.searchsorted(change, np.arange(n))]
    rising = np.append(text[:-1] < text[np.minimum(next_change[:-1] + 1, n - 1)], True)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    padded = np.concatenate([text, np.zeros(depth + 8, text.dtype)]).astype(np.uint64)
    packed = sum(padded[i:n + depth + i] << np.uint64(9 * (6 - i)) for i in range(7))  # seven symbols of nine bits
    seeds = seeds[np.lexsort([packed[seeds + k] for k in reversed(range(0, depth, 7))])]
    top = int(text.max()) + 1

    def dealt(found: list[list[np.ndarray]], starts: np.ndarray, kind: bool) -> None:
        """Hand each start's predecessor of a kind to its symbol's queue, in order."""
        before = starts[starts > 0] - 1
        before = before[rising[before] == kind]
        symbols = text[before]
        order = np.argsort(symbols, kind="stable")
        edges = np.flatnonzero(np.diff(symbols[order], prepend=-1))
        for a, b in zip(edges, np.append(edges[1:], len(order))):
            found[symbols[order[a]]].append(before[order[a:b]])

    falls: list[list[np.ndarray]] = [[] for _ in range(top)]
    rises: list[list[np.ndarray]] = [[] for _ in range(top)]
    bounds = np.searchsorted(text[seeds], np.arange(top + 1))
    for symbol in range(top):
        done = 0
        while done < len(falls[symbol]):  # a symbol's queue grows while it is read
            batch, done = np.concatenate(falls[symbol][done:]), len(falls[symbol])
            dealt(falls, batch, False)
        dealt(falls, seeds[bounds[symbol]:bounds[symbol + 1]], False)
    rises[0].append(np.array([n - 1]))
    for symbol in reversed(range(top)):
        done = 0
        while done < len(rises[symbol]):
            batch, done = np.concatenate(rises[symbol][done:]), len(rises[symbol])
            dealt(rises, batch, True)
        if falls[symbol]:
            dealt(rises, np.concatenate(falls[symbol])[::-1], True)
    empty = np.zeros(0, np.int64)
    return np.concatenate([x for s in range(top) for x in (
        np.concatenate([*falls[s], empty]), np.concatenate([*rises[s], empty])[::-1])]).astype(np.int64)


def distinct_strings(pieces: list[np.ndarray], owners: np.ndarray, windows: Windows, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct window of the pieces once: its hash and the smallest owner of a piece that holds it."""
    text = np.concatenate([x for p in pieces for x in (p.astype(np.int16) + 2, np.ones(1, np.int16))])
    text[-1] = 0
    lengths = np.array([len(p) + 1 for p in pieces])
    hashes, whole = np.zeros(len(text), np.uint64), np.zeros(len(text), bool)
    for piece, start in zip(pieces, np.cumsum(lengths) - lengths):
        own = windows.hashes(piece, powers)[0]
        hashes[start:start + len(own)], whole[start:start + len(own)] = own, True
    order = suffix_order(text, windows.width)
    order = order[whole[order]]
    first = runs(hashes[order])  # neighbours with a common prefix of a whole window
    return hashes[order[first]], np.minimum.reduceat(np.repeat(owners, lengths)[order], first)


def stretches(hashes: np.ndarray, anchors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of at most ``width`` windows with one anchor, and a hash of the run's text."""
    starts = runs(anchors)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(hashes)))
    if lengths.max() > width:  # text that repeats itself
        starts = np.flatnonzero((np.arange(len(hashes)) - np.repeat(starts, lengths)) % width == 0)
        lengths = np.diff(np.append(starts, len(hashes)))
    # The first and the last window of such a run cover all of its text.
    return starts, mixed(mixed(hashes[starts]) + hashes[starts + lengths - 1] + lengths.astype(np.uint64))


def pieces_of(open_windows: np.ndarray, width: int, most: int = 4096) -> list[tuple[int, int]]:
    """Start and end of the text under each run of marked windows; runs are cut at multiples of ``most``."""
    at = np.flatnonzero(open_windows)
    if not len(at):
        return []
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (at[1:] % most == 0)]))
    return list(zip(at[first].tolist(), (at[np.append(first[1:], len(at)) - 1] + width).tolist()))


def remove_copied_bytes(docs: DataFrame, width: int = 50, shard_bytes: int = 4 << 20) -> DataFrame:
    """Documents without the bytes of every ``width``-byte string that a document of a smaller id holds.

    Strings are judged on the input and never cross documents. Missing texts are empty, texts
    shorter than a string stay whole, rows without an id are left out, and rows that share an id
    aren't earlier than each other.
    """
    windows, powers = Windows(width, 18, words=False), Powers()
    longer = Windows(width, max(18, width - 15), words=False)
    texts = texts_of(docs)
    placed = texts.join(written(lone_anchors(texts, windows), "lone-anchors"), "doc_id", "left")

    def found(data: np.ndarray, lone: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        hashes, anchors = windows.hashes(data, powers)
        starts, names = stretches(hashes, anchors, width)
        held = shared(hashes, anchors, lone)[starts]
        return names[held].view(np.int64), anchors[starts[held]].view(np.int64)

    rows = placed.mapInArrow(per_document(found, ["lone"], ["doc_id", "stretch", "anchor"]), "doc_id long, stretch long, anchor long")
    variants = written(rows.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("doc_id")), "stretches")
    several = variants.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("open"))
    firsts = variants.join(several, "anchor", "left").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("open").isNull(), F.col("stretch"))).alias("settled"),
        F.collect_list(F.when(F.col("open"), F.col("stretch"))).alias("open"))
    placed = placed.join(written(firsts, "first-stretches"), "doc_id", "left")

    def undecided(data: np.ndarray, opened: np.ndarray) -> np.ndarray:
        """Windows in stretches that the document is the first to hold as a whole, but maybe not window by window."""
        hashes, anchors = windows.hashes(data, powers)
        starts, names = stretches(hashes, anchors, width)
        return np.repeat(np.isin(names, opened.view(np.uint64)), np.diff(np.append(starts, len(hashes))))

    alone = lone_anchors(placed.where("size(open) > 0"), longer, undecided, ("open",)).withColumnRenamed("lone", "alone")
    placed = placed.join(written(alone, "lone-longer-anchors"), "doc_id", "left")

    def contested(data: np.ndarray, unsure: np.ndarray, alone: np.ndarray | None) -> np.ndarray:
        """The undecided windows with a longer anchor that another document holds as well."""
        return unsure & shared(*longer.hashes(data, powers), alone) if unsure.any() else unsure

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, owners, size = [], [], 0

        def sorted_out() -> pa.RecordBatch:
            names, holders = distinct_strings(pieces, np.array(owners, np.int64), windows, powers)
            return pa.RecordBatch.from_arrays([pa.array(holders), pa.array(names.view(np.int64))], ["doc_id", "window"])

        for batch in batches:
            for i, data in enumerate(utf8_rows(batch["text"])):
                opened, alone = values(batch, i, "open", "alone")
                for start, end in pieces_of(contested(data, undecided(data, opened), alone), width):
                    pieces.append(data[start:end].copy())
                    owners.append(batch["doc_id"][i].as_py())
                    size += end - start
                    if size >= shard_bytes:
                        yield sorted_out()
                        pieces, owners, size = [], [], 0
        if pieces:
            yield sorted_out()

    first = placed.where("size(open) > 0").mapInArrow(strings, "doc_id long, window long").groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    placed = placed.join(first.groupBy("doc_id").agg(F.collect_list("window").alias("first")), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, data in enumerate(utf8_rows(batch["text"])):
                lone, settled, opened, alone, first = values(batch, i, "lone", "settled", "open", "alone", "first")
                hashes, anchors = windows.hashes(data, powers)
                starts, names = stretches(hashes, anchors, width)
                known = [np.zeros(0, np.uint64) if x is None else x.view(np.uint64) for x in (settled, opened, first)]
                lengths = np.diff(np.append(starts, len(hashes)))
                unsure = np.repeat(np.isin(names, known[1]), lengths)
                new = unsure | np.repeat(np.isin(names, known[0]), lengths)
                unsure = contested(data, unsure, alone)
                new[unsure] = np.isin(hashes[unsure], known[2])
                copied = shared(hashes, anchors, lone) & ~new
                covered = np.zeros(len(data) + 1, np.int64)
                covered[:len(copied)] += copied
                covered[width:][:len(copied)] -= copied  # a string ends ``width`` after its start
                gone = np.cumsum(covered)[:len(data)] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()),
                             [{"start": a, "length": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]))
            kept, sizes, removed, spans = zip(*rows) if rows else ((), (), (), ())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind)],
                ["doc_id", "kept", "n_bytes", "n_removed", "spans"])

    return placed.mapInArrow(cut, RESULT)
