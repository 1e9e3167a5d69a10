"""Packing of token pieces into sequences of a fixed capacity, by bin completion.

What packing decides on is how many pieces there are of each length, at most one count per
token of capacity, however large the corpus. From these counts a search builds fillings around
the longest piece that is left; the fillings are then dealt to the pieces by their rank among
the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.llm.texts import texts_of
from sessionscope.llm.tokens import load_encoding

Filling = tuple[int, ...]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut each document's token ids, an end id last, into pieces of at most ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32). Only documents over the capacity are cut,
    and their first piece takes what the full ones leave. A missing text is its end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return texts_of(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing over counts per length: fillings with how often each is used."""
    open_bins: dict[int, list[tuple[Filling, int]]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        for room in sorted(r for r in open_bins if r >= length):
            if not left:
                break
            groups, open_bins[room] = open_bins[room], []
            for filling, times in groups:
                each = min(room // length, max(1, -(-left // times)))
                full = min(times, left // each)
                rest = left - full * each if full < times and each > 1 else 0
                for put, n in ((each, full), (rest, 1 if rest else 0), (0, times - full - (1 if rest else 0))):
                    if n:
                        open_bins.setdefault(room - put * length, []).append((filling + (length,) * put, n))
                        left -= put * n
        if left:
            each = capacity // length
            for put, n in ((each, left // each), (left % each, 1 if left % each else 0)):
                if n:
                    open_bins.setdefault(capacity - put * length, []).append(((length,) * put, n))
    return [group for groups in open_bins.values() for group in groups]


def completions(counts: np.ndarray, longest: int, capacity: int, width: int, items: int = 5) -> list[Filling]:
    """Undominated fillings around the longest piece, least waste first, at most ``width`` of them.

    A filling is dominated if one of its pieces could give way to a longer one that is left.
    """
    lengths = np.flatnonzero(counts)
    found: list[tuple[int, int, Filling]] = []
    steps = [0]

    def extend(filling: Filling, room: int) -> None:
        steps[0] += 1
        if steps[0] > 60 * width or sum(f[0] == 0 for f in found) >= width:
            return
        fitting = lengths[:np.searchsorted(lengths, min(room, filling[-1]), side="right")][::-1]
        fitting = [int(x) for x in fitting[:width] if counts[x] > filling.count(int(x))]
        if fitting and len(filling) < items:
            if room in fitting:  # fills the rest exactly
                found.append((0, len(filling) + 1, filling + (room,)))
                fitting = [x for x in fitting if x != room]
            for x in fitting:
                extend(filling + (x,), room - x)
            return
        longer = (lengths[(lengths > x) & (lengths <= x + room)] for x in filling[1:])
        if not any(counts[y] > filling.count(int(y)) for ys in longer for y in ys):
            found.append((room, len(filling), filling))

    extend((longest,), capacity - longest)
    return [f for _, _, f in sorted(set(found))[:width]] or [(longest,)]


@dataclass
class Search:
    """Depth-first branch and bound over fillings; each is used as often as the counts allow."""

    capacity: int
    width: int = 4
    nodes: int = 2000
    best: list[tuple[Filling, int]] = field(default_factory=list)
    least: int = 0

    def run(self, counts: np.ndarray) -> list[tuple[Filling, int]]:
        self.best = best_fit(counts, self.capacity)
        self.least = sum(n for _, n in self.best)
        total = int((counts * np.arange(len(counts))).sum())
        bound = -(-total // self.capacity)
        spare = (self.least - 1) * self.capacity - total  # more waste than this can't save a sequence
        stack: list[tuple[np.ndarray, list, int, int]] = [(counts.astype(np.int64), [], 0, 0)]
        while stack and self.nodes and self.least > bound:
            left, used, sequences, waste = stack.pop()
            self.nodes -= 1
            if waste > spare:
                continue
            lengths = np.flatnonzero(left)
            if not len(lengths):
                if sequences < self.least:
                    self.best, self.least = used, sequences
                    spare = (sequences - 1) * self.capacity - total
                continue
            # What is left is finished by best fit, which may already be a better whole.
            branches = []
            for filling in completions(left, int(lengths[-1]), self.capacity, self.width):
                kinds, needs = np.unique(filling, return_counts=True)
                times = int((left[kinds] // needs).min())
                after = left.copy()
                after[kinds] -= needs * times
                branches.append((after, [*used, (filling, times)], sequences + times,
                                 waste + times * (self.capacity - sum(filling))))
            stack.extend(reversed(branches))
            if self.nodes % 64 == 0:
                rest = best_fit(left, self.capacity)
                if (whole := sequences + sum(n for _, n in rest)) < self.least:
                    self.best, self.least = used + rest, whole
                    spare = (whole - 1) * self.capacity - total
        return self.best


def dealt_ranges(fillings: list[tuple[Filling, int]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, pieces per sequence, first sequence, first offset), by rank."""
    ranges: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for filling, times in fillings:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            first = used.get(length, 0)
            ranges.setdefault(length, []).append((first, each, sequence, offset))
            used[length] = first + each * times
            offset += each * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in ranges.items()}


def pack(pieces: DataFrame, capacity: int = 1024, key: tuple[str, ...] = ("doc_id", "piece"), rows_per_slice: int = 50000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have a ``length`` and a unique key.

    ``pieces`` is read three times and should be a written table. Pieces of equal length are
    ranked in slices, so that a length most pieces have isn't ranked in one task. Pieces longer
    than the capacity are refused; an empty table stays empty.
    """
    sizes = {int(r.length): int(r["count"]) for r in pieces.groupBy("length").count().collect()}  # a row per length
    if sizes and not 0 < min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(sizes)] = list(sizes.values())
    ranges = dealt_ranges(Search(capacity).run(counts))

    slices = max(1, -(-int(counts.sum()) // rows_per_slice))
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64(*key), F.lit(slices)).cast("int"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("length", "slice").count()
              .select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    ranked = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("length", "slice").orderBy(*key)) - 1)
    ranked = ranked.join(starts, ["length", "slice"]).withColumn("rank", F.col("rank") + F.col("before"))

    names = pieces.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for size in np.unique(length):
                rows, own = np.flatnonzero(length == size), ranges[int(size)]
                first, each, start, place = own[np.searchsorted(own[:, 0], rank[rows], side="right") - 1].T
                sequence[rows] = start + (rank[rows] - first) // each
                offset[rows] = place + (rank[rows] - first) % each * size
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.select(*names, "rank").mapInArrow(deal, f"{schema}, sequence_id long, offset long")
