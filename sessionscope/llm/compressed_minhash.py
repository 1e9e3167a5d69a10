"""Finds groups of near copies by compressed min-wise hashes.

A set of shingles is hashed into buckets, and of the smallest hash in each a register keeps only its
number of leading zeros and the bits after the first one, 16 bits in all. Documents that agree on all
registers of a band meet. The share of equal registers, corrected for registers that agree by
chance, then says which of them to compare on their full sets.

Meetings are never expanded into all pairs. Each document is first compared with the one that stands
first in most of its bands. Groups that meet but aren't linked yet are then compared
by their most similar members, by more of them in each round, until none is left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscope.llm.components import connected_components
from sessionscope.llm.jaccard_join import Shingles, set_key
from sessionscope.llm.texts import mixed, texts_of, utf8_rows, written

#: Registers per document; a band is a run of them. Two sets of similarity 0.8 share no band of 32 in 3 of a million cases.
REGISTERS, BANDS, ROWS = 192, 32, 5
#: Bits of a hash below its bucket number, and bits kept after its first one.
BITS, KEPT = np.uint64(40), 10
#: Sets are compared in full if their estimated similarity is at most so many standard errors too low.
MARGIN = 4
#: Sets of at most so many shingles travel with their sketch, so that their pairs are settled where they meet.
SMALL = 256
#: Members of a band that are held at a time.
SLICE = 1000
NONE = ~np.uint64(0)
BUCKET_CODES = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64))
BAND_CODES = mixed(np.arange(1001, 1001 + BANDS * ROWS, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)


def registers(codes: np.ndarray) -> np.ndarray:
    """The compressed registers of a set of 64-bit codes; a bucket that gets none lets all codes compete for it."""
    least = np.full(REGISTERS, NONE)
    spread = mixed(codes + BUCKET_CODES[0])
    np.minimum.at(least, (spread >> BITS) % np.uint64(REGISTERS), spread & np.uint64(2**40 - 1))
    empty = np.flatnonzero(least == NONE)
    if len(empty):
        least[empty] = (mixed(codes[:, None] ^ BUCKET_CODES[empty]) >> np.uint64(24)).min(axis=0)
    fraction, length = np.frexp(least.astype(np.float64))
    packed = ((int(BITS) - length) << KEPT) + np.maximum((2 * fraction - 1) * 2**KEPT, 0).astype(np.int64)
    packed[empty] += 0x5555  # not to be taken for a code that won its own bucket
    return packed.astype(np.uint16)


def chance_collisions(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How likely registers of two sets of given sizes are equal although different codes won them."""
    edges = 0.5 ** np.arange(int(BITS) + 1)
    won = [-np.diff(1 - np.exp(-np.maximum(sizes / REGISTERS, 1)[:, None] * edges)) for sizes in (first, second)]
    return (won[0] * won[1]).sum(axis=1) / 2**KEPT


def estimated(equal: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from the share of equal registers and the sizes of the sets."""
    chance = chance_collisions(first, second)
    return (equal - chance) / (1 - chance)


def matrix(sketches: pa.Array) -> np.ndarray:
    """Registers of many sets, a row each."""
    return np.concatenate([np.zeros(0, np.uint8), *utf8_rows(sketches)]).view(np.uint16).reshape(-1, REGISTERS)


def sketch_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, sketch) of every text; equal sets have equal keys."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Shingles(words)
        for batch in batches:
            sets = [of(x) for x in utf8_rows(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64()),
                 pa.array([registers(s).tobytes() if len(s) else b"" for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.mapInArrow(sketched, "doc_id long, n_shingles long, set_key long, sketch binary")


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key of every band of every sketch."""
    rows = sketches[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mixed((rows * BAND_CODES).sum(axis=2)).view(np.int64)


def band_rows(sketches: DataFrame) -> DataFrame:
    """(band, node): which documents have which bands."""
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(band_keys(matrix(batch["sketch"])).ravel()),
                                              pa.array(np.repeat(batch["doc_id"].to_numpy(), BANDS))], ["band", "node"])

    return sketches.select("doc_id", "sketch").mapInArrow(banded, "band long, node long")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` similarity."""
    a, b = sorted((a, b), key=len)
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [similar(a.view(np.uint64), b.view(np.uint64), percent) for a, b in zip(utf8_rows(batch["set_a"]), utf8_rows(batch["set_b"]))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("codes").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("codes").alias("set_b")), "b")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compared, "a long, b long")


def best_centres(meetings: DataFrame) -> DataFrame:
    """(a, b): per document the first document of most of its bands, where that is another one."""
    shared = meetings.where("node != centre").groupBy("node", "centre").agg(F.count("*").alias("bands"))
    return shared.groupBy(F.col("node").alias("a")).agg(F.max_by("centre", F.struct("bands", -F.col("centre"))).alias("b"))


def first_shared_band(rows: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The number of the first band that each sketch shares with one."""
    equal = (rows[:, :BANDS * ROWS] == own[:BANDS * ROWS]).reshape(-1, BANDS, ROWS)
    return equal.all(axis=2).argmax(axis=1)


def open_pairs(meetings: DataFrame, roots: DataFrame, sketches: DataFrame, least: float, width: int, percent: int) -> DataFrame:
    """(a, b, more): the ``width`` most similar pairs of each group with documents of other groups in its bands.

    Members of a band are dealt into slices, and those outside its largest group visit every slice, so no
    task holds a whole large band and no member of the largest group is compared with another one.
    A pair counts in the first band it shares. ``more`` tells that a group has further pairs.
    """
    members = meetings.select("band", "node").join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    groups = members.groupBy("band", "root").agg(F.count("*").alias("size"))
    mixed_bands = groups.groupBy("band").agg(F.count("*").alias("groups"), F.max_by("root", F.struct("size", "root")).alias("main"),
                                             F.ceil(F.sum("size") / SLICE).cast("int").alias("slices")).where("groups > 1")
    placed = members.join(mixed_bands, "band").select(
        "band", "node", "root", F.explode(F.concat(F.array(F.pmod(F.xxhash64("node"), "slices").cast("int")), F.when(
            F.col("root") != F.col("main"), F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda i: -1 - i)).otherwise(
            F.array().cast("array<int>")))).alias("at"))
    placed = placed.select("band", "node", "root", (F.col("at") < 0).alias("visits"),
                           F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at")).alias("slice"))
    placed = placed.join(sketches, "node")

    def compare(band: pa.Table) -> Iterator[tuple[int, int, bool]]:
        nodes, root, size = (band[name].to_numpy() for name in ("node", "root", "n_shingles"))
        rows, visits = matrix(band["sketch"]), band["visits"].to_numpy()
        homes, keys = np.flatnonzero(~visits), band_keys(rows)
        small = [x.view(np.uint64) for x in utf8_rows(band["small_set"])]
        found: dict[int, set[tuple[float, int, int]]] = {}
        for i in np.flatnonzero(visits) if len(homes) else []:
            other = homes[root[homes] != root[i]]
            likeness = estimated((rows[other] == rows[i]).mean(axis=1), size[other], size[[i]])
            near = np.flatnonzero(likeness >= least)
            near = near[keys[i, first_shared_band(rows[other[near]], rows[i])] == band["band"][0].as_py()]
            if len(small[i]):
                near = near[[not len(small[j]) or similar(small[i], small[j], percent) for j in other[near]]] if len(near) else near
            best = near[np.argsort(-likeness[near], kind="stable")[:width + 1]]
            of = found.setdefault(int(root[i]), set())
            of.update((-float(likeness[j]), *sorted((int(nodes[i]), int(nodes[other[j]])))) for j in best)
            if len(of) > 50 * width:
                found[int(root[i])] = set(sorted(of)[:width + 1])
        for of in found.values():
            yield from ((a, b, len(of) > width) for _, a, b in sorted(of)[:width])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # from the start of a slice that may go on in the next batch
        for batch in chain(batches, [None]):
            held += [] if batch is None else [batch]
            if not held:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            key = np.stack([rows["band"].to_numpy(), rows["slice"].to_numpy()])
            starts = np.concatenate([[0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1, [rows.num_rows]])
            ends = starts if batch is None else starts[:-1]
            pairs = [pair for low, high in zip(ends[:-1], ends[1:]) for pair in compare(rows.slice(low, high - low))]
            held = rows.slice(ends[-1]).to_batches()
            a, b, more = zip(*pairs) if pairs else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(more, pa.bool_())], ["a", "b", "more"])

    return placed.repartition("band", "slice").sortWithinPartitions("band", "slice").mapInArrow(
        search, "a long, b long, more boolean").groupBy("a", "b").agg(F.max("more").alias("more"))


def group_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of shingles and its group: (doc_id, n_shingles, component_id).

    Documents link where the Jaccard similarity of their sets of ``words``-word shingles, lower-cased,
    is at least ``percent``; every link is confirmed on the full sets. The component is the smallest id
    that links lead to. A text of fewer words is one shingle; one without words is empty and links
    with nothing. Rows without an id are left out. Of rows that share an id, one set counts.
    """
    docs = texts_of(docs)
    share = percent / 100
    least = share - MARGIN * sqrt(share * (1 - share) / REGISTERS)
    every = written(sketch_sets(docs, words), "set-sketches")
    known = every.groupBy("doc_id").agg(F.min(F.struct("set_key", "n_shingles")).alias("own")).select("doc_id", "own.*")
    firsts = known.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    sketches = written(every.join(firsts, ["doc_id", "set_key"]).dropDuplicates(["doc_id"]), "distinct-sketches")

    bands = written(band_rows(sketches), "band-rows")
    shared = bands.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre != last")
    meetings = written(bands.join(shared.drop("last"), "band"), "band-meetings")
    met = meetings.select(F.col("node").alias("doc_id")).distinct().join(sketches.select("doc_id", "set_key"), "doc_id")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Shingles(words)
        for batch in batches:
            sets = [of(x) for x in utf8_rows(batch["text"])]
            own = pa.array([set_key(s) == key for s, key in zip(sets, batch["set_key"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["node", "codes"]).filter(own)

    sets = written(docs.join(met, "doc_id").select("doc_id", "set_key", "text").mapInArrow(
        coded, "node long, codes binary").dropDuplicates(["node"]), "full-sets")

    small = F.when(F.octet_length("codes") <= 8 * SMALL, F.col("codes"))
    evidence = written(sketches.select(F.col("doc_id").alias("node"), "n_shingles", "sketch").join(
        sets.select("node", small.alias("small_set")), "node"), "met-sketches")
    pairs = written(best_centres(meetings), "compared-pairs")
    compared = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    roots = written(connected_components(linked(pairs, sets, percent)), "group-roots")
    width = 64
    while True:
        found = written(open_pairs(meetings, roots, evidence, least, width, percent), "open-pairs")
        fresh = written(found.select("a", "b").join(compared, ["a", "b"], "left_anti"), "compared-pairs")
        links = written(linked(fresh, sets, percent), "found-links")
        if links.isEmpty():
            if found.where("more").isEmpty():
                break
        else:
            for side in ("a", "b"):
                links = links.join(roots.select(F.col("node").alias(side), F.col("root").alias("to")), side, "left").withColumn(
                    side, F.coalesce("to", side)).drop("to")
            moved = written(connected_components(links), "group-roots").select(F.col("node").alias("root"), F.col("root").alias("to"))
            both = roots.union(moved.select("root", F.col("root").alias("own"))).distinct()
            roots = written(both.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "group-roots")
        compared = compared.union(fresh)
        width *= 4

    groups = firsts.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("root", "doc_id").alias("component_id"))
    return known.join(groups, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
