"""Joins documents whose sets of word shingles have a high Jaccard similarity, exactly.

Jaccard distance is a metric, but two documents without common text are all at distance one,
so pivots drawn from a whole corpus wouldn't divide it. The first regions therefore come from a
counting argument: sets of similarity t differ in at most d shingles, so if shingles are dealt to
more than d parts, two such sets agree on a part. Documents tied by equal parts form a region.
A region of many members, which chance ties may hold together, is dealt anew in other parts.
Within a region, pairs of far pivots create Voronoi cells, documents close to a border by the
triangle inequality are replicated across it, and the cells are joined recursively. Links inside a
component that is already whole aren't looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.llm.components import connected_components
from sessionscope.llm.texts import Powers, mixed, prefix_sums, texts_of, utf8_rows, window_hashes, word_hashes, written

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Shingles:
    """The set of a document, as sorted 64-bit hashes of its shingles of ``words`` lower-cased words."""

    def __init__(self, words: int) -> None:
        self.words, self.powers = words, Powers()

    def __call__(self, data: np.ndarray) -> np.ndarray:
        codes = word_hashes(LOWER[data], self.powers)[0]
        width = min(self.words, len(codes))
        if not width:
            return codes
        # A shorter text is one shingle of all its words, which no longer text can hold.
        hashes = window_hashes(prefix_sums(codes, self.powers), width, self.powers)
        return np.unique(hashes if width == self.words else mixed(hashes + np.uint64(width)))


def set_key(codes: np.ndarray) -> int:
    """A 64-bit hash of a whole set; 0 for the empty one."""
    if not len(codes):
        return 0
    both = np.stack([codes.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(codes))])
    return int(mixed(both[:1] * np.uint64(3) + mixed(both[1:]))[:1].view(np.int64)[0])


def parts(codes: np.ndarray, percent: int, deal: int = 0) -> np.ndarray:
    """Hashes of the parts of a set, of which any set with at least ``percent`` similarity shares one.

    Sizes fall into classes of one such ratio, so a partner is in the same class or the next. There
    are spare parts, a third more than needed, and linked sets agree on one part more than these. So as
    many may be left out, if both sets leave out the smallest: empty parts are equal in all sets of a
    class, and parts of one shingle tie unrelated documents that share a phrase. Each ``deal``
    gives other parts.
    """
    t = percent / 100
    size, found = len(codes), []
    if deal:
        codes = np.sort(mixed(codes + np.uint64(deal)))
    own = floor(log(size) / log(1 / t) + 1e-9) if t < 1 else 0
    for c in ({own, own - 1} if t < 1 else {0}):
        high = ceil((1 / t) ** (c + 1)) if t < 1 else size
        needed = floor((1 - t) / (1 + t) * (high + high / t) + 1e-9) + 1
        spare = 2 + needed // 3
        count = needed + spare
        edges = np.searchsorted(codes, np.array([(i << 64) // count for i in range(count)], np.uint64))
        sizes = np.diff(np.append(edges, size))
        full = sizes > 0
        sums = np.zeros(count, np.uint64)
        sums[full] = np.add.reduceat(codes, edges[full])
        hashes = mixed(mixed(sums + np.arange(count, dtype=np.uint64)) + np.uint64((c + 1) * 1_000_003))
        # A set with more empty parts than spare ones keeps them all.
        found.append(hashes if (~full).sum() > spare else hashes[np.lexsort((hashes, sizes))[spare:]])
    return np.concatenate(found).view(np.int64)


class Region:
    """Finds the components of linked sets in one region."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.reach = percent, 1 - percent / 100 + 1e-9
        self.sizes = np.array([len(s) for s in sets])
        self.codes, self.starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(self.sizes)])
        self.root = np.arange(len(sets))

    def common(self, own: np.ndarray, members: np.ndarray) -> np.ndarray:
        """How many shingles each member shares with a set."""
        each = [self.codes[self.starts[i]:self.starts[i + 1]] for i in members]
        values = np.concatenate(each)
        place = np.minimum(np.searchsorted(own, values), len(own) - 1)
        return np.add.reduceat((own[place] == values).astype(np.int64), np.cumsum([0, *map(len, each[:-1])]))

    def distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Distances of members to a pivot; those that link with it join its component."""
        own = self.codes[self.starts[pivot]:self.starts[pivot + 1]]
        common = np.concatenate([self.common(own, members[i:i + 256]) for i in range(0, len(members), 256)])
        union = self.sizes[members] + len(own) - common
        for root in np.unique(self.root[members[100 * common >= self.percent * union]]):
            low, high = sorted((root, self.root[pivot]))
            self.root[self.root == high] = low
        return 1 - common / union

    def join(self) -> np.ndarray:
        """The smallest member that each one is connected to."""
        waiting = [np.arange(len(self.root))]
        while waiting:
            members = waiting.pop()
            if len(members) < 2 or (self.root[members] == self.root[members[0]]).all():
                continue
            to_first = self.distances(members[0], members)
            far = int(np.argmax(to_first))
            to_second = self.distances(members[far], members)
            rest = np.ones(len(members), bool)
            rest[[0, far]] = False  # both pivots have met all members
            nearer = to_first <= to_second
            border = nearer & (to_second - to_first <= 2 * self.reach)
            if 4 * (rest & border).sum() > rest.sum():  # too close together to divide: go on with new pivots
                waiting.append(members[rest])
            else:
                waiting += [members[rest & nearer], members[rest & (~nearer | border)]]
        return self.root


def with_possible_partners(docs: DataFrame, words: int, percent: int, rounds: int = 3) -> DataFrame:
    """The documents that may link with another: (doc_id, n_shingles, text).

    A link shares at least ``percent`` of the shingles of either set. Shingles that one document
    alone holds are shared with none, so a document with too many of them has no partner. Without
    it others may have too many in turn, so this is repeated among those that are left. The first time
    only one of several equal shares of all shingles is counted: if even there too many are alone,
    there are too many in all, and most documents go.
    """
    def shingles(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
        of = Shingles(words)
        for batch in batches:
            found = [s[s % np.uint64(shares) == 0] for s in map(of, utf8_rows(batch["text"]))]
            sizes = np.array([len(s) for s in found])
            if sizes.sum():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(batch["doc_id"].to_numpy(), sizes))],
                    ["shingle", "doc_id"])

    left = docs
    for i in range(rounds):
        # Half as many again as may be alone, so that a document with nothing in common surely goes.
        shares = max(1, floor(100 / (1.5 * (100 - percent)))) if i == 0 and percent < 100 else 1
        held = left.mapInArrow(partial(shingles, shares=shares), "shingle long, doc_id long").groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        alone = held.where("holders = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
        open_ids = docs.select("doc_id", "n_shingles").join(alone, "doc_id", "left").where(
            100 * (F.col("n_shingles") - F.coalesce("alone", F.lit(0))) >= percent * F.col("n_shingles"))
        # Written, so that the texts of all documents are shuffled for the first round only.
        docs = left = written(left.join(open_ids.select("doc_id"), "doc_id", "left_semi"), "possible-partners")
    return left


def regions_of(docs: DataFrame, words: int, percent: int, large: int = 1000, deals: int = 4) -> DataFrame:
    """(node, root) of all documents tied to another by an equal part; linked ones have the same root.

    Linked sets agree on a part in every deal, unrelated ones seldom in two. So regions of more than
    ``large`` members are divided by further deals, up to ``deals`` in all, as long as they lose members.
    """
    def part_rows(batches: Iterator[pa.RecordBatch], deal: int) -> Iterator[pa.RecordBatch]:
        of = Shingles(words)
        for batch in batches:
            found = [parts(of(x), percent, deal) for x in utf8_rows(batch["text"])]
            sizes = [len(p) for p in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["root"].to_numpy(), sizes)), pa.array(np.concatenate(found)),
                                              pa.array(np.repeat(batch["doc_id"].to_numpy(), sizes))], ["root", "part", "node"])

    same = Window.partitionBy("root", "part").orderBy("node")
    left, settled, whole = docs.select(F.lit(0).cast("long").alias("root"), "doc_id", "text"), [], None
    for deal in range(deals):
        rows = left.mapInArrow(partial(part_rows, deal=deal), "root long, part long, node long")
        # A group of near copies shares many parts, so a tie for each would be many for every member. Members are
        # tied to the first one of a part, and all first ones that a member meets to the least of them.
        ties = rows.select("node", F.first("node").over(same).alias("first")).distinct()
        ties = ties.select("node", "first", F.min("first").over(Window.partitionBy("node")).alias("b"))
        ties = ties.select(F.explode(F.array("node", "first")).alias("a"), "b").where("a != b").distinct()
        found = written(connected_components(ties), "regions")
        many = found.groupBy("root").count().where(F.col("count") > large)
        if whole is not None:
            many = many.join(whole, ["root", "count"], "left_anti")
        many = whole = written(many, "large-regions")
        if deal == deals - 1 or many.isEmpty():
            settled.append(found)
            break
        settled.append(found.join(many, "root", "left_anti"))
        left = docs.join(found.join(many, "root", "left_semi").withColumnRenamed("node", "doc_id"), "doc_id").select("root", "doc_id", "text")
    return reduce(DataFrame.unionByName, settled)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document the size of its shingle set and its component: (doc_id, n_shingles, component_id).

    Two documents link where the similarity of their sets is at least ``percent``; the component
    is the smallest id reachable by links. Documents with equal sets are handled as one. Missing
    and blank texts have an empty set and link with nothing. Rows without an id are left out.
    """
    docs = texts_of(docs)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Shingles(words)
        for batch in batches:
            sets = [of(x) for x in utf8_rows(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_key, sets), pa.int64())],
                ["doc_id", "n_shingles", "set_key"])

    known = written(docs.mapInArrow(sizes, "doc_id long, n_shingles long, set_key long"), "shingle-sets")
    full = known.where("n_shingles > 0")
    firsts = full.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    possible = with_possible_partners(docs.join(firsts.select("doc_id", "n_shingles"), "doc_id"), words, percent)

    regions = regions_of(possible, words, percent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Shingles(words)
        for batch in batches:
            codes = pa.array([of(x).tobytes() for x in utf8_rows(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["root"], batch["doc_id"], codes], ["root", "doc_id", "codes"])

    def join(region: pa.Table) -> pa.Table:
        ids = region["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        found = [x.view(np.uint64) for x in utf8_rows(region["codes"])]
        root = Region([found[i] for i in order], percent).join()
        return pa.table({"doc_id": ids[order], "linked": ids[order][root]})

    members = possible.join(regions.withColumnRenamed("node", "doc_id"), "doc_id").select("root", "doc_id", "text")
    linked = (members.mapInArrow(sets, "root long, doc_id long, codes binary")
              .groupBy("root").applyInArrow(join, "doc_id long, linked long"))
    classes = firsts.join(linked, "doc_id", "left").select("set_key", F.coalesce("linked", "doc_id").alias("component_id"))
    return known.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
