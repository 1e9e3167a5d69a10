"""A gated recurrent language model in numpy, trained on all executors, that scores whole documents.

Words are predicted in two steps, their class and then the word inside it. Training walks through
the documents in short windows, propagates errors inside a window only and carries the state on;
each task trains a copy on its own documents and the copies are averaged after every round. The
rounds together pass over every training document once. Words
outside the model's vocabulary share one symbol, whose probability is divided among them by their
smoothed counts over all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.llm.jaccard_join import LOWER
from sessionscope.llm.texts import Powers, fold_of, texts_of, utf8_rows, word_hashes, written

END, OTHER = 0, 1


@dataclass
class Network:
    """Weights: inputs per symbol, recurrent matrix, classes and words of each class."""

    parts: dict[str, np.ndarray]

    @staticmethod
    def new(side: int, state: int, seed: int = 5) -> Network:
        """A network for ``side`` classes of ``side`` symbols each."""
        draw = lambda *shape: np.random.default_rng(seed + len(shape) + shape[-1]).normal(0, 0.1, shape).astype(np.float32)
        return Network({"input": draw(side * side, 3 * state), "loop": draw(state, 3 * state),
                        "class": draw(state, side), "class_bias": np.zeros(side, np.float32),
                        "word": draw(side, state, side), "word_bias": np.zeros((side, side), np.float32)})

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts.values()])

    def filled(self, flat: np.ndarray) -> Network:
        ends = np.cumsum([p.size for p in self.parts.values()])[:-1]
        return Network({k: x.reshape(p.shape).astype(np.float32) for (k, p), x in zip(self.parts.items(), np.split(flat, ends))})

    def run(self, symbols: np.ndarray, keep: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States after each step of a window (step, unit, lane), and what their gradients need.

        ``keep`` is 0 where a document begins, which forgets the state, else 1.
        """
        n = len(state)
        halves = np.repeat(np.float32([0.5, 1]), [2 * n, n])[:, None]  # a gate is (1 + tanh(x / 2)) / 2
        given = np.multiply(self.parts["input"][symbols].transpose(0, 2, 1), halves, order="C")  # lanes side by side
        loop = np.multiply(self.parts["loop"].T, halves, order="C")
        old, states = np.empty((2, len(given), n, given.shape[2]), np.float32)
        looped = np.empty_like(given)
        for t, (gates, fresh) in enumerate(zip(given[:, :2 * n], given[:, 2 * n:])):
            np.multiply(state, keep[t], out=old[t])
            np.matmul(loop, old[t], out=looped[t])
            gates += looped[t, :2 * n]
            np.tanh(gates, out=gates)
            gates *= np.float32(0.5)
            gates += np.float32(0.5)
            fresh += gates[:n] * looped[t, 2 * n:]
            np.tanh(fresh, out=fresh)
            state = np.subtract(old[t], fresh, out=states[t])
            state *= gates[n:]
            state += fresh
        return states, (old, given[:, :n], given[:, n:2 * n], given[:, 2 * n:], looped[:, 2 * n:])

    def outputs(self, states: np.ndarray, targets: np.ndarray, learn: dict[str, np.ndarray] | None = None):
        """Natural log probability of each target after its state, a column of ``states``.

        With ``learn``, also adds gradients and returns those of the states.
        """
        side, columns = len(self.parts["class_bias"]), np.arange(len(targets))
        order = np.argsort(targets // side, kind="stable")
        classes, words = np.divmod(targets[order], side)
        states = np.ascontiguousarray(states[:, order])
        edges = np.searchsorted(classes, np.arange(side + 1))
        groups = [(c, slice(edges[c], edges[c + 1])) for c in np.flatnonzero(np.diff(edges)).tolist()]

        def chosen(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Log probabilities; with ``learn``, the scores become their slopes."""
            scores -= scores.max(0)
            picked = scores[at, columns]
            np.exp(scores, out=scores)
            total = scores.sum(0)
            if learn is not None:
                scores *= -1 / total
                scores[at, columns] += 1
            return picked - np.log(total)

        by_class = self.parts["class"].T @ states + self.parts["class_bias"][:, None]
        by_word = np.ascontiguousarray(self.parts["word_bias"][classes].T)
        for c, own in groups:
            by_word[:, own] += self.parts["word"][c].T @ states[:, own]
        logs = np.empty(len(targets), np.float32)
        logs[order] = chosen(by_class, classes) + chosen(by_word, words)
        if learn is None:
            return logs
        learn["class"] += states @ by_class.T
        learn["class_bias"] += by_class.sum(1)
        slopes, back = self.parts["class"] @ by_class, np.empty_like(states)
        for c, own in groups:
            learn["word"][c] += states[:, own] @ by_word[:, own].T
            slopes[:, own] += self.parts["word"][c] @ by_word[:, own]
        learn["word_bias"][[c for c, _ in groups]] += np.add.reduceat(by_word, [own.start for _, own in groups], axis=1).T
        back[:, order] = slopes
        return logs, back


def in_lanes(documents: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay documents end to end in lanes, the fullest first: (targets, which document or -1, first symbol of one).

    A very long document makes one long lane; the lanes still in use at any step are the first ones.
    """
    lanes: list[list[int]] = [[] for _ in range(count)]
    used = np.zeros(count, np.int64)
    for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
        lane = int(used.argmin())
        lanes[lane].append(i)
        used[lane] += len(documents[i])
    targets = np.zeros((int(used.max()), count), np.int32)
    owner, first = np.full(targets.shape, -1, np.int32), np.zeros(targets.shape, bool)
    for lane, full in enumerate(np.argsort(-used, kind="stable")):
        own, at = lanes[full], 0
        for i in own:
            end = at + len(documents[i])
            targets[at:end, lane], owner[at:end, lane], first[at, lane] = documents[i], i, True
            at = end
    return targets, owner, first


def windows(documents: list[np.ndarray], lanes: int, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut the lanes still in use into windows: (given symbols, targets, which document or -1, 0 where one begins)."""
    targets, owner, first = in_lanes(documents, max(1, min(lanes, len(documents))))
    given = np.where(first, END, np.concatenate([np.zeros_like(targets[:1]), targets[:-1]]))
    for start in range(0, len(targets), window):
        part = slice(start, start + window), slice(int((owner[start] >= 0).sum()))
        yield given[part], targets[part], owner[part], np.float32(~first[part])[:, None]


def score(network: Network, documents: list[np.ndarray], lanes: int = 512, window: int = 64) -> np.ndarray:
    """Natural log probability of each document; the state is carried across windows to its end."""
    size = len(network.parts["loop"])
    state, result = np.zeros((size, min(lanes, len(documents))), np.float32), np.zeros(len(documents))
    for given, targets, owner, keep in windows(documents, lanes, window):
        states, _ = network.run(given, keep, state[:, :given.shape[1]])
        state, real = states[-1], owner >= 0
        logs = network.outputs(states.transpose(1, 0, 2)[:, real], targets[real])
        result += np.bincount(owner[real], logs, len(documents))
    return result


def train(network: Network, documents: list[np.ndarray], lanes: int = 64, window: int = 16, rate: float = 0.1) -> Network:
    """One pass of truncated backpropagation over documents, with step sizes adapted per weight."""
    parts = {k: p.copy() for k, p in network.parts.items()}
    network, seen = Network(parts), {k: np.full(p.shape, 1e-3, np.float32) for k, p in parts.items()}
    size = len(parts["loop"])
    state = np.zeros((size, min(lanes, len(documents))), np.float32)
    for given, targets, owner, keep in windows(documents, lanes, window):
        real = owner >= 0
        learn, met, state = slopes(network, given, targets, real, keep, state[:, :given.shape[1]])
        for k, slope in learn.items():
            at = met if k == "input" else slice(None)  # inputs of other symbols stay as they are
            slope /= np.float32(max(1, real.sum()) ** 0.5)
            seen[k][at] += slope * slope
            parts[k][at] += np.float32(rate) * slope / np.sqrt(seen[k][at])
    return network


def slopes(network: Network, symbols: np.ndarray, targets: np.ndarray, real: np.ndarray, keep: np.ndarray,
           state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Gradients over a window, those of the inputs for the symbols met only; these symbols; the last state."""
    learn = {k: np.zeros_like(p) for k, p in network.parts.items() if k != "input"}
    states, (old, reset, update, fresh, looped) = network.run(symbols, keep, state)
    back = np.zeros((len(state), *real.shape), np.float32)
    _, back[:, real] = network.outputs(states.transpose(1, 0, 2)[:, real], targets[real], learn)
    back = np.ascontiguousarray(back.transpose(1, 0, 2))
    steps, n, lanes = back.shape
    by_fresh = (1 - update) * (1 - fresh * fresh)
    by_reset, by_update = looped * reset * (1 - reset), (old - fresh) * update * (1 - update)
    to_fresh, through = np.empty_like(back), np.empty((steps, 3 * n, lanes), np.float32)
    later = np.zeros_like(back[0])
    for t in reversed(range(steps)):
        later += back[t]
        np.multiply(later, by_fresh[t], out=to_fresh[t])
        np.multiply(to_fresh[t], by_reset[t], out=through[t, :n])
        np.multiply(later, by_update[t], out=through[t, n:2 * n])
        np.multiply(to_fresh[t], reset[t], out=through[t, 2 * n:])
        later *= update[t]
        later += network.parts["loop"] @ through[t]
        later *= keep[t]
    learn["loop"] = (old @ through.transpose(0, 2, 1)).sum(0)
    through[:, 2 * n:] = to_fresh
    order = np.argsort(symbols, axis=None, kind="stable")
    met, starts = np.unique(symbols.ravel()[order], return_index=True)
    learn["input"] = np.add.reduceat(through.transpose(0, 2, 1).reshape(-1, 3 * n)[order], starts)
    return learn, met, states[-1]


class Vocabulary:
    """Words by 64-bit hash: ``known`` are sorted hashes, ``symbols`` their numbers in the model."""

    def __init__(self, hashes: np.ndarray, side: int) -> None:
        order = np.argsort(hashes)
        self.known = hashes[order]
        rank = order + 2  # 0 ends a text, 1 is any other word
        self.symbols = np.where(rank < side * side, rank, OTHER).astype(np.int32)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among the known ones, or -1."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)

    def encode(self, places: np.ndarray) -> np.ndarray:
        """Symbols of a text by the places of its words, with the end."""
        return np.append(np.append(self.symbols, np.int32(OTHER))[places], np.int32(END))


def words_of(batch: pa.RecordBatch, powers: Powers) -> list[np.ndarray]:
    return [word_hashes(LOWER[x], powers)[0] for x in utf8_rows(batch["text"])]


def frequent_words(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words of all documents, most frequent first, and their counts."""
    powers = Powers()

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(np.concatenate([*words_of(batch, powers), np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    found = docs.mapInArrow(counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "word").limit(size).collect()
    return np.array([r.word for r in top], np.int64).view(np.uint64), np.array([r.n for r in top], np.int64)


def looked_up(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document as the places of its words in the vocabulary, with its other words and how often each occurs."""
    powers = Powers()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch, powers)
            places = [vocabulary.places(x).astype(np.int32) for x in words]
            rare = [np.unique(x[at < 0], return_counts=True) for x, at in zip(words, places)]
            columns = (listed(places, np.int32), listed([w.view(np.int64) for w, _ in rare], np.int64), listed([n for _, n in rare], np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], *columns], ["doc_id", "held_out", "places", "rare", "times"])

    return written(docs.mapInArrow(coded, "doc_id long, held_out boolean, places array<int>, rare array<long>, times array<int>"), "word-places")


def listed(rows: list[np.ndarray], kind: type) -> pa.ListArray:
    """Arrays as the rows of a list column."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, kind)]).astype(kind)))


def rows_of(column: pa.ListArray) -> list[np.ndarray]:
    """The rows of a list column as arrays."""
    bounds = np.asarray(column.offsets)
    values = column.values.to_numpy()
    return [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def train_network(docs: DataFrame, vocabulary: Vocabulary, side: int, state: int, rounds: int) -> Network:
    """Train in every task and average the copies after each round; each document is in one round."""
    network = Network.new(side, state)
    for turn in range(rounds):
        def copies(batches: Iterator[pa.RecordBatch], start: Network = network) -> Iterator[pa.RecordBatch]:
            own, tokens = start, 0
            for batch in batches:
                documents = [vocabulary.encode(x) for x in rows_of(batch["places"])]
                if documents:
                    own, tokens = train(own, documents), tokens + sum(map(len, documents))
            if tokens:
                flat = own.flat()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * np.float64(tokens)),
                                                  pa.array(np.full(len(flat), float(tokens)))], ["place", "sum", "weight"])

        drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn)
        mean = (drawn.mapInArrow(copies, "place long, sum double, weight double").groupBy("place")
                .agg((F.sum("sum") / F.sum("weight")).alias("value")).toPandas().sort_values("place"))
        if len(mean):
            network = network.filled(mean.value.to_numpy())
    return network


def language_scores(docs: DataFrame, folds: int = 10, side: int = 40, state: int = 16, listed: int = 65536,
                    rounds: int = 3) -> DataFrame:
    """Log10 probability of every whole document by the network and by single words.

    Learns from all documents outside fold 0. Returns (doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score). The counts of the ``listed`` most frequent words are
    sent to every task; those of all others are looked up by a shuffle. Missing and empty texts
    are one end. Rows without an id are left out.
    """
    docs = texts_of(docs).withColumn("held_out", fold_of(F.col("doc_id"), folds) == 0)
    learning = docs.where("not held_out").select("doc_id", "text")
    words, times = frequent_words(learning, listed)
    vocabulary, counts, ends = Vocabulary(words, side), times[np.argsort(words)].astype(float), learning.count()
    coded = looked_up(docs, vocabulary)
    network = train_network(coded.where("not held_out").select("doc_id", "places"), vocabulary, side, state, rounds)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words outside the list, once per document."""
        for batch in batches:
            sizes = np.diff(batch["rare"].offsets)
            if sizes.sum():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch["doc_id"].to_numpy(), sizes)),
                     pa.array(np.repeat(batch["held_out"].to_numpy(zero_copy_only=False), sizes)),
                     batch["rare"].flatten(), batch["times"].flatten()], ["doc_id", "held_out", "word", "n"])

    same = Window.partitionBy("word")
    rare = coded.select("doc_id", "held_out", "rare", "times").mapInArrow(others, "doc_id long, held_out boolean, word long, n int").select(
        "doc_id", "n", F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n"))).over(same), F.lit(0)).alias("count"),
        (1 / F.count("*").over(same)).alias("part"))
    rare = written(rare.groupBy("doc_id").agg(
        F.sum(F.col("n") * F.log10(F.col("count") + 0.1)).alias("rare_logs"), F.sum(F.when(F.col("count") > 0, F.col("n"))).alias("rare_known"),
        F.sum(F.when(F.col("count") > 0, F.col("part"))).alias("kinds")), "rare-words")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(counts + 0.1)
        outside = vocabulary.symbols == OTHER
        for batch in batches:
            words = rows_of(batch["places"])
            if not words:
                continue
            whole, known, left, other = (np.zeros(len(words)) for _ in range(4))
            for i, at in enumerate(words):
                at, other[i] = at[at >= 0], (at < 0).sum()
                whole[i], known[i] = logs[at].sum() + np.log10(ends + 0.1), (counts[at] > 0).sum() + (ends > 0)
                left[i] = logs[at[outside[at]]].sum()
                other[i] += outside[at].sum()
            network_logs = score(network, [vocabulary.encode(x) for x in words]) / np.log(10)
            lengths = np.array([len(x) + 1 for x in words])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(lengths, pa.int64()), pa.array(known.astype(np.int64)), *map(pa.array, (whole, left, other, network_logs))],
                ["doc_id", "held_out", "n_tokens", "known", "whole", "left", "other", "network"])

    lines = written(coded.select("doc_id", "held_out", "places").mapInArrow(scored, "doc_id long, held_out boolean, n_tokens long, known long, whole double, left double, other double, network double"), "network-scores")
    total = lines.where("not held_out").agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    kinds = (rare.agg(F.sum("kinds")).first()[0] or 0) + int((counts > 0).sum()) + (ends > 0)
    mass = float(np.log10(total + 0.1 * (round(kinds) + 1)))
    inside = (counts[vocabulary.symbols != OTHER] + 0.1).sum() + ends + 0.1
    outer = float(np.log10(max(10**mass - inside, 0.1)))  # what single-word counts leave to all other words
    return lines.join(rare, "doc_id", "left").na.fill(0, ["rare_logs", "rare_known"]).select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.col("rare_known")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("whole") + F.col("rare_logs") - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("network") + F.col("left") + F.col("rare_logs") - F.col("other") * outer).alias("score"))
