"""Groups spelling variants: finds, for every word of a corpus, the words one letter away.

The words are indexed by bit slices: for each position and letter, a bit set of the words that have
it there. A query word runs over its letters once. At each, one set holds the words that agree so
far, and three hold those with one replaced, added or missing letter, compared at the same position,
one further or one back. Every step handles 64 words of the index at a time.

Two words that differ in one letter share their first or their last half, so the vocabulary is dealt
into regions by length and half word, and each region is indexed and searched by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscope.llm.texts import texts_of, utf8_rows, written

#: Runs of A-Z, a-z and U+00C0 to U+00FF, in lower-cased UTF-8.
RUNS = re.compile(rb"(?:[a-z]+|\xC3[\x80-\xBF])+")
#: Distinct words a task counts before it passes them on.
HELD = 200_000
#: Words per region, on average at most, and query words handled at a time.
REGION, BLOCK = 2048, 256


def count_words(docs: DataFrame, slip: int = 97, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of whole texts with their numbers of occurrences: (word, n).

    Only A-Z is lower-cased. In one of ``slip`` pairs of document and word, the word loses a letter,
    which stands for a typing slip: the CRC-32 of ``<doc_id>:<word>`` decides whether and where.
    Words of fewer than ``shortest`` letters or ``least`` occurrences are left out.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            words = {word: n for word, n in found.items() if len(word) >= shortest and len(word.decode()) >= shortest}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()).cast(pa.string()),
                                               pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8_rows(batch["text"])):
                start = crc32(b"%d:" % doc_id)
                for word, n in Counter(RUNS.findall(text.tobytes().lower())).items():
                    code = crc32(word, start)
                    if code % slip == 0:
                        letters = word.decode()
                        cut = code % len(letters)
                        word = (letters[:cut] + letters[cut + 1:]).encode()
                    found[word] += n
                if len(found) > HELD:
                    yield flushed()
        yield flushed()

    return texts_of(docs).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least)


class SlicedIndex:
    """Bit sets of words by (position, letter) and by length. The order of the words is that of the bits."""

    def __init__(self, words: list[str]) -> None:
        self.lengths = np.array(list(map(len, words)))
        self.width = int(self.lengths.max()) + 2
        self.letters = np.zeros((len(words), self.width), np.uint32)
        held = np.arange(self.width) < self.lengths[:, None]
        self.letters[held] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(self.letters, return_inverse=True)
        self.codes = codes.reshape(self.letters.shape)
        self.slices = np.stack([self.packed(self.codes[:, at] == np.arange(len(self.alphabet))[:, None])
                                for at in range(self.width)])

    @staticmethod
    def packed(bits: np.ndarray) -> np.ndarray:
        """Rows of truth values as rows of 64-bit words."""
        room = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
        room[:, :bits.shape[1]] = bits
        return np.packbits(room, axis=1, bitorder="little").view(np.uint64)

    def near(self, queries: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
        """Words one letter away from query words of equal length, as truth values (query, word).

        The second result tells which words also have the first ``shared`` letters of the query.
        """
        length = int(self.lengths[queries[0]])
        same = np.broadcast_to(self.packed(np.ones((1, len(self.lengths)), bool)), (len(queries), self.slices.shape[2]))
        replaced = added = missing = np.zeros_like(same)
        prefix = same
        for at in range(length):
            letter = self.codes[queries, at]
            here, further = self.slices[at, letter], self.slices[at + 1, letter]
            back = self.slices[at - 1, letter] if at else np.zeros_like(here)
            replaced = (replaced & here) | (same & ~here)
            added = (added | same) & further
            missing = (missing & back) | same
            same = same & here
            if at + 1 == shared:
                prefix = same
        size = [self.packed((self.lengths == n)[None]) for n in (length - 1, length, length + 1)]
        found = (missing & size[0]) | (replaced & size[1]) | ((added | same) & size[2])
        return tuple(np.unpackbits(x.view(np.uint8), axis=1, count=len(self.lengths), bitorder="little").view(bool)
                     for x in (found, prefix))


def near_words(vocabulary: DataFrame, shortest: int = 5) -> DataFrame:
    """Per word with near words their number and the most frequent one: (word, n_near, near_n, near).

    Words are near if they differ by one added, missing or replaced letter. Among equally frequent
    ones the smallest in code-point order counts. ``vocabulary`` has distinct words and their n.
    """
    size = vocabulary.count()
    # A pair is looked for at the length of its shorter word, so a word belongs to two lengths.
    lengths = vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")).where(
        F.col("length") >= shortest)
    head = F.floor(F.col("length") / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.lit(True).alias("first"), F.left("word", head).alias("half")),
                               F.struct(F.lit(False).alias("first"), F.right("word", F.col("length") - head).alias("half"))))
    regions = lengths.select("word", "n", "length", halves.alias("part")).select(
        "word", "n", "length", "part.first", F.pmod(F.xxhash64("part.half"), F.lit(ceil(size / REGION) or 1)).alias("slot"))

    def search(region: pa.Table) -> pa.Table:
        length, first = region["length"][0].as_py(), region["first"][0].as_py()
        ranked = sorted(zip(region["word"].to_pylist(), region["n"].to_pylist()), key=lambda x: (-x[1], x[0]))
        words, counts = [x[0] for x in ranked], np.array([x[1] for x in ranked])
        index, found = SlicedIndex(words), []
        for size in (length, length + 1):
            queries = np.flatnonzero(index.lengths == size)
            partner = (index.lengths == length) | ((index.lengths == length + 1) & (size == length))
            for block in np.split(queries, range(BLOCK, len(queries), BLOCK)) if len(queries) else []:
                near, prefix = index.near(block, length // 2)
                near &= (prefix if first else ~prefix) & partner  # a pair with both halves in common counts once
                hit = near.any(axis=1)
                found.append((block[hit], near[hit].sum(axis=1), near[hit].argmax(axis=1)))
        query, number, best = (np.concatenate(x).astype(np.int64) for x in zip(*found))
        names = np.array(words, object)
        return pa.table({"word": pa.array(names[query], pa.string()), "n_near": number,
                         "near_n": counts[best].astype(np.int64), "near": pa.array(names[best], pa.string())})

    found = regions.groupBy("length", "first", "slot").applyInArrow(search, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
                                     ).select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the word reached by following forms to the last one.

    Every round doubles the way covered. Forms never lead back, since each is more frequent.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "word-forms")
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return steps


def group_variants(docs: DataFrame, ratio: int = 2, slip: int = 97, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of a corpus with their usual spellings: (word, n, n_near, form, form_n, root).

    The form of a word is its most frequent near word, if that is at least ``ratio`` times (two or
    more) as frequent, else null. The root is the last word reached by following forms, or the word
    itself. Missing texts have no words; rows without an id are left out; repeated rows count each. An
    empty table gives no rows.
    """
    vocabulary = written(count_words(docs, slip, shortest, least), "vocabulary")
    known = vocabulary.join(near_words(vocabulary, shortest), "word", "left")
    usual = F.col("near_n") >= ratio * F.col("n")
    words = written(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"),
                                 F.when(usual, F.col("near_n")).alias("form_n")), "near-words")
    return words.join(last_forms(words.where("form is not null")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
