"""Removes passages that stand earlier in the corpus, by a relative Lempel-Ziv parse of every document.

The reference is all earlier text, indexed by its phrases of a fixed number of words, in blocks
by the phrases' hashes. A document is read from left to right and cut into factors: the longest
stretches whose phrases all stand in the index before it, and single words where none does. A
factor has at least the length of a phrase; phrases across the boundary of two factors are looked
up like all others, so that overlapping copies join. The factors are what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sessionscope.llm.repeats import Windows, held_earlier, with_first_windows
from sessionscope.llm.texts import Powers, texts_of, utf8_rows

RESULT = "doc_id long, text string, n_words long, n_removed long, factors array<struct<start:int,length:int>>"


def parse(copied: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Greedy factors (start, length) of a text, given which of its phrases the reference holds.

    A factor grows while the next phrase is a copy too. One that begins inside the last factor
    crosses its boundary and prolongs it.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[0], copied.astype(np.int8), [0]])))
    factors: list[tuple[int, int]] = []
    for begin, end in zip(edges[::2].tolist(), (edges[1::2] + width - 1).tolist()):
        if factors and begin <= sum(factors[-1]):
            begin = factors.pop()[0]
        factors.append((begin, end - begin))
    return factors


def remove_copies(docs: DataFrame, width: int = 20) -> DataFrame:
    """Documents without the words of every ``width``-word phrase that starts earlier.

    Earlier means in a document of a smaller id or before in the same one; phrases are judged on
    the input. Kept words are joined by one blank. Missing and empty texts have no words, texts
    shorter than a phrase stay whole, rows without an id are left out, and rows
    that share an id aren't earlier than each other.
    """
    windows, powers = Windows(width, 4, words=True), Powers()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, data in enumerate(utf8_rows(batch["text"])):
                words = data.tobytes().split()
                hashes, anchors = windows.hashes(data, powers)
                lone, first = (None if not (x := batch[c][i]).is_valid else x.values.to_numpy() for c in ("lone", "first"))
                copied = held_earlier(hashes, anchors, lone, first)
                again = np.ones(len(hashes), bool)
                again[np.unique(hashes, return_index=True)[1]] = False
                factors = parse(copied | again, width)
                keep = np.ones(len(words), bool)
                for start, length in factors:
                    keep[start:start + length] = False
                rows.append((b" ".join(compress(words, keep)).decode(), len(words), len(words) - int(keep.sum()),
                             [{"start": a, "length": n} for a, n in factors]))
            texts, counts, removed, factors = zip(*rows) if rows else ((), (), (), ())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(factors, kind)], ["doc_id", "text", "n_words", "n_removed", "factors"])

    return with_first_windows(texts_of(docs), windows).mapInArrow(cut, RESULT)
