"""Helpers shared by the corpus operators: text columns as byte arrays, folds by id, rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscope.session import run_folder

#: Words are maximal runs of bytes other than blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = "[\\x20\\x09-\\x0D]+"
BLANK_BYTES = np.zeros(256, bool)
BLANK_BYTES[[9, 10, 11, 12, 13, 32]] = True

#: Odd, so that it has an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BYTE_CODES = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64)


def fold_of(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back, so that later stages start there."""
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def texts_of(docs: DataFrame) -> DataFrame:
    """Only the id and the text of documents; rows without an id go, a missing text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")


def utf8_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every text of an Arrow column; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield raw[start:end]


class Powers:
    """Powers of the hash base and of its inverse, grown as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up))
            self.up, self.down = (np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b))])
                                  for b in (BASE, BASE_INVERSE))
        return self.up, self.down


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(codes: np.ndarray, powers: Powers) -> np.ndarray:
    """Sums of ``codes[j] * BASE**j`` over every prefix, from which any window's hash follows."""
    up, _ = powers.upto(len(codes))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[:len(codes)])])


def window_hashes(sums: np.ndarray, width: int, powers: Powers) -> np.ndarray:
    """A hash of each window of ``width`` codes, from the prefix sums; empty if there are fewer codes."""
    count = len(sums) - width
    if count <= 0:
        return np.zeros(0, np.uint64)
    _, down = powers.upto(count)
    return (sums[width:] - sums[:-width]) * down[:count]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a text."""
    edge = np.diff(np.concatenate([[0], (~BLANK_BYTES[data]).astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(data: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, with the words' bounds."""
    starts, ends = word_bounds(data)
    sums = prefix_sums(BYTE_CODES[data], powers)
    _, down = powers.upto(len(data))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends
