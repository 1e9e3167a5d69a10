"""Ordered per-key work that never holds a whole key in one task.

A window partitioned by session puts every row of a session into one task. That is
right for ordinary sessions but not for a session that holds a large share of the lake.
Here the rows are range-partitioned on ``(key, order)`` instead: each range partition is
a contiguous run of the global order of bounded size (Spark samples the bounds), so a
long session spans several consecutive partitions, its *chunks*, and no chunk outgrows a
partition. Windows then run per ``(key, chunk)``.

What crosses a chunk edge comes from small tables. Only the last key of a chunk can
continue into the next one, so at most ``chunks - 1`` keys span chunks; their edge rows
and running offsets are at most a few rows per chunk and are broadcast with that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscope.session import run_folder

CHUNKS_SETTING = "sessionscope.sessionChunks"


def chunk_count(df: DataFrame) -> int | None:
    """Range partitions for per-session sequences, from the session setting
    ``sessionscope.sessionChunks``: a number, ``auto`` (the shuffle partitions) or
    ``off`` (one task per session; the default on sessions without the setting is
    ``auto``)."""
    conf = df.sparkSession.conf
    value = (conf.get(CHUNKS_SETTING, None) or "auto").strip().lower()
    if value == "off":
        return None
    if value == "auto":
        return int(conf.get("spark.sql.shuffle.partitions"))
    return int(value)


def range_chunks(df: DataFrame, key: str, order: str, chunks: int, shared: bool = False) -> DataFrame:
    """Rows with ``_chunk``: their range partition on ``(key, order)``, then hash-partitioned
    on ``(key, _chunk)`` so windows over a key's chunk need no further exchange.

    Spark samples range bounds anew each time the exchange runs, so two reads of this
    frame within one plan may cut chunks differently. A caller that reads it once (one
    aggregate) passes ``shared=False``; a caller that joins tables derived from it back to
    it passes ``shared=True`` and gets the chunked rows written below the shared checkpoint
    folder, anew for every call, so every read sees the same bounds and later calls see
    newly landed rows. Callers with ``shared=True`` keep the frame slim: key, order and a few
    values.
    """
    if shared:
        # Sampling the bounds reads all rows once more; from a slim table that costs little.
        rows = run_folder(df.sparkSession, "session-rows")
        df.write.parquet(rows)
        df = df.sparkSession.read.schema(df.schema).parquet(rows)
    ranged = df.repartitionByRange(chunks, F.col(key), F.col(order))
    chunked = ranged.withColumn("_chunk", F.spark_partition_id())
    if not shared:
        return chunked.repartition(key, "_chunk")
    folder = run_folder(df.sparkSession, "session-chunks")
    chunked.write.parquet(folder)
    return df.sparkSession.read.schema(chunked.schema).parquet(folder)


def spanning_keys(chunked: DataFrame, key: str) -> DataFrame:
    """Keys whose rows lie in more than one chunk, with their first and last chunk.

    Chunks are contiguous ranges of one total order, so a key spans chunks only where it
    crosses a chunk edge: at most ``chunks - 1`` rows, small enough to broadcast.
    """
    return (chunked.groupBy(key).agg(F.min("_chunk").alias("_first_chunk"), F.max("_chunk").alias("_last_chunk"))
            .where(F.col("_first_chunk") < F.col("_last_chunk")))


def running_sum(chunked: DataFrame, key: str, order: str, value: Column, name: str) -> DataFrame:
    """Running sum of ``value`` per key in ``order`` (inclusive), as column ``name``.

    ``chunked`` comes from ``range_chunks(..., shared=True)``. Within a chunk it is a
    window sum; the sum of a key's earlier chunks is added from a table with one row per
    chunk a spanning key continues into.
    """
    local_w = (Window.partitionBy(key, "_chunk").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_local = chunked.withColumn("_v", value).withColumn("_local_sum", F.sum("_v").over(local_w))
    spanning = spanning_keys(chunked, key).select(key)
    totals = (chunked.withColumn("_v", value).join(F.broadcast(spanning), key, "left_semi")
              .groupBy(key, "_chunk").agg(F.sum("_v").alias("_chunk_sum")))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.select(key, "_chunk", F.sum("_chunk_sum").over(before).alias("_offset"))
               .where(F.col("_offset").isNotNull()))
    return (with_local.join(F.broadcast(offsets), [key, "_chunk"], "left")
            .withColumn(name, F.col("_local_sum") + F.coalesce(F.col("_offset"), F.lit(0)))
            .drop("_v", "_local_sum", "_offset"))


def some_item_thrice(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Among four items, one occurs at least three times."""
    return ((a == b) & (a == c)) | ((a == b) & (a == d)) | ((a == c) & (a == d)) | ((b == c) & (b == d))


def edge_item(order: str, item: str, index: Column, count: Column) -> Column:
    """For an item row of a chunk (``index`` 1-based among ``count`` items of the key in
    the chunk): its order, item, chunk and whether it is among the chunk's last three,
    kept only for the first and last three items of the chunk; NULL otherwise."""
    return F.when((index <= 3) | (index > count - 3), F.struct(
        F.col(order).alias("o"), F.col(item).alias("a"), F.col("_chunk").alias("c"),
        (index > count - 3).alias("tail")))


def sorted_edges(edges: Column) -> Column:
    """The collected ``edge_item`` values, each once, in order."""
    return F.array_sort(F.array_distinct(edges))


def edge_windows(l: Column, last_chunk: Column) -> Column:
    """Four-item windows that a chunk edge cuts, where one item occurs at least three times.

    ``l`` is the key's ``sorted_edges`` (first and last three items of each chunk; a chunk
    with fewer items gives all of them), best a column of its own so that it is sorted
    once rather than at every element access. A window starts at one of the
    last three items of a chunk that is not the key's last and runs into later chunks;
    within the sorted edge items, its next three items are the true next three. Windows
    inside a chunk are counted by the caller with ``lead``.
    """
    last = F.size(l) - 1
    starts = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: (
        (i + 3 <= last) & l[i]["tail"] & (l[i]["c"] < last_chunk)
        & some_item_thrice(l[i]["a"], l[i + 1]["a"], l[i + 2]["a"], l[i + 3]["a"])))
    return F.size(starts)
