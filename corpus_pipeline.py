"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and returns documents again; the last
one returns where each piece of text lies in its training sequence. Each result is written and
read again before the next stage, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscope.llm.decontamination import find_leaks, without_leaks
from sessionscope.llm.jaccard_join import near_duplicates
from sessionscope.llm.jobs import learning_labels
from sessionscope.llm.packing import pack, token_pieces
from sessionscope.llm.quality import fit_quality, score_quality
from sessionscope.llm.relative_parsing import remove_copies
from sessionscope.llm.texts import written
from sessionscope.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores under one half."""
    bad = score_quality(docs, fit_quality(docs, learning_labels(spark, folder))).where("score < 0.5")
    return docs.join(bad.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near copies."""
    copies = near_duplicates(docs).where("component_id != doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


#: A text without the words of its ``factors``; the white space behind every kept word stays.
KEPT_TEXT = """array_join(flatten(transform(sequence(0, size(factors)), i -> slice(words,
    coalesce(get(factors, i - 1).start + get(factors, i - 1).length, 0) + 1,
    coalesce(get(factors, i).start, size(words)) - coalesce(get(factors, i - 1).start + get(factors, i - 1).length, 0)))), '')"""


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that stand earlier; documents of which nothing is left go.

    What is left keeps its line breaks. ``n_chars``, where there is such a column, follows the text.
    """
    cut = remove_copies(docs, width=50).where("n_removed > 0").select("doc_id", "factors").alias("cut")
    joined = docs.alias("whole").join(cut, F.col("whole.doc_id") == F.col("cut.doc_id"), "left")
    words = F.regexp_extract_all("whole.text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    joined = joined.select(F.struct("whole.*").alias("whole"), "factors", F.when(F.col("factors").isNotNull(), words).alias("words"))
    joined = joined.select("whole", F.when(F.col("factors").isNotNull(), F.expr(KEPT_TEXT)).alias("rest")).where("rest is null or rest != ''")
    changed = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return joined.select(*(F.coalesce(changed.get(name, F.lit(None)), F.col("whole")[name]).alias(name) for name in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without_leaks(docs, find_leaks(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1,024."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(written(token_pieces(docs, ranks), "token-pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
