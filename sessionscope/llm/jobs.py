"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscope.llm.compressed_minhash import group_copies
from sessionscope.llm.decontamination import find_leaks
from sessionscope.llm.fingerprints import fingerprint_edits
from sessionscope.llm.jaccard_join import near_duplicates
from sessionscope.llm.packing import pack, token_pieces
from sessionscope.llm.quality import fit_quality, score_quality
from sessionscope.llm.recurrent_lm import language_scores
from sessionscope.llm.relative_parsing import remove_copies
from sessionscope.llm.spelling import group_variants
from sessionscope.llm.suffix_dedup import remove_copied_bytes
from sessionscope.llm.texts import fold_of
from sessionscope.llm.toxicity import fit_lexicon, score_toxicity
from sessionscope.llm.vector_codes import code_vectors
from sessionscope.llm.warc import read_archives, write_archives
from sessionscope.session import run_folder
from sessionscope.tables import read_table


def scored(scores: DataFrame, threshold: float) -> DataFrame:
    """Add whether labels of the document were held out, and the decision at a threshold."""
    return scores.select("doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn from: two of three folds by document id."""
    return read_table(spark, folder, "labels").where(fold_of(F.col("doc_id"), 3) != 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two folds of the labels; toxic from 0.7."""
    docs = read_table(spark, folder, "documents")
    return scored(score_toxicity(docs, fit_lexicon(docs, learning_labels(spark, folder))), 0.7)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two folds of the labels; good from 0.5."""
    docs = read_table(spark, folder, "documents")
    return scored(score_quality(docs, fit_quality(docs, learning_labels(spark, folder))), 0.5)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the token ids of every document into sequences of 1,024 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    written = run_folder(spark, "token-pieces")
    token_pieces(read_table(spark, folder, "documents"), ranks).write.parquet(written)
    return pack(spark.read.parquet(written))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and read all records back, without their payloads."""
    archives = run_folder(spark, "page-archives")
    index = write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(index, archives).drop("payload", "url")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions that stand in documents, also with other values in their slots."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, and how alike they are."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 20-word phrases that stand earlier in the corpus."""
    kept = remove_copies(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 90 percent alike."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=90)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a recurrent model and by single words."""
    return language_scores(read_table(spark, folder, "documents"))


def copied_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings that earlier documents hold."""
    kept = remove_copied_bytes(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the more frequent words one letter away that they may stand for."""
    return group_variants(read_table(spark, folder, "documents"))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 percent alike, and which one stays."""
    groups = group_copies(read_table(spark, folder, "documents"), words=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors, 16 parts with 64 codebook entries each, and how far they are from the vectors."""
    return code_vectors(read_table(spark, folder, "embeddings")).drop("label")
