"""Each stage of the corpus pipeline takes effect on what it is for, and leaves other documents alone."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, rest string, n_chars long"
QUESTION = "How many apples does the farmer sell on Monday if each of the 12 boxes holds 30 apples and 4 boxes stay?"


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(letters, k=4)) for _ in range(words))


def frame(spark, texts: dict[int, str | None]):
    return spark.createDataFrame([(i, text, "other", len(text or "")) for i, text in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """Labels and questions made up for the test."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, i % 2, 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def result(stage, spark, docs, folder) -> dict[int, str | None]:
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(r.rest == "other" and r.n_chars == len(r.text or "") for r in rows) and len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def test_bad_documents_go(spark, folder):
    texts = {i: prose(i, 40, "abcd" if i % 2 else "wxyz") for i in range(120)}
    assert set(result(pipeline.keep_good, spark, frame(spark, texts), folder)) == set(range(1, 120, 2))


def test_one_of_near_copies_stays(spark, folder):
    text = prose(1, 200)
    texts = {3: text, 5: text + " end", 7: text, 9: prose(2, 200), 11: None, 12: None, 13: ""}
    assert set(result(pipeline.keep_one_of_near_copies, spark, frame(spark, texts), folder)) == {3, 9, 11, 12, 13}


def test_repeated_passages_are_cut_and_line_breaks_stay(spark, folder):
    passage, own = prose(1, 60), "First line.\n\n  Second\tline.\n"
    texts = {1: passage, 2: own + passage + "\nLast\nline.", 3: passage, 4: own, 5: None, 6: passage + " Another\nway. " + passage}
    assert result(pipeline.cut_repeated_passages, spark, frame(spark, texts), folder) == {
        1: passage, 2: own + "Last\nline.", 4: own, 5: None, 6: "Another\nway. "}
    bare = frame(spark, texts).select("text", "doc_id")
    assert pipeline.cut_repeated_passages(spark, bare, folder).columns == ["text", "doc_id"]


def test_documents_with_questions_go(spark, folder):
    texts = {1: prose(1, 50) + ". " + QUESTION + " " + prose(2, 50), 2: prose(3, 100), 3: None,
             4: prose(4, 30) + ". " + QUESTION.replace("12", "15").replace("30", "20")}
    assert set(result(pipeline.drop_benchmark_leaks, spark, frame(spark, texts), folder)) == {2, 3}


def test_stages_take_no_documents(spark, folder):
    nothing = frame(spark, {1: ""}).limit(0)
    for _, stage in pipeline.STAGES[1:4]:
        assert result(stage, spark, nothing, folder) == {}
