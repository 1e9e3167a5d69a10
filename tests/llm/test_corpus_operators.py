"""Corpus operators against plain computations on small texts, all made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from sessionscope.llm import decontamination, jaccard_join, recurrent_lm
from sessionscope.llm.decontamination import find_leaks, without_leaks
from sessionscope.llm.fingerprints import fingerprint_edits
from sessionscope.llm.jaccard_join import near_duplicates, parts, regions_of
from sessionscope.llm.packing import Search, pack, token_pieces
from sessionscope.llm.quality import fit_quality, score_quality
from sessionscope.llm.recurrent_lm import language_scores
from sessionscope.llm.relative_parsing import remove_copies
from sessionscope.llm.repeats import Windows, lone_anchors, shared
from sessionscope.llm.suffix_dedup import remove_copied_bytes, suffix_order
from sessionscope.llm.texts import Powers, written
from sessionscope.llm.toxicity import automaton_of, fit_lexicon, folded, score_toxicity, total
from sessionscope.llm.warc import read_archives, write_archives

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "só") for b in ("", "n", "sta", "vel", "dor")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_texts() -> list[str | None]:
    """Copies, near copies, shared passages, repeats inside a text, odd white space, empty and missing texts."""
    shared = prose(1, 60)
    long = prose(2, 3000)
    near = long.split()
    near[700] = "changed"
    return [shared, None, "", " \t\n", "one", f"{prose(3, 30)} {shared} {prose(4, 9)}", shared.upper(), long, " ".join(near), long,
            "ab " * 300, "x" * 400, f"{prose(5, 25)}\r\n{prose(5, 25)}", f"{shared}\x0b{shared}", "<|endoftext|> x", prose(6, 19)]


@pytest.fixture(scope="module")
def docs(spark):
    """The odd texts, with a column named like one that the operators add, and a row without an id."""
    rows = [(i * 3, text, "src") for i, text in enumerate(odd_texts())] + [(None, "no id", "src")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_words_of_earlier_phrases_go(docs, nothing):
    found, seen = by_id(remove_copies(docs, 20)), set()
    for i, text in enumerate(odd_texts()):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            phrase = tuple(words[at:at + 20])
            if phrase in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(phrase)
        row = found[i * 3]
        assert row.text.encode() == b" ".join(w for w, k in zip(words, keep) if k)
        assert (row.n_words, row.n_removed) == (len(words), keep.count(False))
    assert len(found) == len(odd_texts()) and remove_copies(nothing).count() == 0


def test_bytes_of_earlier_documents_go(docs, nothing):
    found, seen = by_id(remove_copied_bytes(docs, 50, shard_bytes=2000)), set()
    for i, text in enumerate(odd_texts()):
        data = (text or "").encode()
        own = [data[a:a + 50] for a in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for at, string in enumerate(own):
            if string in seen:
                gone[at:at + 50] = True
        seen.update(own)
        assert bytes(found[i * 3].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert remove_copied_bytes(nothing).count() == 0


def test_longer_anchors_rule_out_short_common_phrases(spark):
    phrase = "as was said last time"
    texts = [f"{prose(40 + i, 30)} {phrase} {prose(60 + i, 30)}" for i in range(6)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def left(windows, **among):
        lone, powers = {r.doc_id: np.array(r.lone) for r in lone_anchors(frame, windows, **among).collect()}, Powers()
        return [shared(*windows.hashes(np.frombuffer(text.encode(), np.uint8), powers), lone.get(i)) for i, text in enumerate(texts)]

    assert any(x.any() for x in left(Windows(50, 18, words=False)))
    whole = lambda data: np.ones(max(0, len(data) - 49), bool)
    assert not any(x.any() for x in left(Windows(50, 35, words=False), among=whole))


def test_suffixes_are_in_order():
    for seed in range(20):
        text = np.append(np.random.default_rng(seed).integers(1, 2 + seed % 4, 200), 0).astype(np.int16)
        assert suffix_order(text, 300).tolist() == sorted(range(201), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_components_of_similar_documents(docs, nothing, size, percent):
    sets = {}
    for i, text in enumerate(odd_texts()):
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
        sets[i * 3] = {tuple(words[a:a + size]) for a in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_duplicates(docs, size, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_unrelated_sets_share_no_part(percent):
    draw = np.random.default_rng(7)
    for size in (30, 300, 1000, 5000, 20_000):
        found = [np.unique(parts(np.unique(draw.integers(0, 2**64, size, np.uint64)), percent)) for _ in range(40)]
        assert len(np.unique(np.concatenate(found))) == sum(map(len, found))


def test_common_phrases_seldom_tie_unrelated_sets():
    draw = np.random.default_rng(8)
    common = draw.integers(0, 2**64, 300, np.uint64)
    sets = [np.unique(np.concatenate([draw.choice(common, 60), draw.integers(0, 2**64, 240, np.uint64)])) for _ in range(200)]
    found, times = np.unique(np.concatenate([np.unique(parts(s, 80)) for s in sets]), return_counts=True)
    assert times[times > 1].sum() < 100


def test_large_regions_are_divided_and_keep_links(spark):
    """Documents around 80 percent alike, with a phrase that ties them to others; all made up for the test."""
    base = {i: prose(i, 100).split() for i in range(100, 110)}
    texts = {10 * i + k: " ".join([*words[:90 + k], "x", *words[90 + k:]]) for i, words in base.items() for k in range(5)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for deals in (1, 3):
        root = {r.node: r.root for r in regions_of(docs, 5, 80, large=2, deals=deals).collect()}
        assert all(root[i] == root[i - i % 10] for i in texts)


def test_near_copies_have_few_ties_and_one_more_deal(spark, monkeypatch):
    """Ties of a group that no deal divides grow with its members, not with the parts they share; texts made up for the test."""
    base, ties = prose(31, 400).split(), []
    texts = [" ".join([*base[:3 * i], f"new{i}", *base[3 * i:]]) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def counted(edges):
        ties.append(edges.count())
        return connected_components(edges)

    connected_components = jaccard_join.connected_components
    monkeypatch.setattr(jaccard_join, "connected_components", counted)
    assert {r.root for r in regions_of(docs, 3, 90, large=50).collect()} == {0}
    assert len(ties) == 2 and max(ties) < 1.5 * len(texts)


def test_questions_are_found_with_other_values(spark, nothing):
    question = "the red train leaves Paris at 7 and runs 90 km before it stops in Paris for 7 hours"
    other = question.replace("Paris", "Rome").replace("7", "4").replace("90", "55")
    mixed = question.replace("stops in Paris", "stops in Rome")
    texts = [question, f"so {other} and on", f"so {mixed} and on", "the red train leaves at noon", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, question), (9, question), (8, None), (7, "")], "item_id long, text string")
    leaks = find_leaks(docs, benchmark)
    assert sorted((r.doc_id, r.item_id, r.exact) for r in leaks.collect()) == [(0, 9, True), (1, 9, False)]
    assert sorted(r.doc_id for r in without_leaks(docs, leaks).collect()) == [2, 3, 4, 5]
    assert find_leaks(docs, benchmark.where("false")).count() == 0 and find_leaks(nothing, benchmark).count() == 0


def test_questions_are_found_with_longer_names_and_altered_words(spark):
    words = prose(11, 30).split()
    words[14] = "Paris"
    short = prose(12, 18).split()
    texts = [" ".join(words), " ".join(words).replace("Paris", "New York"), " ".join([*words[:14], "quite", *words[14:]]),
             " ".join(words[:14] + words[15:]), " ".join([*short[:9], "altered", *short[10:]]), " ".join(words[:17])]
    docs = spark.createDataFrame([(i, f"so {t} and on") for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, texts[0]), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.exact for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): True, (1, 1): False, (2, 1): True, (3, 1): True, (4, 2): True}


def test_short_questions_are_found_inside_sentences(spark):
    question = "What is the capital of France?"
    texts = [question, f"They asked {question}", f"Capital Cities\n{question} Paris", "They asked What is the capital of Spain?",
             "Paris is the capital of France", "We know Paris is the capital of France", f"Anna {question}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {r.doc_id: r.exact for r in find_leaks(docs, benchmark).collect()} == {0: True, 1: True, 2: True, 3: False, 6: True}


def test_many_questions_never_carry_whole_documents(spark, monkeypatch):
    """More windows than are looked up at once, equal questions, and long documents; all made up for the test."""
    questions = {i: prose(20 + i // 2, 20) for i in range(6)}
    docs = spark.createDataFrame([(i, f"{prose(40 + i, 900)} {questions[i]} {prose(50 + i, 900)}") for i in questions], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    met = []

    def kept(*given):
        met.append(known_windows(*given))
        return met[-1]

    known_windows = decontamination.known_windows
    monkeypatch.setattr(decontamination, "known_windows", kept)
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 10)
    found = {(r.doc_id, r.item_id, r.share) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(i, k, 1.0) for i in questions for k in (i - i % 2, i - i % 2 + 1)}
    sizes = [len(r.around) for r in met[0].collect()]
    assert len(sizes) == 6 * 13 and max(sizes) <= 20


def test_labels_are_learned(spark, nothing):
    rows = [(i, prose(i, 60) + (" !!! ### " * 9 if i % 3 == 0 else " ") + ("grobnik" if i % 4 == 0 else "")) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(160)], "doc_id long, quality int, toxic int")
    quality = by_id(score_quality(docs, fit_quality(docs, labels)))
    toxic = by_id(score_toxicity(docs, fit_lexicon(docs, labels)))
    assert all((quality[i].score >= 0.5) == (i % 3 > 0) for i in range(160, 240))
    assert all((toxic[i].score >= 0.7) == (i % 4 == 0) for i in range(160, 240))
    assert 0 <= quality[900].score <= 1 and toxic[900].score < 0.7
    assert score_quality(nothing, fit_quality(docs, labels.where("false"))).count() == 0


def test_folding_and_exceptions():
    assert folded("Gr0bn1k, ГРОБ!") == f" grobnik {folded('гроб').strip()} "
    automaton = automaton_of({"grob": 2.0}, ["no grobnik"])
    assert total(automaton, folded("GR0B grobnik")) == 4.0 and total(automaton, folded("no grobnik here")) == 0.0


def test_language_scores(docs, nothing):
    found = by_id(language_scores(docs, folds=5, side=8, state=4, listed=10, rounds=1))
    tokens = {i * 3: ("".join(c.lower() if c < "\x80" else c for c in t or "")).encode().split() + [None] for i, t in enumerate(odd_texts())}
    counts: dict = {}
    for i, own in tokens.items():
        for w in own if not found[i].held_out else []:
            counts[w] = counts.get(w, 0) + 1
    whole = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (whole + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(found[i].base_score, base, abs_tol=1e-6) and found[i].score < 0
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), whole)
    assert language_scores(nothing).count() == 0


def test_language_model_learns_from_every_document(spark, monkeypatch):
    rows = [(i, f"w{i} w{i} common") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learned, train = spark.sparkContext.accumulator(0), recurrent_lm.train

    def counted(network, documents):
        learned.add(len(documents))
        return train(network, documents)

    monkeypatch.setattr(recurrent_lm, "train", counted)
    scores = language_scores(docs, side=4, state=2)
    assert learned.value == scores.where("not held_out").count() > 4000
    words, times = recurrent_lm.frequent_words(docs, 10_000)
    assert len(words) == 5001 and times[:2].tolist() == [5000, 2]


def test_words_of_a_text_are_found_twice_at_most(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i} common") for i in range(500)], "doc_id long, text string")
    texts, words_of = spark.sparkContext.accumulator(0), recurrent_lm.words_of

    def counted(batch, powers):
        texts.add(batch.num_rows)
        return words_of(batch, powers)

    monkeypatch.setattr(recurrent_lm, "words_of", counted)
    assert language_scores(docs, side=4, state=2).count() == 500
    assert 500 < texts.value <= 1000


def test_slopes_of_the_network_match_small_steps():
    draw = np.random.default_rng(3)
    network = recurrent_lm.Network.new(3, 4)
    network = network.filled(network.flat() * 5)
    documents = [np.append(draw.integers(1, 9, n), 0).astype(np.int32) for n in (2, 7, 4, 5, 1)]
    (given, targets, owner, keep), = recurrent_lm.windows(documents, 3, 50)
    learn, met, _ = recurrent_lm.slopes(network, given, targets, owner >= 0, keep, np.zeros((4, 3), np.float32))
    for name, slope in learn.items():
        at, step = met if name == "input" else slice(None), 0.02 / np.linalg.norm(slope)
        sums = []
        for sign in (1, -1):
            parts = {k: p.copy() for k, p in network.parts.items()}
            parts[name][at] += np.float32(sign * step) * slope
            sums.append(recurrent_lm.score(recurrent_lm.Network(parts), documents).sum())
        assert math.isclose((sums[0] - sums[1]) / (2 * step), (slope.astype(float) ** 2).sum(), rel_tol=0.01), name


def test_archives_read_back(spark):
    html = ["<p>same</p>", "<p>same</p>", None, "", "<b>é</b>" * 5000, *(f"<p>{prose(i, 300)}</p>" for i in range(400))]
    pages = spark.createDataFrame([(i, f"http://x.org/ä {i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = {r.page_id: r for r in read_archives(write_archives(pages.coalesce(1), folder, dictionary_size=4096), folder).collect()}
    assert len(found) == len(html)
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert found[i].payload_bytes == len(payload) and found[i].refers_to == (last[h or ""] if last[h or ""] != i else None)
        assert found[i].payload is None if found[i].record_type == "revisit" else bytes(found[i].payload) == payload


def test_pieces_hold_the_tokens_and_fit(docs, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = written(token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=100), "pieces")
    packed = pack(pieces, capacity=100, rows_per_slice=7).collect()
    for i, text in enumerate(odd_texts()):
        own = sorted((r for r in packed if r.doc_id == i * 3), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert all(r.length == 100 for r in own[1:])
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100 and pack(pieces.where("false")).count() == 0


def test_search_beats_best_fit():
    counts = np.bincount([6, 5, 5, 4, 4, 3, 3], minlength=11)  # 30 tokens fit three sequences of ten
    assert sum(n for _, n in Search(10).run(counts)) == 3


def test_edits_leave_most_subsets(docs, nothing):
    found, texts = by_id(fingerprint_edits(docs)), [t or "" for t in odd_texts()]
    for i, text in enumerate(texts):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + texts[(i + 1) % len(texts)][:quarter]
        assert found[i * 3].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i * 3].near_edited <= 1 and 0 <= found[i * 3].near_next <= 1
    assert found[21].fingerprint == found[27].fingerprint and fingerprint_edits(nothing).count() == 0


def test_fingerprints_of_rows_that_share_an_id(spark):
    rows = [(1, prose(3, 80)), (1, "short"), (1, None), (2, prose(4, 80)), (2, prose(4, 80)), (None, "no id")]
    found = by_id(fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")))
    single = by_id(fingerprint_edits(spark.createDataFrame([rows[0], rows[3]], "doc_id long, text string")))
    assert set(found) == {1, 2}
    assert [found[i].edited_sha256 for i in (1, 2)] == [single[i].edited_sha256 for i in (1, 2)]
    assert [found[i].n_chars for i in (1, 2)] == [len(rows[0][1]), len(rows[3][1])]
