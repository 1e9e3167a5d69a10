"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton over folded text.

Texts are lower-cased, look-alike letters and digits that stand for letters are folded, and
everything else than letters becomes a blank. The lexicon holds beginnings of words, with
weights learned from labelled documents. Exception phrases take back the weight of the terms
inside them. The sum of a document is divided by the logarithm of its length and turned into
a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sessionscope.llm.quality import labelled_sample, logistic
from sessionscope.llm.texts import texts_of

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = str.maketrans({
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "к": "k", "м": "m",
    "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v", "τ": "t",
})
GREEK_OR_CYRILLIC = re.compile("[\u0370-\u04ff]")

#: Digits and signs that stand for letters; every other ASCII byte that is no letter becomes a blank.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
ASCII_FOLD = bytes(ord(STAND_INS.get(chr(i), chr(i) if chr(i).isalpha() else " ")) if i < 128 else i for i in range(256))


@dataclass(frozen=True)
class Lexicon:
    """Weights of terms, exception phrases, and the slope and shift of the probability."""

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float = 1.0
    shift: float = 0.0


def folded(text: str) -> str:
    """The text as matched: folded words with one blank before each and one at the end."""
    text = text.lower()
    if GREEK_OR_CYRILLIC.search(text):
        text = text.translate(LOOK_ALIKES)
    return f" {b' '.join(text.encode().translate(ASCII_FOLD).split()).decode()} "


def automaton_of(terms: dict[str, float], exceptions: Iterable[str]) -> ahocorasick.Automaton:
    """Terms match at the beginning of a word; an exception phrase carries its terms' weights with a minus."""
    weights = {f" {term}": weight for term, weight in terms.items()}
    single = build(weights)
    for phrase in exceptions:
        whole = folded(phrase)
        weights[whole] = weights.get(whole, 0.0) - total(single, whole)
    return build(weights)


def build(weights: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for pattern, weight in weights.items():
        found.add_word(pattern, weight)
    if weights:
        found.make_automaton()
    return found


def total(automaton: ahocorasick.Automaton, text: str) -> float:
    return sum(weight for _, weight in automaton.iter(text)) if len(automaton) else 0.0


def strength(automaton: ahocorasick.Automaton, text: str) -> float:
    """Weight of all matches, normalised by the logarithm of the number of words."""
    plain = folded(text)
    return total(automaton, plain) / np.log2(2.0 + plain.count(" "))


def learn_lexicon(toxic: list[str], clean: list[str], size: int = 2000, shortest: int = 3, longest: int = 12,
                  support: int = 4, share: float = 0.01, least: float = 3.0) -> Lexicon:
    """Learn terms, exceptions and the probability from folded example texts of both kinds.

    A term is the beginning of a word, or a word with the blank that ends it, that at least
    ``support`` toxic texts and this ``share`` of them hold and whose log ratio of document
    frequencies is ``least`` or more. Of beginnings that occur together the longest stands,
    and a longer one goes where a shorter one says as much. A phrase of a term's word and its
    neighbour is an exception if as many clean texts and no toxic one hold it. Equal texts count once.
    """
    toxic, clean = sorted(set(toxic)), sorted(set(clean))
    needed = max(support, share * len(toxic))
    lengths = range(shortest, longest + 1)

    def counted(texts: list[str], among: dict[str, int] | None = None) -> Counter:
        known: dict[str, list[str]] = {}
        found: Counter = Counter()
        for text in texts:
            held: set[str] = set()
            for word in set(text.split()):
                if word not in known:
                    starts = {f"{word} "[:n] for n in lengths if n <= len(word) + 1}
                    known[word] = [x for x in starts if among is None or x in among]
                held.update(known[word])
            found.update(held)
        return found

    bad = {x: n for x, n in counted(toxic).items() if n >= needed}
    extended = Counter()
    for x, n in bad.items():
        extended[x[:-1]] = max(extended[x[:-1]], n)
    bad = {x: n for x, n in bad.items() if extended[x] < 0.95 * n}
    good = counted(clean, bad)
    weight = {x: float(np.log((n + 0.5) / (len(toxic) + 1)) - np.log((good[x] + 0.5) / (len(clean) + 1)))
              for x, n in bad.items()}
    terms: dict[str, float] = {}
    for x in sorted((x for x in bad if weight[x] >= least), key=lambda x: (len(x), x)):
        if not any(x[:n] in terms and weight[x[:n]] >= weight[x] - 1.0 for n in range(shortest, len(x))):
            terms[x] = weight[x]
    terms = dict(sorted(terms.items(), key=lambda x: (-x[1], x[0]))[:size])
    plain = automaton_of(terms, ())

    def phrases(text: str) -> set[str]:
        if not total(plain, text):
            return set()
        words = text.split()
        hits = [i for i, w in enumerate(words) if any(f"{w} "[:n] in terms for n in lengths)]
        return {" ".join(words[a:a + 2]) for i in hits for a in (i - 1, i) if 0 <= a < len(words) - 1}

    safe = Counter(x for text in clean for x in phrases(text))
    safe = {x for x, n in safe.items() if n >= support}
    if safe:
        safe -= {x for text in toxic for x in phrases(text)}
    exceptions = tuple(sorted(safe))
    automaton = automaton_of(terms, exceptions)
    values = np.array([strength(automaton, text) for text in [*toxic, *clean]])
    labels = np.array([1] * len(toxic) + [0] * len(clean))
    return Lexicon(terms, exceptions, *(logistic(values, labels) if toxic and clean else (1.0, -3.0)))


def fit_lexicon(docs: DataFrame, labels: DataFrame, target: str = "toxic", sample: int = 12000) -> Lexicon:
    """Learn a lexicon from at most ``sample`` labelled documents, which come to the driver in folded form."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [folded(x) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(texts, pa.string())],
                                             ["doc_id", "label", "text"])

    found = labelled_sample(docs, labels, target, sample).mapInArrow(fold, "doc_id long, label int, text string")
    found = found.toPandas().sort_values("doc_id", kind="stable")
    return learn_lexicon(found.text[found.label == 1].tolist(), found.text[found.label == 0].tolist())


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Probability of being toxic for every document: (doc_id, score, strength).

    Missing and empty texts match nothing and get the probability of no match; repeated rows
    are scored each; other columns are ignored.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(lexicon.terms, lexicon.exceptions)
        for batch in batches:
            z = np.array([strength(automaton, text) for text in batch["text"].to_pylist()], float)
            p = 1 / (1 + np.exp(-np.clip(z * lexicon.slope + lexicon.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p, pa.float64()), pa.array(z, pa.float64())],
                                             ["doc_id", "score", "strength"])

    return texts_of(docs).mapInArrow(scores, "doc_id long, score double, strength double")
