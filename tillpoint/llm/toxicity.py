"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: letters in lower case, look-alike letters of other
scripts and digits that stand for letters as the letters they imitate,
everything else as a space.  Lexicon terms are beginnings of folded words, so
that one term covers a word's endings.  An Aho-Corasick automaton finds all of
them in one pass over a text.  A hit inside an exception phrase, a pair of words
that only clean documents use, does not count.  The summed weights of the hits,
divided by the logarithm of the text's length, give the score by a logistic fit.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.rows import materialise

# The lexicon is learned from at most about so many labelled documents.
MAX_TRAINING_DOCS = 50_000
MAX_CANDIDATES = 20_000
TERM_LETTERS = range(3, 13)
# A term needs this many toxic documents and log-odds, and more evidence than
# chance gives the best of all terms with so many documents.
MIN_TOXIC_DOCS = 3
MIN_LOG_ODDS = 1.5
CHANCE_MARGIN = 4.0
MIN_EXCEPTION_DOCS = 3
TOXIC = 0.5

# Letters and digits by the Latin letter that they look like; 1, l and i are one.
LOOKALIKES = {
    "a": "аαɑ4@", "b": "вβ", "c": "сϲ", "e": "еεє3", "g": "ɡ", "h": "һн", "i": "іιıl1",
    "j": "ј", "k": "кκ", "m": "м", "o": "оοσ0", "p": "рρ", "s": "ѕ5$", "t": "тτ7",
    "u": "υ", "v": "ѵν", "x": "хχ", "y": "уγ",
}
_LETTER = {ord(other): letter for letter, others in LOOKALIKES.items() for other in others}


class _Folding(dict):
    """Folded characters by code point, worked out when first met."""

    def __missing__(self, code: int) -> str | None:
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        if unicodedata.category(chr(code)) == "Cf":
            folded = None
        else:
            folded = "".join(_LETTER.get(ord(c), c if c.isalpha() else " ") for c in plain)
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The words of a text in folded letters, with a space before and after each."""
    return " " + " ".join(text.translate(_FOLDING).split()) + " "


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases and the logistic fit of the scores."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    intercept: float = -3.0
    slope: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in self.weights:
            found.add_word(f" {term}", (term, len(term)))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (None, len(phrase) + 1))
        if len(found):
            found.make_automaton()
        return found

    def hits(self, folded: str, automaton: ahocorasick.Automaton) -> Counter[str]:
        """How often each term occurs outside exception phrases."""
        if not len(automaton):
            return Counter()
        matches = list(automaton.iter(folded))
        excused = [(end - size, end) for end, (term, size) in matches if term is None]
        return Counter(term for end, (term, _) in matches if term is not None
                       and not any(first <= end <= last for first, last in excused))

    def level(self, hits: Counter[str], n_words: int) -> float:
        """Weighted hits by the text's length."""
        return sum(self.weights[t] * n for t, n in hits.items()) / (1 + math.log1p(n_words))


def _training_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of either label that have a word beginning with each term."""
    for frame in frames:
        counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
            counts[int(toxic)].update({word[:n] for word in set(fold(text).split())
                                       for n in TERM_LETTERS if n <= len(word)})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms],
                            "toxic": [counts[1][t] for t in terms]})


def _evidence(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Log-likelihood ratio of a term that is more frequent in toxic documents."""
    rate = (toxic + clean) / F.lit(all_toxic + all_clean)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (part(toxic, rate * all_toxic) + part(clean, rate * all_clean))


def _matches(candidates: Lexicon):
    """For each training document the candidates in it and the pairs of words around them."""
    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = candidates.automaton()
        for frame in frames:
            rows = []
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                folded = fold(text)
                hits = candidates.hits(folded, automaton)
                phrases: set[str] = set()
                if hits:
                    words = folded.split()
                    starts = tuple(hits)
                    for place, word in enumerate(words):
                        if word.startswith(starts):
                            phrases.update(" ".join(words[i:i + 2]) for i in (place - 1, place)
                                           if 0 <= i < len(words) - 1)
                rows.append((int(toxic), folded.count(" ") - 1, list(hits), list(hits.values()),
                             sorted(phrases)))
            yield pd.DataFrame(rows, columns=["toxic", "n_words", "terms", "counts", "phrases"])
    return found


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_docs: int = MAX_TRAINING_DOCS) -> Lexicon:
    """Learn a lexicon from labelled documents (label 1: toxic).

    Of more than ``max_docs`` labels a share chosen by a hash of the id is used.
    Labels that are null or have no document are left out; a document with
    several labels is toxic if one says so.  Without labels of both kinds no
    text is toxic.
    """
    known = (labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic"))
             .where("id is not null and toxic is not null")
             .groupBy("id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, max_docs / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = (docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
                # At most about max_docs ids and labels, so a broadcast holds them.
                .join(F.broadcast(sample), "id").select("text", "toxic"))
    sizes = {row["toxic"]: row["n"] for row in
             training.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon()

    counts = materialise(
        docs.sparkSession,
        training.mapInPandas(_training_counts, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= MIN_TOXIC_DOCS), "lexicon-terms")
    chance = 2 * math.log(max(2, counts.count())) + CHANCE_MARGIN
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    candidates = (counts.withColumn("weight", odds)
                  .withColumn("evidence", _evidence(F.col("toxic"), F.col("clean"), n_toxic, n_clean))
                  .where((F.col("weight") >= MIN_LOG_ODDS) & (F.col("evidence") >= chance))
                  .orderBy(F.desc("evidence"), "term").limit(MAX_CANDIDATES).collect())
    weights = {row["term"]: float(row["weight"]) for row in candidates}
    schema = "toxic int, n_words long, terms array<string>, counts array<long>, phrases array<string>"
    found = training.mapInPandas(_matches(Lexicon(weights)), schema).toPandas()
    terms = _distinct_terms({row["term"]: row["evidence"] for row in candidates}, found)
    return _fit({term: weights[term] for term in terms}, found)


def _distinct_terms(evidence: dict[str, float], found: pd.DataFrame) -> list[str]:
    """The candidates without those that say nothing new.

    Of terms that occur in exactly the same documents only the longest stays;
    these are the beginnings of one word, or the words of one document's copies.
    Of a term and its beginnings the one with the most evidence stays.
    """
    where: dict[str, int] = dict.fromkeys(evidence, 0)
    for place, terms in enumerate(found["terms"]):
        mark = hash((place, "document"))
        for term in terms:
            where[term] ^= mark
    longest: dict[int, str] = {}
    for term, mark in where.items():
        longest[mark] = max(longest.get(mark, ""), term, key=lambda t: (len(t), t))
    kept: set[str] = set()
    beginnings: set[str] = set()
    for term in sorted(longest.values(), key=lambda t: (-evidence[t], -len(t), t)):
        own = {term[:n] for n in TERM_LETTERS if n <= len(term)}
        if term not in beginnings and not own & kept:
            kept.add(term)
            beginnings |= own
    return sorted(kept)


def _fit(weights: dict[str, float], found: pd.DataFrame) -> Lexicon:
    """Choose the exception phrases and fit the scores to the labels."""
    toxic = found["toxic"].to_numpy()
    uses: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
    for label, phrases in zip(toxic, found["phrases"], strict=True):
        uses[label].update(phrases)
    exceptions = tuple(sorted(p for p, n in uses[0].items()
                              if n >= MIN_EXCEPTION_DOCS and not uses[1][p]))
    lexicon = Lexicon(weights, exceptions)
    levels = np.array([lexicon.level(Counter({t: n for t, n in zip(terms, counts, strict=True)
                                              if t in weights}), n_words)
                       for terms, counts, n_words in
                       zip(found["terms"], found["counts"], found["n_words"], strict=True)])
    features = np.column_stack([np.ones(len(levels)), levels])
    fit = np.zeros(2)
    for _ in range(50):  # Newton steps with a slight pull towards 0
        p = 1 / (1 + np.exp(-features @ fit))
        gradient = features.T @ (p - toxic) + 1e-3 * fit
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        fit -= step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    return Lexicon(weights, exceptions, float(fit[0]), float(fit[1]))


@lru_cache(maxsize=1)
def _prepared(terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    lexicon = Lexicon(dict(terms), exceptions)
    return lexicon, lexicon.automaton()


def score(text: Column, lexicon: Lexicon) -> Column:
    """The probability, from 0 to 1, that each text is toxic.

    A null text counts as empty and gets the score of a text without any hit.
    """
    terms, exceptions = tuple(lexicon.weights.items()), lexicon.exceptions
    intercept, slope = lexicon.intercept, lexicon.slope

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        prepared, automaton = _prepared(terms, exceptions)
        levels = []
        for value in texts.fillna(""):
            folded = fold(value)
            levels.append(prepared.level(prepared.hits(folded, automaton), folded.count(" ") - 1))
        return pd.Series(1 / (1 + np.exp(-(intercept + slope * np.array(levels, float)))))

    return scored(text)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The input rows whose text scores below the limit."""
    return docs.where(score(docs[text_col], lexicon) < TOXIC)
