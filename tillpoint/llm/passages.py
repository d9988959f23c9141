"""Passages that several documents share, found by collinear chaining.

Seeds are word k-mers, thinned to the least hash of every window.  Documents
with a common seed are matched with the first and the last of its documents, not
with each other, so a seed that many documents have gives two matches for each.
For every pair of documents the matches that follow each other in both texts are
chained: a Fenwick tree finds the best earlier match, with a cost for gaps.
Chains are then aligned word by word, over small edits, to the whole passage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.rows import WORD_PATTERN, materialise

WORD = re.compile(WORD_PATTERN)
SEED_WORDS = 6
# Any 25 words that two texts share hold a common seed.
SEED_WINDOW = 20
MIN_PASSAGE_WORDS = 50
# Cost of a word between two matches of a chain, in words of its score.
GAP_COST = 0.2
# An edit replaces, adds or drops up to so many words, followed by equal ones.
MAX_EDIT, RESYNC = 4, 3
# The share of a passage's words that must be equal.
MIN_IDENTITY = 0.8
BLOCK_CHARS = 400_000


def word_hashes(words: list[str]) -> np.ndarray:
    codes, vocabulary = pd.factorize(np.array(words, object))
    if not len(codes):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.asarray(vocabulary, object), categorize=False)[codes]


def seeds(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds of several texts' words laid end to end."""
    n = len(hashes) - SEED_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        rolled = (rolled ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(32)
    inside = document[:n] == document[SEED_WORDS - 1:]
    order = np.where(inside, rolled, np.uint64(2**64 - 1))
    width = min(SEED_WINDOW, n)
    windows = np.lib.stride_tricks.sliding_window_view(order, width)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    places = places[inside[places]]
    return places, rolled[places]


def _seed_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's seeds with the word at which they first occur."""
    for frame in frames:
        start = 0
        sizes = frame["text"].str.len().to_numpy()
        while start < len(frame):
            stop = max(start + 1, start + int(np.searchsorted(np.cumsum(sizes[start:]), BLOCK_CHARS)))
            words = [WORD.findall(text.lower()) for text in frame["text"].iloc[start:stop]]
            counts = np.array([len(w) for w in words])
            document = np.repeat(np.arange(len(words)), counts)
            places, found = seeds(word_hashes([w for each in words for w in each]), document)
            owner = document[places]
            yield pd.DataFrame({
                "seed": found.view(np.int64), "node": frame["node"].iloc[start:stop].to_numpy()[owner],
                "place": (places - (np.cumsum(counts) - counts)[owner]).astype(np.int32),
            }).drop_duplicates(["seed", "node"])
            start = stop


def node_seeds(rows: DataFrame) -> DataFrame:
    """The seeds of each distinct text (seed, node, place), from rows (node, text).

    Copies of a text have one node, and each of its seeds counts once however many rows
    there are.  Only seeds at a text's ends can depend on the texts beside it.
    """
    found = rows.select("node", "text").mapInPandas(_seed_rows, "seed long, node long, place int")
    return found.groupBy("seed", "node").agg(F.min("place").alias("place"))


class _BestBefore:
    """A Fenwick tree of the best chain that ends before a place of the second text."""

    def __init__(self, size: int) -> None:
        self.best = [(0.0, -1)] * (size + 1)

    def update(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], value)
            place += place & -place

    def query(self, place: int) -> tuple[float, int]:
        """The best value at places before this one."""
        found = (0.0, -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of matches (place in one text, place in the other), best first.

    A match adds a seed's words to the chain and pays for the words between it
    and the one before; it starts a chain of its own where that costs too much.
    """
    matches = sorted(set(matches))
    seconds = sorted({b for _, b in matches})
    tree = _BestBefore(len(seconds))
    scores, previous, start = [0.0] * len(matches), [-1] * len(matches), 0
    for i, (a, b) in enumerate(matches):
        # Matches at the same place of the first text cannot follow each other.
        while matches[start][0] < a:
            paid = scores[start] + GAP_COST * sum(matches[start]) / 2
            tree.update(bisect_left(seconds, matches[start][1]), (paid, start))
            start += 1
        value, before = tree.query(bisect_left(seconds, b))
        joined = value - GAP_COST * (a + b) / 2
        scores[i], previous[i] = SEED_WORDS + max(0.0, joined), before if joined > 0 else -1
    found, used = [], [False] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = previous[i]
        if chain:
            found.append(chain[::-1])
    return found


def _chain_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The chains of each pair (a, b); a pair's rows come one after another."""
    pair, matches = None, []

    def closed() -> list[tuple]:
        return [(*pair, [p for p, _ in c], [p for _, p in c]) for c in chains(matches) if len(c) > 1]

    for frame in frames:
        rows = []
        for a, b, place_a, place_b in frame[["a", "b", "place_a", "place_b"]].itertuples(
                index=False, name=None):
            if (a, b) != pair:
                if len(matches) > 1:
                    rows += closed()
                pair, matches = (a, b), []
            matches.append((place_a, place_b))
        yield pd.DataFrame(rows, columns=["a", "b", "places_a", "places_b"])
    if len(matches) > 1:
        yield pd.DataFrame(closed(), columns=["a", "b", "places_a", "places_b"])


def _extend(x: list[str], y: list[str], i: int, j: int, step: int) -> tuple[int, int, int]:
    """Follow two texts from equal places, over small edits, in one direction.

    Returns the places after the last equal words and the number of equal words.
    """
    equal, end = 0, (i, j)

    def agree(i: int, j: int) -> bool:
        return 0 <= i < len(x) and 0 <= j < len(y) and x[i] == y[j]

    while True:
        while agree(i, j):
            i, j, equal = i + step, j + step, equal + 1
        end = (i, j)
        edit = next(((di, dj) for total in range(1, 2 * MAX_EDIT + 1)
                     for di in range(max(0, total - MAX_EDIT), min(total, MAX_EDIT) + 1)
                     for dj in (total - di,)
                     if all(agree(i + step * (di + n), j + step * (dj + n)) for n in range(RESYNC))), None)
        if edit is None:
            return *end, equal
        i, j = i + step * edit[0], j + step * edit[1]


def align(x: list[str], y: list[str], chain: list[tuple[int, int]]) -> list[tuple[int, int, int, int, int]]:
    """The passages along a chain: start and end in each text, and equal words."""
    found: list[tuple[int, int, int, int, int]] = []
    for i, j in chain:
        if found and i < found[-1][1] and j < found[-1][3]:
            continue
        end_x, end_y, after = _extend(x, y, i, j, 1)
        start_x, start_y, before = _extend(x, y, i - 1, j - 1, -1)
        if after:
            found.append((start_x + 1, end_x, start_y + 1, end_y, after + before))
    return found


def _passages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["a", "b", "start_word", "n_words", "other_start_word", "other_n_words", "equal_words"]
    for frame in frames:
        rows = []
        for row in frame.itertuples(index=False):
            x, y = WORD.findall(row.text_a.lower()), WORD.findall(row.text_b.lower())
            for a, a_end, b, b_end, equal in align(x, y, list(zip(row.places_a, row.places_b, strict=True))):
                longest = max(a_end - a, b_end - b)
                if min(a_end - a, b_end - b) >= MIN_PASSAGE_WORDS and equal >= MIN_IDENTITY * longest:
                    rows.append((row.a, row.b, a, a_end - a, b, b_end - b, equal))
        yield pd.DataFrame(rows, columns=names)


def shared_passages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Pairs of documents with a passage of at least MIN_PASSAGE_WORDS words in common.

    Returns ``id_col`` and other_id, for each text where the passage starts and
    how long it is (in words), and equal_words.  All documents with one passage are
    paired with the first of them, directly or through another.  Documents with
    equal texts (up to case) are one: each but the least id is returned once,
    paired with that one over its whole text.  Null and short texts share nothing.
    """
    rows = docs.select(docs[id_col].alias("id"), F.lower(F.coalesce(docs[text_col], F.lit(""))).alias("text"))
    rows = rows.withColumn("node", F.xxhash64("text"))
    found = materialise(spark, node_seeds(rows), "seeds")
    at = F.struct("node", "place")
    hubs = (found.groupBy("seed").agg(F.min(at).alias("low"), F.max(at).alias("high"))
            .where("low.node != high.node"))
    matches = (found.join(hubs, "seed")
               .select("node", "place", F.explode(F.array("low", "high")).alias("hub"))
               .where("node != hub.node")
               .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"),
                       F.when(F.col("node") < F.col("hub.node"), F.col("place"))
                       .otherwise(F.col("hub.place")).alias("place_a"),
                       F.when(F.col("node") < F.col("hub.node"), F.col("hub.place"))
                       .otherwise(F.col("place")).alias("place_b")))
    chained = materialise(spark, matches.repartition("a", "b").sortWithinPartitions("a", "b").mapInPandas(
        _chain_rows, "a long, b long, places_a array<int>, places_b array<int>"), "chains")

    wanted = chained.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = materialise(spark, rows.select("node", "text").join(wanted, "node", "left_semi")
                        .groupBy("node").agg(F.first("text").alias("text")), "passage-texts")
    paired = (chained.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    columns = ("start_word int, n_words int, other_start_word int, other_n_words int, equal_words int")
    passages = paired.mapInPandas(_passages, f"a long, b long, {columns}").distinct()

    sized = rows.select("id", "node", (F.size(F.split("text", WORD_PATTERN)) - 1).alias("n"))
    firsts = sized.groupBy("node").agg(F.min("id").alias("first"))
    names = [part.split()[0] for part in columns.split(", ")]
    between = (passages.join(firsts.select(F.col("node").alias("a"), F.col("first").alias(id_col)), "a")
               .join(firsts.select(F.col("node").alias("b"), F.col("first").alias("other_id")), "b")
               .select(id_col, "other_id", *names))
    copies = (sized.join(firsts, "node").where((F.col("id") != F.col("first")) & (F.col("n") >= MIN_PASSAGE_WORDS))
              .select(F.col("id").alias(id_col), F.col("first").alias("other_id"), F.lit(0), "n", F.lit(0), "n", "n"))
    return between.union(copies)
