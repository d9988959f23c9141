"""Periodic runs: stretches of a text that say the same words over and over.

The suffixes of a document's words are sorted.  In this order the suffixes
that begin with the same ``d`` words lie side by side, in an interval of the
longest common prefixes.  Where an interval of depth ``d`` splits, two suffixes
from different sides have exactly ``d`` words in common; if they also start
``d`` words apart, these words stand there twice in a row and not a third
time.  For every split the suffixes of its smaller side look up whether the one
``d`` words before or after them is on the other side, so all splits together
take no more than ``n log n`` lookups, and no tree is built.

Moved to the left word by word, such a square stays a square for as long as the
words agree; all squares on its way make one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.repetition import WORD
from tillpoint.llm.rows import pack, unpack

# A run repeats its period so many times at least, and has so many words at least.
MIN_REPEATS = 4
MIN_RUN_WORDS = 6
# A block's arrays take some 300 bytes a word; a longer document is a block itself.
BLOCK_CHARS = 2_000_000

COLUMNS = ("n_words long, n_runs long, start long, length long, period long, "
           "starts array<long>, lengths array<long>, periods array<long>, collapsed string")


@dataclass(frozen=True)
class Suffixes:
    """The sorted suffixes of the words of several documents.

    ``levels[k]`` gives two places the same number iff they have ``2**k`` words
    in common; in the last level all numbers differ, and are places in ``order``.
    ``first`` and ``end`` delimit the document of each place.
    """

    levels: list[np.ndarray]
    order: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, sizes: np.ndarray) -> Suffixes:
        """Sort by prefix doubling; only places still tied are sorted again."""
        ends = np.cumsum(sizes)
        first, end = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
        n = len(codes)
        keys = first.astype(np.int64) * (int(codes.max(initial=0)) + 1) + codes
        rank, tied = _refined(np.zeros(n, np.int32), np.arange(n), keys)
        levels = [rank]
        while len(tied):
            after = tied + (1 << (len(levels) - 1))
            follow = np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
            rank, tied = _refined(rank, tied, rank[tied].astype(np.int64) * (n + 1) + follow)
            levels.append(rank)
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)
        return cls(levels, order, first, end)

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are the same."""
        found = np.zeros(len(a), np.int64)
        open_ = np.flatnonzero(self.levels[0][a] == self.levels[0][b])
        length, end_a, end_b = found[open_], self.end[a[open_]], self.end[b[open_]]
        a, b = a[open_], b[open_]
        for k in reversed(range(len(self.levels))):
            x, y = a + length, b + length
            inside = (x < end_a) & (y < end_b)
            x, y = np.where(inside, x, 0), np.where(inside, y, 0)
            length += (inside & (self.levels[k][x] == self.levels[k][y])).astype(np.int64) << k
        found[open_] = length
        return found

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b``, which is later, are the same."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            x, y = a - length - (1 << k), b - length - (1 << k)
            inside = x >= self.first[a]
            x, y = np.where(inside, x, 0), np.where(inside, y, 0)
            length += (inside & (self.levels[k][x] == self.levels[k][y])).astype(np.int64) << k
        return length


def _refined(rank: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranks after sorting the tied places by their keys, and the places still tied.

    The rank of a place is the number of places before its group.  The keys of
    a group of equal ranks lie together.
    """
    order = np.argsort(keys, kind="stable")
    tied, keys = tied[order], keys[order]
    at = np.arange(len(tied))
    old, new = np.ones(len(tied), bool), np.ones(len(tied), bool)
    old[1:] = rank[tied[1:]] != rank[tied[:-1]]
    new[1:] = keys[1:] != keys[:-1]
    group, part = np.maximum.accumulate(np.where(old, at, 0)), np.maximum.accumulate(np.where(new, at, 0))
    ranks = rank.copy()
    ranks[tied] = rank[tied] + (part - group)
    alone = new & np.append(new[1:], True)
    return ranks, tied[~alone]


def _nearest(values: np.ndarray, step: int, equal: bool) -> np.ndarray:
    """For each value over 0 the nearest place before it (step -1) or after it
    (step 1) that holds a smaller one, or one as small if ``equal``.

    The ends must hold less than 0.  A pointer to a value that is too large jumps
    on to where that value points itself.
    """
    to = np.arange(len(values)) + step
    todo = np.flatnonzero(values > 0)
    while len(todo):
        there = values[to[todo]]
        todo = todo[there > values[todo] if equal else there >= values[todo]]
        to[todo] = to[to[todo]]
    return to


def squares(words: Suffixes, repeats: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Where words stand twice in a row and not a third time: the place and the
    number of words.  Those without room for ``repeats`` before their end are left out."""
    order, rank, n = words.order, words.levels[-1].astype(np.int64), len(words.order)
    # depth[p] is what the suffixes at p - 1 and p have in common.
    depth = np.full(n + 1, -1)
    depth[1:n] = words.common_after(order[:-1], order[1:])
    low, high = _nearest(depth, -1, False), _nearest(depth, 1, True)
    room = words.end[order] - words.first[order]
    split = np.flatnonzero(depth[:n] > 0)
    split = split[repeats * depth[split] <= room[split]]
    left_is_smaller = split - low[split] <= high[split] - split
    begin = np.where(left_is_smaller, low[split], split)
    size = np.where(left_is_smaller, split, high[split]) - begin
    other = np.where(left_is_smaller, split, low[split])
    other_end = np.where(left_is_smaller, high[split], split)
    found = []
    for part in _parts(size):
        which = np.repeat(np.arange(part.start, part.stop), size[part])
        ahead = np.arange(len(which)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        place, d = order[begin[which] + ahead], depth[split[which]]
        for shift, inside in ((0, place + d < words.end[place]), (d, place - d >= words.first[place])):
            partner = rank[np.where(inside, place + d - 2 * shift, 0)]
            hit = inside & (partner >= other[which]) & (partner < other_end[which])
            at = (place - shift)[hit]
            fits = at + 2 * d[hit] - repeats * d[hit] >= words.first[at]
            found.append((at[fits], d[hit][fits]))
    return tuple(np.concatenate(each) for each in zip(*found)) if found else (order[:0], order[:0])


def _parts(sizes: np.ndarray, most: int = 1_000_000) -> Iterator[slice]:
    """Slices of consecutive sizes that add up to about ``most``."""
    bounds = np.searchsorted(np.cumsum(sizes), np.arange(0, int(sizes.sum()) + most, most))
    bounds[-1] = len(sizes)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop > start:
            yield slice(start, stop)


def runs(codes: np.ndarray, sizes: np.ndarray, repeats: int = MIN_REPEATS,
         words: int = MIN_RUN_WORDS) -> np.ndarray:
    """The runs of documents of the given sizes: a row of start, length and period
    for each, by start, then period.  ``codes`` numbers the words of all documents."""
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    suffixes = Suffixes.of(codes, sizes)
    place, period = squares(suffixes, repeats)
    moved = suffixes.common_before(place, place + period)
    length = moved + 2 * period
    fits = (length >= words) & (length >= repeats * period)
    found = np.column_stack([place - moved, length, period])[fits]
    # A multiple of the period gives the same stretch again: the least one stays.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:, :2] == found[:-1, :2]).all(1)
    found = found[~again]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _most_repeated(found: np.ndarray) -> np.ndarray:
    """The run with the greatest length by period; of equal ones the first and shortest."""
    start, length, period = found.T
    # Whole and fractional part apart, so that unequal quotients never round to one.
    return found[np.lexsort((period, start, -((length % period) / period), -(length // period)))[0]]


def _measure(texts: list[str], repeats: int, least: int) -> pd.DataFrame:
    """The runs of each text of a block."""
    words = [WORD.findall(text) for text in texts]
    sizes = np.array([len(each) for each in words], np.int64)
    flat = np.array([word for each in words for word in each], object)
    found = runs(pd.factorize(flat)[0].astype(np.int64), sizes, repeats, least)
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = np.cumsum(sizes)
    bounds = np.searchsorted(found[:, 0], np.append(0, ends))
    rows = []
    for i, (each, end) in enumerate(zip(words, ends)):
        own = found[bounds[i]:bounds[i + 1]] - [end - len(each), 0, 0]
        best = _most_repeated(own).tolist() if len(own) else [None] * 3
        if len(own):
            each = flat[end - len(each):end][kept[end - len(each):end]]
        rows.append((sizes[i], len(own), *best, *own.T.tolist(), " ".join(each)))
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])
    return frame.astype(dict.fromkeys(["start", "length", "period"], "Int64"))


def measure(text: Column, repeats: int = MIN_REPEATS, words: int = MIN_RUN_WORDS) -> Column:
    """A struct of the runs of each text; a null text counts as empty.

    n_words and n_runs; start, length and period of the most repeated run (null
    without runs); starts, lengths and periods of all; and ``collapsed``, the
    words of the text joined by one space, where each run says its period once.
    """

    @F.pandas_udf(COLUMNS)
    def measured(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        parts = [_measure(texts.iloc[block].tolist(), repeats, words) for block in _blocks(texts)]
        return pd.concat(parts, ignore_index=True)

    return measured.asNondeterministic()(text)  # so that it runs once for all fields


def _blocks(texts: pd.Series) -> Iterator[slice]:
    start, held = 0, 0
    for place, size in enumerate(texts.str.len()):
        if held + size > BLOCK_CHARS and place > start:
            yield slice(start, place)
            start, held = place, 0
        held += size
    yield slice(start, len(texts))


def periodic_runs(docs: DataFrame, text_col: str = "text", repeats: int = MIN_REPEATS,
                  words: int = MIN_RUN_WORDS) -> DataFrame:
    """The input columns, and the runs of each text.

    A run is a stretch of words that are equal at some distance, its period, and
    that no neighbouring word continues; it has ``repeats`` periods and ``words``
    words at least.  ``runs`` lists start (a word number from 0), length and period
    of each, by start, then period; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length by period) are those of the most
    repeated one.  ``collapsed`` is the text with one period left of each run.
    Null and empty texts have no runs.  Input columns with these names give way.
    """
    rows = pack(docs, found=measure(docs[text_col], repeats, words)).select("row", "found.*")
    zipped = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"),
                          F.col("periods").alias("period"))
    full = rows.withColumns({"runs": zipped, "exponent_milli": F.expr("1000 * length div period")})
    return unpack(full, "n_words", "n_runs", "start", "length", "period", "exponent_milli",
                  "runs", "collapsed")
