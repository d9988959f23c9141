"""Quality rules on repetition inside a document, from a suffix array.

The suffixes of a document's words are sorted by prefix doubling.  The longest
common prefixes of neighbours in this order are its repeated passages: an
interval of suffixes that share ``n`` words is a passage of ``n`` words with
as many occurrences.  The union of the spans of all maximal repeats gives the
repeated share of the text; a document is rejected when this share or its
longest repeat is over the limit.

Python tasks work on blocks of documents at once, with one NumPy sort for all
of their words, so that short documents cost no call of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.rows import WORD_PATTERN, pack, unpack

WORD = re.compile(WORD_PATTERN)
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# A block's arrays take some 200 bytes a word; a longer document is a block itself.
BLOCK_CHARS = 4_000_000

# Shortest repeat that counts, in words.
MIN_REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Verdict of the suffix array: share of the characters of all words that lie in
# repeats, and length of the longest repeat in words.
MAX_COVERED_FRACTION = 0.2
MAX_LONGEST_REPEAT = 100

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, longest_repeat long, covered_fraction double")


def repeat_lengths(codes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on occur elsewhere in its document.

    ``codes`` numbers the words, ``document`` tells which text each belongs to,
    in ascending order.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(document, document, side="right")
    places = np.arange(n)
    # In levels[k] two places have the same rank iff they share 2**k words.  Of the
    # places that do, at most one has no word after them, so 0 can stand for that.
    levels = [_ranks(document.astype(np.int64) * (int(codes.max()) + 1) + codes)]
    while (rank := levels[-1]).max() < n - 1:
        after = places + (1 << (len(levels) - 1))
        follow = np.where(after < ends, rank[np.minimum(after, n - 1)] + 1, 0)
        levels.append(_ranks(rank * (n + 1) + follow))
    suffixes = np.argsort(levels[-1])
    common = _common_prefixes(suffixes[:-1], suffixes[1:], levels, ends)
    longest = np.zeros(n, np.int64)
    longest[suffixes[:-1]] = common
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    return longest


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _common_prefixes(left: np.ndarray, right: np.ndarray, levels: list[np.ndarray],
                     ends: np.ndarray) -> np.ndarray:
    """How many words each pair of suffixes shares, by halving steps."""
    length = np.zeros(len(left), np.int64)
    for k in reversed(range(len(levels))):
        a, b = left + length, right + length
        inside = (a < ends[left]) & (b < ends[right])
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        length += np.where(inside & (levels[k][a] == levels[k][b]), 1 << k, 0)
    return length


def covered(longest: np.ndarray, shortest: int = MIN_REPEAT_WORDS) -> np.ndarray:
    """Which words lie in a repeat of at least ``shortest`` words."""
    n = len(longest)
    starts = np.flatnonzero(longest >= shortest)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return np.cumsum(change[:-1]) > 0


def _measure(texts: list[str]) -> pd.DataFrame:
    """The measures of each text of a block."""
    words = [WORD.findall(text) for text in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    flat = np.array([word for each in words for word in each], object)
    document = np.repeat(np.arange(len(texts)), n_words)
    longest = repeat_lengths(pd.factorize(flat)[0].astype(np.int64), document)
    repeated = covered(longest)
    sizes = np.fromiter(map(len, flat), np.int64, len(flat))

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(document, values, len(texts)).astype(np.int64)

    chars = total(sizes)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, document, longest)
    lines = [[line for line in text.split("\n") if line.strip(SPACES)] for text in texts]
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(each) - len(set(each)) for each in lines],
        "n_repeat_words": total(repeated),
        "longest_repeat": longest_repeat,
        "covered_fraction": total(sizes * repeated) / np.maximum(chars, 1),
    })


def _blocks(sizes: pd.Series) -> Iterator[slice]:
    """Slices of consecutive texts with up to BLOCK_CHARS characters, or one text."""
    start, held = 0, 0
    for place, size in enumerate(sizes):
        if held + size > BLOCK_CHARS and place > start:
            yield slice(start, place)
            start, held = place, 0
        held += size
    yield slice(start, len(sizes))


def measure(text: Column) -> Column:
    """A struct of the repetition measures of each text.

    n_words and word_chars (their characters), n_symbols, n_dup_lines (lines
    with a word that equal an earlier one), n_repeat_words (words in repeats of
    five words or more), longest_repeat (words) and covered_fraction (share of
    word_chars in repeats).  A null text counts as empty: all are 0.
    """

    @F.pandas_udf(COLUMNS)
    def measured(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        parts = [_measure(texts.iloc[block].tolist()) for block in _blocks(texts.str.len())]
        return pd.concat(parts, ignore_index=True)

    return measured.asNondeterministic()(text)  # so that it runs once for all fields


def quality_verdicts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input columns, the measures of each text, and the verdicts on it.

    ``base_failed``: under ten words, or over a fifth of the words in repeats.
    ``kept``: neither that, nor too large a share or too long a repeat by the
    suffix array.
    """
    names = [part.split()[0] for part in COLUMNS.split(", ")]
    rows = pack(docs, measures=measure(docs[text_col])).select("row", "measures.*")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    repetitive = ((F.col("covered_fraction") > MAX_COVERED_FRACTION)
                  | (F.col("longest_repeat") > MAX_LONGEST_REPEAT))
    return unpack(rows.withColumn("base_failed", failed)
                  .withColumn("kept", ~failed & ~repetitive), *names, "base_failed", "kept")
