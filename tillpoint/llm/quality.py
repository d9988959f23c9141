"""Quality scores from boosted trees over statistics of each document.

A document is reduced to some twenty numbers on its characters, words and
lines.  Trees are grown on histograms of these numbers over labelled
documents, and are kept as flat arrays, so that NumPy walks all rows of a
batch down a tree at once.  Only the text is looked at: no other column of a
document has a part in its score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillpoint.llm.boosting import Boosted, fit

# The trees are grown on the statistics of at most about so many documents.
MAX_TRAINING_DOCS = 50_000
GOOD = 0.7

# Classes of UTF-8 bytes; the lead byte of a longer character counts as a letter.
LETTER, CAPITAL, DIGIT, SPACE, STOP, SYMBOL, REST = range(7)
_CLASS = np.full(256, REST)
_CLASS[0xC2:] = LETTER
_CLASS[ord("a"):ord("z") + 1] = LETTER
_CLASS[ord("A"):ord("Z") + 1] = CAPITAL
_CLASS[ord("0"):ord("9") + 1] = DIGIT
_CLASS[[*b" \t\n\v\f\r"]] = SPACE
_CLASS[[*b".,;:?'\"-()"]] = STOP
_CLASS[[*b"!#$%&*+/<=>@[\\]^_`{|}~"]] = SYMBOL

STATISTICS = (
    "n_words", "word_length", "long_words", "short_words", "distinct_words", "top_word",
    "distinct_pairs", "n_lines", "line_words", "repeated_lines", "unended_lines",
    "capitals", "digits", "spaces", "stops", "symbols", "byte_entropy", "top_byte",
)


def statistics(text: str) -> tuple[float, ...]:
    """The numbers named in STATISTICS; an empty text has only zeros.

    Sizes are logarithms, all others are shares or means, so that they mean
    the same for texts of every length.
    """
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n = len(words)
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    by_byte = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    share = by_byte[by_byte > 0] / by_byte.sum()
    kinds = np.bincount(_CLASS, by_byte, REST + 1)
    letters, chars = max(1.0, kinds[LETTER] + kinds[CAPITAL]), kinds[:REST].sum() or 1.0
    return (
        np.log1p(n), lengths.mean(), (lengths > 20).mean(), (lengths < 4).mean(),
        len(counts) / n, max(counts.values()) / n,
        len(set(zip(words, words[1:]))) / n,
        np.log1p(len(lines)), np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines),
        sum(line[-1] not in ".!?\"'" for line in lines) / len(lines),
        kinds[CAPITAL] / letters, kinds[DIGIT] / chars, kinds[SPACE] / chars,
        kinds[STOP] / chars, kinds[SYMBOL] / chars,
        float(-(share * np.log2(share)).sum()), share.max())


def _statistics(texts: pd.Series) -> np.ndarray:
    rows = [statistics(text) for text in texts.fillna("")]
    return np.array(rows, float).reshape(len(rows), len(STATISTICS))


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    """The numbers named in STATISTICS for each text; a null counts as empty."""
    return pd.Series(list(_statistics(texts)))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_docs: int = MAX_TRAINING_DOCS) -> Boosted:
    """Grow the trees on labelled documents (label 1: good).

    Of more than ``max_docs`` labels a share chosen by a hash of the id is used,
    and only its statistics reach the driver.  Labels that are null or have no
    document are left out; a document with several labels is good only if all
    say so.  Without any label every text gets one half.
    """
    known = (labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("good"))
             .where("id is not null and good in (0, 1)")
             .groupBy("id").agg(F.min("good").alias("good")))
    share = min(1.0, max_docs / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample holds about max_docs ids and labels, so a broadcast holds them.
    rows = (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .join(F.broadcast(sample), "id")
            .select("good", text_statistics("text").alias("numbers")).toPandas())
    if rows.empty:
        none = np.zeros((0, 0))
        return Boosted(none, none, none, 0.0)
    numbers, good = np.stack(rows["numbers"]), rows["good"].to_numpy(float)
    # Rows arrive in any order; sorted, they give the same sums each time.
    order = np.lexsort((good, *numbers.T))
    return fit(numbers[order], good[order])


def score(text: Column, trees: Boosted) -> Column:
    """The probability, from 0 to 1, that each text is good; null counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.probability(_statistics(texts)))

    return scored(text)


def quality_scores(docs: DataFrame, trees: Boosted, text_col: str = "text") -> DataFrame:
    """The input columns, each text's ``score`` and whether it is ``good``.

    Columns of the input with these names give way to the new ones.
    """
    kept = [docs[c] for c in docs.columns if c.lower() not in ("score", "good")]
    scored = docs.select(*kept, score(docs[text_col], trees).alias("score"))
    return scored.withColumn("good", F.col("score") >= GOOD)
