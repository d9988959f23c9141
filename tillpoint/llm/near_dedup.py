"""Near-duplicate groups by consistent weighted sampling of TF-IDF shingles.

A document is the weighted set of its five-word shingles: how often each occurs
in it, times how rare it is in the corpus.  Improved consistent weighted
sampling draws the same shingle from two such sets with a probability equal to
their weighted Jaccard similarity.  Documents that agree in all samples of a
band share a bucket, and the similarity of their whole texts decides.

Inside a bucket every text is compared with one of them, the hub: the text that has
most others around it, so that a family of copies is mostly joined at once.  Texts
of one bucket that are still in different components are compared with each other
afterwards, where they have a rare shingle in common, as similar texts do; so the hubs
lose no link.  Only pairs whose samples agree often enough are compared at all.
Equal texts count as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.components import connected_components
from tillpoint.llm.rows import WORD_PATTERN, materialise, pack, unpack

WORD = re.compile(WORD_PATTERN)
SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts of similarity 0.8 share a bucket with probability 1 - (1 - 0.8**5)**16 = 0.998.
BANDS, BAND_SAMPLES = 16, 5
HUB_ROUNDS = 2
# Four bits of every sample, 16 samples in a long.  Texts of similarity 0.8 differ
# in 15 of 80 on average, and in more than 28 once in 5,000 pairs.
SKETCH_LONGS, MAX_UNEQUAL = BANDS * BAND_SAMPLES // 16, 28
# Shingles in a smaller share of the corpus weigh the same.
RARE = 0.01
# A class of copies with more than this share of all texts counts as one text.
LARGE_CLASS = 0.001
# Shares are counted by shingle hash.  What rare shingles add to a counter by
# chance is itself a share of the corpus, so this number fits every size.
COUNTER_BITS = 18
WHOLE = 1 << 20  # one text in a counter
BLOCK_WORDS = 60_000
# Sums of weights may differ by so much of them when added in another order.
ROUNDING = 1e-5
# Shingles of a text that go along with each of its early ones.
RAREST = 16

SETS = "node binary, classes array<int>, hashes array<int>, counts array<smallint>"

_RANDOM = np.random.default_rng(5)
_TABLE_BITS = 16
# Ioffe's r and c follow a Gamma(2, 1) distribution, beta a uniform one.
_R = _RANDOM.gamma(2.0, 1.0, 1 << _TABLE_BITS).astype(np.float32) + np.float32(1e-6)
_LOG_C = np.log(_RANDOM.gamma(2.0, 1.0, 1 << _TABLE_BITS)).astype(np.float32)
_BETA = _RANDOM.random(1 << _TABLE_BITS).astype(np.float32)
_FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * BAND_SAMPLES, np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, words compared in lower case.

    Returns for each shingle the text's place, its hash of 32 bits and how often it
    occurs there.  A text of one to four words is one shingle; one without words has none.
    """
    words = [WORD.findall(text.lower()) for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    codes, vocabulary = pd.factorize(np.array([w for each in words for w in each], object))
    hashes = pd.util.hash_array(np.asarray(vocabulary, object), categorize=False)[codes] \
        if len(codes) else np.zeros(0, np.uint64)
    rolled = np.zeros(len(hashes), np.uint64)
    starts = np.cumsum(sizes) - sizes
    document = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(document)) - starts[document]
    for i in range(SHINGLE_WORDS):
        follow = np.append(hashes[i:], np.zeros(min(i, len(hashes)), np.uint64))
        rolled = _mixed(rolled + np.where(place + i < sizes[document], follow, np.uint64(0)))
    whole = place <= (sizes - SHINGLE_WORDS)[document]
    short = (place == 0) & (sizes < SHINGLE_WORDS)[document]
    chosen = whole | short
    document, rolled = document[chosen], rolled[chosen] >> np.uint64(32)
    keys = _mixed(rolled + _mixed(document.astype(np.uint64)))
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    order = np.argsort(first)
    return document[first[order]], rolled[first[order]], counts[order]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32 - COUNTER_BITS)).astype(np.int64)


def _wide(hashes: np.ndarray) -> np.ndarray:
    """Stored shingle hashes, of 32 bits, as the numbers that are worked with."""
    return hashes.view(np.uint32).astype(np.uint64)


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingles of each text and its two classes: its least shingles in two orders.

    Texts with most of their shingles in common mostly share a class.
    """
    for frame in frames:
        place = 0
        for block in _blocks(frame["text"].tolist()):
            document, hashes, counts = shingles(block)
            bounds = np.searchsorted(document, np.arange(1, len(block)))
            parts = np.split(hashes.astype(np.uint32).view(np.int32), bounds)
            yield pd.DataFrame({
                "node": frame["node"].iloc[place:place + len(block)].to_numpy(),
                "classes": [part[[part.argmin(), _mixed(_wide(part)).argmin()]] if len(part) else part
                            for part in parts],
                "hashes": parts,
                "counts": np.split(np.minimum(counts, 2**15 - 1).astype(np.int16), bounds)})
            place += len(block)


def rarity(sets: DataFrame) -> np.ndarray:
    """The weight of the shingles of each counter: 1 up to the share RARE of all
    texts, and less with the logarithm of the share.

    The members of a large class of copies count as one text together, so copies
    do not lower the weight of what they share.
    """
    total = max(1, sets.count())
    # Every text has two classes, so at most 2 / LARGE_CLASS of them are large.
    large = (sets.select(F.explode("classes").alias("of")).groupBy("of").count()
             .where((F.col("count") > 1) & (F.col("count") > LARGE_CLASS * total)).toPandas())
    members = dict(zip(large["of"], large["count"]))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, seen = np.zeros(1 << COUNTER_BITS, np.int64), 0
        for frame in frames:
            for classes, hashes in zip(frame["classes"], frame["hashes"]):
                part = WHOLE // max((members.get(each, 1) for each in classes), default=1)
                # A text's shingles seldom share a counter; where they do, it counts once.
                totals[_counter(_wide(hashes))] += part
                seen += part
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"counter": np.append(used, -1), "texts": np.append(totals[used], seen)})

    counts = (sets.select("classes", "hashes").mapInPandas(counted, "counter int, texts long")
              .groupBy("counter").agg(F.sum("texts").alias("texts")).toPandas())
    seen = max(WHOLE, int(counts.loc[counts["counter"] == -1, "texts"].sum()))
    texts = np.zeros(1 << COUNTER_BITS)
    used = counts[counts["counter"] >= 0]
    texts[used["counter"]] = used["texts"]
    others = np.maximum(texts - np.median(texts) - WHOLE, 0.0) / seen
    return (np.log1p(1 / np.maximum(others, RARE)) / np.log1p(1 / RARE)).astype(np.float32)


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about BLOCK_WORDS words together, or a longer one."""
    block, held = [], 0
    for text in texts:
        if block and held + len(text) > 6 * BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


def samples(document: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """One row of samples for each of n texts; rows of texts without shingles are 0."""
    drawn = np.zeros((n, len(_FACTORS)), np.uint64)
    if not len(hashes):
        return drawn
    starts = np.flatnonzero(np.diff(document, prepend=-1))
    sizes = np.diff(starts, append=len(document))
    log_weight = np.log(weights).astype(np.float32)
    for k, factor in enumerate(_FACTORS):
        entry = ((hashes * factor) >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
        r, beta = _R[entry], _BETA[entry]
        t = np.floor(log_weight / r + beta)
        level = _LOG_C[entry] - r * (t + np.float32(1) - beta)
        least = np.flatnonzero(level == np.repeat(np.minimum.reduceat(level, starts), sizes))
        # Of equal levels in a text the first counts.
        won = least[np.flatnonzero(np.diff(document[least], prepend=-1))]
        drawn[document[won], k] = _mixed(hashes[won] + t[won].astype(np.int64).view(np.uint64) * _MIX)
    return drawn


def _sketch(drawn: np.ndarray) -> np.ndarray:
    """The four lowest bits of all samples, packed into SKETCH_LONGS numbers."""
    parts = (drawn & np.uint64(15)).reshape(len(drawn), SKETCH_LONGS, 16)
    return np.bitwise_or.reduce(parts << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=2)


def _signatures(idf: np.ndarray):
    def signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["hashes"].str.len().to_numpy(np.int64)
            ends = np.cumsum(sizes)
            start = 0
            while start < len(frame):
                # Consecutive texts of about BLOCK_WORDS shingles together, or a longer one.
                held = ends[start] - sizes[start]
                stop = max(start + 1, int(np.searchsorted(ends, held + BLOCK_WORDS, "right")))
                hashes = _wide(np.concatenate(frame["hashes"].iloc[start:stop].tolist()))
                counts = np.concatenate(frame["counts"].iloc[start:stop].tolist())
                drawn = samples(np.repeat(np.arange(stop - start), sizes[start:stop]), hashes,
                                counts * idf[_counter(hashes)], stop - start)
                bands = np.zeros((stop - start, BANDS), np.uint64)
                for i in range(BAND_SAMPLES):
                    bands = _mixed(bands + drawn[:, i::BAND_SAMPLES] + np.arange(BANDS, dtype=np.uint64))
                yield pd.DataFrame({"node": frame["node"].iloc[start:stop].to_numpy(),
                                    "bands": list(bands.view(np.int64)),
                                    "sketch": list(_sketch(drawn).view(np.int64))})
                start = stop
    return signed


def similarity(x: np.ndarray, u: np.ndarray, y: np.ndarray, v: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets, each given by shingles and their weights."""
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = float(np.minimum(u[i], v[j]).sum())
    total = float(u.sum() + v.sum()) - shared
    return shared / total if total else 1.0


def _verified(spark: SparkSession, pairs: DataFrame, sets: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar enough."""
    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            similar = []
            for x, n, y, m in zip(frame["hashes"], frame["counts"], frame["others"], frame["other_counts"]):
                x, y = _wide(x), _wide(y)
                similar.append(similarity(x, n * idf[_counter(x)], y, m * idf[_counter(y)]) >= SIMILARITY)
            yield frame.loc[np.array(similar, bool), ["a", "b"]]

    left = sets.select(F.col("node").alias("a"), "hashes", "counts")
    right = sets.select(F.col("node").alias("b"), F.col("hashes").alias("others"),
                        F.col("counts").alias("other_counts"))
    return materialise(spark, pairs.join(left, "a").join(right, "b").mapInPandas(
        compared, "a binary, b binary"), "similar-pairs")


def _alike(a: Column, b: Column) -> Column:
    """Whether two sketches agree in as many samples as similar texts do."""
    def unequal(n: int) -> Column:
        bits = F.get(a, F.lit(n)).bitwiseXOR(F.get(b, F.lit(n)))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    return reduce(add, map(unequal, range(SKETCH_LONGS))) <= MAX_UNEQUAL


def _node(text: Column) -> Column:
    """A digest that texts equal up to case and outer white space share."""
    return F.unhex(F.md5(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r")))))


def _components(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The component (root) of each node that is similar to another, from rows (node, text)."""
    texts = rows.groupBy("node").agg(F.first("text").alias("text"))
    sets = materialise(spark, texts.mapInPandas(_sets, SETS), "shingles")
    idf = rarity(sets)
    signed = materialise(spark, sets.select("node", "hashes", "counts").mapInPandas(
        _signatures(idf), "node binary, bands array<long>, sketch array<long>"), "signatures")
    members = signed.select("node", "sketch", F.explode(F.array_distinct("bands")).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    reach = F.sum("size").over(Window.partitionBy("node")).alias("reach")
    members = materialise(spark, members.join(shared, "bucket").select("node", "sketch", "bucket", reach),
                          "members")
    sets = materialise(spark, sets.drop("classes").join(members.select("node").distinct(), "node", "left_semi"),
                       "candidates")

    links = spark.createDataFrame([], "a binary, b binary")
    placed = members.withColumn("root", F.col("node"))
    for turn in range(HUB_ROUNDS):
        # In the first round the text with most others around it, then any other one.
        order = F.struct(F.lit(0) if turn else -F.col("reach"), F.xxhash64("node", F.lit(turn)))
        hub = F.min_by(F.struct("node", "root", "sketch"), order)
        hubs = (placed.groupBy("bucket").agg(hub.alias("hub"), F.min("root").alias("low"),
                                             F.max("root").alias("high"))
                .where("low != high").select("bucket", "hub"))
        pairs = placed.join(hubs, "bucket").where(
            (F.col("root") != F.col("hub.root")) & _alike(F.col("sketch"), F.col("hub.sketch")))
        found = _verified(spark, pairs.select(F.least("node", "hub.node").alias("a"),
                                              F.greatest("node", "hub.node").alias("b")).distinct(),
                          sets, idf)
        if found.isEmpty():
            break
        links = links.union(found)
        placed = _placed(spark, members, connected_components(spark, links))

    mixed = (placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low != high").select("bucket"))
    apart = placed.join(mixed, "bucket", "left_semi").dropDuplicates(["node"]).select("node", "root", "sketch")
    rest = _unlinked_pairs(materialise(spark, apart.join(sets, "node"), "apart"), idf)
    return connected_components(spark, links.union(_verified(spark, rest, sets, idf)))


def _unlinked_pairs(apart: DataFrame, idf: np.ndarray) -> DataFrame:
    """Pairs (a, b) of texts in different components that may be similar enough.

    ``apart`` has the columns node, root, sketch, hashes and counts.  All shingles have
    one order, rare ones first.  What two texts share weighs at most as much as either
    from their first common shingle on, and similar texts share 4/9 of their weights
    together.  So they have a common shingle early in both, before either has lost too
    much to shingles of its own.  Edited copies of one text, which share its frequent
    shingles but are not similar, meet in none.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(1 << COUNTER_BITS, np.int64)
        for frame in frames:
            for hashes in frame["hashes"]:
                totals[_counter(_wide(hashes))] += 1
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"counter": used, "texts": totals[used]})

    counts = (apart.select("hashes").mapInPandas(counted, "counter int, texts long")
              .groupBy("counter").agg(F.sum("texts").alias("texts")).toPandas())
    # Any order gives the same pairs in the end; this one makes few that are not similar.
    frequency = np.zeros(1 << COUNTER_BITS, np.int64)
    frequency[counts["counter"]] = counts["texts"]

    def leading(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, left = [], []
            for stored, n in zip(frame["hashes"], frame["counts"]):
                hashes = _wide(stored)
                order = np.lexsort((hashes, frequency[_counter(hashes)]))
                rest = np.cumsum((n * idf[_counter(hashes)])[order][::-1], dtype=float)[::-1]
                early = rest >= (SIMILARITY - ROUNDING) * rest[:1]
                found.append(stored[order][early])
                left.append(rest[early])
            yield frame[["node", "root", "sketch"]].assign(shingles=found, left=left)

    texts = apart.mapInPandas(leading, "node binary, root binary, sketch array<long>, shingles array<int>, "
                                       "left array<double>")
    rows = texts.select("node", "root", "sketch", F.slice("shingles", 1, RAREST).alias("rarest"),
                        F.get("left", F.lit(0)).alias("whole"),
                        F.explode(F.arrays_zip(F.col("shingles").alias("shingle"), "left")).alias("at"))
    rows = rows.select("*", "at.shingle", "at.left").drop("at")
    first = F.get(F.array_intersect("x.rarest", "y.rarest"), F.lit(0))
    least_shared = SIMILARITY / (1 + SIMILARITY) - ROUNDING
    # The first common shingle is enough to make a pair, so most pairs come once.
    return (rows.alias("x").join(rows.alias("y"), "shingle")
            .where((F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root"))
                   & (F.least("x.left", "y.left") >= least_shared * (F.col("x.whole") + F.col("y.whole")))
                   & _alike(F.col("x.sketch"), F.col("y.sketch"))
                   & (F.coalesce(first, "shingle") == F.col("shingle")))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def _placed(spark: SparkSession, members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of the buckets with the component that they are in so far."""
    return materialise(spark, members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "placed")


def _grouped(spark: SparkSession, packed: DataFrame) -> DataFrame:
    """Adds group_id to packed rows (row, id, node, text)."""
    roots = _components(spark, packed.select("node", "text"))
    nodes = packed.groupBy("node").agg(F.min("id").alias("id")).join(roots, "node", "left")
    nodes = materialise(spark, nodes.select("node", "id", F.coalesce("root", "node").alias("root")),
                        "nodes")
    least = nodes.groupBy("root").agg(F.min("id").alias("group_id"))
    named = materialise(spark, nodes.join(least, "root").select("node", "root", "group_id"), "named")
    return packed.drop("text").join(named, "node")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """For every row its near-duplicate group.

    Returns ``id_col``, group_id (the least id in the group, its class) and
    kept, which marks the rows with that id.  A null text counts as empty; texts
    without words form one group.  Null ids count only where a group has no other.
    """
    packed = docs.select(docs[id_col].alias("id"), _node(docs[text_col]).alias("node"),
                         F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return _grouped(spark, packed).select(
        F.col("id").alias(id_col), "group_id", F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The input rows, all columns unchanged, with one row of each group.

    It is the row with the least id; of several with this id, any one.
    """
    packed = pack(docs, id=docs[id_col], node=_node(docs[text_col]),
                  text=F.coalesce(docs[text_col], F.lit("")))
    least = _grouped(spark, packed).where(F.col("id").eqNullSafe(F.col("group_id")))
    same_id = Window.partitionBy("root", "id").orderBy("node")
    return unpack(least.withColumn("place", F.row_number().over(same_id)).where("place = 1"))
