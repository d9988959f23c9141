"""Mix a corpus to target source weights by repeating and sampling documents.

Targets come from capped water-filling: every source gets words in proportion
to its weight, a source stops at ``max_epochs`` times its own size, and what
it cannot take is shared again by weight among the others.

A source whose target is ``e`` times its size has every document repeated
``floor(e)`` times, and a seeded selection of its documents, holding the
remaining fraction of its words, once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.rows import materialise, pack, unpack, word_count

MAX_EPOCHS = 3
SEED = 20260201
# The seeded order of a source's documents is cut into 2**SLICE_BITS slices, so
# that no task has to sum up a whole source.
SLICE_BITS = 12


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Adds a weight to each source: the cycle's, in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, place % len(cycle)))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds the target to sources (source, source_size, weight).

    Sources are ordered by how soon their cap stops them.  Those before the
    first one that an equal share by weight leaves under its cap are clamped;
    the others share what the clamped ones leave, so the targets add up to the
    size of the whole corpus.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_level = Window.orderBy("level", "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    levels = (sources.withColumn("cap", cap).withColumn("level", cap / F.col("weight"))
              .withColumn("share", share).withColumn("place", F.row_number().over(by_level)))
    water = F.min_by("share", F.when(F.col("level") >= F.col("share"), F.col("place"))).over(everything)
    return (levels.withColumn("water", water)
            .withColumn("target", F.least("cap", F.coalesce(F.col("weight") * F.col("water"),
                                                            F.col("cap"))))
            .select("source", "source_size", "target"))


def _draw(row_id: Column, text: Column, seed: int) -> Column:
    """The seeded place of a document in its source, from 0 to 2**62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id, text), 2)


def mixing_plan(spark: SparkSession, sized: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source its size, target and repetitions, from rows (source, size, draw).

    ``whole`` is the number of copies that every document gets.  Documents
    whose draw is at most ``cut`` get one more: in the order of the draws, the
    running size comes nearest there to the fraction that is still wanted.
    """
    slice_of = F.shiftright("draw", 62 - SLICE_BITS)
    slices = materialise(spark, sized.groupBy("source", slice_of.alias("slice"))
                         .agg(F.sum("size").alias("slice_size")), "mix-slices")
    totals = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goals = materialise(spark, water_fill(cyclic_weights(totals), max_epochs)
                        .withColumn("whole", F.floor(epochs).cast("int"))
                        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")),
                        "mix-goals")

    # The slice in which the running size of a source passes the extra words.
    running = Window.partitionBy("source").orderBy("slice")
    reached = slices.withColumn("start", F.sum("slice_size").over(running) - F.col("slice_size"))
    passed = materialise(
        spark, reached.alias("s")
        .join(goals.alias("g"), F.col("s.source").eqNullSafe(F.col("g.source")))
        .where("start <= extra and extra < start + slice_size")
        .select("g.source", "slice", (F.col("extra") - F.col("start")).alias("rest")), "mix-passed")

    inside = Window.partitionBy("source").orderBy("draw")
    drawn = (sized.withColumn("slice", slice_of).alias("d")
             .join(passed.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                   & (F.col("d.slice") == F.col("p.slice")))
             .select("p.source", "p.slice", "draw", "rest", "size")
             .withColumn("reached", F.sum("size").over(inside)))
    # A document is selected when more than half of it lies before the goal.
    cuts = drawn.groupBy("source", "slice").agg(
        F.max(F.when(F.col("reached") - F.col("size") / 2 < F.col("rest"), F.col("draw"))).alias("last"))
    before_slice = F.shiftleft("slice", 62 - SLICE_BITS) - 1
    return materialise(
        spark, goals.alias("g")
        .join(cuts.alias("c"), F.col("g.source").eqNullSafe(F.col("c.source")), "left")
        .select("g.source", "source_size", "target", "whole",
                F.coalesce("last", before_slice, F.lit(-1)).alias("cut")), "mix-plan")


def _with_copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds source_size, target and copies to rows with a source and a draw.

    The plan has a row for each source.  It was written, so Spark knows its
    size and broadcasts it only when it is small.
    """
    return (drawn.alias("d")
            .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("d.*", "source_size", "target",
                    (F.col("whole") + (F.col("draw") <= F.col("cut")).cast("int")).alias("copies")))


def source_mix(spark: SparkSession, docs: DataFrame, max_epochs: float = MAX_EPOCHS,
               seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, size (words), source_size, target, copies and taken
    (words of all copies).  A null text has no words; a null source is a source
    of its own, ordered last; repeated rows with one id and text are drawn
    together.  Sources without words have target 0.
    """
    sized = materialise(spark, docs.select(
        docs[id_col].alias("id"), docs[source_col].alias("source"),
        word_count(docs[text_col]).alias("size"),
        _draw(docs[id_col], docs[text_col], seed).alias("draw")), "mix-sizes")
    plan = mixing_plan(spark, sized, max_epochs)
    return _with_copies(sized, plan).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(spark: SparkSession, docs: DataFrame, max_epochs: float = MAX_EPOCHS,
                  seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The mixed corpus: the input rows, each as often as :func:`source_mix` says."""
    draw = _draw(docs[id_col], docs[text_col], seed)
    sized = materialise(spark, docs.select(docs[source_col].alias("source"),
                                           word_count(docs[text_col]).alias("size"),
                                           draw.alias("draw")), "mix-sizes")
    plan = mixing_plan(spark, sized, max_epochs)
    packed = _with_copies(pack(docs, source=docs[source_col], draw=draw), plan).where("copies > 0")
    return unpack(packed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))))
