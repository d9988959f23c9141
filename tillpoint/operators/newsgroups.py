"""The newsgroup corpus: one post per file, ``split/newsgroup/doc_id``.

A post is a header block, a blank line (two consecutive LFs), then the body.
Header lines starting with a space or tab continue the previous header (the
trimmed continuation is appended after one space).  A header's name is the
text before its first ':' (compared without case), its value the trimmed
rest; the first occurrence of a repeated name counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.text import strip_padding

# continuation line -> " " + its trimmed text (the lookahead keeps the next
# line's newline so consecutive continuations all unfold)
_CONTINUATION = r"\n[ \t][ \t\r]*([^\n]*?)[ \t\r]*(?=\n|\z)"


def _header(lines, name: str):
    match = F.filter(lines, lambda h: h["name"] == name)
    return F.get(match, 0)["value"]


def parse_posts(posts: DataFrame) -> DataFrame:
    parts = F.split("path", "/", -1)
    cut = F.instr("raw", "\n\n")
    header = F.when(cut > 0, F.substring("raw", F.lit(1), cut - 1)).otherwise(F.col("raw"))
    body = F.when(cut > 0, F.expr("substr(raw, instr(raw, '\n\n') + 2)")).otherwise(F.lit(""))
    unfolded = F.regexp_replace(header, _CONTINUATION, " $1")
    lines = F.filter(
        F.transform(F.split(unfolded, "\n", -1),
                    lambda ln: F.struct(F.lower(F.substring_index(ln, ":", 1)).alias("name"),
                                        strip_padding(F.substring(ln, F.instr(ln, ":") + 1,
                                                                  F.length(ln))).alias("value"),
                                        (F.instr(ln, ":") > 0).alias("has_colon"))),
        lambda h: h["has_colon"])
    lines_value = _header(F.col("_h"), "lines")
    return (posts.withColumn("_h", lines)
            .select(F.get(parts, 0).alias("split"), F.get(parts, 1).alias("newsgroup"),
                    F.get(parts, 2).alias("doc_id"),
                    _header(F.col("_h"), "from").alias("from_addr"),
                    _header(F.col("_h"), "subject").alias("subject"),
                    _header(F.col("_h"), "organization").alias("organization"),
                    F.when(lines_value.rlike(r"^[0-9]+\z"), lines_value.try_cast("int")).alias("lines"),
                    body.alias("body")))


def split_counts(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy("split", "newsgroup")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg(F.length("body")).alias("avg_body_chars")))


def crossposts(posts: DataFrame) -> DataFrame:
    """Posts (split, doc_id) filed under several newsgroups.  Texts are
    compared by SHA-256 digest so only 32 bytes per post are shuffled."""
    parts = F.split("path", "/", -1)
    return (posts.select(F.get(parts, 0).alias("split"), F.get(parts, 1).alias("newsgroup"),
                         F.get(parts, 2).alias("doc_id"), F.sha2("raw", 256).alias("_digest"))
            .groupBy("split", "doc_id")
            .agg(F.array_sort(F.collect_set("newsgroup")).alias("newsgroups"),
                 F.count_distinct("_digest").alias("_texts"))
            .where(F.size("newsgroups") > 1)
            .select("split", "doc_id", "newsgroups", (F.col("_texts") == 1).alias("identical")))


def tokens(text_col) -> F.Column:
    """Maximal runs of ASCII letters, lower-cased."""
    return F.transform(F.regexp_extract_all(text_col, F.lit("[A-Za-z]+"), 0), lambda t: F.lower(t))


def term_counts(parsed: DataFrame, k: int = 20) -> DataFrame:
    from pyspark.sql import Window

    counts = (parsed.select("newsgroup", F.explode(tokens(F.col("body"))).alias("term"))
              .groupBy("newsgroup", "term").agg(F.count(F.lit(1)).alias("occurrences")))
    order = Window.partitionBy("newsgroup").orderBy(F.col("occurrences").desc(), F.col("term"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("newsgroup", F.col("rank").cast("int"), "term", "occurrences"))


def classifier_pipeline(num_features: int = 1 << 18):
    """Subject and body tokens -> TF-IDF -> multinomial naive Bayes."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer

    return Pipeline(stages=[
        StringIndexer(inputCol="newsgroup", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[A-Za-z]+", gaps=False),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial"),
    ])


def with_text(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("text", F.concat_ws(" ", F.coalesce("subject", F.lit("")), "body"))
