"""The headerless page training file: 15 tab-separated, double-quoted fields.

A valid line splits at every tab into exactly 15 fields, each starting and
ending with a double quote.  The outer quotes are removed and each doubled
quote becomes one (left to right); other quotes and backslashes stay.  A
field equal to '?' is NULL.  Typed fields must read as their type
(integers in decimal, doubles as decimal or exponent literals), else the
line is malformed.  The boilerplate keeps its JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.text import DECIMAL_LITERAL, INTEGER_LITERAL, field, split_fields

PAGE_COLUMNS = [
    ("url", "string"), ("urlid", "bigint"), ("boilerplate", "string"), ("category", "string"),
    ("category_score", "double"), ("avg_link_size", "double"), ("link_ratio", "double"),
    ("compression_ratio", "double"), ("html_ratio", "double"), ("image_ratio", "double"),
    ("is_news", "int"), ("num_links", "int"), ("url_words", "int"),
    ("spelling_error_ratio", "double"), ("label", "int"),
]


def _typed(text, type_name: str):
    """(value, ok): the field read as ``type_name``; ok is false when a
    non-NULL text does not read as that type."""
    if type_name == "string":
        return text, F.lit(True)
    pattern = DECIMAL_LITERAL if type_name == "double" else INTEGER_LITERAL
    value = F.when(text.rlike(pattern), text.try_cast(type_name))
    if type_name == "double":
        value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return value, text.isNull() | value.isNotNull()


def classify_page_lines(lines: DataFrame) -> DataFrame:
    fields = split_fields("line", "\t")
    quoted = F.forall(F.col("_f"), lambda x: (F.length(x) >= 2) & x.startswith('"') & x.endswith('"'))
    out = lines.withColumn("_f", fields)
    checks = []
    for i, (name, type_name) in enumerate(PAGE_COLUMNS):
        raw = field(F.col("_f"), i)
        text = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
        text = F.when(text != "?", text)
        value, ok = _typed(text, type_name)
        out = out.withColumn(name, value)
        checks.append(ok)
    shape_ok = (F.size("_f") == len(PAGE_COLUMNS)) & quoted
    types_ok = checks[0]
    for c in checks[1:]:
        types_ok = types_ok & c
    return (out.withColumn("reason", F.when(F.size("_f") != len(PAGE_COLUMNS), F.lit("wrong_field_count"))
                           .when(~shape_ok, F.lit("unquoted_field"))
                           .when(~types_ok, F.lit("bad_value")))
            .drop("_f"))


def page_rows(lines: DataFrame) -> DataFrame:
    return (classify_page_lines(lines).where(F.col("reason").isNull())
            .select("line_no", *[c for c, _ in PAGE_COLUMNS]))


def page_quarantine(lines: DataFrame) -> DataFrame:
    return (classify_page_lines(lines).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def category_label_rates(pages: DataFrame) -> DataFrame:
    return (pages.where(F.col("label").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count(F.when(F.col("label") == 1, 1)).alias("evergreen"))
            .withColumn("rate", F.col("evergreen") / F.col("pages")))


NUMERIC_FEATURES = ["category_score", "avg_link_size", "link_ratio", "compression_ratio",
                    "html_ratio", "image_ratio", "is_news", "num_links", "url_words",
                    "spelling_error_ratio"]


def page_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``: title and body from the boilerplate JSON plus the url."""
    title = F.get_json_object("boilerplate", "$.title")
    body = F.get_json_object("boilerplate", "$.body")
    return pages.withColumn("text", F.concat_ws(" ", "url", title, body, F.coalesce("category", F.lit(""))))


def page_classifier_pipeline(num_features: int = 1 << 16, max_iter: int = 25):
    """Tokens of url, title and body -> TF-IDF, plus median-imputed numeric
    columns -> logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import (IDF, HashingTF, Imputer, RegexTokenizer, VectorAssembler)

    imputed = [f"{c}_filled" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[A-Za-z]+", gaps=False),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=["tfidf", *imputed], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label_d", regParam=0.01,
                           elasticNetParam=0.0, maxIter=max_iter),
    ])


def prepare_for_model(pages: DataFrame) -> DataFrame:
    out = page_text(pages).withColumn("label_d", F.col("label").cast("double"))
    for c in NUMERIC_FEATURES:
        out = out.withColumn(c, F.col(c).cast("double"))
    return out
