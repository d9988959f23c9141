"""Page training file and newsgroup corpus jobs, including the two
classifiers.  Fitted models are saved under the session's checkpoint root
(or a given folder) and the scored held-out rows are returned."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators import newsgroups as ng
from tillpoint.operators import pages as pg
from tillpoint.operators.similar_texts import most_similar
from tillpoint.session import scratch_path
from tillpoint.sources.tables import newsgroup_posts, page_train_lines


def page_train_ingest(spark, data_dir):
    """The typed page training table: one row per valid line."""
    return pg.page_rows(page_train_lines(spark, data_dir))


def page_quarantine(spark, data_dir):
    """Page training lines left out, with the reason."""
    return pg.page_quarantine(page_train_lines(spark, data_dir))


def page_category_label_rates(spark, data_dir):
    """Share of evergreen pages per category, over labelled rows."""
    return pg.category_label_rates(page_train_ingest(spark, data_dir))


def _save(spark, model, model_dir: str | None, name: str) -> None:
    """Save a fitted model as a new version in its folder; earlier ones stay."""
    root = model_dir or scratch_path(spark, name)
    model.write().save(f"{root}/version={time.time_ns()}")


def page_classifier(spark, data_dir, model_dir: str | None = None) -> DataFrame:
    """Fit on labelled rows with urlid mod 5 != 0, score those with
    urlid mod 5 = 0: line_no, urlid, label, probability, prediction."""
    from pyspark.ml.functions import vector_to_array

    labelled = page_train_ingest(spark, data_dir).where(F.col("label").isNotNull())
    columns = ["line_no", "urlid", "label", "label_d", "text", *pg.NUMERIC_FEATURES]
    # Every stage of the pipeline is fitted on these rows, so they are parsed once.
    rows = pg.prepare_for_model(labelled).select(*columns).persist()
    held_out = F.pmod(F.col("urlid"), F.lit(5)) == 0
    model = pg.page_classifier_pipeline().fit(rows.where(~held_out))
    _save(spark, model, model_dir, "page-classifier")
    scored = model.transform(rows.where(held_out))
    p1 = vector_to_array("probability")[1]
    return scored.select("line_no", "urlid", "label", p1.alias("probability"),
                         F.when(p1 > 0.5, 1).otherwise(0).alias("prediction"))


def newsgroup_ingest(spark, data_dir):
    """One row per post: split, group, id, main headers and body."""
    return ng.parse_posts(newsgroup_posts(spark, data_dir))


def newsgroup_split_counts(spark, data_dir):
    """Posts and mean body length per split and newsgroup."""
    return ng.split_counts(newsgroup_ingest(spark, data_dir))


def newsgroup_crossposts(spark, data_dir):
    """Posts filed under several newsgroups, and whether their texts agree."""
    return ng.crossposts(newsgroup_posts(spark, data_dir))


def newsgroup_term_counts(spark, data_dir, k: int = 20):
    """The k most frequent body terms per newsgroup."""
    return ng.term_counts(newsgroup_ingest(spark, data_dir), k)


def newsgroup_similar_posts(spark, data_dir, k: int = 5):
    """For each test post, the k training posts most like it in wording."""
    posts = newsgroup_ingest(spark, data_dir).where("split in ('train', 'test')").select(
        F.concat_ws("/", "newsgroup", "doc_id").alias("id"), (F.col("split") == "train").alias("indexed"),
        ng.tokens(F.col("body")).alias("terms"))

    def part(column: str, i: int):
        return F.split_part(F.col(column), F.lit("/"), F.lit(i))

    return most_similar(posts, k).select(
        part("id", 1).alias("newsgroup"), part("id", 2).alias("doc_id"), "rank",
        part("other", 1).alias("similar_newsgroup"), part("other", 2).alias("similar_doc_id"), "similarity")


def newsgroup_classifier(spark, data_dir, model_dir: str | None = None) -> DataFrame:
    """Fit on the train split (subject + body), label the test split:
    newsgroup, doc_id, predicted."""
    parsed = ng.with_text(newsgroup_ingest(spark, data_dir))
    parsed = parsed.select("split", "newsgroup", "doc_id", "text").persist()
    model = ng.classifier_pipeline().fit(parsed.where(F.col("split") == "train"))
    _save(spark, model, model_dir, "newsgroup-classifier")
    labels = model.stages[0].labels
    names = F.array(*[F.lit(x) for x in labels])
    scored = model.transform(parsed.where(F.col("split") == "test"))
    return scored.select("newsgroup", "doc_id",
                         F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"))
