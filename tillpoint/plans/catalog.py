"""Genre lookup and item catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import catalog as cat
from tillpoint.operators import lookups
from tillpoint.sources.tables import catalog_lines, genre_lines


def genre_lines_first(spark, data_dir):
    """The first line of the genre lookup file."""
    return lookups.first_line(genre_lines(spark, data_dir))


def genre_lines_take(spark, data_dir, n: int = 5):
    """The first n lines of the genre lookup file, in file order."""
    return lookups.take_lines(genre_lines(spark, data_dir), n)


def genre_lookup_pairs(spark, data_dir):
    """Id and name pairs of the well-formed genre lines."""
    return lookups.lookup_pairs(genre_lines(spark, data_dir))


def genre_lookup(spark, data_dir):
    """Genre id to name, a later line overriding an earlier one."""
    return lookups.build_lookup(genre_lookup_pairs(spark, data_dir))


def genre_lookup_as_map(spark, data_dir):
    """The lookup as one row holding a MAP<STRING,STRING>."""
    return lookups.lookup_map(genre_lookup(spark, data_dir))


def catalog_first_line(spark, data_dir):
    """The first line of the item catalog file."""
    return lookups.first_line(catalog_lines(spark, data_dir))


def catalog_ingest(spark, data_dir):
    """The typed catalog: one row per item from its latest valid listing."""
    return cat.catalog_items(catalog_lines(spark, data_dir))


def catalog_quarantine(spark, data_dir):
    """Catalog lines left out of the typed catalog, with the reason."""
    return cat.catalog_quarantine(catalog_lines(spark, data_dir))


def catalog_genres(spark, data_dir):
    """Each item with its genre names, in genre id order."""
    return cat.catalog_genres(catalog_ingest(spark, data_dir), genre_lookup(spark, data_dir))


def genre_item_counts(spark, data_dir):
    """Items per genre id, with the genre name."""
    return cat.genre_item_counts(catalog_ingest(spark, data_dir), genre_lookup(spark, data_dir))


def catalog_release_year_counts(spark, data_dir):
    """Items per release year (NULL year for unknown dates)."""
    return cat.release_year_counts(catalog_ingest(spark, data_dir))


def item_genre_clustering(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster items by their genre flags with k-means (k-means|| start,
    distributed Lloyd iterations).  Returns item_id, cluster, and the squared
    distance to the cluster centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import vector_to_array

    vectors = cat.genre_flag_vectors(catalog_ingest(spark, data_dir)).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = model.clusterCenters()
    scored = model.transform(vectors)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    diff = F.zip_with(vector_to_array("features"), F.element_at(centre_col, F.col("cluster") + 1),
                      lambda a, b: (a - b) * (a - b))
    return scored.select("item_id", F.col("cluster").cast("int").alias("cluster"),
                         F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x).alias("distance"))


def genre_lookup_malformed(spark, data_dir):
    """Non-empty genre lines without an id."""
    return lookups.malformed_lookup_lines(genre_lines(spark, data_dir))


def cluster_genre_mix(spark, data_dir, k: int = 8, seed: int = 7):
    """For each k-means cluster of catalog items: its size, and per genre the
    items carrying it and their share of the cluster, to read what each
    cluster stands for."""
    from tillpoint.operators import catalog as ops

    clusters = item_genre_clustering(spark, data_dir, k, seed).select("item_id", "cluster")
    named = catalog_genres(spark, data_dir).select("item_id", "genre_names")
    return ops.cluster_genre_mix(clusters, named)
