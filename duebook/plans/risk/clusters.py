"""K-means segmentation of borrowers by age, income, total principal and overdue rate."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import age_in_years
from duebook.functions.draws import DEFAULT_SEED
from duebook.model import CLIENT_KEY, EXPORT_DAY, Book
from duebook.operators.portfolio import client_totals
from duebook.session import cached
from duebook.sources.folders import materialize
from duebook.sources.tables import read_dataset

MIN_TRAINING_PARTITIONS = 8
CLIENTS_PER_PARTITION = 1_000_000


def _clustering_features() -> list[Column]:
    """Return the four client features, with amounts log-transformed so outliers do not dominate."""
    log_amounts = (
        F.log1p(F.greatest(name, F.lit(0))) for name in ("income", "principal")
    )
    return [F.col("age"), F.col("overdue_rate"), *log_amounts]


def cluster_clients(book: Book, as_of: date, clusters: int, seed: int) -> DataFrame:
    """Assign each client with payments to one of ``clusters`` k-means clusters."""
    age = age_in_years(as_of).alias("age")
    columns = ["client_id", age, "income", "principal", "overdue_rate"]
    clients = materialize(client_totals(book).select(*columns), "client-measures")
    stddev_exprs = (
        F.when(F.min(col) < F.max(col), F.stddev_pop(col))
        for col in _clustering_features()
    )
    client_count, means, stddevs = clients.agg(
        F.count("*"),
        F.array(*map(F.avg, _clustering_features())),
        F.array(*stddev_exprs),
    ).first()
    if not any(stddevs):
        return clients.withColumn("cluster_id", F.lit(0))

    feature_stats = zip(_clustering_features(), means, stddevs)
    standardised = (
        (col - mean) / stddev for col, mean, stddev in feature_stats if stddev
    )
    features_df = clients.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # K-means initialization samples per partition, so reproducibility needs a deterministic layout.
    num_partitions = max(
        MIN_TRAINING_PARTITIONS, math.ceil(client_count / CLIENTS_PER_PARTITION)
    )
    training = features_df.repartition(
        num_partitions, *CLIENT_KEY
    ).sortWithinPartitions(*CLIENT_KEY)
    training = training.select("features")
    k_means = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
    )
    with cached(training):
        model = k_means.fit(training)
    return model.transform(features_df).drop("features")


def borrower_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXPORT_DAY,
    clusters: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Segment borrowers by age, income, total principal and overdue rate."""
    return cluster_clients(read_dataset(spark, data_dir), as_of, clusters, seed)
