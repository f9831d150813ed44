"""Nearest-neighbour search and batch inference on the ``embeddings`` dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from petrilab.filesystem import HadoopPath
from petrilab.models.scoring import DenseNetwork, score_batches
from petrilab.operators.neighbours import (
    find_approximate_neighbours,
    find_exact_neighbours,
    filter_valid_vectors,
)
from petrilab.plans.datasets import load_dataset

DIMENSIONS = 64


def nearest_vectors_to_probes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each label's centroid."""
    vectors = _load_valid_embeddings(spark, root)
    # Cosine similarity is scale-invariant, so the sum can be used in place of the mean.
    vector_sum = array(*[F.sum(col("vector")[i]) for i in range(DIMENSIONS)])
    probes = (
        vectors.filter(col("label").isNotNull())
        .groupBy(col("label").cast("long").alias("id"))
        .agg(vector_sum.alias("vector"))
    )
    return find_exact_neighbours(
        filter_valid_vectors(probes, "id", "vector", DIMENSIONS), vectors, k
    ).select(
        col("query_id").cast("int").alias("probe_label"),
        "place",
        col("neighbour_id").alias("vec_id"),
        "similarity",
    )


def approx_nearest_vectors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Find ``k`` approximate neighbours per vector (mean cosine within 0.03 of exact search)."""
    neighbours = find_approximate_neighbours(_load_valid_embeddings(spark, root), k)
    return neighbours.withColumnRenamed("query_id", "vec_id")


def score_embeddings(spark: SparkSession, root: str, weights: str) -> DataFrame:
    """Predict each vector's class and its probability using the network saved at ``weights``."""
    broadcast_weights = spark.sparkContext.broadcast(
        HadoopPath(spark, weights).read_bytes()
    )

    def load_model() -> DenseNetwork:
        return DenseNetwork.from_bytes(broadcast_weights.value)

    vectors = load_dataset(spark, root, "embeddings").select("vec_id", "embedding")
    return score_batches(
        vectors, "embedding", DIMENSIONS, load_model, DenseNetwork.RESULT_SCHEMA
    )


def _load_valid_embeddings(spark: SparkSession, root: str) -> DataFrame:
    embeddings = load_dataset(spark, root, "embeddings")
    return filter_valid_vectors(embeddings, "vec_id", "embedding", DIMENSIONS)
