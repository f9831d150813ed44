"""K-means clustering of feature vectors and documents."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from petrilab.models.topics import fit_topical_vocabulary
from petrilab.workspace import cached


def fit_kmeans(df: DataFrame, estimator: KMeans, starts: int, seed: int) -> KMeansModel:
    """Fit k-means ``starts`` times and return the model with the lowest training cost.

    A single run may converge to a poor local optimum. The runs share the cached ``df`` and are
    submitted concurrently.
    """

    @inheritable_thread_target(df.sparkSession)
    def fit_once(run_index: int) -> KMeansModel:
        return estimator.copy({estimator.seed: seed + run_index}).fit(df)

    with cached(df), ThreadPoolExecutor(starts) as pool:
        return min(
            pool.map(fit_once, range(starts)),
            key=lambda model: model.summary.trainingCost,
        )


def cluster_documents(
    documents: DataFrame, k: int, starts: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster documents, replacing ``words`` (which must be non-empty) with ``cluster``.

    Documents are compared by the cosine distance between their sets of topical words. The input is
    scanned several times, so materialize it first if it is expensive to compute.
    """
    passthrough_cols = documents.drop("words").columns
    if documents.isEmpty():
        return documents.select(*passthrough_cols, lit(0).alias("cluster"))
    term_presence_df = fit_topical_vocabulary(documents, binary=True).transform(
        documents
    )
    # A small constant feature keeps cosine distance defined for documents with no topical words.
    assembler = VectorAssembler(inputCols=["counts", "constant"], outputCol="features")
    features_df = assembler.transform(
        term_presence_df.withColumn("constant", lit(1e-3))
    )
    estimator = KMeans(k=k, distanceMeasure="cosine", predictionCol="cluster")
    model = fit_kmeans(features_df.select("features"), estimator, starts, seed)
    return model.transform(features_df).select(*passthrough_cols, "cluster")
