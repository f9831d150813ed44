"""Embeddings, topic modelling, clustering and subject classification for ``articles``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from petrilab.functions.text import words
from petrilab.models.classifiers import (
    TEST,
    TRAIN,
    fit_text_classifier,
    holdout_split,
    predict_labels,
)
from petrilab.models.clustering import cluster_documents
from petrilab.models.evaluation import classification_report, confusion_counts
from petrilab.models.topics import TopicModel
from petrilab.models.word_vectors import TrainingConfig, WordVectors
from petrilab.operators.neighbours import find_exact_neighbours
from petrilab.plans.datasets import load_dataset
from petrilab.plans.literature.articles import load_tokenized_articles
from petrilab.sources.collection import DatasetCatalog, resolve_job_output
from petrilab.sources.literals import create_literal_df
from petrilab.workspace import materialize


def nearest_words(
    spark: SparkSession,
    root: str,
    k: int = 5,
    embedding: str | None = None,
    min_count: int = TrainingConfig.min_count,
    epochs: int = TrainingConfig.epochs,
    partitions: int = TrainingConfig.partitions,
) -> DataFrame:
    """Return each vocabulary word's ``vector`` and its exact ``k`` nearest neighbours.

    Vectors are loaded from the ``embedding`` path if given, or else trained on the articles.
    """
    if embedding:
        model = load_word_vectors(spark, embedding)
    else:
        config = TrainingConfig(min_count, epochs, partitions)
        model = WordVectors.fit(_materialize_tokenized_articles(spark, root), config)
    vectors = materialize(model.table.select(col("word").alias("id"), "vector"))
    neighbour = struct("place", "neighbour_id", "similarity")
    nearest = (
        find_exact_neighbours(vectors, vectors, k, exclude_self=True)
        .groupBy(col("query_id").alias("id"))
        .agg(sort_array(collect_list(neighbour)).alias("nearest"))
    )
    return vectors.join(nearest, "id", "left").select(
        col("id").alias("word"),
        "vector",
        coalesce("nearest.neighbour_id", array()).alias("neighbours"),
        coalesce("nearest.similarity", array()).alias("similarities"),
    )


def article_mean_vectors(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    embedding: str | None = None,
    min_count: int = TrainingConfig.min_count,
    epochs: int = TrainingConfig.epochs,
    partitions: int = TrainingConfig.partitions,
) -> DataFrame:
    """Embed each article as the mean of its word vectors.

    Vectors are loaded from the ``embedding`` path if given, or else trained on the articles and
    published as ``article_word_vectors``.
    """
    articles = _materialize_tokenized_articles(spark, root)
    if embedding:
        model = load_word_vectors(spark, embedding)
    else:
        fitted_model = WordVectors.fit(
            articles, TrainingConfig(min_count, epochs, partitions)
        )
        catalog = resolve_job_output(spark, output, "article-vectors")
        model = WordVectors(catalog.publish("article_word_vectors", fitted_model.table))
    dimensions = model.table.select(size("vector")).first() or [
        TrainingConfig.dimensions
    ]
    return model.embed(articles, "article_id", dimensions[0])


def search_articles(
    spark: SparkSession,
    root: str,
    embedding: str,
    queries: Sequence[str] = (),
    k: int = 10,
) -> DataFrame:
    """Find the top ``k`` articles for each ``query`` by semantic search on a saved ``embedding``.

    Texts are embedded as the mean of their in-vocabulary word vectors and compared by cosine
    similarity. Without ``queries``, each subject forms a query from the titles of its articles.
    """
    model = load_word_vectors(spark, embedding)
    if queries:
        query_texts = create_literal_df(
            spark, zip(queries, queries), "query string, text string"
        )
    else:
        query_texts = load_dataset(spark, root, "articles").selectExpr(
            "subject query", "title text"
        )

    def embed_nonzero(texts: DataFrame, key: str) -> DataFrame:
        means = model.means(texts, key).select(key, "vector")
        return materialize(means).filter(exists("vector", lambda element: element != 0))

    query_vectors = embed_nonzero(
        query_texts.dropna().withColumn("words", words("text")), "query"
    )
    query_vectors = query_vectors.withColumn("id", xxhash64("query"))
    article_vectors = embed_nonzero(load_tokenized_articles(spark, root), "article_id")
    return (
        find_exact_neighbours(
            query_vectors, article_vectors.withColumnRenamed("article_id", "id"), k
        )
        .withColumnsRenamed({"query_id": "id", "neighbour_id": "article_id"})
        .join(query_vectors.withColumnRenamed("vector", "query_vector"), "id")
        .join(
            article_vectors.withColumnRenamed("vector", "article_vector"), "article_id"
        )
        .select(
            "query",
            "place",
            "article_id",
            "similarity",
            "query_vector",
            "article_vector",
        )
    )


def load_word_vectors(spark: SparkSession, path: str) -> WordVectors:
    """Load the word vectors published at ``path``, such as ``/lab/shared/word_vectors``."""
    catalog_root, _, name = path.rstrip("/").rpartition("/")
    return WordVectors(DatasetCatalog(spark, catalog_root or ".").load(name))


def article_topic_model(
    spark: SparkSession, root: str, output: str | None = None, k: int = 8
) -> DataFrame:
    """Fit ``k`` topics, publish ``topic_words`` and return each article's topic distribution."""
    articles = _drop_empty_articles(_materialize_tokenized_articles(spark, root))
    if articles.isEmpty():
        return articles.select(
            "article_id", lit([1.0]).alias("topic_mix"), lit(0).alias("top_topic")
        )
    model = TopicModel.fit(articles, k)
    catalog = resolve_job_output(spark, output, "article-topics")
    catalog.publish("topic_words", model.heaviest_words(articles))
    return model.mixes(articles)


def article_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Group the non-empty articles into ``k`` clusters using only their words."""
    return cluster_documents(
        _drop_empty_articles(_materialize_tokenized_articles(spark, root)), k
    )


def article_subject_classifier(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Train a text classifier on the curated subjects and predict one for each non-empty article.

    Saves the model as ``subject_model`` and publishes ``subject_scores``, the precision, recall
    and F1 of each subject on a 20% holdout of the labelled articles.
    """
    articles = _drop_empty_articles(
        _materialize_tokenized_articles(spark, root, "subject")
    ).withColumn("split", holdout_split("article_id", "subject"))
    model = fit_text_classifier(articles.filter(col("split") == TRAIN), "subject")
    predictions = predict_labels(model, articles, "predicted_subject")

    catalog = resolve_job_output(spark, output, "subject-classifier")
    if model:
        catalog.save_model("subject_model", model)
    test_predictions = predictions.filter(col("split") == TEST)
    confusion = confusion_counts(test_predictions, "subject", "predicted_subject")
    catalog.publish("subject_scores", classification_report(confusion))
    return predictions.select("article_id", "split", "predicted_subject")


def subject_classification_report(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Evaluate the submitted subjects against the curated subjects, per label.

    The underlying confusion matrix counts are published as ``subject_confusion``.
    """
    articles = load_dataset(spark, root, "articles")
    confusion = confusion_counts(articles, "subject", "submitted_subject")
    catalog = resolve_job_output(spark, output, "subject-report")
    return classification_report(catalog.publish("subject_confusion", confusion))


def _materialize_tokenized_articles(
    spark: SparkSession, root: str, *columns: str
) -> DataFrame:
    """Tokenize and materialize the articles, since model fitting makes many passes over them."""
    return materialize(load_tokenized_articles(spark, root, *columns))


def _drop_empty_articles(articles: DataFrame) -> DataFrame:
    return articles.filter(size("words") > 0)
