"""Tokenization, term statistics and metadata parsing for the ``articles`` dataset.

Throughout, a word is a maximal run of Unicode letters and numbers in the lower-cased body.
"""

import re
from collections import Counter
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    lag,
    posexplode,
    size,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from petrilab.functions.expressions import prevent_pushdown
from petrilab.functions.json_text import parse_json_document
from petrilab.functions.text import words
from petrilab.functions.windows import running_sum
from petrilab.operators.apply import map_documents
from petrilab.operators.neighbours import find_similar_documents
from petrilab.operators.ordering import add_row_numbers
from petrilab.operators.partitioning import repartition_small_scan
from petrilab.operators.phrases import find_phrases, merge_phrases
from petrilab.operators.profiles import profile_json_fields
from petrilab.operators.selection import preview, top_k_per_key
from petrilab.operators.terms import tf_idf, vocabulary
from petrilab.plans.datasets import load_dataset
from petrilab.sources.collection import resolve_job_output
from petrilab.workspace import materialize

METADATA_SCHEMA = (
    "license string, pages bigint, authors array<struct<name: string, lab: string>>"
)
TEXT_PROFILE_SCHEMA = (
    "n_chars bigint, n_words bigint, n_distinct_words bigint, top_word string"
)

_WORD_PATTERN = re.compile(r"[^\W_]+")


def load_tokenized_articles(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Load each article's ``article_id``, the given columns and its body tokenized as ``words``."""
    articles = load_dataset(spark, root, "articles").select(
        "article_id", *columns, "body"
    )
    return (
        repartition_small_scan(articles).withColumn("words", words("body")).drop("body")
    )


def article_phrases(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Return each article's ``terms``: its words, with detected bigram phrases joined by ``_``.

    The bigrams are published as ``phrases``, with their counts and scores, for use on new texts.
    """
    articles = materialize(load_tokenized_articles(spark, root))
    phrases = resolve_job_output(spark, output, "phrases").publish(
        "phrases", find_phrases(articles)
    )
    return merge_phrases(articles, "article_id", phrases)


def article_preview(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Return the first ``n`` articles in load order, without truncation."""
    articles = load_dataset(spark, root, "articles")
    return preview(
        articles.select("article_id", "journal", "title", "body"), ["article_id"], n
    )


def article_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Return each article's word count and its words in order, as input for text models."""
    return load_tokenized_articles(spark, root).withColumn(
        "n_words", size("words").cast("long")
    )


def profile_text(text: str) -> tuple[int, int, int, str | None]:
    """Return a text's length, word count, distinct word count and most frequent word."""
    counts = Counter(_WORD_PATTERN.findall(text.lower()))
    max_count = max(counts.values(), default=0)
    top_word = min((word for word, n in counts.items() if n == max_count), default=None)
    return len(text), counts.total(), len(counts), top_word


def corpus_map_articles(
    spark: SparkSession,
    root: str,
    function: Callable[[str], Any] = profile_text,
    result_type: str = TEXT_PROFILE_SCHEMA,
) -> DataFrame:
    """Apply a user-defined ``function`` to each article body, keeping the ``article_id``.

    A struct result is flattened into columns; any other type is returned in the ``result`` column.
    """
    bodies = repartition_small_scan(
        load_dataset(spark, root, "articles").select("article_id", "body")
    )
    mapped = map_documents(bodies, "body", function, result_type)
    if isinstance(mapped.schema["result"].dataType, StructType):
        return mapped.select("article_id", "result.*")
    return mapped


def word_vocabulary(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """Build the embedding vocabulary: words seen at least ``min_count`` times, commonest first."""
    counts = vocabulary(load_tokenized_articles(spark, root)).filter(
        col("occurrences") >= min_count
    )
    return add_row_numbers(counts, [desc("occurrences"), "word"], "word_index").select(
        "word", "word_index", "occurrences", col("df").alias("n_articles")
    )


def article_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each article."""
    return tf_idf(load_tokenized_articles(spark, root), "article_id")


def article_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Return each article's top ``k`` words by TF-IDF, breaking ties (to 9 decimals) by word."""
    order_by = [F.round("weight", 9).desc(), "word"]
    keywords = top_k_per_key(article_tf_idf(spark, root), ["article_id"], order_by, k)
    return keywords.select("article_id", "place", "word", "weight")


def approx_related_articles(
    spark: SparkSession, root: str, k: int = 5, min_similarity: float = 0.2
) -> DataFrame:
    """Find up to ``k`` related articles per article by cosine similarity of TF-IDF vectors."""
    related = find_similar_documents(
        article_tf_idf(spark, root), "article_id", k, min_similarity
    )
    return related.withColumnsRenamed(
        {"query_id": "article_id", "neighbour_id": "related_id"}
    )


def word_monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Compute, for each word and month, the ``share`` of that month's articles containing it.

    ``previous_share`` is 0 if the word was absent the month before, and null if that month has no
    articles. ``total_articles`` is the running total of articles containing the word.
    """
    month = col("month_start")
    articles = (
        load_tokenized_articles(spark, root, "published_on")
        .dropna(subset="published_on")
        .withColumn("month_start", trunc("published_on", "month"))
    )
    # Also emit each month's count as the next month's previous_size. One row per month is small.
    month_offsets = posexplode(array(month, add_months(month, 1))).alias(
        "is_previous", "month_start"
    )
    monthly_counts = (
        articles.groupBy(month)
        .count()
        .select("count", month_offsets)
        .groupBy(month)
        .agg(
            F.max(when(col("is_previous") == 0, col("count"))).alias("size"),
            F.max(when(col("is_previous") == 1, col("count"))).alias("previous_size"),
        )
    )
    word_window = Window.partitionBy("word").orderBy(month)
    in_previous_month = lag(month).over(word_window) == add_months(month, -1)
    previous_count = when(
        in_previous_month, lag("n_articles").over(word_window)
    ).otherwise(0)
    return (
        articles.select(month, explode(array_distinct("words")).alias("word"))
        .groupBy("word", month)
        .agg(count("*").alias("n_articles"))
        .join(broadcast(monthly_counts), "month_start")
        .select(
            "word",
            month,
            "n_articles",
            (col("n_articles") / col("size")).alias("share"),
            (previous_count / col("previous_size")).alias("previous_share"),
            running_sum("n_articles", word_window).alias("total_articles"),
        )
    )


def parse_article_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Parse article metadata into typed columns, keeping malformed input in ``corrupt_text``."""
    parsed = parse_json_document("metadata", StructType.fromDDL(METADATA_SCHEMA))
    is_unparsed = col("parsed").isNull()
    status = when(col("metadata").isNull(), "missing").when(is_unparsed, "malformed")
    return (
        load_dataset(spark, root, "articles")
        .withColumn("parsed", prevent_pushdown(parsed))
        .select(
            "article_id",
            status.otherwise("ok").alias("status"),
            "parsed.license",
            "parsed.pages",
            col("parsed.authors.name").alias("author_names"),
            when(is_unparsed, col("metadata")).alias("corrupt_text"),
        )
    )


def metadata_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile the fields and types present in the article metadata, without assuming a schema."""
    profile = profile_json_fields(load_dataset(spark, root, "articles"), "metadata")
    return profile.withColumnRenamed("n_documents", "n_articles")
