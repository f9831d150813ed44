"""Term statistics for a corpus of documents with a ``words`` array."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    ln,
    posexplode,
)

from petrilab.functions.expressions import bind_once
from petrilab.functions.text import word_counts
from petrilab.operators.partitioning import salted_join
from petrilab.workspace import materialize


def term_frequencies(documents: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per distinct ``word`` with its ``tf``, without a shuffle."""
    return documents.select(
        *documents.drop("words").columns, inline(word_counts("words"))
    )


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return each ``word`` with its total ``occurrences`` and document frequency ``df``."""
    word_lists = bind_once(
        col("words"), lambda words: array(words, array_distinct(words))
    )
    return (
        documents.select(posexplode(word_lists).alias("list", "words"))
        .select("list", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count_if(col("list") == 0).alias("occurrences"),
            count_if(col("list") == 1).alias("df"),
        )
    )


def tf_idf(documents: DataFrame, id_col: str) -> DataFrame:
    """Return one row per document and distinct word, with ``tf``, ``df`` and TF-IDF ``weight``.

    The weight is ``tf * ln((N + 1) / (df + 1))``, where ``N`` counts all documents, including
    empty ones. No feature hashing or vocabulary pruning is applied.
    """
    term_freqs = materialize(term_frequencies(documents.select(id_col, "words")))
    doc_freqs = materialize(term_freqs.groupBy("word").count())
    n_documents = documents.agg(count("*")).scalar()
    weight = col("tf") * ln((n_documents + 1) / (col("df") + 1))
    return salted_join(
        term_freqs,
        doc_freqs.withColumnRenamed("count", "df"),
        ["word"],
        spread_by=id_col,
        key_counts=doc_freqs,
    ).select(id_col, "word", "tf", "df", weight.alias("weight"))
