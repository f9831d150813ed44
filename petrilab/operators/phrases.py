"""Bigram phrase detection (Mikolov et al., 2013) for documents with a ``words`` array."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lag,
    posexplode,
    size,
    transform,
    when,
)

from petrilab.functions.expressions import bind_once
from petrilab.operators.partitioning import salted_join
from petrilab.workspace import materialize

BIGRAM_COLUMNS = ["first_word", "second_word"]


def find_phrases(
    documents: DataFrame, discount: int = 5, threshold: int = 10
) -> DataFrame:
    """Return bigrams with ``score`` above ``threshold``, plus their bigram and unigram counts.

    The score is ``(n_pair - discount) * V / (n_first * n_second)``, where ``V`` is the number of
    distinct unigrams and bigrams. The comparison uses integer arithmetic to avoid rounding errors.
    """
    counts = materialize(
        documents.select(inline(_bigrams()))
        .groupBy(*BIGRAM_COLUMNS)
        .agg(count("*").alias("n_pair"))
    )
    # A document's last word is paired with null, so every occurrence starts exactly one bigram.
    unigrams = materialize(
        counts.groupBy("first_word").agg(F.sum("n_pair").alias("n_first"))
    )
    vocab_size = unigrams.count() + counts.dropna().count()

    frequent_bigrams = counts.dropna().filter(col("n_pair") > discount)
    with_first_count = salted_join(
        frequent_bigrams, unigrams, BIGRAM_COLUMNS[:1], spread_by="second_word"
    )
    with_counts = salted_join(
        with_first_count,
        unigrams.toDF("second_word", "n_second"),
        BIGRAM_COLUMNS[1:],
        "first_word",
    )
    numerator = (col("n_pair") - discount).cast("decimal(18, 0)") * vocab_size
    denominator = col("n_first").cast("decimal(18, 0)") * col("n_second")
    score = numerator.cast("double") / denominator.cast("double")
    return with_counts.filter(numerator > threshold * denominator).select(
        *BIGRAM_COLUMNS, "n_pair", "n_first", "n_second", score.alias("score")
    )


def merge_phrases(documents: DataFrame, id_col: str, phrases: DataFrame) -> DataFrame:
    """Return each document's ``terms``, with phrases joined by ``_`` and counted in ``n_phrases``.

    Matching is greedy from left to right, so merged bigrams never overlap.
    """
    position = col("at")
    window = Window.partitionBy(id_col).orderBy("at")
    matches = salted_join(
        documents.select(id_col, posexplode(_bigrams()).alias("at", "pair")).select(
            id_col, "at", "pair.*"
        ),
        phrases.select(*BIGRAM_COLUMNS),
        BIGRAM_COLUMNS,
        spread_by=id_col,
        key_counts=phrases.withColumnRenamed("n_pair", "count"),
    )
    # Within a run of overlapping matches, merge every other one.
    run_start = when(~lag(position).over(window).eqNullSafe(position - 1), position)
    merged_positions = (
        matches.withColumn("run_start", F.max(run_start).over(window))
        .filter((position - col("run_start")) % 2 == 0)
        .groupBy(id_col)
        .agg(collect_list(position + 1).alias("absorbed"))
    )

    def build_terms(term_starts: Column) -> Column:
        def build_term(start: Column, index: Column) -> Column:
            stop = coalesce(get(term_starts, index + 1), size("words"))
            return array_join(F.slice("words", start + 1, stop - start), "_")

        return transform(term_starts, build_term)

    second_word_positions = coalesce("absorbed", array())
    term_starts = array_except(
        transform("words", lambda _, i: i), second_word_positions
    )
    return documents.join(merged_positions, id_col, "left").select(
        id_col,
        bind_once(term_starts, build_terms).alias("terms"),
        size(second_word_positions).cast("long").alias("n_phrases"),
    )


def _bigrams() -> Column:
    def zip_with_next(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return arrays_zip(words.alias("first_word"), next_words.alias("second_word"))

    return bind_once(col("words"), zip_with_next)
