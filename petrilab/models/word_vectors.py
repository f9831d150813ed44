"""Word2Vec embeddings for documents with a ``words`` array."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    spark_partition_id,
    transform,
    zeroifnull,
    zip_with,
)

from petrilab.workspace import materialize

# During training, MLlib stores all vectors in one array and broadcasts it to every executor.
MAX_MODEL_ELEMENTS = 2**31 - 9
# Texts are averaged in blocks, capped at roughly this many total words or distinct words.
WORDS_PER_BLOCK = 2**23
DIFFERENT_WORDS_PER_BLOCK = 2**17
# Each block is encoded and summed in about this many slices to keep intermediate arrays small.
_SLICES_PER_BLOCK = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Word2Vec hyperparameters; none is derived from the corpus or cluster size.

    A word needs ``min_count`` occurrences to get a vector, and ``context`` is the window size on
    either side. Each of the ``epochs`` reads the whole corpus in ``partitions`` tasks, whose
    results are averaged: more partitions are faster on a large corpus but less accurate on a
    small one.
    """

    min_count: int = 5
    epochs: int = 1
    partitions: int = 8
    dimensions: int = 100
    context: int = 5
    seed: int = 0


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings stored as a ``table`` of ``word``, ``occurrences`` and ``vector``.

    Publish the table to persist the embeddings. Lookups use joins, so no model is held in memory.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> WordVectors:
        """Train on whole documents. They are scanned several times, so persist costly inputs."""
        vocabulary_df = materialize(
            documents.select(explode("words").alias("word"))
            .groupBy("word")
            .agg(count("*").alias("occurrences"))
            .filter(col("occurrences") >= config.min_count)
        )
        n_words = vocabulary_df.count()
        if n_words == 0:
            return cls(
                vocabulary_df.withColumn("vector", array().cast("array<double>"))
            )
        if n_words * config.dimensions > MAX_MODEL_ELEMENTS:
            raise ValueError(
                f"{n_words} words are too many for one model; raise min_count"
            )

        model = Word2Vec(
            inputCol="words",
            vectorSize=config.dimensions,
            windowSize=config.context,
            minCount=config.min_count,
            maxSentenceLength=2**31 - 1,
            numPartitions=config.partitions,
            maxIter=config.epochs,
            stepSize=0.05,
            seed=config.seed,
        ).fit(documents.select("words"))
        vectors_df = model.getVectors().withColumn("vector", vector_to_array("vector"))
        return cls(vocabulary_df.join(vectors_df, "word"))

    def means(self, documents: DataFrame, key: str) -> DataFrame:
        """Return the in-vocabulary word count ``n_known`` and mean word ``vector`` per ``key``.

        Rows that share a key count as one text, and keys with no in-vocabulary words are omitted.
        Rows are split into blocks within each partition, and their words are shuffled as integer
        IDs. A word's vector is sent once to each block that uses it, no matter how many of the
        block's rows contain the word.
        """
        texts = documents.select(col(key).alias("key"), "words")
        key_type = texts.schema["key"].dataType.simpleString()
        encoded_df = materialize(
            texts.mapInArrow(
                partial(_index_words, WORDS_PER_BLOCK, DIFFERENT_WORDS_PER_BLOCK),
                f"key {key_type}, words array<int>, turn int, n_seen int, new_words array<string>",
            ).withColumn("task", spark_partition_id())
        )
        max_partition_id, max_block_index = (
            encoded_df.agg(F.max("task"), F.max("turn")).fillna(0).first()
        )
        n_blocks = (max_partition_id + 1) * (max_block_index + 1)
        block_id = col("turn") * (max_partition_id + 1) + col("task")
        vectors_df = (
            encoded_df.select("*", posexplode("new_words").alias("at", "word"))
            .select(
                block_id.alias("block"),
                (col("n_seen") + col("at")).alias("number"),
                "word",
            )
            .join(_downcast_if_lossless(self.table.select("word", "vector")), "word")
            .drop("word")
        )
        block_sums_df = (
            encoded_df.select(block_id.alias("block"), "key", "words")
            .repartitionById(n_blocks, "block")
            .groupBy("block")
            .cogroup(vectors_df.repartitionById(n_blocks, "block").groupBy("block"))
            .applyInArrow(
                _sum_block, f"key {key_type}, n_known bigint, vector array<double>"
            )
        )
        sums_df = block_sums_df.groupBy("key").agg(
            F.sum("n_known").alias("n_known"), collect_list("vector").alias("parts")
        )
        vector_sum = aggregate(
            F.slice("parts", 2, size("parts")),
            col("parts")[0],
            lambda acc, part: zip_with(acc, part, lambda x, y: x + y),
        )
        mean = transform(vector_sum, lambda x: x / col("n_known"))
        return sums_df.select(col("key").alias(key), "n_known", mean.alias("vector"))

    def embed(self, documents: DataFrame, key: str, dimensions: int) -> DataFrame:
        """Return each document's ``n_words``, in-vocabulary count ``n_known`` and ``vector``.

        The document vector is the sum of the in-vocabulary word vectors divided by ``n_words``.
        """
        word_counts_df = documents.select(
            key, size("words").cast("long").alias("n_words")
        )
        rescaled_vector = transform(
            "vector", lambda x: x * col("n_known") / col("n_words")
        )
        return word_counts_df.join(self.means(documents, key), key, "left").withColumns(
            {
                "n_known": zeroifnull("n_known"),
                "vector": coalesce(rescaled_vector, array_repeat(lit(0.0), dimensions)),
            }
        )


def _downcast_if_lossless(df: DataFrame) -> DataFrame:
    """Cast the vectors to float32, the precision used in training, if no value would change."""
    float_vector = col("vector").cast("array<float>")
    is_lossless = df.filter(float_vector != col("vector")).isEmpty()
    return df.withColumn("vector", float_vector) if is_lossless else df


def _slice_texts(
    texts: pa.Table | pa.RecordBatch, n_words: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Split ``texts`` at row boundaries into slices of about ``n_words`` words."""
    word_counts = pc.list_value_length(texts["words"]).to_numpy()
    slice_ids = (np.cumsum(word_counts) - word_counts) // n_words
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(texts.slice, starts, lengths)


def _index_words(
    max_words: int, max_different: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split one partition's texts into blocks and dictionary-encode ``words`` within each block.

    ``turn`` is the block's index within the partition. The first row of each slice lists the
    slice's ``new_words``, whose IDs are consecutive starting at ``n_seen``.
    """
    block_index = 0
    n_words = 0
    dictionary = pa.array([], pa.string())
    for batch in batches:
        has_words = pc.greater(pc.list_value_length(batch["words"]), 0)
        for texts in _slice_texts(
            batch.filter(has_words), max_words // _SLICES_PER_BLOCK
        ):
            if n_words >= max_words or len(dictionary) >= max_different:
                block_index = block_index + 1
                n_words = 0
                dictionary = dictionary[:0]
            words = texts["words"].flatten()
            offsets = texts["words"].offsets.to_numpy()
            # IDs are assigned in order of first occurrence, so existing words keep their IDs.
            encoded = pa.concat_arrays(
                [dictionary.cast(words.type), words]
            ).dictionary_encode()
            word_ids = encoded.indices[len(dictionary) :]
            new_words = encoded.dictionary[len(dictionary) :]
            new_word_offsets = np.sign(np.arange(len(offsets))) * len(new_words)
            yield pa.record_batch(
                {
                    "key": texts["key"],
                    "words": pa.ListArray.from_arrays(offsets - offsets[0], word_ids),
                    "turn": np.full(len(texts), block_index, np.int32),
                    "n_seen": np.full(len(texts), len(dictionary), np.int32),
                    "new_words": pa.ListArray.from_arrays(new_word_offsets, new_words),
                }
            )
            n_words = n_words + len(words)
            dictionary = encoded.dictionary


def _sum_block(texts: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return the partial vector sums for each slice of one block's ``texts``."""
    slices = _slice_texts(texts, WORDS_PER_BLOCK // _SLICES_PER_BLOCK)
    return pa.concat_tables(_sum_vectors(text_slice, vectors) for text_slice in slices)


def _sum_vectors(texts: pa.Table, vectors: pa.Table) -> pa.Table:
    """Count the encoded words that are found in ``vectors`` and sum their vectors, per ``key``."""
    words = texts["words"].combine_chunks()
    keys = texts["key"].combine_chunks().dictionary_encode(null_encoding="encode")
    vector_idx = pc.index_in(words.flatten(), vectors["number"].combine_chunks())
    key_ids = (
        keys.indices.take(pc.list_parent_indices(words))
        .filter(vector_idx.is_valid())
        .to_numpy()
    )
    order = np.argsort(key_ids, stable=True)
    vector_idx = vector_idx.drop_null().to_numpy()[order].astype(np.intp)
    unique_key_ids, starts, n_known = np.unique(
        key_ids[order], return_index=True, return_counts=True
    )

    elements = vectors["vector"].combine_chunks().flatten().to_numpy()
    dimensions = len(elements) // max(len(vectors), 1)
    sums = np.empty((len(unique_key_ids), dimensions))
    for dim in range(dimensions):
        sums[:, dim] = np.add.reduceat(
            elements[dim::dimensions].astype(np.float64)[vector_idx], starts
        )
    return pa.table(
        {
            "key": keys.dictionary.take(unique_key_ids),
            "n_known": n_known,
            "vector": pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * dimensions, sums.ravel()
            ),
        }
    )
