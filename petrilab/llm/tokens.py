"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from petrilab.filesystem import HadoopPath
from petrilab.llm.batches import WordEncoder, positions_in_runs, slice_text_batches
from petrilab.operators.partitioning import repartition_small_scan

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PROBE_TEXT = " It's  Two\twords,\r\n12 of\x0bthe\x0cGrößeren. é \n\n. "

_EncodeFn = Callable[[str], list[int]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to local ``TOKENIZER_DIR``."""
    return (
        f"{directory or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of at most ``max_length``.

    ``tokenizer_path`` points to a ``tokenizers`` library file and is read only on the driver. Each
    output row has the ``doc_id``, the zero-based ``piece`` index, the ``start`` and ``length`` of
    its tokens within the document, and the ``ids`` packed as little-endian uint32.

    A null text is treated as empty and yields one piece containing only ``eos_id``. Every input row
    produces its own pieces, even if its id is null or duplicated.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        HadoopPath(spark, tokenizer_path).read_text()
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _make_text_encoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for batch in slice_text_batches(batches):
            ids, token_counts = encode(batch["text"])
            ids_with_eos = np.insert(ids, np.cumsum(token_counts), eos_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, token_counts + 1, max_length
            )

    return repartition_small_scan(
        docs.select(col("doc_id").cast("long"), "text")
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _make_text_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function mapping texts to their concatenated token ids and per-text token counts.

    A tokenizer that discards whitespace encodes words independently, so each distinct word only
    needs encoding once, which is many times faster. A probe text detects such tokenizers.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(encode(text.as_py() or ""), np.uint32) for text in texts]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    if tokenizer.normalizer and tokenizer.pre_tokenizer:
        encode_word = _with_fast_path(tokenizer, encode)
        if encode(_PROBE_TEXT) == list(chain(*map(encode_word, _PROBE_TEXT.split()))):
            return WordEncoder(encode_word)
    return encode_full_texts


def _with_fast_path(tokenizer: Tokenizer, encode: _EncodeFn) -> _EncodeFn:
    """Return a single-word ``encode`` that passes Latin-letter words directly to the model.

    Normalization and pre-tokenization cost far more than the model itself, and for such words they
    reduce to a per-character mapping. That mapping is precomputed once from the tokenizer.
    """

    def preprocess(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    char_map = {char: "".join(preprocess(char)) for char in _LATIN_LETTERS}
    safe_chars = "".join(
        char
        for char, mapped in char_map.items()
        if preprocess(2 * char) == [2 * mapped]
    )
    word_pattern = re.compile(f"([a-z{safe_chars}]+)([.,]?)")
    translation_table = str.maketrans(char_map)
    model = tokenizer.model
    suffix_ids = {suffix: encode(suffix) for suffix in ("", ".", ",")}

    def encode_word(word: str) -> list[int]:
        if not (match := word_pattern.fullmatch(word)):
            return encode(word)
        return [
            token.id for token in model.tokenize(match[1].translate(translation_table))
        ] + suffix_ids[match[2]]

    return encode_word


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
    piece_indices = positions_in_runs(n_pieces)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_length, max_length
    )
    pieces = np.split(ids.astype("<u4", copy=False), np.cumsum(lengths)[:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": [piece.tobytes() for piece in pieces],
        }
    )
