"""Jobs that run the corpus operators on a collection's ``documents`` with default settings.

Each job takes a Spark session and the collection's root directory, and reads every document in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from petrilab.llm.decontamination import find_contamination
from petrilab.llm.licences import scan_licences, train_licence_model
from petrilab.llm.line_dedup import find_common_blocks
from petrilab.llm.packing import pack_sequences
from petrilab.llm.quality_rules import apply_quality_rules
from petrilab.llm.repeats import remove_repeats
from petrilab.llm.resampling import resample_from_labels
from petrilab.llm.sharding import assign_shards, shard_for_key
from petrilab.llm.simhash import find_near_duplicate_groups
from petrilab.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from petrilab.sources.collection import DatasetCatalog
from petrilab.workspace import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 4096
N_SHARDS = 40


def aligned_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report their positions."""
    return find_common_blocks(_load_documents(spark, root))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Report whether and where each document contains a passage from the ``benchmark`` table."""
    return find_contamination(
        _load_documents(spark, root), DatasetCatalog(spark, root).load("benchmark")
    )


def packed_sequences(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_packing_plan(_load_documents(spark, root), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    ).pieces


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_documents(spark, root))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that occur in an earlier one, and hash the remainder."""
    return remove_repeats(_load_documents(spark, root)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Return the licence families each document declares and the paragraphs that declare them."""
    return scan_licences(_load_documents(spark, root), train_licence_model(spark))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's text counts and whether it passes the rules for its language and source."""
    return apply_quality_rules(_load_documents(spark, root)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outlying", ",").alias("outlying"),
    )


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """Score each document's similarity to those marked good in ``labels``, and flag the sampled ones."""
    return resample_from_labels(
        _load_documents(spark, root), DatasetCatalog(spark, root).load("labels")
    )


def document_shards(
    spark: SparkSession, root: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would get with ``n_shards + 1`` shards.

    ``size`` includes a 16-byte record header. ``law`` records that shards are assigned by key.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = _load_documents(spark, root).select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_shards(records, n_shards, tie_break=["text_crc32", "size"])
    return assignments.withColumn("grown_shard", shard_for_key("doc_id", n_shards + 1))


def _load_documents(spark: SparkSession, root: str) -> DataFrame:
    return DatasetCatalog(spark, root).load("documents")
