"""Jobs over the archived corpus: gzipped tar archives with one JSON file per article.

Corrupt archives and invalid files never fail a job. Each job publishes them, with the reason, to
its own error dataset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    struct,
    transform,
    when,
    zeroifnull,
)

from petrilab.functions.text import words
from petrilab.models.word_vectors import TrainingConfig, WordVectors
from petrilab.operators.archives import archive_texts, extract_archives, list_archives
from petrilab.operators.documents import parse_json_documents
from petrilab.operators.partitioning import repartition_small_scan
from petrilab.plans.datasets import load_dataset
from petrilab.sources.collection import resolve_job_output
from petrilab.sources.files import FileTree
from petrilab.workspace import materialize

ARTICLE_SCHEMA = """
    paper_id string,
    title string,
    authors array<string>,
    body array<struct<section: string, text: string>>
"""
FILE_KEY = ["archive_path", "member_index", "member_name"]


def read_archives(tree: FileTree, releases: DataFrame | None = None) -> DataFrame:
    """Read every file in ``tree`` as an archive, with its ``archive_path`` and ``modified_at``.

    Copying files resets their modification times, so ``releases`` can override ``modified_at`` for
    each ``archive_path``.
    """
    if releases is None:
        files = tree.sources()
    else:
        release_times = releases.select("archive_path", "modified_at").toDF(
            "path", "released_at"
        )
        released_at = coalesce("released_at", "modified_at")
        files = tree.sources(details=release_times).withColumn(
            "modified_at", released_at
        )
    return files.drop("size_bytes", "released_at").withColumnRenamed(
        "path", "archive_path"
    )


def parse_article_files(archives: DataFrame) -> DataFrame:
    """Parse each JSON file into a ``document``, setting ``problem`` for bad files and archives.

    Archive sizes vary a thousandfold, so the files are rebalanced before parsing to avoid skew.
    """
    is_article = (col("kind") == "file") & col("member_name").endswith(".json")
    files = extract_archives(archives).filter(is_article | (col("kind") == "damaged"))
    return parse_json_documents(files.drop("kind").hint("rebalance"), ARTICLE_SCHEMA)


def body_texts() -> Column:
    """Return the non-null section texts of an article ``document``, in order."""
    return coalesce(array_compact("document.body.text"), array())


def archive_entry_listing(spark: SparkSession, root: str) -> DataFrame:
    """List every archive entry with its kind and, for files, its size and MD5.

    A corrupt archive produces a single row of kind ``damaged``.
    """
    archives = load_dataset(spark, root, "article_archives").select(
        "archive_path", "content"
    )
    return list_archives(repartition_small_scan(archives))


def unpack_corpus(tree: FileTree, output: str | None = None) -> DataFrame:
    """Return one row per archive with its ``status`` and, if ``ok``, the ``texts`` of its files.

    Failed archives are reported in ``unpacking_problems``.
    """
    catalog = resolve_job_output(tree.spark, output, "unpack-corpus")
    unpacked = catalog.publish(
        "archive_texts", archive_texts(read_archives(tree).drop("modified_at"))
    )
    catalog.report_problems("unpacking_problems", unpacked, ["archive_path"])
    return unpacked.select(
        "archive_path",
        "status",
        array_size("texts").cast("long").alias("n_files"),
        "texts",
    )


def archive_heads(tree: FileTree, output: str | None = None, n: int = 6) -> DataFrame:
    """Preview the first ``n`` entries of each valid archive, including their content.

    Corrupt archives and entries too large to load are reported in ``preview_problems``.
    """
    entries = materialize(
        extract_archives(read_archives(tree).drop("modified_at"), max_members=n)
    )
    catalog = resolve_job_output(tree.spark, output, "archive-heads")
    catalog.report_problems("preview_problems", entries, FILE_KEY)
    return entries.filter(col("kind") != "damaged").select(
        *FILE_KEY, (col("kind") == "file").alias("is_file"), "content"
    )


def ingest_corpus(
    tree: FileTree, output: str | None = None, releases: DataFrame | None = None
) -> DataFrame:
    """Ingest a folder of archives into ``papers``, keeping the latest valid version of each paper.

    Invalid input is quarantined in ``corpus_problems``. The job is idempotent.
    """
    catalog = resolve_job_output(tree.spark, output, "ingest-corpus")
    versions = extract_paper_versions(read_archives(tree, releases))
    valid_versions = catalog.quarantine("corpus_problems", versions, FILE_KEY)
    return catalog.publish("papers", get_latest_papers(valid_versions))


def extract_paper_versions(archives: DataFrame) -> DataFrame:
    """Extract one paper version per article file, setting ``problem`` if the file is invalid."""
    paper_id = nullif(col("document.paper_id"), lit(""))
    columns = {
        "paper_id": paper_id,
        "title": col("document.title"),
        "n_authors": zeroifnull(array_size("document.authors")),
        "body_text": array_join(body_texts(), "\n"),
        "problem": coalesce("problem", when(paper_id.isNull(), "no paper_id")),
    }
    return parse_article_files(archives).withColumns(columns).drop("document")


def get_latest_papers(versions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate materialized, valid ``versions`` to the latest per paper in each ``by`` group.

    Versions are ordered by archive modification time, then archive path, then position in the
    archive. The latest is selected without reading any text. ``n_copies`` counts all versions.
    """
    version_order = struct("modified_at", "archive_path", "member_index")
    latest_keys = (
        versions.groupBy(*by, "paper_id")
        .agg(F.max(version_order).alias("newest"), count("*").alias("n_copies"))
        .select("newest.archive_path", "newest.member_index", "n_copies")
    )
    return versions.join(latest_keys, ["archive_path", "member_index"]).select(
        *by, "paper_id", "archive_path", "title", "n_authors", "body_text", "n_copies"
    )


def learn_corpus_vectors(
    tree: FileTree,
    output: str | None = None,
    min_count: int = TrainingConfig.min_count,
    epochs: int = TrainingConfig.epochs,
    partitions: int = TrainingConfig.partitions,
) -> DataFrame:
    """Train word vectors on every section of every archived article, including duplicates.

    Publishes and returns ``word_vectors``: each frequent ``word`` with its ``occurrences`` and
    ``vector``. Unreadable input is quarantined in ``word_vector_problems``.
    """
    catalog = resolve_job_output(tree.spark, output, "corpus-vectors")
    files = parse_article_files(read_archives(tree).drop("modified_at")).select(
        *FILE_KEY, "problem", transform(body_texts(), words).alias("sections")
    )
    valid_files = catalog.quarantine("word_vector_problems", files, FILE_KEY)
    sections = valid_files.select(explode("sections").alias("words"))
    model = WordVectors.fit(sections, TrainingConfig(min_count, epochs, partitions))
    return catalog.publish("word_vectors", model.table)
