"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the dataset catalog directory,
which also contains ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns. See the operators in ``petrilab.llm`` for how nulls, ties and duplicate rows are
handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from petrilab.llm.decontamination import drop_contaminated
from petrilab.llm.line_dedup import remove_common_blocks
from petrilab.llm.queries import build_packing_plan
from petrilab.llm.resampling import filter_by_resampling
from petrilab.llm.simhash import drop_near_duplicates
from petrilab.settings import shuffle_cleanup
from petrilab.sources.collection import DatasetCatalog
from petrilab.workspace import PARQUET_OPTIONS, create_scratch_folder, scratch_scope


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use importance resampling to select documents similar to those labelled high quality."""
    return filter_by_resampling(docs, DatasetCatalog(spark, sf_dir).load("labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and recompute ``n_chars``."""
    deduped_df = remove_common_blocks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, DatasetCatalog(spark, sf_dir).load("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the catalog's ``documents`` dataset.

    Each stage is checkpointed to shared storage as Parquet, so losing an executor recomputes at
    most one stage, and a stage's intermediate tables are released before the next one starts.
    """
    docs = DatasetCatalog(spark, sf_dir).load("documents")
    tmp_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(), shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.options(**PARQUET_OPTIONS).parquet(
                f"{tmp_dir}/{name}"
            )
        docs = spark.read.parquet(f"{tmp_dir}/{name}")
    return docs
