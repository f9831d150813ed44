"""A catalog of named datasets and models in a shared directory."""

import logging
import re
import uuid
from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from petrilab.filesystem import HadoopPath
from petrilab.sources.editions import VersionLog
from petrilab.sources.formats import READ_OPTIONS, scan_table
from petrilab.sources.tables import VersionedTable
from petrilab.workspace import materialize, get_shared_folder

logger = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLReadable)

_DATASET_NAME_PATTERN = re.compile(r"[^\W_][\w-]*")


class UnknownDatasetError(LookupError):
    """Raised when the catalog has no dataset with the requested name."""


class DatasetCatalog:
    """A catalog of the datasets stored under ``root``.

    A dataset is either a :class:`VersionedTable` published at ``root/name``, or an externally
    written file or directory at ``root/name.parquet``, ``.orc``, ``.json`` or ``.csv``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def names(self) -> list[str]:
        entries = (
            entry.partition(".") for entry in HadoopPath(self.spark, self.root).names()
        )
        stems = {
            name for name, _, extension in entries if extension in ("", *READ_OPTIONS)
        }
        return sorted(filter(_DATASET_NAME_PATTERN.fullmatch, stems))

    def address(self, name: str) -> str:
        if not _DATASET_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} is no dataset name: use letters, digits and inner '_' or '-'"
            )
        return f"{self.root}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.address(name))

    def load(self, name: str, schema: str | None = None) -> DataFrame:
        """Load the dataset ``name``.

        Versioned tables use the schema they were published with. Plain files are read with
        ``schema``, or with an inferred schema if none is given.
        """
        path = self.address(name)
        if HadoopPath(self.spark, path).exists() and self.table(name).exists():
            return self.table(name).read()
        for file_format in READ_OPTIONS:
            if HadoopPath(self.spark, f"{path}.{file_format}").exists():
                return scan_table(
                    self.spark, f"{path}.{file_format}", file_format, schema
                )
        available = ", ".join(self.names()) or "nothing"
        raise UnknownDatasetError(
            f"no dataset named {name!r} in {self.root}, which holds {available}"
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a new version of the dataset ``name`` and read it back from storage."""
        table = self.table(name)
        table.replace(df, partition_by=partition_by, file_format=file_format)
        logger.info("published %s", self.address(name))
        return table.read()

    def quarantine(self, name: str, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Publish rows with a non-null ``problem`` as the dataset ``name``; return the valid rows.

        The report contains ``id_cols`` and ``problem``. ``df`` is computed only once.
        """
        df = materialize(df)
        self.report_problems(name, df, id_cols)
        return df.filter(col("problem").isNull()).drop("problem")

    def report_problems(self, name: str, df: DataFrame, id_cols: Sequence[str]) -> None:
        """Publish ``id_cols`` and ``problem`` for the rows where ``problem`` is not null."""
        self.publish(
            name, df.filter(col("problem").isNotNull()).select(*id_cols, "problem")
        )

    def sql(self, text: str, **tables: DataFrame) -> DataFrame:
        """Run a SQL query, resolving table names against ``tables`` and this catalog's datasets.

        The names are bound as CTEs, so no temporary views are left in the session catalog.
        """
        identifiers = set(re.findall(r"\w+", text.lower())) | set(
            _DATASET_NAME_PATTERN.findall(text.lower())
        )
        dataset_names = [
            name for name in self.names() if name.lower() in identifiers - set(tables)
        ]
        tables = {**{name: self.load(name) for name in dataset_names}, **tables}
        if not tables:
            return self.spark.sql(text)
        ctes = ", ".join(
            f"`{name}` AS (TABLE {{t{i}}})" for i, name in enumerate(tables)
        )
        query = text.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        table_args = {f"t{i}": df for i, df in enumerate(tables.values())}
        return self.spark.sql(f"WITH {ctes} (\n{query}\n)", **table_args)

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a fitted MLlib model as a new version of ``name``."""
        version_log = VersionLog(self.spark, self.address(name))
        previous_version = version_log.latest()
        data_dir = version_log.new_folder()
        model.save(version_log.address(data_dir))
        version_log.publish(
            {"model": type(model).__name__, "folders": [data_dir]},
            after=previous_version,
        )
        logger.info("saved %s", version_log.root)

    def load_model(self, name: str, model_class: type[Model]) -> Model:
        version_log = VersionLog(self.spark, self.address(name))
        return model_class.load(
            version_log.address(version_log.current()["folders"][0])
        )


def resolve_job_output(
    spark: SparkSession, output: str | None, job_name: str
) -> DatasetCatalog:
    """Return a job's output catalog, at ``output`` or else a new directory in shared storage."""
    return DatasetCatalog(
        spark, output or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )
