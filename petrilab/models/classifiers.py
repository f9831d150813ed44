"""MLlib classification pipelines that map raw columns to a predicted label.

A fitted pipeline includes all preprocessing, so a saved model can score new rows in any later
session. The ``fit_*`` functions return None if there are no labelled rows.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    IndexToString,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, map_from_arrays, when

from petrilab.models.features import make_count_vectorizer, make_term_hasher

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def holdout_split(id_col: str, label: str, test_every: int = 5) -> Column:
    """Return each row's split.

    This is ``unlabelled`` if the label is null, ``test`` if the id is divisible by ``test_every``,
    and ``train`` otherwise.
    """
    is_test = col(id_col) % test_every == 0
    return when(col(label).isNull(), UNLABELLED).when(is_test, TEST).otherwise(TRAIN)


def fit_logistic(
    rows: DataFrame, features: Sequence[str], label: str, penalty: float = 0.005
) -> PipelineModel | None:
    """Fit multinomial logistic regression on the standardized ``features``.

    Minimises the mean negative log-likelihood plus ``penalty`` times the weights' squared L2 norm.
    """
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        LogisticRegression(
            family="multinomial",
            regParam=2 * penalty,
            standardization=False,
            tol=1e-8,
            maxIter=200,
        ),
    ]
    return _fit_pipeline(rows.select(*features, label), label, stages)


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 20,
    depth: int = 6,
    seed: int = 0,
) -> PipelineModel | None:
    """Fit a random forest on the numeric ``features``."""
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed),
    ]
    return _fit_pipeline(rows.select(*features, label), label, stages)


def fit_text_classifier(documents: DataFrame, label: str) -> PipelineModel | None:
    """Fit multinomial naive Bayes on each document's ``words``; training is non-iterative."""
    stages = [
        make_term_hasher(),
        make_count_vectorizer("features"),
        NaiveBayes(smoothing=0.3),
    ]
    return _fit_pipeline(documents.select("words", label), label, stages)


def predict_labels(
    model: PipelineModel | None, rows: DataFrame, output_col: str
) -> DataFrame:
    """Add the predicted label as ``output_col``, which is null if ``model`` is None."""
    if model is None:
        return rows.withColumn(output_col, lit(None).cast("string"))
    return model.transform(rows).select(
        *rows.columns, col("predicted_label").alias(output_col)
    )


def predict_probabilities(
    model: PipelineModel | None, rows: DataFrame, output_col: str
) -> DataFrame:
    """Return one row per input row and class, with the label in ``output_col`` and ``probability``."""
    if model is None:
        scored_df = rows
        probabilities = create_map().cast("map<string, double>")
    else:
        labels = lit(model.stages[-1].getLabels())
        scored_df = model.transform(rows)
        probabilities = map_from_arrays(labels, vector_to_array("probability"))
    return scored_df.select(
        *rows.columns, explode(probabilities).alias(output_col, "probability")
    )


def _fit_pipeline(
    rows: DataFrame, label: str, stages: list[Estimator | Transformer]
) -> PipelineModel | None:
    labelled_df = rows.filter(col(label).isNotNull()).withColumnRenamed(
        label, "label_text"
    )
    indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(labelled_df)
    if not indexer.labels:
        return None
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=indexer.labels
    )
    return Pipeline(stages=[*stages, label_decoder]).fit(indexer.transform(labelled_df))
