"""Models for the ``cars`` dataset. Null, NaN and infinite measures are treated as missing."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from petrilab.functions.draws import seeded_int, seeded_normal
from petrilab.functions.numbers import is_finite
from petrilab.models.classifiers import (
    TEST,
    TRAIN,
    fit_forest,
    fit_logistic,
    holdout_split,
    predict_labels,
    predict_probabilities,
)
from petrilab.models.components import PrincipalComponents
from petrilab.models.evaluation import accuracy, confusion_counts, roc_curves
from petrilab.models.linear import cross_validate_ridge, fit_linear
from petrilab.models.moments import filter_complete_rows
from petrilab.models.scaling import Standardizer
from petrilab.plans.datasets import load_dataset
from petrilab.sources.collection import resolve_job_output

MEASURES = ("displacement", "horsepower", "weight", "acceleration", "mpg")
MPG_FEATURES = ("model_year", "displacement", "horsepower", "weight", "acceleration")
RIDGE_PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0)


def seeded_random_columns(
    spark: SparkSession, root: str, normal_seed: int = 365, integer_seed: int = 4
) -> DataFrame:
    """Draw a normal value and one of -1, 0 or 1 for each car, deterministically from its id."""
    return load_dataset(spark, root, "cars").select(
        "car_id",
        seeded_normal("car_id", seed=normal_seed).alias("normal_draw"),
        seeded_int("car_id", low=-1, high=2, seed=integer_seed).alias("integer_draw"),
    )


def car_standardized_features(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Scale each measure to zero mean and unit variance, and publish ``car_scales`` for reuse."""
    cars = load_dataset(spark, root, "cars")
    standardizer = Standardizer.fit(cars, MEASURES)
    resolve_job_output(spark, output, "car-scales").publish(
        "car_scales", standardizer.to_table(spark)
    )
    return cars.select(
        "car_id", *[standardizer.z_score(m).alias(f"z_{m}") for m in MEASURES]
    )


def car_principal_components(
    spark: SparkSession, root: str, output: str | None = None, k: int = 2
) -> DataFrame:
    """Project the cars with no missing measures onto the first ``k`` principal components.

    The components and their explained variance ratios are published as ``car_components``.
    """
    cars = filter_complete_rows(load_dataset(spark, root, "cars"), MEASURES)
    model = PrincipalComponents.fit(cars, MEASURES, k)
    resolve_job_output(spark, output, "car-components").publish(
        "car_components", model.to_table(spark)
    )
    return cars.select("car_id", *model.projections())


def mpg_least_squares(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Predict mpg by least squares regression for each car with no missing features.

    ``in_fit`` flags the cars with a known mpg, which form the training set. The intercept and
    coefficients are published as ``mpg_coefficients``.
    """
    cars = filter_complete_rows(load_dataset(spark, root, "cars"), MPG_FEATURES)
    model = fit_linear(cars, MPG_FEATURES, "mpg")
    if model:
        resolve_job_output(spark, output, "mpg-model").publish(
            "mpg_coefficients", model.to_table(spark)
        )
    prediction = model.prediction() if model else lit(None).cast("double")
    return cars.select(
        "car_id", is_finite("mpg").alias("in_fit"), prediction.alias("predicted_mpg")
    )


def mpg_ridge_cross_validation(
    spark: SparkSession,
    root: str,
    penalties: Sequence[float] = RIDGE_PENALTIES,
    folds: int = 5,
) -> DataFrame:
    """Return the mpg model's cross-validation error for each ridge penalty, flagging the best."""
    cars = load_dataset(spark, root, "cars")
    return cross_validate_ridge(
        cars, MPG_FEATURES, "mpg", penalties, col("car_id"), folds
    )


def origin_logistic_classifier(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Predict each origin's ``probability`` by logistic regression for cars with all measures.

    Saves ``origin_logistic_model`` and publishes its test accuracy as ``origin_logistic_accuracy``.
    """
    cars = _load_cars_with_split(spark, root)
    model = fit_logistic(cars.filter(col("split") == TRAIN), MEASURES, "origin")
    _publish_classifier(model, cars, output, "origin_logistic")
    return predict_probabilities(model, cars, "candidate_origin").select(
        "car_id", "candidate_origin", "split", "probability"
    )


def origin_random_forest(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Predict the origin of each car with no missing measures using a random forest.

    Saves ``origin_forest_model`` and publishes its test accuracy as ``origin_forest_accuracy``.
    """
    cars = _load_cars_with_split(spark, root)
    model = fit_forest(cars.filter(col("split") == TRAIN), MEASURES, "origin")
    _publish_classifier(model, cars, output, "origin_forest")
    predictions = predict_labels(model, cars, "predicted_origin")
    return predictions.select("car_id", "split", "predicted_origin")


def origin_roc_curves(spark: SparkSession, root: str) -> DataFrame:
    """Compute the logistic model's one-vs-rest ROC curve for each origin on the test split."""
    cars = _load_cars_with_split(spark, root)
    model = fit_logistic(cars.filter(col("split") == TRAIN), MEASURES, "origin")
    scored = predict_probabilities(
        model, cars.filter(col("split") == TEST), "candidate_origin"
    )
    is_positive = col("origin") == col("candidate_origin")
    return roc_curves(scored, "candidate_origin", "probability", is_positive)


def _load_cars_with_split(spark: SparkSession, root: str) -> DataFrame:
    cars = filter_complete_rows(load_dataset(spark, root, "cars"), MEASURES)
    return cars.withColumn("split", holdout_split("car_id", "origin"))


def _publish_classifier(
    model: PipelineModel | None, cars: DataFrame, output: str | None, name: str
) -> None:
    catalog = resolve_job_output(cars.sparkSession, output, name)
    if model:
        catalog.save_model(f"{name}_model", model)
    test_predictions = predict_labels(
        model, cars.filter(col("split") == TEST), "predicted"
    )
    catalog.publish(
        f"{name}_accuracy",
        accuracy(confusion_counts(test_predictions, "origin", "predicted")),
    )
