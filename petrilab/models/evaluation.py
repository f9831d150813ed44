"""Evaluation metrics for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    try_divide,
    when,
)

from petrilab.functions.numbers import total
from petrilab.operators.ordering import add_running_totals
from petrilab.operators.partitioning import salted_join
from petrilab.workspace import materialize


def confusion_counts(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return the row count ``n`` for each non-null (``true_label``, ``predicted_label``) pair."""
    label_pairs = df.select(
        col(label_col).alias("true_label"), col(prediction_col).alias("predicted_label")
    )
    return (
        label_pairs.dropna()
        .groupBy("true_label", "predicted_label")
        .agg(count("*").alias("n"))
    )


def accuracy(confusion_df: DataFrame) -> DataFrame:
    """Aggregate confusion counts into one row of ``n_rows`` and ``accuracy`` (null if empty)."""
    n_correct = total(when(col("true_label") == col("predicted_label"), col("n")))
    return confusion_df.agg(
        total("n").alias("n_rows"), try_divide(n_correct, total("n")).alias("accuracy")
    )


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``precision``, ``recall`` and ``f1`` for each ``label``."""
    is_actual = col("label") == col("true_label")
    is_predicted = col("label") == col("predicted_label")
    labels = array_distinct(array("true_label", "predicted_label"))
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return (
        confusion_df.withColumn("label", explode(labels))
        .groupBy("label")
        .agg(
            total(when(is_actual & is_predicted, col("n"))).alias("tp"),
            total(when(~is_actual, col("n"))).alias("fp"),
            total(when(~is_predicted, col("n"))).alias("fn"),
        )
        .withColumns(
            {
                "precision": try_divide(tp, tp + fp),
                "recall": try_divide(tp, tp + fn),
                "f1": 2 * tp / (2 * tp + fp + fn),
            }
        )
    )


def roc_curves(
    df: DataFrame, label_col: str, score_col: str, is_positive: Column
) -> DataFrame:
    """Compute each label's exact ROC curve, using every distinct score as a ``threshold``.

    Rows scoring at or above the threshold are predicted positive. The true positive rate is null if
    the label has no positive rows, and the false positive rate is null if it has no negative rows.
    """
    counts = materialize(
        df.groupBy(label_col, col(score_col).alias("threshold")).agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    label_totals = counts.groupBy(label_col).agg(
        F.sum("positives").alias("p"), F.sum("negatives").alias("n")
    )
    running_total_cols = {"tp": "positives", "fp": "negatives"}
    roc_points = add_running_totals(
        counts, running_total_cols, [desc("threshold")], by=[label_col]
    )
    key_counts = counts.groupBy(label_col).count()
    return salted_join(
        roc_points, label_totals, [label_col], "threshold", key_counts=key_counts
    ).select(
        label_col,
        "threshold",
        try_divide("fp", "n").alias("false_positive_rate"),
        try_divide("tp", "p").alias("true_positive_rate"),
    )
