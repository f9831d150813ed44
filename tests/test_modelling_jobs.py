"""Test the car models, confidence intervals and vector search against NumPy references."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from petrilab.models.classifiers import predict_labels
from petrilab.models.scaling import Standardizer
from petrilab.plans.figures.charts import crash_mean_intervals
from petrilab.plans.modelling import cars, vectors
from petrilab.sources.collection import DatasetCatalog
from petrilab.sources.literals import create_literal_df
from tests import brute_force
from tests.support import assert_rows, read_table_rows, collect_tuples

parametrize_nonempty_roots = pytest.mark.parametrize(
    "root", ["sample", "awkward"], indirect=True
)


def read_complete_cars(root, columns):
    rows = [
        row
        for row in read_table_rows(root, "cars")
        if brute_force.is_finite(*map(row.get, columns))
    ]
    return rows, np.array([[row[name] for name in columns] for row in rows], float)


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def expected_split(car):
    return (
        "unlabelled"
        if car["origin"] is None
        else "train" if car["car_id"] % 5 else "test"
    )


@pytest.mark.parametrize(
    "job",
    [
        cars.mpg_least_squares,
        cars.mpg_ridge_cross_validation,
        cars.car_principal_components,
        cars.origin_logistic_classifier,
        cars.origin_random_forest,
        cars.origin_roc_curves,
        vectors.approx_nearest_vectors,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert collect_tuples(job(spark, empty)) == []


@parametrize_nonempty_roots
def test_least_squares(spark, root, tmp_path):
    _, train_data = read_complete_cars(root, [*cars.MPG_FEATURES, "mpg"])
    weights = np.linalg.lstsq(with_intercept(train_data[:, :-1]), train_data[:, -1])[0]
    rows, features = read_complete_cars(root, cars.MPG_FEATURES)
    expected = [
        (row["car_id"], brute_force.is_finite(row["mpg"]), predicted)
        for row, predicted in zip(rows, with_intercept(features) @ weights)
    ]
    assert_rows(cars.mpg_least_squares(spark, root, str(tmp_path)), expected)
    coefficients_df = DatasetCatalog(spark, tmp_path).load("mpg_coefficients")
    assert_rows(
        coefficients_df, zip(["intercept", *cars.MPG_FEATURES], weights), tolerance=1e-7
    )


@parametrize_nonempty_roots
def test_ridge_cross_validation(spark, root):
    rows, values = read_complete_cars(root, [*cars.MPG_FEATURES, "mpg"])
    folds = np.array([row["car_id"] % 5 for row in rows])
    features = with_intercept(values[:, :-1])
    mpg = values[:, -1]

    def held_out_rmse(penalty, fold):
        train = folds != fold
        shrinkage = np.diag(
            features[train].std(axis=0) * np.sqrt(penalty * train.sum())
        )
        system = np.vstack([features[train], shrinkage]), np.append(
            mpg[train], np.zeros(6)
        )
        errors = features[~train] @ np.linalg.lstsq(*system)[0] - mpg[~train]
        return float(np.sqrt(np.mean(errors**2)))

    scores = {
        p: [held_out_rmse(p, fold) for fold in range(5)] for p in (0, 0.01, 0.1, 1, 10)
    }
    result = collect_tuples(cars.mpg_ridge_cross_validation(spark, root))
    assert sorted(row[0] for row in result) == list(scores)
    for penalty, fold_rmse, mean_rmse, is_best in result:
        assert [*fold_rmse, mean_rmse] == pytest.approx(
            [*scores[penalty], np.mean(scores[penalty])]
        )
        assert is_best == (penalty == min(scores, key=lambda p: np.mean(scores[p])))


@parametrize_nonempty_roots
def test_principal_components(spark, root, tmp_path):
    rows, values = read_complete_cars(root, cars.MEASURES)
    z_scores = (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)
    _, singular_values, components = np.linalg.svd(z_scores, full_matrices=False)
    components = np.array([c * np.sign(c[np.abs(c).argmax()]) for c in components[:2]])
    expected = [
        (row["car_id"], *projected)
        for row, projected in zip(rows, z_scores @ components.T)
    ]
    assert_rows(cars.car_principal_components(spark, root, str(tmp_path)), expected)
    explained_variance_df = (
        DatasetCatalog(spark, tmp_path)
        .load("car_components")
        .select("component", "variance_share")
    )
    assert_rows(
        explained_variance_df.distinct(),
        zip((1, 2), singular_values**2 / (singular_values**2).sum()),
    )


def test_confidence_intervals_contain_state_means(spark, root):
    totals = defaultdict(list)
    for row in read_table_rows(root, "crash_rates"):
        totals[row["abbrev"]] += filter(brute_force.is_finite, [row["total"]])
    rows = collect_tuples(crash_mean_intervals(spark, root))
    assert sorted(row[:2] for row in rows) == sorted(
        (state, len(values)) for state, values in totals.items() if state is not None
    )
    for state, n, mean, low, high in rows:
        values = totals[state]
        assert mean == (pytest.approx(np.mean(values)) if values else None)
        if n < 2:
            assert low is None and high is None
        else:
            assert min(values) - 1e-9 <= low <= mean <= high <= max(values) + 1e-9
        if n >= 30:
            std_error = np.std(values, ddof=1) / np.sqrt(n)
            assert (mean - low, high - mean) == pytest.approx(
                [1.96 * std_error] * 2, abs=0.5 * std_error
            )


def test_saved_standardizer_scales_new_cars(spark, sample, tmp_path):
    cars.car_standardized_features(spark, sample, str(tmp_path))
    standardizer = Standardizer.from_table(
        DatasetCatalog(spark, tmp_path).load("car_scales")
    )
    _, mpg = read_complete_cars(sample, ["mpg"])
    scaled_df = create_literal_df(spark, [(30.0,)], "mpg double").select(
        standardizer.z_score("mpg")
    )
    assert_rows(scaled_df, [((30 - mpg.mean()) / mpg.std(ddof=1),)])


@parametrize_nonempty_roots
def test_logistic_probabilities_match_gradient_descent_optimum(spark, root, tmp_path):
    rows, values = read_complete_cars(root, cars.MEASURES)
    splits = np.array([expected_split(row) for row in rows])
    train = splits == "train"
    origins = sorted({row["origin"] for row in rows if expected_split(row) == "train"})
    targets = np.array(
        [[row["origin"] == origin for origin in origins] for row in rows]
    )
    features = with_intercept(
        (values - values[train].mean(axis=0)) / values[train].std(axis=0, ddof=1)
    )

    weights = np.zeros((6, len(origins)))
    for _ in range(4000):
        exp_logits = np.exp(features @ weights)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = features[train].T @ (probabilities - targets)[train] / train.sum()
        gradient[1:] += 2 * 0.005 * weights[1:]
        weights -= 0.5 * gradient

    result = collect_tuples(cars.origin_logistic_classifier(spark, root, str(tmp_path)))
    expected = {
        (row["car_id"], origin, expected_split(row)): probability
        for row, class_probabilities in zip(rows, probabilities)
        for origin, probability in zip(origins, class_probabilities)
    }
    assert len(result) == len(expected)
    assert {row[:3]: row[3] for row in result} == pytest.approx(expected, rel=0.002)
    correct = (probabilities.argmax(axis=1) == targets.argmax(axis=1))[splits == "test"]
    accuracy_df = DatasetCatalog(spark, tmp_path).load("origin_logistic_accuracy")
    assert_rows(accuracy_df, [(len(correct), correct.mean())], 0.005)


@parametrize_nonempty_roots
def test_roc_curves_are_monotonic_with_auc_above_chance(spark, root):
    curves = (
        cars.origin_roc_curves(spark, root)
        .toPandas()
        .sort_values("threshold", ascending=False)
    )
    assert curves["candidate_origin"].nunique() == 3
    for _, curve in curves.groupby("candidate_origin"):
        fpr = curve["false_positive_rate"]
        tpr = curve["true_positive_rate"]
        assert fpr.is_monotonic_increasing and tpr.is_monotonic_increasing
        assert (fpr.iloc[-1], tpr.iloc[-1]) == (1, 1)
        assert (tpr * fpr.diff()).sum() > 0.6


@parametrize_nonempty_roots
def test_random_forest_beats_majority_baseline_and_can_be_loaded(spark, root, tmp_path):
    rows, values = read_complete_cars(root, cars.MEASURES)
    result = collect_tuples(cars.origin_random_forest(spark, root, str(tmp_path)))
    assert sorted(row[:2] for row in result) == sorted(
        (r["car_id"], expected_split(r)) for r in rows
    )

    predicted = {car_id: origin for car_id, _, origin in result}
    majority_class = Counter(
        r["origin"] for r in rows if expected_split(r) == "train"
    ).most_common(1)[0][0]
    held_out = [row for row in rows if expected_split(row) == "test"]
    accuracy = np.mean([predicted[row["car_id"]] == row["origin"] for row in held_out])
    assert (
        accuracy
        >= np.mean([majority_class == row["origin"] for row in held_out]) + 0.15
    )

    catalog = DatasetCatalog(spark, tmp_path)
    assert_rows(catalog.load("origin_forest_accuracy"), [(len(held_out), accuracy)])
    new_car_df = create_literal_df(
        spark, values[:1], ", ".join(f"{m} double" for m in cars.MEASURES)
    )
    model = catalog.load_model("origin_forest_model", PipelineModel)
    rescored_df = predict_labels(model, new_car_df, "origin")
    assert rescored_df.first().origin == predicted[rows[0]["car_id"]]


@parametrize_nonempty_roots
def test_nearest_vectors_approximate_exact_top_k(spark, root):
    valid_vectors = {
        row["vec_id"]: vector
        for row in read_table_rows(root, "embeddings")
        if len(vector := row["embedding"] or []) == 64
        and brute_force.is_finite(*vector)
        and any(vector)
    }
    unit_vectors = brute_force.normalize_rows(np.array(list(valid_vectors.values())))
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    id_to_index = {vec_id: index for index, vec_id in enumerate(valid_vectors)}

    neighbours = defaultdict(list)
    actual = sorted(collect_tuples(vectors.approx_nearest_vectors(spark, root)))
    for vec_id, rank, neighbour_id, similarity in actual:
        neighbours[vec_id].append((-similarity, neighbour_id))
        assert rank == len(neighbours[vec_id])
        assert similarity == pytest.approx(
            cosines[id_to_index[vec_id], id_to_index[neighbour_id]], abs=1e-9
        )
    assert {
        vec_id: len(ranked) for vec_id, ranked in neighbours.items()
    } == dict.fromkeys(valid_vectors, 10)
    assert all(ranked == sorted(set(ranked)) for ranked in neighbours.values())
    assert (
        np.mean([row[-1] for row in actual]) >= np.sort(cosines)[:, -10:].mean() - 0.03
    )
