"""Test models on degenerate input: one class, zero variance, collinear features, few points."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from petrilab.models import areas, classifiers, word_vectors
from petrilab.models.areas import cluster_points
from petrilab.models.clustering import cluster_documents
from petrilab.models.components import PrincipalComponents
from petrilab.models.evaluation import roc_curves
from petrilab.models.linear import cross_validate_ridge, fit_linear
from petrilab.models.moments import compute_moments
from petrilab.models.scaling import Standardizer
from petrilab.models.scoring import DenseNetwork, score_batches
from petrilab.models.topics import TopicModel, fit_topical_vocabulary
from petrilab.models.word_vectors import TrainingConfig, WordVectors
from petrilab.sources.literals import create_literal_df
from tests.support import assert_rows, measure_shuffle_bytes, collect_tuples


def make_documents(spark, *texts):
    rows = [(doc_id, text.split()) for doc_id, text in enumerate(texts)]
    return create_literal_df(spark, rows, "id int, words array<string>")


def test_moments_are_numerically_stable_with_large_offset(spark):
    values = 1e9 + np.random.default_rng(0).normal(size=(500, 2))
    moments = compute_moments(
        create_literal_df(spark, values.tolist(), "a double, b double"), ["a", "b"]
    )
    np.testing.assert_allclose(moments.covariance, np.cov(values.T, ddof=0), rtol=1e-9)


def test_least_squares_with_collinear_and_constant_features(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "2 * id AS b", "0.1D AS c", "3 * id + 1 AS y"
    )
    model = fit_linear(df, ["a", "b", "c"], "y")
    assert_rows(df.select(model.prediction() - col("y")), [(0.0,)] * 50)
    intercept_only = fit_linear(df.limit(1), ["a", "c"], "y")
    assert (intercept_only.intercept, intercept_only.coefficients) == (
        1,
        {"a": 0, "c": 0},
    )


def test_cross_validation_returns_no_rows_when_folds_are_empty(spark):
    df = spark.range(0, 50, 5).selectExpr("id", "id * id AS y")
    assert collect_tuples(cross_validate_ridge(df, ["id"], "y", [0.0], col("id"))) == []


def test_zero_variance_features_standardize_to_zero(spark):
    df = spark.range(3, numPartitions=3).selectExpr(
        "id AS a", "0.1D AS c", "double(NULL) AS n"
    )
    z_scores = map(Standardizer.fit(df, df.columns).z_score, df.columns)
    assert_rows(df.select(*z_scores), [(z, 0.0, None) for z in (-1.0, 0.0, 1.0)])
    projections = PrincipalComponents.fit(df, ["c", "a"], 2).projections()
    assert_rows(df.select(*projections), [(z, 0.0) for z in (-1.0, 0.0, 1.0)])


@pytest.mark.parametrize("fit", [classifiers.fit_logistic, classifiers.fit_forest])
@pytest.mark.parametrize(
    "examples",
    [[(1.0, "a")], [(1.0, "a"), (2.0, "a")], [(0.1, "a")] * 30 + [(0.1, "b")]],
    ids=["one row", "one class", "no spread"],
)
def test_classifiers_predict_majority_class_on_degenerate_input(spark, fit, examples):
    df = create_literal_df(spark, examples, "x double, kind string")
    predictions_df = classifiers.predict_labels(fit(df, ["x"], "kind"), df, "guess")
    assert_rows(predictions_df.select("guess"), [("a",)] * len(examples))


def test_single_class_has_probability_one(spark):
    df = create_literal_df(spark, [(1.0, "a"), (2.0, None)], "x double, kind string")
    probabilities_df = classifiers.predict_probabilities(
        classifiers.fit_logistic(df, ["x"], "kind"), df, "c"
    )
    assert_rows(probabilities_df.select("c", "probability"), [("a", 1.0)] * 2)


@pytest.mark.parametrize(
    "positions",
    [
        [(3.0, 4.0)],
        [(0.0, 0.0), (1e-7, 0.0), (50.0, 9.0)],
        [(0.1**n, 0.0) for n in range(12)],
    ],
)
def test_at_most_k_distinct_points_get_separate_clusters(spark, positions):
    points_df = create_literal_df(spark, positions * 5, "a double, b double")
    clustered = collect_tuples(cluster_points(points_df, "a", "b", k=12).distinct())
    assert len(clustered) == len({row[2] for row in clustered}) == len(positions)
    assert all(row[:2] == pytest.approx(row[3:]) for row in clustered)


def test_extreme_outlier_does_not_merge_other_clusters(spark):
    blobs = [(x + jitter / 100, 0.0) for x in range(3) for jitter in range(10)]
    points_df = create_literal_df(spark, [*blobs, (1e6, 0.0)], "a double, b double")
    sizes_df = cluster_points(points_df, "a", "b", k=4).groupBy("cluster").count()
    assert sorted(n for _, n in collect_tuples(sizes_df)) == [1, 10, 10, 10]


@pytest.mark.parametrize(
    "texts", [["one"], ["all the same"] * 20, [f"w{n}" for n in range(20)]]
)
def test_text_models_on_corpora_without_topical_words(spark, texts):
    corpus_df = make_documents(spark, *texts)
    topic_mixes = TopicModel.fit(corpus_df, k=3, passes=2).mixes(corpus_df).collect()
    assert [sum(row.topic_mix) for row in topic_mixes] == pytest.approx(
        [1] * len(texts)
    )
    assert len(collect_tuples(cluster_documents(corpus_df, k=3, starts=1))) == len(
        texts
    )


@pytest.mark.parametrize(("text", "known"), [("too few words", 0), ("a a a a a b", 5)])
def test_word_vectors_with_tiny_vocabulary(spark, text, known):
    corpus_df = make_documents(spark, text, "")
    embedding = WordVectors.fit(corpus_df, TrainingConfig(dimensions=4))
    embedded = sorted(collect_tuples(embedding.embed(corpus_df, "id", dimensions=4)))
    assert [row[:3] for row in embedded] == [(0, len(text.split()), known), (1, 0, 0)]
    assert [(len(row[3]), any(row[3])) for row in embedded] == [
        (4, known > 0),
        (4, False),
    ]


def test_means_do_not_shuffle_word_vectors_per_document(spark, as_if_large):
    vectors = np.random.default_rng(0).normal(size=(200, 100))
    rows = [(f"w{i}", 1000, vector) for i, vector in enumerate(vectors.tolist())]
    vectors_df = create_literal_df(
        spark, rows, "word string, occurrences bigint, vector array<double>"
    )
    words_expr = "transform(sequence(0, 19), n -> concat('w', (id + n) % 200)) AS words"
    means_df = WordVectors(vectors_df).means(
        spark.range(2000).selectExpr("id", words_expr), "id"
    )
    assert measure_shuffle_bytes(means_df) < 2 * 2000 * vectors[0].nbytes
    expected = [
        np.roll(vectors, -i, axis=0)[:20].mean(axis=0).tolist() for i in range(2000)
    ]
    assert_rows(means_df, [(i, 20, mean) for i, mean in enumerate(expected)])


def test_embed_shuffles_about_one_vector_per_document(spark, as_if_large):
    vectors_df = spark.range(200).selectExpr(
        "concat('w', id) AS word",
        "1000L AS occurrences",
        "array_repeat(1D, 100) AS vector",
    )
    words_expr = "transform(sequence(0, 19), n -> concat('w', (id + n) % 200)) AS words"
    embedded_df = WordVectors(vectors_df).embed(
        spark.range(2000).selectExpr("id", words_expr), "id", 100
    )
    assert measure_shuffle_bytes(embedded_df) < 2 * 2000 * 100 * 8
    assert_rows(embedded_df, [(i, 20, 20, [1.0] * 100) for i in range(2000)])


def test_means_aggregate_by_key_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "WORDS_PER_BLOCK", 8)
    rows = [("a", 5, [3.0, 0.0]), ("b", 5, [0.0, 6.0])]
    vectors_df = create_literal_df(
        spark, rows, "word string, occurrences bigint, vector array<float>"
    )
    texts = [
        ("x", ["a", "a", "c"]),
        ("x", ["b"]),
        (None, ["b"]),
        ("y", ["c"]),
        ("z", None),
    ] * 9
    corpus_df = create_literal_df(spark, texts, "name string, words array<string>")
    expected = [("x", 27, [2.0, 2.0]), (None, 9, [0.0, 6.0])]
    assert_rows(WordVectors(vectors_df).means(corpus_df, "name"), expected)


def test_long_document_tokens_are_not_shuffled_as_strings(spark, as_if_large):
    vectors_df = spark.range(50).selectExpr(
        "concat('word', id) AS word", "array(double(id)) AS vector"
    )
    words_expr = (
        "transform(sequence(1, 2000), n -> concat('word', (id + n) % 100)) AS words"
    )
    embedded_df = WordVectors(vectors_df).embed(
        spark.range(100).selectExpr("id", words_expr), "id", 1
    )
    assert measure_shuffle_bytes(embedded_df) < 5 * 100 * 2000
    assert_rows(embedded_df, [(i, 2000, 1000, [12.25]) for i in range(100)])


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_vectors_are_shuffled_in_original_precision(spark, as_if_large, precision):
    vector = np.random.default_rng(0).normal(size=100).astype(precision)
    vocab_df = spark.range(512).selectExpr("concat('w', id) AS word")
    words_expr = "transform(sequence(0, 511), n -> concat('w', n)) AS words"
    embedding = WordVectors(
        vocab_df.withColumn("vector", lit(vector.tolist())).checkpoint()
    )
    means_df = embedding.means(spark.range(1).selectExpr("id", words_expr), "id")
    assert measure_shuffle_bytes(means_df) < 3 * 512 * vector.nbytes
    assert_rows(means_df, [(0, 512, vector.tolist())], tolerance=1e-13)


@pytest.mark.parametrize(("n_words", "n_different"), [(64, 1000), (256, 10)])
def test_means_are_independent_of_block_boundaries(
    spark, monkeypatch, n_words, n_different
):
    monkeypatch.setattr(word_vectors, "WORDS_PER_BLOCK", n_words)
    monkeypatch.setattr(word_vectors, "DIFFERENT_WORDS_PER_BLOCK", n_different)
    rng = np.random.default_rng(0)
    vectors = {f"w{i}": rng.normal(size=3).tolist() for i in range(30)}
    choices = [*vectors, "unheard", "", None]
    texts = [rng.choice(choices, n).tolist() for n in [*range(12), 300] * 8]
    vectors_df = create_literal_df(
        spark, vectors.items(), "word string, vector array<double>"
    )
    corpus_df = create_literal_df(
        spark, enumerate(texts), "id int, words array<string>"
    ).repartition(2)
    known_vectors = [
        [vectors[word] for word in text if word in vectors] for text in texts
    ]
    expected = [
        (i, len(x), np.mean(x, axis=0).tolist())
        for i, x in enumerate(known_vectors)
        if x
    ]
    assert_rows(WordVectors(vectors_df).means(corpus_df, "id"), expected)


def test_roc_points_count_rows_at_or_above_each_threshold(spark):
    scores = [("a", 0.9, True), ("a", 0.5, True), ("a", 0.5, False), ("a", 0.1, False)]
    df = create_literal_df(
        spark, [*scores, ("b", 0.3, False)], "label string, p double, hit boolean"
    )
    expected = [("a", 0.9, 0.0, 0.5), ("a", 0.5, 0.5, 1.0), ("a", 0.1, 1.0, 1.0)]
    assert_rows(
        roc_curves(df, "label", "p", col("hit")), [*expected, ("b", 0.3, 1.0, None)]
    )


def test_large_vocabulary_is_not_truncated(spark):
    words_expr = (
        "transform(sequence(1, 50), n -> concat('w', id DIV 3, 'x', n)) AS words"
    )
    corpus_df = spark.range(3 * 6000).selectExpr(
        "id", words_expr, "string(id DIV 3 % 2) AS kind"
    )
    sample_df = corpus_df.filter("id % 180 = 0")

    vectorized = (
        fit_topical_vocabulary(corpus_df)
        .transform(sample_df)
        .select("counts")
        .collect()
    )
    assert vectorized[0].counts.size > 2**18
    assert {row.counts.values.sum() for row in vectorized} == {50}
    model = classifiers.fit_text_classifier(corpus_df.filter("id % 3 = 0"), "kind")
    scored = (
        model.transform(sample_df)
        .select("features", "kind", "predicted_label")
        .collect()
    )
    assert {(x.features.values.sum(), x.kind == x.predicted_label) for x in scored} == {
        (50, True)
    }


def test_topic_model_trains_on_every_document_in_single_pass(spark):
    corpus_df = spark.range(6000).selectExpr(
        "id", "array(concat('w', id DIV 3)) AS words"
    )
    term_counts = (
        TopicModel.fit(corpus_df, k=2, passes=1)
        .topics.topicsMatrix()
        .toArray()
        .sum(axis=1)
    )
    assert term_counts.sum() == pytest.approx(
        6000
    ) and term_counts.min() == pytest.approx(3)


def test_topic_model_is_independent_of_partitioning(spark):
    words_expr = "transform(sequence(1, 60), n -> concat('w', id % 4, 'x', (id + n) % 89)) AS words"

    def fit_topic_mixes(num_partitions):
        corpus_df = spark.range(0, 400, 1, num_partitions).selectExpr("id", words_expr)
        out_of_vocab_df = spark.range(400, 401).selectExpr(
            "id", "array('unheard') AS words"
        )
        return TopicModel.fit(corpus_df, k=4, passes=5).mixes(
            corpus_df.union(out_of_vocab_df)
        )

    baseline = sorted(collect_tuples(fit_topic_mixes(1)))
    assert_rows(
        fit_topic_mixes(3).drop("top_topic"),
        [row[:2] for row in baseline],
        tolerance=1e-5,
    )
    assert baseline[400] == (400, [0.25] * 4, 0)
    assert (
        len({(doc_id % 4, top_topic) for doc_id, _, top_topic in baseline[:400]}) == 4
    )


def test_cluster_points_raises_when_centroids_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(areas, "_MAX_ITERATIONS", 2)
    points_df = spark.range(20).selectExpr("double(id) AS a", "0D AS b")
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_points(points_df, "a", "b", k=2, tolerance=-1, starts=1)


def test_score_batches_accepts_custom_model(spark):
    vectors = [
        (1, [1.0, 2.0]),
        (2, None),
        (3, [1.0]),
        (4, [None, 1.0]),
        (5, [3.0, 4.0]),
    ]
    df = create_literal_df(spark, vectors, "id int, v array<float>")

    def load_model():
        return lambda matrix: {"total": matrix.sum(axis=1)}

    scored_df = score_batches(df.repartition(5), "v", 2, load_model, "total double")
    assert_rows(scored_df, [(1, 3.0), (2, None), (3, None), (4, None), (5, 7.0)])


def test_dense_network_serialization_round_trip():
    network = DenseNetwork(
        [np.eye(2), np.array([[1.0, 0.0], [0.0, 2.0]])], [np.ones(2), np.zeros(2)]
    )
    scores = DenseNetwork.from_bytes(network.to_bytes())(np.array([[-5.0, 0.0]]))
    assert (*scores["predicted_class"], *scores["probability"]) == (
        1,
        1 / (1 + np.exp(-2)),
    )
