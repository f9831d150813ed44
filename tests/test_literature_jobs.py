"""Test non-SQL article jobs against brute-force implementations and model invariants."""

import hashlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from petrilab.models.classifiers import predict_labels
from petrilab.models.word_vectors import WordVectors
from petrilab.plans.literature import articles, corpus, learning
from petrilab.sources.collection import DatasetCatalog, UnknownDatasetError
from tests import brute_force
from tests.support import assert_rows, read_table_rows, collect_tuples

METADATA_SCHEMA = {"license": str, "pages": int, "authors": [{"name": str, "lab": str}]}


def read_nonempty_articles(root):
    rows = read_table_rows(root, "articles")
    return {row["article_id"]: row for row in rows if brute_force.tokenize(row["body"])}


def assert_same_outcome_for_same_words(root, outcomes):
    seen = {}
    for article_id, article in read_nonempty_articles(root).items():
        bag_of_words = tuple(sorted(brute_force.tokenize(article["body"])))
        assert (
            seen.setdefault(bag_of_words, outcomes[article_id]) == outcomes[article_id]
        )


def test_archive_entry_listing(spark, root):
    expected = []
    for archive in read_table_rows(root, "article_archives"):
        path = archive["archive_path"]
        entries = brute_force.read_tar_entries(archive["content"])
        if entries is None:
            expected.append((path, -1, None, "damaged", None, None))
        for index, (entry, data) in enumerate(entries or []):
            if entry.isfile():
                details = "file", len(data), hashlib.md5(data).hexdigest()
            elif entry.issym() or entry.islnk():
                details = "link", None, None
            else:
                details = "directory" if entry.isdir() else "other", None, None
            expected.append((path, index, entry.name, *details))
    assert_rows(corpus.archive_entry_listing(spark, root), expected)


def test_parse_article_metadata(spark, root):
    expected = []
    for article in read_table_rows(root, "articles"):
        text = article["metadata"]
        parsed = brute_force.parse_document(text, METADATA_SCHEMA)
        if parsed is None:
            values = "missing" if text is None else "malformed", None, None, None, text
        else:
            authors = parsed.get("authors")
            names = authors and [(author or {}).get("name") for author in authors]
            values = "ok", parsed.get("license"), parsed.get("pages"), names, None
        expected.append((article["article_id"], *values))
    assert_rows(articles.parse_article_metadata(spark, root), expected)


def test_metadata_field_profile(spark, root):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def visit(value, path):
        yield path, type_names.get(type(value), "number")
        for key, member in value.items() if isinstance(value, dict) else ():
            yield from visit(member, f"{path}.{key}")
        for element in value if isinstance(value, list) else ():
            yield from visit(element, f"{path}[]")

    value_counts, doc_counts = Counter(), Counter()
    for article in read_table_rows(root, "articles"):
        parsed = brute_force.parse_json(article["metadata"])
        if parsed is not brute_force.INVALID:
            value_counts.update(visit(parsed, "$"))
            doc_counts.update(set(visit(parsed, "$")))
    expected = [(*field, n, doc_counts[field]) for field, n in value_counts.items()]
    assert_rows(articles.metadata_field_profile(spark, root), expected)


def test_corpus_map_articles_applies_custom_function(spark, awkward):
    result = articles.corpus_map_articles(spark, awkward, str.split, "array<string>")
    expected = [
        (row["article_id"], None if row["body"] is None else row["body"].split())
        for row in read_table_rows(awkward, "articles")
    ]
    assert_rows(result, expected)


def test_related_articles_approximate_exact_top_k(spark, root):
    ids, vectors = brute_force.tf_idf_vectors(read_table_rows(root, "articles"))
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    cosines[cosines < 0.2] = 0
    id_to_index = {article_id: index for index, article_id in enumerate(ids)}

    suggestions = defaultdict(list)
    actual = sorted(collect_tuples(articles.approx_related_articles(spark, root)))
    for article_id, rank, related_id, similarity in actual:
        suggestions[article_id].append((-similarity, related_id))
        assert rank == len(suggestions[article_id]) <= 5
        assert similarity >= 0.2
        assert similarity == pytest.approx(
            cosines[id_to_index[article_id], id_to_index[related_id]], abs=1e-9
        )
    assert all(ranked == sorted(set(ranked)) for ranked in suggestions.values())
    assert sum(row[-1] for row in actual) >= 0.85 * np.sort(cosines)[:, -5:].sum()


def test_nearest_words_match_exact_cosine_neighbours(spark, root):
    rows = collect_tuples(learning.nearest_words(spark, root))
    counts = Counter(
        w
        for a in read_table_rows(root, "articles")
        for w in brute_force.tokenize(a["body"])
    )
    assert sorted(row[0] for row in rows) == sorted(
        word for word in counts if counts[word] >= 5
    )

    vectors = brute_force.normalize_rows(
        np.array([row[1] for row in rows]).reshape(-1, 100)
    )
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2)
    word_to_index = {row[0]: index for index, row in enumerate(rows)}
    for scores, (_, _, neighbours, similarities) in zip(cosines, rows):
        np.testing.assert_allclose(similarities, np.sort(scores)[:-6:-1], atol=1e-9)
        np.testing.assert_allclose(
            similarities, scores[[word_to_index[w] for w in neighbours]], atol=1e-9
        )


def test_nearest_words_share_dominant_subject(spark, sample):
    subject_counts = defaultdict(Counter)
    for article in read_table_rows(sample, "articles"):
        for word in brute_force.tokenize(article["body"]) if article["subject"] else ():
            subject_counts[word][article["subject"]] += 1
    dominant_subjects = {
        word: subject
        for word, counts in subject_counts.items()
        for subject, n in counts.most_common(1)
        if counts.total() >= 20 and 2 * n > counts.total()
    }
    agreement = [
        dominant_subjects[word] == dominant_subjects[neighbour]
        for word, _, neighbours, _ in collect_tuples(
            learning.nearest_words(spark, sample)
        )
        for neighbour in neighbours
        if word in dominant_subjects and neighbour in dominant_subjects
    ]
    assert np.mean(agreement) >= 0.9


@pytest.mark.parametrize("root", ["sample", "awkward"], indirect=True)
def test_article_vectors_average_saved_word_vectors(spark, root, tmp_path):
    result = learning.article_mean_vectors(spark, root, str(tmp_path))
    saved_df = DatasetCatalog(spark, tmp_path).load("article_word_vectors")
    vectors = {row.word: np.array(row.vector) for row in saved_df.collect()}
    expected = []
    for article in read_table_rows(root, "articles"):
        words = brute_force.tokenize(article["body"])
        known_vectors = [vectors[word] for word in words if word in vectors]
        mean = sum(known_vectors, np.zeros(100)) / max(len(words), 1)
        expected.append(
            (article["article_id"], len(words), len(known_vectors), mean.tolist())
        )
    assert_rows(result, expected, tolerance=1e-6)


def test_saved_embedding_is_reused_without_retraining(
    spark, sample, tmp_path, monkeypatch
):
    expected_means = collect_tuples(
        learning.article_mean_vectors(spark, sample, str(tmp_path))
    )
    embedding_path = f"{tmp_path}/article_word_vectors"
    monkeypatch.delattr(WordVectors, "fit")
    assert_rows(
        learning.article_mean_vectors(spark, sample, embedding=embedding_path),
        expected_means,
    )
    saved_vectors = {
        x.word: x.vector
        for x in learning.nearest_words(spark, sample, 1, embedding_path).collect()
    }

    def embed_text(text):
        known_vectors = [
            saved_vectors[word]
            for word in brute_force.tokenize(text)
            if word in saved_vectors
        ]
        return np.mean(known_vectors, axis=0) if known_vectors else None

    rows = read_table_rows(sample, "articles")
    body_vectors = {
        x["article_id"]: vector
        for x in rows
        if (vector := embed_text(x["body"])) is not None
    }

    def exact_search(query_name, text):
        query = embed_text(text)
        cosines = (
            brute_force.normalize_rows(np.array([*body_vectors.values()]))
            @ query
            / np.linalg.norm(query)
        )
        top_hits = sorted(zip((-cosines).round(12).tolist(), body_vectors))[:10]
        return [
            (
                query_name,
                rank,
                key,
                -neg_cosine,
                query.tolist(),
                body_vectors[key].tolist(),
            )
            for rank, (neg_cosine, key) in enumerate(top_hits, start=1)
        ]

    titles = defaultdict(str)
    for row in rows:
        titles[row["subject"]] += f" {row['title'] or ''}"
    subject_hits = [
        hit for name, text in titles.items() if name for hit in exact_search(name, text)
    ]
    assert_rows(learning.search_articles(spark, sample, embedding_path), subject_hits)
    custom_hits_df = learning.search_articles(
        spark, sample, embedding_path, [min(saved_vectors), "unheardof"]
    )
    assert_rows(custom_hits_df, exact_search(min(saved_vectors), min(saved_vectors)))
    with pytest.raises(UnknownDatasetError, match="no dataset named 'missing'"):
        learning.search_articles(spark, sample, f"{tmp_path}/missing")


def test_phrase_detection_matches_python_reference(spark, root, tmp_path):
    bodies = {
        x["article_id"]: brute_force.tokenize(x["body"])
        for x in read_table_rows(root, "articles")
    }
    unigrams = Counter(word for body in bodies.values() for word in body)
    bigrams = Counter(pair for body in bodies.values() for pair in pairwise(body))
    vocab_size = len(unigrams) + len(bigrams)
    phrases = {
        (a, b)
        for (a, b), n in bigrams.items()
        if (n - 5) * vocab_size > 10 * unigrams[a] * unigrams[b]
    }
    expected = []
    for key, body in bodies.items():
        terms = []
        for word in body:
            terms.append(
                f"{terms.pop()}_{word}" if (*terms[-1:], word) in phrases else word
            )
        expected.append((key, terms, len(body) - len(terms)))
    assert_rows(articles.article_phrases(spark, root, str(tmp_path)), expected)
    saved_df = (
        DatasetCatalog(spark, tmp_path)
        .load("phrases")
        .select("first_word", "second_word")
    )
    assert_rows(saved_df, phrases)


def test_topics_align_with_subjects(spark, root, tmp_path):
    rows = collect_tuples(learning.article_topic_model(spark, root, str(tmp_path)))
    expected = read_nonempty_articles(root)
    assert sorted(row[0] for row in rows) == sorted(expected)
    for _, topic_mix, top_topic in rows:
        assert (
            len(topic_mix) == 8
            and min(topic_mix) >= 0
            and sum(topic_mix) == pytest.approx(1)
        )
        assert top_topic == np.argmax(topic_mix)
    if len(rows) > 200:
        assert (
            brute_force.purity(
                [(top, expected[key]["subject"]) for key, _, top in rows]
            )
            >= 0.6
        )
        assert DatasetCatalog(spark, tmp_path).load("topic_words").count() == 8 * 15


def test_clusters_align_with_subjects(spark, root):
    clusters = dict(collect_tuples(learning.article_clusters(spark, root)))
    expected = read_nonempty_articles(root)
    assert clusters.keys() == expected.keys() and set(clusters.values()) <= set(
        range(8)
    )
    assert_same_outcome_for_same_words(root, clusters)
    if len(clusters) > 200:
        assert (
            brute_force.purity(
                [(c, expected[key]["subject"]) for key, c in clusters.items()]
            )
            >= 0.65
        )


def test_subject_classifier_labels_every_nonempty_article(spark, root):
    rows = collect_tuples(learning.article_subject_classifier(spark, root))
    expected = read_nonempty_articles(root)
    assert {key: split for key, split, _ in rows} == {
        key: "unlabelled" if row["subject"] is None else "train" if key % 5 else "test"
        for key, row in expected.items()
    }
    train_labels = {
        expected[key]["subject"] for key, split, _ in rows if split == "train"
    }
    assert {predicted for *_, predicted in rows} <= train_labels
    assert_same_outcome_for_same_words(
        root, {key: predicted for key, _, predicted in rows}
    )


def test_subject_classifier_is_accurate_and_can_be_loaded(spark, sample, tmp_path):
    rows = collect_tuples(
        learning.article_subject_classifier(spark, sample, str(tmp_path))
    )
    ground_truth = read_nonempty_articles(sample)
    correct = [
        ground_truth[key]["subject"] == predicted
        for key, split, predicted in rows
        if split == "test"
    ]
    assert np.mean(correct) >= 0.8

    catalog = DatasetCatalog(spark, tmp_path)
    assert sum(row.tp for row in catalog.load("subject_scores").collect()) == sum(
        correct
    )
    model = catalog.load_model("subject_model", PipelineModel)
    rescored_df = predict_labels(
        model, articles.load_tokenized_articles(spark, sample), "predicted"
    )
    assert {(key, predicted) for key, _, predicted in rows} <= set(
        collect_tuples(rescored_df.drop("words"))
    )
