"""Tests for quantile sketches, adaptive quality thresholds and importance resampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from petrilab.llm import resampling, sketches
from petrilab.llm.quality_rules import apply_quality_rules, filter_by_quality_rules
from petrilab.llm.resampling import (
    importance_resample,
    count_ngrams,
    resample_from_labels,
)
from petrilab.sources.collection import DatasetCatalog
from petrilab.sources.literals import create_literal_df
from tests.llm.corpora import make_documents, random_text
from tests.support import assert_rows, read_table_rows, collect_tuples


def test_sketches_merge_losslessly_and_stay_within_error_bound(spark):
    values = [*np.random.default_rng(0).lognormal(0, 3, 3000).tolist(), *[0.0] * 500]
    df = create_literal_df(spark, enumerate([*values, None]), "at int, value double")
    partial_sketches = sketches.build_quantile_sketch(
        df.withColumn("part", col("at") % 7), "value", ["part"]
    )
    merged = sketches.merge(partial_sketches, [])
    assert_rows(merged, collect_tuples(sketches.build_quantile_sketch(df, "value", [])))

    quantiles = {"tenth": 0.1, "quarter": 0.25, "half": 0.5, "most": 0.99}
    expected = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    count, *estimates = sketches.estimate_quantiles(merged, [], quantiles).first()
    assert count == 3500 and estimates == pytest.approx(expected, rel=0.0101)


def test_quality_thresholds_adapt_to_source(spark):
    def make_code_like_text(seed):
        return random_text(seed, 80).replace(" ", " &", 30)

    baseline_rows = [("en", "news", random_text(i, 80)) for i in range(300)]
    baseline_rows += [(None, None, make_code_like_text(i)) for i in range(60)]
    test_rows = [
        ("en", "news", make_code_like_text("x")),
        (None, None, make_code_like_text("x")),
        ("en", "rare", make_code_like_text("x")),
        (None, "rare", make_code_like_text("x")),
        ("rare", "rare", make_code_like_text("x")),
    ]
    rows = [(i, *row) for i, row in enumerate(test_rows + baseline_rows)]
    docs = create_literal_df(
        spark, rows, "doc_id int, lang string, source string, text string"
    )
    rejected_df = (
        apply_quality_rules(docs).filter("NOT kept").select("doc_id", "outlying")
    )
    assert_rows(rejected_df, [(0, ["symbols"]), (2, ["symbols"]), (4, ["symbols"])])
    assert_rows(
        filter_by_quality_rules(docs), [row for row in rows if row[0] not in (0, 2, 4)]
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    counts = count_ngrams(
        make_documents(spark, ["One two, three", None, "one TWO", "a"])
    )
    assert sorted(counts[counts > 0]) == [1] * 5 + [2] * 3


def test_sample_follows_importance_weights(spark, monkeypatch):
    monkeypatch.setattr(resampling, "EXAMPLE_NGRAMS", 1)
    docs = make_documents(spark, ["red", "blue"] * 10_000)
    target = make_documents(spark, ["red", "red", "red", "blue"] * 1000)
    rows = importance_resample(docs, target, k=600).collect()
    assert {round(math.exp(row.log_weight), 1) for row in rows} == {1.5, 0.5}
    sampled_ids = {row.doc_id for row in rows if row.kept}
    assert len(sampled_ids) == 600
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) == pytest.approx(450, abs=40)

    repartitioned_sample = importance_resample(
        docs.repartition(3), target, k=600
    ).filter("kept")
    assert {row.doc_id for row in repartitioned_sample.collect()} == sampled_ids


def test_importance_weight_is_length_normalized(spark):
    docs = make_documents(
        spark, ["red blue " * 200, "red blue " * 20_000, "one two " * 9000]
    )
    short, long, other = (
        importance_resample(docs, docs.limit(1), k=2).orderBy("doc_id").collect()
    )
    assert short.log_weight == pytest.approx(long.log_weight, rel=0.01)
    assert (short.kept, long.kept, other.kept) == (True, True, False)


def test_resampling_agrees_with_held_out_labels(spark, sample):
    catalog = DatasetCatalog(spark, sample)
    train_labels = catalog.load("labels").filter("doc_id % 2 = 0")
    result = resample_from_labels(
        catalog.load("documents"), train_labels, max_labelled=180
    )
    kept_by_id = dict(collect_tuples(result.select("doc_id", "kept")))
    held_out = [
        x
        for x in read_table_rows(sample, "labels")
        if x["doc_id"] % 2 and not x["toxic"]
    ]
    confusion_matrix = Counter(
        (label["quality"], kept_by_id[label["doc_id"]]) for label in held_out
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


@pytest.mark.parametrize("labelled", [0, 20])
def test_keeps_all_documents_without_negative_labels(spark, labelled):
    docs = make_documents(spark, [random_text(i, 40) for i in range(50)])
    rows = [(i, 1, 0) for i in range(labelled)]
    labels = create_literal_df(spark, rows, "doc_id bigint, quality int, toxic int")
    assert resample_from_labels(docs, labels).filter("kept").count() == 50
