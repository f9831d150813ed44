"""Tests for the licence classifier on held-out text."""

import math

import pytest

from petrilab.llm.licence_texts import TEMPLATES
from petrilab.llm.licences import (
    LicenceModel,
    calibrate_model,
    scan_licences,
    train_licence_model,
)
from petrilab.sources.literals import create_literal_df
from tests.llm.corpora import make_documents, random_text

PARAPHRASED_LICENCES = [
    ("MIT", "Copyright 2019 A. Person. This package is released under the MIT licence"),
    ("MIT", "Our code is licensed under the MIT License, see the repository."),
    (
        "Apache",
        'Licensed under the Apache License,\nVersion 2.0 (the "License"); see below',
    ),
    (
        "BSD",
        "All rights reserved. Use of this source code is governed by a BSD-style\nlicense",
    ),
    ("GPL", "The tool is licensed under the GNU General Public License, version 2."),
    (
        "LGPL",
        "Distributed under the terms of the GNU Lesser General Public License v2.1",
    ),
    ("AGPL", "The server is licensed under the GNU Affero General Public License."),
    ("MPL", "// SPDX-License-Identifier: MPL-2.0"),
    ("CC-BY", "Photo by a reader, licensed under CC BY 2.0"),
    ("CC-BY-SA", "This article is licensed under CC BY-SA 3.0."),
    ("CC-BY-NC", "LICENSED!! UNDER!! CC!! BY-NC!! 3.0"),
    (
        "public-domain",
        "To the extent possible, this work is dedicated to the public domain.",
    ),
    ("proprietary", "© 2020 Example Press. All Rights Reserved"),
]
HARD_NEGATIVES = [
    "He lost his fishing license last spring.",
    "MIT and Harvard published a report on public transport.",
    "An Apache helicopter landed near the reserved parking.",
    "Voting rights were extended to all citizens.",
    "The general was released from hospital.",
    "Version 3 of the game adds free online play.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def scan_texts(spark, model, texts):
    return (
        scan_licences(make_documents(spark, texts), model).orderBy("doc_id").collect()
    )


def test_classifies_templates_and_held_out_paraphrases(spark, model):
    cases = [
        *PARAPHRASED_LICENCES,
        *((family, x) for family, texts in TEMPLATES.items() for x in texts),
    ]
    rows = scan_texts(spark, model, [text for _, text in cases])
    assert [row.families for row in rows] == [[family] for family, _ in cases]


def test_non_licence_text_is_unknown_or_unconfirmed(spark, model):
    rows = scan_texts(spark, model, [*HARD_NEGATIVES, random_text(1, 50), "", None])
    assert not any(row.families for row in rows)
    assert sum(bool(row.notices) for row in rows) <= 2


def test_finds_notices_anywhere_in_long_text(spark, model):
    text = f"All rights reserved.\n{random_text(1, 30_000)}\n\n{random_text(2, 9)} Licensed under the GNU GPL"
    notices = scan_texts(spark, model, [text])[0].notices
    confirmed = [
        (notice.paragraph, notice.family) for notice in notices if notice.confirmed
    ]
    assert confirmed == [(0, "proprietary"), (2, "GPL")]


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    row = scan_texts(spark, model, ["gnu lesser general"])[0]
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("LGPL", False)
    ]


def test_calibrated_probabilities_match_held_out_frequencies(spark):
    overconfident = LicenceModel(
        ["unknown", "lab"], [2.0, 0.0], {"terms": [0.0, 6.0]}, {"lab": []}
    )
    rows = [(0, [])] * 9 + [(1, [])] + [(0, ["terms"])] * 3 + [(1, ["terms"])] * 7
    model = calibrate_model(
        overconfident, create_literal_df(spark, rows, "label int, grams array<string>")
    )
    assert scan_texts(spark, model, ["terms"])[0].notices[
        0
    ].probability == pytest.approx(0.7, abs=0.05)
    assert math.exp(model.intercepts[0] - model.intercepts[1]) == pytest.approx(
        9, rel=0.2
    )


def test_trains_on_custom_templates_and_labelled_paragraphs(spark):
    negatives = [
        (f"{random_text(i, 3)} never shared under the lab terms", None)
        for i in range(200)
    ]
    labelled_df = create_literal_df(
        spark, [*negatives, (None, "lab")], "text string, family string"
    )
    templates = {
        "lab": ["Shared under the lab terms."],
        "closed": ["It is never shared outside."],
    }
    model = train_licence_model(spark, templates, labelled_df, max_labelled=150)
    rows = scan_texts(
        spark, model, ["Shared under the lab terms", "Never shared under the lab terms"]
    )
    assert [row.families for row in rows] == [["lab"], []]
