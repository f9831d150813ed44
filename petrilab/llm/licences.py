"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression over the unigrams and bigrams of known notices assigns each
paragraph a licence family or the ``unknown`` class. Probabilities are calibrated by fitting a
temperature and an unknown-class bias on held-out examples. A prediction is confirmed if the
paragraph also contains most of the bigrams of one of that family's templates.

Inference runs as a Spark SQL expression, so it needs no shuffle or Python UDF.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    ln,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from petrilab.functions.expressions import bind_once, prevent_pushdown
from petrilab.functions.text import words
from petrilab.llm.licence_texts import (
    NOTICE_BOILERPLATE,
    STOP_WORDS,
    NON_LICENCE_SENTENCES,
    TEMPLATES,
)
from petrilab.operators.partitioning import repartition_small_scan
from petrilab.workspace import materialize

UNKNOWN = "unknown"
MAX_LABELLED = 100_000

# A line break ends a paragraph after a sentence or before a blank line; others only wrap text.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)\s*"
_NUM_VARIANTS = 32
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 7)]
_UNKNOWN_BIASES = [step / 4 for step in range(-8, 9)]


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier and the bigrams of each family's templates.

    ``intercepts`` and each list in ``weights`` hold one value per entry in ``classes``, with
    ``unknown`` first. The model size depends only on the templates.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]

    def notices(self, text: Column) -> Column:
        """Return a struct for each paragraph classified as a licence notice.

        Each contains the zero-based ``paragraph`` index, the ``family``, its ``probability``, and
        the ``similarity``: the largest fraction of a template's bigrams found in the paragraph.
        """
        unigrams = [gram for gram in self.weights if " " not in gram]

        def classify(tokens: Column, index: Column) -> Column:
            # Every feature contains a vocabulary unigram; a paragraph without features is unknown.
            has_features = exists(tokens, lambda token: token.isin(unigrams))
            scores = self.scores(_extract_features(tokens, list(self.weights)))
            return when(
                has_features, bind_once(scores, lambda x: self._best(x, tokens, index))
            )

        paragraphs = split(coalesce(text, lit("")), _PARAGRAPH_END)
        return array_compact(
            transform(
                paragraphs,
                lambda paragraph, i: bind_once(
                    _tokenize(paragraph), lambda x: classify(x, i)
                ),
            )
        )

    def scores(self, features: Column) -> Column:
        """Return the logit (unnormalized log probability) of each class."""
        weights = _nested_literal(self.weights, "map<string, array<double>>")
        return aggregate(
            features,
            _nested_literal(self.intercepts, "array<double>"),
            lambda acc, gram: zip_with(acc, weights[gram], lambda a, b: a + b),
        )

    def _best(self, scores: Column, tokens: Column, paragraph_index: Column) -> Column:
        max_score = array_max(scores)
        family = element_at(
            lit(self.classes), array_position(scores, max_score).cast("int")
        )
        templates = _nested_literal(
            self.templates, "map<string, array<array<string>>>"
        )[family]
        similarities = bind_once(
            _bigrams(tokens),
            lambda bigrams: transform(
                templates,
                lambda template: size(array_intersect(bigrams, template))
                / size(template),
            ),
        )
        notice = struct(
            paragraph_index.alias("paragraph"),
            family.alias("family"),
            exp(max_score - _log_sum_exp(scores)).alias("probability"),
            array_max(similarities).alias("similarity"),
        )
        return when(family != UNKNOWN, notice)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, the sorted confirmed ``families`` and all predicted ``notices`` per row.

    A notice is ``confirmed`` if it meets both thresholds. Each paragraph gets one family, with ties
    broken by name. Null and empty texts have no notices. Rows are scored independently, so null and
    duplicate ids are passed through.
    """

    def add_confirmed_flag(notice: Column) -> Column:
        is_confirmed = (notice.probability >= min_probability) & (
            notice.similarity >= min_similarity
        )
        return notice.withField("confirmed", is_confirmed)

    notices = transform(model.notices(col("text")), add_confirmed_flag)
    confirmed_families = F.filter("notices", lambda notice: notice.confirmed)["family"]
    return (
        repartition_small_scan(docs.select("doc_id", "text"))
        .select("doc_id", prevent_pushdown(notices).alias("notices"))
        .select(
            "doc_id",
            sort_array(array_distinct(confirmed_families)).alias("families"),
            "notices",
        )
    )


def train_licence_model(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    labelled: DataFrame | None = None,
    max_labelled: int = MAX_LABELLED,
) -> LicenceModel:
    """Train the classifier on 75% of the examples and calibrate it on the rest.

    The examples are noisy variants of ``templates`` and of non-licence sentences. ``labelled``
    optionally adds real paragraphs, with ``text`` and ``family`` columns. Up to ``max_labelled`` of
    them are sampled by hash, and families without templates are treated as ``unknown``.
    """
    classes = [UNKNOWN, *sorted(templates)]
    texts_by_class = {**templates, UNKNOWN: NON_LICENCE_SENTENCES}
    base_examples = (
        spark.range(1, numPartitions=1)
        .select(explode(_nested_literal(texts_by_class, "map<string, array<string>>")))
        .select(col("key").alias("family"), explode("value").alias("text"))
        .select("family", _tokenize(col("text")).alias("tokens"))
    )
    with_bigrams = base_examples.withColumn("pairs", _bigrams(col("tokens")))
    template_rows = with_bigrams.filter(col("family") != UNKNOWN).collect()
    vocabulary = sorted(
        filter(
            _is_informative,
            {x for row in template_rows for x in row.tokens + row.pairs},
        )
    )

    examples = _augment_examples(
        base_examples, [gram for gram in vocabulary if " " not in gram]
    )
    if labelled is not None:
        sampled = labelled.orderBy(xxhash64("text", "family")).limit(max_labelled)
        examples = examples.union(sampled.select("family", _tokenize(col("text"))))
    label = greatest(array_position(lit(classes), col("family")) - 1, lit(0))
    examples = materialize(
        examples.select(
            label.cast("int").alias("label"),
            _extract_features(col("tokens"), vocabulary).alias("grams"),
            (pmod(xxhash64("tokens"), lit(4)) == 0).alias("is_held_out"),
        ).coalesce(1)
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=0.001, standardization=False, maxIter=30
    ).fit(vectorizer.transform(examples.filter(~col("is_held_out"))))
    model = LicenceModel(
        classes,
        lr_model.interceptVector.toArray().tolist(),
        dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist())),
        {
            x: [row.pairs for row in template_rows if row.family == x and row.pairs]
            for x in templates
        },
    )
    return calibrate_model(model, examples.filter("is_held_out"))


def calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Grid-search the temperature and unknown-class bias by log loss and apply them to the model.

    ``held_out`` must have each example's features in ``grams`` and its class index in ``label``.
    """
    calibrated_scores = transform(
        "scores",
        lambda score, i: score / col("temperature")
        + col("bias") * (i == 0).cast("int"),
    )
    loss = bind_once(
        calibrated_scores, lambda scores: _log_sum_exp(scores) - scores[col("label")]
    )
    temperature, bias = (
        held_out.select(
            "label", prevent_pushdown(model.scores(col("grams"))).alias("scores")
        )
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("bias", explode(lit(_UNKNOWN_BIASES)))
        .groupBy("temperature", "bias")
        .agg(avg(loss).alias("loss"))
        .orderBy("loss", "temperature", "bias")
        .first()
    )[:2]
    intercepts = [value / temperature for value in model.intercepts]
    intercepts[0] += bias
    weights = {
        gram: [value / temperature for value in row]
        for gram, row in model.weights.items()
    }
    return replace(model, intercepts=intercepts, weights=weights)


def _augment_examples(base_examples: DataFrame, unigrams: list[str]) -> DataFrame:
    """Generate variants with token dropout and a prefix, plus random unigrams labelled unknown."""

    def hash_index(n_choices: int, *salts: Column) -> Column:
        return pmod(xxhash64("tokens", "variant", *salts), lit(n_choices)).cast("int")

    def sample_text(texts: Sequence[str], salt: Column) -> Column:
        return _nested_literal(texts, "array<string>")[hash_index(len(texts), salt)]

    variant = col("variant")
    is_notice = col("family") != UNKNOWN
    prefix = (
        when(variant % 4 == 0, sample_text(NON_LICENCE_SENTENCES, lit("sentence")))
        .when(
            (variant % 4 == 1) & is_notice,
            sample_text(NOTICE_BOILERPLATE, lit("credit")),
        )
        .otherwise(concat(lit("filler"), variant))
    )
    retained_tokens = F.filter("tokens", lambda _, i: hash_index(12, i) > 0)
    noise_tokens = transform(
        sequence(lit(0), variant % 3), lambda i: sample_text(unigrams, i)
    )
    variants = base_examples.withColumn(
        "variant", explode(sequence(lit(1), lit(_NUM_VARIANTS)))
    )
    return variants.select(
        "family", concat(_tokenize(prefix), retained_tokens).alias("tokens")
    ).union(
        variants.filter(variant <= _NUM_VARIANTS // 4).select(
            lit(UNKNOWN), noise_tokens
        )
    )


def _tokenize(text: Column) -> Column:
    return words(F.replace(text, lit("icence"), lit("icense")))


def _bigrams(tokens: Column) -> Column:
    next_tokens = F.slice(tokens, 2, size(tokens))
    return transform(next_tokens, lambda token, i: concat(tokens[i], lit(" "), token))


def _extract_features(tokens: Column, vocabulary: list[str]) -> Column:
    grams = concat(tokens, _bigrams(tokens))
    return array_distinct(F.filter(grams, lambda gram: gram.isin(vocabulary)))


def _is_informative(gram: str) -> bool:
    return any(
        len(x) > 1 and not x.isdigit() and x not in STOP_WORDS for x in gram.split()
    )


def _log_sum_exp(scores: Column) -> Column:
    max_score = array_max(scores)
    return max_score + ln(
        aggregate(scores, lit(0.0), lambda acc, x: acc + exp(x - max_score))
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(value)), data_type)
