"""Bag-of-words features for MLlib models, whose size grows with the number of features.

Model size is bounded by feature hashing rather than by dropping words. Words are hashed into
``TERM_BUCKETS`` terms, and only the terms that occur become features. A model therefore scales with
a small vocabulary, while in a very large one colliding words share a feature.
"""

from pyspark.ml.feature import CountVectorizer, SQLTransformer

TERM_BUCKETS = 2**22


def make_term_hasher() -> SQLTransformer:
    """Return a transformer that adds ``terms``, the hash bucket of each entry in ``words``."""
    terms_expr = (
        f"transform(words, word -> string(pmod(xxhash64(word), {TERM_BUCKETS})))"
    )
    return SQLTransformer(statement=f"SELECT *, {terms_expr} AS terms FROM __THIS__")


def make_count_vectorizer(output_col: str) -> CountVectorizer:
    """Return an estimator that converts ``terms`` to a count vector in ``output_col``."""
    return CountVectorizer(
        inputCol="terms", outputCol=output_col, vocabSize=TERM_BUCKETS
    )
