"""Pure Python reference implementations of the file parsers and text rules used by the Spark jobs."""

import csv
import gzip
import io
import json
import math
import re
import tarfile
import unicodedata
import zlib
from collections import Counter
from itertools import groupby

import numpy as np

ARTICLE_SCHEMA = {
    "paper_id": str,
    "title": str,
    "authors": [str],
    "body": [{"section": str, "text": str}],
}
INVALID = object()


def tokenize(text: str | None) -> list[str]:
    runs = groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(chars) for is_word, chars in runs if is_word]


def is_finite(*values: float | None) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def decode_utf8(content: bytes | None) -> str | None:
    try:
        return None if content is None else content.decode()
    except UnicodeDecodeError:
        return None


def lines(content: bytes) -> list[str]:
    parts = re.split(
        "\r\n|\r|\n", content.decode(errors="replace").removeprefix("\ufeff")
    )
    return parts[:-1] if parts[-1] == "" else parts


def gunzip(content: bytes) -> bytes | None:
    try:
        return gzip.decompress(content) if content else None
    except (OSError, EOFError, zlib.error):
        return None


def read_tar_entries(
    content: bytes,
) -> list[tuple[tarfile.TarInfo, bytes | None]] | None:
    """Return (entry, bytes) pairs, or None if the archive is corrupt. Only regular files have bytes."""
    try:
        with tarfile.open(
            fileobj=io.BytesIO(gunzip(content) or b""), mode="r:"
        ) as archive:
            return [
                (m, archive.extractfile(m).read() if m.isfile() else None)
                for m in archive
            ]
    except tarfile.TarError:
        return None


def read_archived_articles(content: bytes) -> list[dict]:
    """Return the valid articles in an archive, each with its section texts added as ``texts``."""
    files = [
        data
        for entry, data in read_tar_entries(content) or []
        if entry.name.endswith(".json")
    ]
    articles = [parse_document(decode_utf8(data), ARTICLE_SCHEMA) for data in files]
    return [
        a
        | {
            "texts": [
                s["text"]
                for s in a.get("body") or []
                if s and s.get("text") is not None
            ]
        }
        for a in articles
        if a is not None
    ]


def parse_json(text: str | None) -> object:
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return INVALID


def parse_document(text: str | None, schema: dict) -> dict | None:
    value = parse_json(text)
    return value if _matches_schema(value, schema) else None


def features(content: bytes | None) -> list[dict]:
    parsed = parse_json(decode_utf8(content))
    is_collection = (
        isinstance(parsed, dict) and parsed.get("type") == "FeatureCollection"
    )
    return parsed["features"] if is_collection else []


def current_reports(versions: list[dict]) -> list[dict]:
    sorted_versions = sorted(versions, key=lambda row: row["issued_at"])
    return list({row["report_id"]: row for row in sorted_versions}.values())


def get_geolocated_reports(versions: list[dict]) -> list[dict]:
    return [
        row
        for row in current_reports(versions)
        if is_finite(row["longitude"], row["latitude"])
        and abs(row["longitude"]) <= 180
        and abs(row["latitude"]) <= 90
    ]


def parse_csv_records(content: bytes) -> list[list[str]]:
    text = content.decode(errors="replace").removeprefix("\ufeff")
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def tf_idf_vectors(articles: list[dict]) -> tuple[list[int], np.ndarray]:
    """Return article IDs and L2-normalized TF-IDF vectors, excluding all-zero vectors."""
    term_counts = [Counter(tokenize(article["body"])) for article in articles]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    vocabulary = {term: column for column, term in enumerate(doc_freqs)}
    matrix = np.zeros((len(articles), len(vocabulary)))
    for row, counts in enumerate(term_counts):
        for term, tf in counts.items():
            matrix[row, vocabulary[term]] = tf * math.log(
                (len(term_counts) + 1) / (doc_freqs[term] + 1)
            )
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    return [articles[row]["article_id"] for row in nonzero_rows], normalize_rows(
        matrix[nonzero_rows]
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def purity(cluster_label_pairs: list[tuple]) -> float:
    """Return the fraction of labelled rows that have their cluster's most common label."""
    counts = Counter(pair for pair in cluster_label_pairs if pair[1] is not None)
    majority_counts = {cluster: n for (cluster, _), n in reversed(counts.most_common())}
    return sum(majority_counts.values()) / counts.total()


def _matches_schema(value: object, schema: object) -> bool:
    if value is None:
        return True
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            _matches_schema(value.get(k), t) for k, t in schema.items()
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            _matches_schema(element, schema[0]) for element in value
        )
    return type(value) is schema
