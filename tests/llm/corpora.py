"""Small test corpora. All text, noise and credentials here are synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from petrilab.sources.literals import create_literal_df

# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "doc digest row blocks lines fingerprint root count length ids piece start shard slot kept "
    "blob findings tokens notices n_words group data spans sequence_id offset hash _serial"
).split()
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
        **dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], pa.string()),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

_LETTER_RNG = random.Random(0)
_WORDS = [
    "".join(_LETTER_RNG.choices(string.ascii_lowercase, k=_LETTER_RNG.randint(2, 8)))
    for _ in range(800)
]


def random_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` pseudorandom words. Each seed gives a different, reproducible sequence."""
    return " ".join(random.Random(str(seed)).choices(_WORDS, k=n_words))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls in every column, empty and long texts, and duplicate texts, rows and IDs."""
    page = "\n".join(random_text(("page", line), 25) for line in range(6))
    leaked_text = random_text("leak", 30)
    texts = [
        (1, page),
        (2, page),
        (2, page),
        (3, page + "\n" + random_text("tail", 3)),
        (4, None),
        (4, ""),
        (5, " \t\r\n\x0b\x0c "),
        (6, "\n".join(random_text(("long", line), 90) for line in range(150))),
        (7, f"{random_text(7, 60)} {leaked_text.upper()}, {random_text(8, 10)}"),
        (8, "Ünï çödé 😀 İ ſecret=abcdefghij x y\x1cz\0 <|endoftext|> é " * 3),
        (9, f'😀 Token = "{"0f" * 20}" token=token: abcdefghij AKIA{"Q7" * 8} AKIAX'),
        (10, "be " * 900),
        (11, "x" + "be " * 700),
        (
            12,
            f"{random_text(12, 70)}.\r\nReleased under the MIT License.\r\n\r\nsame\nsame\n",
        ),
        (13, "z" * 5000),
        (-5, "one"),
        (None, page),
        (None, random_text("no id", 80)),
        (None, None),
        *((doc_id, random_text(doc_id, 80)) for doc_id in range(20, 40)),
        *(
            (doc_id, random_text(doc_id, 80).replace(" ", "### "))
            for doc_id in range(40, 46)
        ),
    ]
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], "mine")
    return {
        "documents": [
            {"doc_id": doc_id, "text": text, **extra_columns}
            | (
                {"lang": "en", "source": "web", "n_chars": len(text or "")}
                if i % 5
                else {}
            )
            for i, (doc_id, text) in enumerate(texts)
        ],
        "labels": [
            *({"doc_id": i, "quality": int(i < 40), "toxic": 0} for i in range(20, 44)),
            *[{"doc_id": 20, "quality": 1}, {"doc_id": 1}, {"quality": 0}, {}],
            {"doc_id": 999, "quality": 0, "toxic": 1},
        ],
        "benchmark": [
            *({"item_id": item_id, "text": leaked_text} for item_id in (3, 2, 2, None)),
            *(
                {"item_id": 9, "text": text}
                for text in (None, "", "one", random_text("unseen", 40))
            ),
        ],
    }


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
