"""Small synthetic corpora and DataFrame helpers for the tests."""

from __future__ import annotations

import re
import string
from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ner", "su", "tav", "ri", "po", "del", "an", "is", "gu"]
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "score predicted label spans findings text_digest identity stays repeats size weight row_no n_words "
    "block set_id fingerprint host keys start count"
).split()


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CLASHING_NAMES, "odd.name"]}
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def vocabulary(
    size: int, seed: int = 0, syllables: list[str] = _SYLLABLES
) -> list[str]:
    rng, words = Random(seed), {}
    while len(words) < size:
        words["".join(rng.choices(syllables, k=rng.randint(1, 4)))] = None
    return list(words)


WORDS = vocabulary(2000)


def random_text(rng: Random, n_words: int, words: list[str] = WORDS) -> str:
    return " ".join(
        rng.choices(words, [1 / rank for rank in range(5, len(words) + 5)], k=n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            WORDS, k=rng.randint(1, 2)
        )
    return " ".join(words)


def whitespace_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def alphanumeric_words(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER)
        )
    )


LONG_TEXT = random_text(Random(99), 120_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "one"),
    (9006, "ÉTÉ été\u00a0İstanbul 東京 😀 a\x00b \x1c\x85 e\u0301."),
    (9007, "12 + 34 = ?!"),
    (9008, "This row comes twice in the table"),
    (9008, "This row comes twice in the table"),
    (9009, "Two rows share this id"),
    (9009, "and they differ in their text entirely"),
    (None, "This row has no id at all"),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
    (9010, "x" * 3000),
    (9011, LONG_TEXT),
]
