"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.storage.scratch import create_literal_df, materialize

COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "words position count group kept score rank node epoch n_tokens domain features rules label document".split()

_SYLLABLES = ("ta", "ne", "ri", "so", "mu", "la", "ké", "do")
_WORDS = [
    "".join(parts)
    for length in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=length)
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_WORDS))]


def prose(seed: int, length: int = 120) -> str:
    """Generate synthetic sentences with Zipf-like word frequencies."""
    rng = Random(seed)
    return " ".join(
        word + "." * (rng.random() < 0.1)
        for word in rng.choices(_WORDS, _WEIGHTS, k=length)
    )


def replace_words(text: str, positions: Sequence[int], tag: object = "") -> str:
    """Replace the words of ``text`` at ``positions`` with placeholders."""
    return " ".join(
        f"other{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "one two",
    "a\0b a\0 a\0\0 \x1c\x85\xa0x",
    "İß ΣΑΣ K 漢字 😀😀 é ́x",
    "same line\nsame line \n\n\n \n \nsame line\r\nsame line",
    "x" * 70_000,
    "la " * 30_000,
    prose(999, 60_000),
]


def make_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "src0") for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Materialize ``rows`` as two files, with extra columns to test for name collisions."""
    docs = create_literal_df(spark, rows, COLUMNS).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("kept as it is"))
    )
    return materialize(docs.repartition(2))


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Build rows from ``texts`` and ``EDGE_CASE_TEXTS``, plus a duplicate row and a row with a null ID.

    Some rows have a null language or source.
    """
    rows = [
        (
            doc_id,
            text,
            None if doc_id % 7 == 3 else lang,
            None if doc_id % 5 == 3 else source,
        )
        for doc_id, text, lang, source in make_document_rows([*texts, *EDGE_CASE_TEXTS])
    ]
    return [*rows, rows[0], (None, *rows[0][1:])]


def get_valid_id_text_pairs(rows: Sequence[tuple]) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` pairs, skipping null IDs as the operators do. Null text becomes an empty string."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(sample_dir) / f"{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text)
