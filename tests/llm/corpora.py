"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Edge cases for tokenization, case folding and Unicode handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing\n\n",
    "no break em\u0085next\x1cfile\x00nul",
    "ÉCOLE école école İstanbul ΟΔΟΣ Straße ſ ẞ K ǅ",
    "日本語のテキスト 한국어 العربية 🙂🙂 👩‍👩‍👧 ½ ² ٣",
    "it's they're I'LL 'd ''s 1234567 ... !!! <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> </w>",
    "a" * 3_000,
    "ab " * 2_000,
]


def make_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], **extra_columns: str
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) plus ``extra_columns`` of the given Arrow types."""
    schema = pa.schema({"doc_id": "int64", "text": "string", **extra_columns})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate pseudo-words. Different seeds almost never produce the same word sequence."""
    rng = random.Random(seed)
    syllables = "ba ko mi ture sen lo vadi ne ru fal pi zo gan the or".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of ``count`` pseudo-words."""
    return " ".join(generate_words(seed, count))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of length ``n``."""
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def rows_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
