"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ("ka", "lo", "mi", "ren", "su", "tä", "vo", "né", "dri", "an", "es", "or")

# Synthetic edge cases: null, empty, whitespace, non-ASCII, control characters, a very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\t ",
    "a",
    "größer  als\u00a0\u00a0alles \u3000 andere \n\nEnde  ",
    "日本語の文。もう一つ。",
    "emoji 🙂🙂 and a \x00 byte\x1c\x85",
    "don't we'll I'M 'quoted' it's\r\n\r\nnext",
    "x" * 30_000,
)

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "size",
    "start",
    "length",
    "range",
    "run",
    "position",
    "row",
    "count",
    "text_id",
    "copies",
    "data",
    "class_id",
    "signature",
    "bucket",
    "block",
    "content",
    "tree",
    "rank",
    "tokens",
    "items",
    "ids",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with randomly selected words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with zero-based IDs and extra columns with conflicting names."""
    return with_conflicting_columns(create_documents_df(spark, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def values_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending ``doc_id`` order."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]
