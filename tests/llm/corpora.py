"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "text_key",
    "size",
    "Kept",
    "score",
    "items",
    "spans",
    "shard",
    "copy",
    "node",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "su",
        "Tor",
        "va",
        "ße",
        "un",
        "ri",
        "do",
        "pe",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_doc_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", f"s{doc_id % 3}") for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    duplicate_row = (7, generate_text(90, 7), "de", "b")
    return [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \t\n\x0b\x0c\r ", None, "a"),
        (4, generate_text(40_000, 4), "en", None),
        (5, "One", "en", "é"),
        (6, "one two \U0001f600 İK\x00x", "fr", "Z"),
        duplicate_row,
        duplicate_row,
        (8, generate_text(70, 8), "en", "b"),
        (8, generate_text(80, 9), "en", "b"),
        (None, generate_text(60, 10), "en", "a"),
        (-3, generate_text(70, 8), "en", "a"),
        (2**40, "one", "en", ""),
        (None, None, None, None),
    ]


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    if not clashing:
        return create_df(spark, SCHEMA, *rows)
    schema = SCHEMA + "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return create_df(spark, schema, *(row + CONFLICTING_COLUMNS for row in rows))
