"""Detect and remove benchmark contamination in training text using only built-in DataFrame functions.

Texts are tokenised by lowercasing A to Z and splitting on non-alphanumeric ASCII characters. The benchmark's hashed
word n-grams are broadcast and joined to every document n-gram, and each match is verified word by word to rule out
hash collisions. Only the matches and one row per document are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from tabvote.llm.documents import (
    KEY,
    pack_rows,
    row_key,
    staged,
    unpack_rows,
    text_or_empty,
    join_aggregate,
)

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORDS_PER_CHUNK = 512
MAX_BROADCAST_BYTES = 256 << 20
BYTES_PER_ELEMENT = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add contamination columns to every row, replacing existing columns of the same name.

    - ``n_words``: the document's word count.
    - ``hit_words``: the sorted, zero-based positions of the words covered by any matching benchmark n-gram.
    - ``items``: the distinct ``item_id`` values of those n-grams, as sorted strings.

    An n-gram is ``width`` consecutive words of an item, or the whole item if it is shorter but not empty. A null text
    has no words. An item with a null id still matches but is not listed. Duplicate rows get the same results, and ids
    may be null or non-unique. An empty benchmark matches nothing, and an empty corpus gives an empty result. If the
    benchmark n-grams would exceed ``max_broadcast_bytes``, a sort-merge join is used instead, with the same result.
    """
    rows = join_aggregate(
        pack_rows(docs),
        _match_benchmark_ngrams(docs, benchmark, width, max_broadcast_bytes),
        KEY,
    )
    return unpack_rows(
        rows, {name: col(name) for name in ("n_words", "hit_words", "items")}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, with all columns unchanged."""
    matches = _match_benchmark_ngrams(
        docs, benchmark, width, max_broadcast_bytes
    ).where(size("hit_words") > 0)
    return (
        pack_rows(docs)
        .join(staged(matches.select(*KEY), "contaminated"), KEY, "left_anti")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove matched words and their trailing separators, keeping all rows. Clean and null texts are unchanged."""
    matches = _match_benchmark_ngrams(
        docs, benchmark, width, max_broadcast_bytes
    ).where(size("hit_words") > 0)
    rows = pack_rows(docs).join(
        staged(matches.drop("items"), "contaminated"), KEY, "left"
    )
    text = when(isnotnull("hit_words"), col("row.text"))
    rows = rows.select(
        "*",
        _evaluate_once(
            regexp_extract_all(text, lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0),
            "words",
        ),
    )
    clean_positions = array_except(
        sequence(lit(0), col("n_words").cast("int") - 1), "hit_words"
    )
    prefix = regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    clean_text = concat(
        prefix,
        array_join(transform(clean_positions, lambda pos: get("words", pos)), ""),
    )
    return unpack_rows(rows, {"text": coalesce(clean_text, "row.text")}).select(
        *(f"`{name}`" for name in docs.columns)
    )


def _evaluate_once(value: Column, name: str) -> Column:
    """Evaluate ``value`` once per row. The optimiser would inline a plain column into lambdas and filters."""
    return explode(array(value)).alias(name)


def _words() -> Column:
    text = text_or_empty()
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return _evaluate_once(
        regexp_extract_all(lowered, lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0), "words"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct n-gram's ``hash``, its words as ``expected``, and the ``items`` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), _words()
    ).where(size("words") > 0)
    start_positions = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    ngrams = items.select("item", "words", explode(start_positions).alias("first"))
    grouped = ngrams.groupBy(F.slice("words", "first", width).alias("expected"))
    return grouped.agg(collect_set("item").alias("items")).withColumn(
        "hash", xxhash64("expected")
    )


def _build_document_ngrams(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per word position and n-gram length, including position 0 of texts with no words.

    Texts are first split into overlapping chunks, so that no exploded row carries all the words of a long document.
    """
    texts = docs.select(*row_key(), _words()).withColumn("n_words", size("words"))
    last_position = greatest(col("n_words") - 1, lit(0))
    chunks = texts.select(
        "*",
        explode(sequence(lit(0), last_position, lit(WORDS_PER_CHUNK))).alias("base"),
    )
    chunk_words = F.slice("words", col("base") + 1, WORDS_PER_CHUNK + max(lengths) - 1)
    chunks = chunks.select(
        *KEY, "n_words", "base", _evaluate_once(chunk_words, "piece")
    )
    chunks = chunks.select("*", explode(lit(lengths)).alias("length"))
    offsets = sequence(
        lit(0), least(last_position - col("base"), lit(WORDS_PER_CHUNK - 1))
    )
    return chunks.select("*", explode(offsets).alias("step")).select(
        *KEY,
        "n_words",
        (col("base") + col("step")).alias("position"),
        F.slice("piece", col("step") + 1, "length").alias("window"),
    )


def _match_benchmark_ngrams(
    docs: DataFrame, benchmark: DataFrame, width: int, max_broadcast_bytes: int
) -> DataFrame:
    if width < 1:
        raise ValueError("width must be positive")
    lookup = staged(_build_benchmark_ngrams(benchmark, width), "benchmark-windows")
    strings = concat("expected", "items")
    row_bytes = octet_length(array_join(strings, "")) + BYTES_PER_ELEMENT * (
        size(strings) + 2
    )
    estimated_bytes, lengths = lookup.agg(
        F.sum(row_bytes), collect_set(size("expected"))
    ).first()
    lookup = (
        broadcast(lookup)
        if (estimated_bytes or 0) <= max_broadcast_bytes
        else lookup.hint("merge")
    )

    doc_ngrams = _build_document_ngrams(docs, sorted(lengths) or [width])
    joined = doc_ngrams.withColumn("hash", xxhash64("window")).join(
        lookup, "hash", "left"
    )
    is_match = col("expected") == col("window")
    covered_positions = sequence("position", col("position") + size("window") - 1)

    def collect_matched_values(values: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(when(is_match, values)))))

    return (
        joined.where(is_match | (col("position") == 0))
        .groupBy(*KEY)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            collect_matched_values(covered_positions).alias("hit_words"),
            collect_matched_values(col("items")).alias("items"),
        )
    )
