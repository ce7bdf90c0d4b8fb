import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabvote.llm import queries
from tabvote.llm.repeats import compute_bucket_pointers, remove_repeats
from tests.llm.corpora import (
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_table, collect_rows


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        results.append(
            (
                row[0],
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, length=200, clashing=False, **options):
    result = remove_repeats(
        create_corpus_df(spark, rows, clashing), length, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force_repeats(rows, length))


@given(st.text("ab", min_size=8, max_size=120), st.integers(8, 40))
def test_bucket_pointers_sort_suffixes_to_exact_depth(text, depth):
    pointers = compute_bucket_pointers(np.frombuffer(text.encode(), np.uint8), depth)
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    ranks = np.unique(pointers[: len(windows)], return_inverse=True)[1]
    assert ranks.tolist() == [sorted(set(windows)).index(window) for window in windows]


def test_repeats_respect_min_length_and_document_boundaries(spark):
    def generate_letters(n, seed):
        return "".join(random.Random(seed).choices("abcdefghij", k=n))

    min_length_text = generate_letters(200, 1)
    short_text = generate_letters(199, 2)
    split_text = generate_letters(300, 3)
    texts = [
        f"1{min_length_text}2",
        f"3{min_length_text}4",
        f"5{short_text}6",
        f"7{short_text}8",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        f"é{generate_letters(250, 4)}é",
        f"©{generate_letters(250, 4)}è",
        f"<{generate_letters(220, 5)}|{generate_letters(220, 5)}>",
    ]
    assert_matches_brute_force(spark, make_doc_rows(texts))


def test_overlapping_repeats_in_periodic_text(spark):
    texts = [
        "a" * 200,
        "b" * 201,
        "xy" * 100 + "x",
        "uv" * 101,
        "c" * 30_000,
        f"start {generate_text(25, 1) * 9} end",
    ]
    assert_matches_brute_force(spark, make_doc_rows(texts))


@pytest.mark.parametrize("task_bytes", [1 << 20, 2000])
def test_skewed_buckets_match_brute_force(spark, task_bytes):
    line = generate_text(28, 1)
    passage = generate_text(60, 2)
    texts = [
        f"{generate_text(30, 100 + i % 70)} {line} {generate_text(30, 300 + i)} {passage * (i % 3 == 0)}"
        for i in range(120)
    ]
    assert_matches_brute_force(
        spark, make_doc_rows(texts + [generate_text(80, 3)] * 60), task_bytes=task_bytes
    )


def test_random_binary_alphabet_text_matches_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(60)]
    assert_matches_brute_force(spark, make_doc_rows(texts), length=17, task_bytes=300)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assert_matches_brute_force(spark, make_edge_case_rows(), clashing=True)


def test_handles_empty_input(spark):
    assert remove_repeats(create_corpus_df(spark, [])).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, tiny):
    rows = collect_rows(read_table(tiny, "documents"))
    expected = [
        (
            doc_id,
            len(row[1].encode()),
            len(row[1].encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_repeats(rows, 200)
        )
    ]
    assert sorted(collect_rows(queries.repeated_passages(spark, tiny))) == sorted(
        expected
    )
