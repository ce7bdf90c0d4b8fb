import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tabvote.llm import queries
from tabvote.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    lower_ascii,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, read_table, collect_rows

QUESTION = "What is the sum of 2 and 3, written as a word?"
LONG_WORDS = generate_text(40_000, 4).split()
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, "short item"),
    (3, "ONE"),
    (4, "É k"),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
    (7, " ".join(LONG_WORDS[505:520])),
    (8, " ".join(LONG_WORDS[-10:])),
]
TEXTS = [
    f"Before. {QUESTION} After",
    "what-is_the\nsum of 2 and 3 written differently",
    "A SHORT, item; a nameless item and a short",
    "é k, É K, shortitem",
    "... É K",
]


def tokenize_normalised(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_normalised(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    results = []
    for doc_id, text, *_ in rows:
        words = tokenize_normalised(text)
        hit_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                tuple(sorted(hit_positions)),
                tuple(sorted(map(str, matched_item_ids))),
            )
        )
    return results


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id long, text string", *items)


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_handles_edge_case_rows_and_benchmark_items(spark, options):
    rows = make_edge_case_rows() + make_doc_rows(TEXTS)
    result = find_contamination(
        create_corpus_df(spark, rows, clashing=True),
        create_benchmark_df(spark),
        **options,
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row["items"]))
        for row in result
    )
    assert actual == Counter(brute_force_contamination(rows, BENCHMARK_ITEMS))


def test_drops_contaminated_documents(spark):
    rows = make_edge_case_rows() + make_doc_rows(TEXTS)
    expected = Counter(
        row + CONFLICTING_COLUMNS
        for row, overlap in zip(rows, brute_force_contamination(rows, BENCHMARK_ITEMS))
        if not overlap[2]
    )
    assert (
        Counter(
            collect_rows(
                drop_contaminated(
                    create_corpus_df(spark, rows, clashing=True),
                    create_benchmark_df(spark),
                )
            )
        )
        == expected
    )


def test_removes_contaminated_spans(spark):
    docs = create_corpus_df(spark, make_doc_rows([*TEXTS, None, ""]), clashing=True)
    result = remove_contaminated_spans(docs, create_benchmark_df(spark))
    assert result.columns == docs.columns
    texts = [row.text for row in result.orderBy("doc_id").collect()]
    assert texts == [
        "Before. After",
        TEXTS[1],
        "A a and a short",
        TEXTS[3],
        "... ",
        None,
        "",
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_corpus_df(spark, []), create_benchmark_df(spark)
        ).count()
        == 0
    )
    assert drop_contaminated(
        create_corpus_df(spark, make_edge_case_rows()), create_benchmark_df(spark, [])
    ).count() == len(make_edge_case_rows())


def test_contamination_query_matches_brute_force_without_python_udfs(spark, small):
    overlaps = brute_force_contamination(
        collect_rows(read_table(small, "documents")),
        collect_rows(read_table(small, "benchmark")),
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in overlaps
    ]
    report = queries.benchmark_contamination(spark, small)
    assert sorted(collect_rows(report)) == sorted(expected)
    assert not re.search(
        "Python|Arrow|Pandas", report._jdf.queryExecution().executedPlan().toString()
    )
