from collections import Counter

import numpy as np
import pytest

from tabvote.llm import queries
from tabvote.llm.quality import QualityModel, select_trusted_documents
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df, read_table, collect_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_statistics(doc_id: int | None, text: str | None, *_) -> tuple:
    words, text = split_words(text), text or ""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if split_words(line)]
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_statistics_for_edge_case_rows(spark):
    texts = [
        "a b\n\n \na b\na b\r\n \n<#>",
        "x x x x",
        "a b c",
        "a b c",
        generate_text(49, 1),
        generate_text(50, 1),
        "é " * 99,
    ]
    texts.append(
        " ".join([generate_text(25, 2), generate_text(50, 3), generate_text(25, 2)])
    )
    rows = make_edge_case_rows() + make_doc_rows(texts)
    docs = create_corpus_df(spark, rows, clashing=True)
    model = QualityModel.fit(docs, docs)
    scored = model.judge(docs)
    assert Counter(collect_rows(scored.select(BASE_COLUMNS))) == Counter(
        compute_base_statistics(*row) for row in rows
    )
    assert dict(scored.dtypes)["score"] == "double" and "Kept" not in scored.columns
    expected = Counter(
        row + CONFLICTING_COLUMNS
        for row in rows
        if not compute_base_statistics(*row)[-1]
    )
    assert Counter(collect_rows(model.filter(docs))) == expected


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = create_corpus_df(spark, make_doc_rows(["a b", "a c", "a c"]))
    scores = dict(
        collect_rows(
            QualityModel.fit(docs, docs.where("doc_id = 0"))
            .judge(docs)
            .select("doc_id", "score")
        )
    )
    assert scores[0] == pytest.approx(2 / 3 * np.log(3 / (2 + 1 / 3)))
    assert scores[1] == scores[2] == pytest.approx(2 / 3 * np.log(2 / (2 + 2 / 3)))


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    empty_docs = create_corpus_df(spark, [])
    for row in QualityModel.fit(docs, empty_docs).judge(docs).collect():
        assert row.score == 0 and row.kept != row.base_failed
    assert QualityModel.fit(empty_docs, empty_docs).judge(empty_docs).count() == 0


def test_trusted_documents_are_high_quality_non_toxic_and_capped(spark):
    docs = create_corpus_df(spark, make_doc_rows(list("abcdef")))
    rows = [(0, 1, 0), (1, 1, None), (2, 1, 1), (3, 0, 0), (4, None, 0), (0, 1, 0)]
    labels = create_df(spark, "doc_id long, quality int, toxic int", *rows)
    assert sorted(
        row.doc_id for row in select_trusted_documents(docs, labels).collect()
    ) == [0, 1]
    assert select_trusted_documents(docs, labels, max_documents=1).count() == 1


@pytest.mark.parametrize("data_dir", ["tiny", "small", "medium"], indirect=True)
def test_predicts_held_out_labels(spark, data_dir):
    docs = queries.read_texts(spark, data_dir)
    labels = queries.read_table(spark, data_dir, "labels")
    model = QualityModel.fit(
        docs, select_trusted_documents(docs, labels.where("hash(doc_id) < 0"))
    )
    held_out = (
        model.judge(docs)
        .where("not base_failed")
        .join(labels.where("hash(doc_id) >= 0"), "doc_id")
    )
    retention_rate = (
        held_out.select("quality", "kept").toPandas().groupby("quality").kept.mean()
    )
    assert retention_rate[1] >= 0.99 and retention_rate.get(0, 0) <= 0.1


def test_quality_query_matches_reference_statistics(spark, small):
    expected = sorted(
        compute_base_statistics(*row)
        for row in collect_rows(read_table(small, "documents"))
    )
    assert (
        sorted(
            collect_rows(queries.quality_verdicts(spark, small).select(BASE_COLUMNS))
        )
        == expected
    )
