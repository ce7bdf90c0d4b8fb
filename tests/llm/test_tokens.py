import json
import os
import struct
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tabvote.llm import queries, tokenizing
from tabvote.llm.token_counts import TokenRollup, count_tokens
from tabvote.llm.token_files import read_token_files, write_token_files
from tabvote.llm.tokenizing import Encoder, vocabulary_path
from tabvote.sources import files
from tests.llm.corpora import (
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, read_table, collect_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TOKEN_COUNT_SCHEMA = (
    "change string, source string, lang string, tokenizer string, n_tokens int"
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!s1aAΣİé́  \x1c\x00日\U0001f600",
    "<|endoftext|>",
    "'ll",
    "the",
]


def read_tokenizer_definition(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(read_tokenizer_definition(name))


def ids_of(text: str | None, name: str = WORDS) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        ids
        for _, chunk in text_encoder.encode(pa.array(texts, pa.string()))
        for ids in chunk.to_pylist()
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    st.sampled_from([WORDS, BYTES]),
)
def test_per_word_encoding_matches_full_text_encoding(texts, name):
    assert encoder(name)._by_words
    assert encode_texts(encoder(name), texts) == [ids_of(text, name) for text in texts]


def test_words_are_reencoded_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokenizing, "ENCODING_CHUNK_BYTES", 500)
    texts = [generate_text(60, seed) for seed in range(20)]
    assert encode_texts(Encoder(read_tokenizer_definition(WORDS)), texts) == list(
        map(ids_of, texts)
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer_definition(BYTES)) | {
        "normalizer": {"type": "Prepend", "prepend": "_"}
    }
    expected = (
        Tokenizer.from_str(json.dumps(definition))
        .encode("one two, three", add_special_tokens=False)
        .ids
    )
    assert encode_texts(Encoder(json.dumps(definition)), ["one two, three"]) == [
        expected
    ]


def test_edge_case_rows_round_trip_through_token_files(spark, tmp_path, as_if_large):
    write_token_files(
        create_corpus_df(spark, make_edge_case_rows(), clashing=True),
        str(tmp_path),
        vocabulary_path(WORDS),
        end_id=1,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = Counter((row[0], (*ids_of(row[1]), 1)) for row in make_edge_case_rows())
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in rows) == expected
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in rows] == [
        sum(row.n_tokens for row in rows[:i]) for i in range(len(rows))
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_corpus_df(spark, []), str(tmp_path), vocabulary_path(WORDS), end_id=1
        )


def test_files_have_stripes_row_indexes_and_bloom_filters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    docs_df = create_corpus_df(
        spark, make_doc_rows([generate_text(20, seed) for seed in range(12_000)])
    )
    write_token_files(
        docs_df,
        str(tmp_path),
        vocabulary_path(WORDS),
        1,
        stripe_bytes=1 << 16,
        index_stride=1000,
    )
    orc = spark._jvm.org.apache.orc
    largest_file = max((tmp_path / "tokens").glob("part-*"), key=os.path.getsize)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(largest_file))
    reader = orc.OrcFile.createReader(
        hadoop_path, orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 1
    assert all(
        kind in footer for kind in ("ROW_INDEX", "BLOOM_FILTER_UTF8", "DIRECT_V2")
    )
    filtered_df = read_token_files(spark, str(tmp_path)).where("doc_id = 77")
    assert (
        "EqualTo(doc_id,77)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert filtered_df.first().token_ids == [*ids_of(generate_text(20, 77)), 1]


def test_empty_table_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        create_corpus_df(spark, []), str(tmp_path), vocabulary_path(WORDS), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_token_file_contents_reports_offsets_counts_and_checksums(spark, small):
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(collect_rows(read_table(small, "documents"))):
        ids = [*ids_of(text), 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert sorted(collect_rows(queries.token_file_contents(spark, small))) == expected


def test_incremental_totals_match_full_recount(spark, tmp_path):
    def make_batch(**rows_by_change):
        dfs = [
            create_corpus_df(spark, rows, True).selectExpr("*", f"'{name}' change")
            for name, rows in rows_by_change.items()
        ]
        changes_df = dfs[0] if len(dfs) == 1 else dfs[0].union(dfs[1])
        return count_tokens(
            changes_df, {name: vocabulary_path(name) for name in (WORDS, BYTES)}
        )

    rows = make_edge_case_rows()
    updated_row = (5, "One more", "la", "b")
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(make_batch(delete=rows[:4]), 2)
    rollup.commit(make_batch(insert=rows), 0)
    rollup.commit(
        make_batch(update_preimage=[rows[4]], update_postimage=[updated_row]), 1
    )
    n_docs, n_tokens = Counter(), Counter()
    for name in (WORDS, BYTES):
        for _, text, lang, source in [updated_row, *rows[5:]]:
            n_docs[source, lang, name] += 1
            n_tokens[source, lang, name] += len(ids_of(text, name))
    assert Counter(collect_rows(rollup.totals())) == Counter(
        (*group, n_docs[group], n_tokens[group]) for group in n_docs
    )


def test_batch_is_counted_exactly_once_across_crashes_and_replays(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    rollup = TokenRollup(spark, str(tmp_path))
    batch_df = create_df(
        spark,
        TOKEN_COUNT_SCHEMA,
        ("insert", "a", "en", "v1", 5),
        ("insert", "a", "en", "v1", None),
        (None,) * 5,
    )
    assert (
        rollup.commit(create_df(spark, TOKEN_COUNT_SCHEMA), 0)
        and rollup.totals().count() == 0
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_bytes", raise_connection_error)
        rollup.commit(batch_df, 1)
    assert rollup.totals().count() == 0
    assert rollup.commit(batch_df, 1) and not TokenRollup(spark, str(tmp_path)).commit(
        batch_df, 1
    )
    with pytest.raises(Exception, match="unknown change: upsert"):
        rollup.commit(
            create_df(spark, TOKEN_COUNT_SCHEMA, ("upsert", "a", "en", "v1", 5)), 2
        )
    assert collect_rows(rollup.totals()) == [("a", "en", "v1", 2, 5)]
