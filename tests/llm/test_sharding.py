import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabvote.llm import queries
from tabvote.llm.quotas import Route, compute_move_quotas
from tabvote.llm.sharding import plan_shards, with_shards, write_shards
from tests.llm.corpora import create_corpus_df, make_doc_rows, make_edge_case_rows
from tests.support import create_df, read_table, collect_rows


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_colocates_duplicate_texts_and_splits_oversized_group(spark, settings):
    texts = (
        ["everywhere"] * 200
        + [f"group {i % 30}" for i in range(120)]
        + [f"alone {i}" for i in range(283)]
    )
    rows = plan_shards(create_corpus_df(spark, make_doc_rows(texts)), 6).collect()
    assert_balanced_and_contiguous(rows, 6)
    shard_counts_by_text = defaultdict(Counter)
    for row in rows:
        shard_counts_by_text[texts[row.doc_id]][row.shard] += 1
    assert max(shard_counts_by_text.pop("everywhere").values()) > 60
    assert (
        sum(len(shard_counts) > 1 for shard_counts in shard_counts_by_text.values())
        <= 4
    )

    settings({"spark.sql.shuffle.partitions": 3})
    assert sorted(
        plan_shards(
            create_corpus_df(spark, make_doc_rows(texts)[::-1]).repartition(5), 6
        ).collect()
    ) == sorted(rows)


def test_explicit_edges_have_low_cut_ratio(spark):
    clique_edges = [
        pair
        for start in range(0, 200, 8)
        for pair in combinations(range(start, start + 8), 2)
    ]
    edges = create_df(
        spark, "a long, b long", *clique_edges, (1, None), (2, 2), (3, 99_999)
    )
    rows = plan_shards(
        create_corpus_df(spark, make_doc_rows([str(i) for i in range(300)])), 4, edges
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert sum(
        shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in clique_edges
    ) < 0.1 * len(clique_edges)


def test_shards_stay_balanced_when_all_rows_are_connected(spark):
    rows = plan_shards(
        create_corpus_df(spark, make_doc_rows(["same"] * 101)), 7
    ).collect()
    assert_balanced_and_contiguous(rows, 7)


def test_colocates_duplicate_rows_when_another_key_exceeds_shard_capacity(spark):
    docs = [
        row
        for row in make_doc_rows([str(i) for i in range(150)])
        for _ in range(1 + row[0] % 3)
    ]
    docs += [(None, "no id", "en", "a")] * 3 + [(-1, "stuck", "en", "a")] * 200
    rows = plan_shards(create_corpus_df(spark, docs), 6).collect()
    assert_balanced_and_contiguous(rows, 6)
    n_shards = Counter(
        doc_id for doc_id, _ in {(row.doc_id, row.shard) for row in rows}
    )
    assert [doc_id for doc_id, n in n_shards.items() if n > 1] == [-1]


def test_colocates_duplicate_pairs_in_corpus_loaded_twice(spark):
    rows = plan_shards(
        create_corpus_df(spark, make_doc_rows([str(i % 1000) for i in range(2000)])), 40
    ).collect()
    assert_balanced_and_contiguous(rows, 40)
    assert len({(row.doc_id % 1000, row.shard) for row in rows}) == 1000


def test_full_shards_swap_rows_to_reduce_edge_cut(spark):
    chain_edges = [
        (start + offset, start + offset + 1)
        for start in range(0, 600, 3)
        for offset in range(2)
    ]
    edges = create_df(spark, "a long, b long", *chain_edges)
    rows = plan_shards(
        create_corpus_df(spark, make_doc_rows([str(i) for i in range(600)])), 4, edges
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert sum(
        shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in chain_edges
    ) < 0.1 * len(chain_edges)


def test_cyclic_moves_need_no_spare_capacity():
    cycle = {Route(0, 1, 1): 2, Route(1, 2, 1): 5, Route(2, 0, 1): 3}
    assert compute_move_quotas({Route(3, 0, 1): 9} | cycle, [0] * 4) == dict.fromkeys(
        cycle, 2
    )
    weighted_swap = {Route(0, 1, 2): 1, Route(1, 0, 1): 2}
    assert compute_move_quotas(weighted_swap, [0, 0]) == weighted_swap


@given(
    st.dictionaries(
        st.builds(Route, st.integers(0, 4), st.integers(0, 4), st.integers(1, 3)),
        st.integers(1, 50),
    ),
    st.lists(st.integers(-3, 9), min_size=5, max_size=5),
)
def test_quotas_respect_shard_capacity(demand, spare_capacity):
    net_inflow = Counter()
    for route, n_nodes in compute_move_quotas(demand, spare_capacity).items():
        assert 0 < n_nodes <= demand[route]
        net_inflow[route.target] += n_nodes * route.weight
        net_inflow[route.shard] -= n_nodes * route.weight
    assert all(
        net_inflow[shard] <= max(n_rows, 0)
        for shard, n_rows in enumerate(spare_capacity)
    )


def test_edge_case_rows_are_written_exactly_once_in_slot_order(spark, tmp_path):
    docs = create_corpus_df(spark, make_edge_case_rows(), clashing=True)
    write_shards(with_shards(docs, plan_shards(docs, 3)), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(tuple(row[:4]) for row in rows) == Counter(make_edge_case_rows())
    assert_balanced_and_contiguous(rows, 3)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_fewer_rows_than_shards(spark):
    assert sorted(
        row.shard
        for row in plan_shards(
            create_corpus_df(spark, make_doc_rows(["a", "a", "b"])), 40
        ).collect()
    ) == [0, 1, 2]
    assert plan_shards(create_corpus_df(spark, []), 40).count() == 0


@pytest.mark.parametrize("n_shards", [1, 1024])
def test_handles_extreme_shard_counts(spark, n_shards):
    rows = plan_shards(
        create_corpus_df(spark, make_doc_rows([str(i % 2400) for i in range(2500)])),
        n_shards,
    ).collect()
    assert len(rows) == 2500
    assert_balanced_and_contiguous(rows, n_shards)


def test_shard_manifest_matches_documents_and_colocates_duplicates(spark, small):
    texts = {
        row[0]: row[1].encode() for row in collect_rows(read_table(small, "documents"))
    }
    rows = queries.shard_manifest(spark, small).collect()
    assert_balanced_and_contiguous(rows, 40)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(tuple(row[:4]) for row in rows) == expected
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
