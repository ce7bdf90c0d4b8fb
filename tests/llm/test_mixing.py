from collections import Counter

import numpy as np
import pytest

from tabvote.llm import queries
from tabvote.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    build_source_schedule,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import read_table, collect_rows


def compute_redistributed_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if weight * words_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * words_per_weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_on_target(usage, rows):
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    for row in usage:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 3 * row.size
        )
        assert (
            not row.size
            or abs(row.taken / row.size - row.target / row.source_size) <= 1
        )


def test_excess_from_capped_sources_is_redistributed_by_weight():
    assert compute_capped_targets(
        [10, 100, 890, 0], [5, 2, 1, 5], 1000, 3
    ) == pytest.approx([30, 300, 670, 0])
    assert compute_capped_targets([10, 10], [1, 0], 100, 3) == [30, 0]
    with pytest.raises(ValueError):
        compute_capped_targets([1], [-1], 1, 3)


def test_schedule_follows_van_der_corput_sequence(spark):
    block_counts = [500, 0, 200, 97, 1]
    points = [int(f"{index:010b}"[::-1], 2) for index in range(1024)]
    streams = [
        int(np.searchsorted(np.cumsum(block_counts), point, "right"))
        for point in points
        if point < sum(block_counts)
    ]
    expected = [
        (slot, stream, streams[:slot].count(stream))
        for slot, stream in enumerate(streams)
    ]
    assert sorted(collect_rows(build_source_schedule(spark, block_counts))) == expected
    assert all(
        abs(block - slot * block_counts[stream] / sum(block_counts)) < 4
        for slot, stream, block in expected
    )


def test_packs_fixed_size_blocks_regardless_of_partitioning(spark, settings):
    rows = [
        (i, generate_text(5 + i % 90, i), "en", "hot" if i % 3 else f"s{i % 4}")
        for i in range(200)
    ]
    pieces = mix_sources(
        create_corpus_df(spark, rows), queries.cycled_weights, block_words=32
    ).pieces.toPandas()
    pieces = pieces.sort_values(["slot", "slot_offset"], ignore_index=True)
    slots = pieces.groupby("slot").agg(
        words=("n_words", "sum"), sources=("source", "nunique")
    )
    assert list(slots.index) == list(range(len(slots))) and (slots.sources == 1).all()
    assert (slots.words <= 32).all() and (
        slots.words < 32
    ).sum() <= pieces.source.nunique()
    assert (
        pieces.groupby("slot").n_words.cumsum() - pieces.n_words == pieces.slot_offset
    ).all()
    assert (
        pieces.groupby(["doc_id", "epoch"]).n_words.cumsum() - pieces.n_words
        == pieces.first_word
    ).all()

    settings({"spark.sql.shuffle.partitions": 3})
    repartitioned_pieces = mix_sources(
        create_corpus_df(spark, rows[::-1]).repartition(5),
        queries.cycled_weights,
        block_words=32,
    ).pieces
    assert (
        repartitioned_pieces.toPandas()
        .sort_values(["slot", "slot_offset"], ignore_index=True)
        .equals(pieces)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    mix = mix_sources(
        create_corpus_df(spark, make_edge_case_rows(), clashing=True),
        queries.cycled_weights,
    )
    assert_on_target(mix.usage().collect(), make_edge_case_rows())
    repeat_counts = [
        1 if row[0] == 4 else 3 * bool(split_words(row[1]))
        for row in make_edge_case_rows()
    ]
    expected = Counter(
        row + CONFLICTING_COLUMNS
        for row, n in zip(make_edge_case_rows(), repeat_counts)
        for _ in range(n)
    )
    assert Counter(collect_rows(mix.documents())) == expected


def test_excludes_source_without_weight(spark):
    rows = [(1, "a b", "en", "wanted"), (2, "c d", "en", "other")]
    assert (
        collect_rows(
            mix_sources(create_corpus_df(spark, rows), {"wanted": 1}).documents()
        )
        == [rows[0]] * 2
    )


def test_handles_empty_input(spark):
    mix = mix_sources(create_corpus_df(spark, []), queries.cycled_weights)
    assert mix.usage().count() == mix.documents().count() == 0


def test_source_mix_query_meets_targets(spark, small):
    assert_on_target(
        queries.source_mix(spark, small).collect(),
        collect_rows(read_table(small, "documents")),
    )
