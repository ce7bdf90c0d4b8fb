import random
from collections import Counter
from itertools import combinations

import pytest

from tabvote.llm import components, jaccard, queries, shingles
from tabvote.llm.components import connected_components
from tabvote.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    apply_random_edits,
    lower_ascii,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df, read_table, collect_rows


def find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node |= dict.fromkeys(
                component_by_node[b], component_by_node[a]
            )
    return component_by_node


def brute_force_jaccard_groups(
    rows: list[tuple], config: SimilarityConfig = SimilarityConfig()
) -> Counter:
    shingle_sets = []
    for row in rows:
        words = split_words(lower_ascii(row[1]))
        starts = range(max(len(words) - config.width + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + config.width]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= config.percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    groups = find_connected_components(range(len(rows)), edges)
    member_ids = [
        [rows[member][0] for member in groups[i] if rows[member][0] is not None]
        for i in range(len(rows))
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), min(member_ids[i], default=None))
        for i, row in enumerate(rows)
    )


def assert_matches_brute_force(spark, rows, config=SimilarityConfig(), clashing=False):
    result = near_duplicate_groups(create_corpus_df(spark, rows, clashing), config)
    assert Counter(collect_rows(result)) == brute_force_jaccard_groups(rows, config)


def test_threshold_boundary_transitive_matches_and_case_folding(spark):
    def make_numbered_text(prefix, start, end):
        return " ".join(f"{prefix}{number}" for number in range(start, end))

    texts = [
        make_numbered_text("a", 0, 104),
        make_numbered_text("A", 0, 84),
        make_numbered_text("b", 0, 104),
        make_numbered_text("b", 0, 83),
    ]
    texts += [make_numbered_text("c", 10 * step, 10 * step + 104) for step in range(12)]
    texts += ["É one", "é one", "two\nwords", "TWO  words ", "two words more"]
    assert_matches_brute_force(spark, make_doc_rows(texts))
    assert brute_force_jaccard_groups(make_doc_rows(texts)).keys() >= {
        (1, 80, 0),
        (3, 79, 3),
        (15, 100, 4),
        (17, 1, 17),
        (19, 1, 18),
    }


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(1, 80, 3),
        SimilarityConfig(2, 55, 1),
        SimilarityConfig(1, 100, 8),
    ],
)
def test_dense_random_sets_match_brute_force_with_many_ranges(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_RANGE", 20)
    monkeypatch.setattr(shingles, "HOT_TABLE_ENTRIES", 5)
    rng = random.Random(similarity.percent)
    vocabulary = "abcdefghijklmnopqr"[: 18 // similarity.width**2]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 16))) for _ in range(300)
    ]
    assert_matches_brute_force(spark, make_doc_rows(texts + texts[:1] * 20), similarity)


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_similar = jaccard._similar

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(jaccard, "_similar", spy_similar)
    base_text = generate_text(200, 1)
    passage = generate_text(100, 2)
    texts = [apply_random_edits(base_text, 1 + seed % 2, seed) for seed in range(400)]
    texts += [f"{passage} {generate_text(15, 1000 + seed)}" for seed in range(200)]
    assert_matches_brute_force(spark, make_doc_rows(texts))
    assert sum(pair_counts) < 10 * len(texts)


def test_similarity_join_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("abcdefghij", k=rng.randint(0, 14))) for _ in range(150)
    ]
    word_sets = [frozenset(text.split()) for text in texts]
    representative_ids = sorted(
        {word_sets.index(words) for words in word_sets if words}
    )
    scored_pairs = [
        (a, b, len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b]))
        for a, b in combinations(representative_ids, 2)
    ]
    pairs, membership = find_similar_pairs(
        create_corpus_df(spark, make_doc_rows(texts)), SimilarityConfig(width=1)
    )
    assert sorted(collect_rows(pairs)) == [
        pair for pair in scored_pairs if pair[2] >= 0.8
    ]
    assert sorted(collect_rows(membership)) == [
        (doc_id, word_sets.index(words))
        for doc_id, words in enumerate(word_sets)
        if words
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assert_matches_brute_force(spark, make_edge_case_rows(), clashing=True)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows()
    expected = {
        row + CONFLICTING_COLUMNS for row in rows if row[0] != 2**40 and row != rows[8]
    }
    assert Counter(
        collect_rows(drop_near_duplicates(create_corpus_df(spark, rows, clashing=True)))
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_corpus_df(spark, [])).count() == 0


def test_connected_components_merge_across_batches(spark, settings, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_BLOCK", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    rng = random.Random(3)
    path = rng.sample(range(-40, 40), 40)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(100, 190), rng.randrange(100, 190)) for _ in range(60)),
    ]
    groups = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    assert (
        sorted(
            collect_rows(
                connected_components(create_df(spark, "a long, b long", *edges))
            )
        )
        == expected
    )


def test_near_duplicates_query_matches_brute_force(spark, small):
    expected = brute_force_jaccard_groups(collect_rows(read_table(small, "documents")))
    assert Counter(collect_rows(queries.near_duplicates(spark, small))) == expected
