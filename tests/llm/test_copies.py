from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tabvote.llm import copies
from tabvote.llm.documents import row_key
from tabvote.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from tabvote.llm.mixing import mix_sources
from tabvote.llm.queries import cycled_weights
from tabvote.llm.repeats import remove_repeats
from tabvote.llm.sharding import plan_shards, with_shards
from tests.llm.corpora import (
    create_corpus_df,
    apply_random_edits,
    make_doc_rows,
    generate_text,
)
from tests.support import create_df

OPERATORS = {
    "shards": lambda docs: with_shards(docs, plan_shards(docs, 3)),
    "groups": near_duplicate_groups,
    "leaders": drop_near_duplicates,
    "repeats": remove_repeats,
    "mix": lambda docs: mix_sources(docs, cycled_weights).usage(),
}


def make_hot_key_rows() -> list[tuple]:
    """Return rows for two hot keys (some differing in non-key columns), plus a near-duplicate and unrelated rows."""
    hot_text = generate_text(120, 1)
    rows = make_doc_rows(
        [
            apply_random_edits(hot_text, 1, 0),
            *(generate_text(60, seed) for seed in range(2, 8)),
        ]
    )
    rows += [
        (50, hot_text, lang, "a") for lang in ["en"] * 20 + [None, "null", "de", "de"]
    ]
    return rows + [(None, None, None, None)] * 11 + rows[1:2]


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_handling_does_not_change_results(spark, monkeypatch, name):
    docs = create_corpus_df(spark, make_hot_key_rows(), clashing=True)
    expected = Counter(map(repr, OPERATORS[name](docs).collect()))
    monkeypatch.setattr(copies, "COPIES_PER_RUN", 4)
    assert copies.hot_keys(docs.select(*row_key())).count() == 2
    assert Counter(map(repr, OPERATORS[name](docs).collect())) == expected


def test_explode_duplicates_distributes_one_key_across_tasks(spark):
    key_counts = create_df(
        spark, "doc_key long, text_key long, copies long", (1, 1, 1_000_003)
    )
    exploded = copies.explode_duplicates(key_counts).withColumn(
        "task", spark_partition_id()
    )
    assert (
        tuple(
            exploded.agg(count("*"), count_distinct("copy"), F.max("copy") + 1).first()
        )
        == (1_000_003,) * 3
    )
    assert (
        max(row["count"] for row in exploded.groupBy("task").count().collect())
        < 200_000
    )


def test_hot_keys_are_deduplicated_before_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(copies, "COPIES_PER_RUN", 4)
    docs = create_corpus_df(spark, make_hot_key_rows()).repartition(4)
    deduplicated = copies.deduplicate_hot_keys(
        docs, copies.hot_keys(docs.select(*row_key()))
    )
    deduplicated.explain()
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in capsys.readouterr().out.splitlines()
    )
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [*range(7), 1, 50, None]
    )
