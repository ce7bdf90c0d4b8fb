from collections import Counter

import pytest

import corpus_pipeline
from tabvote.llm.documents import staged
from tests.llm import test_decontamination, test_jaccard
from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from tests.llm.test_quality import compute_base_statistics
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.support import read_table, collect_rows


def test_each_stage_processes_previous_stage_output(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = staged(stage(spark, docs, small), name)
        stage_outputs.append(sorted(docs.collect()))
    filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs

    labels = {
        doc_id: quality
        for doc_id, quality, _ in collect_rows(read_table(small, "labels"))
    }
    base_passed_ids = {
        row[0]
        for row in collect_rows(read_table(small, "documents"))
        if not compute_base_statistics(*row)[-1]
    }
    assert (
        {doc_id for doc_id in base_passed_ids if labels.get(doc_id) == 1}
        <= {row.doc_id for row in filtered}
        < base_passed_ids
    )
    assert [row.doc_id for row in deduplicated] == sorted(
        {
            representative_id
            for _, _, representative_id in test_jaccard.brute_force_jaccard_groups(
                filtered
            )
        }
    )
    overlaps = test_decontamination.brute_force_contamination(
        deduplicated, collect_rows(read_table(small, "benchmark"))
    )
    assert (
        decontaminated
        == [
            row
            for row, (_, _, hit_positions, _) in zip(deduplicated, overlaps)
            if not hit_positions
        ]
        != deduplicated
    )
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 3
    assert [row[: len(columns)] for row in sharded] == mixed
    assert_balanced_and_contiguous(sharded, 40)
    assert len({(row.text, row.shard) for row in sharded}) == len(
        {row.text for row in mixed}
    )
    corpus_pipeline.main(["--data", small, "--output", str(tmp_path / "shards")])
    assert (
        sorted(
            spark.read.parquet(str(tmp_path / "shards")).select(*docs.columns).collect()
        )
        == sharded
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_inputs(spark, tiny, name, stage, rows):
    docs = create_corpus_df(spark, rows, clashing=True)
    result = stage(spark, docs, tiny)
    assert name == "sharding" or result.columns == docs.columns
    output_rows = {row[:4] for row in collect_rows(result)}
    assert output_rows <= set(rows) and bool(output_rows) == bool(rows)
