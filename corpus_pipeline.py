"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage consumes the full output of the previous one. All but the last preserve the input schema, including any
extra columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabvote.llm.decontamination import drop_contaminated
from tabvote.llm.documents import staged
from tabvote.llm.jaccard import drop_near_duplicates
from tabvote.llm.mixing import mix_sources
from tabvote.llm.quality import QualityModel, select_trusted_documents
from tabvote.llm.queries import N_SHARDS, cycled_weights, read_table
from tabvote.llm.sharding import plan_shards, with_shards, write_shards
from tabvote.operators.frames import repartition_small_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike those marked good in ``labels``. Null counts as short."""
    return QualityModel.fit(
        docs, select_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    ).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights. Null is treated as its own source."""
    return mix_sources(docs, cycled_weights).documents()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` within it to every row, including duplicates. Overwrites both columns."""
    return with_shards(docs, plan_shards(docs, N_SHARDS))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = repartition_small_input(read_table(spark, sf_dir, "documents"), "doc_id")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.data),
        args.output,
    )


if __name__ == "__main__":
    main()
