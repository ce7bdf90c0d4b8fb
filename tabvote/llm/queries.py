"""Report queries that run each corpus operator with its production parameters on the tables in a data directory."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tabvote.llm import secret_scan
from tabvote.llm.decontamination import find_contamination
from tabvote.llm.jaccard import near_duplicate_groups
from tabvote.llm.mixing import mix_sources
from tabvote.llm.quality import QualityModel, select_trusted_documents
from tabvote.llm.repeats import remove_repeats
from tabvote.llm.sharding import plan_shards
from tabvote.llm.site_templates import extract_main_text
from tabvote.llm.token_files import ids_crc32, read_token_files, write_token_files
from tabvote.llm.tokenizing import vocabulary_path
from tabvote.operators.frames import repartition_small_input
from tabvote.sources.files import scratch_path, table_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
VOCABULARY, END_ID = "word_bpe_49k.json", 1
N_SHARDS, RECORD_HEADER_BYTES = 40, 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def cycled_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2, 1 in source order."""
    return list(islice(cycle(SOURCE_WEIGHT_CYCLE), len(sources)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix the size of the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents"), cycled_weights).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing every repeated 200-byte substring."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality statistics and whether it is similar enough to the documents labelled good."""
    docs = read_texts(spark, data_dir)
    model = QualityModel.fit(
        docs, select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
    return model.judge(docs).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    return near_duplicate_groups(read_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with the benchmark, and which items match."""
    return find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of the regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    docs = read_texts(spark, data_dir)
    return secret_scan.find_secrets(
        docs, secret_scan.build_identifier_dictionary(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(
        repartition_small_input(read_table(spark, data_dir, "pages"), "page_id")
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, token count and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        vocabulary_path(VOCABULARY),
        END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, co-locating identical texts where they fit."""
    return plan_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (col("n_bytes") + RECORD_HEADER_BYTES).alias("size"),
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
