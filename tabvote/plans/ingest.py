"""Ingestion and profiling of raw passenger CSV files stored as a table of lines.

``passengers.Inputs`` applies the same loading logic directly to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabvote.plans.passengers import CSV_FIELDS, load_csv_lines
from tabvote.sources import csv_files, files
from tabvote.sources.tables import MANIFEST_LINES


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each accepted line into a typed row. Rejected lines are quarantined with their file, text and reason."""
    return load_csv_lines(
        MANIFEST_LINES.load(spark, data_dir), files.scratch_path(spark, "csv-load")
    )


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by outcome: empty, wrong field count, invalid value or accepted."""
    return csv_files.build_load_report(
        csv_files.parse_lines(MANIFEST_LINES.load(spark, data_dir), CSV_FIELDS)
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, as a load without an explicit schema would."""
    return csv_files.infer_types(
        MANIFEST_LINES.load(spark, data_dir), CSV_FIELDS, by=["file_name"]
    )
