"""Read and write submissions: CSV files with one id and one integer label per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabvote.sources import files
from tabvote.sources.small import TooLargeError

# Column names in the submission header.
ID_HEADER = "PassengerId"
LABEL_HEADER = "Survived"

MAX_SINGLE_FILE_ROWS = 10_000_000


def write_submissions(
    df: DataFrame,
    id: str,
    label: str,
    output: str,
    by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write a submission, or one per ``by`` partition in a single pass, overwriting any previous output.

    A submission is a directory of part files, each with a header. ``single_file`` writes each submission as one file
    sorted by id, and raises ``TooLargeError`` if a submission is too large for a single task.
    """
    output_df = df.select(
        *by, col(id).alias(ID_HEADER), col(label).cast("int").alias(LABEL_HEADER)
    )
    if single_file:
        if (
            not output_df.groupBy(*by)
            .count()
            .where(col("count") > MAX_SINGLE_FILE_ROWS)
            .isEmpty()
        ):
            raise TooLargeError(
                f"more than {MAX_SINGLE_FILE_ROWS} rows cannot be written as a single file"
            )
        output_df = (
            output_df.repartition(*by) if by else output_df.repartition(1)
        ).sortWithinPartitions(*by, ID_HEADER)
    writer = output_df.write.partitionBy(list(by)).option(
        "partitionOverwriteMode", "static"
    )
    writer.csv(_submission_path(output, by), "overwrite", header=True)


def read_submissions(
    spark: SparkSession, output: str, id: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Read submissions and validate their headers. ``by`` lists partition columns as DDL, e.g. ``["run_id bigint"]``."""
    schema = ", ".join([f"{ID_HEADER} bigint", f"{LABEL_HEADER} int", *by])
    path = files.require_path(spark, _submission_path(output, by), "submission")
    df = spark.read.csv(path, schema, header=True, enforceSchema=False, mode="FAILFAST")
    return df.select(
        *df.columns[2:], col(ID_HEADER).alias(id), col(LABEL_HEADER).alias(label)
    )


def _submission_path(output: str, by: Sequence[str]) -> str:
    return files.join(output, "submissions" if by else "submission")
