"""Parquet table definitions and schemas for job inputs and saved models.

Each table is stored in a data directory as ``NAME.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabvote.sources import files
from tabvote.sources.small import create_local_df

BYTES_PER_BATCH = 16 << 30


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    def path(self, folder: str) -> str:
        return files.table_path(folder, self.name)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            files.require_path(spark, path, f"table {self.name}")
        )

    def load(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from its default path under ``folder``."""
        return self.read(spark, self.path(folder))

    def save(self, spark: SparkSession, folder: str, rows: Iterable[Sequence]) -> None:
        """Write a small table as a single file, overwriting any previous output."""
        create_local_df(spark, rows, self.schema).coalesce(1).write.parquet(
            self.path(folder), "overwrite"
        )

    def stream(
        self, spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream the table's existing and new files in micro-batches of bounded size."""
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        return reader.parquet(
            files.stream_path(
                spark, files.require_path(spark, path, f"table {self.name}")
            )
        )


_RECORD_SCHEMA = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)
RECORD_COLUMNS = tuple(field.split()[0] for field in _RECORD_SCHEMA.split(","))

PASSENGERS_TRAIN = Table(
    "passengers_train", f"passenger_id bigint, survived int, {_RECORD_SCHEMA}"
)
PASSENGERS_SCORE = Table("passengers_score", f"passenger_id bigint, {_RECORD_SCHEMA}")
PASSENGER_FEED = Table(
    "passenger_feed",
    f"message_id bigint, passenger_id bigint, sent_at timestamp, received_at timestamp, {_RECORD_SCHEMA}",
)
MANIFEST_LINES = Table(
    "manifest_lines",
    "line_id bigint, file_name string, is_train boolean, line_no int, line_text string",
)

MODEL_SCORES = Table(
    "model_scores",
    "score_id bigint, run_id bigint, model_family string, passenger_id bigint, logit double, scored_at timestamp",
)
EPOCH_BATCHES = Table(
    "epoch_batches",
    "batch_id bigint, fit_id bigint, epoch_no int, phase string, targets array<int>, logits array<double>",
)
TRIAL_LOG = Table(
    "trial_log",
    "trial_id bigint, sweep_id bigint, model_family string, trial_no int, trial_state string, "
    "score double, params string, error_text string, logged_at timestamp",
)
TRIAL_QUEUE = Table(
    "trial_queue",
    "candidate_id bigint, model_family string, trial_no int, params string",
)
PARAM_FILE = Table("param_file", "file_name string, json_text string")

SAVED_INPUTS = Table(
    "saved_inputs",
    "feature string, slot int, center double, spread double, categories array<string>, default_code int",
)
SAVED_WEIGHTS = Table(
    "saved_weights", "tensor string, shape array<int>, weights array<double>"
)
TRAINING_HISTORY = Table(
    "history",
    "epoch_no int, attempt int, rows_seen bigint, train_loss double, val_loss double, val_accuracy double",
)
SAVED_TREES = Table(
    "saved_trees",
    "tree_no bigint, nodes array<struct<feature: string, threshold: double, left_values: array<string>, "
    "left_node: int, right_node: int, leaf_value: double>>",
)
