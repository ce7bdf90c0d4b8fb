"""Passenger feature pipeline: feature definitions, derivation, imputation rules and input sources."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tabvote.functions.columns import null_if_empty
from tabvote.functions.derive import (
    collapse_categories,
    equals_flag,
    extract_token,
    prefix_or_default,
    sum_columns,
)
from tabvote.operators.completeness import missing_columns, require_complete
from tabvote.operators.frames import (
    ORIGIN_COLUMN,
    select_features,
    split_by_origin,
    union_tagged,
)
from tabvote.operators.impute import Imputer, MedianRule, ModeRule, impute_mode
from tabvote.sources import files
from tabvote.sources.csv_files import Field, load_lines, read_lines
from tabvote.sources.tables import PASSENGERS_SCORE, PASSENGERS_TRAIN
from tabvote.spec import FeatureSpec

FEATURE_SPEC = FeatureSpec(
    id="passenger_id",
    label="survived",
    numeric=("age", "fare", "family_size", "is_alone"),
    categorical=("pclass", "sex", "embarked", "title", "deck"),
)

# Title extraction regex, titles that keep their own category, and fallback values for title and deck.
TITLE_PATTERN = r" ([A-Za-z]+)\."
COMMON_TITLES = ("Mr", "Miss", "Mrs", "Master")
OTHER_TITLE = "Other"
UNKNOWN_DECK = "U"

AGE_RULE = MedianRule("age", ("pclass", "title"), fallback=True)
FARE_RULE = MedianRule("fare", ("pclass",))
PORT_RULE = ModeRule("embarked")
IMPUTATION_RULES = (AGE_RULE, FARE_RULE, PORT_RULE)

# Passenger CSV schema, in the default column order.
CSV_FIELDS = (
    Field("PassengerId", "passenger_id", "bigint", required=True),
    Field(
        "Survived",
        "survived",
        "int",
        required=True,
        allowed=(0, 1),
        only_if=ORIGIN_COLUMN,
    ),
    Field("Pclass", "pclass", "int", required=True),
    Field("Name", "full_name"),
    Field("Sex", "sex", required=True),
    Field("Age", "age", "double"),
    Field("SibSp", "sibsp", "int", required=True),
    Field("Parch", "parch", "int", required=True),
    Field("Ticket", "ticket"),
    Field("Fare", "fare", "double"),
    Field("Cabin", "cabin"),
    Field("Embarked", "embarked"),
)
RAW_COLUMNS = (ORIGIN_COLUMN, *(field.name for field in CSV_FIELDS))


@dataclass(frozen=True)
class Inputs:
    """Paths to the labelled and scoring passenger data, as Parquet tables or CSV files.

    With ``multi_line``, quoted CSV fields may contain line breaks. Without it, every line break ends the record,
    so a truncated line cannot corrupt adjacent records.
    """

    train: str
    score: str
    is_csv: bool = False
    multi_line: bool = True

    @classmethod
    def in_folder(cls, data_dir: str) -> Inputs:
        return cls(PASSENGERS_TRAIN.path(data_dir), PASSENGERS_SCORE.path(data_dir))

    def read(self, spark: SparkSession, output_dir: str | None = None) -> DataFrame:
        """Read and union both raw inputs. Rejected CSV lines are quarantined under ``output_dir``."""
        if self.is_csv:
            lines_df = union_tagged(
                read_lines(spark, self.train), read_lines(spark, self.score)
            )
            return load_csv_lines(lines_df, output_dir, self.multi_line)
        return union_tagged(
            PASSENGERS_TRAIN.read(spark, self.train),
            PASSENGERS_SCORE.read(spark, self.score),
        )

    def features(
        self, spark: SparkSession, output_dir: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the imputed feature tables for the labelled and scoring passengers."""
        return split_by_origin(build_features(self.read(spark, output_dir)))

    def stored_features(
        self, spark: SparkSession, output_dir: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``features``, but materialize a narrow table so that multi-pass jobs read the raw rows only once."""
        derived_df = files.materialize(
            select_features(
                with_derived_features(self.read(spark, output_dir)), FEATURE_SPEC
            ),
            "derived",
        )
        return split_by_origin(
            _require_complete_features(
                Imputer.fit(derived_df, IMPUTATION_RULES).transform(derived_df)
            )
        )


def load_csv_lines(
    lines_df: DataFrame, output_dir: str | None, multi_line: bool = True
) -> DataFrame:
    """Parse passenger CSV lines tagged with ``is_train`` into raw rows."""
    return load_lines(lines_df, CSV_FIELDS, output_dir, multi_line).select(*RAW_COLUMNS)


def raw_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the labelled and scoring passengers, tagged with ``is_train``."""
    return Inputs.in_folder(data_dir).read(spark)


def with_derived_features(records: DataFrame) -> DataFrame:
    """Add raw_title, title, family_size, is_alone and deck. Any raw field may be missing."""
    raw_title = extract_token("full_name", TITLE_PATTERN)
    family_size = sum_columns(["sibsp", "parch"], offset=1)
    return records.withColumns(
        {
            "raw_title": raw_title,
            "title": collapse_categories(raw_title, COMMON_TITLES, OTHER_TITLE),
            "family_size": family_size,
            "is_alone": equals_flag(family_size, 1),
            "deck": prefix_or_default("cabin", 1, UNKNOWN_DECK),
        }
    )


def with_categorical_features(raw_df: DataFrame) -> DataFrame:
    """Derive and impute the categorical features without computing medians. Empty tickets become null."""
    return with_derived_features(impute_mode(raw_df, PORT_RULE.column)).withColumn(
        "ticket", null_if_empty("ticket")
    )


def learn_fill_values(records: DataFrame) -> Imputer:
    return Imputer.fit(with_derived_features(records), IMPUTATION_RULES)


def load_or_fit_imputer(labelled_df: DataFrame, output_dir: str) -> Imputer:
    """Fit and save the imputer on a job's first run, and reload it on later runs even if the data has changed."""
    try:
        return Imputer.load(labelled_df.sparkSession, output_dir, IMPUTATION_RULES)
    except FileNotFoundError:
        imputer = learn_fill_values(labelled_df)
        imputer.save(output_dir)
        return imputer


def with_features(raw_df: DataFrame, imputer: Imputer | None = None) -> DataFrame:
    """Derive and impute all nine features, raising if any remain missing. The default imputer is fitted on all rows."""
    return _require_complete_features(
        (imputer or learn_fill_values(raw_df)).transform(with_derived_features(raw_df))
    )


def build_features(raw_df: DataFrame, imputer: Imputer | None = None) -> DataFrame:
    """Like ``with_features``, but drop the raw columns."""
    return select_features(with_features(raw_df, imputer), FEATURE_SPEC)


def _require_complete_features(imputed_df: DataFrame) -> DataFrame:
    return require_complete(imputed_df, FEATURE_SPEC.features, may_hold_nan=False)


def build_message_features(messages_df: DataFrame, imputer: Imputer) -> DataFrame:
    """Build features for batch or streaming feed messages, listing any that remain missing in ``missing_features``."""
    imputed_df = imputer.transform(with_derived_features(messages_df)).select(
        "message_id", FEATURE_SPEC.id, "sent_at", *FEATURE_SPEC.features
    )
    return imputed_df.withColumn(
        "missing_features", missing_columns(imputed_df, FEATURE_SPEC.features)
    )


def complete_messages(features: DataFrame) -> DataFrame:
    return features.where(size("missing_features") == 0).drop("missing_features")


def incomplete_messages(features: DataFrame) -> DataFrame:
    return features.where(size("missing_features") > 0)
