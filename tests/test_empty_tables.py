"""Tests for empty tables and columns in which every value is missing."""

import pytest

from tabvote.operators.completeness import IncompleteDataError
from tabvote.plans import (
    imputation,
    imputation_sql,
    preparation,
    profiling,
    profiling_sql,
    scoring,
    training,
)
from tabvote.streaming import arrivals, monitors, monitors_sql
from tests.awkward_tables import TRAIN_ROWS, write_edge_case_tables
from tests.support import assert_matches_sql
from tests.test_queries_against_sql import SQL_BY_QUERY

GROWING_TABLES = (
    "passengers_score",
    "passenger_feed",
    "manifest_lines",
    "model_scores",
    "epoch_batches",
    "trial_log",
)


@pytest.fixture(scope="module")
def only_training(tmp_path_factory, tiny) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), tiny, **{name: [] for name in GROWING_TABLES}
    )


@pytest.fixture(scope="module")
def blank_columns(tmp_path_factory, tiny) -> str:
    train_rows = [
        (*row[:5], None, *row[6:8], None, float("nan"), None, "") for row in TRAIN_ROWS
    ]
    scoring_rows = [(row[0], *row[2:]) for row in train_rows]
    return write_edge_case_tables(
        tmp_path_factory.mktemp("blank"),
        tiny,
        passengers_train=train_rows,
        passengers_score=scoring_rows,
    )


@pytest.mark.parametrize(
    "query", [query for query in SQL_BY_QUERY if query is not profiling.null_profile]
)
def test_queries_match_reference_sql_on_empty_tables(spark, only_training, query):
    assert_matches_sql(query(spark, only_training), only_training, SQL_BY_QUERY[query])


def test_null_profile_reports_zero_counts_for_empty_table(spark, only_training):
    profile_df = profiling.null_profile(spark, only_training).where(
        "table_name = 'passengers_score'"
    )
    assert [(row.cells, row.missing) for row in profile_df.collect()] == [(0, 0)] * 11


@pytest.mark.parametrize(
    "query",
    [
        scoring.ensemble_predict,
        training.logreg_submission,
        arrivals.stream_ensemble_predictions,
    ],
)
def test_empty_scoring_input_returns_no_predictions(spark, only_training, query):
    assert query(spark, only_training).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (imputation.imputed_cells, imputation_sql.IMPUTED_CELLS),
        (imputation.impute_fare_by_ticket, imputation_sql.FARES_IMPUTED_BY_TICKET),
        (imputation.leakage_report, imputation_sql.LEAKAGE_REPORT),
        (profiling.column_mode, profiling_sql.COLUMN_MODES),
        (profiling.group_median, profiling_sql.GROUP_MEDIANS),
        (monitors.stream_imputation_statistics, monitors_sql.FILL_VALUES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_match_reference_sql_when_columns_cannot_be_imputed(
    spark, blank_columns, query, sql
):
    assert_matches_sql(query(spark, blank_columns), blank_columns, sql)


def test_preparation_raises_when_columns_cannot_be_imputed(spark, blank_columns):
    with pytest.raises(IncompleteDataError, match="age: 22, fare: 22, embarked: 22"):
        preparation.prepare_features(spark, blank_columns)


def test_all_null_column_has_no_categories(spark, blank_columns):
    assert ("ticket", 0, 0) in profiling.approx_cardinalities(
        spark, blank_columns
    ).collect()
    assert (
        profiling.approx_frequent_values(spark, blank_columns)
        .where("column_name = 'ticket'")
        .isEmpty()
    )
