"""Compare every query expressible in SQL against its reference SQL, run in DuckDB."""

import pytest

from tabvote.operators import encoding
from tabvote.plans import (
    encodings,
    encodings_sql,
    epoch_log,
    epoch_log_sql,
    imputation,
    imputation_sql,
    ingest,
    ingest_sql,
    passengers,
    passengers_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    rescoring,
    rescoring_sql,
    score_log,
    score_log_sql,
    scoring,
    scoring_sql,
    steps,
    steps_sql,
    trial_log,
    trial_log_sql,
)
from tabvote.streaming import arrivals, monitors, monitors_sql
from tests.support import assert_matches_sql, get_physical_plan

SQL_BY_QUERY = {
    passengers.raw_passengers: passengers_sql.RAW_PASSENGERS,
    steps.unfilled_features: steps_sql.FEATURES_BEFORE_IMPUTATION,
    steps.scoring_features: steps_sql.SCORING_FEATURES,
    steps.raw_titles: steps_sql.RAW_TITLES,
    steps.titles: steps_sql.TITLES,
    steps.family_sizes: steps_sql.FAMILY_SIZES,
    steps.travelling_alone: steps_sql.TRAVELLING_ALONE,
    steps.decks: steps_sql.DECKS,
    steps.filled_ports: steps_sql.IMPUTED_PORTS,
    steps.filled_ages: steps_sql.IMPUTED_AGES,
    steps.filled_fares: steps_sql.IMPUTED_FARES,
    steps.first_passengers: steps_sql.FIRST_PASSENGERS,
    steps.segment_accuracy: steps_sql.SEGMENT_ACCURACY,
    steps.segment_log_loss: steps_sql.SEGMENT_LOG_LOSS,
    preparation.prepare_features: preparation_sql.FEATURES,
    preparation.prepare_features_train_only: preparation_sql.LEAK_FREE_FEATURES,
    preparation.prepare_features_from_csv: preparation_sql.CSV_FEATURES,
    preparation.feature_preview: preparation_sql.FEATURE_PREVIEW,
    preparation.derive_features: preparation_sql.DERIVED_MESSAGES,
    preparation.feed_completeness: preparation_sql.FEED_COMPLETENESS,
    ingest.csv_scan: ingest_sql.ACCEPTED_ROWS,
    ingest.csv_load_report: ingest_sql.LOAD_REPORT,
    ingest.csv_infer_types: ingest_sql.INFERRED_TYPES,
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.title_census: profiling_sql.TITLE_COUNTS,
    profiling.column_mode: profiling_sql.COLUMN_MODES,
    profiling.group_median: profiling_sql.GROUP_MEDIANS,
    profiling.global_median: profiling_sql.GLOBAL_MEDIANS,
    imputation.imputed_cells: imputation_sql.IMPUTED_CELLS,
    imputation.impute_fare_by_ticket: imputation_sql.FARES_IMPUTED_BY_TICKET,
    imputation.leakage_report: imputation_sql.LEAKAGE_REPORT,
    encodings.category_vocabulary: encodings_sql.VOCABULARY,
    encodings.unseen_categories: encodings_sql.UNSEEN_CATEGORIES,
    encodings.standard_scale: encodings_sql.SCALED_NUMBERS,
    encodings.ordinal_encode: encodings_sql.ORDINAL_CODES,
    encodings.ordinal_encode_mode: encodings_sql.MESSAGE_CODES,
    encodings.one_hot_encode: encodings_sql.MESSAGE_INDICATORS,
    encodings.design_matrix: encodings_sql.DESIGN_MATRIX,
    encodings.tree_features: encodings_sql.TREE_FEATURES,
    encodings.pack_features: encodings_sql.PACKED_FEATURES,
    scoring.logreg_predict: scoring_sql.LINEAR_PREDICTIONS,
    scoring.gbt_predict: scoring_sql.TREE_PREDICTIONS,
    scoring.ft_tokenize: scoring_sql.TOKEN_EMBEDDINGS,
    scoring.gbt_staged_loss: scoring_sql.STAGED_LOSS,
    rescoring.rescore_changed_passengers: rescoring_sql.MERGED_PREDICTIONS,
    score_log.logit_to_label: score_log_sql.SCORE_LABELS,
    score_log.align_predictions: score_log_sql.PIVOTED_LABELS,
    score_log.majority_vote: score_log_sql.VOTES,
    score_log.accuracy_leaderboard: score_log_sql.LEADERBOARD,
    score_log.predictions_csv_sink: score_log_sql.SUBMITTED_LABELS,
    epoch_log.epoch_metrics: epoch_log_sql.EPOCH_METRICS,
    epoch_log.early_stop_epoch: epoch_log_sql.EARLY_STOPS,
    epoch_log.prune_unpromising_fits: epoch_log_sql.PRUNED_FITS,
    trial_log.best_trial: trial_log_sql.BEST_TRIALS,
    trial_log.best_params_json: trial_log_sql.BEST_PARAMETERS,
    arrivals.stream_csv_ingest: ingest_sql.ACCEPTED_ROWS,
    arrivals.stream_prepare_features: passengers_sql.COMPLETE_MESSAGES,
    monitors.stream_null_profile: monitors_sql.DAILY_NULL_PROFILE,
    monitors.stream_imputation_statistics: monitors_sql.FILL_VALUES,
    monitors.stream_majority_vote: score_log_sql.VOTES,
    monitors.stream_model_metrics: monitors_sql.DAILY_METRICS,
    monitors.stream_search_progress: monitors_sql.SEARCH_PROGRESS,
}

HOT_KEY_QUERIES = [
    preparation.prepare_features,
    profiling.global_median,
    imputation.impute_fare_by_ticket,
    encodings.category_vocabulary,
    encodings.ordinal_encode,
    arrivals.stream_prepare_features,
    monitors.stream_imputation_statistics,
]

DICTIONARY_QUERIES = [
    encodings.unseen_categories,
    encodings.ordinal_encode,
    encodings.ordinal_encode_mode,
    encodings.one_hot_encode,
    encodings.tree_features,
    encodings.pack_features,
]


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", HOT_KEY_QUERIES, ids=lambda query: query.__name__)
def test_hot_key_splitting_preserves_results(spark, small, as_if_large, query):
    assert_matches_sql(query(spark, small), small, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", DICTIONARY_QUERIES, ids=lambda query: query.__name__)
def test_large_vocabulary_join_preserves_results(spark, awkward, monkeypatch, query):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 5)
    result = query(spark, awkward)
    assert "_deck_code" in get_physical_plan(result)
    assert_matches_sql(result, awkward, SQL_BY_QUERY[query])
