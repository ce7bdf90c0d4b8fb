"""End-to-end job tests covering file inputs and outputs, reruns and failures."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tabvote.models.linear import LinearModel
from tabvote.operators.completeness import IncompleteDataError
from tabvote.plans import preparation_sql, rescoring_sql
from tabvote.plans.passengers import CSV_FIELDS, FEATURE_SPEC, Inputs
from tabvote.plans.preparation import run_preparation
from tabvote.plans.rescoring import run_rescoring
from tabvote.plans.scoring import unpivot_labels, run_scoring
from tabvote.plans.training import run_prediction
from tabvote.plans.tuning import SearchPlan, run_all_stages
from tabvote.sources.submissions import read_submissions
from tabvote.sources.tables import PASSENGERS_TRAIN, Table
from tabvote.tuning.spaces import COMPACT_SPACES
from tests import brute_force
from tests.awkward_tables import CSV_FILES, SCORING_ROWS, write_edge_case_tables
from tests.support import assert_matches_sql, assert_same_rows, read_table, collect_rows


def test_rerun_overwrites_feature_tables(spark, tiny, awkward, tmp_path):
    run_preparation(spark, Inputs.in_folder(tiny), str(tmp_path))
    prepared = run_preparation(spark, Inputs.in_folder(awkward), str(tmp_path))
    assert_matches_sql(prepared.stacked(), awkward, preparation_sql.FEATURES)
    assert read_table(tmp_path, "score_features").column_names == [
        FEATURE_SPEC.id,
        *FEATURE_SPEC.features,
    ]
    assert json.loads((tmp_path / "features.json").read_text())["numeric"] == [
        "age",
        "fare",
        "family_size",
        "is_alone",
    ]


def test_feature_tables_are_not_written_when_values_are_missing(spark, tiny, tmp_path):
    class_4_rows = [
        (50, 4, None, "male", 1.0, 0, 0, None, fare, None, None) for fare in (None, 5.0)
    ]
    inputs = Inputs.in_folder(
        write_edge_case_tables(
            tmp_path / "in", tiny, passengers_score=SCORING_ROWS + class_4_rows
        )
    )
    with pytest.raises(IncompleteDataError) as exc_info:
        run_preparation(spark, inputs, str(tmp_path / "out"), train_only=True)
    assert exc_info.value.missing == dict.fromkeys(FEATURE_SPEC.features, 0) | {
        "fare": 1
    }
    assert not list(tmp_path.glob("out/*_features.parquet"))


def test_csv_preparation_matches_reference_sql_and_quarantines_bad_lines(
    spark, awkward, csv_inputs, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 40_000})
    prepared = run_preparation(spark, csv_inputs, str(tmp_path / "out"))
    assert_matches_sql(prepared.stacked(), awkward, preparation_sql.CSV_FEATURES)
    quarantined_rows = collect_rows(read_table(tmp_path / "out", "rejected_lines"))
    rejected = {
        text: (Path(name).name, reason) for name, text, reason in quarantined_rows
    }
    assert len(rejected) == 14
    assert rejected['6,0,3,"Cut, Mr. Sho'] == ("train_a.csv", "wrong_field_count")
    assert rejected[CSV_FILES["train_a.csv"][0]] == ("train_a.csv", "bad_value")


def test_prediction_writes_four_submissions_and_saved_models_reproduce_scores(
    spark, tiny, quick_params, tmp_path
):
    inputs = Inputs.in_folder(tiny)
    output = tmp_path / "out"
    predictions_df = run_prediction(spark, inputs, quick_params, str(output))
    submissions_df = read_submissions(
        spark, str(output), FEATURE_SPEC.id, "predicted", ["model string"]
    )
    assert submissions_df.count() == 4 * len(read_table(tiny, "passengers_score"))
    assert_same_rows(
        submissions_df, unpivot_labels(predictions_df).select(*submissions_df.columns)
    )
    assert len(read_table(output / "models" / "ft_transformer", "history")) == 30

    rescored_df = run_scoring(
        spark, inputs, str(output / "models"), str(tmp_path / "again")
    )
    assert_same_rows(rescored_df, predictions_df)
    ensemble_df = read_submissions(
        spark, str(tmp_path / "again"), FEATURE_SPEC.id, FEATURE_SPEC.label
    )
    assert_same_rows(
        ensemble_df, predictions_df.select(FEATURE_SPEC.id, FEATURE_SPEC.label)
    )
    assert_same_rows(
        run_prediction(spark, inputs, quick_params, str(output)), rescored_df
    )


def test_rescoring_merges_out_of_order_and_replayed_messages(spark, tiny, tmp_path):
    feed = read_table(tiny, "passenger_feed").sort_by("sent_at")
    model = LinearModel.load(spark, tiny)
    for batch_id, messages in enumerate(
        [feed[200:], feed[:100], feed[50:250], feed[:1]]
    ):
        pq.write_table(messages, tmp_path / f"{batch_id}.parquet")
        merged_df = run_rescoring(
            spark,
            Inputs.in_folder(tiny),
            str(tmp_path / f"{batch_id}.parquet"),
            model,
            str(tmp_path),
        )
    assert_matches_sql(merged_df, tiny, rescoring_sql.MERGED_PREDICTIONS)
    assert len(pq.read_table(max((tmp_path / "predictions").iterdir()))) <= 1


def test_external_csv_exports_score_same_as_parquet_tables(spark, tiny, tmp_path):
    for table in ("passengers_train", "passengers_score"):
        pdf = (
            read_table(tiny, table)
            .to_pandas()
            .rename(columns={field.name: field.header for field in CSV_FIELDS})
        )
        pdf["Name"] = pdf["Name"].str.replace(",", ",\n")
        (tmp_path / table).mkdir()
        pdf[::2].to_csv(tmp_path / table / "usual.csv", index=False)
        pdf.iloc[1::2, ::-1].to_csv(
            tmp_path / table / "reversed.csv", index_label="Row", lineterminator="\r\n"
        )
    exports = Inputs(
        str(tmp_path / "passengers_train"),
        str(tmp_path / "passengers_score"),
        is_csv=True,
    )
    expected_df = run_scoring(
        spark,
        Inputs.in_folder(tiny),
        tiny,
        str(tmp_path / "a"),
        keep=FEATURE_SPEC.features,
    )
    assert_same_rows(
        run_scoring(
            spark, exports, tiny, str(tmp_path / "b"), keep=FEATURE_SPEC.features
        ),
        expected_df,
    )
    assert len(read_table(tmp_path / "b", "rejected_lines")) == 0


def test_tuning_and_training_scan_labelled_table_once(
    spark, tiny, tmp_path, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_read = Table.read

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def read_and_count(table: Table, *args):
        df = original_read(table, *args)
        return df.mapInArrow(count_rows, df.schema) if table is PASSENGERS_TRAIN else df

    monkeypatch.setattr(Table, "read", read_and_count)
    run_all_stages(
        spark,
        Inputs.in_folder(tiny),
        str(tmp_path),
        SearchPlan(trials=1, spaces=COMPACT_SPACES),
    )
    assert rows_scanned.value == len(read_table(tiny, "passengers_train"))
