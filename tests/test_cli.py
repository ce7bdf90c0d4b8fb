import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabvote.cli import main
from tabvote.plans.passengers import Inputs
from tabvote.spec import FAMILIES
from tests.awkward_tables import CSV_FILES

TRAIN_ARGS = "--train {0}/passengers_train.parquet"
PASSENGER_ARGS = TRAIN_ARGS + " --score {0}/passengers_score.parquet"
FEED = "--source {0}/passenger_feed.parquet"
SCORES = "--source {0}/model_scores.parquet"
MODELS = "--models {0}"


@pytest.mark.parametrize(
    ("command", "options", "table", "rows"),
    [
        ("prepare", [PASSENGER_ARGS, "--train-only"], "train_features.parquet", 11),
        ("score", [PASSENGER_ARGS, MODELS], "predictions.parquet", 5),
        (
            "rescore",
            [PASSENGER_ARGS, MODELS, FEED, "--family boosted_trees"],
            "quarantine",
            3,
        ),
        ("report", ["--name null_profile --data {0}"], "null_profile.parquet", 22),
        ("stream-features", [TRAIN_ARGS, FEED], "features", 5),
        ("stream-predictions", [TRAIN_ARGS, FEED, MODELS], "predictions", 3),
        ("stream-null-profile", [FEED], "missing", 30),
        (
            "stream-fill-values",
            ["--source {0}/passengers_train.parquet"],
            "fill_values",
            6,
        ),
        ("stream-votes", [SCORES], "votes", 4),
        ("stream-metrics", [TRAIN_ARGS, SCORES], "metrics", 4),
        ("stream-search-progress", ["--source {0}/trial_log.parquet"], "progress", 4),
    ],
)
def test_command_writes_output_table(
    spark, awkward, tmp_path, command, options, table, rows
):
    main(
        [
            command,
            *(arg.format(awkward) for arg in " ".join(options).split()),
            "--output",
            str(tmp_path),
        ]
    )
    assert len(pq.read_table(tmp_path / table)) == rows


def test_exported_scores_are_partitioned_by_run_and_model(spark, awkward, tmp_path):
    main(
        [
            "export-scores",
            "--source",
            f"{awkward}/model_scores.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    assert len(list(tmp_path.glob("submissions/run_id=*/model=*"))) == 8


def test_run_command_reuses_completed_tuning_trials(spark, tiny, tmp_path):
    inputs = Inputs.in_folder(tiny)
    path_args = [
        "--train",
        inputs.train,
        "--score",
        inputs.score,
        "--output",
        str(tmp_path),
    ]
    for command in ("tune", "run"):
        main([command, *path_args, "--compact", "--trials", "1", "--seed", "7"])
    assert tuple(json.loads((tmp_path / "best_params.json").read_text())) == FAMILIES
    assert pq.read_table(tmp_path / "trials.parquet")["attempt"].to_pylist() == [
        1,
        1,
        1,
    ]
    assert len(pq.read_table(tmp_path / "predictions.parquet")) == len(
        pq.read_table(inputs.score)
    )


def test_run_command_reports_cause_when_no_trial_completes(spark, csv_inputs, tmp_path):
    """The only passenger with label 0 in these files is in the holdout set, so the training set has one class."""
    path_args = [
        "--train",
        csv_inputs.train,
        "--score",
        csv_inputs.score,
        "--output",
        str(tmp_path / "out"),
    ]
    with pytest.raises(
        SystemExit, match="no trial of .* completed.*survived has only one value"
    ):
        main(["run", *path_args, "--single-line", "--compact", "--trials", "1"])


def test_predict_writes_single_model_submission_from_csv(
    spark, csv_inputs, quick_params, tmp_path
):
    path_args = [
        "--train",
        csv_inputs.train,
        "--score",
        csv_inputs.score,
        "--output",
        str(tmp_path / "out"),
    ]
    main(
        [
            "predict",
            *path_args,
            "--params",
            quick_params,
            "--family",
            "logistic_regression",
            "--single-file",
        ]
    )
    [submission] = tmp_path.glob("out/submission/*.csv")
    ids = [line.split(",")[0] for line in submission.read_text().splitlines()]
    assert ids == ["PassengerId", "21", "9223372036854775807"]


def test_error_identifies_missing_input(spark, tiny, tmp_path):
    inputs = Inputs.in_folder(tiny)
    path_args = ["--train", inputs.train, "--output", str(tmp_path)]
    with pytest.raises(SystemExit, match="table passengers_score not found: .*nowhere"):
        main(["prepare", *path_args, "--score", str(tmp_path / "nowhere")])
    with pytest.raises(SystemExit, match="parameter file not found"):
        main(["predict", *path_args, "--score", inputs.score, "--params", "none"])


def test_stream_csv_ingests_files_incrementally(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    source.mkdir()
    lines = CSV_FILES["train_a.csv"]
    for name, content in {
        "first.csv": lines,
        "headless.csv": lines[1:3],
        "second.csv": lines,
    }.items():
        (source / name).write_text("\n".join(content))
        main(
            [
                "stream-csv",
                "--labelled",
                "--single-line",
                "--source",
                str(source),
                "--output",
                str(output),
            ]
        )
    assert len(pq.read_table(output / "passengers")) == 2 * 6
    quarantined = pq.read_table(output / "quarantine")["file_name"].to_pylist()
    assert Counter(Path(name).name for name in quarantined) == {
        "first.csv": 13,
        "headless.csv": 2,
        "second.csv": 13,
    }
