"""Check that streaming jobs match the batch SQL given shuffled, multi-file input and simulated crashes."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabvote.models.ensemble import Ensemble
from tabvote.operators.medians import expand_median_buckets
from tabvote.plans import ingest_sql, passengers_sql, score_log_sql
from tabvote.plans.splits import labels
from tabvote.sources import files
from tabvote.sources.tables import (
    MANIFEST_LINES,
    MODEL_SCORES,
    PASSENGER_FEED,
    PASSENGERS_TRAIN,
    TRIAL_LOG,
    Table,
)
from tabvote.streaming import arrivals, monitors, monitors_sql
from tabvote.streaming.job import STATE_STORE_SETTINGS
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    read_table,
    collect_rows,
)


@pytest.fixture
def run_roughly(spark, tiny, tmp_path, monkeypatch):
    """Return a runner that feeds a job four files, crashing before a commit on the second and after one on the third."""
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "output")
    mark_complete = files.mark_complete
    source_dir.mkdir()

    def crash_before_commit(session, folder):
        raise RuntimeError("simulated crash")

    def crash_after_commit(session, folder):
        mark_complete(session, folder)
        raise RuntimeError("simulated crash")

    def run(table: Table, make_job):
        rows = read_table(tiny, table.name)
        batches = np.array_split(np.random.default_rng(0).permutation(len(rows)), 4)
        for file_no, (indices, crash_hook) in enumerate(
            zip(batches, [None, crash_before_commit, crash_after_commit, None])
        ):
            pq.write_table(rows.take(indices), source_dir / f"{file_no}.parquet")
            job = make_job(
                table.stream(spark, str(source_dir), bytes_per_batch=1), output_dir
            )
            monkeypatch.setattr(files, "mark_complete", crash_hook or mark_complete)
            if crash_hook:
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    job.catch_up()
            else:
                job.catch_up()
        return job

    return run


@pytest.mark.parametrize(
    ("table", "make_job", "result", "sql"),
    [
        (
            PASSENGER_FEED,
            monitors.null_profile_job,
            "missing",
            monitors_sql.DAILY_NULL_PROFILE,
        ),
        (
            PASSENGERS_TRAIN,
            monitors.fill_values_job,
            "fill_values",
            monitors_sql.FILL_VALUES,
        ),
        (MODEL_SCORES, monitors.vote_job, "votes", score_log_sql.VOTES),
    ],
    ids=["null profile", "fill values", "votes"],
)
def test_monitors_match_batch_sql(tiny, run_roughly, table, make_job, result, sql):
    assert_matches_sql(run_roughly(table, make_job).read(result), tiny, sql)


def test_running_stream_processes_new_files_and_ignores_duplicates(
    spark, tiny, tmp_path
):
    source_dir = tmp_path / "source"
    feed = read_table(tiny, PASSENGER_FEED.name)
    source_dir.mkdir()
    job = monitors.null_profile_job(
        PASSENGER_FEED.stream(spark, str(source_dir)), str(tmp_path / "output")
    )
    query = job.start(interval="100 milliseconds")
    try:
        for file_no, messages in enumerate([feed[:100], feed, feed[:100]]):
            # Source files must appear atomically, so write to a staging path and then rename.
            pq.write_table(messages, tmp_path / "next.parquet")
            (tmp_path / "next.parquet").rename(source_dir / f"{file_no}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read("missing"), tiny, monitors_sql.DAILY_NULL_PROFILE)


def test_later_batch_rereads_only_counts_near_medians(spark, small, tmp_path):
    source_dir = tmp_path / "source"
    rows = read_table(small, PASSENGERS_TRAIN.name)
    source_dir.mkdir()
    for file_no, indices in enumerate(
        np.array_split(np.arange(len(rows)), [2500, 5000, 7500, 9990])
    ):
        pq.write_table(rows.take(indices), source_dir / f"{file_no}.parquet")
    stream_df = PASSENGERS_TRAIN.stream(spark, str(source_dir), bytes_per_batch=1)
    job = monitors.fill_values_job(stream_df, str(tmp_path / "output")).catch_up()
    assert_matches_sql(job.read("fill_values"), small, monitors_sql.FILL_VALUES)
    expanded_df = expand_median_buckets(
        job.read("bucket_counts"), job.read("value_counts")
    )
    [pushed_filter] = re.findall(
        r"Filter \((.*)\)\n.*Relation",
        expanded_df._jdf.queryExecution().optimizedPlan().toString(),
    )[:1]
    reread_df = job.read("value_counts").where(re.sub(r"#\d+", "", pushed_filter))
    assert 0 < reread_df.count() < job.read("value_counts").count() / 20


def test_search_progress_matches_batch_sql(tiny, run_roughly):
    job = run_roughly(TRIAL_LOG, monitors.search_progress_job)
    assert_matches_sql(monitors.read_progress(job), tiny, monitors_sql.SEARCH_PROGRESS)


def test_metrics_match_batch_sql(spark, tiny, run_roughly):
    job = run_roughly(
        MODEL_SCORES,
        lambda scores_df, output_dir: monitors.build_metrics_job(
            scores_df, labels(spark, tiny), output_dir
        ),
    )
    assert_matches_sql(job.read("metrics"), tiny, monitors_sql.DAILY_METRICS)
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_ingest_job_loads_or_quarantines_each_line_exactly_once(tiny, run_roughly):
    job = run_roughly(MANIFEST_LINES, arrivals.ingest_job)
    assert_matches_sql(job.read("passengers"), tiny, ingest_sql.ACCEPTED_ROWS)
    [(rejected_count,)] = collect_rows(
        run_duckdb_query(
            tiny,
            f"SELECT sum(wrong_field_count + bad_value) FROM ({ingest_sql.LOAD_REPORT})",
        )
    )
    assert job.read("quarantine").count() == rejected_count > 0


def get_incomplete_message_ids(data_dir: str) -> list[tuple]:
    complete_ids_sql = f"SELECT message_id FROM ({passengers_sql.COMPLETE_MESSAGES})"
    return collect_rows(
        run_duckdb_query(
            data_dir, f"SELECT message_id FROM passenger_feed EXCEPT {complete_ids_sql}"
        )
    )


def get_latest_votes(data_dir: str) -> list[tuple]:
    is_latest = "row_number() OVER (PARTITION BY passenger_id ORDER BY sent_at DESC, message_id DESC) = 1"
    rows = run_duckdb_query(
        data_dir, f"FROM ({passengers_sql.COMPLETE_MESSAGES}) QUALIFY {is_latest}"
    ).to_pylist()
    votes = brute_force.predict_saved_labels(data_dir, rows)
    return [
        (row["passenger_id"], row["message_id"], *vote)
        for row, vote in zip(rows, votes)
    ]


def test_feature_job_processes_each_message_exactly_once_with_initial_fill_values(
    spark, tiny, awkward, run_roughly
):
    train_dfs = (
        PASSENGERS_TRAIN.load(spark, data_dir)
        for data_dir in (tiny, awkward, awkward, awkward)
    )
    job = run_roughly(
        PASSENGER_FEED,
        lambda messages_df, output_dir: arrivals.build_feature_job(
            messages_df, next(train_dfs), output_dir
        ),
    )
    assert_matches_sql(job.read("features"), tiny, passengers_sql.COMPLETE_MESSAGES)
    assert_same_rows(
        job.read("quarantine").select("message_id"), get_incomplete_message_ids(tiny)
    )
    for message in job.read("quarantine").collect():
        assert message.missing_features == [
            name for name, value in message.asDict().items() if value is None
        ]


def test_late_message_does_not_overwrite_newer_prediction(spark, tiny, run_roughly):
    train_df = PASSENGERS_TRAIN.load(spark, tiny)
    ensemble = Ensemble.load(spark, tiny)
    job = run_roughly(
        PASSENGER_FEED,
        lambda messages_df, output_dir: arrivals.build_prediction_job(
            messages_df, train_df, ensemble, output_dir
        ),
    )
    assert_same_rows(job.read("predictions").drop("sent_at"), get_latest_votes(tiny))
    assert_same_rows(
        job.read("quarantine").select("message_id"), get_incomplete_message_ids(tiny)
    )


def test_edge_case_messages_are_scored(spark, awkward):
    assert_same_rows(
        arrivals.stream_ensemble_predictions(spark, awkward), get_latest_votes(awkward)
    )
