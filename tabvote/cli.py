"""Command-line interface. Run with ``python -m tabvote COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabvote.models.base import ModelNotFoundError
from tabvote.models.ensemble import Ensemble, load_classifier
from tabvote.operators.frames import ORIGIN_COLUMN
from tabvote.plans import (
    encodings,
    epoch_log,
    imputation,
    ingest,
    preparation,
    profiling,
    publishing,
    rescoring,
    score_log,
    scoring,
    training,
    trial_log,
    tuning,
)
from tabvote.plans.passengers import FEATURE_SPEC, Inputs
from tabvote.sources import files
from tabvote.sources.csv_files import stream_lines
from tabvote.sources.tables import (
    MODEL_SCORES,
    PASSENGER_FEED,
    PASSENGERS_TRAIN,
    TRIAL_LOG,
)
from tabvote.spec import DEFAULT_SEED, FAMILIES, LOGISTIC_REGRESSION
from tabvote.streaming import arrivals, monitors
from tabvote.streaming.job import StreamJob
from tabvote.tuning.spaces import COMPACT_SPACES, SEARCH_SPACES, DEFAULT_NUM_TRIALS

MAX_DISPLAY_ROWS = 5

REPORTS = {
    query.__name__: query
    for query in (
        ingest.csv_load_report,
        ingest.csv_infer_types,
        profiling.null_profile,
        profiling.title_census,
        profiling.column_mode,
        profiling.group_median,
        profiling.global_median,
        profiling.approx_fill_medians,
        profiling.approx_cardinalities,
        profiling.approx_frequent_values,
        imputation.imputed_cells,
        imputation.leakage_report,
        encodings.category_vocabulary,
        encodings.unseen_categories,
        preparation.feed_completeness,
        training.holdout_model_comparison,
        training.gbt_penalised_trees,
        scoring.evaluate_saved_models,
        scoring.feature_importance,
        scoring.gbt_staged_loss,
        score_log.accuracy_leaderboard,
        epoch_log.epoch_metrics,
        epoch_log.early_stop_epoch,
        epoch_log.prune_unpromising_fits,
        trial_log.best_trial,
    )
}

OPTIONS = {
    "train": {"required": True, "help": "labelled passengers"},
    "score": {"required": True, "help": "passengers to predict"},
    "csv": {
        "action": "store_true",
        "help": "the passengers are CSV files (implied by a .csv path)",
    },
    "single-line": {
        "action": "store_true",
        "help": "a line break ends a CSV record even inside quotes",
    },
    "output": {"required": True, "help": "folder for everything that the job writes"},
    "train-only": {
        "action": "store_true",
        "help": "learn fill values from the labelled passengers alone",
    },
    "queue": {
        "help": "table of candidates to try; a family without any gets random draws"
    },
    "adaptive": {
        "action": "store_true",
        "help": "propose candidates from earlier scores",
    },
    "compact": {
        "action": "store_true",
        "help": "search small networks and short boosting schedules",
    },
    "trials": {
        "type": int,
        "default": DEFAULT_NUM_TRIALS,
        "help": "trials per model family (default: %(default)s)",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of splits, draws and fits (default: %(default)s)",
    },
    "params": {"required": True, "help": "JSON file of parameters per model family"},
    "family": {"choices": FAMILIES, "help": "use this model family alone"},
    "single-file": {
        "action": "store_true",
        "help": "write each submission as one sorted file",
    },
    "models": {"required": True, "help": "folder of saved models"},
    "source": {"required": True, "help": "table or folder of the rows to process"},
    "name": {
        "required": True,
        "choices": REPORTS,
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"required": True, "help": "folder that holds each table as NAME.parquet"},
    "labelled": {"action": "store_true", "help": "the CSV files have a label column"},
    "interval": {
        "help": 'keep running and look for input this often, as in "1 minute" (default: catch up and stop)'
    },
}
INPUT_OPTIONS = ("train", "score", "csv", "single-line")
SEARCH_OPTIONS = ("queue", "adaptive", "compact", "trials", "seed")
STREAM_OPTIONS = ("source", "interval")

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | StreamJob]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler] = (*options, "output")
        return handler

    return register


@command(*INPUT_OPTIONS, "train-only")
def prepare(spark, args):
    """Build imputed training and scoring feature tables from raw passenger data."""
    prepared = preparation.run_preparation(
        spark, _build_inputs(args), args.output, args.train_only
    )
    return preparation.summarise(prepared.train, prepared.score)


@command(*INPUT_OPTIONS, *SEARCH_OPTIONS)
def tune(spark, args):
    """Tune hyperparameters for all three model families and save the best ones."""
    return tuning.get_best_trials_by_family(
        tuning.run_tuning(
            spark, _build_inputs(args), args.output, _build_search_plan(args)
        )
    )


@command(*INPUT_OPTIONS, "params", "family", "seed", "single-file")
def predict(spark, args):
    """Train on all labelled passengers, score the rest, compute the ensemble vote and write the submissions."""
    paths = (_build_inputs(args), args.params, args.output)
    options = {"seed": args.seed, "single_file": args.single_file}
    if args.family:
        return training.run_single_model(spark, *paths, args.family, **options)
    return training.run_prediction(spark, *paths, **options)


@command(*INPUT_OPTIONS, *SEARCH_OPTIONS, "single-file")
def run(spark, args):
    """Tune, then predict with the best hyperparameters. An interrupted run resumes on restart."""
    return tuning.run_all_stages(
        spark,
        _build_inputs(args),
        args.output,
        _build_search_plan(args),
        args.single_file,
    )


@command(*INPUT_OPTIONS, "params", "seed")
def publish(spark, args):
    """Train all three models and publish them to a directory for scoring, replacing earlier models."""
    params = training.load_params(spark, args.params)
    model_parts_df = publishing.run_publishing(
        spark, _build_inputs(args), params, args.output, args.seed
    )
    return model_parts_df.groupBy("model_family").count()


@command(*INPUT_OPTIONS, "models", "single-file")
def score(spark, args):
    """Score with saved models and write the ensemble submission."""
    return scoring.run_scoring(
        spark, _build_inputs(args), args.models, args.output, args.single_file
    )


@command(*INPUT_OPTIONS, "source", "models", "family")
def rescore(spark, args):
    """Upsert predictions for new and corrected passengers, using logistic regression by default."""
    model = load_classifier(spark, args.models, args.family or LOGISTIC_REGRESSION)
    return rescoring.run_rescoring(
        spark, _build_inputs(args), args.source, model, args.output
    )


@command("source")
def export_scores(spark, args):
    """Write a submission for each model and ensemble vote in a score log."""
    return score_log.run_score_export(spark, args.source, args.output)


@command("name", "data")
def report(spark, args):
    """Run the named report on a data directory and write the result as a table."""
    return files.overwrite_table(
        REPORTS[args.name](spark, args.data), args.output, args.name
    )


@command(*STREAM_OPTIONS, "labelled", "single-line")
def stream_csv(spark, args):
    """Load passenger CSV files into a typed table as they arrive."""
    lines = stream_lines(spark, args.source).withColumn(
        ORIGIN_COLUMN, lit(args.labelled)
    )
    return arrivals.ingest_job(lines, args.output, multi_line=not args.single_line)


@command(*STREAM_OPTIONS, "train")
def stream_features(spark, args):
    """Build imputed features from incoming messages."""
    messages_df = PASSENGER_FEED.stream(spark, args.source)
    train_df = PASSENGERS_TRAIN.read(spark, args.train)
    return arrivals.build_feature_job(messages_df, train_df, args.output)


@command(*STREAM_OPTIONS, "train", "models")
def stream_predictions(spark, args):
    """Maintain the saved ensemble's prediction for each passenger's latest message."""
    messages_df = PASSENGER_FEED.stream(spark, args.source)
    train_df = PASSENGERS_TRAIN.read(spark, args.train)
    return arrivals.build_prediction_job(
        messages_df, train_df, Ensemble.load(spark, args.models), args.output
    )


@command(*STREAM_OPTIONS)
def stream_null_profile(spark, args):
    """Count missing values in incoming messages per day and column."""
    return monitors.null_profile_job(
        PASSENGER_FEED.stream(spark, args.source), args.output
    )


@command(*STREAM_OPTIONS)
def stream_fill_values(spark, args):
    """Update the imputation values as labelled passenger records arrive."""
    return monitors.fill_values_job(
        PASSENGERS_TRAIN.stream(spark, args.source), args.output
    )


@command(*STREAM_OPTIONS)
def stream_votes(spark, args):
    """Update each passenger's ensemble vote as scores arrive."""
    return monitors.vote_job(MODEL_SCORES.stream(spark, args.source), args.output)


@command(*STREAM_OPTIONS, "train")
def stream_metrics(spark, args):
    """Update each model's daily accuracy and log loss as scores arrive."""
    labels_df = PASSENGERS_TRAIN.read(spark, args.train).select(
        FEATURE_SPEC.id, FEATURE_SPEC.label
    )
    return monitors.build_metrics_job(
        MODEL_SCORES.stream(spark, args.source), labels_df, args.output
    )


@command(*STREAM_OPTIONS)
def stream_search_progress(spark, args):
    """Monitor running hyperparameter searches: trial counts by state and the best trial so far."""
    return monitors.search_progress_job(
        TRIAL_LOG.stream(spark, args.source), args.output
    )


def _build_inputs(args: argparse.Namespace) -> Inputs:
    return Inputs(
        args.train,
        args.score,
        args.csv or args.train.endswith(".csv"),
        multi_line=not args.single_line,
    )


def _build_search_plan(args: argparse.Namespace) -> tuning.SearchPlan:
    spaces = COMPACT_SPACES if args.compact else SEARCH_SPACES
    return tuning.SearchPlan(
        args.queue, args.adaptive, args.trials, args.seed, spaces=spaces
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabvote", description="Tabular classification jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tabvote").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tabvote").getOrCreate()
    try:
        result = args.function(spark, args)
    except (FileNotFoundError, ModelNotFoundError, ValueError) as error:
        raise SystemExit(f"tabvote: {error}") from error
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif args.interval:
        result.start(args.interval).awaitTermination()
    else:
        result.catch_up()
