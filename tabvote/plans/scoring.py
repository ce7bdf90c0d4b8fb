"""Scoring and evaluation with saved models. No models are fitted here, and scored tables are never joined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, when

from tabvote.models.base import Classifier
from tabvote.models.boosting import EARLY_STOPPING_ROUNDS
from tabvote.models.ensemble import Ensemble
from tabvote.models.examples import encode_row
from tabvote.models.linear import LinearModel
from tabvote.models.transformer import TransformerModel
from tabvote.models.trees import TreeModel
from tabvote.operators.frames import split_by_origin, repartition_small_input
from tabvote.operators.importance import (
    aggregate_metrics_by_feature,
    with_permuted_features,
)
from tabvote.operators.metrics import find_early_stop
from tabvote.plans.passengers import FEATURE_SPEC, Inputs, with_features
from tabvote.sources import files
from tabvote.sources.small import create_local_df
from tabvote.sources.submissions import write_submissions
from tabvote.spec import ENSEMBLE, LABEL_COLUMNS


def predict_with_ensemble(
    ensemble: Ensemble, features: DataFrame, keep: Sequence[str] = (FEATURE_SPEC.id,)
) -> DataFrame:
    """Return the ``keep`` columns, each model's label and the majority vote as ``survived``."""
    scored = ensemble.transform(repartition_small_input(features, FEATURE_SPEC.id))
    return scored.select(
        *keep, *LABEL_COLUMNS.values(), col("predicted").alias(FEATURE_SPEC.label)
    )


def unpivot_labels(
    votes: DataFrame, keep: Sequence[str] = (FEATURE_SPEC.id,)
) -> DataFrame:
    """Unpivot the model and ensemble label columns into (keep, model, predicted) rows, dropping null labels."""
    columns = [
        col(column).alias(model)
        for model, column in (LABEL_COLUMNS | {ENSEMBLE: FEATURE_SPEC.label}).items()
    ]
    return (
        votes.select(*keep, *columns)
        .unpivot(list(keep), None, "model", "predicted")
        .dropna(subset="predicted")
    )


def submit(predictions: DataFrame, output: str, single_file: bool = False) -> DataFrame:
    """Materialize predictions under ``output`` so scoring runs once, then write the submission and return the table."""
    materialized = files.overwrite_table(predictions, output, "predictions")
    write_submissions(
        materialized,
        FEATURE_SPEC.id,
        FEATURE_SPEC.label,
        output,
        single_file=single_file,
    )
    return materialized


def run_scoring(
    spark: SparkSession,
    inputs: Inputs,
    models_dir: str,
    output: str,
    single_file: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run inference with the three models saved under ``models_dir`` and write their majority vote as a submission.

    ``keep`` lists the raw columns and features to pass through to the predictions table.
    """
    ensemble = Ensemble.load(spark, models_dir)
    _, unlabelled = split_by_origin(with_features(inputs.read(spark, output)))
    return submit(
        predict_with_ensemble(ensemble, unlabelled, [FEATURE_SPEC.id, *keep]),
        output,
        single_file,
    )


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three saved models' labels and their majority vote for each unlabelled passenger."""
    return run_scoring(
        spark,
        Inputs.in_folder(data_dir),
        data_dir,
        files.scratch_path(spark, "scoring"),
    )


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled passenger's logit, probability and label with the saved logistic regression."""
    return _predict(
        LinearModel.load(spark, data_dir), _load_unlabelled_features(spark, data_dir)
    )


def gbt_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled passenger's logit, probability and label with the saved boosted trees."""
    return _predict(
        TreeModel.load(spark, data_dir),
        repartition_small_input(
            _load_unlabelled_features(spark, data_dir), FEATURE_SPEC.id
        ),
    )


def ft_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled passenger's logit, probability and label with the saved transformer."""
    return _predict(
        TransformerModel.load(spark, data_dir),
        repartition_small_input(
            _load_unlabelled_features(spark, data_dir), FEATURE_SPEC.id
        ),
    )


def ft_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved tokenizer's embeddings for each unlabelled passenger: the CLS token, then one per feature."""
    tokens = TransformerModel.load(spark, data_dir).tokens()
    return _load_unlabelled_features(spark, data_dir).select(
        FEATURE_SPEC.id, posexplode(tokens).alias("token_no", "embedding")
    )


def ft_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one embedding vector per unlabelled passenger with the saved encoder."""
    embedding = TransformerModel.load(spark, data_dir).embedding()
    return repartition_small_input(
        _load_unlabelled_features(spark, data_dir), FEATURE_SPEC.id
    ).select(FEATURE_SPEC.id, embedding.alias("embedding"))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's accuracy and log loss, and the ensemble's accuracy, on all labelled rows."""
    ensemble = Ensemble.load(spark, data_dir)
    labelled, _ = Inputs.in_folder(data_dir).features(spark)
    return ensemble.evaluate(
        repartition_small_input(labelled, FEATURE_SPEC.id), FEATURE_SPEC.label
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss for the saved models and ensemble, at baseline and with each feature permuted."""
    ensemble = Ensemble.load(spark, data_dir)
    labelled, _ = Inputs.in_folder(data_dir).features(spark)
    permutation_metrics = ensemble.evaluate(
        with_permuted_features(labelled, FEATURE_SPEC.id, FEATURE_SPEC.features),
        FEATURE_SPEC.label,
        ["swaps"],
    )
    results = aggregate_metrics_by_feature(permutation_metrics, ["model"])
    metric_columns = []
    for metric in ("accuracy", "log_loss"):
        baseline = F.max(when(isnull("feature"), col(metric))).over(
            Window.partitionBy("model")
        )
        metric_columns += [baseline.alias(f"base_{metric}"), metric]
    return results.select("model", "feature", "scored_rows", *metric_columns).where(
        isnotnull("feature")
    )


def gbt_staged_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved trees' per-round loss and accuracy on the labelled rows, flagging the early stopping point."""
    model = TreeModel.load(spark, data_dir)
    labelled, _ = Inputs.in_folder(data_dir).features(spark)
    scores = model.round_scores(
        repartition_small_input(labelled, FEATURE_SPEC.id).select(
            encode_row(model.encoding, FEATURE_SPEC.label)
        )
    )
    early_stop = find_early_stop(
        [score.log_loss for score in scores], EARLY_STOPPING_ROUNDS
    )
    rows = [
        (*score, step <= (early_stop.step or step), step == early_stop.best)
        for step, score in enumerate(scores, 1)
    ]
    schema = "tree_no bigint, log_loss double, accuracy double, reached boolean, is_best boolean"
    return create_local_df(spark, rows, schema)


def _load_unlabelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.in_folder(data_dir).features(spark)[1]


def _predict(model: Classifier, features: DataFrame) -> DataFrame:
    return model.transform(features).select(
        FEATURE_SPEC.id,
        "logit",
        "probability",
        col("predicted").alias(FEATURE_SPEC.label),
    )
