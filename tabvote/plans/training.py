"""Train models on the labelled passengers and generate submissions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabvote.models import boosting, transformer_training
from tabvote.models.base import Classifier
from tabvote.models.ensemble import Ensemble, Params, fit_classifier, make_params
from tabvote.models.examples import Examples, split_examples
from tabvote.operators.frames import repartition_small_input
from tabvote.operators.metrics import find_early_stop
from tabvote.operators.split import HOLDOUT, SPLIT_COLUMN, TRAIN, stratified_split
from tabvote.plans.passengers import FEATURE_SPEC, Inputs
from tabvote.plans.scoring import unpivot_labels, submit, predict_with_ensemble
from tabvote.sources import files
from tabvote.sources.params import read_params
from tabvote.sources.small import create_local_df
from tabvote.sources.submissions import write_submissions
from tabvote.sources.tables import PARAM_FILE, SAVED_TREES, TRAINING_HISTORY
from tabvote.spec import (
    BOOSTED_TREES,
    DEFAULT_SEED,
    FAMILIES,
    FT_TRANSFORMER,
    LOGISTIC_REGRESSION,
)

EPOCHS_BEFORE_RESTART = 10
STRONGEST_PENALTY = 10.0


def load_params(
    spark: SparkSession, path: str, families: Sequence[str] = FAMILIES
) -> dict[str, Params]:
    """Load and validate each family's parameters. Raise if the file or a family is missing, or a value is invalid."""
    return {
        family: make_params(family, values)
        for family, values in read_params(spark, path, families).items()
    }


def run_prediction(
    spark: SparkSession,
    inputs: Inputs,
    params_path: str,
    output: str,
    seed: int = DEFAULT_SEED,
    single_file: bool = False,
) -> DataFrame:
    """Refit all three models on the labelled rows, score the unlabelled rows and take the majority vote.

    Writes the models, the predictions table, and a submission for each model and the ensemble under ``output``.
    """
    params = load_params(spark, params_path)
    return fit_and_submit(
        *inputs.stored_features(spark, output), params, output, seed, single_file
    )


def fit_and_submit(
    labelled: DataFrame,
    unlabelled: DataFrame,
    params: dict[str, Params],
    output: str,
    seed: int,
    single_file: bool,
) -> DataFrame:
    with Examples(labelled, FEATURE_SPEC) as examples:
        ensemble = Ensemble.fit(examples, params, seed, files.join(output, "models"))
    predictions = files.overwrite_table(
        predict_with_ensemble(ensemble, unlabelled), output, "predictions"
    )
    write_submissions(
        unpivot_labels(predictions),
        FEATURE_SPEC.id,
        "predicted",
        output,
        ["model"],
        single_file,
    )
    return predictions


def run_single_model(
    spark: SparkSession,
    inputs: Inputs,
    params_path: str,
    output: str,
    family: str,
    seed: int = DEFAULT_SEED,
    single_file: bool = False,
) -> DataFrame:
    """Run the prediction job for one model family and return each unlabelled passenger's probability and label."""
    params = load_params(spark, params_path, [family])[family]
    labelled, unlabelled = inputs.stored_features(spark, output)
    model = _fit(labelled, params, seed, files.join(output, "models", family))
    scored = model.transform(repartition_small_input(unlabelled, FEATURE_SPEC.id))
    label = (col("probability") > 0.5).cast("int").alias(FEATURE_SPEC.label)
    return submit(
        scored.select(FEATURE_SPEC.id, "probability", label), output, single_file
    )


def train_predict_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all three models and return their labels and majority vote for each unlabelled passenger."""
    output = files.scratch_path(spark, "prediction")
    return run_prediction(
        spark, Inputs.in_folder(data_dir), PARAM_FILE.path(data_dir), output
    )


def logreg_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a submission from a logistic regression fitted on all labelled rows."""
    return _build_submission(spark, data_dir, LOGISTIC_REGRESSION)


def gbt_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a submission from boosted trees fitted on all labelled rows."""
    return _build_submission(spark, data_dir, BOOSTED_TREES)


def ft_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a submission from a transformer trained on all labelled rows."""
    return _build_submission(spark, data_dir, FT_TRANSFORMER)


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all labelled rows and return its weights by design-matrix slot (intercept at -1)."""
    _, model = _fit_on_labelled(spark, data_dir, LOGISTIC_REGRESSION)
    slots = [*enumerate(model.encoding.terms), (-1, "intercept")]
    rows = [(*slot, weight) for slot, weight in zip(slots, model.weights)]
    return create_local_df(spark, rows, "slot int, term string, weight double")


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on all labelled rows and return the in-sample logits and predicted labels."""
    return _predict_labelled_rows(*_fit_on_labelled(spark, data_dir, BOOSTED_TREES))


def gbt_penalised_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with the search space's maximum L1 and L2 regularization and return each round's tree and training loss."""
    params = replace(
        _load_family_params(spark, data_dir, BOOSTED_TREES),
        reg_alpha=STRONGEST_PENALTY,
        reg_lambda=STRONGEST_PENALTY,
    )
    with Examples(_load_labelled_features(spark, data_dir), FEATURE_SPEC) as train:
        rounds = boosting.Booster(train, params.max_bin).rounds(params)
        rows = [(tree.tree_no, tree.nodes, tree.train_loss) for tree in rounds]
    return create_local_df(spark, rows, f"{SAVED_TREES.schema}, train_loss double")


def ft_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a transformer on all labelled rows and return the in-sample logits and predicted labels."""
    return _predict_labelled_rows(*_fit_on_labelled(spark, data_dir, FT_TRANSFORMER))


def gbt_fit_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with early stopping and return per-round hold-out loss and accuracy, flagging the best round."""
    params = _load_family_params(spark, data_dir, BOOSTED_TREES)
    labelled = _load_labelled_features(spark, data_dir)
    with split_examples(labelled, FEATURE_SPEC) as split:
        model, scores = boosting.gbt_fit_early_stop(split, params)
    rows = [(*score, score.tree_no == len(model.trees)) for score in scores]
    return create_local_df(
        spark,
        rows,
        "round_no int, val_loss double, val_accuracy double, is_best boolean",
    )


def ft_fit_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a transformer with early stopping on hold-out loss and return per-epoch losses and hold-out accuracy."""
    params = _load_family_params(spark, data_dir, FT_TRANSFORMER)
    labelled = _load_labelled_features(spark, data_dir)
    with split_examples(labelled, FEATURE_SPEC) as split:
        _, history = transformer_training.ft_fit_early_stop(split, params)
    best_epoch = find_early_stop(
        [epoch.val_loss for epoch in history],
        transformer_training.EARLY_STOPPING_PATIENCE,
    ).best
    epochs = create_local_df(spark, history, TRAINING_HISTORY.schema).drop(
        "attempt", "rows_seen"
    )
    return epochs.withColumn("is_best", col("epoch_no") == best_epoch)


def ft_fit_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt transformer training, resume it from its inputs and checkpoints, and return the training history."""
    checkpoint_dir = files.scratch_path(spark, "checkpoints")

    def run_training(**overrides: int) -> list[transformer_training.EpochMetrics]:
        params = replace(
            _load_family_params(spark, data_dir, FT_TRANSFORMER), **overrides
        )
        with Examples(_load_labelled_features(spark, data_dir), FEATURE_SPEC) as train:
            return transformer_training.ft_fit(
                train, params, checkpoints=checkpoint_dir
            )[1]

    run_training(epochs=EPOCHS_BEFORE_RESTART)
    return create_local_df(spark, run_training(), TRAINING_HISTORY.schema).drop(
        "val_loss", "val_accuracy"
    )


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all three models on the training split and return the hold-out accuracy of each model and the ensemble."""
    params = load_params(spark, PARAM_FILE.path(data_dir))
    split_df = stratified_split(
        _load_labelled_features(spark, data_dir), FEATURE_SPEC.label, FEATURE_SPEC.id
    )
    with Examples(split_df.where(col(SPLIT_COLUMN) == TRAIN), FEATURE_SPEC) as train:
        ensemble = Ensemble.fit(train, params)
    results = ensemble.evaluate(
        repartition_small_input(
            split_df.where(col(SPLIT_COLUMN) == HOLDOUT), FEATURE_SPEC.id
        ),
        FEATURE_SPEC.label,
    )
    return results.withColumnRenamed("scored_rows", "holdout_rows").drop("log_loss")


def _load_family_params(spark: SparkSession, data_dir: str, family: str) -> Params:
    return load_params(spark, PARAM_FILE.path(data_dir), [family])[family]


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.in_folder(data_dir).stored_features(spark)[0]


def _fit(labelled: DataFrame, params: Params, seed: int, model_dir: str) -> Classifier:
    with Examples(labelled, FEATURE_SPEC) as examples:
        return fit_classifier(examples, params, seed, model_dir)


def _fit_on_labelled(
    spark: SparkSession, data_dir: str, family: str
) -> tuple[DataFrame, Classifier]:
    params = _load_family_params(spark, data_dir, family)
    labelled = _load_labelled_features(spark, data_dir)
    return labelled, _fit(
        labelled, params, DEFAULT_SEED, files.scratch_path(spark, family)
    )


def _predict_labelled_rows(labelled: DataFrame, model: Classifier) -> DataFrame:
    return model.transform(repartition_small_input(labelled, FEATURE_SPEC.id)).select(
        FEATURE_SPEC.id, FEATURE_SPEC.label, "logit", "predicted"
    )


def _build_submission(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    output = files.scratch_path(spark, "prediction")
    return run_single_model(
        spark, Inputs.in_folder(data_dir), PARAM_FILE.path(data_dir), output, family
    )
