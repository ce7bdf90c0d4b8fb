"""Fit the three model families concurrently and combine their predictions by majority vote."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from tabvote.concurrency import run_all
from tabvote.functions.logits import logit_to_label
from tabvote.models.base import Classifier, save_tensors
from tabvote.models.boosting import BoostingParams, gbt_fit
from tabvote.models.examples import Examples
from tabvote.models.linear import LinearModel, LogisticParams, logreg_fit
from tabvote.models.transformer import TransformerModel
from tabvote.models.transformer_training import TransformerParams, ft_fit
from tabvote.models.trees import TreeModel
from tabvote.operators.metrics import accuracy
from tabvote.operators.voting import majority_vote
from tabvote.sources import files
from tabvote.sources.tables import TRAINING_HISTORY
from tabvote.spec import (
    BOOSTED_TREES,
    DEFAULT_SEED,
    ENSEMBLE,
    FAMILIES,
    FT_TRANSFORMER,
    LABEL_COLUMNS,
    LOGISTIC_REGRESSION,
    LOGIT_COLUMNS,
)

Params = TransformerParams | BoostingParams | LogisticParams

PARAMS_CLASSES = {
    FT_TRANSFORMER: TransformerParams,
    BOOSTED_TREES: BoostingParams,
    LOGISTIC_REGRESSION: LogisticParams,
}
MODEL_CLASSES = {
    FT_TRANSFORMER: TransformerModel,
    BOOSTED_TREES: TreeModel,
    LOGISTIC_REGRESSION: LinearModel,
}


def make_params(family: str, values: Mapping[str, object]) -> Params:
    """Build and validate a model family's parameters from parsed JSON."""
    try:
        return PARAMS_CLASSES[family](**values)
    except TypeError as error:
        raise ValueError(f"invalid parameters for {family}: {error}") from error


def fit_classifier(
    train: Examples, params: Params, seed: int = DEFAULT_SEED, folder: str | None = None
) -> Classifier:
    """Fit the classifier that matches the type of ``params`` and save it to ``folder``, if given.

    The transformer also writes its checkpoints and per-epoch loss to that folder, and resumes from them.
    """
    if isinstance(params, LogisticParams):
        model = logreg_fit(train, params)
    elif isinstance(params, BoostingParams):
        model = gbt_fit(train, params, seed)
    else:
        model, history = ft_fit(
            train,
            params,
            seed=seed,
            checkpoints=folder and files.join(folder, "checkpoints"),
        )
        if folder:
            TRAINING_HISTORY.save(train.spark, folder, history)
    if folder:
        model.save(train.spark, folder)
    return model


def load_classifier(spark: SparkSession, folder: str, family: str) -> Classifier:
    """Load a model from its family's subfolder, falling back to the shared tables in ``folder``."""
    family_folder = files.join(folder, family)
    return MODEL_CLASSES[family].load(
        spark, family_folder if files.exists(spark, family_folder) else folder
    )


class Ensemble(Model):
    """``transform`` adds each member's logit and label, and their majority vote as ``predicted``, without a join."""

    def __init__(self, members: Mapping[str, Classifier]):
        super().__init__()
        self.members = dict(members)

    @classmethod
    def fit(
        cls,
        train: Examples,
        params: Mapping[str, Params],
        seed: int = DEFAULT_SEED,
        folder: str | None = None,
    ) -> Ensemble:
        """Fit the members concurrently on the same cached rows and save each to a subfolder of ``folder``, if given."""

        def fit_member(family: str) -> Classifier:
            return fit_classifier(
                train, params[family], seed, folder and files.join(folder, family)
            )

        return cls(dict(zip(params, run_all(train.spark, fit_member, list(params)))))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Ensemble:
        return cls(
            dict(
                zip(
                    FAMILIES,
                    run_all(spark, partial(load_classifier, spark, folder), FAMILIES),
                )
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save all three members to shared tables. They must have been fitted on the same rows."""
        transformer_model, tree_model, linear_model = (
            self.members[family] for family in FAMILIES
        )
        tree_model.save(spark, folder)
        save_tensors(
            spark, folder, transformer_model.tensors() | linear_model.tensors()
        )

    def evaluate(
        self, dataset: DataFrame, label: str, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return (model, group_cols, scored_rows, correct, accuracy, log_loss) for each member and the ensemble.

        The ensemble's majority vote has no log loss.
        """
        prediction_cols = {family: LABEL_COLUMNS[family] for family in self.members} | {
            ENSEMBLE: "predicted"
        }
        return accuracy(
            self.transform(dataset),
            label,
            prediction_cols,
            group_cols,
            logit=LOGIT_COLUMNS,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        logits = {
            LOGIT_COLUMNS[family]: member.logit()
            for family, member in self.members.items()
        }
        labels = {
            LABEL_COLUMNS[family]: logit_to_label(LOGIT_COLUMNS[family])
            for family in self.members
        }
        voted_df = majority_vote(
            dataset.withColumns(logits).withColumns(labels), list(labels), "predicted"
        )
        return voted_df.drop("voters", "votes_for")
