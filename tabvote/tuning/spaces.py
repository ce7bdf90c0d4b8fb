"""Search spaces, and seeded random draws from them (Bergstra and Bengio, 2012).

Every dimension maps the unit interval onto its values: ``draw`` does so for a column, ``value_at`` for a number, and
``position_of`` goes back.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from tabvote.functions.draws import uniform_fraction
from tabvote.spec import (
    BOOSTED_TREES,
    DEFAULT_SEED,
    FT_TRANSFORMER,
    LOGISTIC_REGRESSION,
)

DEFAULT_NUM_TRIALS = 30


@dataclass(frozen=True)
class Choice:
    options: tuple

    def draw(self, position: Column) -> Column:
        return get(lit(list(self.options)), (position * len(self.options)).cast("int"))

    def value_at(self, position: float) -> object:
        return self.options[
            min(int(position * len(self.options)), len(self.options) - 1)
        ]

    def position_of(self, value: object) -> float:
        return (self.options.index(value) + 0.5) / len(self.options)


@dataclass(frozen=True)
class IntUniform:
    low: int
    high: int

    def draw(self, position: Column) -> Column:
        return self.low + (position * (self.high - self.low + 1)).cast("int")

    def value_at(self, position: float) -> int:
        return min(self.low + int(position * (self.high - self.low + 1)), self.high)

    def position_of(self, value: int) -> float:
        return (value - self.low + 0.5) / (self.high - self.low + 1)


@dataclass(frozen=True)
class Uniform:
    low: float
    high: float

    def draw(self, position: Column) -> Column:
        return self.low + position * (self.high - self.low)

    def value_at(self, position: float) -> float:
        return min(self.low + position * (self.high - self.low), self.high)

    def position_of(self, value: float) -> float:
        return (value - self.low) / (self.high - self.low)


@dataclass(frozen=True)
class LogUniform:
    low: float
    high: float

    def draw(self, position: Column) -> Column:
        return self.low * F.pow(self.high / self.low, position)

    def value_at(self, position: float) -> float:
        return min(self.low * (self.high / self.low) ** position, self.high)

    def position_of(self, value: float) -> float:
        return math.log(value / self.low, self.high / self.low)


SearchSpace = Mapping[str, Choice | IntUniform | Uniform | LogUniform]

# The ranges that a full search explores, ends included.
SEARCH_SPACES: Mapping[str, SearchSpace] = {
    FT_TRANSFORMER: {
        "embed_dim": Choice((128, 192, 256)),
        "num_heads": Choice((4, 8)),
        "ff_dim_factor": Choice((2, 4)),
        "num_layers": IntUniform(2, 5),
        "lr": LogUniform(1e-5, 1e-3),
        "weight_decay": LogUniform(1e-6, 1e-3),
        "dropout": Uniform(0.0, 0.4),
    },
    BOOSTED_TREES: {
        "n_estimators": IntUniform(100, 2000),
        "learning_rate": LogUniform(0.01, 0.3),
        "num_leaves": IntUniform(20, 300),
        "max_depth": IntUniform(3, 12),
        "reg_alpha": LogUniform(1e-8, 10.0),
        "reg_lambda": LogUniform(1e-8, 10.0),
        "colsample_bytree": Uniform(0.4, 1.0),
        "subsample": Uniform(0.4, 1.0),
        "min_child_samples": IntUniform(5, 100),
    },
    LOGISTIC_REGRESSION: {
        "C": LogUniform(1e-4, 100.0),
        "solver": Choice(("liblinear", "lbfgs", "saga")),
    },
}

# Narrow networks, shallow trees and short schedules, for a search that takes minutes instead of hours.
# Parameters that change no fit are left out.
COMPACT_SPACES: Mapping[str, SearchSpace] = {
    FT_TRANSFORMER: {
        "embed_dim": Choice((8, 16)),
        "num_heads": Choice((2, 4)),
        "ff_dim_factor": Choice((2, 4)),
        "num_layers": Choice((1,)),
        "lr": LogUniform(1e-3, 3e-2),
        "weight_decay": LogUniform(1e-6, 1e-3),
        "dropout": Uniform(0.0, 0.4),
        "batch_size": Choice((64, 128)),
        "epochs": IntUniform(6, 12),
    },
    BOOSTED_TREES: {
        "n_estimators": IntUniform(6, 16),
        "learning_rate": LogUniform(0.05, 0.3),
        "num_leaves": IntUniform(8, 32),
        "max_depth": IntUniform(2, 4),
        "colsample_bytree": Uniform(0.4, 1.0),
        "min_child_samples": IntUniform(5, 100),
    },
    LOGISTIC_REGRESSION: {"C": LogUniform(1e-4, 100.0)},
}


def sample_candidates(
    logged: DataFrame,
    by: Sequence[str] = (),
    trials: int = DEFAULT_NUM_TRIALS,
    spaces: Mapping[str, SearchSpace] = SEARCH_SPACES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rows of (by, model_family, trial_no, params) that top every search in ``logged`` up to ``trials`` per family.

    A draw depends only on the seed and on its search, family and trial number. One aggregate finds the numbers in use,
    as sets of at most ``trials`` entries, so the log is read once and never joined.
    """
    numbers = sequence(lit(0), lit(trials - 1))
    family = col("model_family")
    trial_no = col("trial_no")

    def open_numbers(name: str) -> Column:
        used = collect_set(
            when((family == name) & trial_no.between(0, trials - 1), trial_no)
        )
        return array_except(numbers, used).alias(name)

    def params(name: str) -> Column:
        values = (
            dimension.draw(
                uniform_fraction(seed, *by, family, trial_no, lit(key))
            ).alias(key)
            for key, dimension in spaces[name].items()
        )
        return when(family == name, to_json(struct(*values)))

    return (
        logged.groupBy(*by)
        .agg(*map(open_numbers, spaces))
        .unpivot(list(by), list(spaces), "model_family", "numbers")
        .select(*by, family, explode("numbers").alias("trial_no"))
        .withColumn("params", coalesce(*map(params, spaces)))
    )
