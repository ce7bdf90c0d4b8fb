"""Column roles, names and defaults shared across the library."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_SEED = 42

FT_TRANSFORMER = "ft_transformer"
BOOSTED_TREES = "boosted_trees"
LOGISTIC_REGRESSION = "logistic_regression"
FAMILIES = (FT_TRANSFORMER, BOOSTED_TREES, LOGISTIC_REGRESSION)
ENSEMBLE = "ensemble"

# Wide tables have one column per model family, named with these prefixes.
COLUMN_PREFIXES = {
    FT_TRANSFORMER: "ft",
    BOOSTED_TREES: "gbt",
    LOGISTIC_REGRESSION: "logreg",
}
LABEL_COLUMNS = {
    family: f"{prefix}_label" for family, prefix in COLUMN_PREFIXES.items()
}
LOGIT_COLUMNS = {
    family: f"{prefix}_logit" for family, prefix in COLUMN_PREFIXES.items()
}


@dataclass(frozen=True)
class FeatureSpec:
    """A table's id, label and feature columns. Numeric features precede categorical features in model inputs."""

    id: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)
