"""Missing-value imputation with exact medians and modes. Observed values are never modified."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tabvote.concurrency import run_all
from tabvote.functions.columns import observed
from tabvote.operators.categories import compute_modes
from tabvote.operators.lookup import Lookup, build_lookup, stack_lookups
from tabvote.operators.medians import compute_medians
from tabvote.operators.tallies import ValueCountSpec, cells_of
from tabvote.sources import files

UNFILLED = "unfilled"
FILL_VALUES_TABLE = "fill_values"


@dataclass(frozen=True)
class MedianRule:
    """Impute with the group median. With ``fallback``, use the global median when the group has none.

    A row with a missing key belongs to no group. ``many_groups`` saves a pass when most groups are small.
    """

    column: str
    keys: tuple[str, ...] = ()
    fallback: bool = False
    many_groups: bool = False

    @property
    def sources(self) -> dict[str, ValueCountSpec]:
        group_source = (
            {"group_median": ValueCountSpec(self.column, self.keys, needs_keys=True)}
            if self.keys
            else {}
        )
        global_source = (
            {"global_median": ValueCountSpec(self.column)}
            if self.fallback or not self.keys
            else {}
        )
        return group_source | global_source


@dataclass(frozen=True)
class ModeRule:
    """Impute with the column's most frequent value."""

    column: str

    @property
    def sources(self) -> dict[str, ValueCountSpec]:
        return {"mode": ValueCountSpec(self.column)}


ImputationRule = MedianRule | ModeRule


def _get_count_specs(
    rules: Sequence[ImputationRule], rule_type: type = object
) -> list[ValueCountSpec]:
    return [
        spec
        for rule in rules
        if isinstance(rule, rule_type)
        for spec in rule.sources.values()
    ]


def fill_cells(
    df: DataFrame,
    rules: Sequence[ImputationRule],
    spec_names: Sequence[str] | None = None,
) -> DataFrame:
    """Return the long-format cells needed to fit the rules."""
    if len({rule.column for rule in rules}) < len(rules):
        raise ValueError("a column can have only one fill rule")
    return cells_of(df, _get_count_specs(rules), spec_names)


class Imputer(Model):
    """A fitted imputer. ``values`` holds one median_value or mode_value per count spec and group."""

    def __init__(self, rules: Sequence[ImputationRule], values: Lookup):
        super().__init__()
        self.rules = tuple(rules)
        self.values = values

    @classmethod
    def fit(cls, df: DataFrame, rules: Sequence[ImputationRule]) -> Imputer:
        return cls._learn(df.sparkSession, partial(fill_cells, df, rules), rules)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, rules: Sequence[ImputationRule]
    ) -> Imputer:
        """Fit from aggregated ``fill_cells`` output, for when the source rows are no longer available."""
        return cls._learn(
            counts_df.sparkSession,
            lambda names: counts_df.where(col("tally").isin(names)),
            rules,
        )

    @classmethod
    def _learn(
        cls,
        spark: SparkSession,
        get_cells: Callable[[Sequence[str]], DataFrame],
        rules: Sequence[ImputationRule],
    ) -> Imputer:
        def compute_fill_values(rule_type: type) -> Lookup:
            spec_names = [spec.name for spec in _get_count_specs(rules, rule_type)]
            if rule_type is ModeRule:
                return build_lookup(compute_modes(get_cells(spec_names)))
            return compute_medians(
                get_cells,
                spec_names,
                any(isinstance(rule, rule_type) and rule.many_groups for rule in rules),
            )

        rule_types = [
            rule_type
            for rule_type in (MedianRule, ModeRule)
            if _get_count_specs(rules, rule_type)
        ]
        return cls(
            rules,
            reduce(stack_lookups, run_all(spark, compute_fill_values, rule_types)),
        )

    def save(self, folder: str) -> None:
        saved_df = files.overwrite_table(
            self.values.table.drop("is_settled", "bounds"), folder, FILL_VALUES_TABLE
        )
        files.mark_complete(
            saved_df.sparkSession, files.table_path(folder, FILL_VALUES_TABLE)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, rules: Sequence[ImputationRule]
    ) -> Imputer:
        path = files.table_path(folder, FILL_VALUES_TABLE)
        if not files.is_complete(spark, path):
            raise FileNotFoundError(f"saved fill values not found: {path}")
        return cls(rules, build_lookup(spark.read.parquet(path)))

    def groups(self, rule: MedianRule) -> DataFrame:
        """Return (keys, group_rows, observed, median_value) for each of the rule's groups seen during fitting."""
        medians_df = self.values.table.where(
            col("tally") == rule.sources["group_median"].name
        )
        return medians_df.select(*rule.keys, "group_rows", "observed", "median_value")

    def with_fills(self, df: DataFrame) -> DataFrame:
        """Add COLUMN_fill (the value to impute if missing) and COLUMN_filled_by (the statistic it comes from)."""
        joined_df, candidates = self._offers(df)
        fill_cols = []
        for column, values in candidates.items():
            sources = (
                when(value.isNotNull(), source) for source, value in values.items()
            )
            fill_cols.append(coalesce(*values.values()).alias(f"{column}_fill"))
            fill_cols.append(
                coalesce(*sources, lit(UNFILLED)).alias(f"{column}_filled_by")
            )
        return joined_df.select(*df.columns, *fill_cols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df, candidates = self._offers(dataset)
        imputed = {
            name: coalesce(observed(dataset, name), *values.values())
            for name, values in candidates.items()
        }
        return joined_df.select(
            *(
                imputed[name].alias(name) if name in imputed else name
                for name in dataset.columns
            )
        )

    def _offers(self, df: DataFrame) -> tuple[DataFrame, dict]:
        """Return ``df`` with lookups applied, and each column's candidate fill values by source, in priority order."""
        candidates = {rule.column: {} for rule in self.rules}
        for rule in self.rules:
            for source, spec in rule.sources.items():
                lookup = self.values.where("tally", spec.name)
                if isinstance(rule, ModeRule):
                    df, mode_text = lookup.find(df, spec.keys, "mode_value")
                    candidates[rule.column][source] = mode_text.cast(
                        df.schema[rule.column].dataType
                    )
                else:
                    df, candidates[rule.column][source] = lookup.find(
                        df, spec.keys, "median_value"
                    )
        return df, candidates


def impute_mode(
    df: DataFrame, column: str, fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute a column with its mode, computed from ``fit_on`` if provided."""
    return _impute(df, ModeRule(column), fit_on)


def impute_group_median(
    df: DataFrame, column: str, keys: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute a column with each group's median. Groups with no observed values are left missing."""
    return _impute(df, MedianRule(column, tuple(keys)), fit_on)


def impute_median_fallback(
    df: DataFrame, column: str, keys: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute a column with each group's median, falling back to the global median when the group has none."""
    return _impute(df, MedianRule(column, tuple(keys), fallback=True), fit_on)


def _impute(df: DataFrame, rule: ImputationRule, fit_on: DataFrame | None) -> DataFrame:
    return Imputer.fit(df if fit_on is None else fit_on, [rule]).transform(df)
