"""Scalers and category vocabularies, fitted on training data and then applied unchanged to any DataFrame.

``FeatureEncoding`` holds the fitted state. Each encoder function fits one and returns a model that applies it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    grouping_id,
    lit,
    stddev_pop,
    try_element_at,
    when,
)

from tabvote.functions.columns import constant, normalize_nan
from tabvote.operators.dictionaries import (
    UNKNOWN_CODE,
    InlineVocabulary,
    JoinedVocabulary,
    indicators,
)
from tabvote.sources.small import TooLargeError, collect_bounded
from tabvote.sources.tables import SAVED_INPUTS
from tabvote.spec import FeatureSpec

MAX_FEATURES = 10_000
MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class ColumnScaler:
    column: str
    center: float = 0.0
    spread: float = 1.0

    def scaled(self) -> Column:
        return (col(self.column) - self.center) / self.spread


@dataclass(frozen=True)
class FeatureEncoding:
    scales: tuple[ColumnScaler, ...]
    dictionaries: tuple[InlineVocabulary | JoinedVocabulary, ...]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
    ) -> FeatureEncoding:
        """Fit numeric means and population standard deviations, and sorted categorical vocabularies with modes."""
        try:
            return cls.fit_for_model(train, numeric, categorical)
        except TooLargeError:
            scalers = cls.fit_for_model(train, numeric).scales if numeric else ()
            return cls(
                scalers, tuple(_fit_vocabulary(train, name) for name in categorical)
            )

    @classmethod
    def fit_for_model(
        cls,
        train: DataFrame,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
    ) -> FeatureEncoding:
        """Fit the encoding in one pass. Raise if there are too many categories, as a model needs weights for each."""
        values_df = train.select(
            *(
                normalize_nan(train, name).alias(name)
                for name in (*numeric, *categorical)
            )
        )
        numeric_stats = [
            array(avg(name), stddev_pop(name), F.min(name), F.max(name))
            for name in numeric
        ]
        if categorical:
            grouped = values_df.groupingSets(
                [[], *([name] for name in categorical)], *categorical
            )
            is_overall = grouping_id() == (1 << len(categorical)) - 1
        else:
            grouped = values_df.groupBy()
            is_overall = lit(True)
        summary_df = grouped.agg(
            is_overall.alias("_is_overall"),
            count("*").alias("_rows"),
            array(*numeric_stats).alias("_moments"),
        ).withColumn("_category", concat_ws("", *categorical))
        rows = collect_bounded(
            summary_df,
            MAX_CATEGORIES,
            "categories, too many for a model; collapse the rare ones",
        )
        overall_row = next(
            (row for row in rows if row["_is_overall"] and row["_rows"]), None
        )
        if overall_row is None:
            raise ValueError("cannot fit an encoding on no rows")
        return cls(
            tuple(
                _scale(name, *stats)
                for name, stats in zip(numeric, overall_row["_moments"])
            ),
            tuple(_build_inline_vocabulary(name, rows) for name in categorical),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoding:
        rows = sorted(
            collect_bounded(SAVED_INPUTS.load(spark, folder), MAX_FEATURES, "features"),
            key=lambda r: r.slot,
        )
        return cls(
            tuple(
                ColumnScaler(row.feature, row.center, row.spread)
                for row in rows
                if not row.categories
            ),
            tuple(
                InlineVocabulary(row.feature, tuple(row.categories), row.default_code)
                for row in rows
                if row.categories
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        inputs = [
            (scaler.column, scaler.center, scaler.spread, [], 0)
            for scaler in self.scales
        ]
        inputs += [
            (vocab.column, 0.0, 1.0, vocab.categories, vocab.default_code)
            for vocab in self.dictionaries
        ]
        rows = [(feature, slot, *rest) for slot, (feature, *rest) in enumerate(inputs)]
        SAVED_INPUTS.save(spark, folder, rows)

    @property
    def terms(self) -> list[str]:
        """The feature names of the design matrix, in order."""
        categories = [
            f"{vocab.column}={category}"
            for vocab in self.dictionaries
            for category in vocab.categories
        ]
        return [scaler.column for scaler in self.scales] + categories

    def attach(self, df: DataFrame) -> DataFrame:
        """Join any lookup columns that the vocabularies need to encode ``df``."""
        for vocab in self.dictionaries:
            df = vocab.attach(df)
        return df

    def design_vector(self) -> Column:
        """Assemble scaled numeric values, then one-hot categories, into ``features``, with names in the metadata."""
        scaled_values = array(*(scaler.scaled() for scaler in self.scales))
        parts = [scaled_values, *map(indicators, self.dictionaries)]
        slots = [{"idx": index, "name": term} for index, term in enumerate(self.terms)]
        attributes = {
            "numeric": slots[: len(self.scales)],
            "binary": slots[len(self.scales) :],
        }
        return _with_ml_attributes(
            concat(*(part.cast("array<double>") for part in parts)), attributes
        )

    def tree_vector(self) -> Column:
        """Assemble unscaled numeric values and category codes into ``features``; metadata marks codes as nominal."""
        values = [col(scaler.column) for scaler in self.scales]
        values += [vocab.code(unknown=len(vocab)) for vocab in self.dictionaries]
        attributes = {
            "numeric": [
                {"idx": index, "name": scaler.column}
                for index, scaler in enumerate(self.scales)
            ],
            "nominal": [
                {
                    "idx": index,
                    "name": vocab.column,
                    "ord": False,
                    "num_vals": len(vocab) + 1,
                }
                for index, vocab in enumerate(self.dictionaries, len(self.scales))
            ],
        }
        return _with_ml_attributes(
            array(*(value.cast("double") for value in values)), attributes
        )


def _scale(
    column: str, mean: float | None, stddev: float, min_value: float, max_value: float
) -> ColumnScaler:
    if mean is None:
        raise ValueError(f"cannot scale {column}: it has no values")
    # Detect constant columns by min == max, since rounding can give them a tiny non-zero standard deviation.
    return (
        ColumnScaler(column, min_value, 1.0)
        if min_value == max_value
        else ColumnScaler(column, mean, stddev)
    )


def _build_inline_vocabulary(
    column: str, summary_rows: Sequence[Row]
) -> InlineVocabulary:
    entries = sorted(
        (row for row in summary_rows if row[column] is not None),
        key=lambda row: row[column],
    )
    mode_code = max(
        range(len(entries)), key=lambda code: entries[code]["_rows"], default=0
    )
    return InlineVocabulary(
        column, tuple(row["_category"] for row in entries), mode_code
    )


def _fit_vocabulary(
    train: DataFrame, column: str
) -> InlineVocabulary | JoinedVocabulary:
    try:
        return FeatureEncoding.fit_for_model(train, categorical=[column]).dictionaries[
            0
        ]
    except TooLargeError:
        return JoinedVocabulary.fit(train, column)


def _with_ml_attributes(vector: Column, attributes: dict[str, list[dict]]) -> Column:
    """Attach feature names and types as MLlib attribute metadata."""
    ml_attr = {
        "attrs": {attr_type: slots for attr_type, slots in attributes.items() if slots}
    }
    return vector.alias(
        "features",
        metadata={
            "ml_attr": ml_attr | {"num_attrs": sum(map(len, attributes.values()))}
        },
    )


class Encoder(Model):
    """A Spark ML model that applies a fitted encoding by adding or replacing columns."""

    def __init__(self, encoding: FeatureEncoding, outputs: dict[str, Column]):
        super().__init__()
        self.encoding = encoding
        self.outputs = outputs

    def _transform(self, dataset: DataFrame) -> DataFrame:
        new_cols = [name for name in self.outputs if name not in dataset.columns]
        return (
            self.encoding.attach(dataset)
            .withColumns(self.outputs)
            .select(*dataset.columns, *new_cols)
        )


def standard_scale(train: DataFrame, columns: Sequence[str]) -> Encoder:
    """Fit an encoder that replaces each column with (value - mean) / population stddev, dividing by 1 if constant."""
    encoding = FeatureEncoding.fit(train, numeric=columns)
    return Encoder(
        encoding, {scaler.column: scaler.scaled() for scaler in encoding.scales}
    )


def ordinal_encode(train: DataFrame, columns: Sequence[str]) -> Encoder:
    """Fit an encoder that adds COLUMN_code, which is -1 for a missing or unseen value."""
    encoding = FeatureEncoding.fit(train, categorical=columns)
    return Encoder(
        encoding,
        {f"{vocab.column}_code": vocab.code() for vocab in encoding.dictionaries},
    )


def ordinal_encode_mode(train: DataFrame, columns: Sequence[str]) -> Encoder:
    """Fit an encoder that adds COLUMN_code, imputing missing or unseen values with the training mode.

    It also adds ``replaced``, the number of imputed values in each row.
    """
    encoding = FeatureEncoding.fit(train, categorical=columns)
    codes = {
        f"{vocab.column}_code": vocab.code(vocab.default_code)
        for vocab in encoding.dictionaries
    }
    replaced_count = sum(
        (vocab.code() == UNKNOWN_CODE).cast("int") for vocab in encoding.dictionaries
    )
    return Encoder(encoding, codes | {"replaced": replaced_count})


def one_hot_encode(train: DataFrame, columns: Sequence[str]) -> Encoder:
    """Fit an encoder that adds COLUMN_hot, one indicator per training category; all zeros if missing or unseen."""
    encoding = FeatureEncoding.fit(train, categorical=columns)
    return Encoder(
        encoding,
        {f"{vocab.column}_hot": indicators(vocab) for vocab in encoding.dictionaries},
    )


def design_matrix(train: DataFrame, spec: FeatureSpec) -> Encoder:
    """Fit an encoder that adds ``features`` for a linear model."""
    encoding = FeatureEncoding.fit_for_model(train, spec.numeric, spec.categorical)
    return Encoder(encoding, {"features": encoding.design_vector()})


def tree_features(train: DataFrame, spec: FeatureSpec) -> Encoder:
    """Fit an encoder that adds ``features`` for a tree model. Unseen values are encoded as the vocabulary size."""
    vocabularies = FeatureEncoding.fit(train, categorical=spec.categorical).dictionaries
    encoding = FeatureEncoding(tuple(map(ColumnScaler, spec.numeric)), vocabularies)
    return Encoder(encoding, {"features": encoding.tree_vector()})


def pack_features(train: DataFrame, spec: FeatureSpec) -> Encoder:
    """Fit an encoder that adds ``x_num`` and ``x_cat`` for a network. Unseen values get the training mode's code."""
    encoding = FeatureEncoding.fit(train, spec.numeric, spec.categorical)
    scaled_values = array(*(scaler.scaled() for scaler in encoding.scales))
    codes = array(*(vocab.code(vocab.default_code) for vocab in encoding.dictionaries))
    return Encoder(
        encoding,
        {
            "x_num": scaled_values.cast("array<float>"),
            "x_cat": codes.cast("array<bigint>"),
        },
    )


def count_unseen_categories(df: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Count out-of-vocabulary values as rows of (feature, category, unseen_rows, replacement)."""
    unseen_cols = [
        when(
            vocab.code() == UNKNOWN_CODE, normalize_nan(df, vocab.column).cast("string")
        ).alias(vocab.column)
        for vocab in encoding.dictionaries
    ]
    replacements = {vocab.column: vocab.default for vocab in encoding.dictionaries}
    return (
        encoding.attach(df)
        .select(*unseen_cols)
        .unpivot([], None, "feature", "category")
        .where(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(count("*").alias("unseen_rows"))
        .withColumn(
            "replacement",
            try_element_at(constant(replacements, "map<string, string>"), "feature"),
        )
    )
