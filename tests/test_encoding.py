import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import lit

from tabvote import FeatureSpec
from tabvote.operators import encoding
from tabvote.operators.encoding import (
    FeatureEncoding,
    design_matrix,
    ordinal_encode,
    standard_scale,
    tree_features,
)
from tabvote.operators.impute import Imputer, MedianRule
from tabvote.operators.stages import FunctionEstimator
from tabvote.plans import encodings, splits
from tabvote.plans.passengers import FEATURE_SPEC
from tabvote.sources.small import TooLargeError
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows

SMALL_SPEC = FeatureSpec("id", "y", ("x",), ("n", "s"))


@pytest.fixture
def train(spark):
    return create_df(
        spark,
        "x double, n int, s string",
        (1.0, 10, "b"),
        (2.0, 2, "a"),
        (3.0, 1, "b"),
        (10.0, 10, "a"),
    )


def test_scaling_uses_population_stddev_and_maps_constants_to_zero(spark, train):
    [scale] = standard_scale(train, ["x"]).encoding.scales
    assert (scale.center, scale.spread) == pytest.approx((4, 3.5355339))
    constant_df = spark.range(1001, numPartitions=7).select(lit(0.1).alias("x"))
    assert set(
        collect_rows(standard_scale(constant_df, ["x"]).transform(constant_df))
    ) == {(0.0,)}


def test_ordinal_encoding_uses_numeric_order_and_maps_unseen_values_to_minus_one(
    spark, train
):
    new_df = create_df(spark, "n int", 1, 2, 10, 3, None)
    assert collect_rows(ordinal_encode(train, ["n"]).transform(new_df)) == [
        (1, 0),
        (2, 1),
        (10, 2),
        (3, -1),
        (None, -1),
    ]


def test_ordinal_encoding_handles_high_cardinality_column(spark):
    df = spark.range(2100).selectExpr("id", "format_string('é%04d', id) AS s")
    encoded_df = ordinal_encode(df.where("id < 2000"), ["s"]).transform(df)
    assert encoded_df.where("s_code <> if(id < 2000, id, -1)").isEmpty()


def test_feature_vectors_have_ml_attribute_metadata(train):
    def get_ml_attrs(fit_fn) -> dict:
        return (
            fit_fn(train, SMALL_SPEC)
            .transform(train)
            .schema["features"]
            .metadata["ml_attr"]["attrs"]
        )

    names = {
        attr["idx"]: attr["name"]
        for attrs in get_ml_attrs(design_matrix).values()
        for attr in attrs
    }
    assert names == dict(enumerate(["x", "n=1", "n=2", "n=10", "s=a", "s=b"]))
    nominal = [
        (attr["idx"], attr["ord"], attr["num_vals"])
        for attr in get_ml_attrs(tree_features)["nominal"]
    ]
    assert nominal == [(1, False, 4), (2, False, 3)]


def test_encoding_round_trips_through_save_and_load(spark, train, tmp_path):
    fitted = FeatureEncoding.fit(train, ["x"], ["n", "s"])
    assert [dictionary.default_code for dictionary in fitted.dictionaries] == [2, 0]
    fitted.save(spark, str(tmp_path))
    assert FeatureEncoding.load(spark, str(tmp_path)) == fitted


def test_fit_functions_compose_in_mllib_pipeline(spark, train):
    model = Pipeline(
        stages=[
            FunctionEstimator(Imputer.fit, [MedianRule("x")]),
            FunctionEstimator(tree_features, SMALL_SPEC),
        ]
    ).fit(train)
    assert model.transform(
        create_df(spark, "x double, n int, s string", (None, 7, "b"))
    ).first().features == [2.5, 3, 1]


def test_rejects_empty_input_and_too_many_categories(train, monkeypatch):
    with pytest.raises(ValueError, match="no rows"):
        design_matrix(train.limit(0), SMALL_SPEC)
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 3)
    with pytest.raises(TooLargeError):
        design_matrix(train, SMALL_SPEC)


@pytest.mark.parametrize("data_dir", ["tiny", "awkward"], indirect=True)
def test_holdout_is_encoded_with_training_split_statistics(spark, data_dir):
    split_by_id = {
        passenger_id: split
        for passenger_id, _, split in collect_rows(
            splits.stratified_split(spark, data_dir)
        )
    }
    rows = brute_force.load_feature_rows(data_dir, True)
    train_values = {
        name: [
            row[name] for row in rows if split_by_id[row[FEATURE_SPEC.id]] == "train"
        ]
        for name in FEATURE_SPEC.features
    }
    categories = {
        name: sorted(set(train_values[name])) for name in FEATURE_SPEC.categorical
    }

    def encode(row: dict) -> tuple:
        scaled_values = [
            (row[name] - np.mean(train_values[name])) / np.std(train_values[name])
            for name in FEATURE_SPEC.numeric
        ]
        codes = [
            values.index(
                row[name]
                if row[name] in values
                else max(values, key=train_values[name].count)
            )
            for name, values in categories.items()
        ]
        return (
            row[FEATURE_SPEC.id],
            row[FEATURE_SPEC.label],
            split_by_id[row[FEATURE_SPEC.id]],
            scaled_values,
            codes,
        )

    assert_same_rows(
        encodings.holdout_encoding(spark, data_dir), list(map(encode, rows)), 1e-6
    )
