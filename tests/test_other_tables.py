"""Test the models on schemas other than the passenger dataset's."""

import pytest

from tabvote import FeatureSpec
from tabvote.models.boosting import BoostingParams
from tabvote.models.ensemble import Ensemble
from tabvote.models.examples import split_examples
from tabvote.models.linear import LogisticParams
from tabvote.models.transformer_training import TransformerParams
from tabvote.spec import BOOSTED_TREES, FT_TRANSFORMER, LOGISTIC_REGRESSION

PARAMS = {
    FT_TRANSFORMER: TransformerParams(embed_dim=8, num_layers=1, lr=0.01, epochs=6),
    BOOSTED_TREES: BoostingParams(n_estimators=3, max_depth=3),
    LOGISTIC_REGRESSION: LogisticParams(),
}


@pytest.mark.parametrize(
    ("numeric", "categorical", "rule"),
    [
        (("price", "weight", "count"), (), "price > 10"),
        ((), ("day", "flag", "label"), "flag AND label <> 'a'"),
        (("price",), ("shop",), "shop % 3 = 0"),
    ],
    ids=["only numbers", "only categories", "300 categories"],
)
def test_saved_models_predict_rule_based_labels(
    spark, tmp_path, numeric, categorical, rule
):
    orders_df = spark.range(6000).selectExpr(
        "md5(string(id)) AS key",
        "CAST(id % 83 / 4 AS decimal(9, 2)) AS price",
        "float(id % 7) AS weight",
        "id % 13 AS count",
        "date_add(DATE '2025-03-01', int(id % 11)) AS day",
        "id % 17 < 12 AS flag",
        "chr(97 + id % 3) AS label",
        "id % 300 AS shop",
    )
    spec = FeatureSpec("key", "returned", numeric, categorical)
    with split_examples(
        orders_df.selectExpr("*", f"int({rule}) AS returned"), spec
    ) as split:
        Ensemble.fit(split.train, PARAMS, folder=str(tmp_path))
    results = (
        Ensemble.load(spark, str(tmp_path))
        .evaluate(split.holdout.source, spec.label)
        .collect()
    )
    assert [(result.scored_rows, result.accuracy > 0.95) for result in results] == [
        (1200, True)
    ] * 4
