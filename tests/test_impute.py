import math
from datetime import date

import pytest

from tabvote.operators.completeness import (
    IncompleteDataError,
    completeness_report,
    require_complete,
)
from tabvote.operators.impute import (
    Imputer,
    MedianRule,
    ModeRule,
    impute_group_median,
    impute_median_fallback,
    impute_mode,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows

SCHEMA = "id int, g string, v double, n int"
ROWS = [
    (1, "a", 1.0, 10),
    (2, "a", 2.0, 9),
    (3, "a", None, None),
    (4, "b", math.nan, None),
    (5, None, 0.0, None),
    (6, None, None, None),
    (7, "", 50.0, None),
    (8, "", None, None),
    (9, "c", 30.0, None),
]


@pytest.fixture(params=["inlined", "joined"])
def df(request, spark):
    if request.param == "joined":
        request.getfixturevalue("as_if_large")
    return create_df(spark, SCHEMA, *ROWS)


def column(df, name: str) -> list:
    return [value for _, value in sorted(collect_rows(df.select("id", name)))]


def test_group_median_skips_missing_keys_and_groups_without_values(df):
    assert column(impute_group_median(df, "v", ["g"]), "v") == [
        1,
        2,
        1.5,
        None,
        0,
        None,
        50,
        None,
        30,
    ]


def test_fallback_uses_global_median_not_median_of_group_medians(df):
    assert column(impute_median_fallback(df, "v", ["g"]), "v") == [
        1,
        2,
        1.5,
        2,
        0,
        2,
        50,
        2,
        30,
    ]


def test_mode_imputation_preserves_column_type(df):
    imputed_df = impute_mode(df, "n")
    assert imputed_df.dtypes == df.dtypes
    assert column(imputed_df, "n") == [10] + [9] * 8


def test_statistics_can_be_fitted_on_separate_dataframe(spark, df):
    train_df = create_df(
        spark, SCHEMA, (1, "b", 100.0, 1), (2, "z", 200.0, 1), (3, "y", 600.0, 1)
    )
    assert column(impute_median_fallback(df, "v", ["g"], fit_on=train_df), "v") == [
        1,
        2,
        200,
        100,
        0,
        200,
        50,
        200,
        30,
    ]


def test_imputer_round_trips_and_is_idempotent(spark, df, tmp_path):
    rules = [MedianRule("v", ("g",), fallback=True), ModeRule("n")]
    path = str(tmp_path / "fills")
    with pytest.raises(FileNotFoundError, match="fill values"):
        Imputer.load(spark, path, rules)
    imputer = Imputer.fit(df, rules)
    imputer.save(path)
    imputed_df = imputer.transform(df)
    assert_same_rows(Imputer.load(spark, path, rules).transform(df), imputed_df)
    assert_same_rows(Imputer.fit(imputed_df, rules).transform(imputed_df), imputed_df)


def test_many_groups_hint_does_not_change_results(spark, as_if_large):
    value_expr = "if(id % 7 = 0, NULL, 100 + pmod(hash(id), 1000) / 1e4) AS v"
    input_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 400) AS g", value_expr
    )
    default_imputer, hinted_imputer = (
        Imputer.fit(input_df, [MedianRule("v", ("g",), many_groups=hint)])
        for hint in (False, True)
    )
    expected_df = input_df.selectExpr(
        "id", "g", "coalesce(v, median(v) OVER (PARTITION BY g))"
    )
    assert_same_rows(default_imputer.transform(input_df), expected_df, tolerance=0)
    assert_same_rows(hinted_imputer.transform(input_df), expected_df, tolerance=0)


def test_supports_date_boolean_and_double_group_keys(spark):
    day = date(2025, 3, 1)
    rows = [
        (1, day, True, 0.1, 4.0),
        (2, day, True, 0.1, None),
        (3, day, False, 0.1, None),
    ]
    imputed_df = impute_group_median(
        create_df(spark, "id int, d date, b boolean, f double, v double", *rows),
        "v",
        list("dbf"),
    )
    assert column(imputed_df, "v") == [4, 4, None]
    assert "Join" not in get_physical_plan(imputed_df)


def test_require_complete_raises_with_missing_counts_or_returns_input(spark):
    df = create_df(spark, SCHEMA, *ROWS)
    with pytest.raises(IncompleteDataError, match="9 rows .g: 2, v: 4") as exc_info:
        require_complete(df, ["id", "g", "v"])
    assert exc_info.value.missing == {"id": 0, "g": 2, "v": 4}
    complete_df = df.where("id IN (1, 7)")
    assert require_complete(complete_df, ["g", "v"]) is complete_df
    assert_same_rows(
        completeness_report(complete_df, ["g", "v"]),
        [("g", 2, 0, True), ("v", 2, 0, True)],
    )
