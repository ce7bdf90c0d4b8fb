"""Check feature preparation against hand-computed values for twelve synthetic passengers."""

import pytest

from tabvote.operators import encoding
from tabvote.plans.passengers import FEATURE_SPEC, Inputs
from tabvote.plans.preparation import run_preparation
from tests.support import assert_same_rows

TRAIN_CSV = """PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked
1,0,3,"Alder, Mr. Tom",male,20,0,0,T1,8,,S
2,0,3,"Birch, Mr. Ned ""Red"", Jr",male,31,1,0,T2,10,,S
3,0,3,"Cedar, Mr. Sam",male,,0,0,T3,0,F G73,C
4,1,1,"Dale, Mrs. Ann",female,40,1,2,T4,80,C23 C25,C
5,1,1,"Elm, the Countess. of Fen",female,,0,0,T5,100,B7,
6,1,2,"Fir, Master. Leo",male,0.5,1,1,T6,20,,Q
7,1,2,"van St. Gorse, Miss. Ivy",female,18,0,0,T7,12,NA,S
8,0,2,,male,,0,0,T8,14,T,C
"""

SCORE_CSV = """PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked
9,3,"Hazel, Mr. Kit",male,60,0,0,T9,,,Q
10,1,"Ivo, Dr. Max",male,,0,1,T10,,Z9,
11,3,"Juniper, Miss. Eve",female,4,3,1,T11,30,,S
12,2,"Kale, mr. Rob",male,51,0,0,T12,16,,C
"""

EXPECTED_FEATURES = [
    (1, 20, 8, 1, 1, 3, "male", "S", "Mr", "U"),
    (2, 31, 10, 2, 0, 3, "male", "S", "Mr", "U"),
    (3, 31, 0, 1, 1, 3, "male", "C", "Mr", "F"),
    (4, 40, 80, 4, 0, 1, "female", "C", "Mrs", "C"),
    (5, 25.5, 100, 1, 1, 1, "female", "C", "Other", "B"),
    (6, 0.5, 20, 3, 0, 2, "male", "Q", "Master", "U"),
    (7, 18, 12, 1, 1, 2, "female", "S", "Other", "U"),
    (8, 34.5, 14, 1, 1, 2, "male", "C", "Other", "T"),
    (9, 60, 9, 1, 1, 3, "male", "Q", "Mr", "U"),
    (10, 25.5, 90, 2, 0, 1, "male", "C", "Other", "Z"),
    (11, 4, 30, 5, 0, 3, "female", "S", "Miss", "U"),
    (12, 51, 16, 1, 1, 2, "male", "C", "Other", "U"),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> Inputs:
    data_dir = tmp_path_factory.mktemp("example")
    (data_dir / "train.csv").write_text(TRAIN_CSV)
    (data_dir / "score.csv").write_text(SCORE_CSV)
    return Inputs(str(data_dir / "train.csv"), str(data_dir / "score.csv"), is_csv=True)


@pytest.fixture(scope="module")
def prepared(spark, inputs, tmp_path_factory):
    return run_preparation(spark, inputs, str(tmp_path_factory.mktemp("prepared")))


def test_features(prepared):
    assert_same_rows(
        prepared.stacked().select(FEATURE_SPEC.id, *FEATURE_SPEC.features),
        EXPECTED_FEATURES,
        tolerance=0,
    )


def test_train_only_imputation_changes_only_five_values(
    spark, inputs, prepared, tmp_path
):
    changed_df = (
        run_preparation(spark, inputs, str(tmp_path), train_only=True)
        .stacked()
        .exceptAll(prepared.stacked())
    )
    expected = [(3, 25.5, 0), (5, 20, 100), (8, 18, 14), (9, 60, 8), (10, 20, 90)]
    assert_same_rows(
        changed_df.select(FEATURE_SPEC.id, "age", "fare"), expected, tolerance=0
    )


def test_scaling_statistics_and_vocabulary_sizes(prepared):
    fitted_encoding = encoding.design_matrix(prepared.train, FEATURE_SPEC).encoding
    age, _, family_size, _ = fitted_encoding.scales
    assert (age.center, age.spread) == pytest.approx((25.0625, 11.520193))
    assert (family_size.center, family_size.spread) == pytest.approx((1.75, 1.089725))
    assert [len(vocabulary) for vocabulary in fitted_encoding.dictionaries] == [
        3,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    ("fit", "suffix", "deck_z", "title_miss"),
    [
        (encoding.ordinal_encode, "code", -1, -1),
        (encoding.ordinal_encode_mode, "code", 4, 1),
        (encoding.one_hot_encode, "hot", [0] * 5, [0] * 4),
    ],
)
def test_unseen_categories(prepared, fit, suffix, deck_z, title_miss):
    encoded_by_id = {
        row[FEATURE_SPEC.id]: row
        for row in fit(prepared.train, FEATURE_SPEC.categorical)
        .transform(prepared.score)
        .collect()
    }
    assert (
        encoded_by_id[10][f"deck_{suffix}"],
        encoded_by_id[11][f"title_{suffix}"],
    ) == (deck_z, title_miss)
