import math

from tabvote.functions.logits import logit_to_label, logit_to_probability
from tabvote.plans.passengers import with_derived_features
from tests.support import create_df, collect_rows


def test_derived_features(spark):
    # The passenger names are synthetic test data.
    cases = {
        ("Alder, Mr. Tom", 0, 0, "C23 C25"): ("Mr", "Mr", 1, 1, "C"),
        ("de St. Abc, Mr. Def", 1, 2, " B7"): ("St", "Other", 4, 0, " "),
        ("Kale, mr. Rob", None, 0, ""): ("mr", "Other", None, 0, "U"),
        ("Fir,\tMaster. Leo", 0, None, "𝐁1"): (None, "Other", None, 0, "𝐁"),
        ("Ünal, Dñ. Miss. Su", 0, 1, None): ("Miss", "Miss", 2, 0, "U"),
        (None, 0, 0, "f"): (None, "Other", 1, 1, "f"),
    }
    df = create_df(
        spark, "full_name string, sibsp int, parch int, cabin string", *cases
    )
    assert {
        row[:4]: row[4:] for row in collect_rows(with_derived_features(df))
    } == cases


def test_logit_conversions_handle_extreme_and_missing_values(spark):
    logits_df = create_df(
        spark, "z double", -1000.0, 0.0, 1e-300, 1000.0, math.nan, None
    )
    result = collect_rows(
        logits_df.select(logit_to_probability("z"), logit_to_label("z"))
    )
    assert result == [
        (0.0, 0),
        (0.5, 0),
        (0.5, 1),
        (1.0, 1),
        (None, None),
        (None, None),
    ]
