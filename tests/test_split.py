import math
from collections import Counter

import numpy as np
import pytest

from tabvote.operators import split
from tabvote.operators.split import (
    allocate_quotas,
    hash_split,
    stratified_split,
    stratified_split_3way,
)
from tabvote.plans import splits
from tests.support import read_table, collect_rows


def labelled(spark, num_negatives: int, num_positives: int):
    return spark.range(num_negatives + num_positives).selectExpr(
        "id * 7 - 100 AS id", f"int(id >= {num_negatives}) AS y"
    )


def sizes(df) -> Counter:
    return Counter((split_name, label) for _, label, split_name in collect_rows(df))


def test_quotas_use_largest_remainder_method():
    assert allocate_quotas({0: 7, 1: 3}, 0.2) == {0: 1, 1: 1}
    assert allocate_quotas({0: 6, 1: 6}, 0.2) == {0: 2, 1: 1}
    assert allocate_quotas({0: 100}, 0.07) == {0: 7}
    assert allocate_quotas({}, 0.2) == {}


@pytest.mark.parametrize(
    ("zeros", "ones", "held_zeros", "held_ones"),
    [
        (0, 0, 0, 0),
        (0, 1, 0, 1),
        (1, 1, 1, 0),
        (651, 376, 131, 75),
        (59_999, 2, 12_001, 0),
    ],
)
def test_holdout_class_counts_match_quotas(spark, zeros, ones, held_zeros, held_ones):
    expected = {("holdout", 0): held_zeros, ("holdout", 1): held_ones}
    expected |= {("train", 0): zeros - held_zeros, ("train", 1): ones - held_ones}
    assert sizes(stratified_split(labelled(spark, zeros, ones), "y", "id")) == Counter(
        expected
    )


def test_three_way_split_preserves_class_proportions(spark):
    counts = sizes(stratified_split_3way(labelled(spark, 20_001, 10_000), "y", "id"))
    counts_by_split = {
        name: (counts[name, 0], counts[name, 1]) for name in ("train", "val", "test")
    }
    assert counts_by_split == {
        "train": (14_000, 7000),
        "val": (3000, 1500),
        "test": (3001, 1500),
    }


def test_split_depends_on_seed_but_not_partitioning_or_pass_count(spark, monkeypatch):
    df = labelled(spark, 700, 300)
    baseline = set(collect_rows(stratified_split_3way(df, "y", "id")))
    assert set(collect_rows(stratified_split_3way(df, "y", "id", seed=1))) != baseline
    monkeypatch.setattr(split, "BITS_PER_PASS", 2)
    assert (
        set(collect_rows(stratified_split_3way(df.repartition(5), "y", "id")))
        == baseline
    )


def test_split_rejects_null_labels(spark):
    with pytest.raises(ValueError, match="null"):
        stratified_split(
            spark.range(9).selectExpr("id", "nullif(id % 3, 2) AS y"), "y", "id"
        )


@pytest.mark.parametrize(("rows", "held"), [(60, 12), (64, 12), (72, 16)])
def test_duplicates_stay_in_same_split_with_holdout_closest_to_quota(spark, rows, held):
    result = stratified_split(
        spark.range(rows).selectExpr("id DIV 4 AS id", "0 AS y"), "y", "id"
    )
    assert sizes(result)["holdout", 0] == held
    assert result.distinct().count() == rows // 4


def test_hash_split_is_stable_when_rows_are_added(spark):
    assert set(collect_rows(hash_split(spark.range(500), "id"))) < set(
        collect_rows(hash_split(spark.range(2000), "id"))
    )


@pytest.mark.parametrize(
    ("query", "share"),
    [
        (splits.stratified_split, 0.2),
        (splits.stratified_split_3way, 0.3),
        (splits.approx_stratified_split, 0.2),
    ],
)
def test_passenger_splits_cover_all_rows_and_are_independent_of_id_order(
    spark, small, query, share
):
    result = query(spark, small).toPandas().sort_values("passenger_id")
    passengers = read_table(small, "passengers_train").sort_by("passenger_id")
    assert list(result.survived) == passengers["survived"].to_pylist()
    for _, class_rows in result.groupby("survived"):
        is_holdout = (class_rows.split_name != "train").to_numpy()
        tolerance = (
            2 * math.sqrt(len(class_rows))
            if query is splits.approx_stratified_split
            else 1
        )
        assert abs(is_holdout.sum() - share * len(class_rows)) <= tolerance
        assert abs(np.corrcoef(is_holdout, range(len(class_rows)))[0, 1]) < 0.06
        assert abs(np.corrcoef(is_holdout[1:], is_holdout[:-1])[0, 1]) < 0.06
