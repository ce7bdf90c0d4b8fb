import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tabvote.operators import medians
from tabvote.operators.categories import category_vocabulary, column_mode
from tabvote.operators.lookup import lookup_join, estimate_salt_counts
from tabvote.operators.medians import global_median, group_median
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture(params=["inlined", "joined"])
def either_path(request):
    if request.param == "joined":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0, a third are null, and the rest are unique."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def largest_partition_share(df) -> float:
    sizes = Counter(
        df.withColumn("partition", spark_partition_id())
        .toArrow()["partition"]
        .to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def test_group_medians_match_python(spark, either_path):
    rng = random.Random(5)
    groups = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "with gaps": [1.0, 2.0, math.nan, None],
        "all missing": [None, math.nan],
        "huge": [1.7e308, 1.7e308],
        "infinite": [-math.inf, 3.0, math.inf, math.inf, math.inf],
        "zeros": [-1.0, -0.0, 0.0, 0.0, 1e-300],
        "neighbouring doubles": [1 + n * 2**-52 for n in range(101)]
        + [0.999, 1.001, 1 - 1e-9, 1 + 1e-9],
        "narrow and negative": [-1e9 - rng.random() for _ in range(1000)],
        "distinct": [rng.gauss(0, 1) for _ in range(2000)],
        "one common value": [7.0] * 900 + [rng.uniform(0, 100) for _ in range(1001)],
        "two far halves": [
            sign * rng.uniform(50, 60) for sign in (1, -1) for _ in range(300)
        ],
        None: [float(rng.randrange(50)) for _ in range(501)] + [None] * 600,
    }
    df = create_df(
        spark,
        "g string, v double",
        *((group, value) for group, values in groups.items() for value in values),
    )
    # Halve the values first so that averaging two very large values doesn't overflow.
    halved = {
        group: [v / 2 for v in values if v is not None and not math.isnan(v)]
        for group, values in groups.items()
    }
    expected = [
        (g, len(groups[g]), len(vs), 2 * statistics.median(vs) if vs else None)
        for g, vs in halved.items()
    ]
    assert_same_rows(group_median(df, ["g"], "v"), expected, tolerance=0)


def test_column_mode_breaks_ties_by_native_sort_order(spark):
    rows = [(10, "𝐁", 0.5, None), (9, "Ａ", math.nan, ""), (None, "", math.nan, "")]
    modes_df = column_mode(
        create_df(spark, "n int, s string, d double, blank string", *rows),
        ["n", "s", "d", "blank"],
    )
    assert_same_rows(
        modes_df,
        [
            ("n", "9", 1, 2),
            ("s", "Ａ", 1, 2),
            ("d", "0.5", 1, 1),
            ("blank", None, 0, 0),
        ],
    )


def test_empty_input_returns_one_row_per_column(spark):
    empty_df = create_df(spark, "v double")
    assert collect_rows(column_mode(empty_df, ["v"])) == [("v", None, 0, 0)]
    assert collect_rows(global_median(empty_df, ["v"])) == [("v", 0, None)]


def test_vocabulary_codes_follow_sort_order(spark, either_path):
    numbers = [n * n - 50 for n in range(300)]
    strings = ["", " ", "a", "B", "Ａ", "𝐁", *(f"t{n}" for n in range(294))]
    df = create_df(
        spark, "n int, s string", *zip(numbers * 2, strings * 2), (None, None)
    )
    columns = {"n": numbers, "s": strings}
    expected = [
        (name, str(v), code, 300)
        for name, values in columns.items()
        for code, v in enumerate(sorted(values))
    ]
    assert_same_rows(category_vocabulary(df, ["n", "s"]), expected)


def test_median_of_one_million_distinct_values_takes_two_passes(spark, monkeypatch):
    passes = []
    original_find_middles = medians._find_middles
    monkeypatch.setattr(
        medians,
        "_find_middles",
        lambda *args: passes.append(1) or original_find_middles(*args),
    )
    assert collect_rows(global_median(spark.range(1_000_000), ["id"])) == [
        ("id", 1_000_000, 499_999.5)
    ]
    assert len(passes) == 2


def test_only_hot_keys_are_salted(skewed, as_if_large):
    assert_same_rows(
        skewed.where(estimate_salt_counts(skewed, ["key"]) > 1)
        .select("key")
        .distinct(),
        [(0,), (None,)],
    )
    assert estimate_salt_counts(skewed, ["id"]) is None


def test_lookup_join_reduces_partition_skew(spark, skewed, as_if_large):
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    salted_df = lookup_join(skewed, lookup_df, ["key"])
    unsalted_df = skewed.join(lookup_df, "key", "left")
    assert_same_rows(salted_df.select(*unsalted_df.columns), unsalted_df)
    assert (
        largest_partition_share(salted_df)
        < 0.2
        < 1 / 3
        < largest_partition_share(unsalted_df)
    )


def test_large_vocabulary_is_distributed_across_partitions(spark, as_if_large):
    vocabulary_df = category_vocabulary(spark.range(30_000), ["id"])
    assert vocabulary_df.where(
        "code <> bigint(category) OR cardinality <> 30000"
    ).isEmpty()
    assert largest_partition_share(vocabulary_df) < 0.3
