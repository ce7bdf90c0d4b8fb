import math
from collections import Counter, defaultdict

import pytest

from tabvote.plans import profiling
from tabvote.plans.passengers_sql import PASSENGERS
from tests.support import run_duckdb_query

pytestmark = pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)


@pytest.fixture
def passengers(data_dir) -> list[dict]:
    return run_duckdb_query(data_dir, PASSENGERS).to_pylist()


def count_values(rows: list[dict], column: str) -> Counter:
    return Counter(row[column] for row in rows if row[column] not in (None, ""))


def test_approx_medians_are_within_rank_error(spark, data_dir, passengers):
    groups = defaultdict(list)
    for row in passengers:
        for feature, key in [
            ("age", f"{row['pclass']}/{row['title']}"),
            ("age", "all"),
            ("fare", str(row["pclass"])),
        ]:
            groups[feature, key] += (
                [] if row[f"seen_{feature}"] is None else [row[f"seen_{feature}"]]
            )
    estimates = profiling.approx_fill_medians(spark, data_dir).collect()
    assert sorted(estimate[:2] for estimate in estimates) == sorted(groups)
    for feature, key, observed, median in estimates:
        values = sorted(groups[feature, key])
        min_rank = max(math.floor(0.499 * observed), 1)
        max_rank = min(math.ceil(0.501 * observed + 1), observed)
        assert observed == len(values)
        assert (
            values[min_rank - 1] <= median <= values[max_rank - 1]
            if values
            else median is None
        )


def test_approx_cardinalities_are_within_five_percent(spark, data_dir, passengers):
    train_rows = [row for row in passengers if row["is_train"]]
    estimates = profiling.approx_cardinalities(spark, data_dir).collect()
    assert len(estimates) == 8
    for column, observed, approx_distinct in estimates:
        exact_counts = count_values(train_rows, column)
        assert observed == exact_counts.total()
        assert approx_distinct == pytest.approx(len(exact_counts), rel=0.05, abs=1)


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir, passengers
):
    estimates = profiling.approx_frequent_values(spark, data_dir).collect()
    for column in ("ticket", "cabin", "embarked", "raw_title"):
        exact_counts, reported = count_values(passengers, column), {
            row.category: row for row in estimates if row.column_name == column
        }
        total = exact_counts.total()
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.observed == total
            assert (
                abs(row.approx_rows - exact_counts[value])
                <= 0.005 * total
                <= exact_counts[value]
            )
