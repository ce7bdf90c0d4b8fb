import json
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tabvote.operators import lookup
from tabvote.plans.passengers import Inputs
from tests.awkward_tables import CSV_FILES, write_edge_case_tables
from tests.support import load_saved_params


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone far from UTC to expose dates that wrongly depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    """Return the path to the dataset with 1,000 labelled passengers."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """Return the path to the dataset with 10,000 labelled passengers."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    """Return the path to the dataset with 100,000 labelled passengers."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, tiny) -> str:
    """Write a dataset with a few handcrafted edge-case rows per table and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), tiny)


@pytest.fixture
def data_dir(request) -> str:
    """Resolve a dataset fixture name, passed by indirect parametrisation, to its directory."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def csv_inputs(tmp_path) -> Inputs:
    """Write CSV inputs with one record per line, some truncated inside a quoted field."""
    for name, lines in CSV_FILES.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    return Inputs(
        str(tmp_path / "train_*.csv"),
        str(tmp_path / "test_a.csv"),
        is_csv=True,
        multi_line=False,
    )


@pytest.fixture
def quick_params(tiny, tmp_path) -> str:
    params = load_saved_params(tiny)
    params["boosted_trees"] |= {"n_estimators": 3, "max_depth": 2}
    (tmp_path / "params.json").write_text(json.dumps(params))
    return str(tmp_path / "params.json")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force the large-table code paths on small inputs: use shuffle joins for lookups and lower the hot-key threshold."""
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 1)
    settings(
        {lookup.MAX_ROWS_PER_KEY_CONF: 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
