import os
from pathlib import Path

import hypothesis
import pytest

from tests.samples import CSV_EXPORTS, write_edge_case_shop, write_empty_shop
from tests.support import FAST_JVM_CONFIG
from tillstone import Warehouse, build_session

# Every example runs Spark jobs, so use a small, deterministic set of examples.
hypothesis.settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to catch timezone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", FAST_JVM_CONFIG | config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def exports(tmp_path):
    """Return a directory containing the seven CSV exports of a small sample shop."""
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for entity, lines in CSV_EXPORTS.items():
        (export_dir / f"{entity}.csv").write_text("\n".join(lines))
    return export_dir


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_folders(data_dir, tmp_path_factory):
    """Return the paths of three shop datasets: realistic, edge-case and empty."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_shop(edge_case_dir)
    write_empty_shop(empty_dir)
    return {
        "generated": str(data_dir / "sf0.01"),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["generated", "awkward", "empty"])
def shop_folder(request, shop_folders):
    """Parametrize a test over the three shop dataset paths."""
    return shop_folders[request.param]
