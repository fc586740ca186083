"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os

import pytest

from cidspark.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores="*", shuffle_partitions=8, app="cidspark-tests")


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture
def landing(spark, tmp_path):
    """Writes plain files and archives as landing tables and returns their folder."""

    def write(files: dict[str, list[str]], archives: dict[str, bytearray], name: str = "landing", arrivals: dict | None = None) -> str:
        folder = str(tmp_path / name)
        lines = [(path, n, v) for path, values in files.items() for n, v in enumerate(values, 1)]
        spark.createDataFrame(lines, "file_path string, line_no bigint, value string").write.parquet(f"{folder}/report_lines.parquet")
        zips = [(path, None, len(b), b) for path, b in archives.items()]
        spark.createDataFrame(zips, "path string, modificationTime timestamp, length bigint, content binary").write.parquet(f"{folder}/report_archives.parquet")
        listing = [(path, 100, (arrivals or {}).get(path), False) for path in files]
        spark.createDataFrame(listing, "path string, length bigint, modification_time timestamp, is_dir boolean").write.parquet(f"{folder}/landing_files.parquet")
        return folder

    return write
