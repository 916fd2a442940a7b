"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="balancebook-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("balancebook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd") \
        if not os.path.isdir(data_dir("odd")) else data_dir("odd")


@pytest.fixture(scope="module")
def shared_loads(monkeypatch_module):
    """Jobs in one test module share one loader per folder, so staged tables are built once."""
    from balancebook.plans import jobs
    from balancebook.plans.raw import RawLoads

    cache = {}

    def cached(spark, folder):
        if folder not in cache:
            cache[folder] = RawLoads(spark, folder)
        return cache[folder]

    monkeypatch_module.setattr(jobs, "RawLoads", cached)
    return cached


@pytest.fixture(scope="module")
def monkeypatch_module():
    mp = pytest.MonkeyPatch()
    yield mp
    mp.undo()
