"""Shared fixtures: one local session per test run, with its own shared work folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from statlake.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="statlake-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("statlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder under the session's shared work folder, as a plain local path."""
    from statlake.session import work_dir

    return work_dir(spark, "test").removeprefix("file:")
