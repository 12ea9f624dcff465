"""Shared fixtures. TEST_DATA_DIR points to the directory with the sample tables for each scale factor."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskcube.operators import lookup
from riskcube.plans.training import train_models
from riskcube.queries.inputs import study
from riskcube.runtime import build_session, session_settings
from riskcube.sources.storage import Folder
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite's many short queries run faster without the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def saved_models(spark, awkward_data, tmp_path_factory) -> Folder:
    """Train both models on the synthetic study data and return the folder with the models and thresholds."""
    model_dir = Folder(spark, str(tmp_path_factory.mktemp("models")))
    train_models(study(spark, awkward_data), model_dir, options={"rf": {"trees": 40}})
    return model_dir


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def large_table_plans(spark, monkeypatch):
    """Force large-table query plans on small inputs: no broadcast joins, no partition coalescing, salted hot keys."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(lookup, "HOT_KEY_SAMPLE", 0.5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
