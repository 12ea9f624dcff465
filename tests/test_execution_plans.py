"""Tests for the physical plan and scratch storage properties that affect job scalability."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskcube.plans.cleaning import quarantine_incomplete_rows
from riskcube.queries import cleaning, cubes, intake, profiles, warehouse
from riskcube.runtime import session_settings
from riskcube.sources.scratch import create_scratch_folder, get_checkpoint_dir
from riskcube.sources.tables import TABLE_TYPES
from riskcube.streaming.runner import await_all, read_parquet_stream
from riskcube.streaming.survey import start_cleaning_stream
from tests.made_up import make_raw_answers, write_table

# HotSpot interprets methods larger than this instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000

FILE_PER_ROW_SETTINGS = {"spark.sql.files.maxRecordsPerFile": "1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_star_join_avoids_shuffle_and_pushes_down_filters(spark, small_data, plan_of):
    plan = plan_of(profiles.diabetes_cohort(spark, small_data))
    assert "hashpartitioning" not in plan and "EqualTo(diabetes_binary,1)" in plan


def test_cube_prunes_unused_columns(spark, small_data, plan_of):
    read_schemas = "".join(
        re.findall(r"ReadSchema: .*", plan_of(cubes.bmi_cube(spark, small_data)))
    )
    assert "education" in read_schemas and not re.search(
        "patient_id|smoker|diabetes_binary", read_schemas
    )


@pytest.mark.parametrize(
    "query",
    [cleaning.typed_answers, warehouse.facts_by_stored_keys, intake.form_findings],
)
def test_queries_avoid_python_udfs_and_codegen_stays_under_jit_limit(
    spark, small_data, plan_of, query
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = query(spark, small_data)
        assert not re.search("Python|Arrow|Pandas", plan_of(df))
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            < JIT_LIMIT_BYTES
        )


@pytest.fixture
def alternating_survey(out):
    """Write a single file of alternating complete and incomplete rows, and return its folder."""
    rows = [
        {"record_id": i, **make_raw_answers(age="NA" if i % 2 else 1)}
        for i in range(12)
    ]
    write_table((out / "inbox").path, "survey_raw", rows, "survey")
    return out / "inbox"


def assert_partition_writes_interleaved(table):
    """Assert that the two status partitions were written concurrently.

    A task that buffered and sorted its rows would finish one partition before starting the other.
    """
    kept_mtimes, dropped_mtimes = (
        [
            file.stat().st_mtime_ns
            for file in Path(table.path).glob(f"status={status}/*.parquet")
        ]
        for status in ("kept", "dropped")
    )
    assert len(kept_mtimes) == len(dropped_mtimes) == 6
    assert min(kept_mtimes) < max(dropped_mtimes) and min(dropped_mtimes) < max(
        kept_mtimes
    )


def test_quarantine_writes_partitions_without_sorting(spark, alternating_survey, out):
    with session_settings(
        spark,
        {**FILE_PER_ROW_SETTINGS, "spark.sql.maxConcurrentOutputFileWriters": "0"},
    ):
        quarantine_incomplete_rows(
            alternating_survey.as_parquet(TABLE_TYPES["survey_raw"]), out
        )
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_partition_writes_interleaved(out.table("survey_by_status"))


def test_cleaning_stream_writes_partitions_without_sorting(
    spark, alternating_survey, out
):
    with session_settings(spark, FILE_PER_ROW_SETTINGS):
        await_all(
            start_cleaning_stream(
                read_parquet_stream(alternating_survey, TABLE_TYPES["survey_raw"]),
                {},
                out,
            )
        )
    assert_partition_writes_interleaved(out.table("survey_arrived"))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert (
        first != second
        and first.path.startswith(get_checkpoint_dir(spark))
        and not first.exists()
    )


def test_cluster_without_checkpoint_dir_raises_error():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
