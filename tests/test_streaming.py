"""Streaming recovery tests: run each job, simulate a crash before its last batch commits, and restart with more input."""

import datetime
import os
import time
from pathlib import Path

import pytest

from riskcube.plans.intake import RiskAssessor
from riskcube.plans.warehouse import Warehouse
from riskcube.sources.scratch import get_run_folder
from riskcube.sources.tables import TABLE_TYPES
from riskcube.streaming import survey
from riskcube.streaming.intake import start_assessment_stream
from riskcube.streaming.monitoring import (
    start_intake_report_stream,
    start_score_report_stream,
)
from riskcube.streaming.runner import (
    await_all,
    build_report_writer,
    read_latest_report,
    replay,
    start,
    read_parquet_stream,
)
from riskcube.streaming.survey import (
    start_cleaning_stream,
    start_cube_stream,
    start_warehouse_merge_stream,
    read_cleaned_survey,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import (
    START_TIME,
    form,
    make_df,
    make_small_warehouse,
    make_raw_answers,
    update,
    write_table,
)

DAY = datetime.timedelta(days=1)


@pytest.fixture
def interrupted(out):
    """Run ``job(stream, folder)`` on the first rows, delete the checkpoint's commit log, and restart with all rows.

    The later rows arrive in a file whose modification time is backdated by 90 days.
    """

    def run_with_restart(table_name, job, first_rows, later_rows):
        input_dir = out / "inbox"
        output_dir = out / "results"
        write_table(input_dir.path, table_name, first_rows, "first")
        await_all(
            *job(read_parquet_stream(input_dir, TABLE_TYPES[table_name]), output_dir)
        )
        for commit_file in Path(output_dir.path).glob("checkpoints/*/commits/*"):
            commit_file.unlink()
        write_table(input_dir.path, table_name, later_rows, "later")
        os.utime(
            Path(input_dir.path, "later.parquet"),
            (time.time() - 90 * DAY.total_seconds(),) * 2,
        )
        queries = job(
            read_parquet_stream(input_dir, TABLE_TYPES[table_name]), output_dir
        )
        await_all(*queries)
        assert [progress.batchId for progress in queries[0].recentProgress] == [0, 1]
        return output_dir

    return run_with_restart


def make_survey_rows(first_id, *row_overrides):
    return [
        {"record_id": first_id + i, **make_raw_answers(**overrides)}
        for i, overrides in enumerate(row_overrides)
    ]


def test_cleaned_rows_are_appended_exactly_once(interrupted):
    out = interrupted(
        "survey_raw",
        lambda stream_df, folder: [
            start_cleaning_stream(
                stream_df, {"bmi": (20, 40), "physhlth": (None, None)}, folder
            )
        ],
        make_survey_rows(0, {"bmi": 5}, {"age": "NA"}),
        make_survey_rows(2, {"bmi": 99, "physhlth": 88}),
    )
    cleaned_df, dropped_df = read_cleaned_survey(out)
    assert_rows_equal(
        cleaned_df.select("record_id", "bmi", "physhlth"),
        [(0, 20.0, 1.0), (2, 40.0, 88.0)],
    )
    assert_rows_equal(dropped_df.select("record_id", "missing_columns"), [(1, ["age"])])


def test_cube_accumulates_across_batches_and_stays_readable_during_writes(interrupted):
    out = interrupted(
        "survey_raw",
        lambda stream_df, folder: [start_cube_stream(stream_df, folder, ["age"], 2)],
        make_survey_rows(0, {"age": 1}, {"age": 2}, {"age": 2, "bmi": ""}),
        make_survey_rows(3, {"age": 1, "diabetes_binary": 0}),
    )
    assert_rows_equal(
        read_latest_report(out, "iceberg_cube"),
        [("1", 2, 1.0, 0.5), ("ALL", 3, 2.0, 2 / 3)],
    )

    with (out / "iceberg_cube").newest_version("Report").folder.writing():
        assert_rows_equal(
            read_latest_report(out, "iceberg_cube"), [("ALL", 2, 2.0, 1.0)]
        )


def test_merge_ignores_stale_and_replayed_updates(interrupted, out):
    source = make_small_warehouse(out / "source", ages=[1, 2])
    output_dir = interrupted(
        "survey_updates",
        lambda stream_df, folder: [
            start_warehouse_merge_stream(
                stream_df, source.working_copy(folder), compact_share=1.5
            )
        ],
        [update(1, 0, 5, age=5), update(2, 8, 5, age=6), update(3, None, 5)],
        [update(4, 0, 4, age=9), update(1, 0, 5, age=5), update(5, 8, 6, age=7)],
    )
    warehouse = Warehouse(output_dir)
    assert [version.manifest["kind"] for version in output_dir.finished_versions()] == [
        "load",
        "merge",
        "merge",
        "load",
    ]
    patients = warehouse.flat(revisions=True).select("patient_id", "update_id", "age")
    assert_rows_equal(patients, [(0, 1, 5), (1, None, 2), (8, 5, 7)])
    assert_rows_equal(
        warehouse.read().tables["dim_demographic"].select("demographic_key", "age"),
        enumerate([1, 2, 5, 6, 7]),
    )
    assert_rows_equal(
        (output_dir / "rejects" / "batch=0")
        .read_table("rejected_updates")
        .select("update_id"),
        [(3,)],
    )


def test_merge_stream_cleans_up_scratch_files_and_superseded_versions(
    spark, out, monkeypatch
):
    monkeypatch.setattr(survey, "FOLD_EVERY", 2)
    warehouse = make_small_warehouse(out / "source", ages=[1] * 20).working_copy(
        out / "copy"
    )
    for i in range(3):
        batch_rows = [update(i, i % 2, i, age=5 + i)]
        write_table((out / "inbox").path, "survey_updates", batch_rows, str(i))
    scratch_before = set(get_run_folder(spark).names())
    updates = read_parquet_stream(out / "inbox", TABLE_TYPES["survey_updates"], 1)
    await_all(start_warehouse_merge_stream(updates, warehouse, retention_seconds=0))

    assert set(get_run_folder(spark).names()) == scratch_before
    assert [
        version.manifest["kind"] for version in warehouse.folder.finished_versions()
    ] == ["fold", "load"]
    assert_rows_equal(
        warehouse.flat().select("patient_id", "age"), enumerate([7, 6, *[1] * 18])
    )


@pytest.mark.parametrize(
    "retention_seconds, kept_counts", [(3600, [3, 2, 1]), (0, [3])]
)
def test_old_report_versions_expire_after_retention_period(
    out, retention_seconds, kept_counts
):
    for i in range(3):
        write_table((out / "inbox").path, "intake_forms", [form(i)], str(i))
    totals = (
        read_parquet_stream(out / "inbox", TABLE_TYPES["intake_forms"], 1)
        .groupBy()
        .count()
    )
    await_all(
        start(
            build_report_writer(
                totals, out, "forms", retention_seconds=retention_seconds
            ),
            out,
            "forms",
            None,
        )
    )
    reports = [
        version.folder.read_table("report")
        for version in (out / "forms").finished_versions()
    ]
    assert [report.first()[0] for report in reports] == kept_counts


def test_streaming_assessments_are_deduplicated_and_match_batch(
    spark, interrupted, saved_models
):
    first = [form(1), form(2, raw_age=5), form(1)]
    later = [form(1), form(2, raw_age=5), form(3, highbp=1, raw_age=70)]
    out = interrupted(
        "intake_forms",
        lambda stream_df, folder: start_assessment_stream(
            stream_df, saved_models, folder
        ),
        first,
        later,
    )
    batch_df = RiskAssessor.load(saved_models).assess(
        make_df(spark, TABLE_TYPES["intake_forms"], first + later)
    )
    assert_rows_equal(out.read_table("assessments"), collect_rows(batch_df))
    assert_rows_equal(
        out.read_table("rejected_forms").select("form_id", "violations"),
        [(2, ["raw_age"])],
    )


def test_late_form_updates_report_for_its_event_date(interrupted):
    recent_form = form(1, submitted_at=START_TIME + 90 * DAY, site_id=None)
    out = interrupted(
        "intake_forms",
        lambda stream_df, folder: [start_intake_report_stream(stream_df, folder)],
        [recent_form, form(2, weight_kg=80.0)],
        [
            recent_form,
            form(2, weight_kg=80.0),
            form(3, weight_kg=120.0),
            form(4, weight_kg=0.0),
        ],
    )
    day = START_TIME.date()
    assert_rows_equal(
        read_latest_report(out, "intake_daily"),
        [(day, 1, 3, 2, 25.0), (day + 90 * DAY, None, 1, 1, 22.0)],
    )


def test_late_score_updates_report_for_its_event_date(interrupted):
    out = interrupted(
        "model_scores",
        lambda stream_df, folder: [start_score_report_stream(stream_df, folder)],
        [
            (1, "m", START_TIME, 0.9, None, 1),
            (1, "m", START_TIME + 90 * DAY, 0.1, None, 0),
        ],
        [(1, "m", START_TIME, 0.5, None, 1)],
    )
    assert_rows_equal(
        read_latest_report(out, "score_metrics_daily"),
        [
            ("m", START_TIME.date(), 0, 0, 1, 1, 1.0, 0.5, 2 / 3),
            ("m", START_TIME.date() + 90 * DAY, 1, 0, 0, 0, 0.0, 0.0, 0.0),
        ],
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_exactly_once_across_micro_batches(out, files):
    for file_index in range(files):
        write_table(
            Path(out.path, "forms"),
            "intake_forms",
            [form(i) for i in range(6 // files)],
            str(file_index),
        )

    def replay_and_get_batch_sizes():
        stream_df = replay(out / "forms", TABLE_TYPES["intake_forms"], out / "staging")
        query = start(
            stream_df.writeStream.format("noop"), out, "replay", interval=None
        )
        await_all(query)
        return [progress.numInputRows for progress in query.recentProgress]

    assert replay_and_get_batch_sizes() == [2, 2, 2]
    assert not any(replay_and_get_batch_sizes())
