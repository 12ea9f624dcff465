import math
import random

import pytest

from riskcube import cli
from riskcube.plans import rebuild
from riskcube.plans.rebuild import RebuildPipeline
from riskcube.plans.splitting import read_splits
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import ANSWER_COLUMNS, CUBE_DIMENSIONS, LABEL
from tests import brute_force
from tests.made_up import (
    form,
    generate_respondent,
    make_small_warehouse,
    update,
    write_table,
)


def run(command: str) -> None:
    assert cli.main(command.split()) == 0


@pytest.fixture
def people(tmp_path):
    """Write synthetic respondents to ``survey.csv`` and return them."""
    rng = random.Random(5)
    rows = [generate_respondent(rng) for _ in range(2501)]
    lines = [
        ",".join(ANSWER_COLUMNS).title(),
        *(",".join(str(float(row[name])) for name in ANSWER_COLUMNS) for row in rows),
    ]
    (tmp_path / "survey.csv").write_text("\n".join(lines))
    return rows


def test_interrupted_rebuild_resumes_and_feeds_downstream_commands(
    people, out, monkeypatch, capsys
):
    pipeline = RebuildPipeline(
        out / "survey.csv", out, model_options={"rf": {"trees": 20}}
    )

    def interrupt_split(warehouse, folder):
        with folder.writing():
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rebuild, "split_warehouse", interrupt_split)
        pipeline.run()
    with pytest.raises(FileNotFoundError, match="absent or unfinished"):
        pipeline.stages["training"]()
    assert pipeline.run() == ["split", "training"]

    expected_cells = brute_force.cube(
        [[row[name] for name in (*CUBE_DIMENSIONS, LABEL)] for row in people], 1000
    )
    expected_positives = math.floor(
        501 * sum(row[LABEL] for row in people) / 2501 + 0.5
    )
    summary = pipeline.summary().collect()
    expected_counts = 2501, len(expected_cells), 2000, 501, expected_positives
    assert sorted(row[:6] for row in summary) == [
        ("lr", *expected_counts),
        ("rf", *expected_counts),
    ]
    assert all(row.roc_auc > 0.7 and 0 < row.threshold < 1 for row in summary)

    path_args = f"--splits {out}/splits --models {out}/models --out {out}/reports"
    run(
        f"compare --warehouse {out}/warehouse {path_args} --dims Age,HighBP --min-support 100 --top 3"
    )
    assert "pred_proba_mean" in capsys.readouterr().out
    write_table(out.path, "intake_forms", [form(1)])
    run(
        f"assess --forms {out}/intake_forms.parquet --models {out}/models --out {out}/reports"
    )
    assert {"comparison_rf.csv", "top_groups_rf.csv", "assessments.parquet"} <= set(
        (out / "reports").names()
    )


def test_rebuild_reruns_all_stages_after_completion_or_config_change(out, monkeypatch):
    def interrupt():
        raise InterruptedError

    stages = {"first": lambda: None, "second": interrupt}
    monkeypatch.setattr(RebuildPipeline, "stages", stages)
    with pytest.raises(InterruptedError):
        RebuildPipeline(out / "a.csv", out).run()
    stages["second"] = lambda: None
    assert RebuildPipeline(out / "b.csv", out).run() == ["first", "second"]
    assert RebuildPipeline(out / "b.csv", out).run() == ["first", "second"]


def test_load_and_split_apply_cli_options(people, out):
    run(
        f"load --deliveries {out}/survey.csv --warehouse {out}/dw --low-quantile 0.5 --high-quantile 0.5"
    )
    assert Warehouse(out / "dw").flat().select("bmi").distinct().count() == 1
    run(
        f"split --warehouse {out}/dw --out {out}/splits --target GenHlth --test-share 0.5 --seed 1"
    )
    splits_df, target = read_splits(out / "splits")
    assert target == "genhlth" and splits_df.filter("split = 'test'").count() == 1251


def test_cube_reflects_streamed_update(out, capsys):
    make_small_warehouse(out / "dw", ages=[1, 2])
    write_table((out / "inbox").path, "survey_updates", [update(1, 0, 0, age=2)])
    run(f"stream-merge --inbox {out}/inbox --warehouse {out}/dw")
    run(f"cube --warehouse {out}/dw --dims age --min-support 2 --top 1 --table ages")
    assert "|1      |2  |2      |" in capsys.readouterr().out
    assert (out / "dw").read_table("ages").count() == 2


@pytest.mark.parametrize(
    "command, result",
    [
        (
            "check-deliveries --deliveries {0}/survey_lines.parquet",
            "delivery_report.parquet",
        ),
        (
            "clean --deliveries {0}/survey_lines.parquet --no-clip",
            "survey_clean.parquet",
        ),
        (
            "prepare --survey {0}/survey_raw.parquet --test-share 0.1",
            "model_input.parquet",
        ),
        (
            "prepare --survey {0}/study_rows.parquet --id-column study_id --label sex --codes age",
            "model_input.parquet",
        ),
        ("calibrate --scores {0}/model_scores.parquet", "calibration.parquet"),
        (
            "drift --forms {0}/intake_forms.parquet --study {0}/study_rows.parquet",
            "intake_drift.parquet",
        ),
        ("export --study {0}/study_rows.parquet", "test_rf.csv"),
        (
            "refresh-cube --warehouse {0} --updates {0}/survey_updates.parquet --dims sex",
            "version-000002",
        ),
    ],
)
def test_commands_write_expected_output(small_data, out, command, result):
    run(f"{command.format(small_data)} --out {out}")
    assert result in out.names()


@pytest.mark.parametrize(
    "command, message",
    [
        ("train --splits {0}/splits --models {0}", "run the split job first"),
        ("cube --warehouse {0}", "Warehouse absent"),
        ("cube --warehouse {0} --dims ,", "at least one dimension"),
        ("load --warehouse {0}", "either --survey or --deliveries"),
        ("load --warehouse {0} --deliveries {0}/none", "Deliveries not found"),
    ],
)
def test_invalid_usage_exits_with_error_message(out, capsys, command, message):
    assert cli.main(command.format(out).split()) == 1
    assert message in capsys.readouterr().err
