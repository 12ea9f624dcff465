import gzip
import random
from unittest.mock import Mock

import pytest

from riskcube.plans.loading import load_deliveries, scan_deliveries
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import ANSWER_COLUMNS
from riskcube.runtime import session_settings
from riskcube.sources.deliveries import read_deliveries
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import generate_delivery_files, write_table


def write_files(folder, files):
    folder.mkdir()
    for index, lines in enumerate(files):
        (folder / f"delivery {index:02d}.csv").write_bytes(
            "".join(line + "\n" for line in lines).encode()
        )


def test_csv_folder_and_lines_table_produce_same_rows(spark, out, tmp_path):
    files = generate_delivery_files(random.Random(4))
    write_files(tmp_path / "files", files)
    numbered_lines = [
        (i, n, line)
        for i, lines in enumerate(files)
        for n, line in enumerate(lines, start=1)
    ]
    write_table(tmp_path, "survey_lines", numbered_lines)

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        csv_df = scan_deliveries(out / "files", out / "a").drop("file_id")
    assert_rows_equal(
        csv_df,
        collect_rows(
            scan_deliveries(out.table("survey_lines"), out / "b").drop("file_id")
        ),
    )
    quarantined_df, expected_df = (
        (out / name).read_table("quarantine").drop("file_id") for name in "ab"
    )
    assert_rows_equal(quarantined_df, collect_rows(expected_df))


def test_reads_single_gzip_file(out, tmp_path):
    (tmp_path / "survey.csv.gz").write_bytes(gzip.compress(b"BMI,Age\r\n31.5,9.0\r\n"))
    assert_rows_equal(
        scan_deliveries(out / "survey.csv.gz", out).select(
            "row_id", "age", "bmi", "sex"
        ),
        [(0, 9, 31.5, None)],
    )


def test_load_reports_rejected_files_malformed_lines_and_dropped_records(
    out, tmp_path, monkeypatch
):
    # Synthetic lines, two of them intentionally malformed.
    valid_line = ",".join("1" * 22)
    missing_columns_file = [",".join(ANSWER_COLUMNS[2:]), valid_line[4:]]
    write_files(
        tmp_path / "files",
        [
            missing_columns_file,
            [",".join(ANSWER_COLUMNS), "1,1", valid_line + ",1", '"1', valid_line],
        ],
    )
    star = load_deliveries(out / "files", Warehouse(out))

    assert_rows_equal(star.fact.select("patient_id"), [(1,)])
    [rejected_file] = Warehouse(out).report("rejected_files").collect()
    assert rejected_file.file_id.endswith(
        "00.csv"
    ) and rejected_file.absent_columns == ["age", "sex"]
    assert_rows_equal(
        Warehouse(out).report("quarantine").drop("file_id"),
        [(3, valid_line + ",1"), (4, '"1')],
    )
    assert out.read_json("cleaning_report")["rows_dropped"] == 1

    write_files(
        tmp_path / "later", [[",".join(ANSWER_COLUMNS), valid_line, valid_line]]
    )
    monkeypatch.setattr(
        "riskcube.plans.warehouse.check_keys", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        load_deliveries(out / "later", Warehouse(out))
    assert_rows_equal(Warehouse(out).flat().select("patient_id"), [(1,)])
    assert [
        Warehouse(out).report(name).count() for name in ("rejected_files", "quarantine")
    ] == [1, 2]


@pytest.mark.parametrize("name", ["nowhere", "nowhere.parquet", "empty"])
def test_missing_deliveries_raise_file_not_found(out, tmp_path, name):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_deliveries(out / name)
