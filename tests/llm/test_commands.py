import os
import subprocess
import sys
from pathlib import Path

import pytest

import riskcube
from riskcube.llm.__main__ import main
from riskcube.llm.training_shards import read_layout


@pytest.mark.parametrize(
    "command, table, options, condition",
    [
        (
            "urls",
            "pages",
            ["--rules", '[["block", "net", "/"]]'],
            "verdict = 'block' AND rule = 'net/'",
        ),
        (
            "cut-repeats",
            "documents",
            ["--min-length", "100"],
            "octet_length(text) < n_bytes",
        ),
        ("mix-sources", "documents", ["--weights", '{"src1": 9}'], "source = 'src1'"),
        ("search", "embeddings", ["--k", "11"], "rank = 11"),
    ],
)
def test_command_forwards_options_and_writes_result(
    small_data, out, command, table, options, condition
):
    main([command, f"{small_data}/{table}.parquet", out.table("result").path, *options])
    assert not out.read_table("result").filter(condition).isEmpty()


def test_shards_command_writes_to_output_dir(small_data, out):
    main(
        [
            "shards",
            f"{small_data}/documents.parquet",
            out.path,
            "--sequence-length",
            "512",
        ]
    )
    assert read_layout(out).stride == 1024


def test_runs_without_package_installed_on_workers(small_data, out, tmp_path):
    repo_root = str(Path(riskcube.__file__).parents[1])
    args = ["extract", f"{small_data}/pages.parquet", "texts"]
    script = f"import sys; sys.path.append({repo_root!r}); from riskcube.llm.__main__ import main; main({args})"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )
    assert not (out / "texts").as_parquet().filter("n_chars > 0").isEmpty()
