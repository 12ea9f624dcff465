import random

import pytest

from riskcube.operators import cube
from riskcube.operators.cube import MinSupport, iceberg_cube, label_cells
from riskcube.plans.cubes import RefreshableCube, save_cube
from riskcube.plans.merging import merge_updates
from riskcube.plans.warehouse import Warehouse
from riskcube.sources.storage import Folder
from riskcube.sources.tables import TABLE_TYPES
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import make_df, make_small_warehouse, update


def build_labelled_cube(df, dims, min_support):
    return label_cells(iceberg_cube(df, dims, "y", min_support), dims)


@pytest.fixture
def six_rows(spark):
    rows = [
        (1, 0, 1),
        (1, 0, 1),
        (1, 1, 0),
        (2, 0, 0),
        (None, 1, None),
        (None, 1, None),
    ]
    return make_df(spark, "a bigint, b bigint, y bigint", rows)


def test_null_group_is_distinct_from_all_rollup(six_rows):
    assert_rows_equal(
        build_labelled_cube(six_rows, ["a", "b"], 2),
        [
            ("1", "0", 2, 2.0, 1.0),
            ("1", "ALL", 3, 2.0, 2 / 3),
            ("ALL", "0", 3, 2.0, 2 / 3),
            ("ALL", "ALL", 6, 2.0, 0.5),
            ("ALL", "1", 3, 0.0, 0.0),
            (None, "1", 2, 0.0, None),
            (None, "ALL", 2, 0.0, None),
        ],
    )


def test_cube_without_dimensions_returns_grand_total_if_min_support_is_met(six_rows):
    assert_rows_equal(build_labelled_cube(six_rows, [], 6), [(6, 2.0, 0.5)])
    empty_df = build_labelled_cube(six_rows, [], 7)
    assert empty_df.isEmpty() and empty_df.columns == [
        "support",
        "positive_count",
        "diabetes_rate",
    ]


@pytest.mark.parametrize(
    "width, min_support, listed_values",
    [(11, 25, 10_000), (7, 1, 10_000), (7, 12, 0), (6, 121, 10_000)],
)
def test_pruned_cube_matches_filtered_full_cube(
    spark, monkeypatch, width, min_support, listed_values
):
    monkeypatch.setattr(cube, "MAX_LISTED_VALUES", listed_values)
    rng = random.Random(width)
    choices = [[0, 1], [0, 0, 0, 0, 1, None], [None, None, 0], list(range(30))]
    rows = [
        (*(rng.choice(choices[i % 4]) for i in range(width)), rng.choice([0, 1, None]))
        for _ in range(120)
    ]
    dims = [f"d{i}" for i in range(width)]
    df = make_df(spark, dict.fromkeys([*dims, "y"], "bigint"), rows)
    assert_rows_equal(
        build_labelled_cube(df, dims, min_support), brute_force.cube(rows, min_support)
    )


def test_fractional_min_support_converts_to_exact_row_count():
    assert [MinSupport(share=0.1).rows_among(total) for total in (0, 30, 31, 70)] == [
        1,
        3,
        4,
        7,
    ]
    assert [MinSupport(2000, 0.01).rows_among(total) for total in (700, 10**9)] == [
        7,
        2000,
    ]


@pytest.mark.parametrize(
    "options, message",
    [
        ({"dims": []}, "at least one dimension"),
        ({"dims": ["age", "height", "weight"]}, "height, weight"),
        ({"dims": ["age", "AGE"]}, "named twice"),
        ({"min_support": 0}, "at least 1"),
        ({"table": "dim_lifestyle"}, "warehouse table"),
        ({"table": "../elsewhere"}, "plain table"),
    ],
)
def test_invalid_options_are_rejected(spark, small_data, out, options, message):
    with pytest.raises(ValueError, match=message):
        save_cube(Warehouse.at(spark, small_data), out, **options)


def test_save_cube_overwrites_table_and_reports_top_cells(out):
    warehouse = make_small_warehouse(out / "warehouse", ages=[1, 1, 2])
    save_cube(warehouse, out, ["age", "sex"], 1, table="risks")
    save_cube(warehouse, out, ["age"], 2, top=1, table="risks")
    assert_rows_equal(
        out.read_table("risks"), [("1", 2, 2.0, 1.0), ("ALL", 3, 3.0, 1.0)]
    )
    assert collect_rows(
        out.spark.read.csv((out / "risks_top.csv").path, header=True)
    ) == [("1", "ALL", "3", "3.0", "1.0")]


def test_refresh_reapplies_min_support_and_is_idempotent(spark, out, monkeypatch):
    warehouse = make_small_warehouse(out / "warehouse", ages=[1, 1, 2])
    saved_cube = RefreshableCube(out / "cube")
    saved_cube.save(warehouse, ["age"], 2)
    assert_rows_equal(
        saved_cube.read(), [("1", 2, 2.0, 1.0, 2), ("ALL", 3, 3.0, 1.0, 3)]
    )

    upserts = [update(1, 0, 5, age=2, diabetes_binary=0), update(2, 9, 5, age=3)]
    first_batch_df = make_df(spark, TABLE_TYPES["survey_updates"], upserts)
    original_write_table = Folder.write_table

    def interrupt_cube_write(folder, name, df):
        if name == "cube":
            raise InterruptedError
        return original_write_table(folder, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_table", interrupt_cube_write)
        saved_cube.refresh(first_batch_df)
    merge_updates(first_batch_df, warehouse, out)
    for _ in range(2):
        saved_cube.refresh(first_batch_df)
        assert_rows_equal(
            saved_cube.read(), [("2", 2, 1.0, 0.5, 1), ("ALL", 4, 3.0, 0.75, 3)]
        )

    saved_cube.refresh(
        make_df(
            spark,
            TABLE_TYPES["survey_updates"],
            [update(3, 0, 4, age=7), update(4, 9, 6, age=1)],
        )
    )
    assert_rows_equal(
        saved_cube.read(),
        [("1", 2, 2.0, 1.0, 1), ("2", 2, 1.0, 0.5, 2), ("ALL", 4, 3.0, 0.75, 4)],
    )
