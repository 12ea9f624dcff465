from dataclasses import replace

import pytest

from riskcube.operators.star import audit, build_star_schema, flatten
from riskcube.operators.updates import find_free_key_ranges
from riskcube.plans.cleaning import NO_CLEANING, CleaningConfig
from riskcube.plans.cubes import RefreshableCube
from riskcube.plans.loading import load_survey
from riskcube.plans.merging import merge_updates
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import HEALTH_STAR
from riskcube.queries.inputs import (
    ANSWER_COLUMNS_SQL,
    FINITE_MEASURES_SQL,
    expand_sql_template,
    latest_updates_sql,
)
from riskcube.queries.warehouse import compacted_patients
from riskcube.schema import Dimension, StarSchemaSpec
from riskcube.sources import storage
from riskcube.sources.tables import TABLE_TYPES
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.made_up import (
    make_df,
    make_small_warehouse,
    make_raw_answers,
    update,
    write_table,
)


def collect_warehouse_tables(warehouse):
    return {
        name: sorted(collect_rows(table), key=repr)
        for name, table in warehouse.read().tables.items()
    }


def test_load_assigns_surrogate_keys_in_first_seen_order_and_preserves_id_gaps(
    spark, out
):
    rows = [
        {"record_id": 10 * i, **make_raw_answers(age=age)}
        for i, age in enumerate([7, 3, "7.0", "NA", 3])
    ]
    survey_df = make_df(spark, TABLE_TYPES["survey_raw"], reversed(rows))
    warehouse = Warehouse(out)

    load_survey(survey_df, warehouse, NO_CLEANING)
    assert_rows_equal(
        warehouse.read().fact.select("patient_id", "demographic_key"),
        enumerate([0, 1, 0, 2, 1]),
    )

    load_survey(survey_df, warehouse, CleaningConfig(clip=False))
    assert_rows_equal(
        warehouse.flat().select("patient_id", "age"), [(0, 7), (1, 3), (2, 7), (4, 3)]
    )
    for table_name, column_types in HEALTH_STAR.table_types.items():
        assert (out / "version-000002").read_table(table_name).dtypes == list(
            column_types.items()
        )


def test_build_star_schema_and_flatten_round_trip(spark, out, large_table_plans):
    column_types = {
        "id": "bigint",
        "home town": "string",
        "size": "double",
        "buyer": "bigint",
        "y": "int",
    }
    dimensions = Dimension("place", ("home town", "size")), Dimension(
        "buyer", ("buyer",)
    )
    spec = StarSchemaSpec("sales", "id", dimensions, (), "y", column_types)
    rows = [
        (
            i,
            [None, "", "a", "A"][i % 4],
            [None, 0.5, 1.0][i % 3],
            i if i % 2 else None,
            1,
        )
        for i in range(600)
    ]
    stored_star = Warehouse(out, spec).replace(
        build_star_schema(make_df(spark, column_types, rows).repartition(4), spec)
    )
    assert_rows_equal(flatten(stored_star), rows)
    stored_star.create_views()
    assert_rows_equal(
        spark.sql(
            "SELECT count(*) FROM sales JOIN dim_place USING (place_key) WHERE size = 1"
        ),
        [(200,)],
    )


def test_replace_with_invalid_keys_leaves_warehouse_unchanged(out):
    warehouse = make_small_warehouse(out, ages=[1, 2])
    star = warehouse.read()
    tables_before = collect_warehouse_tables(warehouse)
    invalid_star = replace(
        star, fact=star.fact.union(star.fact.replace(0, 9, "lifestyle_key"))
    )

    with pytest.raises(
        ValueError, match="1 for dim_lifestyle, 2 for fact_patient_health"
    ):
        warehouse.replace(invalid_star)
    assert collect_warehouse_tables(warehouse) == tables_before
    failed_checks_df = (
        audit(invalid_star)
        .filter("NOT passed")
        .select("table_name", "duplicate_keys", "orphan_facts")
    )
    assert_rows_equal(
        failed_checks_df, [("dim_lifestyle", 0, 2), ("fact_patient_health", 2, 2)]
    )

    warehouse.replace(star)
    assert (
        warehouse.version() == 2
        and collect_warehouse_tables(warehouse) == tables_before
    )


def test_reading_missing_empty_or_incomplete_warehouse_raises(out):
    with pytest.raises(FileNotFoundError, match="absent or unfinished"):
        Warehouse(out / "nowhere").read()
    with pytest.raises(ValueError, match="empty"):
        make_small_warehouse(out / "empty", ages=[]).flat(allow_empty=False)

    tables = make_small_warehouse(out / "whole", ages=[1]).read().tables
    (out / "partial").write_tables(
        {name: table.drop("sex", "bmi") for name, table in tables.items()}
    )
    with pytest.raises(
        ValueError, match="dim_demographic.sex, fact_patient_health.bmi"
    ):
        Warehouse(out / "partial").read()


def test_merge_preserves_keys_ignores_stale_updates_and_is_idempotent(spark, out):
    source = make_small_warehouse(out / "source", ages=[1, 2, 2])
    fact_rows = [row.asDict() for row in source.read().fact.collect()]
    orphan_row = {**fact_rows[0], "patient_id": 3, "demographic_key": 3}
    write_table(source.folder.path, "fact_patient_health", [*fact_rows, orphan_row])
    source_tables_before = collect_warehouse_tables(source)

    def merge(*updates):
        merge_updates(
            make_df(spark, TABLE_TYPES["survey_updates"], updates),
            source.working_copy(out / "copy"),
            out,
        )
        return Warehouse(out / "copy")

    updates = [
        update(1, 0, 5, age=2),
        update(2, 0, None, age=8),
        update(3, 7, 1, age=4),
        update(4, 7, 1, age=5),
    ]
    merged = merge(*updates, update(5, None, 9), update(6, 1, 9, age="?", bmi=""))
    assert_rows_equal(
        merged.flat().select("patient_id", "age"), [(0, 2), (1, 2), (2, 2), (7, 5)]
    )
    assert_rows_equal(
        merged.read().fact.select("patient_id", "demographic_key"),
        [(0, 1), (1, 1), (2, 2), (3, 3), (7, 4)],
    )
    rejected_df = out.read_table("rejected_updates").select("update_id", "reason")
    assert_rows_equal(rejected_df, [(5, "missing patient_id"), (6, "missing age, bmi")])

    tables_after_first_merge = collect_warehouse_tables(merged)
    assert (
        collect_warehouse_tables(merge(*updates, update(9, 0, 4, age=9)))
        == tables_after_first_merge
    )
    merged.compact()
    assert (
        collect_warehouse_tables(merge(update(10, 0, 4, age=9)))
        == tables_after_first_merge
    )
    assert collect_warehouse_tables(source) == source_tables_before


@pytest.mark.parametrize(
    "stored_keys", [(9 * 10**18 - 1, 9 * 10**18), (-1, 2**63 - 1), (0, 2**63 - 2)]
)
def test_new_surrogate_keys_do_not_collide_with_large_stored_keys(
    spark, out, stored_keys
):
    warehouse = make_small_warehouse(out, ages=[1, 2])
    for table_name in ("dim_demographic", "fact_patient_health"):
        rows = [row.asDict() for row in warehouse.read().tables[table_name].collect()]
        write_table(
            out.path,
            table_name,
            [
                row | {"demographic_key": stored_keys[row["demographic_key"]]}
                for row in rows
            ],
        )
    updates_df = make_df(
        spark,
        TABLE_TYPES["survey_updates"],
        [update(i, i, 1, age=i + 1) for i in (2, 3, 4)],
    )
    merge_updates(updates_df, warehouse, out, find_free_key_ranges(warehouse.read()))
    assert_rows_equal(
        warehouse.flat().select("patient_id", "age"), enumerate([1, 2, 3, 4, 5])
    )


def test_amend_with_key_collision_leaves_warehouse_unchanged(spark, out):
    warehouse = make_small_warehouse(out, ages=[1, 2])
    with pytest.raises(ValueError, match="already in use"):
        warehouse.amend(warehouse.read())
    assert warehouse.version() == 0


def test_versions_expire_unless_recent_referenced_by_cube_or_written_by_another_run(
    spark, out, monkeypatch
):
    warehouse = make_small_warehouse(out / "source", ages=[1, 2]).working_copy(
        out / "copy"
    )
    monkeypatch.setattr(storage, "_OWN_VERSIONS", set())
    warehouse.replace(warehouse.read(), check=False)
    cube = RefreshableCube(out / "cube")
    cube.save(warehouse, ["age"], 2)
    for _ in range(2):
        warehouse.replace(warehouse.read(), check=False)

    assert warehouse.superseded() == []
    assert warehouse.expire(retention_seconds=0) == [out / "copy" / "version-000001"]
    assert [version.number for version in warehouse.folder.finished_versions()] == [
        4,
        2,
        1,
    ]
    cube.refresh(
        make_df(spark, TABLE_TYPES["survey_updates"], [update(1, 0, 1, age=2)])
    )
    assert_rows_equal(cube.read().select("age", "support"), [("2", 2), ("ALL", 2)])


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_compaction_between_merges_preserves_latest_updates_orphan_facts_and_keys(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual_df = compacted_patients(spark, data_dir)
    joins_sql = expand_sql_template(
        "LEFT JOIN dim_# USING (#_key)",
        [dimension.name for dimension in HEALTH_STAR.dimensions],
        " ",
    )
    expected_sql = f"""
        WITH winners AS {latest_updates_sql()},
        early AS (SELECT patient_id, update_id AS compacted_update_id FROM {latest_updates_sql(3)}),
        stored AS (SELECT * REPLACE ({FINITE_MEASURES_SQL}) FROM (FROM fact_patient_health {joins_sql}))
        SELECT patient_id, compacted_update_id, update_id, {ANSWER_COLUMNS_SQL} FROM winners LEFT JOIN early USING (patient_id)
        UNION ALL SELECT patient_id, NULL, NULL, {ANSWER_COLUMNS_SQL} FROM stored ANTI JOIN winners USING (patient_id)"""
    assert_matches_sql(actual_df.drop(*HEALTH_STAR.keys), expected_sql, data_dir)

    star = Warehouse.at(spark, data_dir).read()
    unchanged_df = actual_df.filter("update_id IS NULL")
    key_columns = ["patient_id", *HEALTH_STAR.keys]
    assert set(collect_rows(unchanged_df.select(key_columns))) <= set(
        collect_rows(star.fact.select(key_columns))
    )
    for dimension, dimension_df in star.dimensions.items():
        dimension_rows = set(
            collect_rows(
                actual_df.filter("update_id IS NOT NULL").select(dimension_df.columns)
            )
        ) | set(collect_rows(dimension_df))
        assert len(dimension_rows) == len(
            {key for key, *_ in dimension_rows}
        ), dimension.name
