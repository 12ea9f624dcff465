"""Queries that build iceberg cubes and rank the highest-risk groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcube.operators.cube import (
    MinSupport,
    iceberg_cube,
    aggregate_iceberg_groups,
    label_cells,
    risk_sort_order,
)
from riskcube.operators.ordering import rank_rows, rank_top_n
from riskcube.operators.star import build_star_schema, flatten, stack
from riskcube.plans.cleaning import DEFAULT_CLEANING, RECORD_ID
from riskcube.plans.comparison import DEFAULT_GROUPS, GROUP_SUPPORT
from riskcube.plans.cubes import MIN_SUPPORT, TOP_COUNT, RefreshableCube, save_cube
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import (
    CATEGORICAL_FEATURES,
    COMPARISON_DIMENSIONS,
    CUBE_DIMENSIONS,
    HEALTH_STAR,
    LABEL,
)
from riskcube.queries.inputs import (
    ANSWER_COLUMNS_SQL,
    FLAT_WAREHOUSE_SQL,
    IS_COMPLETE_SQL,
    TYPED_SURVEY_SQL,
    NUM_UPDATE_BATCHES,
    expand_sql_template,
    read_flat_warehouse,
    read_typed_survey,
    read_update_batches,
    latest_updates_sql,
)
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.tables import read_input

DETAILED_DIMENSIONS = (
    "age",
    "income",
    "education",
    "genhlth",
    "sex",
    "smoker",
    "highbp",
    "highchol",
)
SITE_DIMENSIONS = ("site_id", "age", "income", "sex", "highbp")
BMI_DIMENSIONS = ("education", "income", "physactivity", "genhlth")
LINE_DIMENSIONS = ("l_linestatus", "l_linenumber", "ship_year")

_LABEL_TOTALS_SQL = """count(*) AS support, coalesce(sum(diabetes_binary), 0)::DOUBLE AS positive_count,
    sum(diabetes_binary)::DOUBLE / count(diabetes_binary) AS diabetes_rate"""


def cube_sql(
    source: str,
    dims: Sequence[str],
    min_rows: str = "1000",
    totals: str = _LABEL_TOTALS_SQL,
    group_by: str = "",
) -> str:
    """Build SQL for the cube cells with at least ``min_rows`` rows, labelling rolled-up dimensions ``ALL``."""
    label_exprs = expand_sql_template(
        "CASE WHEN grouping(source.#) = 1 THEN 'ALL' ELSE source.#::VARCHAR END AS #",
        dims,
    )
    group_prefix = f"{group_by}, " if group_by else ""
    return f"""SELECT {group_prefix}{label_exprs}, {totals} FROM {source} AS source
        GROUP BY {group_prefix}CUBE ({expand_sql_template("source.#", dims)}) HAVING count(*) >= greatest({min_rows}, 1)"""


def _rank_sql(dims: Sequence[str]) -> str:
    return f"row_number() OVER (ORDER BY diabetes_rate DESC NULLS LAST, support DESC, {expand_sql_template('# NULLS LAST', dims)})"


def _get_top_cells(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    return rank_top_n(
        label_cells(iceberg_cube(df, dims, LABEL, MIN_SUPPORT), dims),
        risk_sort_order(dims),
        TOP_COUNT,
    )


def survey_top_risk_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw survey, build the star schema, and return the ten cube cells with the highest diabetes rate."""
    cleaned_df = DEFAULT_CLEANING.clean(read_typed_survey(spark, data_dir))
    star_schema = build_star_schema(
        cleaned_df.withColumnRenamed(RECORD_ID, HEALTH_STAR.id_column), HEALTH_STAR
    )
    return _get_top_cells(flatten(star_schema), CUBE_DIMENSIONS)


COMPLETE_SURVEY_CUBE_SQL = cube_sql(
    f"(SELECT * FROM {TYPED_SURVEY_SQL} WHERE {IS_COMPLETE_SQL})", CUBE_DIMENSIONS
)
SURVEY_TOP_RISK_CELLS_SQL = f"""
    SELECT {_rank_sql(CUBE_DIMENSIONS)} AS rank_no, * FROM ({COMPLETE_SURVEY_CUBE_SQL}) QUALIFY rank_no <= 10"""


def saved_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cube of diabetes rates by age, sex, smoking and blood pressure, and read it back."""
    cube_df, _ = save_cube(Warehouse.at(spark, data_dir), create_scratch_folder(spark))
    return cube_df


SAVED_CUBE_SQL = cube_sql(FLAT_WAREHOUSE_SQL, CUBE_DIMENSIONS)


def detailed_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk cells of the eight-dimension warehouse cube."""
    return _get_top_cells(read_flat_warehouse(spark, data_dir), DETAILED_DIMENSIONS)


DETAILED_TOP_CELLS_SQL = f"""
    SELECT {_rank_sql(DETAILED_DIMENSIONS)} AS rank_no, *
    FROM ({cube_sql(FLAT_WAREHOUSE_SQL, DETAILED_DIMENSIONS)}) QUALIFY rank_no <= 10"""


def all_codes_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube all 18 categorical features at 10% minimum support, without computing all 262,144 grouping sets."""
    return label_cells(
        iceberg_cube(
            read_flat_warehouse(spark, data_dir),
            CATEGORICAL_FEATURES,
            LABEL,
            MinSupport(share=0.1),
        ),
        CATEGORICAL_FEATURES,
    )


_STEPWISE_ROLLUP_CTES = ", ".join(
    f"""cells_{i + 1} AS (
        SELECT {", ".join(CATEGORICAL_FEATURES)}, sum(n) AS n, sum(total) AS total, sum(labelled) AS labelled
        FROM (SELECT * REPLACE (unnest([{feature}, 'ALL']) AS {feature}) FROM cells_{i}) AS finer GROUP BY {", ".join(CATEGORICAL_FEATURES)}
        QUALIFY 10 * sum(sum(finer.n)) OVER (PARTITION BY {", ".join(CATEGORICAL_FEATURES[: i + 1])})
            >= (SELECT count(*) FROM flat))"""
    for i, feature in enumerate(CATEGORICAL_FEATURES)
)
ALL_CODES_CUBE_SQL = f"""
    WITH flat AS {FLAT_WAREHOUSE_SQL},
    cells_0 AS (
        SELECT {expand_sql_template("#::VARCHAR AS #", CATEGORICAL_FEATURES)},
            count(*) AS n, sum(diabetes_binary) AS total, count(diabetes_binary) AS labelled
        FROM flat GROUP BY ALL),
    {_STEPWISE_ROLLUP_CTES}
    SELECT {", ".join(CATEGORICAL_FEATURES)}, n::BIGINT AS support, coalesce(total, 0)::DOUBLE AS positive_count,
        total::DOUBLE / labelled AS diabetes_rate
    FROM cells_{len(CATEGORICAL_FEATURES)}"""


def site_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the uncleaned survey by site, age, income, sex and blood pressure, keeping nulls as their own groups."""
    survey_df = read_typed_survey(spark, data_dir, *SITE_DIMENSIONS, LABEL)
    return label_cells(
        iceberg_cube(
            survey_df, SITE_DIMENSIONS, LABEL, MinSupport(MIN_SUPPORT, share=0.001)
        ),
        SITE_DIMENSIONS,
    )


SITE_CUBE_SQL = cube_sql(
    TYPED_SURVEY_SQL,
    SITE_DIMENSIONS,
    "least(1000, (SELECT count(*) / 1000 FROM survey_raw))",
)


def bmi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean BMI by education, income, physical activity and general health at every roll-up level."""
    cube_df = iceberg_cube(
        read_flat_warehouse(spark, data_dir),
        BMI_DIMENSIONS,
        "bmi",
        MIN_SUPPORT,
        "bmi_sum",
        "bmi_mean",
    )
    return label_cells(cube_df, BMI_DIMENSIONS)


BMI_CUBE_SQL = cube_sql(
    FLAT_WAREHOUSE_SQL,
    BMI_DIMENSIONS,
    totals="count(*) AS support, coalesce(sum(bmi), 0) AS bmi_sum, avg(bmi) AS bmi_mean",
)


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total patient count and overall diabetes rate as a cube with no dimensions."""
    return label_cells(
        iceberg_cube(read_flat_warehouse(spark, data_dir), [], LABEL, MIN_SUPPORT), []
    )


GRAND_TOTAL_SQL = (
    f"SELECT {_LABEL_TOTALS_SQL} FROM {FLAT_WAREHOUSE_SQL} HAVING count(*) >= 1000"
)


def ranked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group by age, blood pressure, cholesterol and smoking; rank groups meeting minimum support by diabetes rate."""
    groups_df = aggregate_iceberg_groups(
        read_flat_warehouse(spark, data_dir),
        COMPARISON_DIMENSIONS,
        LABEL,
        GROUP_SUPPORT,
    )
    return rank_rows(groups_df, risk_sort_order(COMPARISON_DIMENSIONS))


RANKED_GROUPS_SQL = f"""
    WITH flat AS {FLAT_WAREHOUSE_SQL}
    SELECT * EXCLUDE (positive_count), {_rank_sql(COMPARISON_DIMENSIONS)} AS rank_no FROM (
        SELECT age, highbp, highchol, smoker, {_LABEL_TOTALS_SQL} FROM flat GROUP BY ALL
        HAVING count(*) >= least(2000, (SELECT count(*) / 100 FROM flat)))"""


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten groups by diabetes rate that meet minimum support, used to validate the models."""
    return DEFAULT_GROUPS.find(read_flat_warehouse(spark, data_dir))


TOP_GROUPS_SQL = f"SELECT rank_no, * EXCLUDE (rank_no) FROM ({RANKED_GROUPS_SQL}) WHERE rank_no <= 10"


def refreshed_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the warehouse cube, refresh it from patient updates, and return it with each cell's previous support."""
    cube = RefreshableCube(create_scratch_folder(spark))
    cube.save(Warehouse.at(spark, data_dir))
    cube.refresh(read_input(spark, data_dir, "survey_updates"))
    return cube.read()


def _refreshed_cube_sql(batches_before: int, batches_after: int) -> str:
    def upserted_sql(num_batches: int) -> str:
        updates_sql = f"(SELECT patient_id, {ANSWER_COLUMNS_SQL} FROM {latest_updates_sql(num_batches)})"
        return f"(WITH winners AS {updates_sql} FROM flat ANTI JOIN winners USING (patient_id) UNION ALL FROM winners)"

    return f"""
        WITH flat AS {FLAT_WAREHOUSE_SQL}
        SELECT later.*, coalesce(earlier.support, 0) AS previous_support
        FROM ({cube_sql(upserted_sql(batches_after), CUBE_DIMENSIONS)}) AS later
        LEFT JOIN ({cube_sql(upserted_sql(batches_before), CUBE_DIMENSIONS, "1")}) AS earlier
            ON {expand_sql_template("later.# IS NOT DISTINCT FROM earlier.#", CUBE_DIMENSIONS, " AND ")}"""


REFRESHED_CUBE_SQL = _refreshed_cube_sql(0, NUM_UPDATE_BATCHES)


def cube_after_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a saved cube from four out-of-order update batches, and return a snapshot after each batch."""
    cube = RefreshableCube(create_scratch_folder(spark))
    snapshots = []
    cube.save(Warehouse.at(spark, data_dir))
    for batch_no, batch_df in enumerate(read_update_batches(spark, data_dir)):
        snapshot_df = (
            cube.read()
            if cube.refresh(batch_df)
            else cube.read().withColumn("previous_support", F.col("support"))
        )
        snapshots.append(snapshot_df.selectExpr(f"{batch_no}L AS batch_no", "*"))
    return stack(snapshots)


CUBE_AFTER_EACH_BATCH_SQL = " UNION ALL ".join(
    f"SELECT {batch_no}::BIGINT AS batch_no, * FROM ({_refreshed_cube_sql(batch_no, batch_no + 1)})"
    for batch_no in range(NUM_UPDATE_BATCHES)
)


def return_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube line item return rates by status, line number and ship year, with typed dimensions and a roll-up bitmask."""
    lineitem_df = read_input(spark, data_dir, "lineitem").selectExpr(
        "*", "year(l_shipdate) AS ship_year", "int(l_returnflag = 'R') AS returned"
    )
    return iceberg_cube(
        lineitem_df, LINE_DIMENSIONS, "returned", MIN_SUPPORT, mean_name="return_rate"
    )


RETURN_RATE_CUBE_SQL = """
    SELECT l_linestatus, l_linenumber, ship_year, grouping(l_linestatus, l_linenumber, ship_year) AS rolled_up,
        count(*) AS support, coalesce(sum(returned), 0)::DOUBLE AS positive_count, avg(returned) AS return_rate
    FROM (SELECT *, year(l_shipdate)::INT AS ship_year, (l_returnflag = 'R')::INT AS returned FROM lineitem)
    GROUP BY CUBE (l_linestatus, l_linenumber, ship_year) HAVING count(*) >= 1000"""
