"""Summary statistics, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskcube.functions.metrics import is_binary
from riskcube.operators.classes import class_balance
from riskcube.operators.cleaning import HIGH_QUANTILE, LOW_QUANTILE
from riskcube.operators.correlation import (
    correlation_matrix,
    label_correlations,
    top_correlated_features,
)
from riskcube.operators.distribution import (
    QUARTILES,
    SUMMARY_COLUMNS,
    compute_code_percentages,
    describe,
    histogram,
    label_crosstab,
    value_counts,
)
from riskcube.plans.exploration import (
    CROSSTAB_COLUMNS,
    DISTRIBUTION_COLUMNS,
    compute_class_densities,
    explore_survey,
)
from riskcube.presets import ANSWER_COLUMNS, FEATURES, LABEL, MEASURES
from riskcube.queries.inputs import (
    FLAT_WAREHOUSE_SQL,
    TYPED_SURVEY_SQL,
    unpivot_sql,
    expand_sql_template,
    read_flat_warehouse,
    study,
    read_typed_survey,
)
from riskcube.sources.scratch import checkpoint, create_scratch_folder
from riskcube.sources.tables import read_input

LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount")

_COUNTS_SQL = "count(value) AS non_missing, count(*) - count(value) AS missing, count(DISTINCT value) AS distinct_values"
_STATISTICS_SQL = """avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value"""
_LABEL_CORRELATION_SQL = "nullif(corr(value, diabetes_binary), 'nan')"


def survey_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploration report for the raw survey and return its per-column summary."""
    return explore_survey(
        read_input(spark, data_dir, "survey_raw"), create_scratch_folder(spark)
    )["column_summary"]


SURVEY_PROFILE_SQL = f"""
    WITH typed AS {TYPED_SURVEY_SQL}
    SELECT column_name, CASE WHEN column_name IN ({expand_sql_template("'#'", MEASURES)}) THEN 'double' ELSE 'bigint' END AS data_type,
        {_COUNTS_SQL}, {_STATISTICS_SQL}, {_LABEL_CORRELATION_SQL} AS label_r
    FROM {unpivot_sql("typed", ANSWER_COLUMNS, LABEL)} GROUP BY column_name"""


def code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each general health, education and income code."""
    survey_df = read_typed_survey(spark, data_dir, *DISTRIBUTION_COLUMNS)
    return compute_code_percentages(
        checkpoint(value_counts(survey_df, DISTRIBUTION_COLUMNS))
    )


CODE_DISTRIBUTION_SQL = f"""
    WITH typed AS {TYPED_SURVEY_SQL}
    SELECT column_name, value::BIGINT AS code, count(*) AS row_count,
        round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY column_name), 0) / 100 AS percentage
    FROM {unpivot_sql("typed", DISTRIBUTION_COLUMNS)} WHERE value IS NOT NULL GROUP BY column_name, value"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of the survey and of the study's train and test splits."""
    survey_df = read_typed_survey(spark, data_dir, LABEL).selectExpr(
        "'survey' AS population", LABEL
    )
    study_df = study(spark, data_dir).selectExpr("split AS population", LABEL)
    return class_balance(survey_df.unionByName(study_df), LABEL, ["population"])


LABEL_BALANCE_SQL = f"""
    SELECT population, diabetes_binary, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY population) AS ratio
    FROM (SELECT 'survey' AS population, diabetes_binary FROM {TYPED_SURVEY_SQL}
        UNION ALL SELECT CASE WHEN holdout THEN 'test' ELSE 'train' END, diabetes_binary FROM study_rows)
    GROUP BY population, diabetes_binary"""


def codes_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the age, income and general health codes against the label."""
    survey_df = read_typed_survey(spark, data_dir, *CROSSTAB_COLUMNS, LABEL)
    return label_crosstab(value_counts(survey_df, CROSSTAB_COLUMNS, [LABEL]), LABEL)


CODES_BY_LABEL_SQL = f"""
    WITH typed AS {TYPED_SURVEY_SQL}
    SELECT column_name, value::BIGINT AS code, diabetes_binary, count(*) AS row_count
    FROM {unpivot_sql("typed", CROSSTAB_COLUMNS, LABEL)}
    WHERE value IS NOT NULL AND diabetes_binary IS NOT NULL GROUP BY ALL"""


def answer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each pair of answer columns, using pairwise-complete rows."""
    return correlation_matrix(read_typed_survey(spark, data_dir), ANSWER_COLUMNS)


ANSWER_CORRELATIONS_SQL = f"""
    WITH cells AS (
        SELECT record_id, unnest([{expand_sql_template("'#'", ANSWER_COLUMNS)}]) AS name, unnest(range({len(ANSWER_COLUMNS)})) AS place,
            unnest([{expand_sql_template("#::DOUBLE", ANSWER_COLUMNS)}]) AS value
        FROM {TYPED_SURVEY_SQL})
    SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_rows,
        nullif(corr(a.value, b.value), 'nan') AS r, a.place > b.place AS lower_triangle
    FROM cells AS a JOIN cells AS b USING (record_id) GROUP BY ALL"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's correlation with the label, including negative correlations."""
    return label_correlations(read_typed_survey(spark, data_dir), FEATURES, LABEL)


FEATURE_CORRELATIONS_SQL = f"""
    WITH typed AS {TYPED_SURVEY_SQL}
    SELECT column_name AS feature, count(value + diabetes_binary) AS pair_rows, {_LABEL_CORRELATION_SQL} AS r
    FROM {unpivot_sql("typed", FEATURES, LABEL)} GROUP BY column_name"""


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 features most positively correlated with the label."""
    return top_correlated_features(feature_correlations(spark, data_dir))


TOP_CORRELATIONS_SQL = f"""
    SELECT row_number() OVER (ORDER BY r DESC, feature) AS rank_no, feature, r
    FROM ({FEATURE_CORRELATIONS_SQL}) WHERE r IS NOT NULL QUALIFY rank_no <= 10"""


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram with 30 equal-width bins for each measure."""
    counts_df = checkpoint(
        value_counts(read_typed_survey(spark, data_dir, *MEASURES), MEASURES)
    )
    return histogram(counts_df).withColumnRenamed("column_name", "measure")


MEASURE_HISTOGRAMS_SQL = f"""
    WITH typed AS {TYPED_SURVEY_SQL},
    cells AS (SELECT * FROM {unpivot_sql("typed", MEASURES)} WHERE value IS NOT NULL),
    ranges AS (
        SELECT column_name AS measure, (min(value) = max(value))::INT / 2 AS margin,
            min(value) - margin AS low, max(value) + margin AS high
        FROM cells GROUP BY column_name),
    bins AS (
        SELECT measure, bin_no, low + bin_no * ((high - low) / 30) AS bin_low,
            CASE WHEN bin_no = 29 THEN high ELSE low + (bin_no + 1) * ((high - low) / 30) END AS bin_high
        FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges))
    SELECT bins.*, count(value) AS row_count
    FROM bins LEFT JOIN cells ON column_name = measure AND value >= bin_low AND (value < bin_high OR bin_no = 29)
    GROUP BY ALL"""


def bmi_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of BMI for each label class and for all respondents."""
    return compute_class_densities(
        value_counts(read_typed_survey(spark, data_dir, "bmi", LABEL), ["bmi"], [LABEL])
    )


BMI_DENSITY_SQL = f"""
    WITH typed AS (SELECT bmi, diabetes_binary FROM {TYPED_SURVEY_SQL} WHERE bmi IS NOT NULL),
    members AS (
        SELECT 'all' AS cohort, 0 AS overhang, bmi FROM typed
        UNION ALL SELECT diabetes_binary::VARCHAR, 3, bmi FROM typed WHERE diabetes_binary IN (0, 1)),
    curves AS (
        SELECT cohort, stddev_samp(bmi) * pow(count(*), -0.2) AS bandwidth,
            min(bmi) - overhang * bandwidth AS low, max(bmi) + overhang * bandwidth AS high
        FROM members GROUP BY cohort, overhang HAVING min(bmi) < max(bmi)),
    points AS (
        SELECT cohort, point_no, low + point_no * ((high - low) / 199) AS x, bandwidth
        FROM (SELECT *, unnest(range(200)) AS point_no FROM curves))
    SELECT cohort, point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density, bandwidth FROM (
        SELECT points.*, avg(exp(-0.5 * pow((x - bmi) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS height
        FROM points JOIN members USING (cohort) GROUP BY ALL)"""


def diabetes_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse patients with diabetes, including all answer columns."""
    return read_flat_warehouse(spark, data_dir).filter(f"{LABEL} = 1")


DIABETES_COHORT_SQL = f"SELECT * FROM {FLAT_WAREHOUSE_SQL} WHERE diabetes_binary = 1"


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature summary statistics for warehouse patients with and without diabetes."""
    summary_df = describe(
        read_flat_warehouse(spark, data_dir).filter(is_binary(LABEL)),
        FEATURES,
        by=[LABEL],
    )
    return summary_df.selectExpr(
        LABEL, "column_name AS feature", "non_missing AS value_count", *SUMMARY_COLUMNS
    )


COHORT_PROFILE_SQL = f"""
    WITH flat AS (SELECT * FROM {FLAT_WAREHOUSE_SQL} WHERE diabetes_binary IN (0, 1))
    SELECT diabetes_binary, column_name AS feature, count(value) AS value_count, {_STATISTICS_SQL}
    FROM {unpivot_sql("flat", FEATURES, LABEL)} GROUP BY ALL"""


def order_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact statistics and clipping bounds for order lines, whose prices have high cardinality."""
    quantiles = {**QUARTILES, "low": LOW_QUANTILE, "high": HIGH_QUANTILE}
    summary_df = describe(
        read_input(spark, data_dir, "lineitem"), LINE_MEASURES, quantiles
    )
    return summary_df.select(
        "column_name",
        "non_missing",
        "missing",
        "distinct_values",
        *SUMMARY_COLUMNS,
        "low",
        "high",
    )


ORDER_LINE_PROFILE_SQL = f"""
    WITH lines AS (SELECT {expand_sql_template("CASE WHEN isfinite(#) THEN # + 0.0 END AS #", LINE_MEASURES)} FROM lineitem)
    SELECT column_name, {_COUNTS_SQL}, {_STATISTICS_SQL},
        quantile_cont(value, 0.01::DOUBLE) AS low, quantile_cont(value, 0.99::DOUBLE) AS high
    FROM {unpivot_sql("lines", LINE_MEASURES)} GROUP BY column_name"""
