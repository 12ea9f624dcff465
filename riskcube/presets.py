"""Definitions for the diabetes health survey: its 22 answer columns, their roles and its star schema."""

from riskcube.schema import Dimension, StarSchemaSpec

DIMENSIONS = (
    Dimension("demographic", ("age", "sex", "education", "income")),
    Dimension(
        "lifestyle",
        ("smoker", "physactivity", "fruits", "veggies", "hvyalcoholconsump"),
    ),
    Dimension("health_status", ("genhlth", "menthlth", "physhlth", "diffwalk")),
    Dimension(
        "medical_history",
        ("highbp", "highchol", "cholcheck", "stroke", "heartdiseaseorattack"),
    ),
    Dimension("healthcare_access", ("anyhealthcare", "nodocbccost")),
)

LABEL = "diabetes_binary"
MEASURES = ("bmi", "physhlth", "menthlth")
FEATURES = (*(name for dimension in DIMENSIONS for name in dimension.attributes), "bmi")
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in MEASURES)
ANSWER_COLUMNS = (*FEATURES, LABEL)
ANSWER_TYPES = {
    name: "double" if name in MEASURES else "bigint" for name in ANSWER_COLUMNS
}

# The twelve logistic regression features, in CSV export order and in feature vector order, respectively.
CORE_FEATURES = (
    "age",
    "sex",
    "education",
    "income",
    "genhlth",
    "highbp",
    "highchol",
    "smoker",
    "physactivity",
    *MEASURES,
)
VECTOR_FEATURES = (
    *MEASURES,
    "age",
    "sex",
    "income",
    "education",
    "genhlth",
    "highbp",
    "highchol",
    "smoker",
    "physactivity",
)

# Grouping columns for the risk cube, and for comparing model predictions with observed rates.
CUBE_DIMENSIONS = ("age", "sex", "smoker", "highbp")
COMPARISON_DIMENSIONS = ("age", "highbp", "highchol", "smoker")

HEALTH_STAR = StarSchemaSpec(
    fact_table="fact_patient_health",
    id_column="patient_id",
    dimensions=DIMENSIONS,
    measures=("bmi",),
    label=LABEL,
    types={"patient_id": "bigint", **ANSWER_TYPES},
)
