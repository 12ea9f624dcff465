"""Valid ranges, codebooks, derived features and rule-based explanations for the intake form.

The rules are simple heuristics that explain a score to the respondent. They are not clinically validated.
Unless noted otherwise, each function returns null when a required input is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskcube.functions.sql import quoted, text, text_array
from riskcube.presets import CATEGORICAL_FEATURES

# Labels for the categorical codes. All other codebooks are yes/no flags.
_CATEGORY_LABELS = {
    "sex": {0: "female", 1: "male"},
    "education": {
        1: "below primary",
        2: "primary",
        3: "lower secondary",
        4: "upper secondary",
        5: "some college",
        6: "college graduate",
    },
    "income": {
        1: "under 10k",
        2: "10k-15k",
        3: "15k-20k",
        4: "20k-25k",
        5: "25k-35k",
        6: "35k-50k",
        7: "50k-75k",
        8: "over 75k",
    },
    "genhlth": {1: "excellent", 2: "very good", 3: "good", 4: "fair", 5: "poor"},
}
CODE_BOOKS = {
    name: _CATEGORY_LABELS.get(name, {0: "no", 1: "yes"})
    for name in CATEGORICAL_FEATURES
    if name != "age"
}

# Inclusive (min, max) range for each form field.
VALID_RANGES = {
    "raw_age": (18, 120),
    "height_cm": (100, 250),
    "weight_kg": (30, 200),
    "physhlth": (0, 30),
    "menthlth": (0, 30),
    **{name: (min(codebook), max(codebook)) for name, codebook in CODE_BOOKS.items()},
}

# SQL for the score on each risk profile axis. Scores are clipped to [0, 10]; 5 or more triggers a warning.
AXIS_SCORE_EXPRS = {
    "body": "4 * int(bmi >= 25) + 3 * int(bmi >= 30) + int(raw_age >= 45) + 2 * int(raw_age >= 60)",
    "cardio": "4 * highbp + 4 * highchol + 2 * heartdiseaseorattack",
    "lifestyle": "5 + 4 * smoker + 3 * hvyalcoholconsump - 3 * physactivity - 2 * fruits - 2 * veggies",
}
MAX_SCORE = 10
WARNING_THRESHOLD = 5

# Findings and their SQL conditions, in priority order. The first match in each mapping is reported.
_CONDITION_COUNT_SQL = "(highbp + highchol + stroke + heartdiseaseorattack)"
_BAD_HABIT_COUNT_SQL = "(smoker + hvyalcoholconsump)"
_GOOD_HABIT_COUNT_SQL = "(physactivity + fruits + veggies)"
MEDICAL_FINDINGS = {
    "metabolic_syndrome": f"{_CONDITION_COUNT_SQL} >= 2 AND bmi >= 25",
    "circulatory_alert": f"{_CONDITION_COUNT_SQL} >= 2",
    "visceral_fat": "highbp + highchol > 0 AND bmi >= 30",
    "early_warning": "highbp + highchol > 0",
    "stable_baseline": "true",
}
LIFESTYLE_FINDINGS = {
    "lifestyle_red_alert": f"{_BAD_HABIT_COUNT_SQL} > 0 AND {_GOOD_HABIT_COUNT_SQL} = 0",
    "conflicting_habits": f"{_BAD_HABIT_COUNT_SQL} > 0 AND {_GOOD_HABIT_COUNT_SQL} >= 2",
    "excellent_habits": f"{_BAD_HABIT_COUNT_SQL} = 0 AND {_GOOD_HABIT_COUNT_SQL} = 3",
    "sedentary_loop": "physactivity = 0 AND bmi >= 25",
    "positive_habits": f"{_GOOD_HABIT_COUNT_SQL} >= 1",
}
PROTECTIVE_FINDINGS = ("stable_baseline", "excellent_habits", "positive_habits")
NO_RISK_FACTOR = "no_major_risk"
NO_PROTECTIVE_FACTOR = "rebuild_habits"


def _in_range_sql(name: str) -> str:
    low, high = VALID_RANGES[name]
    return f"{name} >= {low} AND {name} <= {high}"


def is_valid() -> Column:
    """Return whether every field is present and within its valid range; never null."""
    return F.expr(f"({' AND '.join(map(_in_range_sql, VALID_RANGES))}) IS TRUE")


def violations() -> Column:
    """Return the names of missing or out-of-range fields, in alphabetical order."""
    checks_sql = ", ".join(
        f"if({_in_range_sql(name)}, NULL, {text(name)})"
        for name in sorted(VALID_RANGES)
    )
    return F.expr(f"array_compact(array({checks_sql}))")


def age_band(age_col: str = "raw_age") -> Column:
    """Bucket age in years into the survey's bands: 1 for under 25, then five-year bands, and 13 for 80 and over."""
    age = quoted(age_col)
    return F.expr(
        f"CASE WHEN {age} < 25 THEN 1L WHEN {age} >= 80 THEN 13L ELSE floor(({age} - 15) / 5) END"
    )


def body_mass_index(
    weight_kg: str = "weight_kg", height_cm: str = "height_cm"
) -> Column:
    """Compute unrounded BMI in kg/m^2; null unless both inputs and the result are finite."""
    weight = quoted(weight_kg)
    height = quoted(height_cm)
    bmi = f"try_divide({weight}, ({height} / 100D) * ({height} / 100D))"
    return F.expr(
        f"if(abs({height}) < double('inf') AND abs({bmi}) < double('inf'), {bmi} + 0D, NULL)"
    )


def decode(name: str) -> Column:
    """Map a categorical code to its label; null for an unknown code."""
    entries = ", ".join(
        f"{code}L, {text(label)}" for code, label in CODE_BOOKS[name].items()
    )
    return F.expr(f"try_element_at(map({entries}), {name})")


def axis_score(axis: str) -> Column:
    """Compute the rule-based score for one risk profile axis, using age in years and unclipped BMI."""
    score_sql = AXIS_SCORE_EXPRS[axis]
    return F.expr(
        f"nvl2({score_sql}, bigint(least(greatest({score_sql}, 0), {MAX_SCORE})), NULL)"
    )


def _first_matching_finding(
    findings: Mapping[str, str], required_inputs: Sequence[str]
) -> Column:
    cases = " ".join(
        f"WHEN {condition} THEN {text(finding)}"
        for finding, condition in findings.items()
    )
    return F.expr(
        f"CASE WHEN {' + '.join(required_inputs)} IS NULL THEN NULL {cases} END"
    )


def medical_finding() -> Column:
    """Return the first matching medical finding. Stroke or heart disease alone still yields ``stable_baseline``."""
    return _first_matching_finding(MEDICAL_FINDINGS, [_CONDITION_COUNT_SQL, "bmi"])


def lifestyle_finding() -> Column:
    """Return the first matching lifestyle finding, or null if none matches."""
    return _first_matching_finding(
        LIFESTYLE_FINDINGS, [_BAD_HABIT_COUNT_SQL, _GOOD_HABIT_COUNT_SQL, "bmi"]
    )


def _collect_factors(
    finding_cols: Sequence[str], protective: bool, fallback: str
) -> Column:
    is_protective = f"array_contains({text_array(PROTECTIVE_FINDINGS)}, finding)"
    factors = f"filter(array({', '.join(map(quoted, finding_cols))}), finding -> {is_protective} = {protective})"
    return F.expr(f"if(size({factors}) > 0, {factors}, array({text(fallback)}))")


def risk_factors(*finding_cols: str) -> Column:
    """Collect the non-protective findings into an array, falling back to ``NO_RISK_FACTOR`` if there are none."""
    return _collect_factors(finding_cols, False, NO_RISK_FACTOR)


def protective_factors(*finding_cols: str) -> Column:
    """Collect the protective findings into an array, falling back to ``NO_PROTECTIVE_FACTOR`` if there are none."""
    return _collect_factors(finding_cols, True, NO_PROTECTIVE_FACTOR)
