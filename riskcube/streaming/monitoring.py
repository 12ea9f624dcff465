"""Streaming daily reports on intake forms and logged model scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskcube.functions.intake import body_mass_index, is_valid
from riskcube.functions.metrics import confusion_metrics
from riskcube.functions.sql import quoted
from riskcube.operators.evaluation import confusion_counts
from riskcube.operators.intake import FORM_ID, deduplicate_forms
from riskcube.presets import LABEL
from riskcube.sources.storage import Folder
from riskcube.streaming.runner import build_report_writer, start

INTAKE_REPORT = "intake_daily"
SCORE_REPORT = "score_metrics_daily"


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({quoted(timestamp_col)}) / 86400)))"
    )


def start_intake_report_stream(
    forms: DataFrame, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``intake_daily``: distinct form count, valid form count and mean valid BMI per day and site."""
    valid_bmi = F.when(is_valid(), body_mass_index()).alias("valid_bmi")
    daily_stats = (
        deduplicate_forms(
            forms.select(
                FORM_ID, utc_day("submitted_at").alias("utc_day"), "site_id", valid_bmi
            )
        )
        .groupBy("utc_day", "site_id")
        .agg(
            F.count("*").alias("forms"),
            F.count("valid_bmi").alias("valid_forms"),
            F.avg("valid_bmi").alias("mean_bmi"),
        )
    )
    return start(
        build_report_writer(daily_stats, out, INTAKE_REPORT),
        out,
        INTAKE_REPORT,
        interval,
        large_state=True,
    )


def start_score_report_stream(
    scores: DataFrame, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``score_metrics_daily``: confusion counts, precision, recall and F1 per model and day."""
    scores_with_day = scores.withColumn("utc_day", utc_day("scored_at"))
    counts = confusion_counts(
        scores_with_day, "score", LABEL, ["model_name", "utc_day"]
    )
    daily_metrics = counts.select("*", *confusion_metrics("precision", "recall", "f1"))
    return start(
        build_report_writer(daily_metrics, out, SCORE_REPORT),
        out,
        SCORE_REPORT,
        interval,
    )
