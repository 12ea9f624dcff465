"""Streaming risk assessment of intake forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskcube.operators.intake import rejected_forms
from riskcube.plans.intake import ASSESSMENTS, REJECTED_FORMS, RiskAssessor
from riskcube.sources.storage import Folder
from riskcube.streaming.runner import build_append_writer, start


def start_assessment_stream(
    forms: DataFrame, model_dir: Folder, out: Folder, interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate forms, appending valid ones to ``assessments`` and invalid ones to ``rejected_forms``.

    The random forest and its threshold are loaded before the stream starts. Duplicates can arrive
    arbitrarily late, so the deduplication state never expires.
    """
    tables = {
        ASSESSMENTS: RiskAssessor.load(model_dir).assess(forms),
        REJECTED_FORMS: rejected_forms(forms),
    }
    return [
        start(build_append_writer(df, out, name), out, name, interval, large_state=True)
        for name, df in tables.items()
    ]
