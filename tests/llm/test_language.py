import zlib
from statistics import mean

import numpy as np
import pytest

from riskcube.llm.language import LanguageModel, gram_counts
from riskcube.llm.queries import document_languages
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)

# Synthetic languages. The "hard" language uses both Latin and Cyrillic scripts.
SOFT_SYLLABLES = "la le li lo ma me mi na ne no".split()
HARD_SYLLABLES = "krz tsk pry grb szt drv zk".split()
HARD_CYRILLIC_SYLLABLES = "крз цк пры грб шт дрв зк".split()
UNSEEN = "θα ψυ φω ξε δη γο".split()


@pytest.fixture(scope="module")
def training(spark):
    language_variants = [
        (SOFT_SYLLABLES, "soft"),
        (HARD_SYLLABLES, "hard"),
        (HARD_CYRILLIC_SYLLABLES, "hard"),
    ]
    rows = [
        (i, generate_text(i, 80, syllables), lang)
        for i in range(40)
        for syllables, lang in language_variants
    ]
    invalid_rows = [
        (1, generate_text(1, 80, UNSEEN), None),
        (2, None, "none"),
        (3, "42", "none"),
    ]
    return documents(spark, [*rows, *rows[:1] * 70, *invalid_rows])


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(add_conflicting_columns(training), texts_per_language=30)


def test_predicts_language_of_held_out_sample_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(sample_data, "documents")
    }
    predictions = collect_rows(
        document_languages(spark, sample_data).select(
            "doc_id", "held_out", "lang_pred", "score"
        )
    )
    assert sorted(row[:2] for row in predictions) == [
        (i, zlib.crc32(str(i).encode()) % 4 == 2) for i in sorted(labels)
    ]
    assert (
        mean(lang == labels[i] for i, held_out, lang, _ in predictions if held_out)
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_fits_centroids_per_script_and_rejects_unseen_languages(model):
    assert set(model.languages) == {"soft", "hard"}
    for syllables, expected in [
        (SOFT_SYLLABLES, "soft"),
        (HARD_SYLLABLES, "hard"),
        (HARD_CYRILLIC_SYLLABLES, "hard"),
    ]:
        lang, score, rejected = model.classify(generate_text(99, 80, syllables))
        assert (lang, rejected) == (expected, False) and score > 0.85
    assert model.classify(generate_text(99, 80, UNSEEN))[2]


def test_fit_ignores_row_order_and_computes_idf_over_all_rows(
    model, training, large_table_plans
):
    refitted_model = LanguageModel.fit(training.repartition(5), texts_per_language=30)
    assert (
        np.array_equal(refitted_model.centroids, model.centroids)
        and refitted_model.radii == model.radii
    )
    texts = [row.text for row in training.filter("lang IN ('soft', 'hard')").collect()]
    doc_frequencies = np.bincount(
        np.concatenate([gram_counts(text)[0] for text in texts]),
        minlength=len(model.idf),
    )
    np.testing.assert_allclose(
        model.idf, 1 + np.log((1 + len(texts)) / (1 + doc_frequencies)), rtol=1e-6
    )


def test_handles_edge_case_duplicate_and_long_texts_with_conflicting_columns(
    spark, model
):
    text_with_hard_suffix = (
        f"{'1 ' * 200_000}la {generate_text(1, 20_000, HARD_SYLLABLES)}"
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15 😀 \u0301", "a"]),
        *[(None, text_with_hard_suffix, "soft")] * 2,
    ]
    result_df = model.predict(
        add_conflicting_columns(
            documents(spark, rows), "lang_pred", "score", "rejected"
        )
    )
    rows_without_letters = [
        (doc_id, 0.0, True) for doc_id in (0, 1, 2, len(EDGE_CASE_TEXTS))
    ]
    assert_rows_equal(
        result_df.filter("lang_pred = 'und'").select("doc_id", "score", "rejected"),
        rows_without_letters,
    )
    assert_rows_equal(
        result_df.filter("doc_id IS NULL").select("lang_pred"), [("hard",)] * 2
    )
    assert_conflicting_columns_preserved(result_df)


def test_fit_and_predict_handle_empty_input(spark, model):
    assert_rows_equal(model.predict(documents(spark, [])), [])
    assert LanguageModel.fit(documents(spark, [])).classify("any text") == (
        "und",
        0.0,
        True,
    )
