import math
from collections import Counter
from statistics import mean

import pytest

from riskcube.llm.quality import (
    COUNT_COLUMNS,
    METRIC_COLUMNS,
    drop_low_quality,
    evaluate_quality,
)
from riskcube.llm.queries import document_quality
from riskcube.llm.vocabularies import piece_model, rank_encoding, read_vocabulary
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
    split_words,
)

ETHIOPIC_CHARS = list("ሀለሐመሠረሰሸቀበተቸኀነኘአከወዘየደገጠጸፈ")


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def fertility_by_hand(text):
    sentencepiece_model = piece_model(read_vocabulary("piece_bpe_32k.model"))
    tiktoken_encoding = rank_encoding(read_vocabulary("byte_bpe_multi_50k.tiktoken"))
    tokenizers = [
        (
            sentencepiece_model.encode,
            lambda token: sentencepiece_model.id_to_piece(token).startswith("<0x"),
        ),
        (
            lambda word: tiktoken_encoding.encode_ordinary(f" {word}"),
            lambda token: "\ufffd" in tiktoken_encoding.decode([token]),
        ),
    ]
    metrics = []
    for encode, is_byte in tokenizers:
        token_ids = [token for word in split_words(text) for token in encode(word)]
        windows = [
            token_ids[start : start + 256] for start in range(0, len(token_ids), 256)
        ]
        entropy_bits = sum(
            n * math.log2(len(window) / n)
            for window in windows
            for n in Counter(window).values()
        )
        max_entropy_bits = sum(
            len(window) * math.log2(len(window)) for window in windows
        )
        metrics.append(
            [
                len("".join(split_words(text))) / len(token_ids),
                mean(map(is_byte, token_ids)),
                entropy_bits / max_entropy_bits,
            ]
        )
    return [mean(map(float, values)) for values in zip(*metrics)]


def test_sample_counts_match_reference_and_filter_agrees_with_labels(
    spark, sample_data
):
    result_df = document_quality(spark, sample_data)
    expected = [
        (row["doc_id"], *reference_quality_counts(row["text"]))
        for row in read_parquet_rows(sample_data, "documents")
    ]
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert result_df.filter("base_failed AND kept").isEmpty()

    kept_by_doc_id = dict(
        collect_rows(result_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = [
        row
        for row in read_parquet_rows(sample_data, "labels")
        if row["doc_id"] in kept_by_doc_id
    ]
    assert (
        mean(kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 1)
        >= 0.99
    )
    assert (
        mean(kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 0)
        <= 0.2
    )


def test_handles_edge_case_duplicate_and_long_texts_with_conflicting_columns(spark):
    half_repeated = " ".join(
        [generate_text(1, 15), generate_text(2, 30), generate_text(1, 15)]
    )
    metric_texts = [
        generate_text(3, 60_000),
        generate_text(4, 70, ETHIOPIC_CHARS),
        "你好世界 😀 ok",
        half_repeated,
    ]
    texts = [*metric_texts, *EDGE_CASE_TEXTS, "a\n \n \na\na \nb\r\nb\r\n\n", "x x x x"]
    texts += [generate_text(5, 49), generate_text(5, 50), "w" * 200_000]
    rows = [
        *enumerate(texts),
        (None, half_repeated),
        (None, half_repeated),
        (None, "\u3000" * 1_500_000 + "!"),
    ]
    result_df = evaluate_quality(
        add_conflicting_columns(
            documents(spark, rows), *COUNT_COLUMNS, "kept", "script"
        )
    )

    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [(i, *reference_quality_counts(text)) for i, text in rows],
    )
    expected = zip(
        ["Latin", "Ethiopic", "Han", "Latin"],
        *zip(*map(fertility_by_hand, metric_texts)),
    )
    assert_rows_equal(
        result_df.filter("doc_id < 4").select("script", *METRIC_COLUMNS), expected
    )
    assert_rows_equal(
        result_df.filter("n_words = 0").select("kept", "script", *METRIC_COLUMNS),
        [(False, "None", 0.0, 0.0, 0.0)] * 3,
    )
    assert_conflicting_columns_preserved(result_df)


def test_thresholds_use_language_with_script_fallback_and_ignore_duplicates(
    spark, large_table_plans
):
    typical_rows = [(i, generate_text(i, 200), "aa") for i in range(20)] + [
        (i, generate_text(i, 200, ETHIOPIC_CHARS), "bb") for i in range(20, 40)
    ]
    script_fallback_rows = [
        (40, generate_text(40, 200, ETHIOPIC_CHARS), None),
        (41, generate_text(41, 200), "rare"),
    ]
    low_quality_rows = [(50, generate_text(50, 200, ETHIOPIC_CHARS), "aa")]
    low_quality_rows += [
        (i, generate_text(51, 200).replace(" ", " | "), "aa") for i in range(51, 151)
    ]
    docs_df = documents(
        spark, [*typical_rows, *script_fallback_rows, *low_quality_rows]
    ).select("doc_id", "text", "lang")
    assert_rows_equal(drop_low_quality(docs_df), [*typical_rows, *script_fallback_rows])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert_rows_equal(drop_low_quality(documents(spark, rows)), [])
