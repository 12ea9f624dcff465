import hashlib
import random
import re
from collections import Counter

import pytest

from riskcube.llm import repeats
from riskcube.llm.queries import repeated_passages
from riskcube.llm.repeats import remove_repeats
from riskcube.llm.suffix_ranks import SuffixSampler, rerank
from riskcube.runtime import session_settings
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    read_parquet_rows,
    table,
    add_conflicting_columns,
    split_words,
)

SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def reference_remove_repeats(texts, length):
    """Yield the size in bytes, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in encoded
        for start in range(len(text) - length + 1)
    )
    for text in encoded:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = b"x" * length
        spans = [list(match.span()) for match in re.finditer(b"x+", mask)]
        yield len(text), spans, bytes(
            byte for byte, is_masked in zip(text, mask) if not is_masked
        )


def reference_repeated_word_spans(texts, length):
    """Yield, for each text, the word spans covered by n-grams of `length` words that occur more than once."""
    tokenized = [tuple(split_words(text)) for text in texts]
    ngram_counts = Counter(
        hash(words[start : start + length])
        for words in tokenized
        for start in range(len(words) - length + 1)
    )
    for words in tokenized:
        mask = bytearray(len(words))
        for start in range(len(words) - length + 1):
            if ngram_counts[hash(words[start : start + length])] > 1:
                mask[start : start + length] = b"x" * length
        yield [list(match.span()) for match in re.finditer(b"x+", mask)]


def hash_and_decode(remaining):
    return hashlib.sha256(remaining).hexdigest(), remaining.decode(errors="replace")


def assert_removal_matches_reference(result_df, texts, length):
    spans_df = result_df.selectExpr(
        "doc_id",
        "n_bytes",
        "transform(removed, run -> array(run.start, run.end))",
        "remaining",
    )
    assert_rows_equal(
        spans_df,
        [
            (doc_id, *expected)
            for doc_id, expected in enumerate(reference_remove_repeats(texts, length))
        ],
    )


def assert_word_spans_match_reference(result_df, texts, length):
    spans_df = result_df.selectExpr(
        "doc_id", "transform(repeated_words, run -> array(run.start, run.end))"
    )
    assert_rows_equal(
        spans_df, list(enumerate(reference_repeated_word_spans(texts, length)))
    )


def test_sample_removal_matches_sliding_window_reference(spark, sample_data):
    rows = read_parquet_rows(sample_data, "documents")
    texts = [row["text"] for row in rows]
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for spans in reference_repeated_word_spans(texts, 51)
    ]
    expected = [
        (
            row["doc_id"],
            size,
            size - len(remaining),
            len(spans),
            *hash_and_decode(remaining),
            n_repeated_words,
        )
        for row, (size, spans, remaining), n_repeated_words in zip(
            rows, reference_remove_repeats(texts, 400), repeated_word_counts
        )
    ]
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    assert_rows_equal(repeated_passages(spark, sample_data), expected)


def test_returns_remaining_text_for_each_document(spark, out):
    # Synthetic texts. The match for the second passage includes the last byte of é and ĩ.
    passage = generate_text(1, 120)[:398]
    second_passage = generate_text(2, 120)
    short_text = generate_text(3, 120)[:399]
    texts = [
        f"one<{passage}>two",
        f"six<{passage}>four",
        f"aé{second_passage}b",
        f"cĩ{second_passage}d",
        short_text,
        short_text,
        None,
    ]
    out.write_table("documents", documents(spark, enumerate(texts)))
    remaining = [
        "onetwo",
        "sixfour",
        "a\ufffdb",
        "c\ufffdd",
        short_text,
        short_text,
        "",
    ]
    assert_rows_equal(
        repeated_passages(spark, out.path).select("doc_id", "text"),
        list(enumerate(remaining)),
    )


def test_reports_passages_over_fifty_words_even_below_removal_threshold(spark, out):
    # Synthetic texts with words short enough that 51 of them total well under 400 bytes.
    passage = generate_text(1, 51, "abcdefgh")
    fifty_words = generate_text(2, 50, "abcdefgh")
    texts = [
        f"one {passage} two",
        f"six {passage}",
        passage.replace(" ", "\r\n"),
        f"a {fifty_words}",
        f"b {fifty_words}",
        None,
    ]
    out.write_table("documents", documents(spark, enumerate(texts)))
    result_df = repeated_passages(spark, out.path).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    assert_rows_equal(
        result_df, [(0, 0, 51), (1, 0, 51), (2, 0, 51), (3, 0, 0), (4, 0, 0), (5, 0, 0)]
    )


def test_word_spans_match_reference_on_borderline_periodic_skewed_and_long_texts(
    spark, monkeypatch, large_table_plans
):
    monkeypatch.setattr(repeats, "STRETCHES_PER_TASK", 5)
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 500,
        "z " * 51,
        "y " * 52,
        "a ü " * 900,
        "x\u00a0" * 300,
        generate_text(1, 30) * 9,
    ]
    for length in [*range(47, 56), *range(60, 130, 13)]:
        passage = generate_text(length, length)
        texts += [
            f"{generate_text(length + 1000, length % 50)} < {passage}",
            f"{passage}\t]\x0b{generate_text(length + 2000, 70)}",
        ]
    texts += [
        f"{generate_text(seed, seed % 30)} {generate_text(2, 45 + seed % 9)} {generate_text(seed + 99, 9)}"
        for seed in range(3000, 3060)
    ]
    long_text = generate_text(3, 40_000)
    texts += [
        long_text,
        " ".join(split_words(long_text)[32_740:32_800]),
        *[replace_random_words(generate_text(4, 400), seed, 5) for seed in range(4)],
    ]
    with session_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        result_df = remove_repeats(
            add_conflicting_columns(
                documents(spark, enumerate(texts)), "repeated_words"
            ),
            report_words=51,
        )
    assert_word_spans_match_reference(result_df, texts, 51)
    assert_removal_matches_reference(result_df, texts, 400)
    assert_conflicting_columns_preserved(result_df)


def test_word_spans_match_reference_on_two_word_vocabulary(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "bc"], [3, 1], k=rng.randrange(150)))
        for _ in range(60)
    ]
    assert_word_spans_match_reference(
        remove_repeats(documents(spark, enumerate(texts)), report_words=24), texts, 24
    )


def test_reports_no_word_spans_when_all_texts_are_below_threshold(spark):
    texts = [generate_text(1, 50), generate_text(1, 50), None]
    assert_word_spans_match_reference(
        remove_repeats(documents(spark, enumerate(texts)), report_words=51), texts, 51
    )


def test_removal_matches_reference_on_borderline_periodic_skewed_and_long_texts(
    spark, monkeypatch, large_table_plans
):
    monkeypatch.setattr(repeats, "STRETCHES_PER_TASK", 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 400,
        "y" * 401,
        "ab" * 5000,
        "ü" * 300 + "é",
        generate_text(1, 30) * 9,
    ]
    for length in [*range(395, 406), *range(420, 560, 13)]:
        passage = generate_text(length, 200)[:length]
        texts += [
            f"{generate_text(length + 1000, length % 50)}<{passage}>",
            f"[{passage}]{generate_text(length + 2000, 70)}",
        ]
    texts += [
        f"{generate_text(seed, seed % 30)} {generate_text(2, 80)} {generate_text(-seed - 5000, seed % 20)}"
        for seed in range(3000, 3060)
    ]
    long_text = generate_text(3, 60_000)
    split_text = generate_text(4, 100)
    texts += [
        long_text + long_text[32_500:33_000],
        long_text[200_000:200_400],
        split_text,
        split_text[:300],
        split_text[300:],
    ]
    with session_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        result_df = remove_repeats(
            add_conflicting_columns(
                documents(spark, enumerate(texts)), "n_bytes", "removed", "remaining"
            )
        )
    assert_removal_matches_reference(result_df, texts, 400)
    assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize("length, spacing, doublings", [(14, 1, 3), (23, 4, 2)])
def test_removal_matches_reference_for_any_spacing_on_binary_alphabet(
    spark, length, spacing, doublings
):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    assert SuffixSampler(length, spacing).doublings == doublings
    assert_removal_matches_reference(
        remove_repeats(documents(spark, enumerate(texts)), length, spacing),
        texts,
        length,
    )


def test_duplicate_rows_count_as_repeats_and_text_output_drops_partial_characters(
    spark,
):
    passage = generate_text(1, 90)
    duplicate_text = generate_text(2, 90)
    # The match includes the last byte of é and ĩ, and the first byte of ö and ü.
    rows = [
        (None, f"aé{passage}öb"),
        (None, f"cĩ{passage}üd"),
        (1, duplicate_text),
        (1, duplicate_text),
        (1, "short"),
        (1, "short"),
    ]
    result_df = remove_repeats(documents(spark, rows), as_text=True).select(
        "doc_id", "remaining"
    )
    assert_rows_equal(
        result_df,
        [(None, "ab"), (None, "cd"), (1, ""), (1, ""), (1, "short"), (1, "short")],
    )


def test_empty_input_returns_no_repeats(spark):
    assert_rows_equal(remove_repeats(documents(spark, [])), [])


def test_rerank_preserves_order_and_assigns_hot_key_one_rank_across_partitions(
    spark, large_table_plans
):
    pairs = [
        (50, 50) if offset % 2 else (offset // 6, offset % 4) for offset in range(900)
    ]
    suffixes_df = table(
        spark,
        "row long, at int, rank long, next_rank long",
        [(0, offset, *pair) for offset, pair in enumerate(pairs)],
    )
    with session_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        ranks = dict(collect_rows(rerank(suffixes_df).select("at", "rank")))
    tied_offsets = {
        offset for offset, pair in enumerate(pairs) if pairs.count(pair) > 1
    }
    assert tied_offsets <= ranks.keys() and len(ranks) <= len(tied_offsets) + 2 * 8
    ranked_pairs, pair_ranks = zip(
        *sorted({(pairs[offset], rank) for offset, rank in ranks.items()})
    )
    assert len(set(ranked_pairs)) == len(ranked_pairs) and list(pair_ranks) == sorted(
        set(pair_ranks)
    )


def test_rejects_spacing_incompatible_with_length():
    with pytest.raises(ValueError, match="spacing"):
        SuffixSampler(100, 64)
