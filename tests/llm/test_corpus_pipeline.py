from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from riskcube.llm.vocabularies import read_vocabulary
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
OUTPUT_COLUMNS = [
    "kept",
    "script",
    "component_id",
    "remaining",
    "removed",
    "size",
    "repeats",
    "ids",
    "n_tokens",
]


def test_each_stage_produces_expected_output(spark, out):
    repeated_passage = generate_text(1000, 90)
    clean = {i: generate_text(i, 300) for i in range(30)}
    contexts = {
        i: (f"{generate_text(i, 150)}{sep}", f"{sep}{generate_text(-i - 100, 150)}")
        for i, sep in ((40, "."), (41, ","))
    }
    texts = clean | {i: repeated_passage.join(parts) for i, parts in contexts.items()}
    duplicates = {50: clean[0], 51: replace_random_words(clean[1], 0, 2)}
    low_quality = {
        60: None,
        61: "too short",
        62: "again and " * 100,
        63: generate_text(63, 300).replace(" ", " | "),
    }
    rows = [
        (i, text, "xx", "abc"[i % 3], text and len(text))
        for i, text in (texts | duplicates | low_quality).items()
    ]
    docs = input_df = out.write_table("documents", documents(spark, rows))

    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := out.write_table(name, stage(spark, docs, out.path)))
    filtered, deduplicated, repeats_removed, mixed, encoded = results
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert_rows_equal(filtered.select("doc_id", "text"), (texts | duplicates).items())
    assert_rows_equal(deduplicated.select("doc_id", "text"), texts.items())
    remaining = clean | {i: "".join(parts) for i, parts in contexts.items()}
    assert_rows_equal(
        repeats_removed.select("doc_id", "text", "n_chars"),
        [(i, text, len(text)) for i, text in remaining.items()],
    )
    assert Counter(row.source for row in mixed.collect()) == {"a": 20, "b": 8, "c": 4}

    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    expected = [
        (i, tokenizer.encode(text).ids, True)
        for i, text in collect_rows(mixed.select("doc_id", "text"))
    ]
    assert_rows_equal(encoded.select("doc_id", "ids", "lossless"), expected)
    assert_rows_equal(corpus_pipeline.run(spark, out.path), collect_rows(encoded))


def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, out):
    long_text = generate_text(1, 40_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    docs = add_conflicting_columns(documents(spark, rows), *OUTPUT_COLUMNS)
    results = {
        name: out.write_table(name, stage(spark, docs, out.path))
        for name, stage in STAGES.items()
    }
    assert [result.count() for result in results.values()] == [
        2,
        len(rows) - 1,
        len(rows),
        len(rows),
        len(rows),
    ]
    for result in list(results.values())[:-1]:
        assert result.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(result)


def test_pipeline_handles_empty_input(spark, out):
    out.write_table("documents", documents(spark, []))
    assert_rows_equal(corpus_pipeline.run(spark, out.path), [])
