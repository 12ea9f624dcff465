from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from riskcube.llm.mixing import (
    cycled_weights,
    allocate_targets,
    mix_documents,
    named_weights,
    plan_mix,
)
from riskcube.llm.queries import source_mix
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    table,
    add_conflicting_columns,
    split_words,
)

OUTPUT_COLUMNS = ["size", "source_size", "target", "repeats"]


def compute_exact_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining = {}, Fraction(sum(source_sizes.values()))
    while over_cap := [
        name
        for name in weights
        if remaining * weights[name] / sum(weights.values()) > 3 * source_sizes[name]
    ]:
        targets[over_cap[0]] = 3 * source_sizes[over_cap[0]]
        remaining -= targets[over_cap[0]]
        del weights[over_cap[0]]
    return targets | {
        name: remaining * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_valid_mixing_plan(plan_df, rows):
    """Validate the plan against (doc_id, text, source) rows. Each doc_id must map to a single source."""
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_exact_targets(source_sizes)
    expected = [
        (i, len(split_words(text)), source_sizes[source], float(targets[source]))
        for i, text, source in rows
    ]
    assert_rows_equal(
        plan_df.select("doc_id", "size", "source_size", "target"), expected
    )

    samples_by_source = defaultdict(list)
    for doc_id, size, repeats in collect_rows(
        plan_df.select("doc_id", "size", "repeats")
    ):
        samples_by_source[source_by_doc_id[doc_id]].append((size, repeats))
    for source, samples in samples_by_source.items():
        word_counts, repeats = zip(*samples)
        assert (
            abs(sum(size * n_repeats for size, n_repeats in samples) - targets[source])
            <= max(word_counts) / 2 + 1e-6
        )
        assert max(repeats) <= min(3, min(repeats) + 1)


def test_sample_sources_are_within_half_a_document_of_target(spark, sample_data):
    plan_df = source_mix(spark, sample_data)
    assert_valid_mixing_plan(
        plan_df,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_parquet_rows(sample_data, "documents")
        ],
    )
    assert plan_df.filter("taken != size * repeats").isEmpty()


def test_handles_edge_case_rows_skewed_source_and_repartitioning(
    spark, large_table_plans
):
    rows = [
        (
            i,
            generate_text(i, 5 + i % 40),
            ["Z", "a", "", "～", "\U0001f600", None][i % 6],
        )
        for i in range(120)
    ]
    rows += [(200 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (300, None, "wordless")
    ]
    rows += [(None, generate_text(1, 10), "hot")] * 300 + [
        (400, generate_text(2, 30_000), "long"),
        (401, "tiny", "A"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [(i, text, None, source) for i, text, source in rows]),
        *OUTPUT_COLUMNS,
    )
    plan_df = plan_mix(docs_df, cycled_weights([5, 2, 1]))
    assert_valid_mixing_plan(plan_df, rows)
    assert_conflicting_columns_preserved(plan_df)

    mixed_df = mix_documents(docs_df.repartition(5), cycled_weights([5, 2, 1]))
    assert mixed_df.columns == docs_df.columns
    expected = [
        (doc_id,)
        for doc_id, n_repeats in collect_rows(plan_df.select("doc_id", "repeats"))
        for _ in range(n_repeats)
    ]
    assert_rows_equal(mixed_df.select("doc_id"), expected)


@pytest.mark.parametrize(
    "total, expected",
    [(22, [16, 4, 2, 0]), (200, [20, 60, 120, 0]), (9999, [20, 60, 2000, 0])],
)
def test_redistributes_excess_until_all_epoch_caps_are_satisfied(
    spark, total, expected
):
    sources_df = table(
        spark,
        "source_size long, weight double",
        [(10, 8), (30, 2), (1000, 1), (500, 0)],
    )
    result_df = allocate_targets(sources_df, total, max_epochs=2).select(
        "source_size", "target"
    )
    assert_rows_equal(result_df, zip([10, 30, 1000, 500], map(float, expected)))


def test_sampling_depends_on_seed_and_excludes_unweighted_sources(spark):
    docs_df = documents(
        spark, [(i, "two words", None, "ab"[i % 2]) for i in range(200)]
    )
    mixed_dfs = [
        mix_documents(docs_df, named_weights({"a": 1}), total_words=100, seed=seed)
        for seed in (1, 2)
    ]
    ids_a, ids_b = (
        {row.doc_id for row in mixed_df.collect()} for mixed_df in mixed_dfs
    )
    assert (
        len(ids_a) == len(ids_b) == 50
        and ids_a != ids_b
        and not any(doc_id % 2 for doc_id in ids_a | ids_b)
    )


def test_empty_input_returns_empty_mix(spark):
    assert_rows_equal(mix_documents(documents(spark, []), cycled_weights([1])), [])
