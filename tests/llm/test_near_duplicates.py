import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from riskcube.llm import components, near_duplicates
from riskcube.llm.components import connected_components
from riskcube.llm.minhash import MinHash
from riskcube.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from riskcube.llm.queries import near_duplicate_documents
from tests.comparing import assert_rows_equal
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

OUTPUT_COLUMNS = ["n_shingles", "component_id", "kept"]


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_duplicate_clusters(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        } - {""}

    def are_similar(a, b):
        overlap = len(a & b) if 2 * min(len(a), len(b)) > max(len(a), len(b)) else 0
        return overlap and 100 * overlap >= threshold_percent * (
            len(a) + len(b) - overlap
        )

    labels = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if are_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def test_sample_clusters_match_all_pairs_reference(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_data, "documents")
    ]
    expected = reference_duplicate_clusters(rows, 3, 85)
    assert not all(kept for *_, kept in expected)
    assert_rows_equal(near_duplicate_documents(spark, sample_data), expected)


def test_small_blocks_preserve_dense_chained_and_borderline_matches(
    spark, monkeypatch, large_table_plans
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    dense_texts = [
        replace_random_words(generate_text(1, 150), seed, 1 + seed % 5)
        for seed in range(150)
    ]
    sparse_texts = [
        replace_random_words(generate_text(2, 150), seed, 3) for seed in range(40)
    ]
    chain = [generate_text(3, 150)]
    for seed in range(30):
        chain.append(replace_random_words(chain[-1], seed, 3))
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; 16 of 20 falls below it.
    borderline_texts = [
        generate_text(4, 22),
        generate_text(4, 19),
        generate_text(5, 22),
        generate_text(5, 18),
    ]
    texts = [
        *dense_texts,
        *sparse_texts,
        *[replace_random_words(text, 99, 1) for text in sparse_texts[::2]],
        *chain,
        *borderline_texts,
        *[generate_text(6, 60)] * 120,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = cluster_near_duplicates(
        documents(spark, rows), MinHash(3, 0.85), keep=["doc_id"]
    )
    assert_rows_equal(result_df, reference_duplicate_clusters(rows, 3, 85))


def test_handles_edge_case_and_long_texts_with_conflicting_columns(spark):
    long_text = generate_text(1, 100_000)
    shared_prefix_text = (
        " ".join(long_text.split()[:60_000]) + " " + generate_text(2, 40_000)
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "two words",
                "ä",
                "Ä",
                long_text,
                replace_random_words(long_text, 1, 500),
                shared_prefix_text,
            ]
        )
    )
    result_df = cluster_near_duplicates(
        add_conflicting_columns(documents(spark, rows), *OUTPUT_COLUMNS)
    )
    assert_rows_equal(
        result_df.select("doc_id", *OUTPUT_COLUMNS),
        reference_duplicate_clusters(rows, 5, 80),
    )
    assert_conflicting_columns_preserved(result_df)


def test_handles_null_ids_and_duplicate_rows(spark):
    text = generate_text(1, 104)
    unrelated_text = generate_text(2, 104)
    similar_text = replace_random_words(text, 1, 1)
    docs_df = documents(
        spark,
        [
            (None, text),
            (7, similar_text),
            (7, similar_text),
            (9, text),
            (None, unrelated_text),
            (3, None),
            (4, None),
        ],
    )
    assert_rows_equal(
        cluster_near_duplicates(docs_df, keep=["doc_id"]),
        [
            (None, 100, 7, False),
            (7, 100, 7, True),
            (7, 100, 7, True),
            (9, 100, 7, False),
            (None, 100, None, True),
        ]
        + [(3, 0, 3, True), (4, 0, 4, True)],
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df).select("doc_id", "text"),
        [(7, similar_text), (None, unrelated_text), (3, None), (4, None)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(cluster_near_duplicates(documents(spark, [])), [])


def test_match_threshold_follows_binomial_tail():
    assert (
        MinHash(similarity=0.5, coordinates=10, miss_probability=0.02).match_threshold
        == 2
    )
    assert MinHash(similarity=1).match_threshold == 128
    with pytest.raises(ValueError, match="Too few coordinates"):
        MinHash(coordinates=4)


def test_high_precision_similarity_threshold_is_exact_on_large_sets():
    candidates = [
        np.arange(20_000),
        np.arange(19_999),
        np.arange(30_000, 30_001),
        np.arange(30_000),
    ]
    assert MinHash(similarity=2 / 3).are_similar(
        np.arange(30_000), candidates
    ).tolist() == [True, False, False, True]


@pytest.mark.parametrize("edges_per_task", [10, 1000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, large_table_plans, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *[(500, leaf) for leaf in range(400, 500)]]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    rng.shuffle(edges)
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        table(spark, "a long, b long", [*edges, *edges[:9], (900, 900), (901, None)])
    )
    assert_rows_equal(
        result_df, [(node, root) for node, root in labels.items() if node != root]
    )
