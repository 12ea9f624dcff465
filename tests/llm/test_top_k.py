import random

from riskcube.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from riskcube.llm.top_k import top_k
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import table, add_conflicting_columns

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"
NAN, INF = float("nan"), float("inf")


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


def test_sample_nearest_embeddings_match_sql(spark, sample_data):
    assert_matches_sql(
        nearest_embeddings(spark, sample_data), NEAREST_EMBEDDINGS_SQL, sample_data
    )


def test_breaks_ties_by_id_across_many_blocks_and_merge_levels(
    spark, large_table_plans
):
    rng = random.Random(0)
    rows = [
        (i, [1, 1, 0] if i % 3 == 0 else rng.choices([-1, 0, 1], k=3))
        for i in rng.sample(range(-150, 150), 300)
    ]
    queries_df, candidates_df = (
        add_conflicting_columns(table(spark, INTEGER_EMBEDDING_SCHEMA, subset), "score")
        for subset in (rows[:25], rows)
    )
    result_df = top_k(
        queries_df, candidates_df, 7, block_rows=10, shard_rows=16, fan_in=3
    )
    assert_rows_equal(result_df, reference_top_k(rows[:25], rows, 7))


def test_handles_ragged_large_duplicate_and_invalid_vectors(spark):
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 3]),
        (3, []),
        (4, [-1, 2, *range(5000)]),
        (5, [0, 1]),
        (5, [0, 1]),
    ]
    embeddings_df = table(
        spark,
        INTEGER_EMBEDDING_SCHEMA,
        [*valid_rows, (None, [1]), (6, None), (7, [1, None])],
    )
    assert_rows_equal(
        top_k(embeddings_df, embeddings_df),
        reference_top_k(valid_rows[:5], valid_rows, 10),
    )

    overflow_df = table(
        spark, INTEGER_EMBEDDING_SCHEMA, [(1, [2**62]), (2, [-(2**62)])]
    )
    clamped_df = top_k(overflow_df.filter("vec_id = 1"), overflow_df, exclude_own=False)
    assert_rows_equal(clamped_df, [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))])


def test_excludes_vectors_with_null_or_non_finite_components(spark, out):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [NAN, 9.0]),
        (3, [INF, 0.0]),
        (4, [None, 1.0]),
    ]
    rows += [(100, [-INF, 1.0]), (200, None)]
    embeddings_df = out.write_table(
        "embeddings", table(spark, "vec_id long, embedding array<float>", rows)
    )
    assert_rows_equal(
        nearest_embeddings(spark, out.path), [(0, 1, 1, (512 - 2) * 1024)]
    )
    assert_rows_equal(
        top_k(embeddings_df.filter("vec_id = 1"), embeddings_df, 1, exclude_own=False),
        [(1, 1, 1, 2.0)],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = table(spark, INTEGER_EMBEDDING_SCHEMA, [])
    single_row_df = table(spark, INTEGER_EMBEDDING_SCHEMA, [(1, [1])])
    assert_rows_equal(
        top_k(empty_df, single_row_df)
        .union(top_k(single_row_df, empty_df))
        .union(top_k(empty_df, empty_df)),
        [],
    )
