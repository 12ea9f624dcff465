import itertools
import random

import pytest
from pyspark.sql import functions as F

from riskcube.operators.lookup import lookup_join
from riskcube.operators.ordering import (
    limit_by_key,
    with_row_index,
    rank_rows,
    with_running_totals,
)
from tests.comparing import assert_rows_equal, max_partition_size
from tests.made_up import make_df


def test_running_totals_accumulate_across_partitions(spark, large_table_plans):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), key, rng.randint(0, 9))
        for key in range(600)
    ]
    expected = []
    for group in ("hot", "cold", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_totals = list(
            itertools.accumulate(amount for _, _, amount in group_rows)
        )
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        ]

    df = make_df(spark, "g string, key bigint, amount bigint", rows)
    assert_rows_equal(
        with_running_totals(df, [F.desc("key")], {"so_far": "amount"}, ["g"]), expected
    )


def test_ranking_single_large_group_uses_multiple_partitions(spark, large_table_plans):
    ranked_df = rank_rows(spark.range(4000), ["id"])
    assert ranked_df.filter("rank_no != id + 1").isEmpty()
    assert max_partition_size(ranked_df.filter("rank_no > 0")) < 2000


def test_row_index_is_contiguous_for_sparse_composite_keys(spark, large_table_plans):
    line_numbers = [-(2**63), *range(-9000, 9000, 7), 2**63 - 1]
    keys = [(name, line) for name in "ab" for line in line_numbers]
    df = make_df(
        spark, "file string, line bigint", random.Random(2).sample(keys, len(keys))
    )
    assert_rows_equal(
        with_row_index(df, ["file", "line"], "n"),
        [(n, *key) for n, key in enumerate(keys)],
    )


def test_empty_input_returns_empty_output(spark):
    empty_df = make_df(spark, "id bigint", [])
    assert with_row_index(empty_df, ["id"], "n").isEmpty()
    assert limit_by_key(empty_df, "id", 5).isEmpty()


@pytest.mark.parametrize(
    "how, match_nulls", [("left", True), ("inner", False), ("left_semi", True)]
)
def test_salted_join_matches_unsalted_join(spark, large_table_plans, how, match_nulls):
    keys = [7] * 900 + [None] * 900 + list(range(50))
    values = {key: str(key) for key in [None, *range(0, 40, 7)]}
    df = make_df(spark, "k int", zip(keys)).repartition(8)
    lookup_df = make_df(spark, "k bigint, v string", values.items())
    joined_df = lookup_join(df, lookup_df, ["k"], how, match_nulls)

    matches = [
        (key, values.get(key) if match_nulls or key is not None else None)
        for key in keys
    ]
    expected = [pair for pair in matches if pair[1] is not None or how == "left"]
    assert_rows_equal(
        joined_df, [pair[:1] for pair in expected] if how == "left_semi" else expected
    )


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(
    spark, large_table_plans
):
    skewed_df = spark.range(8000, numPartitions=8).selectExpr("7L AS k")
    joined_df = lookup_join(
        skewed_df, spark.range(10).selectExpr("id AS k", "id AS v"), ["k"], "inner"
    )
    assert max_partition_size(joined_df) <= 4000


def test_results_are_unchanged_after_partial_shuffle_output_loss(
    spark, large_table_plans
):
    df = spark.range(6000, numPartitions=6).selectExpr(
        "3 * id AS id", "if(id % 2 = 0, 7, id % 100) AS k"
    )
    lookup_df = spark.range(100).selectExpr("id AS k", "-id AS v")
    result = lookup_join(
        rank_rows(with_row_index(df, ["id"], "n"), [F.desc("id")]), lookup_df, ["k"]
    ).select("n", "rank_no", "v")
    expected = [(n, 6000 - n, -(n % 100 if n % 2 else 7)) for n in range(6000)]
    assert sorted(result.collect()) == expected

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    latest_shuffle_ids = sorted(
        map(int, map_output_tracker.shuffleStatuses().keys().mkString(" ").split())
    )[-4:]
    for shuffle_id in latest_shuffle_ids:
        map_output_tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
    assert sorted(result.collect()) == expected
