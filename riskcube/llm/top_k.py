"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile: one task multiplies
the two matrices and selects each query's top k without a full sort. The partial results are then merged by tree
aggregation, ``fan_in`` lists at a time, so neither side is broadcast and no task or group grows with the input size.
"""

from __future__ import annotations

from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskcube.llm.frames import ceil_div, column, materialize
from riskcube.llm.shipping import ship_library

MAX_SCORES_PER_MATMUL = 1 << 20
EXACT_DOUBLE_LIMIT = 2.0**52
INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
    block_rows: int = 8192,
    shard_rows: int = 8192,
    fan_in: int = 64,
) -> DataFrame:
    """Return ``(query_id, rank, match_id, score)`` for each query's ``k`` highest inner products.

    Ties are broken by the smaller id. If both sides have integer vectors, scores are exact longs, clamped to that
    type's range; otherwise they are doubles. ``exclude_own`` excludes candidates with the same id as the query.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including empty
    ones, are zero-padded. Duplicate candidates are ranked separately, while duplicate queries are deduplicated.
    If there are fewer than ``k`` candidates, all are returned. Other columns are ignored.
    """
    if min(k, block_rows, shard_rows) < 1 or fan_in < 2:
        raise ValueError("k and the tile sizes must be positive, and fan_in at least 2")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    valid_queries = materialize(
        _select_valid_vectors(queries, id_col, vector_col, numeric_type)
        .distinct()
        .withColumn("query", F.xxhash64("vector"))
    )
    valid_candidates = materialize(
        _select_valid_vectors(candidates, id_col, vector_col, numeric_type)
    )
    n_blocks = max(1, ceil_div(valid_queries.count(), block_rows))
    n_shards = max(1, ceil_div(valid_candidates.count(), shard_rows))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        # Salt with the input partition id: it spreads duplicate rows and is stable across task retries.
        bucket = F.pmod(
            F.xxhash64("id", "vector", F.spark_partition_id()), F.lit(n_buckets)
        ).cast("int")
        replicas = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        return (
            df.withColumn(bucket_col, bucket)
            .withColumn(replica_col, replicas)
            .groupBy("block", "shard")
        )

    def search(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = _search_tile(block, shard.sort_by("id"), k, exclude_own)
        return hits.append_column("list", pa.repeat(tile_key[1], hits.num_rows))

    query_id_type, match_id_type = (
        dict(df.dtypes)["id"] for df in (valid_queries, valid_candidates)
    )
    schema = f"query_id {query_id_type}, query long, match_id {match_id_type}, score {numeric_type}, list int"
    tiles = group_by_tile(valid_queries, "block", n_blocks, "shard", n_shards).cogroup(
        group_by_tile(valid_candidates, "shard", n_shards, "block", n_blocks)
    )
    ship_library(queries.sparkSession)
    hits = tiles.applyInArrow(search, schema)

    score_desc = F.bitwise_not("score") if numeric_type == "long" else -F.col("score")
    top_hits = F.slice(
        F.sort_array(F.collect_list(F.struct(score_desc, "match_id", "score"))), 1, k
    )
    n_lists = n_shards
    while True:
        merged = hits.groupBy(
            "query_id", "query", F.expr(f"list DIV {fan_in} AS list")
        ).agg(top_hits.alias("best"))
        hits = merged.select(
            "*", F.posexplode("best").alias("place", "hit")
        ).selectExpr(
            "query_id",
            "query",
            "list",
            "place + 1 AS rank",
            "hit.match_id",
            "hit.score",
        )
        n_lists = ceil_div(n_lists, fan_in)
        if n_lists == 1:
            return hits.drop("query", "list")


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> DataFrame:
    vectors = df.select(
        column(id_col).alias("id"),
        column(vector_col).cast(f"array<{numeric_type}>").alias("vector"),
    )
    return vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return the top ``k`` candidates in ``shard`` for each query in ``block``. The shard must be sorted by id."""
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (block, shard)
    )
    queries = _to_matrix(block["vector"], dim)
    candidates = _to_matrix(shard["vector"], dim)
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()

    results = [(np.empty(0, int), np.empty(0, int), np.empty(0, queries.dtype))]
    batch_size = ceil_div(MAX_SCORES_PER_MATMUL, max(1, len(candidates)))
    for start in range(0, len(queries) if len(candidates) else 0, batch_size):
        scores = _inner_products(queries[start : start + batch_size], candidates)
        allowed = (query_ids[start : start + batch_size, None] != candidate_ids) | (
            not exclude_own
        )
        rows, columns = np.nonzero(
            _top_k_mask(scores, allowed, min(k, len(candidates)))
        )
        results.append((start + rows, columns, scores[rows, columns]))
    rows, columns, scores = map(np.concatenate, zip(*results))
    hits = [
        block["id"].take(rows),
        block["query"].take(rows),
        shard["id"].take(columns),
        scores,
    ]
    return pa.table(hits, ["query_id", "query", "match_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Score all pairs with a float64 matmul. Integer scores that could lose precision are recomputed exactly."""
    left = queries.astype(float)
    right = candidates.astype(float).T
    scores = left @ right
    if queries.dtype.kind == "f":
        return scores
    if (
        np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
        < EXACT_DOUBLE_LIMIT
    ):
        return scores.astype(np.int64)
    exceeds_limit = np.abs(left) @ np.abs(right) >= EXACT_DOUBLE_LIMIT
    exact_scores = np.where(exceeds_limit, 0, scores).astype(np.int64)
    for row, col in np.argwhere(exceeds_limit):
        exact_scores[row, col] = min(
            max(
                sum(map(mul, queries[row].tolist(), candidates[col].tolist())),
                INT64_INFO.min,
            ),
            INT64_INFO.max,
        )
    return exact_scores


def _top_k_mask(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest allowed scores. Ties at the cutoff go to the lowest column indices."""
    scores = np.where(allowed, scores, scores.min())
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > cutoff
    tied = (scores == cutoff) & allowed
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
