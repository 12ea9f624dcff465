"""Cluster near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Exact duplicates collapse into one node, which is indexed under each (coordinate, value) key of its signature.
2. Prefix filtering (Chaudhuri et al., ICDE 2006): two nodes that collide in ``match_threshold`` posting lists must
   share one of their shortest lists, called the prefix. Boilerplate lines only produce long lists, so they do not
   generate candidates.
3. Nodes that share prefix lists are grouped into tiles of bounded size. Each tile merges the lists, counts
   collisions and verifies candidates against their full shingle sets (:meth:`MinHash.link_tile`).
4. A first pass connects most of each cluster at linear cost. A second pass covers every pair that shares a prefix
   list but is still unconnected, so no list is truncated and no pairs are generated within a connected component.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcube.llm.components import connected_components
from riskcube.llm.frames import (
    WORD_PATTERN,
    bytes_or_empty,
    pack_passthrough,
    column,
    compute_columns,
    text_digest,
    materialize,
    materialize_and_cleanup,
    text_or_empty,
    unpack_passthrough,
)
from riskcube.llm.minhash import MinHash
from riskcube.operators.lookup import lookup_join

LIST = ["coordinate", "value"]
SIGNED = "n_shingles long, signature array<long>"

# Target block size (a tile holds two blocks) and fixed per-node overhead, both measured in shingles.
BLOCK_SHINGLES = 250_000
NODE_SHINGLES = 250


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` (whether the row has that id).

    A text that is null or has no words has no shingles and forms a singleton cluster. Texts are never truncated.
    A null id is only chosen if the cluster has no other id. Duplicate rows get identical results, and empty input
    returns an empty DataFrame.
    """
    clusters = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _cluster_distinct_texts(docs, minhash, id_col, text_col),
    )
    rows = docs.select(
        pack_passthrough(docs, keep),
        column(id_col).alias("id"),
        text_digest(bytes_or_empty(text_col)).alias("digest"),
    )
    clustered = lookup_join(
        rows, clusters.select("digest", "n_shingles", "keeper_id"), ["digest"]
    )
    clustered = clustered.withColumn(
        "component_id", F.expr("if(n_shingles = 0, id, keeper_id)")
    )
    return unpack_passthrough(
        clustered.withColumn("kept", F.expr("id <=> component_id")),
        "n_shingles",
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each cluster found by :func:`cluster_near_duplicates`."""
    clusters = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _cluster_distinct_texts(docs, minhash, id_col, text_col),
    )
    representatives = clusters.filter("holds_keeper").select(
        _row_key(F.col("digest"), F.col("keeper_id")), "holds_keeper"
    )
    rows = docs.select(
        pack_passthrough(docs, None),
        _row_key(text_digest(bytes_or_empty(text_col)), column(id_col)),
        text_or_empty(text_col).rlike(WORD_PATTERN).alias("has_words"),
    )
    flagged = rows.dropDuplicates(["key"]).join(representatives, "key", "left")
    return unpack_passthrough(flagged.filter("holds_keeper OR NOT has_words"))


def _row_key(digest: Column, doc_id: Column) -> Column:
    return F.concat(
        digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
    ).alias("key")


def _cluster_distinct_texts(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each distinct text's digest, shingle count, minimum cluster id and whether it is the representative."""
    rows = docs.select(
        column(id_col), text_digest(bytes_or_empty(text_col)), bytes_or_empty(text_col)
    ).toDF("id", "digest", "text")
    signatures = compute_columns(rows, ["text"], minhash.sign, SIGNED)
    deduplicated = signatures.groupBy("digest").agg(
        F.min("id").alias("id"),
        *[F.first(name).alias(name) for name in ("n_shingles", "signature")],
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    # Few nodes pass the prefix filter, so recomputing their signatures is cheaper than reshuffling all signatures.
    prefixes = materialize(_prefix_filter_candidates(nodes, minhash.match_threshold))
    texts = (
        rows.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(prefixes, "digest")
    )
    candidates = materialize(
        compute_columns(
            texts.selectExpr("*", "text AS signed"), ["signed"], minhash.sign, SIGNED
        )
    )
    node_families = _with_block_counts(candidates.select("node", "weight", "family"))
    roots = connected_components(
        _find_similar_pairs(candidates, _assign_initial_tiles(node_families), minhash)
    )
    unresolved = _unresolved_postings(candidates, node_families, roots)
    if not unresolved.isEmpty():
        roots = connected_components(
            roots.union(
                _find_similar_pairs(
                    candidates, _assign_remaining_tiles(unresolved), minhash
                )
            )
        )

    members = materialize(
        _with_component(nodes.select("node", "digest", "id", "n_shingles"), roots)
    )
    representative = F.min(F.struct(F.isnull("id"), "id", "digest")).alias("keeper")
    return lookup_join(
        members,
        materialize(members.groupBy("component").agg(representative)),
        ["component"],
    ).selectExpr(
        "digest",
        "n_shingles",
        "keeper.id AS keeper_id",
        "keeper.digest = digest AS holds_keeper",
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup_join(rows, roots, ["node"])
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _prefix_filter_candidates(nodes: DataFrame, threshold: int) -> DataFrame:
    """Return the nodes that appear in at least ``threshold`` shared posting lists, with their prefix coordinates.

    Singleton lists sort first by length and yield no candidates, so they are omitted from the prefix.
    ``family`` is a blocking key: the minimum node id across the prefix lists, which near duplicates usually share.
    """
    postings = nodes.select("node", F.posexplode("signature").alias(*LIST))
    list_stats = postings.groupBy(*LIST).agg(
        F.count("*").alias("length"), F.min("node").alias("head")
    )
    # Both join sides are plain shuffles, so AQE can split the skewed partition of a very long posting list.
    shared_postings = postings.join(materialize(list_stats.filter("length > 1")), LIST)
    lists_by_length = F.sort_array(
        F.collect_list(F.struct("length", "coordinate", "head"))
    )
    prefixes = (
        shared_postings.groupBy("node")
        .agg(lists_by_length.alias("lists"))
        .filter(F.size("lists") >= threshold)
        .select(
            "node", F.slice("lists", 1, F.size("lists") - threshold + 1).alias("lists")
        )
        .select(
            "node",
            F.col("lists.coordinate").alias("prefix"),
            F.array_min("lists.head").alias("family"),
        )
    )
    weight = (F.col("n_shingles") + NODE_SHINGLES).alias("weight")
    return nodes.select("node", "digest", weight).join(prefixes, "node")


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Add ``blocks``, the number of blocks each node's family is partitioned into."""
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
    )
    return materialize(lookup_join(members, materialize(block_counts), ["family"]))


def _block(seed: int) -> Column:
    """Return a node's block index within its family, hash-partitioned with the given seed."""
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col("blocks"))


def _assign_initial_tiles(node_families: DataFrame) -> DataFrame:
    """Assign each node to up to two blocks of its family, so that blocks overlap and clusters connect across them."""
    assignments = node_families.select(
        "node",
        "family",
        F.explode(F.array_distinct(F.array(_block(0), _block(1)))).alias("block"),
    )
    return assignments.selectExpr(
        "node", "node AS component", "node AS side", "struct(family, block) AS tile"
    )


def _unresolved_postings(
    candidates: DataFrame, node_families: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the prefix postings of lists that span multiple components and were not compared within a single tile.

    Each posting's ``family`` is set to the minimum family in its list.
    """
    assignments = _with_component(node_families.withColumn("block", _block(0)), roots)
    prefix_keys = F.inline(
        F.transform("prefix", lambda i: F.struct(i, F.col("signature")[i]))
    ).alias(*LIST)
    signatures = candidates.select("node", "signature", "prefix").join(
        assignments, "node"
    )
    postings = materialize(
        signatures.select("node", "weight", "family", "block", "component", prefix_keys)
    )
    has_multiple = {
        name: F.min(name) != F.max(name) for name in ("component", "family", "block")
    }
    is_unresolved = has_multiple["component"] & (
        has_multiple["family"] | has_multiple["block"]
    )
    list_status = postings.groupBy(*LIST).agg(
        is_unresolved.alias("open"), F.min("family").alias("family")
    )
    return materialize(
        lookup_join(
            postings.drop("family", "block"),
            materialize(list_status.filter("open").drop("open")),
            LIST,
            "inner",
        )
    )


def _assign_remaining_tiles(postings: DataFrame) -> DataFrame:
    """Assign tiles so that any two nodes from different components are compared if they share a posting list.

    A component that fills at least half a block becomes its own family, which needs no self-comparison. Every other
    node moves to the minimum family in its lists, which packs scattered candidates into a few blocks instead of many
    nearly empty ones. Each block is paired with all blocks of every family that shares one of its lists.
    """
    nodes = materialize(
        postings.groupBy("node", "weight", "component").agg(
            F.min("family").alias("family")
        )
    )
    component_flags = nodes.groupBy("component").agg(
        (2 * F.sum("weight") >= BLOCK_SHINGLES).alias("joined")
    )
    new_family = F.expr("if(joined, -1 - component, family)")
    members = _with_block_counts(
        lookup_join(nodes, materialize(component_flags), ["component"]).withColumn(
            "family", new_family
        )
    )
    members = members.withColumn("block", _block(0))

    member_postings = postings.select("node", *LIST).join(members, "node")
    blocks = materialize(
        member_postings.select(*LIST, "family", "block", "blocks", "joined").distinct()
    )
    families = materialize(
        blocks.selectExpr(*LIST, "family AS other", "blocks AS other_blocks").distinct()
    )
    block_family_pairs = blocks.join(families, LIST).filter(
        "family != other OR NOT joined"
    )
    assignments = members.join(
        block_family_pairs.select(
            "family", "block", "other", "other_blocks"
        ).distinct(),
        ["family", "block"],
    )

    block_key = F.struct("family", "block")
    other_key = F.struct(
        F.col("other").alias("family"), F.col("other_block").alias("block")
    )
    return assignments.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    ).select(
        "node",
        "component",
        F.when(block_key == other_key, F.col("node"))
        .otherwise((block_key < other_key).cast("long"))
        .alias("side"),
        F.struct(
            F.least(block_key, other_key).alias("low"),
            F.greatest(block_key, other_key).alias("high"),
        ).alias("tile"),
    )


def _find_similar_pairs(
    candidates: DataFrame, tiles: DataFrame, minhash: MinHash
) -> DataFrame:
    tile_docs = tiles.join(
        candidates.select("node", "text", "signature", "prefix"), "node"
    )
    return tile_docs.groupBy("tile").applyInArrow(
        lambda tile: minhash.link_tile(tile), "a long, b long"
    )
